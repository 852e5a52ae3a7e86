"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that store a table write it under a fresh folder inside the session's
``spark.checkpoint.dir`` and return the table read back.  Jobs that only read
build their inputs lazily from the raw tables, so Catalyst sees one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlr.operators.dedup import AFTER, BEFORE, dedup_both
from settlr.plans import (
    billing,
    change_log,
    close,
    controls,
    cutoff,
    cutoff_audit,
    payouts,
    performance,
    profiling,
    record_profiles,
    report,
    trusted,
)
from settlr.sinks import catalog
from settlr.sinks.tables import full_refresh, materialize
from settlr.sources.raw import RAW_TABLES, read_raw, read_table, work_dir

AS_OF = dt.date(2025, 11, 30)
PROCESSED_AT = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


class Inputs:
    """Lazily built trusted and derived tables over one raw folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = AS_OF, raw: dict | None = None):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.raw = raw if raw is not None else read_raw(spark, root)
        self._cache: dict[str, DataFrame] = {}
        self.stored: dict[str, DataFrame] = {}

    @classmethod
    def first_and_all_loads(cls, spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> tuple["Inputs", "Inputs"]:
        """What the close reads, as each raw table's first load left it and as all loads leave it.

        Each raw table is shuffled once for both states, and they are stored together.
        """
        raw = read_raw(spark, root)
        first = reduce(DataFrame.unionByName, [
            raw[t].agg(F.min("_ingested_at").alias("at")).select(F.lit(t).alias("table"), "at") for t in RAW_TABLES])
        at = {r["table"]: r["at"] for r in first.collect()}
        before, after = cls(spark, root, as_of, raw), cls(spark, root, as_of, raw)
        for name, (build, source) in trusted.BUILDERS.items():
            both = partial(dedup_both, before=F.col("ingerido_em") == F.lit(at[source]))
            states = materialize(build(raw[source], trusted.CLOSE_COLUMNS.get(name), both), name.replace("_", "-"))
            before.stored[name] = states.filter(BEFORE).drop(BEFORE, AFTER)
            after.stored[name] = states.filter(AFTER).drop(BEFORE, AFTER)
        return before, after

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    def get(self, name: str, columns=None) -> DataFrame:
        """A trusted table, as stored or built from the raw one; with ``columns``, only those are built."""
        if name in self.stored:
            return self.stored[name]
        key = (name, None if columns is None else tuple(sorted(columns)))
        if name == "payment_instrument":
            def part(table):
                return None if columns is None else [*trusted.CLOSE_COLUMNS[table], *columns]

            return self._get(key, lambda: trusted.payment_instruments(
                self.get("bank_slip", part("bank_slip")), self.get("pix", part("pix")),
                self.get("finance_edge", part("finance_edge")), columns))
        build, source = trusted.BUILDERS[name]
        return self._get(key, lambda: build(self.raw[source], columns))

    def lean(self, name: str) -> DataFrame:
        """The trusted table narrowed to what the close reads."""
        return self.get(name, trusted.CLOSE_COLUMNS.get(name))

    client_month = property(lambda self: self.get("client_month"))
    plant_month = property(lambda self: self.get("plant_month"))
    rate_tier = property(lambda self: self.get("rate_tier"))
    charge = property(lambda self: self.get("charge"))
    billing = property(lambda self: self.get("billing"))
    bank_slip = property(lambda self: self.get("bank_slip"))
    pix = property(lambda self: self.get("pix"))
    finance_edge = property(lambda self: self.get("finance_edge"))
    payment_instrument = property(lambda self: self.get("payment_instrument"))

    @property
    def client_billing(self):
        return self._get("client_billing", lambda: billing.client_billing(
            self.lean("client_month"), self.lean("charge"), self.lean("billing"), self.lean("payment_instrument")))

    @property
    def settlement_ledger(self):
        return self._get("settlement_ledger", lambda: billing.settlement_ledger(self.client_billing))

    @property
    def plant_performance(self):
        return self._get("plant_performance", lambda: performance.plant_performance(
            self.plant_month, self.lean("client_month"), self.client_billing, self.as_of))

    def materialised_billing(self) -> DataFrame:
        """Client billing written once and read back; all that is built from now on reads it."""
        self._cache["client_billing"] = materialize(self.client_billing, "client-billing")
        return self._cache["client_billing"]

    def materialised_performance(self) -> DataFrame:
        """Performance written once and read back, for plans that read it twice."""
        return self._get("performance_checkpoint", lambda: materialize(self.plant_performance, "plant-performance"))


def _store(spark: SparkSession, name: str, df: DataFrame, spec) -> DataFrame:
    return full_refresh(spark, df, f"{work_dir(spark, name)}/{name}", spec)


# Trusted tables ------------------------------------------------------------

def trusted_client_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate client-months; store the table whole."""
    return _store(spark, "client_month", Inputs(spark, root).client_month, trusted.CLIENT_MONTH)


def trusted_plant_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate plant-months; store the table whole."""
    return _store(spark, "plant_month", Inputs(spark, root).plant_month, trusted.PLANT_MONTH)


def trusted_rate_tier(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate rate tiers; store the table whole."""
    return _store(spark, "rate_tier", Inputs(spark, root).rate_tier, trusted.RATE_TIER)


def trusted_charge(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate charges; store the table whole."""
    return _store(spark, "charge", Inputs(spark, root).charge, trusted.CHARGE)


def trusted_billing(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate billings; store the table whole, by creation month."""
    return _store(spark, "billing", Inputs(spark, root).billing, trusted.BILLING)


def trusted_bank_slip(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate bank slips; store the table whole."""
    return _store(spark, "bank_slip", Inputs(spark, root).bank_slip, trusted.BANK_SLIP)


def trusted_pix(spark: SparkSession, root: str) -> DataFrame:
    """Clean, type and deduplicate pix requests; store the table whole."""
    return _store(spark, "pix", Inputs(spark, root).pix, trusted.PIX)


def trusted_finance_edge(spark: SparkSession, root: str) -> DataFrame:
    """Split and deduplicate graph edges; store the table whole."""
    return _store(spark, "finance_edge", Inputs(spark, root).finance_edge, trusted.FINANCE_EDGE)


def payment_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Stack slips and pix, each slip with its billing from the graph; store whole."""
    return _store(spark, "payment_instrument", Inputs(spark, root).payment_instrument, trusted.PAYMENT_INSTRUMENT)


# Billing, settlement, performance and the report -------------------------

def client_billing(spark: SparkSession, root: str) -> DataFrame:
    """Client-month billing with grace-window aging and prorated settlement; store whole."""
    return _store(spark, "client_billing", Inputs(spark, root).client_billing, billing.CLIENT_BILLING)


def settlement_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Paid client-billings by plant, accrual month, cash month and class; store whole."""
    return _store(spark, "settlement_ledger", Inputs(spark, root).settlement_ledger, billing.SETTLEMENT_LEDGER)


def plant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Plant-month performance and period close as of the close date; store whole."""
    return _store(spark, "plant_performance", Inputs(spark, root).plant_performance, performance.PLANT_PERFORMANCE)


def tier_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Matching rate tiers per closed plant-month (the publication guard)."""
    inp = Inputs(spark, root)
    return report.tier_coverage(report.closed_rows(inp.plant_performance), inp.get("rate_tier", TIER_COLUMNS))


TIER_COLUMNS = ["id_take_rate", "gerador", "cod_distribuidora", "dt_inicio_vigencia", "dt_fim_vigencia",
                "perc_desempenho_min", "perc_desempenho_max", "perc_take_rate"]
FEE_COLUMNS = ["gerador", "usina", "cod_distribuidora", "dt_mes_desconto_tusd_gerador", "vlr_tusd_descontada_gerador_brl"]


def build_report_rows(inp: Inputs, processed_at: dt.datetime = PROCESSED_AT) -> DataFrame:
    """Report rows of every closed plant-month, after the tier guard (not yet published)."""
    return report.report_rows(inp.materialised_performance(), inp.get("rate_tier", TIER_COLUMNS),
                              inp.get("plant_month", FEE_COLUMNS), processed_at)


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the closed months into a fresh report table; return the published rows."""
    inp = Inputs(spark, root)
    rows = build_report_rows(inp)
    return report.publish_monthly_report(spark, rows, f"{work_dir(spark, 'monthly_report')}/monthly_report")


def report_presentation(spark: SparkSession, root: str) -> DataFrame:
    """Reader-facing view of the published report."""
    return report.report_presentation(monthly_report(spark, root))


def report_publication(spark: SparkSession, root: str) -> DataFrame:
    """Publish the report's presentation as a described table and view; return what the catalogue holds on them."""
    table, view = "monthly_generator_report", "monthly_generator_report_view"
    catalog.publish_table(report_presentation(spark, root), table, view, work_dir(spark, table),
                          "What each generator is owed per plant and closed month", report.PRESENTATION_COMMENTS)
    return catalog.described_columns(spark, {"tabela": table, "view": view})


def payout_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every published payout broken down to installations and grid fees."""
    inp = Inputs(spark, root)
    billed = inp.materialised_billing()
    published = report.publish_monthly_report(
        spark, build_report_rows(inp), f"{work_dir(spark, 'monthly_report')}/monthly_report")
    return payouts.payout_statement(published, billed, inp.get("plant_month", payouts.PLANT_COLUMNS))


def finance_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Billings, charges, slips and pix that a later load changed, with the fields that differ."""
    tables = ("finance_billings", "finance_charges", "finance_boletos", "finance_pixs")
    logs = [change_log.changed_fields(read_table(spark, root, t), t) for t in tables]
    return reduce(DataFrame.unionByName, logs)


def monthly_close_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole close from the raw tables to the published report."""
    return close.run_monthly_close(spark, read_raw(spark, root), work_dir(spark, "close"), AS_OF, PROCESSED_AT)


def successive_close_run(spark: SparkSession, root: str) -> DataFrame:
    """One whole close after every load; each published row with the load that published it."""
    return close.run_successive_closes(spark, read_raw(spark, root), work_dir(spark, "closes"))


def close_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole close, then every control over the tables it stored."""
    base = work_dir(spark, "close")
    close.run_monthly_close(spark, read_raw(spark, root), base, AS_OF, PROCESSED_AT)
    return close.validate_close(spark, base, AS_OF)


# Controls -------------------------------------------------------------------

def aging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Client-billings per payment-delay bucket."""
    return controls.aging_summary(Inputs(spark, root).client_billing)


def accrual_cash_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Accrual month against cash month, in grace and late."""
    return controls.accrual_cash_matrix(Inputs(spark, root).client_billing)


def check_flag_coherence(spark: SparkSession, root: str) -> DataFrame:
    """Client-billings whose grace flags contradict the paid flag."""
    return controls.check_flag_coherence(Inputs(spark, root).client_billing)


def check_settled_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Client-billings whose settled amount is not in-grace plus late."""
    return controls.check_decomposition(Inputs(spark, root).client_billing)


def check_ledger_vs_detail(spark: SparkSession, root: str) -> DataFrame:
    """Ledger, as stored, against the re-aggregated detail, both directions."""
    inp = Inputs(spark, root)
    billed = inp.materialised_billing()
    ledger = _store(spark, "settlement_ledger", inp.settlement_ledger, billing.SETTLEMENT_LEDGER)
    return controls.check_ledger_vs_detail(billed, ledger)


def check_unique_grain(spark: SparkSession, root: str) -> DataFrame:
    """Raw client-month keys stored more than once."""
    return controls.check_unique_grain(read_table(spark, root, "energy_clients"), ["numero_instalacao", "mes_referencia"])


def check_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Published rows breaking the maturity rule."""
    return controls.check_maturity(monthly_report(spark, root), AS_OF)


def check_payout_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Published rows whose payouts do not recompute."""
    return controls.check_payout_formulas(monthly_report(spark, root))


def check_deduction_month(spark: SparkSession, root: str) -> DataFrame:
    """Published fees against the fee summed by deduction month."""
    inp = Inputs(spark, root)
    rows = build_report_rows(inp)
    published = report.publish_monthly_report(spark, rows, f"{work_dir(spark, 'monthly_report')}/monthly_report")
    return controls.check_deduction_month(published, inp.plant_month)


def explain_zero_payout(spark: SparkSession, root: str) -> DataFrame:
    """Why each zero platform payout is zero."""
    return controls.explain_zero_payout(monthly_report(spark, root))


def report_population_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and fee coverage of the published report."""
    return controls.population_summary(monthly_report(spark, root))


def _before_after(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    before, after = Inputs.first_and_all_loads(spark, root)
    return build_report_rows(before), build_report_rows(after)


def report_load_diff(spark: SparkSession, root: str) -> DataFrame:
    """Report from the first load beside the report from all loads, per plant key."""
    before, after = _before_after(spark, root)
    return controls.keyed_diff(before, after, performance.PLANT_KEY, controls.DIFF_METRICS)


def report_symmetric_diff(spark: SparkSession, root: str) -> DataFrame:
    """Report rows found only in the first-load or only in the all-loads report."""
    before, after = _before_after(spark, root)
    cols = controls.SYMMETRIC_COLUMNS
    return controls.symmetric_diff(before.select(*cols), after.select(*cols))


# Profiling ----------------------------------------------------------------

# Columns that several jobs read, apart from keys and required columns, which are always there.
PLANT = ["gerador", "usina", "cod_distribuidora"]
PAID = ["vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl"]
BALANCES = ["saldo_bop_kwh", "saldo_eop_kwh", "qtd_churn_kwh", "qtd_creditos_recebidos_mes_kwh",
            "qtd_creditos_recebidos_meses_anteriores_kwh", "qtd_creditos_faturados_kwh", "qtd_creditos_compensados_mes_kwh",
            "qtd_creditos_compensados_meses_anteriores_kwh"]
PRICES = ["vlr_tarifa_saida_brl_por_kwh", "vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh",
          "vlr_icms_nao_compensado_plataforma_brl_por_kwh", "vlr_desconto_gerador_brl_por_kwh", "perc_desconto_gerador",
          "perc_desconto_cliente", "qtd_creditos_faturados_kwh", "vlr_gmv_real_oficial_brl", "vlr_gmv_gerador_brl",
          "vlr_ajuste_custo_disponibilidade_gerador_brl", "vlr_take_rate_plataforma_brl"]


def _raw(spark, root, name):
    return read_table(spark, root, name)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Candidate keys of raw charges."""
    return profiling.key_profile(_raw(spark, root, "finance_charges"))


def approx_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts of graph endpoints and edges."""
    return profiling.approx_key_profile(_raw(spark, root, "finance_relations"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs of every raw client-month column."""
    return profiling.null_profile(_raw(spark, root, "energy_clients"))


def completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, blank and unparseable raw billing dates."""
    return profiling.completeness_profile(_raw(spark, root, "finance_billings"))


def id_derivability(spark: SparkSession, root: str) -> DataFrame:
    """Raw ids equal to a concatenation of other fields."""
    r = read_raw(spark, root)
    return profiling.id_derivability(r["finance_charges"], r["finance_billings"], r["finance_boletos"], r["finance_pixs"])


def time_range_profile(spark: SparkSession, root: str) -> DataFrame:
    """First and last raw billing dates, loads and ingestion before creation."""
    return profiling.time_range_profile(_raw(spark, root, "finance_billings"))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Charge volume per accrual month."""
    return profiling.monthly_volume(Inputs(spark, root).get("charge", ["id_instalacao", "status_cobranca", "vlr_cobranca_brl"]))


def status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Billings per status."""
    return profiling.status_profile(Inputs(spark, root).get("billing", [
        "status_faturamento", "ts_pagamento", "vlr_total_pago_brl", "vlr_faturamento_brl", "dt_vencimento",
        "dt_vencimento_original"]))


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Charges per combination of product attributes."""
    return profiling.category_profile(Inputs(spark, root).get("charge", [
        "produto", "tipo_provedor_cobranca", "tipo_cobranca", "tipo_assinante", "vlr_cobranca_brl"]))


def reschedule_profile(spark: SparkSession, root: str) -> DataFrame:
    """Billings by reschedules against a moved due date."""
    return profiling.reschedule_profile(Inputs(spark, root).get("billing", [
        "qtd_reagendamentos", "dt_vencimento", "dt_vencimento_original", "vlr_faturamento_brl"]))


def keyword_families(spark: SparkSession, root: str) -> DataFrame:
    """Keyword families in client-month exception notes."""
    inp = Inputs(spark, root)
    return profiling.keyword_families(inp.get("client_month", ["txt_excecoes"]), inp.raw["energy_clients"])


def balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Opening balances that do not continue the previous closing balance."""
    return profiling.balance_continuity(Inputs(spark, root).get("client_month", ["saldo_bop_kwh", "saldo_eop_kwh"]))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Client-months whose balances or billed credits do not reconcile."""
    return profiling.balance_reconciliation(Inputs(spark, root).get("client_month", BALANCES))


def pricing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Client-months whose discount, GMVs or margin do not recompute."""
    return profiling.pricing_reconciliation(Inputs(spark, root).get("client_month", PRICES))


def generation_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Actual, injected and contracted generation per plant."""
    return profiling.generation_comparison(Inputs(spark, root).get("plant_month", [
        "qtd_geracao_realizada_gerador_kwh", "qtd_creditos_injetados_kwh", "qtd_geracao_prevista_contrato_kwh"]))


def fee_ratio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Grid fee per kWh and deducted share per plant."""
    return profiling.fee_ratio_profile(Inputs(spark, root).get("plant_month", [
        "vlr_tusd_brl", "vlr_tusd_descontada_gerador_brl", "qtd_creditos_injetados_kwh"]))


def fee_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Grid fees by accrual month against deduction month."""
    return profiling.fee_month_profile(Inputs(spark, root).get("plant_month", FEE_COLUMNS))


def allocation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Installations and credit shares per plant-month."""
    inp = Inputs(spark, root)
    return profiling.allocation_profile(inp.get("plant_month", ["qtd_creditos_injetados_kwh"]), inp.get(
        "client_month", [*PLANT, "qtd_creditos_recebidos_mes_kwh", "qtd_creditos_faturados_kwh"]))


def validity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plant-months by number of valid rate schedules."""
    inp = Inputs(spark, root)
    return profiling.validity_coverage(inp.get("plant_month", []), inp.get("rate_tier", []))


def tier_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Inversions, gaps, overlaps and bad dates per rate schedule."""
    return profiling.tier_integrity(Inputs(spark, root).get("rate_tier", []))


def validity_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Rate schedules valid at the same time for one generator and utility."""
    return profiling.validity_overlaps(Inputs(spark, root).get("rate_tier", ["status_take_rate"]))


def tier_monotonicity(spark: SparkSession, root: str) -> DataFrame:
    """Tiers whose rate falls as performance rises."""
    return profiling.tier_monotonicity(Inputs(spark, root).get("rate_tier", []))


def tier_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rate schedules with owner, validity, tiers and rate range."""
    return profiling.tier_catalog(Inputs(spark, root).get("rate_tier", ["status_take_rate"]))


def amount_profile(spark: SparkSession, root: str) -> DataFrame:
    """Billings breaking an amount identity, with amount statistics."""
    return profiling.amount_profile(Inputs(spark, root).get("billing", [
        *PAID, "status_faturamento", "vlr_faturamento_brl", "vlr_sem_descontos_brl", "vlr_desconto_temporario_brl",
        "vlr_total_esperado_brl", "vlr_juros_esperado_brl", "vlr_multa_esperada_brl"]))


def payment_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Instruments unpaid, on time or late against their own due date."""
    return profiling.payment_punctuality(Inputs(spark, root).get("payment_instrument", ["dt_pagamento", "dt_vencimento"]))


def instrument_state_profile(spark: SparkSession, root: str) -> DataFrame:
    """Billings by paid, waiting and cancelled instrument counts."""
    inp = Inputs(spark, root)
    return profiling.instrument_state_profile(inp.get("billing", ["status_faturamento"]),
                                              inp.get("payment_instrument", ["status_instrumento"]))


def attribute_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Matching attributes between charges, instruments and billings."""
    inp = Inputs(spark, root)
    return profiling.attribute_agreement(
        inp.get("charge", ["vlr_cobranca_brl", "status_cobranca"]),
        inp.get("billing", ["vlr_faturamento_brl", "status_faturamento", *PAID]),
        inp.get("payment_instrument", ["status_instrumento", *PAID]))


def charge_gmv_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Charge amounts against the official GMV."""
    inp = Inputs(spark, root)
    return profiling.charge_gmv_reconciliation(
        inp.get("charge", ["vlr_cobranca_brl"]), inp.get("client_month", ["vlr_gmv_real_oficial_brl"]))


def payment_date_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Charge payment dates against billing payment dates."""
    inp = Inputs(spark, root)
    return profiling.payment_date_agreement(inp.get("charge", ["dt_pagamento"]), inp.get("billing", ["ts_pagamento"]))


def dependency_check(spark: SparkSession, root: str) -> DataFrame:
    """Ids mapping to more than one installation or place."""
    return profiling.dependency_check(Inputs(spark, root).get("charge", ["id_local", "id_instalacao", "id_faturamento"]))


def association_stability(spark: SparkSession, root: str) -> DataFrame:
    """How often installations change plant, generator or utility."""
    return profiling.association_stability(Inputs(spark, root).get("client_month", ["usina", "gerador", "cod_distribuidora"]))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Partner coverage of the three joins the close depends on."""
    inp = Inputs(spark, root)
    return profiling.join_coverage(
        inp.get("client_month", PLANT), inp.get("plant_month", []), inp.get("charge", []), inp.get("rate_tier", []))


def child_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Plant-months by number of client-months served."""
    inp = Inputs(spark, root)
    return profiling.child_count_histogram(inp.get("plant_month", []), inp.get("client_month", PLANT))


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows added by joining client-months to charges."""
    inp = Inputs(spark, root)
    return profiling.join_fanout(inp.get("client_month", []), inp.get("charge", []))


def edge_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw graph edges per pair of endpoint types."""
    return profiling.edge_type_profile(_raw(spark, root, "finance_relations"))


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Billings by charge, slip and pix out-degree."""
    return profiling.degree_histogram(Inputs(spark, root).get("finance_edge", []))


def orphan_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges with a malformed source or a missing endpoint."""
    inp = Inputs(spark, root)
    return profiling.orphan_edges(*(inp.get(t, []) for t in ("finance_edge", "billing", "charge", "bank_slip", "pix")))


def unlinked_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Entities no graph edge touches."""
    inp = Inputs(spark, root)
    return profiling.unlinked_nodes(*(inp.get(t, []) for t in ("billing", "charge", "bank_slip", "pix", "finance_edge")))


def edge_fk_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Edge billing against the child's own billing id and place."""
    inp = Inputs(spark, root)
    return profiling.edge_fk_consistency(*(inp.get(t, []) for t in ("finance_edge", "charge", "bank_slip", "pix", "billing")))


def fanout_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the older fan-out join predicted from edge degrees."""
    return profiling.fanout_estimate(Inputs(spark, root).get("finance_edge", []))


def _collections(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    inp = Inputs(spark, root)
    totals = ["dt_pagamento", "vlr_total_esperado_brl", "vlr_juros_esperado_brl", "vlr_multa_esperada_brl",
              "vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl"]
    return (inp.get("charge", ["status_cobranca", "dt_pagamento", "ts_cancelamento", "vlr_cobranca_brl",
                               "vlr_sem_descontos_brl", "vlr_desconto_temporario_brl"]),
            inp.get("bank_slip", ["status_boleto", "vlr_boleto_brl", *totals]),
            inp.get("pix", ["status_pix", "vlr_pix_brl", *totals]))


def collection_status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Charges, slips and pix per status."""
    return record_profiles.collection_status_profile(*_collections(spark, root))


def collection_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of charges, slips and pix, with the records that do not add up."""
    return record_profiles.collection_amount_profile(*_collections(spark, root))


def client_status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Client-months per processing stage and status."""
    return record_profiles.client_status_profile(Inputs(spark, root).get("client_month", [
        "etapa_processamento", "status_processamento", "qtd_creditos_faturados_kwh", "vlr_gmv_gerador_brl"]))


def balance_check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Client-months that pass and fail the credit-balance checks."""
    return record_profiles.balance_check_summary(Inputs(spark, root).get("client_month", BALANCES))


def client_schedule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Client-months by number of rate schedules valid for them."""
    inp = Inputs(spark, root)
    return record_profiles.client_schedule_coverage(
        inp.get("client_month", ["gerador", "cod_distribuidora"]), inp.get("rate_tier", TIER_COLUMNS))


# The older cut-off report family --------------------------------------------

ATTEMPT = ["dt_pagamento", "ts_criado_em", *PAID]
CHARGED = ["status_cobranca", "vlr_cobranca_brl", "dt_pagamento", "ts_criado_em"]
BILLED = ["ts_criado_em", "dt_vencimento", "dt_vencimento_original", "vlr_faturamento_brl"]


def best_instrument(spark: SparkSession, root: str) -> DataFrame:
    """One payment instrument per billing, with attempt and payment counts."""
    inp = Inputs(spark, root)
    return cutoff.best_instrument(
        inp.get("finance_edge", []), inp.get("bank_slip", ["status_boleto", "vlr_boleto_brl", *ATTEMPT]),
        inp.get("pix", ["status_pix", "vlr_pix_brl", *ATTEMPT]))


def instrument_events(spark: SparkSession, root: str) -> DataFrame:
    """Every payment attempt of every charged billing (the fan-out source)."""
    inp = Inputs(spark, root)
    return cutoff.instrument_events(
        inp.get("charge", CHARGED), inp.get("billing", BILLED), inp.get("finance_edge", []),
        inp.get("bank_slip", ["status_boleto", *PAID]), inp.get("pix", ["status_pix", *PAID]))


def fanout_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Billings whose reissued instruments multiply legacy rows, worst first."""
    return cutoff.fanout_multiplicity(Inputs(spark, root).get("finance_edge", []))


def fanout_impact(spark: SparkSession, root: str) -> DataFrame:
    """Generator GMV overstated by the fan-out join, per issued charge."""
    inp = Inputs(spark, root)
    return cutoff.fanout_impact(
        inp.get("charge", CHARGED), inp.get("billing", BILLED), inp.get("finance_edge", []),
        inp.get("client_month", [*PLANT, "vlr_gmv_gerador_brl"]))


def tier_pick_latest(spark: SparkSession, root: str) -> DataFrame:
    """One tier per plant-month, latest schedule winning overlaps."""
    inp = Inputs(spark, root)
    return cutoff.tier_pick_latest(inp.plant_performance, inp.get("rate_tier", TIER_COLUMNS))


def reporting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off calendar of the older report."""
    return cutoff.reporting_calendar(Inputs(spark, root).get("charge", ["status_cobranca"]))


def tier_month_expand(spark: SparkSession, root: str) -> DataFrame:
    """Rate tiers repeated for each plant month inside their validity."""
    inp = Inputs(spark, root)
    return cutoff.tier_month_expand(inp.get("rate_tier", []), inp.get("plant_month", []))


def event_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Charges with their installation-month's due-date and payment bounds."""
    inp = Inputs(spark, root)
    return cutoff.event_date_bounds(inp.get("charge", ["dt_pagamento"]), inp.get("billing", ["dt_vencimento"]))


def _cutoff_settlement(inp: Inputs) -> DataFrame:
    return cutoff_audit.settlement_by_cutoff(
        inp.get("charge", ["status_cobranca", "dt_pagamento"]), inp.get("billing", ["ts_criado_em"]),
        inp.get("finance_edge", []), inp.get("bank_slip", PAID), inp.get("pix", PAID), inp.get("client_month", DELIVERY_COLUMNS))


DELIVERY_COLUMNS = ["gerador", "usina", "cod_distribuidora", "vlr_gmv_gerador_brl", "qtd_creditos_faturados_kwh",
                    "qtd_creditos_recebidos_mes_kwh"]


def cutoff_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each plant was charged and paid per report month under the older calendar."""
    return _cutoff_settlement(Inputs(spark, root))


def cutoff_performance(spark: SparkSession, root: str) -> DataFrame:
    """Six delivery ratios per plant-month as the older report measured them."""
    inp = Inputs(spark, root)
    return cutoff_audit.delivery_by_cutoff(inp.plant_month, inp.get("client_month", DELIVERY_COLUMNS), _cutoff_settlement(inp))


def _trusted(inp: Inputs) -> dict:
    return {n: getattr(inp, n) for n in ("charge", "billing", "finance_edge", "bank_slip", "pix", "client_month",
                                         "plant_month", "rate_tier")}


CANDIDATE_MONTH = dt.date(2025, 1, 1)
#: The older reports take the grid fee of this month alone.
FEE_MONTH = dt.date(2025, 1, 1)


def legacy_report(spark: SparkSession, root: str) -> DataFrame:
    """The older cut-off report with its defects kept, over every calendar report month."""
    inp = Inputs(spark, root)
    months = cutoff.calendar_report_months(inp.get("charge", ["status_cobranca"]))
    return cutoff.cutoff_report(_trusted(inp), cutoff.LEGACY, months, FEE_MONTH)


def candidate_report(spark: SparkSession, root: str) -> DataFrame:
    """The older report for one report month with its defects fixed."""
    inp = Inputs(spark, root)
    months = spark.createDataFrame([(CANDIDATE_MONTH,)], "mes_relatorio date")
    return cutoff.cutoff_report(_trusted(inp), cutoff.CANDIDATE, months, CANDIDATE_MONTH)


def corrected_report(spark: SparkSession, root: str) -> DataFrame:
    """The older report over every calendar month with the money fixes applied."""
    inp = Inputs(spark, root)
    months = cutoff.calendar_report_months(inp.get("charge", ["status_cobranca"]))
    return cutoff.cutoff_report(_trusted(inp), cutoff.CORRECTED, months, FEE_MONTH)


# Landed snapshots and raw loading -----------------------------------------

LOAD_TIME = dt.datetime(2026, 1, 20, 3, 10, tzinfo=dt.timezone.utc)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_snapshots")


def land_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed files and register each valid content once under its hash."""
    from settlr.sources import snapshots

    base = work_dir(spark, "landing")
    return snapshots.land_source_files(spark, _landed(spark, root), f"{base}/objects", f"{base}/manifest")


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """User tables and declared columns of every landed snapshot."""
    from settlr.sources import snapshots

    return snapshots.snapshot_catalog(_landed(spark, root))


def catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw type per declared column and names the raw tables cannot hold."""
    from settlr.sources import snapshots

    cat = snapshots.snapshot_catalog(_landed(spark, root))
    return snapshots.catalog_audit(cat)


def raw_type_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot values that cannot be coerced to their raw type."""
    from settlr.sources import snapshots

    return snapshots.raw_type_coercion(_landed(spark, root))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every valid snapshot's tables into typed raw tables, verifying counts."""
    from settlr.sources import snapshots

    return snapshots.load_raw_tables(spark, _landed(spark, root), work_dir(spark, "raw"), LOAD_TIME)


def landing_close_run(spark: SparkSession, root: str) -> DataFrame:
    """Landed source databases registered, loaded and closed; returns the published report."""
    from settlr.plans.landed_close import run_landed_close

    return run_landed_close(spark, read_table(spark, root, "landed_databases"), work_dir(spark, "landed-close"), AS_OF,
                            PROCESSED_AT)


def ndjson_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Raw billings exported as JSON lines and read back with their schema."""
    from settlr.sources import ndjson

    return ndjson.ndjson_roundtrip(spark, read_table(spark, root, "finance_billings"),
                                   f"{work_dir(spark, 'ndjson')}/finance_billings")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, nullability and row counts of the raw tables."""
    return profiling.table_inventory(read_raw(spark, root))


def stream_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Register landed files as a stream (run until caught up); return the manifest."""
    from settlr.streaming import landing

    base = work_dir(spark, "landing-stream")
    schema = _landed(spark, root).schema
    arriving = (spark.readStream.schema(schema).option("pathGlobFilter", "landed_snapshots.parquet")
                .option("maxFilesPerTrigger", 1).parquet(root))
    query = landing.start_landing_stream(spark, arriving, f"{base}/objects", f"{base}/log", f"{base}/checkpoint",
                                         available_now=True)
    query.awaitTermination()
    return landing.manifest(spark, f"{base}/log")

