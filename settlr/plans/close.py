"""The monthly close: raw tables to the published report, in dependency order.

Every intermediate table is stored with an all-or-nothing replacement and read
back before the next step, so each is computed once and a stop at any step
leaves every table either as it was or fully replaced.  The report is
insert-only, so rerunning after a stop or after success adds only plant keys
not yet published and never changes a published row.

Closes that follow each other load by load rewrite only the rows that the new load
changes, up to the client billing; the tables per plant are summed up anew each time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlr.operators.joins import rows_of
from settlr.plans import billing, controls, performance, report, trusted
from settlr.sinks.tables import full_refresh, materialize, read_table, replace_rows


def run_monthly_close(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    as_of: dt.date,
    processed_at: dt.datetime,
    view_prefix: str | None = None,
) -> DataFrame:
    """Run the whole close into table folders under ``root``; return the report.

    With ``view_prefix``, the published report and its reader-facing
    presentation are also exposed as session views ``<prefix>monthly_report``
    and ``<prefix>report_presentation``.
    """

    return _publish(spark, _build_tables(spark, raw, root), root, as_of, processed_at, view_prefix)


def _build_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the trusted tables, the payment instruments and the client billing, and read them back."""
    t = {}
    for name, (build, source) in trusted.BUILDERS.items():
        t[name] = full_refresh(spark, build(raw[source]), f"{root}/{name}", trusted.SPECS[name])
    t["payment_instrument"] = full_refresh(
        spark,
        trusted.payment_instruments(t["bank_slip"], t["pix"], t["finance_edge"]),
        f"{root}/payment_instrument",
        trusted.PAYMENT_INSTRUMENT,
    )
    t["client_billing"] = full_refresh(
        spark,
        billing.client_billing(t["client_month"], t["charge"], t["billing"], t["payment_instrument"]),
        f"{root}/client_billing",
        billing.CLIENT_BILLING,
    )
    return t


def _update_tables(
    spark: SparkSession, old: dict[str, DataFrame], load: dict[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """The tables of :func:`_build_tables` after one more load, of which ``load`` has the raw rows.

    ``old`` has the tables before it.  A row of the newest load replaces the one with its key.
    What depends on such a row is computed anew from all that it is made of: the
    instruments of new slips, pix and edges, and the client-months whose own row, charge,
    billing or instruments changed, by what they were linked to before and are linked to now.
    """
    new, t = {}, {}
    for name, (build, source) in trusted.BUILDERS.items():
        spec = trusted.SPECS[name]
        new[name] = full_refresh(spark, build(load[source]), f"{root}/changes/{name}", spec)
        t[name] = replace_rows(spark, new[name], f"{root}/{name}", spec)

    nodes = new["bank_slip"].select("id_grafo_boleto").union(new["finance_edge"].select("id_grafo_destino"))
    slips = rows_of(t["bank_slip"], nodes, ["id_grafo_boleto"])
    edges = rows_of(t["finance_edge"], nodes.withColumnRenamed("id_grafo_boleto", "id_grafo_destino"), ["id_grafo_destino"])
    spec = trusted.PAYMENT_INSTRUMENT
    paid = full_refresh(
        spark, trusted.payment_instruments(slips, new["pix"], edges), f"{root}/changes/payment_instrument", spec)
    t["payment_instrument"] = replace_rows(spark, paid, f"{root}/payment_instrument", spec)

    by_billing, by_month = ["id_faturamento"], ["id_instalacao", "dt_mes_referencia"]
    billings = reduce(DataFrame.union, [
        df.select(*by_billing) for df in (new["billing"], paid, rows_of(old["payment_instrument"], paid, spec.keys))])
    months = reduce(DataFrame.union, [df.select(*by_month) for df in (
        new["client_month"], new["charge"], rows_of(old["charge"], new["charge"], trusted.CHARGE.keys),
        rows_of(t["charge"], billings, by_billing))])
    months = materialize(months.distinct(), "changed-months")
    charges = materialize(rows_of(t["charge"], months, by_month), "changed-charges")
    changed = billing.client_billing(
        rows_of(t["client_month"], months, by_month), charges,
        *[rows_of(t[name], charges, by_billing) for name in ("billing", "payment_instrument")])
    changed = full_refresh(spark, changed, f"{root}/changes/client_billing", billing.CLIENT_BILLING)
    t["client_billing"] = replace_rows(spark, changed, f"{root}/client_billing", billing.CLIENT_BILLING)
    return t


def _publish(
    spark: SparkSession,
    t: dict[str, DataFrame],
    root: str,
    as_of: dt.date,
    processed_at: dt.datetime,
    view_prefix: str | None = None,
) -> DataFrame:
    """Store the ledger and the plant performance, then add the newly closed months to the report."""
    cb = t["client_billing"]
    full_refresh(spark, billing.settlement_ledger(cb), f"{root}/settlement_ledger", billing.SETTLEMENT_LEDGER)
    perf = full_refresh(
        spark,
        performance.plant_performance(t["plant_month"], t["client_month"], cb, as_of),
        f"{root}/plant_performance",
        performance.PLANT_PERFORMANCE,
    )
    rows = report.report_rows(perf, t["rate_tier"], t["plant_month"], processed_at)
    published = report.publish_monthly_report(spark, rows, f"{root}/monthly_report")
    if view_prefix is not None:
        published.createOrReplaceTempView(f"{view_prefix}monthly_report")
        report.report_presentation(published).createOrReplaceTempView(f"{view_prefix}report_presentation")
    return published


#: Tables are built anew once the rows loaded since they last were exceed this share of all rows.
REBUILD_SHARE = 0.1


def run_successive_closes(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Run the whole close once per load, oldest first, each on the rows known by then.

    A load is one ingestion time over all raw tables; its UTC date is the close date and its
    time the processing time, so each published row tells by ``carga`` which load published it.
    A published row never changes.  After a stop or a failed close, all loads can be run
    again: those that published add nothing.
    """
    loads = reduce(DataFrame.unionByName, [
        table.groupBy(F.unix_micros("_ingested_at").alias("at")).agg(F.count("*").alias("n")) for table in raw.values()])
    published, tables, known, since = None, None, 0, 0
    for at, n in sorted(map(tuple, loads.groupBy("at").agg(F.sum("n")).collect())):
        time = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=at)
        known, since = known + n, since + n
        if tables is None or since > REBUILD_SHARE * known:
            rows = {name: table.where(F.col("_ingested_at") <= F.lit(time)) for name, table in raw.items()}
            tables, since = _build_tables(spark, rows, root), 0
        else:
            rows = {name: table.where(F.col("_ingested_at") == F.lit(time)) for name, table in raw.items()}
            tables = _update_tables(spark, tables, rows, root)
        published = _publish(spark, tables, root, time.date(), time)
    if published is None:
        raise ValueError("the raw tables hold no load")
    return published.withColumn("carga", F.col("processado_em"))


def validate_close(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """One verdict per control over the tables that a close stored under ``root``."""
    def stored(name: str, spec) -> DataFrame:
        return read_table(spark, f"{root}/{name}", spec)

    clients, plants, tiers = (stored(n, trusted.SPECS[n]) for n in ("client_month", "plant_month", "rate_tier"))
    billed = stored("client_billing", billing.CLIENT_BILLING)
    ledger = stored("settlement_ledger", billing.SETTLEMENT_LEDGER)
    closed = report.closed_rows(stored("plant_performance", performance.PLANT_PERFORMANCE))
    published = stored("monthly_report", report.MONTHLY_REPORT)
    violations = {
        "chave_cliente_mes": controls.check_unique_grain(clients, trusted.CLIENT_MONTH.keys),
        "chave_relatorio": controls.check_unique_grain(published, performance.PLANT_KEY),
        "faixa_take_rate": report.tier_coverage(closed, tiers).filter("violacao"),
        "coerencia_flags": controls.check_flag_coherence(billed),
        "decomposicao_liquidado": controls.check_decomposition(billed),
        "razao_vs_detalhe": controls.check_ledger_vs_detail(billed, ledger),
        "maturidade": controls.check_maturity(published, as_of),
        "formulas_repasse": controls.check_payout_formulas(published),
        "mes_desconto_tusd": controls.check_deduction_month(published, plants),
    }
    verdicts = None
    for name, rows in violations.items():
        n = F.count("*")
        one = rows.agg(n.alias("qtd_violacoes"), (n == 0).alias("aprovado")).select(F.lit(name).alias("controle"), "*")
        verdicts = one if verdicts is None else verdicts.unionByName(one)
    return verdicts
