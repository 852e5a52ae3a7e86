"""Profiling and data-quality analytics over the raw and trusted tables.

Each operator answers one recurring question about a table (keys, NULLs,
parseability, identities, distributions, joins, graph shape) with as few passes
as possible: per-column questions are one fused aggregate turned into rows, and
per-key questions are a grouped aggregate, pre-aggregated before any join so a
hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from settlr.functions.cleanse import parse_date, parse_timestamp, trim_ws, utc_date
from settlr.functions.types import MONEY, NARROW, OUT, div, money, mul, nz
from settlr.operators.joins import bounded_broadcast
from settlr.plans.performance import PLANT_KEY

TIER_MAX_ROWS = 200_000


def _unpivot(row_df: DataFrame, items: Sequence[str], fields: Sequence[str], item_col: str = "item") -> DataFrame:
    """Turn a one-row frame with columns ``<field>__<i>`` into one row per item."""
    parts = []
    for i, name in enumerate(items):
        parts.append(F.struct(F.lit(name).alias(item_col), *[F.col(f"{f}__{i}").alias(f) for f in fields]))
    return row_df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def _any_null(cols: Sequence[str]) -> Column:
    c = F.lit(False)
    for x in cols:
        c = c | F.col(x).isNull()
    return c


# Keys, NULLs and parseability ------------------------------------------------

CHARGE_KEY_ITEMS = [
    "charge_id", "source", "billing_id", "disco_consumer_unit_id", "reference_month", "subscription_id",
    "billing_plan_id", "disco_consumer_unit_id+reference_month", "subscription_id+reference_month",
    "billing_plan_id+reference_month",
]


def key_profile(df: DataFrame, items: Sequence[str] = CHARGE_KEY_ITEMS) -> DataFrame:
    """Rows, NULL rows and distinct non-NULL values per column or column combination."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, item in enumerate(items):
        cols = item.split("+")
        aggs.append(F.count_if(_any_null(cols)).alias(f"qtd_nulos__{i}"))
        aggs.append(F.count_distinct(*[F.col(c) for c in cols]).alias(f"qtd_distintos__{i}"))
    wide = df.agg(*aggs)
    for i in range(len(items)):
        wide = wide.withColumn(f"qtd_linhas__{i}", F.col("n"))
    out = _unpivot(wide, items, ["qtd_linhas", "qtd_nulos", "qtd_distintos"])
    return out.withColumn("unico", F.col("qtd_distintos") == F.col("qtd_linhas"))


EDGE_KEY_ITEMS = ["source", "target", "source+target"]


def approx_key_profile(df: DataFrame, items: Sequence[str] = EDGE_KEY_ITEMS, log_entries: int = 13) -> DataFrame:
    """Exact rows and NULLs, sketched distinct counts, in one pass.

    The sketch keeps ``2 ** log_entries`` hashes: below that many distinct values it is
    exact, above it is off by about one part in the root of that number.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, item in enumerate(items):
        cols = item.split("+")
        key = F.when(~_any_null(cols), F.to_json(F.array(*[F.col(c).cast("string") for c in cols])))
        aggs.append(F.count_if(_any_null(cols)).alias(f"qtd_nulos__{i}"))
        aggs.append(F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(key, log_entries)), F.lit(0)).cast("double").alias(
            f"qtd_distintos_aprox__{i}"))
    wide = df.agg(*aggs).withColumns({f"qtd_linhas__{i}": F.col("n") for i in range(len(items))})
    return _unpivot(wide, items, ["qtd_linhas", "qtd_nulos", "qtd_distintos_aprox"])


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage (2 places, half away from zero) of every column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(F.col(c).isNull()).alias(f"qtd_nulos__{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    for i in range(len(cols)):
        wide = wide.withColumn(f"position__{i}", F.lit(i + 1).cast("bigint")).withColumn(f"n__{i}", F.col("n"))
    out = _unpivot(wide, cols, ["position", "qtd_nulos", "n"], "column_name")
    pct = F.round(F.col("qtd_nulos").cast(DecimalType(20, 0)) * F.lit(100) / F.nullif(F.col("n"), F.lit(0)), 2)
    return out.select("position", "column_name", "qtd_nulos", pct.cast("double").alias("perc_nulos"))


BILLING_DATE_COLUMNS = {
    "create_at": "timestamp",
    "due_date": "date",
    "original_due_date": "date",
    "billing_payment_date": "timestamp",
    "cancelled_at": "timestamp",
    "ingestion_time": "timestamp",
}


def _parsed(c: str, kind: str) -> Column:
    return parse_date(c) if kind == "date" else parse_timestamp(c)


def completeness_profile(df: DataFrame, rules: dict[str, str] = BILLING_DATE_COLUMNS) -> DataFrame:
    """NULL, blank, unparseable and valid counts per chosen text column."""
    aggs = []
    for i, (c, kind) in enumerate(rules.items()):
        blank = F.col(c).isNotNull() & (trim_ws(c) == "")
        valid = _parsed(c, kind).isNotNull()
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"qtd_nulos__{i}"),
            F.count_if(blank).alias(f"qtd_vazios__{i}"),
            F.count_if(F.col(c).isNotNull() & (trim_ws(c) != "") & ~valid).alias(f"qtd_invalidos__{i}"),
            F.count_if(valid).alias(f"qtd_validos__{i}"),
        ]
    return _unpivot(df.agg(*aggs), list(rules), ["qtd_nulos", "qtd_vazios", "qtd_invalidos", "qtd_validos"], "column_name")


def id_rule(df: DataFrame, name: str, left: Column, right: Column, parts: Sequence[Column]) -> DataFrame:
    """One derivability rule: rows, NULL rows, equal and different rows."""
    nulls = F.lit(False)
    for p in parts:
        nulls = nulls | p.isNull()
    return df.agg(
        F.count(F.lit(1)).alias("qtd_linhas"),
        F.count_if(nulls).alias("qtd_nulos"),
        F.count_if(~nulls & (left == right)).alias("qtd_iguais"),
        F.count_if(~nulls & (left != right)).alias("qtd_diferentes"),
    ).select(F.lit(name).alias("regra"), "*")


def id_derivability(charges: DataFrame, billings: DataFrame, slips: DataFrame, pix: DataFrame) -> DataFrame:
    """Ids equal to a concatenation of other fields of the same raw row, rule by rule."""
    c = F.col
    rules = [
        id_rule(charges, "charge_source", c("source"), F.concat(F.lit("charge#"), c("charge_id")), [c("source"), c("charge_id")]),
        id_rule(charges, "charge_billing_id", c("billing_id"),
                F.concat(c("billing_plan_id"), F.lit("#"), c("reference_month")),
                [c("billing_id"), c("billing_plan_id"), c("reference_month")]),
        id_rule(billings, "billing_source", c("source"), F.concat(F.lit("billing#"), c("billing_id")), [c("source"), c("billing_id")]),
        id_rule(slips, "boleto_source", c("source"), F.concat(F.lit("boleto#"), c("bank_slip_id").cast("string")),
                [c("source"), c("bank_slip_id")]),
        id_rule(pix, "pix_tx_id", c("tx_id"), c("pix_id"), [c("tx_id"), c("pix_id")]),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def time_range_profile(df: DataFrame, rules: dict[str, str] = BILLING_DATE_COLUMNS) -> DataFrame:
    """First and last parsed value per text date column, loads, ingestion before creation."""
    def as_ts(c, kind):
        if kind == "date":
            return F.when(parse_date(c).isNotNull(), F.concat(trim_ws(c), F.lit(" 00:00:00Z")).try_cast("timestamp"))
        return parse_timestamp(c)

    aggs = [
        F.count_distinct("_ingested_at").alias("qtd_cargas"),
        F.count_if(parse_timestamp("ingestion_time") < parse_timestamp("create_at")).alias("qtd_ingestao_antes_criacao"),
    ]
    for i, (c, kind) in enumerate(rules.items()):
        v = as_ts(c, kind)
        aggs += [F.min(v).alias(f"primeiro__{i}"), F.max(v).alias(f"ultimo__{i}"), F.count(v).alias(f"qtd_validos__{i}")]
    wide = df.agg(*aggs)
    for i in range(len(rules)):
        wide = wide.withColumn(f"qtd_cargas__{i}", F.col("qtd_cargas")).withColumn(
            f"qtd_ingestao_antes_criacao__{i}", F.col("qtd_ingestao_antes_criacao"))
    return _unpivot(wide, list(rules), ["primeiro", "ultimo", "qtd_validos", "qtd_cargas", "qtd_ingestao_antes_criacao"],
                    "column_name")


# Volumes and categories ------------------------------------------------------

def monthly_volume(charges: DataFrame) -> DataFrame:
    """Per accrual month: charges, installations, paid and waiting counts, amount."""
    return charges.groupBy("dt_mes_referencia").agg(
        F.count(F.lit(1)).alias("qtd_cobrancas"),
        F.count_distinct("id_instalacao").alias("qtd_instalacoes"),
        F.count_if(F.col("status_cobranca") == "paid").alias("qtd_pagas"),
        F.count_if(F.col("status_cobranca") == "waitingPayment").alias("qtd_aguardando"),
        F.sum(nz(F.col("vlr_cobranca_brl"))).cast(OUT).alias("vlr_cobranca_brl"),
    )


def status_profile(billings: DataFrame) -> DataFrame:
    """Per billing status: missing payment facts, zero amounts, moved due dates, amount."""
    moved = F.col("dt_vencimento").isNotNull() & F.col("dt_vencimento_original").isNotNull() & (
        F.col("dt_vencimento") != F.col("dt_vencimento_original"))
    return billings.groupBy("status_faturamento").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count_if(F.col("ts_pagamento").isNull()).alias("qtd_sem_pagamento"),
        F.count_if(F.col("vlr_total_pago_brl").isNull()).alias("qtd_sem_total_pago"),
        F.count_if(F.col("vlr_faturamento_brl") == 0).alias("qtd_valor_zero"),
        F.count_if(moved).alias("qtd_vencimento_alterado"),
        F.sum(nz(F.col("vlr_faturamento_brl"))).cast(OUT).alias("vlr_faturamento_brl"),
    )


def category_profile(
    df: DataFrame,
    dims: Sequence[str] = ("produto", "tipo_provedor_cobranca", "tipo_cobranca", "tipo_assinante"),
    amount: str = "vlr_cobranca_brl",
) -> DataFrame:
    """Frequency and amount of each combination of category values."""
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("qtd"), F.sum(nz(F.col(amount))).cast(OUT).alias(amount)
    )


def reschedule_profile(billings: DataFrame) -> DataFrame:
    """Billings by number of reschedules against whether the due date moved."""
    both = F.col("dt_vencimento").isNotNull() & F.col("dt_vencimento_original").isNotNull()
    same = F.when(both, F.col("dt_vencimento") == F.col("dt_vencimento_original"))
    return billings.groupBy("qtd_reagendamentos", same.alias("vencimento_igual")).agg(
        F.count(F.lit(1)).alias("qtd"), F.sum(nz(F.col("vlr_faturamento_brl"))).cast(OUT).alias("vlr_faturamento_brl")
    )


# Keyword families found in exception notes (lower-case substrings, accents kept).
KEYWORD_FAMILIES = ["baixa renda", "ajuste", "compensa", "leitura", "titularidade", "migrad"]


def keyword_families(clients: DataFrame, raw_clients: DataFrame, families: Sequence[str] = KEYWORD_FAMILIES) -> DataFrame:
    """Overlapping keyword counts in notes, distinct notes and raw placeholders."""
    text = F.lower(F.col("txt_excecoes"))
    wide = clients.agg(
        *[F.count_if(text.contains(f)).alias(f"qtd__{i}") for i, f in enumerate(families)],
        F.count_distinct("txt_excecoes").alias(f"qtd__{len(families)}"),
    )
    placeholder = raw_clients.agg(F.count_if(trim_ws("excecoes") == "-").alias("qtd")).select(
        F.lit("placeholder").alias("familia"), "qtd")
    return _unpivot(wide, [*families, "textos_distintos"], ["qtd"], "familia").unionByName(placeholder)


# Client-month balances and pricing ----------------------------------------

def balance_continuity(clients: DataFrame, tol: float = 0.000001) -> DataFrame:
    """Opening balance against the previous month's closing balance.

    A window per installation (at most one row per month, so partitions stay
    small) finds the predecessor; only one exactly one month earlier counts.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy("id_instalacao").orderBy("dt_mes_referencia")
    prev = clients.select(
        "id_instalacao", "dt_mes_referencia", "saldo_bop_kwh",
        F.lag("dt_mes_referencia").over(w).alias("prev_month"),
        F.lag("saldo_eop_kwh").over(w).alias("saldo_eop_anterior"),
    )
    diff = money(F.col("saldo_bop_kwh")) - money(F.col("saldo_eop_anterior"))
    return prev.filter(
        (F.col("prev_month") == F.add_months("dt_mes_referencia", -1))
        & F.col("saldo_bop_kwh").isNotNull() & F.col("saldo_eop_anterior").isNotNull()
        & (F.abs(diff) > F.lit(tol).cast("decimal(12,9)"))
    ).select("id_instalacao", "dt_mes_referencia", "saldo_bop_kwh", "saldo_eop_anterior", diff.cast(OUT).alias("diferenca"))


def balance_gaps() -> tuple[Column, Column]:
    """Closing balance less what the movements make it, and billed credits less offset ones."""
    c = lambda n: money(F.col(n))
    balance = money(c("saldo_eop_kwh") - money(c("saldo_bop_kwh") + c("qtd_creditos_recebidos_mes_kwh")
                                          + c("qtd_creditos_recebidos_meses_anteriores_kwh")
                                          - c("qtd_creditos_compensados_mes_kwh")
                                          - c("qtd_creditos_compensados_meses_anteriores_kwh")))
    billed = money(c("qtd_creditos_faturados_kwh") - money(c("qtd_creditos_compensados_mes_kwh")
                                                       + c("qtd_creditos_compensados_meses_anteriores_kwh")))
    return balance, billed


def balance_reconciliation(clients: DataFrame, tol: float = 0.02) -> DataFrame:
    """Client-months whose credit balance or billed credits do not reconcile, worst first."""
    c = lambda n: money(F.col(n))
    ds, dfat = balance_gaps()
    t = F.lit(tol).cast("decimal(10,6)")
    neg = (F.coalesce(F.col("qtd_creditos_compensados_mes_kwh") < 0, F.lit(False))
           | F.coalesce(F.col("qtd_creditos_compensados_meses_anteriores_kwh") < 0, F.lit(False)))
    churn = F.coalesce(
        F.col("qtd_churn_kwh").isNotNull() & (F.col("qtd_churn_kwh") != 0)
        & (F.abs(money(c("qtd_churn_kwh") - c("saldo_eop_kwh"))) > F.lit(0.000001).cast("decimal(12,9)")),
        F.lit(False),
    )
    out = clients.select(
        "id_instalacao", "dt_mes_referencia", ds.alias("diferenca_saldo"), dfat.alias("diferenca_faturamento"),
        neg.alias("compensacao_negativa"), churn.alias("churn_diferente"),
    )
    bad = (F.coalesce(F.abs(F.col("diferenca_saldo")) > t, F.lit(False))
           | F.coalesce(F.abs(F.col("diferenca_faturamento")) > t, F.lit(False))
           | F.col("compensacao_negativa") | F.col("churn_diferente"))
    worst = F.greatest(F.abs(F.col("diferenca_saldo")), F.abs(F.col("diferenca_faturamento")))
    return out.filter(bad).orderBy(worst.desc_nulls_last(), "id_instalacao", "dt_mes_referencia").select(
        "id_instalacao", "dt_mes_referencia", F.col("diferenca_saldo").cast(OUT), F.col("diferenca_faturamento").cast(OUT),
        "compensacao_negativa", "churn_diferente",
    )


RATE_EXACT = DecimalType(12, 9)


def pricing_reconciliation(clients: DataFrame, tol_unit: float = 0.000001, tol_money: float = 0.02) -> DataFrame:
    """Recomputed unit discount, both GMVs and the platform margin; exceptions only.

    Per-kWh rates are narrowed to ``decimal(12,9)`` so their products stay exact
    (scale 18); each recomputed amount is rounded once, to 9 places.  Where a rate or an
    amount does not fit, every product is rounded instead.
    """
    def r(n):
        return F.col(n).try_cast(RATE_EXACT)

    def m(n):
        return money(F.col(n))

    tariff, pis, icms = r("vlr_tarifa_saida_brl_por_kwh"), r("vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh"), r(
        "vlr_icms_nao_compensado_plataforma_brl_por_kwh")
    billed = m("qtd_creditos_faturados_kwh")
    d_desc = money(m("vlr_desconto_gerador_brl_por_kwh") - F.coalesce(
        F.round(tariff * r("perc_desconto_gerador"), 9).cast(MONEY),
        mul(F.col("vlr_tarifa_saida_brl_por_kwh"), F.col("perc_desconto_gerador"))))
    unit_real = tariff * (F.lit(1) - r("perc_desconto_cliente")) - pis - icms
    unit_gen = tariff - r("vlr_desconto_gerador_brl_por_kwh") - pis - icms
    wide_tariff, wide_taxes = m("vlr_tarifa_saida_brl_por_kwh"), money(
        m("vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh") + m("vlr_icms_nao_compensado_plataforma_brl_por_kwh"))
    wide_real = mul(wide_tariff, F.lit(1) - m("perc_desconto_cliente")) - wide_taxes
    wide_gen = wide_tariff - m("vlr_desconto_gerador_brl_por_kwh") - wide_taxes

    def amount(unit, wide_unit):
        return F.coalesce(F.round(billed.try_cast(NARROW) * unit, 9).cast(MONEY), mul(billed, wide_unit))

    has_billed = F.coalesce(billed > 0, F.lit(False))
    d_real = F.when(has_billed, money(m("vlr_gmv_real_oficial_brl") - amount(unit_real, wide_real)))
    d_gen = F.when(has_billed, money(m("vlr_gmv_gerador_brl") - money(amount(unit_gen, wide_gen)
                                                                    + m("vlr_ajuste_custo_disponibilidade_gerador_brl"))))
    d_take = F.when(has_billed, money(m("vlr_take_rate_plataforma_brl") - money(m("vlr_gmv_real_oficial_brl")
                                                                              - m("vlr_gmv_gerador_brl"))))
    out = clients.select("id_instalacao", "dt_mes_referencia", d_desc.alias("diff_desconto"), d_real.alias("diff_gmv_real"),
                         d_gen.alias("diff_gmv_gerador"), d_take.alias("diff_take_rate"))
    tu, tm = F.lit(tol_unit).cast("decimal(12,9)"), F.lit(tol_money).cast("decimal(10,6)")
    bad = (F.coalesce(F.abs(F.col("diff_desconto")) > tu, F.lit(False))
           | F.coalesce(F.abs(F.col("diff_gmv_real")) > tm, F.lit(False))
           | F.coalesce(F.abs(F.col("diff_gmv_gerador")) > tm, F.lit(False))
           | F.coalesce(F.abs(F.col("diff_take_rate")) > tm, F.lit(False)))
    return out.filter(bad).select("id_instalacao", "dt_mes_referencia",
                                  *[F.col(x).cast(OUT) for x in ("diff_desconto", "diff_gmv_real", "diff_gmv_gerador", "diff_take_rate")])


# Plants, fees and tiers --------------------------------------------------------

PLANT = ["gerador", "usina", "cod_distribuidora"]


def generation_comparison(plants: DataFrame) -> DataFrame:
    """Actual against injected against contracted generation per plant."""
    act, inj = F.col("qtd_geracao_realizada_gerador_kwh"), F.col("qtd_creditos_injetados_kwh")
    g = plants.groupBy(*PLANT).agg(
        F.count(F.lit(1)).alias("qtd_meses"),
        F.count_if(act > inj).alias("qtd_acima"),
        F.count_if(act < inj).alias("qtd_abaixo"),
        F.count_if(act == inj).alias("qtd_igual"),
        F.sum(nz(inj)).alias("soma_injetado"),
        F.sum(nz(act)).alias("soma_realizado"),
        F.sum(nz(F.col("qtd_geracao_prevista_contrato_kwh"))).alias("soma_contratado"),
    )
    return g.select(
        *PLANT, "qtd_meses", "qtd_acima", "qtd_abaixo", "qtd_igual",
        F.col("soma_injetado").cast(OUT), F.col("soma_realizado").cast(OUT), F.col("soma_contratado").cast(OUT),
        money(money(F.col("soma_realizado")) - money(F.col("soma_injetado"))).cast(OUT).alias("gap_realizado_injetado"),
        div(F.col("soma_injetado"), F.col("soma_contratado")).cast(OUT).alias("perc_injetado_contratado"),
    )


def fee_ratio_profile(plants: DataFrame) -> DataFrame:
    """Fee per injected kWh and deducted share of the fee, per plant, with ranges."""
    per = div(F.col("vlr_tusd_brl"), F.col("qtd_creditos_injetados_kwh"))
    share = div(F.col("vlr_tusd_descontada_gerador_brl"), F.col("vlr_tusd_brl"))
    same = F.abs(money(money(F.col("vlr_tusd_descontada_gerador_brl")) - money(F.col("vlr_tusd_brl")))) <= F.lit(0.01).cast("decimal(4,2)")
    return plants.groupBy(*PLANT).agg(
        F.count(F.lit(1)).alias("qtd_meses"),
        F.min(per).cast(OUT).alias("tusd_por_kwh_min"),
        F.max(per).cast(OUT).alias("tusd_por_kwh_max"),
        F.min(share).cast(OUT).alias("parcela_descontada_min"),
        F.max(share).cast(OUT).alias("parcela_descontada_max"),
        F.count_if(same).alias("qtd_descontada_igual"),
    )


def fee_month_profile(plants: DataFrame) -> DataFrame:
    """Fees by accrual month against deduction month, per generator."""
    m, p = F.col("dt_mes_desconto_tusd_gerador"), F.col("dt_mes_referencia")
    rel = F.when(m.isNull(), "sem_mes").when(m == p, "mesmo_mes").otherwise("deslocado")
    return plants.groupBy("gerador", "dt_mes_referencia", "dt_mes_desconto_tusd_gerador").agg(
        F.first(rel).alias("relacao"),
        F.count(F.lit(1)).alias("qtd"),
        F.sum(nz(F.col("vlr_tusd_descontada_gerador_brl"))).cast(OUT).alias("vlr_tusd_descontada"),
    ).select("gerador", "dt_mes_referencia", "dt_mes_desconto_tusd_gerador", "relacao", "qtd", "vlr_tusd_descontada")


def _client_counts(clients: DataFrame) -> DataFrame:
    return clients.groupBy(*PLANT_KEY).agg(
        F.count("id_instalacao").alias("n_clients"),
        F.sum(money(F.col("qtd_creditos_recebidos_mes_kwh"))).alias("recebidos"),
        F.sum(money(F.col("qtd_creditos_faturados_kwh"))).alias("faturados"),
    )


def allocation_profile(plants: DataFrame, clients: DataFrame) -> DataFrame:
    """Installations served and shares of injected credits received and billed, per plant-month."""
    j = plants.select(*PLANT_KEY, "qtd_creditos_injetados_kwh").join(_client_counts(clients), PLANT_KEY, "left")
    rec, fat = nz(F.col("recebidos")), nz(F.col("faturados"))
    return j.select(
        *PLANT_KEY,
        F.coalesce(F.col("n_clients"), F.lit(0)).alias("qtd_instalacoes"),
        rec.cast(OUT).alias("recebidos_kwh"), fat.cast(OUT).alias("faturados_kwh"),
        div(rec, F.col("qtd_creditos_injetados_kwh")).cast(OUT).alias("perc_recebidos_injetados"),
        div(fat, rec).cast(OUT).alias("perc_faturados_recebidos"),
    )


def child_count_histogram(parents: DataFrame, children: DataFrame, keys: Sequence[str] = PLANT_KEY) -> DataFrame:
    """Parents by their number of children, including parents with none."""
    counts = children.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    j = parents.select(*keys).join(counts, list(keys), "left")
    return j.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("qtd_filhos")).agg(
        F.count(F.lit(1)).alias("qtd_pais"))


def valid_schedules(months: DataFrame, schedules: DataFrame) -> DataFrame:
    """Adds ``schedules``, how many are valid, to ``months(gerador, cod_distribuidora, dt_mes_referencia, n)``.

    Each validity (``schedule, gerador, cod_distribuidora, dt_inicio_vigencia, dt_fim_vigencia``) adds one from its
    first day and takes it back after its last; a running total per producer and utility gives the number in force.
    Validities of one schedule that overlap count once.
    """
    owner = ["gerador", "cod_distribuidora"]
    before = Window.partitionBy(*owner, "schedule").orderBy("dt_inicio_vigencia", "dt_fim_vigencia").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.greatest("dt_inicio_vigencia", F.date_add(F.max("dt_fim_vigencia").over(before), 1))
    spans = (schedules.dropna(subset=owner).filter("dt_inicio_vigencia <= dt_fim_vigencia").distinct()
             .withColumn("start", start).filter("start <= dt_fim_vigencia"))
    steps = spans.select(*owner, F.inline(F.array(
        F.struct(F.col("start").alias("dt_mes_referencia"), F.lit(1).alias("step")),
        F.struct(F.date_add("dt_fim_vigencia", 1).alias("dt_mes_referencia"), F.lit(-1).alias("step")))))
    days = months.unionByName(steps, allowMissingColumns=True).groupBy(*owner, "dt_mes_referencia").agg(
        F.sum("n").alias("n"), F.sum("step").alias("step"))
    so_far = Window.partitionBy(*owner).orderBy("dt_mes_referencia").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("schedules", F.coalesce(F.sum("step").over(so_far), F.lit(0)).cast("bigint")).filter(
        "n is not null").drop("step")


def validity_coverage(plants: DataFrame, tiers: DataFrame) -> DataFrame:
    """Plant-months by number of rate schedules valid for them."""
    months = plants.select(*PLANT_KEY).distinct().groupBy("gerador", "cod_distribuidora", "dt_mes_referencia").agg(
        F.count("*").alias("n"))
    found = valid_schedules(months, tiers.select(
        F.col("id_take_rate").alias("schedule"), "gerador", "cod_distribuidora", "dt_inicio_vigencia", "dt_fim_vigencia"))
    return found.groupBy(F.col("schedules").alias("qtd_tabelas")).agg(F.sum("n").alias("qtd_meses_usina"))


def _tier_window():
    return Window.partitionBy("id_take_rate").orderBy("perc_desempenho_min")


def tier_integrity(tiers: DataFrame) -> DataFrame:
    """Per schedule: tiers, span, inverted tiers, gaps and overlaps, bad dates."""
    prev_max = F.lag("perc_desempenho_max").over(_tier_window())
    t = tiers.withColumn("prev_max", prev_max)
    return t.groupBy("id_take_rate").agg(
        F.count(F.lit(1)).alias("qtd_faixas"),
        F.min("perc_desempenho_min").alias("desempenho_min"),
        F.max("perc_desempenho_max").alias("desempenho_max"),
        F.count_if(F.col("perc_desempenho_min") >= F.col("perc_desempenho_max")).alias("qtd_invertidas"),
        F.count_if(F.col("perc_desempenho_min") > F.col("prev_max")).alias("qtd_lacunas"),
        F.count_if(F.col("perc_desempenho_min") < F.col("prev_max")).alias("qtd_sobreposicoes"),
        F.count_if(F.col("dt_fim_vigencia") < F.col("dt_inicio_vigencia")).alias("qtd_datas_invalidas"),
    )


def tier_monotonicity(tiers: DataFrame) -> DataFrame:
    """Tiers whose rate is lower than the previous tier's."""
    t = tiers.withColumn("taxa_anterior", F.lag("perc_take_rate").over(_tier_window()))
    return t.filter(F.col("perc_take_rate") < F.col("taxa_anterior")).select(
        "id_take_rate", "perc_desempenho_min", "taxa_anterior", F.col("perc_take_rate").alias("taxa_atual"))


def schedules(tiers: DataFrame) -> DataFrame:
    """One row per rate schedule: owner, validity span, tiers and rate range."""
    return tiers.groupBy("id_take_rate").agg(
        F.min("gerador").alias("gerador"),
        F.min("cod_distribuidora").alias("cod_distribuidora"),
        F.min("status_take_rate").alias("status_take_rate"),
        F.min("dt_inicio_vigencia").alias("inicio"),
        F.max("dt_fim_vigencia").alias("fim"),
        F.count(F.lit(1)).alias("qtd_faixas"),
        F.min("perc_take_rate").alias("taxa_min"),
        F.max("perc_take_rate").alias("taxa_max"),
    )


def tier_catalog(tiers: DataFrame) -> DataFrame:
    return schedules(tiers)


def validity_overlaps(tiers: DataFrame) -> DataFrame:
    """Pairs of schedules valid on a common day for the same generator and utility.

    Schedules are a bounded dimension (one row per schedule), so the self-join
    on (generator, utility) stays small; each pair is listed once, id_a < id_b.
    """
    s = schedules(tiers).select("id_take_rate", "gerador", "cod_distribuidora", "inicio", "fim")
    a = s.select(*[F.col(c).alias(f"a_{c}") for c in s.columns])
    b = bounded_broadcast(s.select(*[F.col(c).alias(f"b_{c}") for c in s.columns]), TIER_MAX_ROWS)
    cond = ((a["a_gerador"] == b["b_gerador"]) & (a["a_cod_distribuidora"] == b["b_cod_distribuidora"])
            & (a["a_id_take_rate"] < b["b_id_take_rate"])
            & (a["a_inicio"] <= b["b_fim"]) & (b["b_inicio"] <= a["a_fim"]))
    return a.join(b, cond, "inner").select(
        F.col("a_gerador").alias("gerador"), F.col("a_cod_distribuidora").alias("cod_distribuidora"),
        F.col("a_id_take_rate").alias("id_a"), F.col("a_inicio").alias("inicio_a"), F.col("a_fim").alias("fim_a"),
        F.col("b_id_take_rate").alias("id_b"), F.col("b_inicio").alias("inicio_b"), F.col("b_fim").alias("fim_b"),
    )


# Billings, instruments and charges ----------------------------------------------

def amount_profile(billings: DataFrame, tol: float = 0.01) -> DataFrame:
    """Billings breaking an amount identity, with table-wide amount statistics.

    The statistics are one scalar row, computed first and attached as literals.
    """
    stats = billings.agg(
        F.min("vlr_faturamento_brl").alias("mn"), F.avg(money(F.col("vlr_faturamento_brl"))).alias("av"),
        F.max("vlr_faturamento_brl").alias("mx"), F.sum(money(F.col("vlr_faturamento_brl"))).alias("tot"),
    ).first()
    m = lambda n: money(F.col(n))
    t = F.lit(tol).cast("decimal(4,2)")
    f = lambda e: F.coalesce(e, F.lit(False))
    flags = {
        "quebra_desconto": f(F.abs(money(m("vlr_faturamento_brl") - money(m("vlr_sem_descontos_brl") - m("vlr_desconto_temporario_brl")))) > t),
        "quebra_total": f(F.abs(money(m("vlr_total_esperado_brl") - money(m("vlr_faturamento_brl") + m("vlr_juros_esperado_brl") + m("vlr_multa_esperada_brl")))) > t),
        "liquido_negativo": f(money(m("vlr_total_pago_brl") - m("vlr_juros_pago_brl") - m("vlr_multa_paga_brl")) < 0),
        "pago_diferente": f((F.col("status_faturamento") == "paid") & (F.abs(money(m("vlr_total_pago_brl") - m("vlr_total_esperado_brl"))) > t)),
    }
    out = billings.select("id_faturamento", "vlr_faturamento_brl", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.col("quebra_desconto") | F.col("quebra_total") | F.col("liquido_negativo") | F.col("pago_diferente")
    lit = lambda v: F.lit(v).cast(OUT)
    return out.filter(any_flag).select(
        "*", lit(stats["mn"]).alias("vlr_min"),
        F.round(lit(stats["av"]), 9).cast(OUT).alias("vlr_medio"), lit(stats["mx"]).alias("vlr_max"),
        lit(stats["tot"]).alias("vlr_total"),
    )


def payment_punctuality(instruments: DataFrame) -> DataFrame:
    """Instruments unpaid, without due date, on time or late, with mean delay in days."""
    pay, due = F.col("dt_pagamento"), F.col("dt_vencimento")
    classe = F.when(pay.isNull(), "nao_pago").when(due.isNull(), "sem_vencimento").when(pay <= due, "em_dia").otherwise("atraso")
    return instruments.groupBy("tipo_instrumento", classe.alias("classe")).agg(
        F.count(F.lit(1)).alias("qtd"), F.avg(F.datediff(pay, due).cast("double")).alias("media_dias"))


def instrument_state_profile(billings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Billings by counts of paid, waiting and cancelled instruments, against billing status."""
    st = F.lower(F.col("status_instrumento"))
    per = instruments.groupBy("id_faturamento").agg(
        F.count_if(st == "paid").alias("p"), F.count_if(st == "waitingpayment").alias("w"),
        F.count_if(st == "cancelled").alias("c"))
    j = billings.select("id_faturamento", "status_faturamento").join(per, "id_faturamento", "left")
    return j.groupBy(
        "status_faturamento",
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("qtd_pagos"),
        F.coalesce(F.col("w"), F.lit(0)).cast("bigint").alias("qtd_aguardando"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("qtd_cancelados"),
    ).agg(F.count(F.lit(1)).alias("qtd_faturamentos"))


def _agreement(df: DataFrame, name: str, a: Column, b: Column) -> Column:
    return [
        F.count_if(a.isNotNull() & b.isNotNull() & (a == b)).alias(f"qtd_iguais__{name}"),
        F.count_if(a.isNotNull() & b.isNotNull() & (a != b)).alias(f"qtd_diferentes__{name}"),
        F.count_if(a.isNull() | b.isNull()).alias(f"qtd_nulos__{name}"),
    ]


def attribute_agreement(charges: DataFrame, billings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Equal attribute counts across charge-billing and paid instrument-billing pairs."""
    b = billings.select(
        "id_faturamento", F.col("vlr_faturamento_brl").alias("b_valor"), F.col("status_faturamento").alias("b_status"),
        F.col("id_local").alias("b_local"), F.col("vlr_total_pago_brl").alias("b_total"),
        F.col("vlr_juros_pago_brl").alias("b_juros"), F.col("vlr_multa_paga_brl").alias("b_multa"))
    cb = charges.select("id_faturamento", "vlr_cobranca_brl", "status_cobranca", "id_local").join(b, "id_faturamento")
    first = cb.agg(
        F.count(F.lit(1)).alias("n"),
        *_agreement(cb, "cobranca_valor", F.col("vlr_cobranca_brl"), F.col("b_valor")),
        *_agreement(cb, "cobranca_status", F.col("status_cobranca"), F.col("b_status")),
        *_agreement(cb, "cobranca_local", F.col("id_local"), F.col("b_local")),
    )
    paid = instruments.filter(F.lower(F.col("status_instrumento")) == "paid").select(
        "id_faturamento", "vlr_instrumento_brl", "vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl")
    ib = paid.join(b, "id_faturamento")

    def net(total, interest, fine):
        return F.when(F.col(total).isNotNull(), money(money(F.col(total)) - nz(F.col(interest)) - nz(F.col(fine))))

    second = ib.agg(
        F.count(F.lit(1)).alias("n"),
        *_agreement(ib, "instrumento_total", F.col("vlr_total_pago_brl"), F.col("b_total")),
        *_agreement(ib, "instrumento_liquido", net("vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl"),
                    net("b_total", "b_juros", "b_multa")),
        *_agreement(ib, "instrumento_nominal", F.col("vlr_instrumento_brl"), F.col("b_valor")),
    )

    def rows(wide, names):
        parts = [F.struct(F.lit(n).alias("comparacao"), F.col("n").alias("qtd_pares"),
                          F.col(f"qtd_iguais__{n}").alias("qtd_iguais"), F.col(f"qtd_diferentes__{n}").alias("qtd_diferentes"),
                          F.col(f"qtd_nulos__{n}").alias("qtd_nulos")) for n in names]
        return wide.select(F.explode(F.array(*parts)).alias("r")).select("r.*")

    return rows(first, ["cobranca_valor", "cobranca_status", "cobranca_local"]).unionByName(
        rows(second, ["instrumento_total", "instrumento_liquido", "instrumento_nominal"]))


def charge_gmv_reconciliation(charges: DataFrame, clients: DataFrame, tol: float = 0.02) -> DataFrame:
    """Charge amounts against the official GMV of their client-month."""
    cl = clients.select("id_instalacao", "dt_mes_referencia", F.lit(True).alias("has_client"), "vlr_gmv_real_oficial_brl")
    j = charges.select("id_instalacao", "dt_mes_referencia", "vlr_cobranca_brl").join(
        cl, ["id_instalacao", "dt_mes_referencia"], "left")
    gap = F.abs(money(F.col("vlr_cobranca_brl")) - money(F.col("vlr_gmv_real_oficial_brl")))
    matched = F.col("has_client").isNotNull()
    t = F.lit(tol).cast("decimal(4,2)")
    return j.agg(
        F.count(F.lit(1)).alias("qtd_cobrancas"),
        F.count_if(~matched).alias("qtd_sem_cliente"),
        F.count_if(matched & (gap <= t)).alias("qtd_conciliadas"),
        F.count_if(matched & (gap > t)).alias("qtd_divergentes"),
        F.max(F.when(matched, gap)).cast(OUT).alias("maior_diferenca"),
    )


def payment_date_agreement(charges: DataFrame, billings: DataFrame) -> DataFrame:
    """Charge payment date against its billing's (UTC) payment date."""
    j = charges.select("id_faturamento", F.col("dt_pagamento").alias("c")).join(
        billings.select("id_faturamento", utc_date("ts_pagamento").alias("b")), "id_faturamento")
    classe = F.when(F.col("c").isNull() | F.col("b").isNull(), "nao_pago").when(F.col("c") == F.col("b"), "mesmo_dia").otherwise("dia_diferente")
    j = j.withColumn("classe", classe)
    return j.groupBy("classe").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.avg(F.when(F.col("classe") == "dia_diferente", F.datediff("c", "b")).cast("double")).alias("media_diferenca_dias"))


CHARGE_DEPENDENCIES = [
    ("local->instalacao", "id_local", "id_instalacao"),
    ("instalacao->local", "id_instalacao", "id_local"),
    ("faturamento->instalacao", "id_faturamento", "id_instalacao"),
]


def dependency_check(df: DataFrame, rules=CHARGE_DEPENDENCIES) -> DataFrame:
    """Determinants mapping to more than one dependent, rule by rule (two-level aggregate)."""
    out = None
    for name, det, dep in rules:
        per = df.filter(F.col(det).isNotNull()).groupBy(det).agg(F.count_distinct(dep).alias("k"))
        r = per.agg(
            F.count(F.lit(1)).alias("qtd_ids"),
            F.count_if(F.col("k") > 1).alias("qtd_ids_multiplos"),
            F.coalesce(F.max("k"), F.lit(0)).cast("bigint").alias("max_dependentes"),
        ).select(F.lit(name).alias("regra"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def association_stability(clients: DataFrame) -> DataFrame:
    """How often installations change plant, generator or utility across their months."""
    per = clients.groupBy("id_instalacao").agg(
        F.count(F.lit(1)).alias("meses"), F.count_distinct("usina").alias("u"),
        F.count_distinct("gerador").alias("g"), F.count_distinct("cod_distribuidora").alias("d"))
    return per.agg(
        F.count(F.lit(1)).alias("qtd_instalacoes"),
        F.avg(F.col("meses").cast("double")).alias("media_meses"),
        F.count_if(F.col("u") > 1).alias("qtd_mudou_usina"),
        F.count_if(F.col("g") > 1).alias("qtd_mudou_gerador"),
        F.count_if(F.col("d") > 1).alias("qtd_mudou_distribuidora"),
        F.count_if((F.col("u") <= 1) & (F.col("g") <= 1) & (F.col("d") <= 1)).alias("qtd_estaveis"),
    )


def join_coverage_one(name: str, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with and without a partner on ``keys``; NULL keys never match."""
    partners = right.select(*keys).filter(~_any_null(keys)).distinct().withColumn("__hit", F.lit(True))
    j = left.select(*keys).join(partners, list(keys), "left")
    hit = F.col("__hit").isNotNull()
    miss_key = F.when(~hit, F.struct(*[F.col(k) for k in keys]))
    return j.agg(
        F.count(F.lit(1)).alias("qtd_linhas"), F.count_if(hit).alias("qtd_com_par"),
        F.count_if(~hit).alias("qtd_sem_par"), F.count_distinct(miss_key).alias("qtd_chaves_sem_par"),
    ).select(F.lit(name).alias("relacao"), "*")


def join_coverage(clients: DataFrame, plants: DataFrame, charges: DataFrame, tiers: DataFrame) -> DataFrame:
    return join_coverage_one("clientes_usinas", clients, plants, PLANT_KEY).unionByName(
        join_coverage_one("clientes_cobrancas", clients, charges, ["id_instalacao", "dt_mes_referencia"])).unionByName(
        join_coverage_one("faixas_usinas", tiers, plants, ["gerador", "cod_distribuidora"]))


def join_fanout(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("id_instalacao", "dt_mes_referencia")) -> DataFrame:
    """Rows before and after a left join, from per-key counts (no join rows are built)."""
    counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    j = left.select(*keys).join(counts, list(keys), "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.agg(
        F.count(F.lit(1)).alias("linhas_antes"),
        F.sum(F.greatest(n, F.lit(1))).cast("bigint").alias("linhas_depois"),
        F.count_if(n > 1).alias("chaves_multiplas"),
    ).select("linhas_antes", "linhas_depois", (F.col("linhas_depois") - F.col("linhas_antes")).alias("linhas_adicionadas"),
             "chaves_multiplas")


# The payment graph --------------------------------------------------------------

def edge_type_profile(raw_edges: DataFrame) -> DataFrame:
    """Raw edges per pair of endpoint types (as stored): edges, sources, targets."""
    t = lambda c: F.substring_index(F.col(c), "#", 1)
    return raw_edges.groupBy(t("source").alias("tipo_origem"), t("target").alias("tipo_destino")).agg(
        F.count(F.lit(1)).alias("qtd_arestas"), F.count_distinct("source").alias("qtd_origens"),
        F.count_distinct("target").alias("qtd_destinos"))


def billing_degrees(edges: DataFrame, by: str = "id_grafo_origem") -> DataFrame:
    """Per billing node: number of charge, slip and pix edges."""
    e = edges.filter(F.col("tipo_entidade_origem") == "billing")
    d = F.col("tipo_entidade_destino")
    return e.groupBy(by).agg(
        F.count_if(d == "charge").alias("qtd_cobrancas"), F.count_if(d == "boleto").alias("qtd_boletos"),
        F.count_if(d == "pix").alias("qtd_pixs"))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Billings by their (charge, slip, pix) out-degree."""
    return billing_degrees(edges).groupBy("qtd_cobrancas", "qtd_boletos", "qtd_pixs").agg(
        F.count(F.lit(1)).alias("qtd_faturamentos"))


def _node_ids(charges, slips, pix) -> DataFrame:
    return (charges.select(F.lit("charge").alias("tipo"), F.col("id_grafo_cobranca").alias("gid"))
            .unionByName(slips.select(F.lit("boleto").alias("tipo"), F.col("id_grafo_boleto").alias("gid")))
            .unionByName(pix.select(F.lit("pix").alias("tipo"), F.col("id_grafo_pix").alias("gid")))
            .distinct())


def orphan_edges(edges: DataFrame, billings: DataFrame, charges: DataFrame, slips: DataFrame, pix: DataFrame) -> DataFrame:
    """Edges with a malformed source or a missing endpoint, per destination type.

    Edges are first collapsed per (destination type, billing id), so a billing
    that is the source of a large share of edges joins as a handful of rows.
    """
    by_src = edges.groupBy("tipo_entidade_destino", "id_origem").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("id_grafo_origem").startswith("billing#")).alias("bad_prefix"))
    bill_ids = billings.select(F.col("id_faturamento").alias("id_origem")).distinct().withColumn("b_hit", F.lit(True))
    src = by_src.join(bill_ids, "id_origem", "left").groupBy("tipo_entidade_destino").agg(
        F.sum("n").alias("qtd_arestas"), F.sum("bad_prefix").alias("qtd_origem_invalida"),
        F.sum(F.when(F.col("b_hit").isNull(), F.col("n")).otherwise(0)).alias("qtd_origem_ausente"))
    by_dst = edges.groupBy("tipo_entidade_destino", "id_grafo_destino").agg(F.count(F.lit(1)).alias("n"))
    nodes = _node_ids(charges, slips, pix).withColumn("d_hit", F.lit(True))
    dst = by_dst.join(nodes, (by_dst["tipo_entidade_destino"] == nodes["tipo"]) & (by_dst["id_grafo_destino"] == nodes["gid"]),
                      "left").groupBy("tipo_entidade_destino").agg(
        F.sum(F.when(F.col("d_hit").isNull(), F.col("n")).otherwise(0)).alias("qtd_destino_ausente"))
    return src.join(dst, "tipo_entidade_destino", "full_outer").select(
        "tipo_entidade_destino", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("qtd_arestas", "qtd_origem_invalida", "qtd_origem_ausente", "qtd_destino_ausente")])


def unlinked_nodes(billings: DataFrame, charges: DataFrame, slips: DataFrame, pix: DataFrame, edges: DataFrame) -> DataFrame:
    """Entities that no edge touches, per type (graph ids compared exactly)."""
    origins = edges.select(F.col("id_grafo_origem").alias("gid")).distinct()
    targets = edges.select(F.col("id_grafo_destino").alias("gid")).distinct()

    def one(name, df, gid, ends):
        nodes = df.select(F.col(gid).alias("gid"))
        flagged = nodes.join(ends.withColumn("hit", F.lit(True)), "gid", "left")
        return flagged.agg(F.count(F.lit(1)).alias("qtd_entidades"), F.count_if(F.col("hit").isNull()).alias("qtd_sem_aresta")
                           ).select(F.lit(name).alias("tipo"), "*")

    return (one("billing", billings, "id_grafo_faturamento", origins)
            .unionByName(one("charge", charges, "id_grafo_cobranca", targets))
            .unionByName(one("boleto", slips, "id_grafo_boleto", targets))
            .unionByName(one("pix", pix, "id_grafo_pix", targets)))


def edge_fk_consistency(edges: DataFrame, charges: DataFrame, slips: DataFrame, pix: DataFrame, billings: DataFrame) -> DataFrame:
    """Edge billing against the billing id and place recorded on the child itself.

    Edge-child matches are collapsed per (type, billing id, child place) before
    they meet the billings, so a billing with a long stream of instruments joins
    as a handful of rows.
    """
    e = edges.filter(F.col("tipo_entidade_origem") == "billing").select(
        "tipo_entidade_destino", "id_grafo_destino", "id_origem")
    children = (charges.select(F.lit("charge").alias("t"), F.col("id_grafo_cobranca").alias("gid"), "id_faturamento", "id_local")
                .unionByName(pix.select(F.lit("pix").alias("t"), F.col("id_grafo_pix").alias("gid"), "id_faturamento", "id_local"))
                .unionByName(slips.select(F.lit("boleto").alias("t"), F.col("id_grafo_boleto").alias("gid"),
                                          F.lit(None).cast("string").alias("id_faturamento"), "id_local")))
    j = e.join(children, (e["tipo_entidade_destino"] == children["t"]) & (e["id_grafo_destino"] == children["gid"]), "inner")
    same_bill = F.col("id_faturamento") == F.col("id_origem")
    collapsed = j.groupBy("tipo_entidade_destino", "id_origem", "id_local").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(same_bill).alias("fi"), F.count_if(~same_bill).alias("fd"))
    b = billings.select(F.col("id_faturamento").alias("b_id"), F.col("id_local").alias("b_local"))
    k = collapsed.join(b, collapsed["id_origem"] == b["b_id"], "left")
    same_place = F.col("id_local") == F.col("b_local")
    return k.groupBy("tipo_entidade_destino").agg(
        F.sum("n").cast("bigint").alias("qtd_arestas"),
        F.sum("fi").cast("bigint").alias("faturamento_igual"), F.sum("fd").cast("bigint").alias("faturamento_diferente"),
        F.sum(F.when(same_place, F.col("n")).otherwise(0)).cast("bigint").alias("local_igual"),
        F.sum(F.when(~same_place, F.col("n")).otherwise(0)).cast("bigint").alias("local_diferente"))


def fanout_estimate(edges: DataFrame) -> DataFrame:
    """Rows each branch of the older fan-out join yields, predicted from degrees."""
    deg = billing_degrees(edges, "id_origem")
    s1 = F.greatest(F.col("qtd_boletos"), F.lit(1))
    p1 = F.greatest(F.col("qtd_pixs"), F.lit(1))
    agg = deg.agg(
        F.sum("qtd_cobrancas").cast("bigint").alias("qtd_pares"),
        F.sum(F.col("qtd_cobrancas") * s1).cast("bigint").alias("linhas_ramo_boleto"),
        F.sum(F.col("qtd_cobrancas") * p1).cast("bigint").alias("linhas_ramo_pix"),
    )
    agg = agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in agg.columns])
    return agg.select("*", (F.col("linhas_ramo_boleto") + F.col("linhas_ramo_pix")).alias("linhas_total")).select(
        "*", (F.col("linhas_total") - F.lit(2) * F.col("qtd_pares")).alias("linhas_extras"))


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) for the raw-table profiles above; tests compare the operators with it.

CLIENT_MONTH_COLUMNS = [
    "numero_instalacao", "mes_referencia", "usina", "gerador", "disco", "saldo_bop_k_wh", "saldo_eop_k_wh",
    "churn_k_wh", "creditos_recebidos_no_mes_k_wh", "creditos_recebidos_de_meses_anteriores_k_wh",
    "creditos_faturados_k_wh", "creditos_compensados_do_mes_k_wh", "creditos_compensados_de_meses_anteriores_k_wh",
    "desconto_cliente_percentage", "desconto_gerador_percentage", "gmv_real_oficial_brl", "gmv_gerador_brl",
    "take_rate_plataforma_brl", "tarifa_de_saida_brl_per_k_wh", "pis_per_cofins_nao_compensado_plataforma_brl_k_wh",
    "icms_nao_compensado_plataforma_brl_per_k_wh", "ajuste_custo_disp_gerador_brl", "desconto_gerador_brl_per_k_wh",
    "etapa", "status", "excecoes", "_ingested_at",
]

CLIENT_MONTH_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS BIGINT) AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS qtd_nulos, "
    f"CAST((20000 * count(*) FILTER (WHERE {c} IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS perc_nulos "
    f"FROM energy_clients"
    for i, c in enumerate(CLIENT_MONTH_COLUMNS)
)


def _charge_key_sql(item: str) -> str:
    cols = item.split("+")
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{item}' AS item, count(*) AS qtd_linhas, count(*) FILTER (WHERE {nulls}) AS qtd_nulos, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM finance_charges "
        f"WHERE NOT ({nulls}))) AS qtd_distintos FROM finance_charges"
    )


CHARGE_KEY_PROFILE_SQL = (
    "SELECT item, qtd_linhas, qtd_nulos, qtd_distintos, qtd_distintos = qtd_linhas AS unico FROM ("
    + "\nUNION ALL\n".join(_charge_key_sql(i) for i in CHARGE_KEY_ITEMS)
    + ")"
)

EDGE_TYPE_PAIRS_SQL = """
SELECT split_part(source, '#', 1) AS tipo_origem, split_part(target, '#', 1) AS tipo_destino,
       count(*) AS qtd_arestas, count(DISTINCT source) AS qtd_origens, count(DISTINCT target) AS qtd_destinos
FROM finance_relations
GROUP BY 1, 2
"""

ID_DERIVABILITY_SQL = """
SELECT 'charge_source' AS regra, count(*) AS qtd_linhas,
       count(*) FILTER (WHERE source IS NULL OR charge_id IS NULL) AS qtd_nulos,
       count(*) FILTER (WHERE source = 'charge#' || charge_id) AS qtd_iguais,
       count(*) FILTER (WHERE source <> 'charge#' || charge_id) AS qtd_diferentes
FROM finance_charges
UNION ALL
SELECT 'charge_billing_id', count(*),
       count(*) FILTER (WHERE billing_id IS NULL OR billing_plan_id IS NULL OR reference_month IS NULL),
       count(*) FILTER (WHERE billing_id = billing_plan_id || '#' || reference_month),
       count(*) FILTER (WHERE billing_id <> billing_plan_id || '#' || reference_month)
FROM finance_charges
UNION ALL
SELECT 'billing_source', count(*), count(*) FILTER (WHERE source IS NULL OR billing_id IS NULL),
       count(*) FILTER (WHERE source = 'billing#' || billing_id),
       count(*) FILTER (WHERE source <> 'billing#' || billing_id)
FROM finance_billings
UNION ALL
SELECT 'boleto_source', count(*), count(*) FILTER (WHERE source IS NULL OR bank_slip_id IS NULL),
       count(*) FILTER (WHERE source = 'boleto#' || CAST(bank_slip_id AS VARCHAR)),
       count(*) FILTER (WHERE source <> 'boleto#' || CAST(bank_slip_id AS VARCHAR))
FROM finance_boletos
UNION ALL
SELECT 'pix_tx_id', count(*), count(*) FILTER (WHERE tx_id IS NULL OR pix_id IS NULL),
       count(*) FILTER (WHERE tx_id = pix_id), count(*) FILTER (WHERE tx_id <> pix_id)
FROM finance_pixs
"""


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of every table (position, type, nullability as read) and its row count.

    Column facts come from the schemas; row counts are one aggregate per table,
    stacked and joined on the table name.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    meta = spark.createDataFrame(
        columns, "table_name string, position bigint, column_name string, data_type string, nullable boolean")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return meta.join(counts, "table_name")


# Reference SQL for profiles of the trusted tables, each built on the trusted
# tables' own reference SQL (see ``settlr.plans.trusted``).

def _with_trusted(*names: str) -> str:
    from settlr.plans import trusted

    parts = [f"{n} AS (\n{getattr(trusted, f'TRUSTED_{n.upper()}_SQL')}\n)" for n in names]
    return "WITH " + ",\n".join(parts) + "\n"


CHARGE_MONTHLY_VOLUME_SQL = _with_trusted("charge") + """
SELECT dt_mes_referencia, count(*) AS qtd_cobrancas, count(DISTINCT id_instalacao) AS qtd_instalacoes,
       count(*) FILTER (WHERE status_cobranca = 'paid') AS qtd_pagas,
       count(*) FILTER (WHERE status_cobranca = 'waitingPayment') AS qtd_aguardando,
       CAST(sum(coalesce(vlr_cobranca_brl, 0)) AS DECIMAL(38,9)) AS vlr_cobranca_brl
FROM charge GROUP BY dt_mes_referencia
"""

BILLING_STATUS_PROFILE_SQL = _with_trusted("billing") + """
SELECT status_faturamento, count(*) AS qtd,
       count(*) FILTER (WHERE ts_pagamento IS NULL) AS qtd_sem_pagamento,
       count(*) FILTER (WHERE vlr_total_pago_brl IS NULL) AS qtd_sem_total_pago,
       count(*) FILTER (WHERE vlr_faturamento_brl = 0) AS qtd_valor_zero,
       count(*) FILTER (WHERE dt_vencimento IS NOT NULL AND dt_vencimento_original IS NOT NULL
                        AND dt_vencimento <> dt_vencimento_original) AS qtd_vencimento_alterado,
       CAST(sum(coalesce(vlr_faturamento_brl, 0)) AS DECIMAL(38,9)) AS vlr_faturamento_brl
FROM billing GROUP BY status_faturamento
"""

CHARGE_CATEGORY_PROFILE_SQL = _with_trusted("charge") + """
SELECT produto, tipo_provedor_cobranca, tipo_cobranca, tipo_assinante, count(*) AS qtd,
       CAST(sum(coalesce(vlr_cobranca_brl, 0)) AS DECIMAL(38,9)) AS vlr_cobranca_brl
FROM charge GROUP BY ALL
"""

BILLING_RESCHEDULE_PROFILE_SQL = _with_trusted("billing") + """
SELECT qtd_reagendamentos,
       CASE WHEN dt_vencimento IS NOT NULL AND dt_vencimento_original IS NOT NULL
            THEN dt_vencimento = dt_vencimento_original END AS vencimento_igual,
       count(*) AS qtd, CAST(sum(coalesce(vlr_faturamento_brl, 0)) AS DECIMAL(38,9)) AS vlr_faturamento_brl
FROM billing GROUP BY ALL
"""

RATE_SCHEDULE_CATALOG_SQL = _with_trusted("rate_tier") + """
SELECT id_take_rate, min(gerador) AS gerador, min(cod_distribuidora) AS cod_distribuidora,
       min(status_take_rate) AS status_take_rate, min(dt_inicio_vigencia) AS inicio, max(dt_fim_vigencia) AS fim,
       count(*) AS qtd_faixas, min(perc_take_rate) AS taxa_min, max(perc_take_rate) AS taxa_max
FROM rate_tier GROUP BY id_take_rate
"""

BILLING_DEGREE_HISTOGRAM_SQL = _with_trusted("finance_edge") + """
SELECT qtd_cobrancas, qtd_boletos, qtd_pixs, count(*) AS qtd_faturamentos FROM (
  SELECT id_grafo_origem,
         count(*) FILTER (WHERE tipo_entidade_destino = 'charge') AS qtd_cobrancas,
         count(*) FILTER (WHERE tipo_entidade_destino = 'boleto') AS qtd_boletos,
         count(*) FILTER (WHERE tipo_entidade_destino = 'pix') AS qtd_pixs
  FROM finance_edge WHERE tipo_entidade_origem = 'billing' GROUP BY id_grafo_origem
) GROUP BY ALL
"""

INSTALLATION_ASSOCIATION_SQL = _with_trusted("client_month") + """
SELECT count(*) AS qtd_instalacoes, avg(CAST(meses AS DOUBLE)) AS media_meses,
       count(*) FILTER (WHERE u > 1) AS qtd_mudou_usina, count(*) FILTER (WHERE g > 1) AS qtd_mudou_gerador,
       count(*) FILTER (WHERE d > 1) AS qtd_mudou_distribuidora,
       count(*) FILTER (WHERE u <= 1 AND g <= 1 AND d <= 1) AS qtd_estaveis
FROM (
  SELECT id_instalacao, count(*) AS meses, count(DISTINCT usina) AS u, count(DISTINCT gerador) AS g,
         count(DISTINCT cod_distribuidora) AS d
  FROM client_month GROUP BY id_instalacao
)
"""

BALANCE_BREAKS_SQL = _with_trusted("client_month") + """
SELECT id_instalacao, dt_mes_referencia, diferenca_saldo, diferenca_faturamento, compensacao_negativa, churn_diferente
FROM (
  SELECT id_instalacao, dt_mes_referencia,
         CAST(saldo_eop_kwh - (saldo_bop_kwh + qtd_creditos_recebidos_mes_kwh + qtd_creditos_recebidos_meses_anteriores_kwh
              - qtd_creditos_compensados_mes_kwh - qtd_creditos_compensados_meses_anteriores_kwh) AS DECIMAL(38,9))
           AS diferenca_saldo,
         CAST(qtd_creditos_faturados_kwh - (qtd_creditos_compensados_mes_kwh
              + qtd_creditos_compensados_meses_anteriores_kwh) AS DECIMAL(38,9)) AS diferenca_faturamento,
         coalesce(qtd_creditos_compensados_mes_kwh < 0, false) AS compensacao_negativa,
         coalesce(qtd_churn_kwh IS NOT NULL AND qtd_churn_kwh <> 0 AND abs(qtd_churn_kwh - saldo_eop_kwh) > 0.000001,
                  false) AS churn_diferente
  FROM client_month
)
WHERE coalesce(abs(diferenca_saldo) > 0.02, false) OR coalesce(abs(diferenca_faturamento) > 0.02, false)
   OR compensacao_negativa OR churn_diferente
"""

BILLING_AMOUNT_BREAKS_SQL = _with_trusted("billing") + """
, stats AS (SELECT min(vlr_faturamento_brl) AS mn, avg(vlr_faturamento_brl) AS av, max(vlr_faturamento_brl) AS mx,
                   sum(vlr_faturamento_brl) AS tot FROM billing)
SELECT id_faturamento, vlr_faturamento_brl, quebra_desconto, quebra_total, liquido_negativo, pago_diferente,
       CAST(mn AS DECIMAL(38,9)) AS vlr_min, CAST(round(av, 9) AS DECIMAL(38,9)) AS vlr_medio,
       CAST(mx AS DECIMAL(38,9)) AS vlr_max, CAST(tot AS DECIMAL(38,9)) AS vlr_total
FROM (
  SELECT id_faturamento, vlr_faturamento_brl,
    coalesce(abs(vlr_faturamento_brl - (vlr_sem_descontos_brl - vlr_desconto_temporario_brl)) > 0.01, false)
      AS quebra_desconto,
    coalesce(abs(vlr_total_esperado_brl - (vlr_faturamento_brl + vlr_juros_esperado_brl + vlr_multa_esperada_brl)) > 0.01,
             false) AS quebra_total,
    coalesce(vlr_total_pago_brl - vlr_juros_pago_brl - vlr_multa_paga_brl < 0, false) AS liquido_negativo,
    coalesce(status_faturamento = 'paid' AND abs(vlr_total_pago_brl - vlr_total_esperado_brl) > 0.01, false)
      AS pago_diferente
  FROM billing
), stats
WHERE quebra_desconto OR quebra_total OR liquido_negativo OR pago_diferente
"""

def _instruments_sql() -> str:
    from settlr.plans import trusted

    return trusted.PAYMENT_INSTRUMENTS_SQL


def _trusted_sql(name: str) -> str:
    from settlr.plans import trusted

    return getattr(trusted, f"TRUSTED_{name.upper()}_SQL")


INSTRUMENT_PUNCTUALITY_SQL = """
WITH payment_instrument AS ({instruments})
SELECT tipo_instrumento,
       CASE WHEN dt_pagamento IS NULL THEN 'nao_pago' WHEN dt_vencimento IS NULL THEN 'sem_vencimento'
            WHEN dt_pagamento <= dt_vencimento THEN 'em_dia' ELSE 'atraso' END AS classe,
       count(*) AS qtd, avg(CAST(dt_pagamento - dt_vencimento AS DOUBLE)) AS media_dias
FROM payment_instrument GROUP BY ALL
""".format(instruments=_instruments_sql())

INSTRUMENT_STATE_SQL = """
WITH payment_instrument AS ({instruments}),
billing AS ({billing}),
per AS (
  SELECT id_faturamento, count(*) FILTER (WHERE lower(status_instrumento) = 'paid') AS p,
         count(*) FILTER (WHERE lower(status_instrumento) = 'waitingpayment') AS w,
         count(*) FILTER (WHERE lower(status_instrumento) = 'cancelled') AS c
  FROM payment_instrument GROUP BY id_faturamento
)
SELECT b.status_faturamento, coalesce(p, 0) AS qtd_pagos, coalesce(w, 0) AS qtd_aguardando,
       coalesce(c, 0) AS qtd_cancelados, count(*) AS qtd_faturamentos
FROM billing b LEFT JOIN per USING (id_faturamento) GROUP BY ALL
""".format(instruments=_instruments_sql(), billing=_trusted_sql("billing"))

EDGE_ORPHANS_SQL = _with_trusted("finance_edge", "billing", "charge", "bank_slip", "pix") + """
, nodes AS (
  SELECT 'charge' AS tipo, id_grafo_cobranca AS gid FROM charge UNION
  SELECT 'boleto', id_grafo_boleto FROM bank_slip UNION SELECT 'pix', id_grafo_pix FROM pix
)
SELECT e.tipo_entidade_destino, count(*) AS qtd_arestas,
       count(*) FILTER (WHERE NOT starts_with(e.id_grafo_origem, 'billing#')) AS qtd_origem_invalida,
       count(*) FILTER (WHERE e.id_origem NOT IN (SELECT id_faturamento FROM billing)) AS qtd_origem_ausente,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.tipo = e.tipo_entidade_destino
                                          AND n.gid = e.id_grafo_destino)) AS qtd_destino_ausente
FROM finance_edge e GROUP BY e.tipo_entidade_destino
"""

UNLINKED_ENTITIES_SQL = _with_trusted("finance_edge", "billing", "charge", "bank_slip", "pix") + """
SELECT 'billing' AS tipo, count(*) AS qtd_entidades,
       count(*) FILTER (WHERE id_grafo_faturamento NOT IN (SELECT id_grafo_origem FROM finance_edge)) AS qtd_sem_aresta
FROM billing
UNION ALL SELECT 'charge', count(*), count(*) FILTER (WHERE id_grafo_cobranca NOT IN (SELECT id_grafo_destino FROM finance_edge)) FROM charge
UNION ALL SELECT 'boleto', count(*), count(*) FILTER (WHERE id_grafo_boleto NOT IN (SELECT id_grafo_destino FROM finance_edge)) FROM bank_slip
UNION ALL SELECT 'pix', count(*), count(*) FILTER (WHERE id_grafo_pix NOT IN (SELECT id_grafo_destino FROM finance_edge)) FROM pix
"""

CHARGE_GMV_GAP_SQL = _with_trusted("charge", "client_month") + """
SELECT count(*) AS qtd_cobrancas, count(*) FILTER (WHERE c.id_instalacao IS NULL) AS qtd_sem_cliente,
       count(*) FILTER (WHERE c.id_instalacao IS NOT NULL
                        AND abs(ch.vlr_cobranca_brl - c.vlr_gmv_real_oficial_brl) <= 0.02) AS qtd_conciliadas,
       count(*) FILTER (WHERE c.id_instalacao IS NOT NULL
                        AND abs(ch.vlr_cobranca_brl - c.vlr_gmv_real_oficial_brl) > 0.02) AS qtd_divergentes,
       CAST(max(CASE WHEN c.id_instalacao IS NOT NULL THEN abs(ch.vlr_cobranca_brl - c.vlr_gmv_real_oficial_brl) END)
            AS DECIMAL(38,9)) AS maior_diferenca
FROM charge ch LEFT JOIN client_month c USING (id_instalacao, dt_mes_referencia)
"""

CHARGE_PAYMENT_DATE_SQL = _with_trusted("charge", "billing") + """
SELECT classe, count(*) AS qtd,
       CASE WHEN classe = 'dia_diferente' THEN avg(CAST(c - b AS DOUBLE)) END AS media_diferenca_dias
FROM (
  SELECT ch.dt_pagamento AS c, CAST(bi.ts_pagamento AS DATE) AS b,
         CASE WHEN ch.dt_pagamento IS NULL OR bi.ts_pagamento IS NULL THEN 'nao_pago'
              WHEN ch.dt_pagamento = CAST(bi.ts_pagamento AS DATE) THEN 'mesmo_dia' ELSE 'dia_diferente' END AS classe
  FROM charge ch JOIN billing bi USING (id_faturamento)
) GROUP BY classe
"""


def _ratio(num: str, den: str) -> str:
    """Quotient rounded half up to 9 places, on whole numbers because DuckDB divides decimals in floating point."""
    n, d = (f"CAST({x} AS DECIMAL(28,9)) * 1000000000" for x in (num, den))
    n, d = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    half_up = f"(2 * abs({n}) * 1000000000 + abs({d})) // (2 * abs({d}))"
    return f"CASE WHEN {den} <> 0 THEN sign({n}) * sign({d}) * ({half_up}) / 1000000000.0 END"


PLANT_GENERATION_SQL = _with_trusted("plant_month") + f"""
SELECT gerador, usina, cod_distribuidora, qtd_meses, qtd_acima, qtd_abaixo, qtd_igual,
       CAST(soma_injetado AS DECIMAL(38,9)) AS soma_injetado, CAST(soma_realizado AS DECIMAL(38,9)) AS soma_realizado,
       CAST(soma_contratado AS DECIMAL(38,9)) AS soma_contratado,
       CAST(soma_realizado - soma_injetado AS DECIMAL(38,9)) AS gap_realizado_injetado,
       {_ratio("soma_injetado", "soma_contratado")} AS perc_injetado_contratado
FROM (
  SELECT gerador, usina, cod_distribuidora, count(*) AS qtd_meses,
         count(*) FILTER (WHERE qtd_geracao_realizada_gerador_kwh > qtd_creditos_injetados_kwh) AS qtd_acima,
         count(*) FILTER (WHERE qtd_geracao_realizada_gerador_kwh < qtd_creditos_injetados_kwh) AS qtd_abaixo,
         count(*) FILTER (WHERE qtd_geracao_realizada_gerador_kwh = qtd_creditos_injetados_kwh) AS qtd_igual,
         sum(coalesce(qtd_creditos_injetados_kwh, 0)) AS soma_injetado,
         sum(coalesce(qtd_geracao_realizada_gerador_kwh, 0)) AS soma_realizado,
         sum(coalesce(qtd_geracao_prevista_contrato_kwh, 0)) AS soma_contratado
  FROM plant_month GROUP BY ALL
)
"""

PLANT_FEE_RATIOS_SQL = _with_trusted("plant_month") + f"""
SELECT gerador, usina, cod_distribuidora, count(*) AS qtd_meses, min(r1) AS tusd_por_kwh_min, max(r1) AS tusd_por_kwh_max,
       min(r2) AS parcela_descontada_min, max(r2) AS parcela_descontada_max,
       count(*) FILTER (WHERE abs(vlr_tusd_descontada_gerador_brl - vlr_tusd_brl) <= 0.01) AS qtd_descontada_igual
FROM (
  SELECT *, {_ratio("vlr_tusd_brl", "qtd_creditos_injetados_kwh")} AS r1,
            {_ratio("vlr_tusd_descontada_gerador_brl", "vlr_tusd_brl")} AS r2
  FROM plant_month
) GROUP BY ALL
"""

PLANT_FEE_MONTHS_SQL = _with_trusted("plant_month") + """
SELECT gerador, dt_mes_referencia, dt_mes_desconto_tusd_gerador,
       CASE WHEN dt_mes_desconto_tusd_gerador IS NULL THEN 'sem_mes'
            WHEN dt_mes_desconto_tusd_gerador = dt_mes_referencia THEN 'mesmo_mes' ELSE 'deslocado' END AS relacao,
       count(*) AS qtd, CAST(sum(coalesce(vlr_tusd_descontada_gerador_brl, 0)) AS DECIMAL(38,9)) AS vlr_tusd_descontada
FROM plant_month GROUP BY ALL
"""

PLANT_ALLOCATION_SQL = _with_trusted("plant_month", "client_month") + f"""
, c AS (
  SELECT gerador, usina, cod_distribuidora, dt_mes_referencia, count(*) AS n,
         sum(qtd_creditos_recebidos_mes_kwh) AS rec, sum(qtd_creditos_faturados_kwh) AS fat
  FROM client_month GROUP BY ALL
)
SELECT gerador, usina, cod_distribuidora, dt_mes_referencia, coalesce(n, 0) AS qtd_instalacoes,
       CAST(coalesce(rec, 0) AS DECIMAL(38,9)) AS recebidos_kwh, CAST(coalesce(fat, 0) AS DECIMAL(38,9)) AS faturados_kwh,
       {_ratio("coalesce(rec, 0)", "qtd_creditos_injetados_kwh")} AS perc_recebidos_injetados,
       {_ratio("coalesce(fat, 0)", "coalesce(rec, 0)")} AS perc_faturados_recebidos
FROM plant_month LEFT JOIN c USING (gerador, usina, cod_distribuidora, dt_mes_referencia)
"""

PLANT_CHILD_HISTOGRAM_SQL = _with_trusted("plant_month", "client_month") + """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS qtd_filhos, count(*) AS qtd_pais
FROM plant_month p LEFT JOIN (
  SELECT gerador, usina, cod_distribuidora, dt_mes_referencia, count(*) AS n FROM client_month GROUP BY ALL
) c USING (gerador, usina, cod_distribuidora, dt_mes_referencia)
GROUP BY 1
"""

CLIENT_CHARGE_FANOUT_SQL = _with_trusted("client_month", "charge") + """
SELECT count(*) AS linhas_antes, CAST(sum(greatest(coalesce(n, 0), 1)) AS BIGINT) AS linhas_depois,
       CAST(sum(greatest(coalesce(n, 0), 1)) AS BIGINT) - count(*) AS linhas_adicionadas,
       count(*) FILTER (WHERE n > 1) AS chaves_multiplas
FROM client_month LEFT JOIN (
  SELECT id_instalacao, dt_mes_referencia, count(*) AS n FROM charge GROUP BY ALL
) USING (id_instalacao, dt_mes_referencia)
"""

SCHEDULE_COVERAGE_SQL = _with_trusted("plant_month", "rate_tier") + """
SELECT qtd_tabelas, count(*) AS qtd_meses_usina FROM (
  SELECT p.gerador, p.usina, p.cod_distribuidora, p.dt_mes_referencia, count(DISTINCT t.id_take_rate) AS qtd_tabelas
  FROM plant_month p LEFT JOIN rate_tier t ON t.gerador = p.gerador AND t.cod_distribuidora = p.cod_distribuidora
   AND p.dt_mes_referencia BETWEEN t.dt_inicio_vigencia AND t.dt_fim_vigencia
  GROUP BY ALL
) GROUP BY qtd_tabelas
"""

TIER_STEPS_SQL = _with_trusted("rate_tier") + """
SELECT id_take_rate, count(*) AS qtd_faixas, min(perc_desempenho_min) AS desempenho_min,
       max(perc_desempenho_max) AS desempenho_max,
       count(*) FILTER (WHERE perc_desempenho_min >= perc_desempenho_max) AS qtd_invertidas,
       count(*) FILTER (WHERE perc_desempenho_min > prev_max) AS qtd_lacunas,
       count(*) FILTER (WHERE perc_desempenho_min < prev_max) AS qtd_sobreposicoes,
       count(*) FILTER (WHERE dt_fim_vigencia < dt_inicio_vigencia) AS qtd_datas_invalidas
FROM (SELECT *, lag(perc_desempenho_max) OVER (PARTITION BY id_take_rate ORDER BY perc_desempenho_min) AS prev_max
      FROM rate_tier)
GROUP BY id_take_rate
"""

FALLING_RATES_SQL = _with_trusted("rate_tier") + """
SELECT id_take_rate, perc_desempenho_min, taxa_anterior, perc_take_rate AS taxa_atual
FROM (SELECT *, lag(perc_take_rate) OVER (PARTITION BY id_take_rate ORDER BY perc_desempenho_min) AS taxa_anterior
      FROM rate_tier)
WHERE perc_take_rate < taxa_anterior
"""


CHARGE_DEPENDENCIES_SQL = _with_trusted("charge") + "\n UNION ALL\n".join(
    f"""SELECT '{name}' AS regra, count(*) AS qtd_ids, count(*) FILTER (WHERE k > 1) AS qtd_ids_multiplos,
       CAST(coalesce(max(k), 0) AS BIGINT) AS max_dependentes
FROM (SELECT {det}, count(DISTINCT {dep}) AS k FROM charge WHERE {det} IS NOT NULL GROUP BY {det})"""
    for name, det, dep in CHARGE_DEPENDENCIES)

FANOUT_PREDICTION_SQL = _with_trusted("finance_edge") + """
, d AS (
  SELECT id_origem, count(*) FILTER (WHERE tipo_entidade_destino = 'charge') AS c,
         count(*) FILTER (WHERE tipo_entidade_destino = 'boleto') AS s,
         count(*) FILTER (WHERE tipo_entidade_destino = 'pix') AS p
  FROM finance_edge WHERE tipo_entidade_origem = 'billing' GROUP BY id_origem
)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS qtd_pares,
       CAST(coalesce(sum(c * greatest(s, 1)), 0) AS BIGINT) AS linhas_ramo_boleto,
       CAST(coalesce(sum(c * greatest(p, 1)), 0) AS BIGINT) AS linhas_ramo_pix,
       CAST(coalesce(sum(c * greatest(s, 1)) + sum(c * greatest(p, 1)), 0) AS BIGINT) AS linhas_total,
       CAST(coalesce(sum(c * greatest(s, 1)) + sum(c * greatest(p, 1)) - 2 * sum(c), 0) AS BIGINT) AS linhas_extras
FROM d
"""

EXCEPTION_KEYWORDS_SQL = _with_trusted("client_month") + " UNION ALL\n".join(
    [f"SELECT '{f}' AS familia, count(*) FILTER (WHERE contains(lower(txt_excecoes), '{f}')) AS qtd FROM client_month\n"
     for f in KEYWORD_FAMILIES]
    + ["SELECT 'textos_distintos', count(DISTINCT txt_excecoes) FROM client_month\n",
       "SELECT 'placeholder', count(*) FILTER (WHERE regexp_replace(excecoes, '^\\s+|\\s+$', '', 'g') = '-') "
       "FROM energy_clients\n"])

BALANCE_CONTINUITY_SQL = _with_trusted("client_month") + """
SELECT id_instalacao, dt_mes_referencia, saldo_bop_kwh, saldo_eop_anterior,
       CAST(saldo_bop_kwh - saldo_eop_anterior AS DECIMAL(38,9)) AS diferenca
FROM (SELECT *, lag(dt_mes_referencia) OVER w AS prev_month, lag(saldo_eop_kwh) OVER w AS saldo_eop_anterior
      FROM client_month WINDOW w AS (PARTITION BY id_instalacao ORDER BY dt_mes_referencia))
WHERE prev_month = CAST(dt_mes_referencia - INTERVAL 1 MONTH AS DATE)
  AND saldo_bop_kwh IS NOT NULL AND saldo_eop_anterior IS NOT NULL
  AND abs(saldo_bop_kwh - saldo_eop_anterior) > 0.000001
"""

JOIN_PARTNERS_SQL = _with_trusted("client_month", "plant_month", "charge", "rate_tier") + """
SELECT 'clientes_usinas' AS relacao, count(*) AS qtd_linhas, count(*) FILTER (WHERE hit) AS qtd_com_par,
       count(*) FILTER (WHERE NOT hit) AS qtd_sem_par,
       count(DISTINCT CASE WHEN NOT hit THEN (gerador, usina, cod_distribuidora, dt_mes_referencia) END)
         AS qtd_chaves_sem_par
FROM (SELECT c.*, EXISTS (SELECT 1 FROM plant_month p WHERE p.gerador = c.gerador AND p.usina = c.usina
        AND p.cod_distribuidora = c.cod_distribuidora AND p.dt_mes_referencia = c.dt_mes_referencia) AS hit
      FROM client_month c)
UNION ALL
SELECT 'clientes_cobrancas', count(*), count(*) FILTER (WHERE hit), count(*) FILTER (WHERE NOT hit),
       count(DISTINCT CASE WHEN NOT hit THEN (id_instalacao, dt_mes_referencia) END)
FROM (SELECT c.*, EXISTS (SELECT 1 FROM charge ch WHERE ch.id_instalacao = c.id_instalacao
        AND ch.dt_mes_referencia = c.dt_mes_referencia) AS hit FROM client_month c)
UNION ALL
SELECT 'faixas_usinas', count(*), count(*) FILTER (WHERE hit), count(*) FILTER (WHERE NOT hit),
       count(DISTINCT CASE WHEN NOT hit THEN (gerador, cod_distribuidora) END)
FROM (SELECT t.*, EXISTS (SELECT 1 FROM plant_month p WHERE p.gerador = t.gerador
        AND p.cod_distribuidora = t.cod_distribuidora) AS hit FROM rate_tier t)
"""

EDGE_CHILD_AGREEMENT_SQL = _with_trusted("finance_edge", "charge", "bank_slip", "pix", "billing") + """
, children AS (
  SELECT 'charge' AS t, id_grafo_cobranca AS gid, id_faturamento, id_local FROM charge
  UNION ALL SELECT 'pix', id_grafo_pix, id_faturamento, id_local FROM pix
  UNION ALL SELECT 'boleto', id_grafo_boleto, NULL, id_local FROM bank_slip
)
SELECT e.tipo_entidade_destino, count(*) AS qtd_arestas,
       count(*) FILTER (WHERE c.id_faturamento = e.id_origem) AS faturamento_igual,
       count(*) FILTER (WHERE c.id_faturamento <> e.id_origem) AS faturamento_diferente,
       count(*) FILTER (WHERE c.id_local = b.id_local) AS local_igual,
       count(*) FILTER (WHERE c.id_local <> b.id_local) AS local_diferente
FROM finance_edge e
JOIN children c ON c.t = e.tipo_entidade_destino AND c.gid = e.id_grafo_destino
LEFT JOIN billing b ON b.id_faturamento = e.id_origem
WHERE e.tipo_entidade_origem = 'billing'
GROUP BY e.tipo_entidade_destino
"""


def _sql_trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _sql_valid(c: str, kind: str) -> str:
    t = _sql_trim(c)
    if kind == "date":
        return f"(regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL)"
    pattern = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?( UTC)?"
    return (f"(regexp_full_match({t}, '{pattern}') "
            f"AND TRY_CAST(regexp_replace({t}, ' UTC$', '') AS TIMESTAMP) IS NOT NULL)")


def _sql_as_timestamp(c: str, kind: str) -> str:
    t = _sql_trim(c)
    if kind == "date":
        return f"CASE WHEN {_sql_valid(c, kind)} THEN CAST(TRY_CAST({t} AS DATE) AS TIMESTAMP) END"
    return f"CASE WHEN {_sql_valid(c, kind)} THEN TRY_CAST(regexp_replace({t}, ' UTC$', '') AS TIMESTAMP) END"


BILLING_DATE_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS qtd_nulos,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_sql_trim(c)} = '') AS qtd_vazios,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_sql_trim(c)} <> '' AND NOT {_sql_valid(c, kind)}) AS qtd_invalidos,
       count(*) FILTER (WHERE {_sql_valid(c, kind)}) AS qtd_validos
FROM finance_billings"""
    for c, kind in BILLING_DATE_COLUMNS.items())

BILLING_DATE_RANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, min({_sql_as_timestamp(c, kind)}) AS primeiro, max({_sql_as_timestamp(c, kind)}) AS ultimo,
       count({_sql_as_timestamp(c, kind)}) AS qtd_validos, count(DISTINCT _ingested_at) AS qtd_cargas,
       count(*) FILTER (WHERE {_sql_as_timestamp('ingestion_time', 'timestamp')} < {_sql_as_timestamp('create_at', 'timestamp')})
         AS qtd_ingestao_antes_criacao
FROM finance_billings"""
    for c, kind in BILLING_DATE_COLUMNS.items())

ATTRIBUTE_AGREEMENT_SQL = _with_trusted("charge", "billing") + f"""
, payment_instrument AS ({_instruments_sql()}),
cb AS (SELECT c.vlr_cobranca_brl AS a1, b.vlr_faturamento_brl AS b1, c.status_cobranca AS a2, b.status_faturamento AS b2,
              c.id_local AS a3, b.id_local AS b3 FROM charge c JOIN billing b USING (id_faturamento)),
ib AS (SELECT i.vlr_total_pago_brl AS a1, b.vlr_total_pago_brl AS b1,
              CASE WHEN i.vlr_total_pago_brl IS NOT NULL THEN i.vlr_total_pago_brl - coalesce(i.vlr_juros_pago_brl, 0)
                   - coalesce(i.vlr_multa_paga_brl, 0) END AS a2,
              CASE WHEN b.vlr_total_pago_brl IS NOT NULL THEN b.vlr_total_pago_brl - coalesce(b.vlr_juros_pago_brl, 0)
                   - coalesce(b.vlr_multa_paga_brl, 0) END AS b2,
              i.vlr_instrumento_brl AS a3, b.vlr_faturamento_brl AS b3
       FROM payment_instrument i JOIN billing b USING (id_faturamento) WHERE lower(i.status_instrumento) = 'paid')
""" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS comparacao, count(*) AS qtd_pares, count(*) FILTER (WHERE a{k} = b{k}) AS qtd_iguais,
       count(*) FILTER (WHERE a{k} <> b{k}) AS qtd_diferentes, count(*) FILTER (WHERE a{k} IS NULL OR b{k} IS NULL) AS qtd_nulos
FROM {src}"""
    for name, src, k in [("cobranca_valor", "cb", 1), ("cobranca_status", "cb", 2), ("cobranca_local", "cb", 3),
                         ("instrumento_total", "ib", 1), ("instrumento_liquido", "ib", 2),
                         ("instrumento_nominal", "ib", 3)])


def _inventory_sql() -> str:
    from settlr.sources.raw import RAW_TABLES

    names = ", ".join(f"'{t}'" for t in RAW_TABLES)
    counts = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
    return f"""
WITH counts AS ({counts})
SELECT c.table_name, CAST(c.ordinal_position AS BIGINT) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'BLOB' THEN 'binary' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type,
       true AS nullable, n.row_count
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name
WHERE c.table_name IN ({names})
"""


RAW_TABLE_INVENTORY_SQL = _inventory_sql()


PRICING_BREAKS_SQL = _with_trusted("client_month") + """
SELECT id_instalacao, dt_mes_referencia, diff_desconto, diff_gmv_real, diff_gmv_gerador, diff_take_rate
FROM (
  SELECT id_instalacao, dt_mes_referencia,
    CAST(vlr_desconto_gerador_brl_por_kwh - vlr_tarifa_saida_brl_por_kwh * perc_desconto_gerador AS DECIMAL(38,9))
      AS diff_desconto,
    CASE WHEN qtd_creditos_faturados_kwh > 0 THEN vlr_gmv_real_oficial_brl - CAST(qtd_creditos_faturados_kwh
      * (vlr_tarifa_saida_brl_por_kwh * (1 - perc_desconto_cliente)
         - vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh - vlr_icms_nao_compensado_plataforma_brl_por_kwh)
      AS DECIMAL(38,9)) END AS diff_gmv_real,
    CASE WHEN qtd_creditos_faturados_kwh > 0 THEN vlr_gmv_gerador_brl - (CAST(qtd_creditos_faturados_kwh
      * (vlr_tarifa_saida_brl_por_kwh - vlr_desconto_gerador_brl_por_kwh
         - vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh - vlr_icms_nao_compensado_plataforma_brl_por_kwh)
      AS DECIMAL(38,9)) + vlr_ajuste_custo_disponibilidade_gerador_brl) END AS diff_gmv_gerador,
    CASE WHEN qtd_creditos_faturados_kwh > 0
         THEN vlr_take_rate_plataforma_brl - (vlr_gmv_real_oficial_brl - vlr_gmv_gerador_brl) END AS diff_take_rate
  FROM client_month
)
WHERE coalesce(abs(diff_desconto) > 0.000001, false) OR coalesce(abs(diff_gmv_real) > 0.02, false)
   OR coalesce(abs(diff_gmv_gerador) > 0.02, false) OR coalesce(abs(diff_take_rate) > 0.02, false)
"""
