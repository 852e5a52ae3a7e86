"""Profiles of whole trusted tables: how many records are in each state and how many pass a check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlr.functions.types import OUT, money, nz
from settlr.plans.profiling import balance_gaps, valid_schedules

#: Per kind of collection record: the status, the amount, and whether totals are expected and paid on it.
COLLECTIONS = {
    "cobranca": ("status_cobranca", "vlr_cobranca_brl", False),
    "boleto": ("status_boleto", "vlr_boleto_brl", True),
    "pix": ("status_pix", "vlr_pix_brl", True),
}


def _absent() -> Column:
    """The count of something that a kind of record does not have."""
    return F.max(F.lit(None).cast("bigint"))


def _stacked(tables: dict[str, DataFrame], profile) -> DataFrame:
    found = [profile(tables[kind], kind, *facts) for kind, facts in COLLECTIONS.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def collection_status_profile(charges: DataFrame, slips: DataFrame, pix: DataFrame) -> DataFrame:
    """Charges, slips and pix per status: records, missing payment facts, cancellations and amount."""
    def profile(df: DataFrame, kind: str, status: str, amount: str, has_totals: bool) -> DataFrame:
        missing = lambda c: F.count_if(F.col(c).isNull()) if has_totals else _absent()
        return df.groupBy(F.col(status).alias("status")).agg(
            F.count("*").alias("qtd_registros"),
            F.count_if(F.col("dt_pagamento").isNull()).alias("qtd_sem_data_pagamento"),
            (_absent() if has_totals else F.count("ts_cancelamento")).alias("qtd_com_cancelamento"),
            missing("vlr_total_esperado_brl").alias("qtd_sem_total_esperado"),
            missing("vlr_total_pago_brl").alias("qtd_sem_total_pago"),
            F.sum(nz(F.col(amount))).cast(OUT).alias("valor_total_brl"),
        ).select(F.lit(kind).alias("entidade"), "*")

    return _stacked({"cobranca": charges, "boleto": slips, "pix": pix}, profile)


def collection_amount_profile(charges: DataFrame, slips: DataFrame, pix: DataFrame) -> DataFrame:
    """Amounts of charges, slips and pix, and how many records have totals that do not add up."""
    m = lambda c: money(F.col(c))

    def profile(df: DataFrame, kind: str, status: str, amount: str, has_totals: bool) -> DataFrame:
        value = m(amount)
        if has_totals:
            counts = [
                _absent(),
                F.count_if(m("vlr_total_esperado_brl") != value + m("vlr_juros_esperado_brl") + m("vlr_multa_esperada_brl")),
                F.count_if(m("vlr_total_pago_brl") != value + m("vlr_juros_pago_brl") + m("vlr_multa_paga_brl")),
                F.count_if(m("vlr_total_pago_brl") - m("vlr_juros_pago_brl") - m("vlr_multa_paga_brl") < 0),
            ]
        else:
            expected = m("vlr_sem_descontos_brl") - m("vlr_desconto_temporario_brl")
            counts = [F.count_if(value != expected), *[_absent()] * 3]
        names = ("divergencias_desconto", "divergencias_total_esperado", "divergencias_total_pago",
                 "valores_liquidos_negativos")
        return df.agg(
            F.min(value).cast(OUT).alias("menor_valor_brl"), F.round(F.avg(value), 2).cast(OUT).alias("valor_medio_brl"),
            F.max(value).cast(OUT).alias("maior_valor_brl"), F.sum(value).cast(OUT).alias("valor_total_brl"),
            *[c.alias(n) for c, n in zip(counts, names, strict=True)],
        ).select(F.lit(kind).alias("entidade"), "*")

    return _stacked({"cobranca": charges, "boleto": slips, "pix": pix}, profile)


def client_status_profile(clients: DataFrame) -> DataFrame:
    """Client-months per processing stage and status, with those billed or worth nothing."""
    return clients.groupBy("etapa_processamento", "status_processamento").agg(
        F.count("*").alias("qtd_registros"),
        F.count_if(F.col("qtd_creditos_faturados_kwh") == 0).alias("qtd_sem_creditos_faturados"),
        F.count_if(F.col("vlr_gmv_gerador_brl") == 0).alias("qtd_sem_gmv_gerador"),
    )


def balance_check_summary(clients: DataFrame) -> DataFrame:
    """How many client-months pass and fail each balance check; a missing operand counts on neither side.

    A window per installation, at most one row per month, finds the month before.
    """
    w = Window.partitionBy("id_instalacao").orderBy("dt_mes_referencia")
    balance, billed = balance_gaps()
    follows = F.coalesce(F.lag("dt_mes_referencia").over(w) == F.add_months("dt_mes_referencia", -1), F.lit(False))
    rows = clients.select(
        follows.alias("follows"),
        F.when(follows, F.abs(money(F.col("saldo_bop_kwh")) - money(F.lag("saldo_eop_kwh").over(w)))).alias("gap"),
        F.abs(balance).alias("balance"), F.abs(billed).alias("billed"),
        (F.col("qtd_creditos_compensados_mes_kwh") < 0).alias("negative"), (F.col("qtd_churn_kwh") > 0).alias("churn"),
        F.abs(money(F.col("qtd_churn_kwh")) - money(F.col("saldo_eop_kwh"))).alias("churn_gap"),
    )
    fine, coarse = F.lit("0.000001").cast("decimal(12,9)"), F.lit("0.02").cast("decimal(12,9)")

    def sides(gap: str, limit: Column) -> tuple[Column, Column]:
        return F.count_if(F.col(gap) <= limit), F.count_if(F.col(gap) > limit)

    (exact, broken), (balanced, off), (billed_ok, billed_off) = sides("gap", fine), sides("balance", coarse), sides("billed", coarse)
    return rows.agg(
        F.count_if("follows").alias("qtd_transicoes"), exact.alias("transicoes_exatas"),
        broken.alias("transicoes_divergentes"), F.max("gap").cast(OUT).alias("maior_diferenca_absoluta_kwh"),
        F.count("*").alias("qtd_linhas"), balanced.alias("saldos_reconciliados"), off.alias("saldos_divergentes"),
        billed_ok.alias("faturamentos_reconciliados"), billed_off.alias("faturamentos_divergentes"),
        F.count_if("negative").alias("compensacoes_negativas"), F.count_if("churn").alias("linhas_com_churn"),
        F.count_if(F.col("churn") & (F.col("churn_gap") <= fine)).alias("churn_igual_ao_saldo_final"),
    )


def client_schedule_coverage(clients: DataFrame, tiers: DataFrame) -> DataFrame:
    """Client-months by number of rate schedules valid for them.

    Client-months are counted per producer, utility and month first.  A schedule is known by its id and its validity.
    """
    owner = ["gerador", "cod_distribuidora"]
    months = clients.groupBy(*owner, "dt_mes_referencia").agg(F.count("*").alias("n"))
    dates = ["dt_inicio_vigencia", "dt_fim_vigencia"]
    found = valid_schedules(months, tiers.select(F.struct("id_take_rate", *dates).alias("schedule"), *owner, *dates))
    return found.groupBy(F.col("schedules").alias("quantidade_configuracoes_validas")).agg(
        F.sum("n").alias("quantidade_clientes_mes"))
