"""Trusted tables: cleaned, typed and deduplicated copies of the raw sources.

Each builder is a pure DataFrame function ``raw -> trusted``.  Cleaning is the
same everywhere: text trimmed of edge whitespace with empty text as NULL,
dates from ``YYYY-MM-DD`` text, timestamps from ``YYYY-MM-DD HH:MM:SS[.f][ UTC]``
text read as UTC, cents as exact currency.  One row per key survives: the one
from the latest load, ties broken deterministically on the other columns.
Required columns are guarded lazily (see :mod:`settlr.operators.contract`), so
the job that stores a table fails before committing a file when one is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, TimestampType

from settlr.functions.cleanse import (
    cents_to_money,
    clean_text,
    node_id,
    node_type,
    parse_date,
    parse_decimal_text,
    parse_timestamp,
    to_decimal,
    utc_date,
)
from settlr.functions.types import OUT
from settlr.operators.contract import TableSpec, require
from settlr.operators.dedup import dedup_latest

S, D, TS, DEC, BIG, BOOL = StringType(), DateType(), TimestampType(), OUT, LongType(), BooleanType()


def _text(c):
    return clean_text(c)


def _upper(c):
    return clean_text(c, upper=True)


def _ingested(df: DataFrame):
    return F.col("_ingested_at").cast(TS)


def _build(df: DataFrame, mapping, spec: TableSpec, columns=None, dedup=dedup_latest) -> DataFrame:
    """Type, deduplicate and guard one table.

    With ``columns``, only those output columns (plus the key, the required
    columns and the load time) are built, so Parquet reads only the raw columns
    they come from: the deduplication compares whole rows, which would
    otherwise keep every raw column alive.  Among rows of one key and load that
    differ, the survivor is chosen on the kept columns.
    """
    keep = None if columns is None else {*columns, *spec.not_null, "ingerido_em"}
    pairs = [(name, t, expr) for (name, t), expr in zip(spec.columns, mapping, strict=True) if keep is None or name in keep]
    typed = df.select(*[expr.cast(t).alias(name) for name, t, expr in pairs])
    deduped = dedup(typed, spec.keys, ["ingerido_em"])
    return require(deduped, spec.not_null, spec.name)


CLIENT_MONTH = TableSpec(
    name="client_month",
    columns=[
        ("id_instalacao", S), ("dt_mes_referencia", D), ("usina", S), ("gerador", S), ("cod_distribuidora", S),
        ("saldo_bop_kwh", DEC), ("saldo_eop_kwh", DEC), ("qtd_churn_kwh", DEC),
        ("qtd_creditos_recebidos_mes_kwh", DEC), ("qtd_creditos_recebidos_meses_anteriores_kwh", DEC),
        ("qtd_creditos_faturados_kwh", DEC), ("qtd_creditos_compensados_mes_kwh", DEC),
        ("qtd_creditos_compensados_meses_anteriores_kwh", DEC), ("perc_desconto_cliente", DEC),
        ("perc_desconto_gerador", DEC), ("vlr_gmv_real_oficial_brl", DEC), ("vlr_gmv_gerador_brl", DEC),
        ("vlr_take_rate_plataforma_brl", DEC), ("vlr_tarifa_saida_brl_por_kwh", DEC),
        ("vlr_pis_cofins_nao_compensado_plataforma_brl_por_kwh", DEC),
        ("vlr_icms_nao_compensado_plataforma_brl_por_kwh", DEC),
        ("vlr_ajuste_custo_disponibilidade_gerador_brl", DEC), ("vlr_desconto_gerador_brl_por_kwh", DEC),
        ("etapa_processamento", S), ("status_processamento", S), ("txt_excecoes", S), ("ingerido_em", TS),
    ],
    keys=("id_instalacao", "dt_mes_referencia"),
    partition_by=("dt_mes_referencia",),
    cluster_by=("gerador", "usina", "id_instalacao"),
)


def trusted_client_month(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per installation and period from ``energy_clients``."""
    numbers = [
        "saldo_bop_k_wh", "saldo_eop_k_wh", "churn_k_wh", "creditos_recebidos_no_mes_k_wh",
        "creditos_recebidos_de_meses_anteriores_k_wh", "creditos_faturados_k_wh",
        "creditos_compensados_do_mes_k_wh", "creditos_compensados_de_meses_anteriores_k_wh",
        "desconto_cliente_percentage", "desconto_gerador_percentage", "gmv_real_oficial_brl", "gmv_gerador_brl",
        "take_rate_plataforma_brl", "tarifa_de_saida_brl_per_k_wh",
        "pis_per_cofins_nao_compensado_plataforma_brl_k_wh", "icms_nao_compensado_plataforma_brl_per_k_wh",
        "ajuste_custo_disp_gerador_brl", "desconto_gerador_brl_per_k_wh",
    ]
    mapping = [
        _text("numero_instalacao"), parse_date("mes_referencia"), _text("usina"), _text("gerador"), _upper("disco"),
        *[to_decimal(c) for c in numbers],
        _text("etapa"), _text("status"), clean_text("excecoes", null_tokens=("-",)), _ingested(raw),
    ]
    return _build(raw, mapping, CLIENT_MONTH, columns, dedup)


PLANT_MONTH = TableSpec(
    name="plant_month",
    columns=[
        ("usina", S), ("dt_mes_referencia", D), ("gerador", S), ("cod_distribuidora", S),
        ("qtd_creditos_injetados_kwh", DEC), ("qtd_geracao_prevista_contrato_kwh", DEC),
        ("qtd_geracao_realizada_gerador_kwh", DEC), ("vlr_tusd_brl", DEC), ("dt_mes_desconto_tusd_gerador", D),
        ("vlr_aluguel_imoveis_brl", DEC), ("vlr_aluguel_equipamento_brl", DEC), ("vlr_operacao_manutencao_brl", DEC),
        ("vlr_tusd_descontada_gerador_brl", DEC), ("ingerido_em", TS),
    ],
    keys=("usina", "dt_mes_referencia"),
    required=("gerador", "cod_distribuidora"),
    cluster_by=("gerador", "usina"),
)


def trusted_plant_month(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per plant and period from ``energy_farms``."""
    mapping = [
        _text("usina"), parse_date("mes_referencia"), _text("gerador"), _upper("disco"),
        to_decimal("creditos_injetados_k_wh"), to_decimal("geracao_prevista_no_contrato_k_wh"),
        to_decimal("geracao_realizada_gerador_k_wh"), to_decimal("tusd_brl"),
        parse_date("mes_de_desconto_tusd_gerador"), to_decimal("aluguel_imoveis_brl"),
        to_decimal("aluguel_equipamento_brl"), parse_decimal_text("operations_and_maintenance_cost_brl"),
        to_decimal("tusd_descontada_gerador"), _ingested(raw),
    ]
    return _build(raw, mapping, PLANT_MONTH, columns, dedup)


RATE_TIER = TableSpec(
    name="rate_tier",
    columns=[
        ("id_take_rate", S), ("perc_desempenho_min", DEC), ("perc_desempenho_max", DEC), ("perc_take_rate", DEC),
        ("id_gerador", S), ("gerador", S), ("cod_distribuidora", S), ("status_take_rate", S),
        ("dt_inicio_vigencia", D), ("dt_fim_vigencia", D), ("id_planilha_origem", S),
        ("ts_atualizacao_origem", TS), ("ingerido_em", TS),
    ],
    keys=("id_take_rate", "perc_desempenho_min"),
    required=("perc_desempenho_max", "perc_take_rate", "gerador", "cod_distribuidora",
              "dt_inicio_vigencia", "dt_fim_vigencia"),
)


def trusted_rate_tier(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per schedule and tier minimum from ``energy_generator_take_rates``."""
    mapping = [
        _text("id_tr"), to_decimal("desempenho_min"), to_decimal("desempenho_max"), to_decimal("tr_percentual"),
        _text("id_gerador"), _text("gerador"), _upper("disco"), _text("status"),
        parse_date("data_inicio"), parse_date("data_final"), _text("spreadsheet_id"),
        parse_timestamp("update_time"), _ingested(raw),
    ]
    return _build(raw, mapping, RATE_TIER, columns, dedup)


CHARGE = TableSpec(
    name="charge",
    columns=[
        ("id_cobranca", S), ("id_grafo_cobranca", S), ("id_faturamento", S), ("id_plano_faturamento", S),
        ("id_local", S), ("id_instalacao", S), ("cod_distribuidora", S), ("dt_mes_referencia", D),
        ("id_pipedrive", BIG), ("produto", S), ("tipo_provedor_cobranca", S), ("status_cobranca", S),
        ("id_assinante", S), ("tipo_assinante", S), ("tipo_cobranca", S), ("id_assinatura", S),
        ("ts_criado_em", TS), ("dt_pagamento", D), ("vlr_cobranca_brl", DEC), ("vlr_sem_descontos_brl", DEC),
        ("vlr_desconto_temporario_brl", DEC), ("ts_cancelamento", TS), ("motivo_cancelamento", S),
        ("tipo_cancelamento", S), ("cancelado_por", S), ("descricao_cancelamento", S),
        ("ts_ingestao_origem", TS), ("ingerido_em", TS),
    ],
    keys=("id_cobranca",),
    required=("id_grafo_cobranca", "id_faturamento", "id_local", "id_instalacao", "dt_mes_referencia"),
)


def trusted_charge(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per charge id from ``finance_charges``."""
    mapping = [
        _text("charge_id"), _text("source"), _text("billing_id"), _text("billing_plan_id"), _text("place_id"),
        _text("disco_consumer_unit_id"), _upper("distribution_company"), parse_date("reference_month"),
        F.col("pipedrive_id"), _text("product"), _text("charge_provider_type"), _text("status"),
        _text("subscriber_id"), _text("subscriber_type"), _text("type"), _text("subscription_id"),
        parse_timestamp("create_at"), parse_date("payment_date"), cents_to_money("amount"),
        cents_to_money("amount_without_discounts"), cents_to_money("temporary_discount_amount"),
        parse_timestamp("cancelled_at"), _text("cancellation_reason"), _text("cancellation_type"),
        _text("cancelled_by"), _text("cancellation_description"), parse_timestamp("ingestion_time"), _ingested(raw),
    ]
    return _build(raw, mapping, CHARGE, columns, dedup)


BILLING = TableSpec(
    name="billing",
    columns=[
        ("id_faturamento", S), ("id_grafo_faturamento", S), ("id_local", S), ("id_usina_backend", S),
        ("status_faturamento", S), ("vlr_faturamento_brl", DEC), ("vlr_sem_descontos_brl", DEC),
        ("vlr_desconto_temporario_brl", DEC), ("ts_criado_em", TS), ("dt_vencimento", D),
        ("dt_vencimento_original", D), ("ts_pagamento", TS), ("qtd_reagendamentos", BIG),
        ("ts_cancelamento", TS), ("motivo_cancelamento", S), ("tipo_cancelamento", S), ("cancelado_por", S),
        ("descricao_cancelamento", S), ("vlr_total_esperado_brl", DEC), ("vlr_juros_esperado_brl", DEC),
        ("vlr_multa_esperada_brl", DEC), ("vlr_total_pago_brl", DEC), ("vlr_juros_pago_brl", DEC),
        ("vlr_multa_paga_brl", DEC), ("id_recebedor", S), ("tipo_recebedor", S), ("ts_ingestao_origem", TS),
        ("ingerido_em", TS),
    ],
    keys=("id_faturamento",),
    required=("id_grafo_faturamento", "id_local"),
    partition_by=("mes_criacao",),
    partition_exprs={"mes_criacao": lambda: F.trunc(utc_date("ts_criado_em"), "month")},
)


def trusted_billing(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per billing id from ``finance_billings``, payment kept as a timestamp."""
    mapping = [
        _text("billing_id"), _text("source"), _text("place_id"), _text("billing_energy_farm_id"), _text("status"),
        cents_to_money("amount"), cents_to_money("amount_without_discounts"),
        cents_to_money("temporary_discount_amount"), parse_timestamp("create_at"), parse_date("due_date"),
        parse_date("original_due_date"), parse_timestamp("billing_payment_date"),
        F.col("billing_rescheduled_times"), parse_timestamp("cancelled_at"), _text("cancellation_reason"),
        _text("cancellation_type"), _text("cancelled_by"), _text("cancellation_description"),
        cents_to_money("billing_expected_total"), cents_to_money("billing_expected_interest"),
        cents_to_money("billing_expected_fine"), cents_to_money("billing_paid_total"),
        cents_to_money("billing_paid_interest"), cents_to_money("billing_paid_fine"),
        _text("billing_receiver_id"), _text("billing_receiver_type"), parse_timestamp("ingestion_time"),
        _ingested(raw),
    ]
    return _build(raw, mapping, BILLING, columns, dedup)


BANK_SLIP = TableSpec(
    name="bank_slip",
    columns=[
        ("id_boleto", BIG), ("id_grafo_boleto", S), ("id_local", S), ("status_boleto", S), ("ts_criado_em", TS),
        ("dt_vencimento", D), ("dt_pagamento", D), ("vlr_boleto_brl", DEC), ("num_nosso_numero", BIG),
        ("nome_recebedor", S), ("id_recebedor", S), ("tipo_recebedor", S), ("vlr_total_esperado_brl", DEC),
        ("vlr_juros_esperado_brl", DEC), ("vlr_multa_esperada_brl", DEC), ("vlr_total_pago_brl", DEC),
        ("vlr_juros_pago_brl", DEC), ("vlr_multa_paga_brl", DEC), ("ts_ingestao_origem", TS), ("ingerido_em", TS),
    ],
    keys=("id_boleto",),
    required=("id_grafo_boleto", "id_local"),
)


def trusted_bank_slip(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per slip id from ``finance_boletos``; slips carry no billing id."""
    mapping = [
        F.col("bank_slip_id"), _text("source"), _text("place_id"), _text("status"), parse_timestamp("create_at"),
        parse_date("due_date"), parse_date("payment_date"), cents_to_money("amount"), F.col("our_number"),
        _text("receiver_name"), _text("receiver_id"), _text("receiver_type"),
        cents_to_money("bank_slip_expected_total"), cents_to_money("bank_slip_expected_interest"),
        cents_to_money("bank_slip_expected_fine"), cents_to_money("bank_slip_paid_total"),
        cents_to_money("bank_slip_paid_interest"), cents_to_money("bank_slip_paid_fine"),
        parse_timestamp("ingestion_time"), _ingested(raw),
    ]
    return _build(raw, mapping, BANK_SLIP, columns, dedup)


PIX = TableSpec(
    name="pix",
    columns=[
        ("id_pix", S), ("id_grafo_pix", S), ("id_faturamento", S), ("id_transacao", S), ("id_local", S),
        ("status_pix", S), ("ts_criado_em", TS), ("dt_vencimento", D), ("dt_pagamento", D), ("vlr_pix_brl", DEC),
        ("id_recebedor", S), ("tipo_recebedor", S), ("vlr_total_esperado_brl", DEC), ("vlr_juros_esperado_brl", DEC),
        ("vlr_multa_esperada_brl", DEC), ("vlr_total_pago_brl", DEC), ("vlr_juros_pago_brl", DEC),
        ("vlr_multa_paga_brl", DEC), ("cod_pix", S), ("ts_ingestao_origem", TS), ("ingerido_em", TS),
    ],
    keys=("id_pix",),
    required=("id_grafo_pix", "id_faturamento", "id_local"),
)


def trusted_pix(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per pix id from ``finance_pixs``, with its billing id."""
    mapping = [
        _text("pix_id"), _text("source"), _text("billing_id"), _text("tx_id"), _text("place_id"), _text("status"),
        parse_timestamp("create_at"), parse_date("due_date"), parse_date("payment_date"), cents_to_money("amount"),
        _text("receiver_id"), _text("receiver_type"), cents_to_money("pix_expected_total"),
        cents_to_money("pix_expected_interest"), cents_to_money("pix_expected_fine"),
        cents_to_money("pix_paid_total"), cents_to_money("pix_paid_interest"), cents_to_money("pix_paid_fine"),
        _text("pix_code"), parse_timestamp("ingestion_time"), _ingested(raw),
    ]
    return _build(raw, mapping, PIX, columns, dedup)


FINANCE_EDGE = TableSpec(
    name="finance_edge",
    columns=[
        ("id_grafo_origem", S), ("tipo_entidade_origem", S), ("id_origem", S), ("id_grafo_destino", S),
        ("tipo_entidade_destino", S), ("id_destino", S), ("ts_criado_em", TS), ("ts_ingestao_origem", TS),
        ("ingerido_em", TS),
    ],
    keys=("id_grafo_origem", "id_grafo_destino"),
    required=("tipo_entidade_origem", "id_origem", "tipo_entidade_destino", "id_destino"),
)


def trusted_finance_edge(raw: DataFrame, columns=None, dedup=dedup_latest) -> DataFrame:
    """One row per (source node, target node) of ``finance_relations``."""
    raw = raw.select("*", _text("source").alias("__src"), _text("target").alias("__dst"))
    src, dst = F.col("__src"), F.col("__dst")
    mapping = [
        src, node_type(src), node_id(src), dst, node_type(dst), node_id(dst),
        parse_timestamp("create_at"), parse_timestamp("ingestion_time"), _ingested(raw),
    ]
    return _build(raw, mapping, FINANCE_EDGE, columns, dedup)


PAYMENT_INSTRUMENT = TableSpec(
    name="payment_instrument",
    columns=[
        ("tipo_instrumento", S), ("id_instrumento", S), ("id_grafo_instrumento", S), ("id_faturamento", S),
        ("id_local", S), ("status_instrumento", S), ("ts_criado_em", TS), ("dt_vencimento", D), ("dt_pagamento", D),
        ("vlr_instrumento_brl", DEC), ("vlr_total_esperado_brl", DEC), ("vlr_juros_esperado_brl", DEC),
        ("vlr_multa_esperada_brl", DEC), ("vlr_total_pago_brl", DEC), ("vlr_juros_pago_brl", DEC),
        ("vlr_multa_paga_brl", DEC), ("id_recebedor", S), ("tipo_recebedor", S), ("ts_ingestao_origem", TS),
        ("ingerido_em", TS),
    ],
    keys=("tipo_instrumento", "id_instrumento"),
    required=("id_grafo_instrumento", "id_faturamento"),
)

_INSTRUMENT_COPY = [
    "id_local", "ts_criado_em", "dt_vencimento", "dt_pagamento", "vlr_total_esperado_brl", "vlr_juros_esperado_brl",
    "vlr_multa_esperada_brl", "vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl", "id_recebedor",
    "tipo_recebedor", "ts_ingestao_origem", "ingerido_em",
]


def slip_billing(edges: DataFrame) -> DataFrame:
    """Billing of each slip graph id: the greatest billing id (as text) claiming it."""
    claims = edges.filter((F.col("tipo_entidade_origem") == "billing") & (F.col("tipo_entidade_destino") == "boleto"))
    return claims.groupBy("id_grafo_destino").agg(F.max("id_origem").alias("id_faturamento"))


def payment_instruments(slips: DataFrame, pix: DataFrame, edges: DataFrame, columns=None) -> DataFrame:
    """Slips and pix stacked in one shape; a slip's billing comes from the graph.

    Slip and pix ids are unique in their trusted tables and the two parts differ
    in ``tipo_instrumento``, so the stacked rows are already one per
    (type, id) and need no further deduplication shuffle.
    """
    copy = [c for c in _INSTRUMENT_COPY if columns is None or c in columns or c == "ingerido_em"]
    owner = slip_billing(edges)
    s = slips.join(owner, slips["id_grafo_boleto"] == owner["id_grafo_destino"], "left").select(
        F.lit("boleto").alias("tipo_instrumento"),
        F.col("id_boleto").cast("string").alias("id_instrumento"),
        F.col("id_grafo_boleto").alias("id_grafo_instrumento"),
        owner["id_faturamento"],
        F.col("status_boleto").alias("status_instrumento"),
        F.col("vlr_boleto_brl").alias("vlr_instrumento_brl"),
        *copy,
    )
    p = pix.select(
        F.lit("pix").alias("tipo_instrumento"),
        F.col("id_pix").alias("id_instrumento"),
        F.col("id_grafo_pix").alias("id_grafo_instrumento"),
        "id_faturamento",
        F.col("status_pix").alias("status_instrumento"),
        F.col("vlr_pix_brl").alias("vlr_instrumento_brl"),
        *copy,
    )
    names = [n for n in PAYMENT_INSTRUMENT.names if columns is None or n in columns or n in PAYMENT_INSTRUMENT.not_null
             or n in ("vlr_instrumento_brl", "status_instrumento", "ingerido_em")]
    stacked = s.unionByName(p).select(*names)
    return require(stacked, PAYMENT_INSTRUMENT.not_null, PAYMENT_INSTRUMENT.name)


def trusted_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All trusted tables and the payment instruments, as lazy frames."""
    t = {
        "client_month": trusted_client_month(raw["energy_clients"]),
        "plant_month": trusted_plant_month(raw["energy_farms"]),
        "rate_tier": trusted_rate_tier(raw["energy_generator_take_rates"]),
        "charge": trusted_charge(raw["finance_charges"]),
        "billing": trusted_billing(raw["finance_billings"]),
        "bank_slip": trusted_bank_slip(raw["finance_boletos"]),
        "pix": trusted_pix(raw["finance_pixs"]),
        "finance_edge": trusted_finance_edge(raw["finance_relations"]),
    }
    t["payment_instrument"] = payment_instruments(t["bank_slip"], t["pix"], t["finance_edge"])
    return t


SPECS = {
    "client_month": CLIENT_MONTH,
    "plant_month": PLANT_MONTH,
    "rate_tier": RATE_TIER,
    "charge": CHARGE,
    "billing": BILLING,
    "bank_slip": BANK_SLIP,
    "pix": PIX,
    "finance_edge": FINANCE_EDGE,
    "payment_instrument": PAYMENT_INSTRUMENT,
}


# Columns the close reads from each trusted table (keys, required columns and
# the load time are always kept).  Building only these lets Parquet skip the rest.
CLOSE_COLUMNS = {
    "client_month": ["gerador", "usina", "cod_distribuidora", "vlr_gmv_real_oficial_brl", "vlr_gmv_gerador_brl",
                     "qtd_creditos_faturados_kwh", "qtd_creditos_recebidos_mes_kwh"],
    "charge": ["id_instalacao", "dt_mes_referencia", "id_faturamento", "id_local", "status_cobranca", "ts_criado_em",
               "vlr_cobranca_brl"],
    "billing": ["status_faturamento", "ts_criado_em", "dt_vencimento", "dt_vencimento_original", "ts_pagamento",
                "vlr_faturamento_brl", "vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl"],
    "bank_slip": ["status_boleto", "vlr_boleto_brl"],
    "pix": ["status_pix", "vlr_pix_brl"],
    "finance_edge": [],
    "payment_instrument": ["status_instrumento"],
}

BUILDERS = {
    "client_month": (trusted_client_month, "energy_clients"),
    "plant_month": (trusted_plant_month, "energy_farms"),
    "rate_tier": (trusted_rate_tier, "energy_generator_take_rates"),
    "charge": (trusted_charge, "finance_charges"),
    "billing": (trusted_billing, "finance_billings"),
    "bank_slip": (trusted_bank_slip, "finance_boletos"),
    "pix": (trusted_pix, "finance_pixs"),
    "finance_edge": (trusted_finance_edge, "finance_relations"),
}


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) for each trusted table: the same cleaning, typing and latest-load rule,
# written independently of the DataFrame code; tests compare the two.

def _sql_text(c: str) -> str:
    return f"NULLIF(regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), '')"


def _sql_upper(c: str) -> str:
    return f"UPPER({_sql_text(c)})"


def _sql_date(c: str) -> str:
    t = _sql_text(c)
    return f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _sql_timestamp(c: str) -> str:
    t = _sql_text(c)
    pattern = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?( UTC)?"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN TRY_CAST(regexp_replace({t}, ' UTC$', '') AS TIMESTAMP) END")


def _sql_decimal(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38,9))"


def _sql_cents(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(38,9))"


def _sql_decimal_text(c: str) -> str:
    t = _sql_text(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
            f"THEN CAST(ROUND(CAST({t} AS DECIMAL(38,12)), 9) AS DECIMAL(38,9)) END")


_SQL_INGESTED = "timezone('UTC', _ingested_at)"


def _trusted_sql(source: str, spec: TableSpec, exprs: list[str]) -> str:
    cols = ",\n    ".join(f"{e} AS {n}" for (n, _), e in zip(spec.columns, exprs, strict=True))
    keys = ", ".join(spec.keys)
    return (f"SELECT * FROM (\n  SELECT\n    {cols}\n  FROM {source}\n) AS t\n"
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ingerido_em DESC) = 1")


_CLIENT_NUMBERS = [
    "saldo_bop_k_wh", "saldo_eop_k_wh", "churn_k_wh", "creditos_recebidos_no_mes_k_wh",
    "creditos_recebidos_de_meses_anteriores_k_wh", "creditos_faturados_k_wh", "creditos_compensados_do_mes_k_wh",
    "creditos_compensados_de_meses_anteriores_k_wh", "desconto_cliente_percentage", "desconto_gerador_percentage",
    "gmv_real_oficial_brl", "gmv_gerador_brl", "take_rate_plataforma_brl", "tarifa_de_saida_brl_per_k_wh",
    "pis_per_cofins_nao_compensado_plataforma_brl_k_wh", "icms_nao_compensado_plataforma_brl_per_k_wh",
    "ajuste_custo_disp_gerador_brl", "desconto_gerador_brl_per_k_wh",
]

TRUSTED_CLIENT_MONTH_SQL = _trusted_sql("energy_clients", CLIENT_MONTH, [
    _sql_text("numero_instalacao"), _sql_date("mes_referencia"), _sql_text("usina"), _sql_text("gerador"),
    _sql_upper("disco"), *[_sql_decimal(c) for c in _CLIENT_NUMBERS], _sql_text("etapa"), _sql_text("status"),
    f"NULLIF({_sql_text('excecoes')}, '-')", _SQL_INGESTED,
])

TRUSTED_PLANT_MONTH_SQL = _trusted_sql("energy_farms", PLANT_MONTH, [
    _sql_text("usina"), _sql_date("mes_referencia"), _sql_text("gerador"), _sql_upper("disco"),
    _sql_decimal("creditos_injetados_k_wh"), _sql_decimal("geracao_prevista_no_contrato_k_wh"),
    _sql_decimal("geracao_realizada_gerador_k_wh"), _sql_decimal("tusd_brl"), _sql_date("mes_de_desconto_tusd_gerador"),
    _sql_decimal("aluguel_imoveis_brl"), _sql_decimal("aluguel_equipamento_brl"),
    _sql_decimal_text("operations_and_maintenance_cost_brl"), _sql_decimal("tusd_descontada_gerador"), _SQL_INGESTED,
])

TRUSTED_RATE_TIER_SQL = _trusted_sql("energy_generator_take_rates", RATE_TIER, [
    _sql_text("id_tr"), _sql_decimal("desempenho_min"), _sql_decimal("desempenho_max"), _sql_decimal("tr_percentual"),
    _sql_text("id_gerador"), _sql_text("gerador"), _sql_upper("disco"), _sql_text("status"), _sql_date("data_inicio"),
    _sql_date("data_final"), _sql_text("spreadsheet_id"), _sql_timestamp("update_time"), _SQL_INGESTED,
])

TRUSTED_CHARGE_SQL = _trusted_sql("finance_charges", CHARGE, [
    _sql_text("charge_id"), _sql_text("source"), _sql_text("billing_id"), _sql_text("billing_plan_id"),
    _sql_text("place_id"), _sql_text("disco_consumer_unit_id"), _sql_upper("distribution_company"),
    _sql_date("reference_month"), "pipedrive_id", _sql_text("product"), _sql_text("charge_provider_type"),
    _sql_text("status"), _sql_text("subscriber_id"), _sql_text("subscriber_type"), _sql_text("type"),
    _sql_text("subscription_id"), _sql_timestamp("create_at"), _sql_date("payment_date"), _sql_cents("amount"),
    _sql_cents("amount_without_discounts"), _sql_cents("temporary_discount_amount"), _sql_timestamp("cancelled_at"),
    _sql_text("cancellation_reason"), _sql_text("cancellation_type"), _sql_text("cancelled_by"),
    _sql_text("cancellation_description"), _sql_timestamp("ingestion_time"), _SQL_INGESTED,
])

TRUSTED_BILLING_SQL = _trusted_sql("finance_billings", BILLING, [
    _sql_text("billing_id"), _sql_text("source"), _sql_text("place_id"), _sql_text("billing_energy_farm_id"),
    _sql_text("status"), _sql_cents("amount"), _sql_cents("amount_without_discounts"),
    _sql_cents("temporary_discount_amount"), _sql_timestamp("create_at"), _sql_date("due_date"),
    _sql_date("original_due_date"), _sql_timestamp("billing_payment_date"), "billing_rescheduled_times",
    _sql_timestamp("cancelled_at"), _sql_text("cancellation_reason"), _sql_text("cancellation_type"),
    _sql_text("cancelled_by"), _sql_text("cancellation_description"), _sql_cents("billing_expected_total"),
    _sql_cents("billing_expected_interest"), _sql_cents("billing_expected_fine"), _sql_cents("billing_paid_total"),
    _sql_cents("billing_paid_interest"), _sql_cents("billing_paid_fine"), _sql_text("billing_receiver_id"),
    _sql_text("billing_receiver_type"), _sql_timestamp("ingestion_time"), _SQL_INGESTED,
])

TRUSTED_BANK_SLIP_SQL = _trusted_sql("finance_boletos", BANK_SLIP, [
    "bank_slip_id", _sql_text("source"), _sql_text("place_id"), _sql_text("status"), _sql_timestamp("create_at"),
    _sql_date("due_date"), _sql_date("payment_date"), _sql_cents("amount"), "our_number", _sql_text("receiver_name"),
    _sql_text("receiver_id"), _sql_text("receiver_type"), _sql_cents("bank_slip_expected_total"),
    _sql_cents("bank_slip_expected_interest"), _sql_cents("bank_slip_expected_fine"), _sql_cents("bank_slip_paid_total"),
    _sql_cents("bank_slip_paid_interest"), _sql_cents("bank_slip_paid_fine"), _sql_timestamp("ingestion_time"),
    _SQL_INGESTED,
])

TRUSTED_PIX_SQL = _trusted_sql("finance_pixs", PIX, [
    _sql_text("pix_id"), _sql_text("source"), _sql_text("billing_id"), _sql_text("tx_id"), _sql_text("place_id"),
    _sql_text("status"), _sql_timestamp("create_at"), _sql_date("due_date"), _sql_date("payment_date"),
    _sql_cents("amount"), _sql_text("receiver_id"), _sql_text("receiver_type"), _sql_cents("pix_expected_total"),
    _sql_cents("pix_expected_interest"), _sql_cents("pix_expected_fine"), _sql_cents("pix_paid_total"),
    _sql_cents("pix_paid_interest"), _sql_cents("pix_paid_fine"), _sql_text("pix_code"),
    _sql_timestamp("ingestion_time"), _SQL_INGESTED,
])


def _sql_node_type(c: str) -> str:
    return f"LOWER(split_part({_sql_text(c)}, '#', 1))"


def _sql_node_id(c: str) -> str:
    t = _sql_text(c)
    return f"CASE WHEN strpos({t}, '#') > 0 THEN substr({t}, strpos({t}, '#') + 1) ELSE {t} END"


TRUSTED_FINANCE_EDGE_SQL = _trusted_sql("finance_relations", FINANCE_EDGE, [
    _sql_text("source"), _sql_node_type("source"), _sql_node_id("source"), _sql_text("target"),
    _sql_node_type("target"), _sql_node_id("target"), _sql_timestamp("create_at"), _sql_timestamp("ingestion_time"),
    _SQL_INGESTED,
])


PAYMENT_INSTRUMENTS_SQL = f"""
WITH bank_slip AS ({TRUSTED_BANK_SLIP_SQL}),
pix AS ({TRUSTED_PIX_SQL}),
finance_edge AS ({TRUSTED_FINANCE_EDGE_SQL}),
owner AS (
  SELECT id_grafo_destino, max(id_origem) AS id_faturamento FROM finance_edge
  WHERE tipo_entidade_origem = 'billing' AND tipo_entidade_destino = 'boleto' GROUP BY id_grafo_destino
)
SELECT 'boleto' AS tipo_instrumento, CAST(s.id_boleto AS VARCHAR) AS id_instrumento,
       s.id_grafo_boleto AS id_grafo_instrumento, o.id_faturamento, s.id_local, s.status_boleto AS status_instrumento,
       s.ts_criado_em, s.dt_vencimento, s.dt_pagamento, s.vlr_boleto_brl AS vlr_instrumento_brl,
       s.vlr_total_esperado_brl, s.vlr_juros_esperado_brl, s.vlr_multa_esperada_brl, s.vlr_total_pago_brl,
       s.vlr_juros_pago_brl, s.vlr_multa_paga_brl, s.id_recebedor, s.tipo_recebedor, s.ts_ingestao_origem,
       s.ingerido_em
FROM bank_slip s LEFT JOIN owner o ON o.id_grafo_destino = s.id_grafo_boleto
UNION ALL
SELECT 'pix', id_pix, id_grafo_pix, id_faturamento, id_local, status_pix, ts_criado_em, dt_vencimento, dt_pagamento,
       vlr_pix_brl, vlr_total_esperado_brl, vlr_juros_esperado_brl, vlr_multa_esperada_brl, vlr_total_pago_brl,
       vlr_juros_pago_brl, vlr_multa_paga_brl, id_recebedor, tipo_recebedor, ts_ingestao_origem, ingerido_em
FROM pix
"""
