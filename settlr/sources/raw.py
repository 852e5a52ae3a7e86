"""Readers for the eight raw source tables and shared session settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Columns of each raw table that the close reads, besides the load time.
RAW_COLUMNS = {
    "energy_clients": """
        numero_instalacao mes_referencia usina gerador disco saldo_bop_k_wh saldo_eop_k_wh churn_k_wh
        creditos_recebidos_no_mes_k_wh creditos_recebidos_de_meses_anteriores_k_wh creditos_faturados_k_wh
        creditos_compensados_do_mes_k_wh creditos_compensados_de_meses_anteriores_k_wh
        desconto_cliente_percentage desconto_gerador_percentage gmv_real_oficial_brl gmv_gerador_brl
        take_rate_plataforma_brl tarifa_de_saida_brl_per_k_wh pis_per_cofins_nao_compensado_plataforma_brl_k_wh
        icms_nao_compensado_plataforma_brl_per_k_wh ajuste_custo_disp_gerador_brl desconto_gerador_brl_per_k_wh
        etapa status excecoes""".split(),
    "energy_farms": """
        gerador usina disco mes_referencia creditos_injetados_k_wh geracao_prevista_no_contrato_k_wh
        geracao_realizada_gerador_k_wh tusd_brl mes_de_desconto_tusd_gerador aluguel_imoveis_brl
        aluguel_equipamento_brl operations_and_maintenance_cost_brl tusd_descontada_gerador""".split(),
    "energy_generator_take_rates": """
        update_time spreadsheet_id id_gerador id_tr desempenho_min desempenho_max tr_percentual status
        data_inicio data_final gerador disco""".split(),
    "finance_billings": """
        source billing_id place_id amount amount_without_discounts temporary_discount_amount status create_at
        due_date original_due_date billing_payment_date billing_energy_farm_id billing_rescheduled_times
        cancelled_at cancellation_reason cancellation_type cancelled_by cancellation_description
        billing_expected_total billing_expected_interest billing_expected_fine billing_paid_total
        billing_paid_interest billing_paid_fine billing_receiver_id billing_receiver_type ingestion_time""".split(),
    "finance_charges": """
        source charge_id create_at payment_date amount amount_without_discounts temporary_discount_amount
        billing_plan_id place_id disco_consumer_unit_id distribution_company reference_month pipedrive_id
        product charge_provider_type status subscriber_id subscriber_type cancelled_at cancellation_reason
        cancellation_type cancelled_by cancellation_description type billing_id subscription_id ingestion_time""".split(),
    "finance_boletos": """
        source bank_slip_id create_at amount place_id due_date our_number receiver_name receiver_id
        receiver_type bank_slip_expected_total bank_slip_expected_interest bank_slip_expected_fine
        bank_slip_paid_total bank_slip_paid_interest bank_slip_paid_fine payment_date status ingestion_time""".split(),
    "finance_pixs": """
        source pix_id create_at status amount due_date place_id receiver_id receiver_type pix_expected_total
        pix_expected_interest pix_expected_fine pix_paid_total pix_paid_interest pix_paid_fine payment_date
        billing_id pix_code tx_id ingestion_time""".split(),
    "finance_relations": """
        source target create_at ingestion_time""".split(),
}
RAW_TABLES = tuple(RAW_COLUMNS)


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eight raw tables under ``root``, keyed by name (lazy)."""
    return {n: read_table(spark, root, n) for n in RAW_TABLES}


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables written by one run.

    Lives under the cluster's shared ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder below its warehouse.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work")
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
