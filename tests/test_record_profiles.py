"""Profiles of whole trusted tables on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from settlr.plans import record_profiles as profiles

M1, M2, M4 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 4, 1)
PAID = ("vlr_total_esperado_brl decimal(38,9), vlr_juros_esperado_brl decimal(38,9), vlr_multa_esperada_brl decimal(38,9), "
        "vlr_total_pago_brl decimal(38,9), vlr_juros_pago_brl decimal(38,9), vlr_multa_paga_brl decimal(38,9)")


def collections(spark):
    charges = spark.createDataFrame(
        [("paid", M1, None, D(10), D(12), D(2)), (None, None, dt.datetime(2025, 1, 2), D("10.01"), D(12), D(2)),
         ("paid", None, None, None, D(12), D(2))],
        "status_cobranca string, dt_pagamento date, ts_cancelamento timestamp, vlr_cobranca_brl decimal(38,9), "
        "vlr_sem_descontos_brl decimal(38,9), vlr_desconto_temporario_brl decimal(38,9)")
    rows = [("paid", M1, D(10), D(11), D(1), D(0), D(1), D(1), D(1)), ("paid", None, D(5), D(9), D(1), D(1), None, None, None)]
    slips = spark.createDataFrame(rows, f"status_boleto string, dt_pagamento date, vlr_boleto_brl decimal(38,9), {PAID}")
    pix = spark.createDataFrame([], f"status_pix string, dt_pagamento date, vlr_pix_brl decimal(38,9), {PAID}")
    return charges, slips, pix


def test_collections_per_status(spark):
    got = {tuple(r) for r in profiles.collection_status_profile(*collections(spark)).collect()}
    assert got == {("cobranca", "paid", 2, 1, 0, None, None, D(10)), ("cobranca", None, 1, 1, 1, None, None, D("10.01")),
                   ("boleto", "paid", 2, 1, None, 0, 1, D(15))}


def test_collection_amounts_that_do_not_add_up(spark):
    got = {r[0]: tuple(r)[1:] for r in profiles.collection_amount_profile(*collections(spark)).collect()}
    assert got["cobranca"] == (D(10), D("10.01"), D("10.01"), D("20.01"), 1, None, None, None)
    assert got["boleto"] == (D(5), D("7.5"), D(10), D(15), None, 1, 1, 1)
    assert got["pix"] == (None, None, None, None, None, 0, 0, 0)


def test_balance_checks_count_both_sides(spark):
    names = ["saldo_bop_kwh", "saldo_eop_kwh", "qtd_churn_kwh", "qtd_creditos_recebidos_mes_kwh",
             "qtd_creditos_recebidos_meses_anteriores_kwh", "qtd_creditos_faturados_kwh", "qtd_creditos_compensados_mes_kwh",
             "qtd_creditos_compensados_meses_anteriores_kwh"]
    zero = D(0)
    rows = [("a", M1, zero, D(5), D(5), D(5), zero, zero, zero, zero),
            ("a", M2, D("5.000000002"), D(5), zero, zero, zero, D(1), zero, zero),  # follows; within the tolerance
            ("a", M4, D(9), D(9), D(1), zero, zero, D(-1), D(-1), zero),  # a month is missing before it
            ("b", M1, zero, None, None, zero, zero, zero, zero, zero), ("b", M2, D(1), D(3), None, zero, zero, zero, zero, zero)]
    df = spark.createDataFrame(rows, "id_instalacao string, dt_mes_referencia date, " + ", ".join(f"{n} decimal(38,9)" for n in names))
    assert tuple(profiles.balance_check_summary(df).first()) == (2, 1, 0, D("0.000000002"), 5, 2, 2, 4, 1, 1, 2, 1)


def test_client_months_by_valid_schedules(spark):
    clients = spark.createDataFrame([("g", "u", M1)] * 3 + [("g", "u", M4), (None, "u", M1)],
                                    "gerador string, cod_distribuidora string, dt_mes_referencia date")
    tiers = spark.createDataFrame(
        [("t1", "g", "u", M1, M2), ("t1", "g", "u", M1, M2), ("t2", "g", "u", M1, M1)],
        "id_take_rate string, gerador string, cod_distribuidora string, dt_inicio_vigencia date, dt_fim_vigencia date")
    assert {tuple(r) for r in profiles.client_schedule_coverage(clients, tiers).collect()} == {(2, 3), (0, 2)}
