"""The payout statement: lines worked out by hand, and their sums against the published report."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D
from settlr.plans import payouts

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
AMOUNT = "decimal(38,9)"


def test_lines_of_a_plant_month(spark):
    published = spark.createDataFrame([("G", "U", "X", FEB, D("0.1"))],
                                      f"gerador string, usina string, cod_distribuidora string, dt_mes_referencia date, perc_take_rate_aplicado {AMOUNT}")
    billed = spark.createDataFrame([
        ("G", "U", "X", FEB, "paid", "b1", D(100), D(3), D(2), True),
        ("G", "U", "X", FEB, "late", "b2", D(0), D(7), D(1), False),
        ("G", "U", "X", FEB, "open", None, None, None, None, False),
        ("G", "U", "X", JAN, "unpublished", "b3", D(50), D(0), D(0), True),
    ], "gerador string, usina string, cod_distribuidora string, dt_mes_referencia date, id_instalacao string, id_faturamento string, "
       f"vlr_liquidado_gerador_d60_brl {AMOUNT}, vlr_juros_pago_brl {AMOUNT}, vlr_multa_paga_brl {AMOUNT}, flg_pago_ate_d60 boolean")
    plants = spark.createDataFrame([
        ("G", "U", "X", JAN, FEB, D(30)), ("G", "U", "X", FEB, FEB, None), ("G", "U", "X", FEB, JAN, D(9)),
        ("G", "V", "X", JAN, FEB, D(9)), ("G", "U", "X", JAN, None, D(9)),
    ], "gerador string, usina string, cod_distribuidora string, dt_mes_referencia date, dt_mes_desconto_tusd_gerador date, "
       f"vlr_tusd_descontada_gerador_brl {AMOUNT}")
    lines = payouts.payout_statement(published, billed, plants)
    assert {tuple(r)[3:] for r in lines.collect()} == {
        (FEB, "cliente", FEB, "paid", "b1", D(100), D(5), D("10.5"), D("94.5")),
        (FEB, "cliente", FEB, "late", "b2", D(0), D(0), D(0), D(0)),
        (FEB, "cliente", FEB, "open", None, D(0), D(0), D(0), D(0)),
        (FEB, "tusd", JAN, None, None, D(0), D(0), D(0), D(-30)),
        (FEB, "tusd", FEB, None, None, D(0), D(0), D(0), D(0)),
    }
