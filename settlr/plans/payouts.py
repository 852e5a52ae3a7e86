"""The payout statement: the installations and grid fees behind every published payout.

A generator's payout is a sum over client-months, less the grid fees deducted in the
month.  Each of these becomes a line with its own share for platform and generator, so
that the lines of a plant-month add up to what the report published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlr.functions.types import OUT, money, mul, nz, zero
from settlr.plans.performance import PLANT_KEY

#: What the statement reads of plant-months.
PLANT_COLUMNS = ["gerador", "usina", "cod_distribuidora", "dt_mes_referencia", "dt_mes_desconto_tusd_gerador",
                 "vlr_tusd_descontada_gerador_brl"]
STATEMENT_COLUMNS = [*PLANT_KEY, "tipo_linha", "dt_mes_origem", "id_instalacao", "id_faturamento", "vlr_principal_brl",
                     "vlr_encargos_brl", "vlr_plataforma_brl", "vlr_gerador_brl"]


def client_lines(published: DataFrame, client_billing: DataFrame) -> DataFrame:
    """One line per client-month of a published plant-month, unpaid ones too.

    The platform takes its rate of the principal settled in the grace window and of the
    interest and fine paid with it; the generator gets the rest.
    """
    extras = money(nz(F.col("vlr_juros_pago_brl")) + nz(F.col("vlr_multa_paga_brl")))
    lines = client_billing.select(
        *PLANT_KEY, "id_instalacao", "id_faturamento",
        nz(F.col("vlr_liquidado_gerador_d60_brl")).alias("vlr_principal_brl"),
        F.when(F.col("flg_pago_ate_d60"), extras).otherwise(zero()).alias("vlr_encargos_brl"))
    total = money(F.col("vlr_principal_brl") + F.col("vlr_encargos_brl"))
    rated = lines.join(published.select(*PLANT_KEY, "perc_take_rate_aplicado"), PLANT_KEY).withColumn(
        "vlr_plataforma_brl", mul(total, F.col("perc_take_rate_aplicado")))
    return _statement(rated, "cliente", F.col("dt_mes_referencia"), total - F.col("vlr_plataforma_brl"))


def fee_lines(published: DataFrame, plants: DataFrame) -> DataFrame:
    """One line per plant-month whose grid fee was deducted in a published month of the same plant."""
    fees = plants.where(F.col("dt_mes_desconto_tusd_gerador").isNotNull()).select(
        "gerador", "usina", "cod_distribuidora", F.col("dt_mes_desconto_tusd_gerador").alias("dt_mes_referencia"),
        F.col("dt_mes_referencia").alias("origem"), nz(F.col("vlr_tusd_descontada_gerador_brl")).alias("fee"))
    none = F.lit(None).cast("string")
    lines = fees.join(published.select(*PLANT_KEY), PLANT_KEY).withColumns({
        "id_instalacao": none, "id_faturamento": none, "vlr_principal_brl": zero(), "vlr_encargos_brl": zero(),
        "vlr_plataforma_brl": zero()})
    return _statement(lines, "tusd", F.col("origem"), -F.col("fee"))


def _statement(lines: DataFrame, kind: str, origin: Column, generator: Column) -> DataFrame:
    new = {"tipo_linha": F.lit(kind), "dt_mes_origem": origin, "vlr_gerador_brl": generator}
    columns = {c: new.get(c, F.col(c)) for c in STATEMENT_COLUMNS}
    return lines.select(*((v.cast(OUT) if c.startswith("vlr_") else v).alias(c) for c, v in columns.items()))


def payout_statement(published: DataFrame, client_billing: DataFrame, plants: DataFrame) -> DataFrame:
    """All lines behind the ``published`` report rows."""
    return client_lines(published, client_billing).unionByName(fee_lines(published, plants))
