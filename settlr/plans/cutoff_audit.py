"""What the older report summed per plant under its cut-off calendar, and the delivery ratios it derived.

The older report joined every slip and pix of a billing, so money counts once per attempt.
That multiplication is kept here as a factor per billing instead of being joined out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlr.functions.types import OUT, div, least_strict, money, mul
from settlr.plans.cutoff import CUTOFF_KEY, ELIGIBLE_CHARGE_STATUS, whole_units


def _attempts(edges: DataFrame, slips: DataFrame, pix: DataFrame) -> DataFrame:
    """Per billing node: the rows its slips and pix make, and the whole units paid net and on top."""
    paid = ["vlr_total_pago_brl", "vlr_juros_pago_brl", "vlr_multa_paga_brl"]
    instruments = slips.select(F.col("id_grafo_boleto").alias("id_grafo_destino"), *paid).unionByName(
        pix.select(F.col("id_grafo_pix").alias("id_grafo_destino"), *paid))
    total, interest, fine = (money(F.col(c)) for c in paid)
    kind = F.col("tipo_entidade_destino")
    rows = edges.filter(kind.isin("boleto", "pix")).select("id_grafo_origem", "id_grafo_destino", "tipo_entidade_destino")
    return rows.join(instruments, "id_grafo_destino", "left").groupBy("id_grafo_origem").agg(
        (F.greatest(F.count_if(kind == "boleto"), F.lit(1)) + F.greatest(F.count_if(kind == "pix"), F.lit(1))).alias("n"),
        F.sum(whole_units(total - interest - fine)).alias("net"), F.sum(whole_units(interest + fine)).alias("extras"))


def settlement_by_cutoff(charges, billings, edges, slips, pix, clients) -> DataFrame:
    """Charged and paid sums per plant and report month, of the month's own period and of earlier ones.

    A charge touches at most two report months: its own period, and the month before
    its payment if that is later.  Events are summed per plant, period and payment
    month before they are sent there.  A sum is NULL where each of the plant's events
    up to the month belongs to it and none has an amount.
    """
    charge = charges.filter(F.col("status_cobranca").isin(*ELIGIBLE_CHARGE_STATUS)).select(
        F.col("id_grafo_cobranca").alias("id_grafo_destino"), "id_instalacao", "dt_mes_referencia",
        F.trunc("dt_pagamento", "month").alias("paid"))
    billing = billings.select(F.col("id_grafo_faturamento").alias("id_grafo_origem"),
                              F.col("ts_criado_em").isNotNull().alias("issued"))
    client = clients.select(*CUTOFF_KEY, "id_instalacao", "dt_mes_referencia", "vlr_gmv_gerador_brl",
                            "qtd_creditos_faturados_kwh")
    pairs = edges.select("id_grafo_origem", "id_grafo_destino").join(charge, "id_grafo_destino").join(
        billing, "id_grafo_origem").join(client, ["id_instalacao", "dt_mes_referencia"])
    events = pairs.join(_attempts(edges, slips, pix), "id_grafo_origem", "left").withColumn("n", F.coalesce("n", F.lit(2)))
    groups = events.groupBy(*CUTOFF_KEY, "dt_mes_referencia", "paid", "issued").agg(
        F.sum("n").alias("n"), F.sum(mul(F.col("vlr_gmv_gerador_brl"), F.col("n"))).alias("gmv"),
        F.sum("net").alias("net"), F.sum("extras").alias("extras"),
        F.sum(mul(F.col("qtd_creditos_faturados_kwh"), F.col("n"))).alias("kwh"))

    period, month, paid = F.col("dt_mes_referencia"), F.col("mes_relatorio"), F.col("paid")
    later = F.add_months("paid", -1)
    routed = groups.withColumn("mes_relatorio", F.explode(
        F.when(later > period, F.array(period, later)).otherwise(F.array(period))))
    own = month == period
    flags = {"mes": own & (paid < F.add_months("mes_relatorio", 2)), "meses_anteriores": ~own}
    measures = {"valor_liquidado_gerador": "gmv", "valor_liquidado_ex_multa_juros": "net",
                "multa_juros_total_recebido": "extras", "creditos_faturados_liquidados": "kwh"}
    sums = {"cobranca_gerador_mes": (own & F.col("issued"), "gmv")}
    sums |= {f"{name}_{when}": (flag, c) for name, c in measures.items() for when, flag in flags.items()}
    summed = routed.groupBy(*CUTOFF_KEY, "mes_relatorio").agg(
        F.sum(F.when(own, F.col("n"))).alias("events"),
        *[F.sum(F.when(flag, F.col(c))).alias(name) for name, (flag, c) in sums.items()],
        *[F.sum(F.when(flag, F.col("n"))).alias(f"n_{name}") for name, (flag, _) in sums.items()])

    months = groups.select(F.add_months("dt_mes_referencia", -2).alias("mes_relatorio")).distinct()
    last = months.agg(F.max("mes_relatorio")).scalar()
    first = groups.groupBy(*CUTOFF_KEY).agg(F.min("dt_mes_referencia").alias("first"))
    every = first.filter(F.col("first") <= last).select(
        *CUTOFF_KEY, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("mes_relatorio"))
    # A plant has a row for each month, so the running count of its events stays small.
    whole = summed.unionByName(every, allowMissingColumns=True).groupBy(*CUTOFF_KEY, "mes_relatorio").agg(
        *[F.max(c).alias(c) for c in summed.columns[len(CUTOFF_KEY) + 1:]])
    so_far = F.sum("events").over(Window.partitionBy(*CUTOFF_KEY).orderBy("mes_relatorio"))
    zero = F.lit(0).cast(OUT)
    filled = whole.withColumn("so_far", so_far).join(months, "mes_relatorio", "left_semi").select(
        *CUTOFF_KEY, "mes_relatorio",
        *[F.coalesce(F.col(name).cast(OUT), F.when(F.coalesce(f"n_{name}", F.lit(0)) < F.col("so_far"), zero)).alias(name)
          for name in sums])
    columns = ["cobranca_gerador_mes", "cobranca_gerador_meses_anteriores", *[c for c in sums if c != "cobranca_gerador_mes"]]
    return filled.withColumn("cobranca_gerador_meses_anteriores", zero).select(*CUTOFF_KEY, "mes_relatorio", *columns)


def delivery_by_cutoff(plants: DataFrame, clients: DataFrame, settlement: DataFrame) -> DataFrame:
    """Six delivery ratios of each plant-month, with the credits paid by the cut-off.

    Payments and clients join on plant and month alone, as in the older report, so a
    plant with settlement rows of two producers has two rows.
    """
    on = ["usina", "dt_mes_referencia"]
    served = clients.groupBy(*on).agg(
        F.sum(money(F.col("qtd_creditos_recebidos_mes_kwh"))).alias("qtd_creditos_recebidos_kwh"),
        F.sum(money(F.col("qtd_creditos_faturados_kwh"))).alias("qtd_creditos_faturados_kwh"))
    paid = settlement.select("usina", F.col("mes_relatorio").alias("dt_mes_referencia"), (
        money(F.col("creditos_faturados_liquidados_mes")) + money(F.col("creditos_faturados_liquidados_meses_anteriores"))
    ).alias("qtd_creditos_faturados_pagos_kwh"))
    injected, planned, actual, received, billed, settled = kwh = [
        "qtd_creditos_injetados_kwh", "qtd_geracao_prevista_contrato_kwh", "qtd_geracao_realizada_gerador_kwh",
        "qtd_creditos_recebidos_kwh", "qtd_creditos_faturados_kwh", "qtd_creditos_faturados_pagos_kwh"]
    base = least_strict(F.col(injected), F.col(planned))
    ratios = {
        "perc_injetado_vs_previsto": (injected, F.col(planned)), "perc_distribuidora_vs_inversor": (injected, F.col(actual)),
        "perc_recebidos_vs_injetados": (received, F.col(injected)), "perc_faturados_vs_recebidos": (billed, F.col(received)),
        "perc_preenchimento_usina": (billed, base), "perc_desempenho_plataforma": (settled, base),
    }
    return plants.join(served, on, "left").join(paid, on, "left").select(
        *CUTOFF_KEY, "dt_mes_referencia", *[F.col(c).cast(OUT).alias(c) for c in kwh],
        *[div(F.col(a), b).cast(OUT).alias(name) for name, (a, b) in ratios.items()])


def _settlement_sql() -> str:
    """Reference SQL (DuckDB dialect): every attempt joined out and every event paired with its report months."""
    from settlr.plans import trusted

    tables = ("client_month", "charge", "billing", "bank_slip", "pix", "finance_edge")
    sums = {"valor_liquidado_gerador": "gmv", "valor_liquidado_ex_multa_juros": "net",
            "multa_juros_total_recebido": "extras", "creditos_faturados_liquidados": "kwh"}
    now = "period = r AND paid < r + INTERVAL 2 MONTH"
    before = "period < r AND paid = r + INTERVAL 1 MONTH"
    columns = ",\n".join(
        f"CAST(sum(CASE WHEN {now} THEN {c} ELSE 0 END) AS DECIMAL(38,9)) AS {n}_mes,\n"
        f"CAST(sum(CASE WHEN {before} THEN {c} ELSE 0 END) AS DECIMAL(38,9)) AS {n}_meses_anteriores" for n, c in sums.items())
    return "WITH " + ",\n".join(f"{t} AS ({getattr(trusted, f'TRUSTED_{t.upper()}_SQL')})" for t in tables) + f""",
paid_by AS (
  SELECT 'boleto' AS kind, id_grafo_boleto AS node, vlr_total_pago_brl t, vlr_juros_pago_brl i, vlr_multa_paga_brl f FROM bank_slip
  UNION ALL SELECT 'pix', id_grafo_pix, vlr_total_pago_brl, vlr_juros_pago_brl, vlr_multa_paga_brl FROM pix
),
attempt AS (
  SELECT e.id_grafo_origem AS billing_node, e.tipo_entidade_destino AS kind, trunc(t - i - f) AS net, trunc(i + f) AS extras
  FROM finance_edge e LEFT JOIN paid_by p ON p.node = e.id_grafo_destino
  WHERE e.tipo_entidade_destino IN ('boleto', 'pix')
),
event AS (
  SELECT c.gerador, c.usina, c.cod_distribuidora, c.dt_mes_referencia AS period, date_trunc('month', ch.dt_pagamento) AS paid,
         b.ts_criado_em IS NOT NULL AS issued, c.vlr_gmv_gerador_brl AS gmv, c.qtd_creditos_faturados_kwh AS kwh, a.net, a.extras
  FROM finance_edge e
  JOIN charge ch ON ch.id_grafo_cobranca = e.id_grafo_destino AND ch.status_cobranca IN ('waitingPayment', 'paid')
  JOIN billing b ON b.id_grafo_faturamento = e.id_grafo_origem
  JOIN client_month c ON c.id_instalacao = ch.id_instalacao AND c.dt_mes_referencia = ch.dt_mes_referencia
  CROSS JOIN (VALUES ('boleto'), ('pix')) k(kind)
  LEFT JOIN attempt a ON a.billing_node = b.id_grafo_faturamento AND a.kind = k.kind
),
report_month AS (SELECT DISTINCT CAST(period - INTERVAL 2 MONTH AS DATE) AS r FROM event)
SELECT gerador, usina, cod_distribuidora, r AS mes_relatorio,
       CAST(sum(CASE WHEN period = r AND issued THEN gmv ELSE 0 END) AS DECIMAL(38,9)) AS cobranca_gerador_mes,
       CAST(0 AS DECIMAL(38,9)) AS cobranca_gerador_meses_anteriores,
       {columns}
FROM event JOIN report_month ON period <= r
GROUP BY ALL
"""


SETTLEMENT_BY_CUTOFF_SQL = _settlement_sql()
