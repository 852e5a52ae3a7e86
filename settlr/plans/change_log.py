"""Follows how records change from one load to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from settlr.functions.cleanse import clean_text

#: Columns that name a record or tell when it was read, not what it says.
NOT_COMPARED = ("source", "ingestion_time", "_ingested_at")


def changed_fields(table: DataFrame, name: str) -> DataFrame:
    """``tabela, id_grafo, ingerido_em, ingerido_em_anterior, campos_alterados`` of one raw table.

    A record's rows of one load become one row before loads are compared, so a record that
    is repeated very often is not gathered anywhere.  Of rows that differ the greatest counts.
    """
    compared = [f for f in table.schema if f.name not in NOT_COMPARED]
    values = F.struct(*((clean_text(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
                        for f in compared))
    loads = table.select(clean_text("source").alias("id_grafo"), F.col("_ingested_at").alias("ingerido_em"),
                         values.alias("agora")).filter("id_grafo is not null").groupBy("id_grafo", "ingerido_em").agg(
        F.max("agora").alias("agora"))
    order = Window.partitionBy("id_grafo").orderBy("ingerido_em")
    pairs = loads.withColumns({"antes": F.lag("agora").over(order), "ingerido_em_anterior": F.lag("ingerido_em").over(order)})
    fields = F.array_compact(F.array(*(
        F.when(~F.col("agora")[f.name].eqNullSafe(F.col("antes")[f.name]), F.lit(f.name))
        for f in sorted(compared, key=lambda f: f.name))))
    return pairs.filter("ingerido_em_anterior is not null").select(
        F.lit(name).alias("tabela"), "id_grafo", "ingerido_em", "ingerido_em_anterior",
        fields.alias("campos_alterados")).filter(F.size("campos_alterados") > 0)
