"""Publishes results as described tables and views of the session's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(df: DataFrame, table: str, view: str, path: str, about: str, comments: dict[str, str]) -> None:
    """Store ``df`` at ``path`` as the catalogue's ``table``, with ``view`` over it.

    ``about`` describes both objects and ``comments`` each column.  Publishing again puts
    the new rows in place of the old; ``path`` is a new folder each time, so readers of the
    table as it was keep their files.
    """
    spark = df.sparkSession
    described = df.select(*(F.col(c).alias(c, metadata={"comment": comments[c]}) for c in df.columns))
    described.write.mode("overwrite").option("path", path).saveAsTable(table)
    spark.sql(f"COMMENT ON TABLE {table} IS {_text(about)}")
    columns = ", ".join(f"`{c}` COMMENT {_text(comments[c])}" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT {_text(about)} AS SELECT * FROM {table}")


def described_columns(spark: SparkSession, objects: dict[str, str]) -> DataFrame:
    """What the catalogue holds on each column of ``objects`` (kind to name), with the rows that the object returns."""
    found = None
    for kind, name in objects.items():
        stored = spark.table(name)
        columns = F.array(*(F.struct(
            F.lit(kind).alias("objeto"), F.lit(k).cast("bigint").alias("posicao"), F.lit(f.name).alias("nome_coluna"),
            F.lit(f.dataType.simpleString()).alias("tipo_dado"), F.lit(f.metadata.get("comment")).alias("descricao"))
            for k, f in enumerate(stored.schema, start=1)))
        rows = stored.agg(F.count(F.lit(1)).alias("qtd_linhas")).select(F.inline(columns), "qtd_linhas")
        found = rows if found is None else found.unionByName(rows)
    return found
