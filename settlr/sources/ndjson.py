"""JSON-lines export and import that lose no value.

JSON numbers are doubles for most readers, so integers beyond +/-(2^53 - 1),
decimals and non-finite doubles travel as strings; binary travels as base64 and
timestamps as UTC text ending in ``Z``.  Every column is written, NULL as
``null``.  Reading uses an explicit all-text transport schema in FAILFAST mode
(a malformed line fails the job) and casts each column back to its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SAFE_INTEGER = 2**53 - 1


def _json_string(c: Column) -> Column:
    """A JSON string literal for ``c`` (``null`` when NULL)."""
    text = F.to_json(F.array(c))
    return text.substr(F.lit(2), F.length(text) - F.lit(2))


def _fragment(name: str, dtype: DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        safe = F.abs(c.cast("decimal(20,0)")) <= F.lit(SAFE_INTEGER)
        value = F.when(safe, c.cast("string")).otherwise(F.concat(F.lit('"'), c.cast("string"), F.lit('"')))
    elif isinstance(dtype, BooleanType):
        value = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    elif isinstance(dtype, (DoubleType, FloatType)):
        finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        value = F.when(finite, c.cast("string")).otherwise(_json_string(c.cast("string")))
    elif isinstance(dtype, BinaryType):
        value = _json_string(F.base64(c))
    elif isinstance(dtype, TimestampType):
        utc = F.to_utc_timestamp(c, F.current_timezone())
        value = _json_string(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    elif isinstance(dtype, (DateType, TimestampNTZType, DecimalType)):
        value = _json_string(c.cast("string"))
    else:
        value = _json_string(c.cast("string"))
    key = _json_string(F.lit(name))
    return F.concat(key, F.lit(":"), F.when(c.isNull(), F.lit("null")).otherwise(value))


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in a single ``value`` column."""
    parts = []
    for i, field in enumerate(df.schema.fields):
        if i:
            parts.append(F.lit(","))
        parts.append(_fragment(field.name, field.dataType))
    return df.select(F.concat(F.lit("{"), *parts, F.lit("}")).alias("value"))


def write_json_lines(df: DataFrame, path: str) -> None:
    to_json_lines(df).write.mode("errorifexists").text(path)


def _decode(name: str, dtype: DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, BinaryType):
        return F.unbase64(c).alias(name)
    if isinstance(dtype, TimestampType):
        return c.cast(TimestampType()).alias(name)
    return c.cast(dtype).alias(name)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with ``schema``; any malformed line fails the read."""
    transport = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(transport).option("mode", "FAILFAST").json(path)
    return raw.select(*[_decode(f.name, f.dataType) for f in schema.fields])


def ndjson_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines under ``path`` and read it back with its own schema."""
    write_json_lines(df, path)
    return read_json_lines(spark, path, df.schema)


# Reference SQL (DuckDB dialect) for the round trip of the raw billing table:
# the rows read back are the rows written, so the answer is the table itself
# (with its load time as a UTC wall-clock timestamp).
BILLINGS_ROUNDTRIP_SQL = "SELECT * REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) FROM finance_billings"
