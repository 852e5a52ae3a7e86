"""From landed source databases to the published report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlr.plans.close import run_monthly_close
from settlr.plans.report import MONTHLY_REPORT
from settlr.sinks.tables import full_refresh, is_written, read_member, read_table
from settlr.sources import snapshots
from settlr.sources.raw import RAW_COLUMNS


def run_landed_close(
    spark: SparkSession, files: DataFrame, root: str, as_of: dt.date, processed_at: dt.datetime
) -> DataFrame:
    """Register ``files``, load every usable content into the raw tables, close and return the report.

    Under ``root`` lie the stored objects and their manifest, ``unusable_files`` with the
    reason for each, ``load_status``, the raw tables and those of the close.  Without a
    loadable content the report stays as it was.
    """
    landed = snapshots.land_source_files(spark, files, f"{root}/objects", f"{root}/manifest")
    full_refresh(spark, landed.filter(F.col("verdict") != "ok").select("path", "size_bytes", "verdict", "sha256"),
                 f"{root}/unusable_files")
    loaded = snapshots.load_raw_tables(spark, files, f"{root}/raw", None, needed=RAW_COLUMNS)
    full_refresh(spark, loaded, f"{root}/load_status")
    if loaded.filter("status = 'loaded'").isEmpty():
        report = f"{root}/monthly_report"
        if is_written(spark, report):
            return read_table(spark, report, MONTHLY_REPORT)
        return spark.createDataFrame([], ", ".join(f"{n} {t.simpleString()}" for n, t in MONTHLY_REPORT.columns))
    raw = {name: read_member(spark, f"{root}/raw", name) for name in RAW_COLUMNS}
    return run_monthly_close(spark, raw, root, as_of, processed_at)
