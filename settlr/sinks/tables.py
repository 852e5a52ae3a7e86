"""Table sinks on plain Parquet: all-or-nothing replacement and insert-only append.

A table is a folder.  Rows lie in immutable parts, ``<table>/parts/__part=<id>/``, and
each file in ``<table>/versions/`` lists the parts of one version; the last one counts.
A write first stores a new part and then adds one version file by a rename, so a stop
at any point leaves the version before it whole, and readers of an older version keep
their files.  The last part may be an update: its rows replace those of the same key in the
parts before it, which stay as they are.  Older versions stay until the table's owner removes them.  One writer per
table is assumed.  File-system calls go through Hadoop's ``FileSystem``, so the same
code runs on any cluster storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from settlr.operators.contract import TableSpec, enforce_contract
from settlr.operators.joins import rows_of

#: Label of a part that replaces rows of the parts before it.
UPDATE = "update"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _last_version(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number and parts of the version that counts; ``(0, [])`` for a table never written."""
    fs, folder, jvm = _fs(spark, f"{path.rstrip('/')}/versions")
    if not fs.exists(folder):
        return 0, []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, []
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}"))
    try:
        return number, jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, number: int, parts: Sequence[str]) -> None:
    """Make ``parts`` the table's version ``number``."""
    fs, folder, jvm = _fs(spark, f"{path.rstrip('/')}/versions")
    fs.mkdirs(folder)
    draft = jvm.org.apache.hadoop.fs.Path(folder, f"_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.writeBytes("\n".join(parts))
    out.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}")):
        raise OSError(f"could not publish {path}")


def _part_path(path: str, part: str) -> str:
    return f"{path.rstrip('/')}/parts/__part={part}"


def _read_parts(spark: SparkSession, path: str, parts: Sequence[str], spec: TableSpec | None) -> DataFrame:
    reader = spark.read.option("basePath", f"{path.rstrip('/')}/parts")
    folders = [_part_path(path, p) for p in parts]
    if spec is None:
        return reader.parquet(*folders).drop("__part")
    schema = StructType([StructField(n, t, True) for n, t in spec.columns])
    if parts[-1].startswith(f"{UPDATE}.") and len(parts) > 1:
        changed = _read_parts(spark, path, parts[-1:], spec)
        rest = _read_parts(spark, path, parts[:-1], spec)
        return rows_of(rest, changed, spec.keys, "left_anti").unionByName(changed)
    return reader.schema(schema).parquet(*folders).select(*spec.names)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a version of the table at ``path`` was ever published."""
    return bool(_last_version(spark, path)[0])


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """The table's last version, with the spec's schema and column order when one is given."""
    number, parts = _last_version(spark, path)
    if not number:
        raise FileNotFoundError(f"no table at {path}")
    return _read_parts(spark, path, parts, spec)


def materialize(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but in a single job: a
    reliable ``checkpoint`` computes the plan once to count it and again to
    write it.  The folder belongs to the run that made it.
    """
    from settlr.sources.raw import work_dir

    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str, spec: TableSpec | None, label: str = "p") -> str:
    """Store ``df`` as a new part of the table, not yet visible; return the part's name."""
    part = f"{label}.{uuid.uuid4().hex}"
    out = df
    writer_cols: Sequence[str] = ()
    if spec is not None:
        out = enforce_contract(df, spec)
        for name, make in spec.partition_exprs.items():
            out = out.withColumn(name, make())
        writer_cols = spec.partition_by
        if spec.partition_by:
            # Gathers the rows of a folder, but lets adaptive execution split a large one over many tasks.
            out = out.hint("rebalance", *spec.partition_by)
        if spec.cluster_by:
            out = out.sortWithinPartitions(*spec.partition_by, *spec.cluster_by)
    # Ids fill most of the tables; Zstandard halves them where the default leaves them as they are.
    w = out.write.mode("errorifexists").option("compression", "zstd")
    if writer_cols:
        w = w.partitionBy(*writer_cols)
    w.parquet(_part_path(path, part))
    return part


def full_refresh(spark: SparkSession, df: DataFrame, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, all or nothing; return it read back."""
    part = _write(df, path, spec)
    _switch(spark, path, _last_version(spark, path)[0] + 1, [part])
    return _read_parts(spark, path, [part], spec)


def replace_rows(spark: SparkSession, changed: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    """Put each row of ``changed`` in the place of the one with its key, or add it; return the table read back.

    Only the changed rows are written, with those of earlier calls since the table was last
    written whole, so that a table never has more than one update to read.  Keys must not be NULL.
    """
    number, parts = _last_version(spark, path)
    if parts[-1].startswith(f"{UPDATE}."):
        *parts, last = parts
        earlier = _read_parts(spark, path, [last], spec)
        changed = rows_of(earlier, changed, spec.keys, "left_anti").unionByName(changed.select(*spec.names))
    parts = [*parts, _write(changed, path, spec, UPDATE)]
    _switch(spark, path, number + 1, parts)
    return _read_parts(spark, path, parts, spec)


def replace_together(spark: SparkSession, members: dict[str, DataFrame], path: str, expected: dict[str, int] | None = None) -> None:
    """Replace all tables kept together under ``path``, or none of them.

    The write itself counts its rows; where ``expected`` gives another number, nothing is replaced.
    """
    parts = []
    for name, df in members.items():
        written = Observation()
        parts.append(_write(df.observe(written, F.count(F.lit(1)).alias("rows")), path, None, name))
        if expected is not None and written.get["rows"] != expected[name]:
            raise RuntimeError(f"{written.get['rows']} rows of {name} were written, not {expected[name]}")
    _switch(spark, path, _last_version(spark, path)[0] + 1, parts)


def read_member(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the tables kept together under ``path``."""
    parts = [p for p in _last_version(spark, path)[1] if p.rpartition(".")[0] == name]
    if not parts:
        raise FileNotFoundError(f"no table {name} at {path}")
    return _read_parts(spark, path, parts, None)


def append_once(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    spec: TableSpec,
    status_column: str,
) -> DataFrame:
    """Insert-only publication keyed by ``spec.keys``.

    Existing rows whose ``status_column`` is NULL are dropped (they were never
    really published); every other existing row is kept unchanged, and only
    keys absent from it are added.  A rerun adds nothing.  When NULL-status
    rows exist the kept rows are written anew with the additions; otherwise the
    additions become one more part.  Returns the table read back.
    """
    number, parts = _last_version(spark, path)
    if not number:
        return full_refresh(spark, new, path, spec)
    existing = _read_parts(spark, path, parts, spec)
    kept = existing.filter(F.col(status_column).isNotNull())
    additions = new.join(kept.select(*spec.keys), on=_null_safe_keys(new, kept, spec.keys), how="left_anti")
    if not existing.filter(F.col(status_column).isNull()).isEmpty():
        return full_refresh(spark, kept.unionByName(additions.select(*spec.names)), path, spec)
    added = _write(additions, path, spec)
    if not _read_parts(spark, path, [added], spec).isEmpty():
        parts = [*parts, added]
        _switch(spark, path, number + 1, parts)
    return _read_parts(spark, path, parts, spec)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
