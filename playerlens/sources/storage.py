"""Versioned Parquet tables on a shared file system.

Nothing is overwritten in place or deleted. A whole table is rewritten as a new
version folder ``<table>/v=<stamp>``; a table kept by date slices (the label
table, the overview history) gets a new folder ``<table>/<col>=<value>/v=<stamp>``
per rewritten slice. A version counts once Spark's job commit has written its
``_SUCCESS`` marker, and readers take the newest committed version of the table,
or of each slice. Stamps sort by time, so a reader never sees a half-written
version and a failed write leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from playerlens.session import new_run_dir


def new_stamp() -> str:
    """A version stamp that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh table location for one run of a job under the shared work folder."""
    return new_run_dir(spark, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or a pointer) atomically; fails if it exists.

    The bytes go to a hidden temporary name first and are renamed into place,
    so a reader sees the whole file or none of it.
    """
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())
    return sorted(n for n in names if not n.startswith(("_", ".")))


# -- whole-table versions ----------------------------------------------------

def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    versions = sorted(d for d in _list_dirs(spark, table) if d.startswith("v="))
    for v in reversed(versions):
        p = os.path.join(table, v)
        if _committed(spark, p):
            return p
    return None


#: Tables are written once and read often: smaller files are worth the time that they take.
COMPRESSION = "zstd"


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None, clustered: bool = False) -> str:
    """Write ``df`` as a new version of ``table``; returns the version path. ``clustered`` rows already lie together by ``partition_by``."""
    path = os.path.join(table, f"v={new_stamp()}")
    if partition_by and not clustered:
        # Cluster rows by the partition value first: each task then writes a few
        # partition folders. Spark splits a large value over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame | None:
    """The newest committed version of ``table`` (columns in the given order), or None."""
    path = current_version(spark, table)
    if path is None:
        return None
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_profile(profile: DataFrame, table: str) -> DataFrame:
    """Store the daily profile partitioned by ``biz_date`` and return it as stored."""
    spark = profile.sparkSession
    columns = profile.columns
    schema = profile.schema
    path = write_version(profile, table, ["biz_date"])
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*columns)


# -- date-sliced tables ------------------------------------------------------

def _slice_dir(table: str, col: str, value: dt.date) -> str:
    return os.path.join(table, f"{col}={value.isoformat()}")


def replace_date_slice(df: DataFrame, table: str, col: str, value: dt.date) -> DataFrame:
    """Make ``df`` (rows of ``col == value``) the slice for ``value``; return that slice as stored.

    An empty ``df`` leaves an empty slice, so the date then has no rows.
    """
    columns = df.columns
    body = df.where(F.col(col) == F.lit(value)).drop(col)
    path = os.path.join(_slice_dir(table, col, value), f"v={new_stamp()}")
    body.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    stored = df.sparkSession.read.schema(body.schema).parquet(path)
    return stored.select(F.lit(value).alias(col), "*").select(*columns)


def replace_date_slices(df: DataFrame, table: str, col: str, values: list[dt.date]) -> None:
    """Make the rows of ``df`` the slices of every date in ``values``, written by one job.

    All slices of one call share a version stamp: the job writes
    ``<col>=<date>/v=<stamp>`` folders for the dates that have rows, then each
    date (rows or not) gets its commit marker, so a date without rows becomes
    an empty slice and a job that dies before the markers changes nothing.
    """
    spark = df.sparkSession
    stamp = new_stamp()
    body = df.where(F.col(col).isin(*values)).withColumn("v", F.lit(stamp))
    body.hint("rebalance", col).write.mode("append").partitionBy(col, "v").parquet(table)
    for value in values:
        write_text(spark, os.path.join(_slice_dir(table, col, value), f"v={stamp}", "_SUCCESS"), "")


def slice_values(spark: SparkSession, table: str, col: str) -> list[dt.date]:
    """Dates that have a committed slice."""
    out = []
    for d in _list_dirs(spark, table):
        if d.startswith(f"{col}="):
            if current_slice(spark, table, col, dt.date.fromisoformat(d.split("=", 1)[1])):
                out.append(dt.date.fromisoformat(d.split("=", 1)[1]))
    return sorted(out)


def current_slice(spark: SparkSession, table: str, col: str, value: dt.date) -> str | None:
    base = _slice_dir(table, col, value)
    versions = sorted(d for d in _list_dirs(spark, base) if d.startswith("v="))
    for v in reversed(versions):
        p = os.path.join(base, v)
        if _committed(spark, p):
            return p
    return None


def read_slices(
    spark: SparkSession, table: str, col: str, schema, columns: list[str], values: list[dt.date] | None = None
) -> DataFrame:
    """The current slices of a date-sliced table (all dates, or ``values``), columns in order."""
    wanted = values if values is not None else slice_values(spark, table, col)
    paths = [p for p in (current_slice(spark, table, col, v) for v in wanted) if p is not None]
    if not paths:
        return spark.createDataFrame([], schema).select(*columns)
    full = type(schema)([*schema.fields, type(schema.fields[0])("v", StringType(), True)])
    df = spark.read.schema(full).option("basePath", table).parquet(*paths)
    return df.select(*columns)


# -- partition-versioned tables ----------------------------------------------

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


#: Marks the row that says "this partition was rewritten", which an emptied partition needs to exist at all.
REWRITTEN = "_rewritten"


#: Marks a version that holds every partition, so readers need no older one.
COMPLETE = "_COMPLETE"
#: A table is written whole again after so many versions with some of its partitions.
COMPACT_AFTER = 100


def write_partitions(df: DataFrame, table: str, col: str, rewritten: DataFrame | None = None, clustered: bool = False) -> str:
    """Write the full content of some partitions as a new version, or without ``rewritten`` of all.

    Readers take each partition from the newest version that holds it, so a
    job that changed a few dates writes only those dates. ``rewritten`` lists the
    values of ``col`` that this version replaces, also those left without rows.
    """
    if rewritten is None:
        path = write_version(df.withColumn(REWRITTEN, F.lit(None).cast("boolean")), table, [col], clustered)
        write_text(df.sparkSession, os.path.join(path, COMPLETE), "")
        return path
    marks = rewritten.select(col, F.lit(True).alias(REWRITTEN)).distinct()
    return write_version(df.withColumn(REWRITTEN, F.lit(None).cast("boolean")).unionByName(marks, allowMissingColumns=True), table, [col])


def _live_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed versions from the newest back to the newest complete one."""
    found = []
    for v in sorted((d for d in _list_dirs(spark, table) if d.startswith("v=")), reverse=True):
        path = os.path.join(table, v)
        if _committed(spark, path):
            found.append(path)
            if exists(spark, os.path.join(path, COMPLETE)):
                break
    return found


def compact_partitions(df: DataFrame, table: str, col: str, after: int = COMPACT_AFTER) -> bool:
    """Write ``df``, the table's current content, as one complete version if readers have to look through more than ``after`` versions."""
    due = len(_live_versions(df.sparkSession, table)) > after
    if due:
        write_partitions(df, table, col)
    return due


def read_partitions(spark: SparkSession, table: str, col: str, schema, columns: list[str], values: list | None = None) -> DataFrame:
    """The current content of a partition-versioned table, or of its partitions ``values``. One scan, whatever the number of versions."""
    chosen: dict[str, str] = {}
    for version in _live_versions(spark, table):
        for part in _list_dirs(spark, version):
            if part.startswith(f"{col}="):
                chosen.setdefault(part, os.path.join(version, part))
    if values is not None:
        wanted = {f"{col}={NULL_PARTITION if v is None else v}" for v in values}
        chosen = {part: path for part, path in chosen.items() if part in wanted}
    if not chosen:
        return spark.createDataFrame([], schema).select(*columns)
    stored = StructType([*schema.fields, StructField(REWRITTEN, BooleanType()), StructField("v", StringType())])
    rows = spark.read.schema(stored).option("basePath", table).parquet(*sorted(chosen.values()))
    return rows.where(F.col(REWRITTEN).isNull()).select(*columns)


# -- append-once batches ---------------------------------------------------------

def batch_committed(spark: SparkSession, table: str, batch_id: str) -> bool:
    base = os.path.join(table, f"batch={batch_id}")
    return any(_committed(spark, os.path.join(base, a)) for a in _list_dirs(spark, base) if a.startswith("a="))


def append_batch(df: DataFrame, table: str, batch_id: str, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is already committed.

    Each attempt writes its own folder; a rerun of a committed batch writes
    nothing, and an attempt that died half-way is never read. Returns whether
    rows were written.
    """
    spark = df.sparkSession
    if batch_committed(spark, table, batch_id):
        return False
    path = os.path.join(table, f"batch={batch_id}", f"a={new_stamp()}")
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def committed_batches(spark: SparkSession, table: str) -> set[str]:
    """IDs of the committed batches of an append-once table."""
    names = (b.removeprefix("batch=") for b in _list_dirs(spark, table) if b.startswith("batch="))
    return {b for b in names if batch_committed(spark, table, b)}


def batch_paths(spark: SparkSession, table: str, only: set[str] | None = None) -> list[str]:
    """The first committed attempt of every batch (or of those in ``only``) of an append-once table."""
    out = []
    for b in sorted(_list_dirs(spark, table)):
        if not b.startswith("batch=") or only is not None and b.removeprefix("batch=") not in only:
            continue
        base = os.path.join(table, b)
        for a in sorted(d for d in _list_dirs(spark, base) if d.startswith("a=")):
            if _committed(spark, os.path.join(base, a)):
                out.append(os.path.join(base, a))
                break
    return out


def read_batches(spark: SparkSession, table: str, schema, columns: list[str], only: set[str] | None = None) -> DataFrame | None:
    """All committed batches (or those in ``only``) of an append-once table in one scan, or None when there are none."""
    paths = batch_paths(spark, table, only)
    if not paths:
        return None
    full = type(schema)([*schema.fields, type(schema.fields[0])("batch", StringType(), True),
                         type(schema.fields[0])("a", StringType(), True)])
    return spark.read.schema(full).option("basePath", table).parquet(*paths).select(*columns)
