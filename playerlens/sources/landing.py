"""Export files as they arrive in a landing folder.

Files are listed with Spark's ``binaryFile`` source and told apart by their
first lines alone; their rows are read with Spark's CSV reader, in parallel
across files. Paths are reported relative to the landing root (``/dt=2026-04-01/bet/x.csv``), so the
same folder gives the same results wherever it is mounted.

Header rules: an export file's header is its first line with any UTF-8 BOM
removed, split as CSV, each cell stripped of white space. A file holds a
source when its header starts with that source's export headers, or, in
lenient mode, when its lower-cased path contains one of the source's hints.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.clean import wall_clock
from playerlens.session import stored_step
from playerlens.sources import file_bytes
from playerlens.sources.specs import BET, SOURCES

MAX_HEADER_CELLS = max(s.width for s in SOURCES)
FILE_KEY = "file_key"


def landing_files(spark: SparkSession, landing_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Every file under ``landing_dir``, or those at ``paths``: (path, modified_at, length, content, address, file_key).

    ``path`` is relative to ``landing_dir`` and starts with ``/``; ``file_key``
    is the reader's own file identity, used to join rows read from a file back to it.
    Contents are read only by jobs that use the column.
    """
    root = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths or landing_dir)
    base = _qualified_root(spark, landing_dir)
    return root.select(
        F.concat(F.lit("/"), F.expr(f"substring(path, {len(base) + 2})")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length",
        "content",
        F.col("path").alias(file_bytes.ADDRESS),
        F.col("_metadata.file_path").alias(FILE_KEY),
    )


def export_files(spark: SparkSession, landing_dir: str, paths: list[str] | None = None) -> DataFrame:
    """The ``.csv`` files of a landing folder with their first lines in place of their contents."""
    files = landing_files(spark, landing_dir, paths).where(F.col("path").endswith(".csv"))
    if file_bytes.can_open(_qualified_root(spark, landing_dir)):
        headed = file_bytes.add_read(files.drop("content"), "header", file_bytes.first_line)
    else:
        headed = files.withColumn("header", F.substring_index(F.col("content").cast("string"), "\n", 1)).drop("content")
    return headed.withColumn("header", F.regexp_replace("header", "^\\x{FEFF}|\\r$", ""))


def with_hash(spark: SparkSession, landing_dir: str, files: DataFrame) -> DataFrame:
    """Add ``hash``, the SHA-256 of each file's bytes in hexadecimal."""
    if file_bytes.can_open(_qualified_root(spark, landing_dir)):
        return file_bytes.add_read(files, "hash", file_bytes.sha256)
    return files.join(landing_files(spark, landing_dir).select("path", F.sha2("content", 256).alias("hash")), "path")


def _qualified_root(spark: SparkSession, landing_dir: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def absolute_path(spark: SparkSession, landing_dir: str, rel: str) -> str:
    return _qualified_root(spark, landing_dir) + rel


# -- headers and classification ------------------------------------------------

def _header_cells() -> Column:
    """The header's leading cells (as many as the widest source has), each trimmed."""
    schema = ", ".join(f"c{i} STRING" for i in range(MAX_HEADER_CELLS))
    parsed = F.from_csv(F.col("header"), F.lit(schema), {"mode": "PERMISSIVE", "escape": '"'})
    return F.array(*[F.regexp_replace(parsed[f"c{i}"], r"(?U)^\s+|\s+$", "") for i in range(MAX_HEADER_CELLS)])


def _starts_with(cells: Column, expected: tuple[str, ...]) -> Column:
    return F.coalesce(F.slice(cells, 1, len(expected)) == F.array(*[F.lit(h) for h in expected]), F.lit(False))


def classify_files(files: DataFrame, require_header: bool = True) -> DataFrame:
    """Each of :func:`export_files` with every ``source`` that it matches by header (or path hint)."""
    lowered = F.lower(F.col("path"))
    matches = []
    for spec in SOURCES:
        cond = _starts_with(F.col("_cells"), spec.headers)
        if not require_header:
            cond = cond | F.exists(F.array(*[F.lit(h) for h in spec.path_hints]), lambda h: lowered.contains(h))
        matches.append(F.when(cond, F.lit(spec.name)))
    found = F.explode(F.array_compact(F.array(*matches))).alias("source")
    return files.withColumn("_cells", _header_cells()).select(*files.columns, found)


def bet_files_without_date(files: DataFrame) -> DataFrame:
    """Those of :func:`export_files` under a ``dt=`` folder whose header is the bet headers less the date column."""
    dated_folder = F.col("path").rlike(r"(^|/)dt=\d{4}-\d{2}-\d{2}/")
    return files.where(dated_folder).withColumn("_cells", _header_cells()).where(_starts_with(F.col("_cells"), BET.headers[1:])).drop("_cells")


def loadable_files(files: DataFrame) -> DataFrame:
    """What the loader takes from a landing folder: classified files and bet files without the date column (``undated``), all under a load date's folder."""
    undated = bet_files_without_date(files).select("*", F.lit(BET.name).alias("source"), F.lit(True).alias("undated"))
    return classify_files(files).withColumn("undated", F.lit(False)).unionByName(undated).where(path_date(F.col("path")).isNotNull())


def date_cell(load_date: Column) -> Column:
    """A load date as the bet exports write dates: ``y/M/d``."""
    return F.concat_ws("/", F.year(load_date), F.month(load_date), F.dayofmonth(load_date))


def path_date(path: Column) -> Column:
    """The load date named by a ``dt=YYYY-MM-DD`` folder of the path."""
    return F.regexp_extract(path, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def latest_file_per_source(classified: DataFrame) -> DataFrame:
    """Per source, the latest modified file; equal times go to the greatest path."""
    rank = Window.partitionBy("source").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    return (
        classified.withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") == 1)
        .select("source", "path", "modified_at")
    )


# -- rows --------------------------------------------------------------------

#: The text of a record with more or fewer cells than wanted.
_ODD_RECORD = "_record"


def _csv_reader(spark: SparkSession, width: int, header: bool = True):
    schema = T.StructType([*[T.StructField(f"c{i}", T.StringType(), True) for i in range(width)], T.StructField(_ODD_RECORD, T.StringType(), True)])
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _ODD_RECORD)
        .option("encoding", "UTF-8")
    )


def _numbered(rows: DataFrame, width: int) -> DataFrame:
    """Rows in file order numbered from 1 per file. A line of blanks alone is no record; a record of empty cells is."""
    cells = F.array(*[F.col(f"c{i}") for i in range(width)])
    # The reader skips empty lines; a line of blanks alone arrives as a record with too few cells.
    only_blanks = F.trim(F.regexp_replace(_ODD_RECORD, r"[\r\n]+", "")) == ""
    blank = (F.trim(F.coalesce("c0", F.lit(""))) == "") & F.coalesce(only_blanks, F.lit(False))
    ordered = rows.select(
        F.col("_metadata.file_path").alias(FILE_KEY), cells.alias("cells"),
        F.monotonically_increasing_id().alias("_seq"),
    ).where(~blank)
    return ordered.withColumn("row_no", F.row_number().over(Window.partitionBy(FILE_KEY).orderBy("_seq")))


def read_rows(spark: SparkSession, landing_dir: str, files: DataFrame, width: int) -> DataFrame:
    """(file_key, row_no, cells) for the given files read as CSV with ``width`` positional cells.

    The file list is small (one entry per file); the rows are read by Spark's
    CSV reader. Each file is read whole by one task (quoted newlines), files
    in parallel.
    """
    paths = [absolute_path(spark, landing_dir, r["path"]) for r in files.select("path").distinct().collect()]
    if not paths:
        schema = T.StructType([T.StructField(FILE_KEY, T.StringType()), T.StructField("cells", T.ArrayType(T.StringType())),
                               T.StructField("row_no", T.IntegerType())])
        return spark.createDataFrame([], schema)
    return _numbered(_csv_reader(spark, width).csv(paths), width).drop("_seq")


def read_export_csv(spark: SparkSession, landing_dir: str, classified: DataFrame) -> DataFrame:
    """(path, source, row_no, cells) for every classified file, cells padded or cut to the source's width."""
    classified = stored_step(classified.select("path", FILE_KEY, "source"), "classified")
    parts = []
    for spec in SOURCES:
        mine = classified.where(F.col("source") == spec.name)
        rows = read_rows(spark, landing_dir, mine, spec.width)
        keyed = mine.select("path", FILE_KEY, "source").join(rows, FILE_KEY, "inner")
        parts.append(keyed.select("path", "source", F.col("row_no").cast("bigint"), "cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inject_bet_date(spark: SparkSession, landing_dir: str, files: DataFrame) -> DataFrame:
    """(path, row_no, cells) of bet files lacking the date column, the load date prepended as ``y/M/d``."""
    nodate = stored_step(bet_files_without_date(files).select("path", FILE_KEY), "undated")
    rows = read_rows(spark, landing_dir, nodate, BET.width - 1)
    keyed = nodate.join(rows, FILE_KEY, "inner")
    date_text = date_cell(path_date(F.col("path")))
    return keyed.select("path", F.col("row_no").cast("bigint"), F.concat(F.array(date_text), F.col("cells")).alias("cells"))


# -- manifest ------------------------------------------------------------------

MANIFEST_COLUMNS = ("dt", "source", "task_variant", "original_filename", "filename", "hash", "rows", "source_path")


def archive_name(original: Column, hash_hex: Column) -> Column:
    """``stem_hash8.ext`` for an original file name."""
    stem = F.regexp_extract(original, r"^(.*?)(\.[^.]*)?$", 1)
    ext = F.regexp_extract(original, r"^(.*?)(\.[^.]*)?$", 2)
    return F.concat(stem, F.lit("_"), F.substring(hash_hex, 1, 8), ext)


def describe_files(spark: SparkSession, landing_dir: str, classified: DataFrame, variant: str = "local_discovered") -> DataFrame:
    """Each classified (file, source) with its load date, hash and archive name, stored; rows aren't read."""
    hashed = with_hash(spark, landing_dir, classified)
    described = hashed.select(
        path_date(F.col("path")).alias("dt"), F.lit(variant).alias("task_variant"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("original_filename"), F.col("path").alias("source_path"), *hashed.columns)
    return stored_step(described.withColumn("filename", archive_name(F.col("original_filename"), F.col("hash"))), "files")


def file_manifest(spark: SparkSession, landing_dir: str, classified: DataFrame,
                  variant: str = "local_discovered") -> DataFrame:
    """One manifest row per classified (file, source): hash, parsed row count, archive name, load date."""
    described = describe_files(spark, landing_dir, classified, variant)
    counts = read_export_csv(spark, landing_dir, described).groupBy("path", "source").agg(F.count(F.lit(1)).alias("rows"))
    counted = described.join(counts, ["path", "source"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    return counted.select(*MANIFEST_COLUMNS)


def manifest_schema() -> T.StructType:
    return T.StructType([
        T.StructField("dt", T.DateType()), T.StructField("source", T.StringType()),
        T.StructField("task_variant", T.StringType()), T.StructField("original_filename", T.StringType()),
        T.StructField("filename", T.StringType()), T.StructField("hash", T.StringType()),
        T.StructField("rows", T.LongType()), T.StructField("source_path", T.StringType()),
    ])


def write_manifest_json(manifest: DataFrame, manifest_dir: str, generated_at: dt.datetime) -> None:
    """One JSON document ``{dt, generated_at, items[]}`` per load date, in ``manifest_dir/dt=<date>/``.

    A date written again gets a new version folder; readers take the newest.
    """
    from playerlens.sources import storage

    spark, stamp = manifest.sparkSession, f"v={storage.new_stamp()}"
    day = F.date_format("dt", "yyyy-MM-dd").alias("dt")
    items = F.sort_array(F.collect_list(F.struct(*MANIFEST_COLUMNS))).alias("items")
    docs = stored_step(manifest.groupBy("dt").agg(items).select("dt", F.to_json(F.struct(day, wall_clock(generated_at).alias("generated_at"), "items")).alias("value")), "manifest")
    # One job writes all dates; a date's marker makes its version current.
    docs.withColumn("v", F.lit(stamp.removeprefix("v="))).write.mode("append").partitionBy("dt", "v").text(manifest_dir)
    for row in docs.select("dt").collect():
        storage.write_text(spark, os.path.join(manifest_dir, f"dt={row['dt'].isoformat()}", stamp, "_SUCCESS"), "")


def read_manifest_json(spark: SparkSession, manifest_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Items of the newest manifest document of each load date; a missing date reads as empty."""
    from playerlens.sources import storage

    item = manifest_schema()
    doc = T.StructType([
        T.StructField("dt", T.StringType()), T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("items", T.ArrayType(item)),
    ])
    paths = []
    for name in storage._list_dirs(spark, manifest_dir):
        if not name.startswith("dt="):
            continue
        day = dt.date.fromisoformat(name[3:])
        if days is not None and day not in days:
            continue
        p = storage.current_version(spark, os.path.join(manifest_dir, name))
        if p:
            paths.append(p)
    if not paths:
        return spark.createDataFrame([], item)
    docs = spark.read.schema(doc).option("multiLine", True).json(paths)
    return docs.select(F.inline("items")).select(*MANIFEST_COLUMNS)
