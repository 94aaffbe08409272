"""Runnable jobs over a landing folder of arriving export files.

``landing_dir`` is the folder files arrive in (``dt=YYYY-MM-DD`` subfolders
name the load date); ``data_dir`` holds the stored tables (file ledger, raw
exports). Paths in results are relative to ``landing_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.plans.model import DEFAULT_AS_OF, as_date
from playerlens.sources import ingest as ig
from playerlens.sources import landing as ld
from playerlens.sources import storage
from playerlens.sources.specs import USER
from playerlens.sources.tables import read_table


def classify_files(spark: SparkSession, landing_dir: str, require_header: bool = True) -> DataFrame:
    return ld.classify_files(ld.export_files(spark, landing_dir), require_header).select("path", "source")


def latest_file_per_source(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ld.latest_file_per_source(ld.classify_files(ld.export_files(spark, landing_dir)))


def read_export_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    classified = ld.classify_files(ld.export_files(spark, landing_dir))
    return ld.read_export_csv(spark, landing_dir, classified)


def inject_bet_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ld.inject_bet_date(spark, landing_dir, ld.export_files(spark, landing_dir))


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every classified file under a load date's folder. Raises an error if there is none."""
    classified = ld.classify_files(ld.export_files(spark, landing_dir)).where(
        ld.path_date(F.col("path")).isNotNull())
    if classified.isEmpty():
        raise ValueError(f"no export file was recognised under {landing_dir}")
    return ld.file_manifest(spark, landing_dir, classified)


def manifest_json(spark: SparkSession, landing_dir: str, manifest_dir: str | None = None,
                  generated_at: dt.datetime | None = None) -> DataFrame:
    """Write one manifest document per load date and return the items read back."""
    manifest = file_manifest(spark, landing_dir).checkpoint(eager=True)
    folder = manifest_dir or storage.run_path(spark, "manifests")
    days = [r["dt"] for r in manifest.select("dt").distinct().collect()]
    ld.write_manifest_json(manifest, folder, generated_at or dt.datetime(2000, 1, 1))
    return ld.read_manifest_json(spark, folder, days)


def ingest_new_files(spark: SparkSession, landing_dir: str, data_dir: str, raw_dir: str | None = None,
                     load_time: dt.datetime | None = None, start: dt.date | None = None, end: dt.date | None = None,
                     sources: tuple[str, ...] | None = None, variant: str = "local_discovered") -> DataFrame:
    """Load every new export file of the landing folder once; return the appended ledger rows.

    Bet files that lack the date column are loaded, too, and get their load date.

    ``start`` and ``end`` limit the load dates (both included; give one date twice
    for a single day) and ``sources`` the kinds of export. ``variant`` is the name
    under which the ledger lists the files.
    """
    day = ld.path_date(F.col("path"))
    wanted = F.lit(True)
    if start is not None:
        wanted &= day >= F.lit(start)
    if end is not None:
        wanted &= day <= F.lit(end)
    if sources is not None:
        wanted &= F.col("source").isin(*sources)
    described = ld.describe_files(spark, landing_dir, ld.loadable_files(ld.export_files(spark, landing_dir)).where(wanted), variant)
    ledger = read_table(spark, data_dir, "file_ledger")
    out = raw_dir or storage.run_path(spark, "raw")
    appended = ig.appended_ledger(spark, out)
    if appended is not None:
        ledger = ledger.select("dt", "source", "hash").unionByName(appended.select("dt", "source", "hash"))
    when = load_time or _default_load_time(described)
    return ig.ingest_new_files(spark, landing_dir, described, ledger, when, out)


def load_player_range(spark: SparkSession, landing_dir: str, data_dir: str, start: dt.date, end: dt.date, raw_dir: str | None = None,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Load the players registered from ``start`` to ``end`` from the player exports of the landing folder; return the rows appended.

    A file's other records are left out. Its ledger row names the range, so it is
    loaded once for each range asked for, whatever its name or folder. Returned are
    ``dt`` (the range's end), ``file_hash``, ``row_no`` and ``cells``.
    """
    out = raw_dir or storage.run_path(spark, "raw")
    ledger = read_table(spark, data_dir, "file_ledger")
    appended = ig.appended_ranges(spark, out)
    if appended is not None:
        ledger = ledger.select(*appended.columns).unionByName(appended)
    players = ld.classify_files(ld.export_files(spark, landing_dir)).where(F.col("source") == USER.name)
    return ig.load_player_range(spark, landing_dir, players, ledger, start, end, load_time or dt.datetime.combine(end, dt.time(1, 0)), out)


def user_range_load(spark: SparkSession, landing_dir: str, data_dir: str, start=None, end=None) -> DataFrame:
    """:func:`load_player_range` for the first quarter of 2026, or the range given."""
    return load_player_range(spark, landing_dir, data_dir, as_date(start, dt.date(2026, 1, 1)), as_date(end, DEFAULT_AS_OF))


def _default_load_time(described: DataFrame) -> dt.datetime:
    latest = described.agg(F.max("dt")).first()[0] or dt.date(1970, 1, 1)
    return dt.datetime.combine(latest, dt.time(1, 0))


def bulk_load_by_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Legacy load: each group of export files with the same header is read with inferred types,
    skipping malformed rows, and the groups are aligned by column name."""
    headed = ld.classify_files(ld.export_files(spark, landing_dir)).select("path", "header").distinct()
    groups: dict[str, list[str]] = {}
    for r in headed.collect():
        groups.setdefault(r["header"], []).append(ld.absolute_path(spark, landing_dir, r["path"]))
    frames = []
    for paths in groups.values():
        df = (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
              .option("escape", '"').option("mode", "DROPMALFORMED").csv(sorted(paths)))
        frames.append(df.withColumn("_source_file", F.col("_metadata.file_name")))
    if not frames:
        return spark.createDataFrame([], "_source_file string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

