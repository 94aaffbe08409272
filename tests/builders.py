"""Small raw inputs built by tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playerlens.sources.specs import BET, BONUS, RECHARGE, USER, WITHDRAW
from playerlens.sources.tables import RawExports

LOAD_FIELDS = [
    T.StructField("dt", T.DateType()), T.StructField("source_file", T.StringType()),
    T.StructField("file_hash", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
]
LEDGER_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("source", T.StringType()),
    T.StructField("task_variant", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("filename", T.StringType()),
    T.StructField("original_filename", T.StringType()), T.StructField("hash", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("source_path", T.StringType()),
    T.StructField("archived_path", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])


def raw(spark: SparkSession, spec, rows: list[dict]) -> DataFrame:
    """A raw export table: given cells by name, others NULL; load columns default per row."""
    schema = T.StructType([*spec.string_schema().fields, *LOAD_FIELDS])
    out = []
    for i, r in enumerate(rows):
        day = r.get("dt", dt.date(2026, 3, 31))
        out.append(tuple(r.get(c) for c in spec.columns) + (
            day, r.get("source_file", f"{spec.name}_{day:%Y%m%d}.csv"), r.get("file_hash", f"h{day:%Y%m%d}"),
            r.get("ingested_at", dt.datetime.combine(day, dt.time(1, 0)) + dt.timedelta(seconds=i)),
        ))
    return spark.createDataFrame(out, schema)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER_SCHEMA.fields) for r in rows], LEDGER_SCHEMA)


def exports(spark: SparkSession, users=(), deposits=(), withdrawals=(), bets=(), bonuses=(), files=()) -> RawExports:
    return RawExports(
        users=raw(spark, USER, list(users)), deposits=raw(spark, RECHARGE, list(deposits)),
        withdrawals=raw(spark, WITHDRAW, list(withdrawals)), bets=raw(spark, BET, list(bets)),
        bonuses=raw(spark, BONUS, list(bonuses)), ledger=ledger(spark, list(files)),
    )
