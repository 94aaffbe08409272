"""Loading files exactly once, stored profile dates that become empty, large amounts and run times."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from playerlens.functions import clean
from playerlens.plans import ingest as pi
from playerlens.sources import file_bytes
from playerlens.sources import landing as ld
from playerlens.sources import storage
from playerlens.sources.specs import USER

LEDGER = "dt date, source string, task_variant string, filename string, hash string, rows bigint, inserted_at timestamp_ntz"


@pytest.fixture
def folders(spark, scratch):
    """A landing folder, a table folder with an empty ledger, and a folder for raw tables."""
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([], LEDGER).write.parquet(os.path.join(tables, "file_ledger.parquet"))
    return os.path.join(scratch, "landing"), tables, os.path.join(scratch, "raw")


def export(landing: str, name: str, records: list[str], day: str = "2026-03-05") -> None:
    folder = os.path.join(landing, f"dt={day}", "users")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join([",".join(USER.headers), *records]) + "\n")


def test_records_of_empty_cells_count_and_blank_lines_do_not(spark, folders):
    landing, _, _ = folders
    export(landing, "a.csv", ["1,Ann", "", ",,,", "   ", "2,Bo"])
    assert pi.file_manifest(spark, landing).first()["rows"] == 3


def test_manifest_without_export_files_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "notes.csv"), "w") as out:
        out.write("a,b\n1,2\n")
    with pytest.raises(ValueError):
        pi.file_manifest(spark, scratch)


def test_header_cells_lose_all_white_space(spark, scratch):
    with open(os.path.join(scratch, "x.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(f"\t{h}\u3000" for h in USER.headers) + "\n1\n")
    assert [r["source"] for r in ld.classify_files(ld.export_files(spark, scratch)).collect()] == ["user"]


def test_a_huge_file_is_classified_by_its_first_line(spark, scratch):
    path = os.path.join(scratch, "big #1 ü.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(USER.headers) + "\r\n")
        out.truncate(5 << 30)  # 5 GB of nothing, more than Spark can hold as one value; takes no space on disk
    found = ld.classify_files(ld.export_files(spark, scratch)).collect()
    assert [(r["path"], r["source"], r["length"]) for r in found] == [("/big #1 ü.csv", "user", 5 << 30)]
    os.truncate(path, 0)


def test_storage_unknown_to_arrow_is_read_by_spark(spark, folders, monkeypatch):
    landing, _, _ = folders
    export(landing, "a.csv", ["1,Ann"])
    export(landing, "b.csv", [])
    direct = sorted(pi.file_manifest(spark, landing).collect())
    monkeypatch.setattr(file_bytes, "can_open", lambda folder: False)
    assert sorted(pi.file_manifest(spark, landing).collect()) == direct and len(direct) == 2


def test_partition_left_empty_is_empty(spark, scratch):
    rows = spark.createDataFrame([("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 2)), ("c", None)], "user_id string, day date")
    storage.write_partitions(rows, scratch, "day")
    storage.write_partitions(rows.where("false"), scratch, "day", rows.where("user_id != 'b'").select("day"))
    left = storage.read_partitions(spark, scratch, "day", rows.schema, rows.columns)
    assert [tuple(r) for r in left.collect()] == [("b", dt.date(2026, 1, 2))]


def test_large_amounts_are_summed_exactly(spark):
    amounts = spark.createDataFrame([(1e13,), (0.25,), (9.9e14,)], "x double")
    assert amounts.agg(clean.from_micros(F.sum(clean.to_micros("x")))).first()[0] == 1e13 + 0.25 + 9.9e14


def test_run_time_does_not_depend_on_the_time_zone_of_the_process(spark, monkeypatch):
    when, found = dt.datetime(2026, 4, 1, 2, 0), set()
    for zone in ("UTC", "Asia/Kolkata"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        found.add(spark.range(1).select(clean.wall_clock(when).cast("string")).first()[0])
    monkeypatch.undo()
    time.tzset()
    assert found == {"2026-04-01 02:00:00"}
