"""Export files in a landing folder written by the test (contents made up for the test)."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from playerlens.plans import ingest as pi
from playerlens.sources.specs import BET, BONUS, WITHDRAW
from tests.builders import ledger

DAY = "dt=2026-04-01"


def write(root, rel, data: bytes):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def build(root):
    bonus = ("﻿" + ",".join(BONUS.headers) + "\r\n"
             "'1,10.00,2026-03-31 01:00:00,t,,,,1\r\n"
             "\r\n"
             "2,5.00\r\n"
             "3,1.00,2026-03-31 02:00:00,t,,,,1,extra,cells\r\n").encode("utf-8")
    wd_head = ",".join(WITHDRAW.headers) + "\n"
    withdraw = (wd_head + 'W1,1,c,o,p,10,否,0,10,三方付款成功,,"{""a"":""x\ny""}",ch,2026-03-30 01:00:00,,\n').encode()
    write(root, f"/{DAY}/bonus/b.csv", bonus)
    write(root, f"/{DAY}/bonus/b_copy.csv", bonus)
    write(root, f"/{DAY}/withdraw/w.csv", withdraw)
    write(root, f"/{DAY}/withdraw/header_only.csv", wd_head.encode())
    write(root, f"/{DAY}/misc/empty.csv", b"")
    write(root, f"/{DAY}/misc/lower.csv", ",".join(h.lower() for h in BONUS.headers).encode() + b"\n1,2\n")
    write(root, f"/{DAY}/bet/nodate.csv", (",".join(BET.headers[1:]) + "\nB1,c,7,,slots,p,g,INR,1,2,1\n").encode())
    write(root, "/notes/readme.txt", b"not an export")
    return hashlib.sha256(bonus).hexdigest()


def test_classify_and_read(spark, scratch):
    build(scratch)
    pairs = sorted((r["path"], r["source"]) for r in pi.classify_files(spark, scratch).collect())
    assert pairs == [(f"/{DAY}/bonus/b.csv", "bonus"), (f"/{DAY}/bonus/b_copy.csv", "bonus"),
                     (f"/{DAY}/withdraw/header_only.csv", "withdraw"), (f"/{DAY}/withdraw/w.csv", "withdraw")]
    lenient = {(r["path"], r["source"]) for r in pi.classify_files(spark, scratch, require_header=False).collect()}
    assert (f"/{DAY}/bet/nodate.csv", "bet") in lenient
    rows = {(r["path"], r["row_no"]): r["cells"] for r in pi.read_export_csv(spark, scratch).collect()}
    b = rows[(f"/{DAY}/bonus/b.csv", 1)]
    assert b[0] == "'1" and len(b) == 8
    assert rows[(f"/{DAY}/bonus/b.csv", 2)][:3] == ["2", "5.00", None]
    assert rows[(f"/{DAY}/bonus/b.csv", 3)][7] == "1" and len(rows[(f"/{DAY}/bonus/b.csv", 3)]) == 8
    assert (f"/{DAY}/bonus/b.csv", 4) not in rows
    assert rows[(f"/{DAY}/withdraw/w.csv", 1)][11] == '{"a":"x\ny"}'
    assert not any(p.endswith("header_only.csv") for p, _ in rows)


def test_manifest_and_dates(spark, scratch):
    digest = build(scratch)
    m = {r["source_path"]: r for r in pi.file_manifest(spark, scratch).collect()}
    row = m[f"/{DAY}/bonus/b.csv"]
    assert (row["hash"], row["rows"], row["dt"]) == (digest, 3, dt.date(2026, 4, 1))
    assert row["filename"] == f"b_{digest[:8]}.csv" and row["task_variant"] == "local_discovered"
    assert m[f"/{DAY}/withdraw/header_only.csv"]["rows"] == 0
    back = pi.manifest_json(spark, scratch, os.path.join(scratch, "_manifests"))
    assert sorted(r["source_path"] for r in back.collect()) == sorted(m)
    nodate = pi.inject_bet_date(spark, scratch).collect()
    assert [r["cells"][:2] for r in nodate] == [["2026/4/1", "B1"]]


def test_ingest_once(spark, scratch):
    build(scratch)
    stored = os.path.join(scratch, "_tables")
    os.makedirs(stored)
    ledger(spark, []).write.parquet(os.path.join(stored, "file_ledger.parquet"))
    raw_dir = os.path.join(scratch, "_raw")
    first = pi.ingest_new_files(spark, scratch, stored, raw_dir, dt.datetime(2026, 4, 1, 1))
    got = sorted((r["source"], r["rows"]) for r in first.collect())
    assert got == [("bet", 1), ("bonus", 3), ("withdraw", 0), ("withdraw", 1)]
    assert [r["bet_date"] for r in spark.read.parquet(os.path.join(raw_dir, "bet_exports")).collect()] == ["2026/4/1"]
    again = pi.ingest_new_files(spark, scratch, stored, raw_dir, dt.datetime(2026, 4, 1, 2))
    assert again.count() == 0
    bonus = spark.read.parquet(os.path.join(raw_dir, "bonus_exports"))
    assert bonus.count() == 3


def test_records_of_blank_cells_are_kept_and_blank_lines_are_not(spark, scratch):
    lines = [",".join(BONUS.headers), "1,5", "   ", "", " ,,,,,,,", " ,,", '"",,,,,,,', "2,6"]
    write(scratch, f"/{DAY}/bonus/b.csv", "\n".join(lines).encode())
    rows = {r["row_no"]: r["cells"][:2] for r in pi.read_export_csv(spark, scratch).collect()}
    assert [rows[k][0] for k in sorted(rows)][:1] == ["1"] and len(rows) == 5
    assert rows[5] == ["2", "6"] and rows[2] == [" ", None] and rows[3] == [" ", None]
