"""Contact import, upsert and missing-phone lookups on files and rows built here (made-up phones)."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile

from playerlens.operators import contacts as ct
from playerlens.sources.specs import USER
from tests.builders import ledger, raw

RUN = dt.datetime(2026, 4, 1, 2, 0)


def write(root, rel, data: bytes):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def xlsx(rows) -> bytes:
    """A minimal workbook: one sheet, inline strings in columns A and B."""
    buf = io.BytesIO()
    sheet_rows = "".join(
        f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>{a}</t></is></c><c r="B{i}" t="inlineStr"><is><t>{b}</t></is></c></row>'
        for i, (a, b) in enumerate(rows, start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_upsert_keeps_old_nickname(spark):
    stored = spark.createDataFrame([("100", "5550000001", "Ash", "api", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))],
                                   "user_id string, mobile_number string, nick_name string, source string, "
                                   "first_seen_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([("100", "5550000002", "", "import"), ("200", "5550000200", "", "import")],
                                  "user_id string, mobile_number string, nick_name string, source string")
    got = {r["user_id"]: r for r in ct.upsert_contacts(stored, batch, RUN).collect()}
    assert (got["100"]["mobile_number"], got["100"]["nick_name"], got["100"]["source"]) == ("5550000002", "Ash", "import")
    assert got["100"]["first_seen_at"] == dt.datetime(2026, 1, 1) and got["100"]["updated_at"] == RUN
    assert got["200"]["nick_name"] is None and got["200"]["first_seen_at"] == RUN


def phones_needed(spark, variant, phones, mode, masked=False):
    """Which of ``phones`` (one player each, numbered from 1) call for a lookup when they arrive in a file of ``variant``."""
    day = dt.date(2026, 2, 2)
    led = ledger(spark, [{"dt": day, "source": "user", "task_variant": variant, "filename": "f.csv", "hash": "f", "inserted_at": dt.datetime(2026, 2, 2)}])
    rows = raw(spark, USER, [{"user_id": str(n), "phone": p, "dt": day, "source_file": "f.csv", "file_hash": "f"} for n, p in enumerate(phones, 1)])
    return {phones[int(r["user_id"]) - 1] for r in ct.missing_phone_users(rows, led, day, mode, masked).collect()}


def test_phones_that_need_a_lookup(spark):
    phones = [None, "  ", " - ", "--", "555*", "5559876543"]
    assert phones_needed(spark, "user_reg_daily_2", phones, "daily") == {None, "  ", " - ", "555*"}
    assert phones_needed(spark, "user_login_daily", phones, "daily") == {None, "  ", " - "}
    assert phones_needed(spark, "user_login_daily", phones, "daily", masked=True) == {None, "  ", " - ", "555*"}


def test_lookup_modes_choose_the_files(spark):
    found = {(variant, mode): bool(phones_needed(spark, variant, ["-"], mode))
             for variant in ("user_reg_daily", "user_login_realtime", "user_full_weekly") for mode in ("daily", "realtime", "all", "other")}
    assert {pair for pair, any_ in found.items() if any_} == {
        ("user_reg_daily", "daily"), ("user_reg_daily", "all"), ("user_login_realtime", "realtime"), ("user_login_realtime", "all")}


def test_worklist_is_ranked_in_text_order_and_cut(spark):
    ids = spark.createDataFrame([("30",), ("4",), ("200",), ("é",), ("Z",)], "user_id string").repartition(3)
    ranked = lambda k: [(r["rank"], r["user_id"]) for r in ct.worklist_top_k(ids, k).orderBy("rank").collect()]
    assert ranked(0) == list(enumerate(["200", "30", "4", "Z", "é"], 1))
    assert ranked(2) == [(1, "200"), (2, "30")]


def test_directory_lookup(spark):
    worklist = spark.createDataFrame([("1",), ("2",), ("3",)], "user_id string")
    directory = spark.createDataFrame(
        [("'1.0", "5550000001", " N "), ("1", "5550000009", ""), ("2", "555****0002", "M"), ("2", "-", "M")],
        "id string, mobile_number string, nick_name string")
    got = {r["user_id"]: r for r in ct.directory_matches(worklist, directory).collect()}
    assert (got["1"]["status"], got["1"]["mobile_number"]) == ("resolved", "5550000009")
    assert got["2"]["status"] == "unresolved" and got["3"]["status"] == "unresolved"
