"""Publish gates and history reports on rows built here: each gate once passing and once failing."""

from __future__ import annotations

import datetime as dt

import pytest
from playerlens.operators import contacts as ct
from playerlens.operators import quality as qa

DAY = dt.date(2026, 3, 31)
OVERVIEW = "as_of_date date, user_id string, state_4 string"
KNOWN = qa.STATES[0]


def verdict(gate) -> tuple:
    row = gate.first()
    return row["severity"], row["observed"], row["passed"]


@pytest.mark.parametrize("gate, good, bad, seen", [
    (qa.gate_non_empty, [(DAY, "a", KNOWN)], [], ("1", "0")),
    (qa.gate_not_null, [(DAY, "a", KNOWN)], [(DAY, "a", KNOWN), (DAY, "b", None), (None, "c", KNOWN)], ("0", "2")),
    (qa.gate_date_range, [(DAY, "a", KNOWN)], [(DAY + dt.timedelta(days=1), "a", KNOWN)], ("2026-03-31", "2026-04-01")),
])
def test_overview_gates(spark, gate, good, bad, seen):
    assert verdict(gate(spark.createDataFrame(good, OVERVIEW), DAY)) == ("block", seen[0], True)
    assert verdict(gate(spark.createDataFrame(bad, OVERVIEW), DAY)) == ("block", seen[1], False)


def test_label_domain_gate(spark):
    rows = [(DAY, "a", KNOWN), (DAY, "b", None)]
    assert verdict(qa.gate_label_domain(spark.createDataFrame(rows, OVERVIEW))) == ("block", "0", True)
    assert verdict(qa.gate_label_domain(spark.createDataFrame([*rows, (DAY, "c", "no such state")], OVERVIEW))) == ("block", "1", False)


def test_login_gate_only_warns(spark):
    logins = lambda *times: spark.createDataFrame([(t,) for t in times], "last_login_time timestamp_ntz")
    assert verdict(qa.gate_login_freshness(logins(dt.datetime(2026, 3, 30), None), DAY)) == ("warn", "2026-03-30 00:00:00", True)
    assert verdict(qa.gate_login_freshness(logins(dt.datetime(2026, 3, 29, 23, 59)), DAY)) == ("warn", "2026-03-29 23:59:00", False)
    assert verdict(qa.gate_login_freshness(logins(None), DAY)) == ("warn", None, False)


def test_merging_an_older_contact_table(spark):
    schema = "user_id string, mobile_number string, nick_name string, source string, first_seen_at timestamp_ntz, updated_at timestamp_ntz"
    old, new, run = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1)
    # Made-up phones.
    current = spark.createDataFrame([("1", "5550000001", "Ann", "api", new, new), ("2", "5550000002", None, "api", new, new)], schema)
    older = spark.createDataFrame([("1", "5550000011", "", "merge", old, old), ("3", "5550000003", "Cy", "merge", old, None), (" ", "5550000009", "", "merge", old, old)], schema)
    assert {tuple(r) for r in ct.merge_contact_tables(current, older, run).collect()} == {
        ("1", "5550000011", "Ann", "merge", new, run), ("2", "5550000002", None, "api", new, new), ("3", "5550000003", "Cy", "merge", old, run)}
    seen = ct.contact_view(current.where("user_id = '1'")).first()
    assert (seen["mobile"], seen["nickname"]) == ("5550000001", "Ann")
