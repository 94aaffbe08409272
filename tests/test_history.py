"""Reports over the overview history on rows built here."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from playerlens.operators import features as ft
from playerlens.operators.profile import MEASURES
from playerlens.plans.model import AsOfModel, DateRangeModel


def test_every_date_of_a_range_equals_its_own_run(spark):
    rng, start = random.Random(2), dt.date(2026, 1, 1)
    days = [None, *(start + dt.timedelta(days=k) for k in range(-60, 70))]
    seen = {(f"u{rng.randint(0, 12)}", rng.choice(days)) for _ in range(500)} | {("late", start + dt.timedelta(days=400)), ("undated", None)}
    value = lambda kind: rng.choice([0, 0, rng.randint(1, 9)]) if kind == "count" else rng.choice([0.0, rng.randint(-500, 900) / 100])
    rows = [(u, d, *((value(k) if d else 0 if k == "count" else 0.0) for _, k in MEASURES)) for u, d in seen]
    profile = spark.createDataFrame(rows, "user_id string, biz_date date, " + ", ".join(f"{m} {'long' if k == 'count' else 'double'}" for m, k in MEASURES))
    users = spark.createDataFrame([(u, dt.datetime(2026, 1, 5)) for u in ["u0", "u1", "u2", "u3", "late", "undated", "idle"]], "user_id string, register_time timestamp_ntz")
    settings = dataclasses.replace(ft.Settings.defaults(), wd_s=0, p_s=45, pf_s=None)
    wanted = [start + dt.timedelta(days=k) for k in (0, 1, 2, 3, 9, 10, 30, 31, 59)]
    found = sorted(map(tuple, DateRangeModel(users, profile, settings, wanted).frame.collect()), key=str)
    single = [r for d in wanted for r in AsOfModel(users, profile, settings, d).frame.collect()]
    assert found == sorted(map(tuple, single), key=str) and len(found) == 7 * len(wanted)
