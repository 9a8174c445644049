"""Frequent values of a stream of made-up deliveries, against counting them."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from uptake.streaming import frequent_values as fv

SCHEMA = "generated_date date, hcp_id string, survey_dismissal_answer_1 string"


def deliveries(seed, rows=6000):
    rng = random.Random(seed)
    day = lambda: dt.date(2025, 1, 20) + dt.timedelta(days=rng.randrange(30))
    customer = lambda: rng.choice([None, "big", f"c{int(rng.paretovariate(0.7))}", f"r{rng.randrange(10**6)}"])
    return [(day(), customer(), rng.choice([None, "1. Busy..", "Busy", f"{rng.randrange(200)}. Reason {rng.randrange(99)}"])) for _ in range(rows)]


def test_frequent_values_survive_a_restart_and_any_period(spark, tmp_path):
    lake, store = os.path.join(tmp_path, "lake"), os.path.join(tmp_path, "store")
    rows = []
    for part in range(3):
        new = deliveries(part)
        rows += new
        # Days are split over the files, and the stream stops after each.
        spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(lake)
        fv.start(spark, lake, store).awaitTermination()
    bounds = [(dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (dt.date(2025, 1, 25), dt.date(2025, 2, 10)), (dt.date(2025, 2, 3), dt.date(2025, 2, 3))]
    daily = fv.stored_days(spark, store)
    got = fv.frequent_values(daily, spark.createDataFrame(bounds, "period_start date, period_end date")).collect()
    clean = lambda text: text and text.split(". ", 1)[-1].rstrip(".")
    for start, end in bounds:
        inside = [r for r in rows if start <= r[0] <= end]
        for kind, values in (("customer", [r[1] for r in inside]), ("reason", [clean(r[2]) for r in inside])):
            counts = Counter(v for v in values if v is not None)
            total = sum(counts.values())
            found = {r["value"]: r for r in got if (r["period_start"], r["period_end"], r["kind"]) == (start, end, kind)}
            assert {v for v, n in counts.items() if n >= 0.01 * total} <= found.keys()
            for value, r in found.items():
                assert r["total"] == total and counts[value] >= 0.009 * total
                assert abs(r["count"] - counts[value]) <= 0.001 * total
    months = {(r["period_start"], r["period_end"]) for r in fv.frequent_values(daily).collect()}
    assert months == {(dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (dt.date(2025, 2, 1), dt.date(2025, 2, 28))}
