"""Periods answered from daily summaries, against counting the facts themselves."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from uptake.operators import timeliness
from uptake.plans import period_summaries as ps
from tests.test_timeliness import FACT, fact

FIRST = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def facts():
    """Made-up facts in two markets: customers come and go, one market pauses for a while."""
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        posted, country = rng.randrange(300), rng.choice(["GB", "FR"])
        if country == "FR" and 60 < posted < 170:
            continue
        hcp = f"h{posted // 40 * 10 + rng.randrange(60)}"
        rows.append(fact(posted, response=posted + rng.choice([0, 1, 1, 2, 5, 30]), hcp=hcp, country=country, accepted=rng.randrange(2)))
    return rows + [fact(5, hcp=None), fact(None), fact(5, country=None)]


def periods(spark, *bounds):
    days = [(FIRST + dt.timedelta(days=a), FIRST + dt.timedelta(days=b)) for a, b in bounds]
    return days, spark.createDataFrame(days, "period_start date, period_end date")


def test_reach_change_equals_sets_of_customers(spark, facts):
    daily = ps.daily_reach(spark.createDataFrame(facts, FACT))
    bounds, asked = periods(spark, (0, 30), (31, 61), (100, 129), (120, 200), (180, 180), (290, 400))
    want = []
    for country in ("GB", "FR"):
        seen = [(r[3].date(), r[2]) for r in facts if r[0] == country and r[2] and r[3]]
        for start, end in bounds:
            since = start - (end - start) - dt.timedelta(days=1)
            now = [h for d, h in seen if start <= d <= end]
            before = {h for d, h in seen if since <= d < start}
            earlier = {h for d, h in seen if d < since}
            if now or before:
                want.append((country, start, end, len(now), len(set(now)), len(before - set(now)), len((set(now) - before) & earlier)))
    assert sorted(map(tuple, ps.reach_change(daily, asked).collect())) == sorted(want)
    quarters = {(r["period_start"].month, r["period_end"].month, r["period_end"].day) for r in ps.reach_change(daily).collect()}
    assert quarters == {(1, 3, 31), (4, 6, 30), (7, 9, 30), (10, 12, 31)}


def test_delays_stay_within_their_rank_error(spark, facts):
    daily = ps.daily_delays(spark.createDataFrame(facts, FACT))
    bounds, asked = periods(spark, (0, 299), (10, 40), (30, 30), (61, 100))
    got = {(r["country"], r["period_start"], r["period_end"]): r for r in ps.action_delays(daily, asked).collect()}
    for country in ("GB", "FR"):
        for start, end in bounds:
            delays = [(r[6].date() - r[3].date()).days for r in facts
                      if r[0] == country and r[3] and r[6] and r[-3] == 1 and start <= r[3].date() <= end]
            if not delays:
                assert (country, start, end) not in got
                continue
            row = got[country, start, end]
            assert row["timed"] == len(delays)
            for p, value in ((50, row["median_days"]), (95, row["p95_days"])):
                assert value in delays
                assert 100 * sum(d < value for d in delays) <= (p + 1) * len(delays)
                assert 100 * sum(d <= value for d in delays) >= (p - 1) * len(delays)


def test_open_shares_of_a_small_group(spark):
    """Acted on after 0, 2, 2 and 5 days; open for 1, 2 and 9 days; one without a date, one posted too late."""
    rows = [fact(1, 0), fact(0, 2), fact(3, 5), fact(4, 9), fact(9, accepted=0), fact(8, accepted=0), fact(1, accepted=0)]
    rows += [fact(2), fact(11, accepted=0), fact(None, 3), fact(0, 1, country=None)]
    got = timeliness.open_shares(spark.createDataFrame(rows, FACT), FIRST + dt.timedelta(days=10)).orderBy("days").collect()
    steps = [(0, 7, 1, 6 / 7), (2, 5, 2, 6 / 7 * 3 / 5), (5, 2, 1, 6 / 7 * 3 / 5 / 2)]
    assert [(r["days"], r["at_risk"], r["acted"]) for r in got] == [s[:3] for s in steps]
    assert [r["open_share"] for r in got] == pytest.approx([s[3] for s in steps])
