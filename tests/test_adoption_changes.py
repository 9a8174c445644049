"""Shifts, causes, transitions and reason variants, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from uptake import jobs
from uptake.operators import causes, kpis, reason_variants, shifts, transitions


def every_cut(n, least):
    """All ways to cut ``n`` values into periods of at least ``least``."""
    inner = range(least, n - least + 1)
    for size in range(n // least):
        for cuts in combinations(inner, size):
            if all(b - a >= least for a, b in zip((0, *cuts), (*cuts, n))):
                yield list(cuts)


@pytest.mark.parametrize("seed", range(25))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    values = [rng.choice([0.0, 0.2, 0.5, 1.0]) + (i > 7) * rng.choice([0, 1]) for i in range(rng.randint(0, 15))]

    def cost(cuts):
        periods = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        return round(sum(abs(v - statistics.median(p)) for p in periods if p for v in p) + 0.7 * len(cuts), 9)

    options = list(every_cut(len(values), 3)) or [[]]
    assert shifts.cheapest_cuts(values, 3, 0.7) == min(options, key=lambda c: (cost(c), len(c), c))


def test_lasting_shifts_are_found_and_single_days_are_not(spark):
    rows = []
    for day in range(90):
        rate = 0.2 if day < 40 else 0.7
        rate = 1.0 if day in (10, 20, 21) else rate
        rows += [("GB", dt.datetime(2025, 1, 1) + dt.timedelta(days=day), int(i < 10 * rate)) for i in range(10)]
        rows += [("FR", dt.datetime(2025, 1, 1) + dt.timedelta(days=day), int(i < 10 * (day == 50))) for i in range(10)]
    facts = spark.createDataFrame([*rows, (None, None, 1)], "country string, sugg_posted_date timestamp_ntz, is_accepted int")
    for flag in ("is_dismissed", "is_adhered", "is_executed", "is_ignored"):
        facts = facts.withColumn(flag, F.lit(0))
    got = shifts.adoption_shifts(facts).collect()
    assert [(r["country"], r["shift_date"]) for r in got] == [("GB", dt.date(2025, 2, 10))]
    assert (got[0]["rate_before"], got[0]["rate_after"]) == pytest.approx(((37 * 2 + 3 * 10) / 400, 0.7))


def test_effects_add_up_to_the_change(spark, sf001):
    counters = kpis.counters(kpis.with_cut_keys(jobs.facts(spark, sf001)), kpis.CUBE_KEYS)
    groups = defaultdict(list)
    for r in causes.rate_change_causes(counters).collect():
        groups[r["country"], r["metric"]].append(r)
    assert len({m for _, m in groups}) == 3
    by_month = {(r["country"], r["month"]): r for r in jobs.kpi_by_market_month(spark, sf001).collect()}
    for (country, metric), rows in groups.items():
        change = rows[0]["change"]
        assert sum(r["mix_effect"] + r["rate_effect"] for r in rows) == pytest.approx(change, abs=1e-9)
        months = sorted(m for c, m in by_month if c == country)
        past = [by_month[country, m] for m in months[:-1]]
        n = sum(r["total_suggestions"] for r in past)
        before = sum(r[metric] * r["total_suggestions"] for r in past) / n
        assert change == pytest.approx(by_month[country, months[-1]][metric] - before, abs=1e-9)
        sign = 1 if change > 0 else -1
        effect = lambda r: round(r["mix_effect"] + r["rate_effect"], 9) * sign
        main = sorted((effect(r) for r in rows if r["main_cause"]), reverse=True)
        if round(change, 9):
            assert sum(main) >= 0.8 * abs(change) - 1e-7 > sum(main[:-1]) - 2e-7
            assert min(main) >= max((effect(r) for r in rows if not r["main_cause"]), default=-9)
        else:
            assert not main


def test_steps_between_states_follow_the_order_of_versions(spark):
    """Made-up versions; the last one of ``a`` was delivered late and belongs in second place."""
    day = lambda n: dt.date(2025, 1, n)
    versions = [("a", 1, day(1), 0, 0), ("a", 3, day(5), 1, 0), ("a", 4, day(6), 1, 0), ("a", 2, day(9), 0, 1),
                ("b", None, day(2), 0, 0), ("b", 1, day(4), 1, 0), ("c", 1, day(1), 1, 1), (None, 1, day(1), 1, 0), ("d", 1, day(1), 1, 0)]
    frame = spark.createDataFrame(versions, "guid string, recency int, generated_date date, is_accepted int, is_dismissed int")
    facts = spark.createDataFrame([("a", "GB"), ("b", "GB"), ("c", "FR"), (None, "GB"), ("d", None)], "guid string, country string")
    got = transitions.version_transitions(frame, facts, ["recency", "generated_date"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("FR", "new", "both", 1, None), ("GB", "new", "open", 2, None), ("GB", "open", "dismissed", 1, 8),
        ("GB", "dismissed", "accepted", 1, -4), ("GB", "open", "accepted", 1, 2)], key=str)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_reason_variants_match_comparing_all_pairs(spark):
    """Made-up reasons of few letters with errors put in, so that many are just alike or just not."""
    rng = random.Random(8)
    bases = ["".join(rng.choices("abc ", k=rng.choice([3, 7, 8, 9, 15, 16, 17, 30]))) for _ in range(25)]
    reasons = ["7.", "7", "Ünwell today", "ünwell TODAY!", "x" * 3000, "x" * 2998 + "y"]
    for base in bases:
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choices("abcX. ", k=rng.randint(0, 1))
            reasons.append("".join(text))
    reasons = [r for r in reasons for _ in range(rng.randint(1, 4))]
    counts = Counter(reasons)
    letters = {r: "".join(c for c in r if c.isalpha()).lower() for r in counts}
    group = {r: r for r in counts}
    for a, b in combinations(counts, 2):
        x, y = letters[a], letters[b]
        limit = min(2, min(len(x), len(y)) // 8)
        if x and y and (x == y or (abs(len(x) - len(y)) <= limit and distance(x[-200:], y[-200:]) <= limit)):
            old, new = group[a], group[b]
            group = {r: new if g == old else g for r, g in group.items()}
    want = []
    for reason, n in counts.items():
        members = [r for r in counts if group[r] == group[reason]]
        want.append((reason, n, min(members, key=lambda r: (-counts[r], r)), sum(counts[r] for r in members)))
    facts = spark.createDataFrame([(r,) for r in [*reasons, None]], "dismissal_reason_clean string")
    assert sorted(map(tuple, reason_variants.reason_variants(facts).collect())) == sorted(want)
    assert reason_variants.reason_variants(facts.where("false")).count() == 0
