"""Days from which a market's acceptance rate lastingly rose or fell."""

from __future__ import annotations

from heapq import heappush, heappushpop
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators import kpis


def adoption_shifts(facts: DataFrame, least: int = 14, penalty: float = 3.0) -> DataFrame:
    """Per market: each ``shift_date`` and the acceptance rates of the periods before and after it.

    The daily rates are cut into periods of at least ``least`` days with facts, so that
    the distances of all days from their period's median, plus ``penalty`` for each shift,
    are least. A single odd day moves no median. Rates are those of all facts
    in a period. A market has one rate per calendar day, so each fits into one task.
    """
    dated = facts.withColumn("day", F.col("sugg_posted_date").cast("date"))
    daily = kpis.counters(kpis.drop_null_keys(dated, ["country", "day"]), ["country", "day"]).select("country", "day", kpis.N, kpis.A)

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = [0, *cheapest_cuts((series[kpis.A] / series[kpis.N]).tolist(), least, penalty), len(series)]
        rates = [series[kpis.A][a:b].sum() / series[kpis.N][a:b].sum() for a, b in pairwise(starts)]
        shifts = starts[1:-1]
        return pd.DataFrame({
            "country": series["country"][shifts].to_numpy(), "shift_date": series["day"][shifts].to_numpy(),
            "rate_before": rates[:-1], "rate_after": rates[1:],
        })

    return daily.groupBy("country").applyInPandas(find, "country string, shift_date date, rate_before double, rate_after double")


def cheapest_cuts(values: list[float], least: int, penalty: float) -> list[int]:
    """First places of all periods but the first, in the cheapest cut of ``values``.

    Of equally cheap cuts, the one with the fewest periods counts, then the one whose cuts come first.
    """
    n = len(values)
    # For the values from each place on: cost, number of shifts, and where the next period begins.
    best: list[tuple[float, int, int]] = [(np.inf, 0, n)] * n + [(0.0, 0, n)]
    for start in range(n - least, -1, -1):
        for end, cost in enumerate(_distances(values[start:]), start + 1):
            if end - start < least or (end < n and n - end < least):
                continue
            shift = int(end < n)
            # Rounded, so that equal costs are equal whatever the order of their sums.
            option = (round(cost + penalty * shift + best[end][0], 9), shift + best[end][1], end)
            best[start] = min(best[start], option)
    cuts, at = [], best[0][2]
    while at < n:
        cuts.append(at)
        at = best[at][2]
    return cuts


def _distances(values: list[float]):
    """For each beginning of ``values``, the sum of distances from its median."""
    lower: list[float] = []  # negated, so that the greatest comes first
    upper: list[float] = []
    below = above = 0.0
    for value in values:
        if len(lower) == len(upper):
            moved = heappushpop(upper, value)
            above += value - moved
            heappush(lower, -moved)
            below += moved
        else:
            moved = -heappushpop(lower, -value)
            below += value - moved
            heappush(upper, moved)
            above += moved
        yield above - below - (len(lower) - len(upper)) * lower[0]
