"""Answers for any period from small summaries per market and posting day.

The summaries are written once. Sets of customers are kept as theta sketches, which
can be united, intersected and subtracted; delays as KLL sketches, which merge without
losing accuracy. Neither grows with the number of facts beyond a fixed size,
and no later question reads the facts again.

A question cuts the calendar at the first and last days of its periods. The days between
two cuts are merged once, however many periods share them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.kpis import drop_null_keys
from uptake.operators.timeliness import action_day

#: Sketch sizes: 2^15 hashes hold set sizes to about 0.6 percent, 1000 levels hold ranks to about half a percent.
LG_CUSTOMERS, DELAY_LEVELS = 15, 1000
MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _by_day(facts: DataFrame, needed: Sequence[str], *summaries: Column) -> DataFrame:
    dated = facts.withColumn("day", F.col("sugg_posted_date").cast("date"))
    return drop_null_keys(dated, ["country", "day", *needed]).groupBy("country", "day").agg(*summaries)


def daily_reach(facts: DataFrame) -> DataFrame:
    """Per market and posting day: ``suggestions`` and a sketch of their ``customers``."""
    customers = F.theta_sketch_agg("hcp_id", LG_CUSTOMERS)
    return _by_day(facts, ["hcp_id"], F.count("*").alias("suggestions"), customers.alias("customers"))


def daily_delays(facts: DataFrame) -> DataFrame:
    """Per market and posting day: suggestions acted on at a known day, ``timed``, and a sketch of their ``delays`` in days."""
    delay = F.datediff(action_day(), F.col("sugg_posted_date").cast("date")).cast("long")
    acted = facts.where("is_adhered = 1").withColumn("delay", delay)
    return _by_day(acted, ["delay"], F.count("*").alias("timed"), F.kll_sketch_agg_bigint("delay", DELAY_LEVELS).alias("delays"))


def calendar_periods(daily: DataFrame, *units: str) -> DataFrame:
    """Every calendar ``month``, ``quarter`` or ``year`` with a summary: ``period_start``, ``period_end``."""
    starts = F.array(*[F.struct(F.trunc("day", unit).alias("period_start"), F.lit(MONTHS[unit]).alias("months")) for unit in units])
    found = daily.select("day").distinct().select(F.inline(starts)).distinct()
    return found.select("period_start", F.date_sub(F.add_months("period_start", F.col("months")), 1).alias("period_end"))


def stretches(daily: DataFrame, spans: DataFrame, keys: Sequence[str], *merged: Column) -> tuple[DataFrame, DataFrame]:
    """``daily`` merged per ``keys`` between cuts, and ``spans`` with one row for each stretch from their day ``since`` to ``period_end``.

    ``stretch`` is its first day; null stands for all days before the first cut.
    """
    ends = F.array("since", "period_start", F.date_add("period_end", 1))
    cuts = spans.select(F.explode(ends).alias("cut")).agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    # ``cuts`` is a single row.
    placed = daily.join(F.broadcast(cuts)).withColumn("stretch", F.array_max(F.filter("cuts", lambda c: c <= F.col("day"))))
    covered = F.filter("cuts", lambda c: (c >= F.col("since")) & (c <= F.col("period_end")))
    return placed.groupBy(*keys, "stretch").agg(*merged), spans.join(F.broadcast(cuts)).withColumn("stretch", F.explode(covered)).drop("cuts")


def reach_change(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Customers that each market reached, lost and regained in each period, from ``daily_reach``.

    ``periods`` has ``period_start`` and ``period_end``, both included; they may overlap.
    Without it, every calendar quarter is one. ``lost`` customers had suggestions in
    the equally long span before the period, but none in it. ``regained`` ones had none
    in that span, but some before it. Markets without suggestions in either have no row.
    """
    periods = periods if periods is not None else calendar_periods(daily, "quarter")
    length = F.datediff("period_end", "period_start") + 1
    spans = periods.select("period_start", "period_end", F.date_sub("period_start", length).alias("since")).distinct()
    united = lambda sketch: F.theta_union_agg(sketch, LG_CUSTOMERS)
    merged, parts = stretches(daily, spans, ["country"], F.sum("suggestions").alias("suggestions"), united("customers").alias("customers"))
    earlier = Window.partitionBy("country").orderBy(F.asc_nulls_first("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    merged = merged.withColumn("earlier", united("customers").over(earlier))
    inside = F.col("stretch") >= F.col("period_start")
    sets = merged.join(parts, "stretch").groupBy("country", "period_start", "period_end").agg(
        F.sum(F.when(inside, F.col("suggestions")).otherwise(0)).alias("suggestions"),
        united(F.when(inside, F.col("customers"))).alias("now"),
        united(F.when(~inside, F.col("customers"))).alias("before"),
        F.min_by("earlier", "stretch").alias("earlier"),
    )
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    return sets.select(
        "country", "period_start", "period_end", "suggestions",
        size("now").alias("reached"),
        size(F.theta_difference("before", "now")).alias("lost"),
        size(F.theta_intersection(F.theta_difference("now", "before"), "earlier")).alias("regained"),
    )


def action_delays(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Median and 95th percentile of the days until reps acted, per market and period of posting, from ``daily_delays``.

    ``periods`` is as for ``reach_change``; without it, calendar months, quarters and years.
    """
    periods = periods if periods is not None else calendar_periods(daily, "month", "quarter", "year")
    spans = periods.select("period_start", "period_end", F.col("period_start").alias("since")).distinct()
    join = F.kll_merge_agg_bigint("delays", DELAY_LEVELS).alias("delays")
    merged, parts = stretches(daily, spans, ["country"], F.sum("timed").alias("timed"), join)
    whole = merged.join(parts, "stretch").groupBy("country", "period_start", "period_end").agg(F.sum("timed").alias("timed"), join)
    at = lambda rank: F.kll_sketch_get_quantile_bigint("delays", F.lit(rank)).cast("int")
    return whole.select("country", "period_start", "period_end", "timed", at(0.5).alias("median_days"), at(0.95).alias("p95_days"))
