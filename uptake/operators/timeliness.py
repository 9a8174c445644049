"""How timely suggestions are: delivery lags, response times, and how many a customer had lately.

Percentiles are exact and come from counts per distinct number of days, so a
market or day with most of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators import kpis
from uptake.operators.kpis import drop_null_keys


def _with_running_share(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Add ``_upto`` and ``_of``: rows with a value up to this one, and rows with any value."""
    known = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0)
    group = Window.partitionBy(*keys)
    return counts.withColumns({"_upto": F.sum(known).over(group.orderBy(value)), "_of": F.sum(known).over(group)})


def _covering(value: str, percent: int) -> Column:
    """Smallest value that at least ``percent`` percent of the group's values do not exceed."""
    return F.min(F.when(100 * F.col("_upto") >= percent * F.col("_of"), F.col(value))).cast("int")


def exact_percentile(rows: DataFrame, keys: Sequence[str], value: str, percent: int, count: str, name: str) -> DataFrame:
    """Per ``keys``: the ``count`` of rows, and as ``name`` the smallest value that ``percent`` percent of values don't exceed."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    shares = _with_running_share(counts, keys, value, "n")
    return shares.groupBy(*keys).agg(F.sum("n").alias(count), _covering(value, percent).alias(name))


def supersession_lag(
    versions: DataFrame, latest: DataFrame, guid: str = "guid", day: str = "generated_date", posted: str = "sugg_posted_date"
) -> DataFrame:
    """Per extract day: kept versions, how many replace an earlier one, and their days since posting.

    ``latest`` holds the kept version of every suggestion, with parsed dates.
    Times of day don't count; a version posted after its delivery has a
    negative lag. Days on which every kept version is undated have null lags.
    """
    first = versions.where(F.col(guid).isNotNull()).groupBy(F.col(guid).alias("_guid")).agg(F.min(day).alias("_first"))
    kept = latest.select(guid, day, F.datediff(F.col(day), F.col(posted).cast("date")).alias("lag"))
    counts = (
        kept.join(first, F.col(guid) == F.col("_guid"), "left")
        .groupBy(day, "lag")
        .agg(F.count("*").alias("n"), F.count(F.when(F.col("_first") < F.col(day), 1)).alias("later"))
    )
    return _with_running_share(counts, [day], "lag", "n").groupBy(day).agg(
        F.sum("n").alias("kept"),
        F.sum("later").alias("replacing"),
        F.sum(F.when(F.col("lag").isNull(), F.col("n")).otherwise(0)).alias("undated"),
        _covering("lag", 50).alias("median_days"),
        _covering("lag", 95).alias("p95_days"),
        _covering("lag", 99).alias("p99_days"),
        F.max("lag").alias("max_days"),
    )


def action_day() -> Column:
    """Day of a rep's first action on a fact: the earliest of dismissal, response and completion."""
    return F.least("dismissal_date", "response_date", "sugg_completion_date").cast("date")


def response_times(facts: DataFrame, keys: Sequence[str] = ("country", "sugg_name")) -> DataFrame:
    """Days from posting to a rep's first action, per combination of non-null ``keys``.

    Only suggestions acted on count. The action is the earliest of dismissal,
    response and completion. ``after_expiry`` counts actions on a later day
    than the suggestion's expiry.
    """
    acted = drop_null_keys(facts.where("is_adhered = 1"), keys)
    delays = acted.withColumns({"_action": action_day(), "delay": F.datediff(action_day(), F.col("sugg_posted_date").cast("date"))})
    late = F.col("delay").isNotNull() & (F.col("_action") > F.col("sugg_expiry_date").cast("date"))
    counts = delays.groupBy(*keys, "delay").agg(F.count("*").alias("n"), F.count(F.when(late, 1)).alias("late"))
    return _with_running_share(counts, keys, "delay", "n").groupBy(*keys).agg(
        F.sum("n").alias("adhered"),
        F.max("_of").alias("timed"),
        _covering("delay", 50).alias("median_days"),
        _covering("delay", 90).alias("p90_days"),
        F.sum("late").alias("after_expiry"),
    )


def customer_pressure(facts: DataFrame, days: int = 30, most: int = 10) -> DataFrame:
    """Rates per market and number of suggestions the same customer had in the ``days`` days before.

    ``recent_band`` is that number, where ``most`` stands for all higher ones
    too. Suggestions of the same day don't count. Facts without customer,
    market or posting date are left out. Counts are summed per customer, day
    and market first, so a busy customer is never one long window.
    """
    posted = F.unix_date(F.col("sugg_posted_date").cast("date"))
    daily = kpis.counters(drop_null_keys(facts.withColumn("_day", posted), ["hcp_id", "country", "_day"]), ["hcp_id", "country", "_day"])
    before = Window.partitionBy("hcp_id").orderBy("_day").rangeBetween(-days, -1)
    recent = F.least(F.coalesce(F.sum(kpis.N).over(before), F.lit(0)), F.lit(most)).cast("int")
    bands = daily.withColumn("recent_band", recent).groupBy("country", "recent_band").agg(*kpis.rollup_aggs())
    return kpis.measures(bands, ["country", "recent_band"]).select(
        "country", "recent_band", "total_suggestions", "acceptance_rate_total", "dismissal_rate_total", "no_action_rate"
    )


def open_shares(facts: DataFrame, last_day: date, keys: Sequence[str] = ("country", "sugg_name")) -> DataFrame:
    """Share of suggestions still open after so many days, per combination of non-null ``keys``.

    A Kaplan-Meier curve: suggestions that nobody has acted on by ``last_day`` count
    as open for as long as they were watched, not as never acted on. One row per
    number of ``days`` after which a suggestion was acted on. ``at_risk`` were open
    until then. Facts acted on without a date of it, and those posted after ``last_day``, are left out.
    """
    posted = F.col("sugg_posted_date").cast("date")
    acted = F.col("is_adhered") == 1
    days = F.when(acted, F.greatest(F.datediff(action_day(), posted), F.lit(0))).otherwise(F.datediff(F.lit(last_day), posted))
    # greatest() skips nulls, so an unknown day of action would count as 0 days.
    known = F.when(~acted | action_day().isNotNull(), days)
    timed = drop_null_keys(facts.withColumn("days", known), [*keys, "sugg_posted_date", "days"]).where("days >= 0")
    counts = timed.groupBy(*keys, "days").agg(F.count("*").alias("n"), F.count(F.when(acted, 1)).alias("acted"))
    group = Window.partitionBy(*keys)
    steps = counts.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("acted > 0")
    share = F.product(1 - F.col("acted") / F.col("at_risk")).over(group.orderBy("days"))
    return steps.select(*keys, F.col("days").cast("int").alias("days"), "at_risk", "acted", share.alias("open_share"))
