"""How suggestions move between open, accepted and dismissed over their versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.timeliness import exact_percentile


def version_transitions(versions: DataFrame, facts: DataFrame, order: Sequence[str], guid: str = "guid", day: str = "generated_date") -> DataFrame:
    """Steps between states, per market, with the median days that they took.

    ``versions`` have funnel flags and are put in the ``order`` that decides which of them
    is kept, so a late one takes its place among the earlier ones. Versions in
    a row with the same state are one stay, whose day is its first version's. The first
    stay is a step from ``new``, which takes no time. Only suggestions with an id
    and a fact with a market count.
    """
    accepted, dismissed = F.col("is_accepted") == 1, F.col("is_dismissed") == 1
    state = F.when(accepted & dismissed, "both").when(accepted, "accepted").when(dismissed, "dismissed").otherwise("open")
    markets = facts.select(guid, "country").dropna()
    history = versions.select(guid, F.col(day).alias("day"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], state.alias("to_state"))
    in_order = Window.partitionBy(guid).orderBy(*[F.asc_nulls_first(f"_{i}") for i in range(len(order))])
    before = lambda column: F.lag(column).over(in_order)
    stays = history.join(markets, guid).withColumn("_before", before("to_state")).where("_before IS NULL OR _before != to_state")
    steps = stays.select(
        "country", F.coalesce(before("to_state"), F.lit("new")).alias("from_state"), "to_state", F.datediff("day", before("day")).alias("days")
    )
    keys = ["country", "from_state", "to_state"]
    return exact_percentile(steps, keys, "days", 50, "transitions", "median_days")
