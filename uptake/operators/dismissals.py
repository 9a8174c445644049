"""Dismissal reasons: Pareto, shares within a group, and report labels.

Reasons are counted with one hash aggregate (map-side partial counts, so a
reason or market holding most rows costs nothing extra); shares, ranks and
running shares are windows over the aggregated reason counts only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.text import ellipsis
from uptake.operators.kpis import drop_null_keys


def dismissed_with_reason(facts: DataFrame, reason: str = "dismissal_reason_clean") -> DataFrame:
    return facts.where((F.col("is_dismissed") == 1) & F.col(reason).isNotNull())


def pareto(
    facts: DataFrame,
    top_n: int | None = 10,
    scope: Sequence[str] = (),
    reason: str = "dismissal_reason_clean",
) -> DataFrame:
    """Reasons by count descending (ties by reason), with share and running share.

    Shares are taken over all reasons of the scope before the top-``top_n`` cut.
    Columns: scope keys, ``rank``, ``reason``, ``count``, ``pct``, ``cumulative_pct``.

    Without a scope the total is a scalar subquery and the rank filter becomes
    a partial top-``top_n`` in every task, so however many distinct reasons
    there are, only ``top_n`` rows per task meet in the final ranking.
    """
    rows = drop_null_keys(dismissed_with_reason(facts, reason), scope)
    counts = rows.groupBy(*scope, F.col(reason).alias("reason")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("reason").asc()]
    if scope:
        total = F.sum("count").over(Window.partitionBy(*scope))
        counts = counts.withColumn("_total", total)
        ordered = Window.partitionBy(*scope).orderBy(*order)
    else:
        counts = counts.withColumn("_total", counts.agg(F.sum("count")).scalar())
        ordered = Window.orderBy(*order)
    out = counts.withColumn("rank", F.row_number().over(ordered))
    if top_n is not None:
        out = out.where(F.col("rank") <= top_n)
    out = out.withColumn("rank", F.col("rank").cast("int"))
    running = (Window.partitionBy(*scope) if scope else Window.partitionBy()).orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = out.withColumn("pct", F.col("count") / F.col("_total")).withColumn("cumulative_pct", F.sum("pct").over(running))
    return out.select(*scope, "rank", "reason", F.col("count").cast("long").alias("count"), "pct", "cumulative_pct")


def share_within(facts: DataFrame, *by: str, reason: str = "dismissal_reason_clean") -> DataFrame:
    """Share of each reason within each combination of ``by`` (no cut, no running share)."""
    rows = drop_null_keys(dismissed_with_reason(facts, reason), by)
    counts = rows.groupBy(*by, F.col(reason).alias("reason_clean")).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("pct", F.col("count") / F.sum("count").over(Window.partitionBy(*by))).select(
        *by, "reason_clean", F.col("count").cast("long").alias("count"), "pct"
    )


def top_labels(
    pareto_rows: DataFrame,
    top: int = 5,
    width: int = 50,
    numbered_top: int = 2,
    numbered_width: int = 60,
) -> DataFrame:
    """The first ``top`` reasons with report labels; ranks up to ``numbered_top`` also numbered."""
    kept = pareto_rows.where(F.col("rank") <= top)
    numbered = F.when(
        F.col("rank") <= numbered_top,
        F.concat(F.col("rank").cast("string"), F.lit(". "), ellipsis("reason", numbered_width)),
    )
    return kept.withColumns({"label": ellipsis("reason", width), "numbered": numbered})
