"""Reach and coverage: suggestions, distinct customers and reps per customer type.

Distinct counts use Spark's two-phase distinct aggregation: map tasks first
reduce to one row per (group, distinct value), so a customer holding a tenth
of all rows is collapsed before the shuffle. The approximate variant uses
HyperLogLog++ sketches whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.labels import customer_type
from uptake.operators.kpis import drop_null_keys


def per_head(total: Column, heads: Column) -> Column:
    """``total`` divided by ``heads``, truncated; 0 when there are no heads."""
    return F.when(heads > 0, (total / heads).cast("long")).otherwise(F.lit(0).cast("long"))


def _typed(facts: DataFrame, suffix: str) -> DataFrame:
    return facts.withColumn("customer_type", customer_type("hcp_id", suffix))


def customer_reach(facts: DataFrame, scope: Sequence[str] = (), suffix: str = "HCO") -> DataFrame:
    """Per customer type: suggestions, distinct customers, distinct reps, per-head ratios."""
    grouped = _typed(drop_null_keys(facts, scope), suffix).groupBy(*scope, "customer_type").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("hcp_id").alias("customers"),
        F.count_distinct("rep_id").alias("reps"),
    )
    return grouped.select(
        *scope,
        "customer_type",
        "suggestions",
        "customers",
        "reps",
        per_head(F.col("suggestions"), F.col("customers")).alias("per_customer"),
        per_head(F.col("suggestions"), F.col("reps")).alias("per_rep"),
    )


def customer_reach_approx(
    facts: DataFrame, scope: Sequence[str] = ("country",), suffix: str = "HCO", rsd: float = 0.01
) -> DataFrame:
    """As ``customer_reach`` with HyperLogLog++ distinct counts (relative error about ``rsd``)."""
    return _typed(drop_null_keys(facts, scope), suffix).groupBy(*scope, "customer_type").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.approx_count_distinct("hcp_id", rsd).alias("customers"),
        F.approx_count_distinct("rep_id", rsd).alias("reps"),
    )


def salesforce_coverage(
    facts: DataFrame,
    top: int = 10,
    prefix: str = "NBX_CMRCL_",
    scope: Sequence[str] = (),
    suffix: str = "HCO",
) -> DataFrame:
    """Top sales force x customer type x medicine groups by suggestions, with reach measures."""
    rows = drop_null_keys(facts, [*scope, "salesforce_sk", "medicine"])
    keys = [*scope, "salesforce_sk", "customer_type", "medicine"]
    grouped = _typed(rows, suffix).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("rep_id").alias("reps"),
        F.count_distinct("hcp_id").alias("customers"),
    )
    order = [F.col("suggestions").desc(), F.col("salesforce_sk"), F.col("customer_type"), F.col("medicine")]
    w = Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)
    ranked = grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(
        *scope,
        "rank",
        "salesforce_sk",
        F.replace(F.col("salesforce_sk"), F.lit(prefix), F.lit("")).alias("salesforce_short"),
        "customer_type",
        "medicine",
        "suggestions",
        "reps",
        "customers",
        per_head(F.col("suggestions"), F.col("customers")).alias("per_customer"),
        per_head(F.col("suggestions"), F.col("reps")).alias("per_rep"),
    )
