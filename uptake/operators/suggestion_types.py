"""Suggestion types: the deduplicated type map and the typed, actionable facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.text import clean_key
from uptake.operators.dedup import keep_first
from uptake.sources.tables import ORDER_FILE, ORDER_ROW


def dedup_type_map(type_map: DataFrame, key: str = "metric_sk", value: str = "suggestion_type") -> DataFrame:
    """One type per stripped key, the first row in delivery order winning (even with a null type).

    Null, blank, ``nan`` and ``None`` keys are dropped. ``type_map`` must carry
    the order columns of ``sources.tables.with_row_order``.
    """
    keyed = type_map.select(
        clean_key(key).alias(key), F.col(value), F.col(ORDER_FILE), F.col(ORDER_ROW)
    ).where(F.col(key).isNotNull())
    first = keep_first(keyed, key, [F.col(ORDER_FILE), F.col(ORDER_ROW)])
    return first.select(key, value)


def attach_types(
    facts: DataFrame,
    type_map: DataFrame,
    left_key: str = "metric_group_sk",
    right_key: str = "metric_sk",
    value: str = "suggestion_type",
    spread: Sequence[str] = ("guid",),
) -> DataFrame:
    """Left join of facts to a deduplicated type map on the stripped key.

    ``left_key`` itself stays as it is; blank and null tokens never match. Every
    fact row appears once; without a match ``right_key`` and ``value`` are null.

    Spark chooses how to join by the map's size in bytes. Facts without a usable
    key get keys that match nothing, made from the ``spread`` columns, so that a
    shuffle spreads them. No other column is read for the join.
    """
    right = type_map.select(F.col(right_key).alias("_map_key"), F.col(right_key), F.col(value))
    unmatched = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*spread), F.lit(4096)).cast("string"))
    left = facts.withColumn("_fact_key", F.coalesce(clean_key(left_key), unmatched))
    return left.join(right, F.col("_fact_key") == F.col("_map_key"), "left").drop("_fact_key", "_map_key")


def filter_actionable(df: DataFrame, types: Sequence[str], column: str = "suggestion_type") -> DataFrame:
    """Rows whose type is exactly one of ``types``; an empty list keeps nothing."""
    if not types:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(types)))
