"""Damaged values and missing deliveries per extract day, to look at before a report is trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import FLAG_COLUMNS, IngestRules
from uptake.functions.dates import parse_timestamp
from uptake.functions.labels import split_product
from uptake.functions.text import clean_key, strip_ws
from uptake.operators.suggestion_types import attach_types, dedup_type_map

COUNTS = ("rows", "null_guids", "bad_dates", "bad_flags", "untyped", "unknown_market")


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def extract_day_quality(versions: DataFrame, type_map_ordered: DataFrame, names: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Per calendar day of the lake: rows and how many have each kind of damage.

    Days without a delivery have a row of zeros. A date is bad when it has a
    text that doesn't parse, a flag when its text is no plain number. Rows are
    counted per day, type key and product before types and markets are looked
    up, so the lookups work on few rows.
    """
    day, key, product = "generated_date", rules.map_left_key, rules.product_column
    bad_date = _any([clean_key(c).isNotNull() & parse_timestamp(c).isNull() for c in rules.date_columns])
    bad_flag = _any([(strip_ws(c) != "") & ~strip_ws(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$") for c in FLAG_COLUMNS])
    groups = versions.groupBy(day, key, product).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col(rules.guid).isNull(), 1)).alias("null_guids"),
        F.count(F.when(bad_date, 1)).alias("bad_dates"),
        F.count(F.when(bad_flag, 1)).alias("bad_flags"),
    )
    types = dedup_type_map(type_map_ordered, rules.map_right_key)
    typed = attach_types(groups, types, key, rules.map_right_key, spread=(day, product))
    known = names.select(F.col("code").alias("_code"))
    placed = typed.withColumn("_country", split_product(product)[0]).join(known, F.col("_country") == F.col("_code"), "left")
    counted = placed.withColumns({
        "untyped": F.when(F.col("suggestion_type").isNull(), F.col("rows")).otherwise(0),
        "unknown_market": F.when(F.col("_code").isNull(), F.col("rows")).otherwise(0),
    })
    per_day = counted.groupBy(day).agg(*[F.sum(c).alias(c) for c in COUNTS])
    span = versions.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias(day))
    return calendar.join(per_day, day, "left").na.fill(0, list(COUNTS))
