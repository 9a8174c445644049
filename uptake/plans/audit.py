"""Audit counts of one ingest run, as a ``measure, value`` table.

Each count is a Spark aggregate over the stage it describes (raw versions,
deduplicated and typed versions, kept facts). The deduplicated stage is
materialised once when a folder is given, so the audit costs one dedup
shuffle however many measures read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import IngestRules
from uptake.operators.cleaning import parse_dates
from uptake.operators.suggestion_types import filter_actionable
from uptake.plans import facts as fact_plan
from uptake.session import stage


def _melt(one_row: DataFrame) -> DataFrame:
    """A one-row table of counts as ``measure, value`` rows."""
    items = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("value")) for c in one_row.columns])
    return one_row.select(F.inline(items))


def _per_value(df: DataFrame, column: str, prefix: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("value"))
    return counts.select(
        F.concat(F.lit(prefix), F.coalesce(F.col(column), F.lit("null"))).alias("measure"), F.col("value").cast("long")
    )


def ingest_audit(
    versions: DataFrame,
    type_map_ordered: DataFrame,
    rules: IngestRules = IngestRules(),
    stage_dir: str | None = None,
) -> DataFrame:
    """Rows read, parsed dates, dedup, map coverage, type and market spread, reasons."""
    parsed = parse_dates(versions, rules.date_columns)
    raw = _melt(parsed.agg(F.count(F.lit(1)).alias("rows_read"), *[F.count(c).alias(f"parsed_{c}") for c in rules.date_columns]))
    typed = fact_plan.typed(fact_plan.latest(versions, rules), type_map_ordered, rules)
    if stage_dir is not None:
        typed = stage(typed, stage_dir)
    dedup = _melt(typed.agg(F.count(F.lit(1)).alias("after_dedup"), F.count(rules.map_right_key).alias("typed")))
    kept = fact_plan.finish(filter_actionable(typed, rules.actionable_types), rules)
    kept_counts = _melt(kept.agg(F.count(F.lit(1)).alias("actionable"), F.count("dismissal_reason_clean").alias("with_reason")))
    parts = raw.unionByName(dedup).unionByName(kept_counts)
    removed = parts.agg(
        (
            F.sum(F.when(F.col("measure") == "rows_read", F.col("value")))
            - F.sum(F.when(F.col("measure") == "after_dedup", F.col("value")))
        ).alias("duplicates_removed")
    )
    return (
        parts.unionByName(_melt(removed))
        .unionByName(_per_value(typed, "suggestion_type", "type_"))
        .unionByName(_per_value(kept, "country", "market_"))
    )
