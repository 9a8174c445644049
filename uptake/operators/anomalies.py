"""Anomaly rules over KPI tables: z-scores of the latest period and fixed thresholds.

Inputs are KPI tables (one row per key and period), never facts, so every
window here runs over aggregated rows. Rules take optional ``scope`` keys:
with ``scope=("country",)`` one pass runs the rules inside every market at
once, where a per-market loop would rerun the job for each.

Output rows have ``severity, metric, dimension, current_value,
reference_value, direction, explanation`` plus the scope keys and two ordering
columns (``_rule``, ``_metric_order``) that ``report`` uses for stable ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import AnomalyRules, ThresholdRule
from uptake.functions.text import ellipsis, fixed, percent, py_round, signed

ANOMALY_COLUMNS = (
    "severity",
    "metric",
    "dimension",
    "current_value",
    "reference_value",
    "direction",
    "explanation",
)


def _long(kpi: DataFrame, metrics: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and metric: ``_metric_order``, ``metric``, ``value``."""
    items = F.array(
        *[
            F.struct(F.lit(i).alias("_metric_order"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for i, m in enumerate(metrics)
        ]
    )
    return kpi.select(*keep, F.inline(items))


def zscore(
    kpi: DataFrame,
    metrics: Sequence[str],
    time_col: str = "month",
    group_col: str | None = None,
    scope: Sequence[str] = (),
    rules: AnomalyRules = AnomalyRules(),
    direction: str = "both",
    rule_id: int = 0,
) -> DataFrame:
    """Score each series' latest period against the mean and sample deviation of all earlier ones.

    A series is one metric of one ``group_col`` value (or the whole table) in
    one scope. It is skipped when it has fewer than ``min_history + 1`` rows
    (null values count), a null latest value, or a history deviation that is
    null or below ``zero_deviation``. ``|z| >= z_critical`` is critical,
    ``>= z_warning`` a warning. ``direction`` keeps ``spike``s, ``drop``s or both.
    """
    keys = [*scope, *([group_col] if group_col and group_col not in scope else [])]
    long = _long(kpi, metrics, [*keys, time_col])
    series = [*keys, "metric"]
    whole = Window.partitionBy(*series)
    history = Window.partitionBy(*series).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    newest = Window.partitionBy(*series).orderBy(F.col(time_col).desc())
    scored = (
        long.withColumns(
            {
                "_rows": F.count(F.lit(1)).over(whole),
                "_mean": F.avg("value").over(history),
                "_std": F.stddev_samp("value").over(history),
                "_newest": F.row_number().over(newest),
            }
        )
        .where(
            (F.col("_newest") == 1)
            & (F.col("_rows") >= rules.min_history + 1)
            & F.col("value").isNotNull()
            & ~F.isnan("value")
            & F.col("_std").isNotNull()
            & (F.col("_std") >= rules.zero_deviation)
        )
        .withColumn("_z", (F.col("value") - F.col("_mean")) / F.col("_std"))
    )
    z = F.col("_z")
    severity = F.when(F.abs(z) >= rules.z_critical, F.lit("critical")).when(F.abs(z) >= rules.z_warning, F.lit("warning"))
    dir_col = F.when(z > 0, F.lit("spike")).otherwise(F.lit("drop"))
    mean = F.col("_mean")
    change = F.when(mean == 0, F.lit(0.0)).otherwise((F.col("value") - mean) / mean * 100.0)
    dimension = F.col(group_col).cast("string") if group_col else F.lit("overall")
    explanation = F.concat(
        F.col("metric"), F.lit(" for "), dimension, F.lit(" in "), F.col(time_col).cast("string"), F.lit(": "),
        percent("value", 1), F.lit(" ("), dir_col, F.lit(" of "), fixed(F.abs(change), 0),
        F.lit("% vs historical avg "), percent(mean, 1), F.lit("). Z-score: "), signed(z, 1),
    )
    out = scored.select(
        *scope,
        severity.alias("severity"),
        F.col("metric"),
        dimension.alias("dimension"),
        py_round("value", 4).alias("current_value"),
        py_round(mean, 4).alias("reference_value"),
        dir_col.alias("direction"),
        explanation.alias("explanation"),
        F.lit(rule_id).alias("_rule"),
        F.col("_metric_order"),
    ).where(F.col("severity").isNotNull())
    if direction in ("spike", "drop"):
        out = out.where(F.col("direction") == direction)
    return out


def _threshold_item(rule: ThresholdRule, order: int, dimension: Column) -> Column:
    value = F.col(rule.metric).cast("double")
    if rule.kind == "min":
        fires, dir_text, words = value < rule.bound, "drop", " is below the minimum threshold of "
    else:
        fires, dir_text, words = value > rule.bound, "spike", " exceeds the maximum threshold of "
    explanation = F.concat(
        F.lit(rule.metric), F.lit(" for "), dimension, F.lit(": "), percent(value, 1),
        F.lit(words), percent(F.lit(rule.bound), 1),
    )
    return F.when(
        fires,
        F.struct(
            F.lit(rule.severity).alias("severity"),
            F.lit(rule.metric).alias("metric"),
            dimension.alias("dimension"),
            py_round(value, 4).alias("current_value"),
            F.lit(float(rule.bound)).alias("reference_value"),
            F.lit(dir_text).alias("direction"),
            explanation.alias("explanation"),
            F.lit(order).alias("_metric_order"),
        ),
    )


def thresholds(
    kpi: DataFrame,
    group_col: str,
    rules: Sequence[ThresholdRule],
    scope: Sequence[str] = (),
    rule_id: int = 0,
) -> DataFrame:
    """One row per (row, rule) where the value is strictly past the rule's bound; null never fires."""
    dimension = F.col(group_col).cast("string")
    items = F.array(*[_threshold_item(r, i, dimension) for i, r in enumerate(rules)])
    fired = kpi.select(*scope, F.explode(items).alias("_a")).where(F.col("_a").isNotNull())
    return fired.select(*scope, *[F.col(f"_a.{c}").alias(c) for c in ANOMALY_COLUMNS], F.lit(rule_id).alias("_rule"), F.col("_a._metric_order").alias("_metric_order"))


def report(parts: Sequence[DataFrame], scope: Sequence[str] = ()) -> DataFrame:
    """Union of rule outputs with ``position``: critical first, then metric, then dimension.

    Remaining ties keep rule order, then metric order within the rule.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sev = F.when(F.col("severity") == "critical", 0).otherwise(1)
    order = [sev, F.col("metric"), F.col("dimension"), F.col("_rule"), F.col("_metric_order")]
    w = Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)
    return union.withColumn("position", F.row_number().over(w).cast("int")).select(
        *scope, "position", *ANOMALY_COLUMNS
    )


#: Names of the default rules' groups, in the order of their ``_rule`` numbers from 1.
RULE_GROUPS = ("month", "market_month", "market", "medicine")


def default_rules(
    by_month: DataFrame,
    by_market_month: DataFrame,
    by_market: DataFrame,
    by_medicine: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    scope: Sequence[str] = (),
) -> list[DataFrame]:
    """Anomalies of the twelve default rules, one table for each of ``RULE_GROUPS``."""
    return [
        zscore(by_month, rules.monthly_metrics, "month", None, scope, rules, rule_id=1),
        zscore(by_market_month, rules.market_month_metrics, "month", "country", scope, rules, rule_id=2),
        thresholds(by_market, "country", rules.market_thresholds, scope, rule_id=3),
        thresholds(by_medicine, "medicine", rules.medicine_thresholds, scope, rule_id=4),
    ]


def default_report(
    by_month: DataFrame,
    by_market_month: DataFrame,
    by_market: DataFrame,
    by_medicine: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """The twelve default rules over the four KPI tables they read, in one ordered list."""
    return report(default_rules(by_month, by_market_month, by_market, by_medicine, rules, scope), scope)


def top(report_rows: DataFrame, n: int = 12, width: int = 85) -> DataFrame:
    """The first ``n`` anomalies, severity upper-cased, explanation cut to ``width``."""
    return report_rows.where(F.col("position") <= n).select(
        "position",
        F.upper("severity").alias("severity"),
        "metric",
        "dimension",
        "current_value",
        ellipsis("explanation", width).alias("explanation"),
    )
