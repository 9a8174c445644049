"""Market KPIs and anomalies as they stood at every month's end.

A suggestion counts in one state at a time: that of its latest version
delivered so far. Each state adds its counters at the month's end when it
begins and takes them away when it is superseded, so past reports are running
sums over few changes. No fact is repeated for the months in which it stayed
as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake import session
from uptake.config import AnomalyRules, IngestRules
from uptake.operators import anomalies, kpis
from uptake.operators.cleaning import add_recency, parse_dates
from uptake.operators.dedup import latest_versions
from uptake.operators.suggestion_types import filter_actionable
from uptake.plans import facts as fact_plan

KEYS = ("country", "month")
COLUMNS = (
    "as_of", *KEYS, "total_suggestions", "adherence_rate", "acceptance_rate_total", "dismissal_rate_total",
    "no_action_rate", "accept_count", "dismiss_count", "ignored_cnt",
)


def states(versions: DataFrame, type_map_ordered: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Clean facts of every state, from the month's end ``since`` up to, not including, ``until`` (null: still valid)."""
    parsed = add_recency(parse_dates(versions, rules.date_columns), rules.date_columns)
    parsed = parsed.withColumn("since", F.last_day("generated_date"))
    order = [c for c in ("recency", *fact_plan.LAKE_TIE_BREAK) if c in parsed.columns]
    monthly = latest_versions(parsed, (rules.guid, "since"), "recency", fact_plan.LAKE_TIE_BREAK)
    by_delivery = Window.partitionBy(rules.guid).orderBy("since")
    version = F.struct(*order)
    best_before = F.max(version).over(by_delivery.rowsBetween(Window.unboundedPreceding, -1))
    # A late delivery of an older version changes nothing.
    current = monthly.withColumn("_late", F.coalesce(best_before > version, F.lit(False))).where(~F.col("_late")).drop("_late")
    current = current.withColumn("until", F.lead("since").over(by_delivery))
    return fact_plan.finish(filter_actionable(fact_plan.typed(current, type_map_ordered, rules), rules.actionable_types), rules)


def counters_as_of(
    versions: DataFrame, type_map_ordered: DataFrame, keys: Sequence[str], rules: IngestRules = IngestRules()
) -> DataFrame:
    """KPI counters per ``keys`` (of a fact's columns and ``month``) at every month's end ``as_of``.

    ``as_of`` runs from the first to the last month with deliveries, quiet
    months included. Null keys are kept.
    """
    last = F.lit(versions.agg(F.last_day(F.max("generated_date"))).first()[0]).cast("date")
    facts = fact_plan.with_month(states(versions, type_map_ordered, rules))
    held = kpis.counters(facts, (*keys, "since", "until"))
    change = lambda day, sign: F.struct(F.col(day).alias("as_of"), F.lit(sign).alias("sign"))
    changes = (
        held.select(*keys, *kpis.COUNTERS, F.inline(F.array(change("since", 1), change("until", -1))))
        .where("as_of IS NOT NULL")
        .groupBy(*keys, "as_of").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in kpis.COUNTERS])
    )
    in_order = Window.partitionBy(*keys).orderBy("as_of")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        *keys, "as_of", F.lead("as_of").over(in_order).alias("_next"), *[F.sum(c).over(so_far).alias(c) for c in kpis.COUNTERS]
    ).where(F.col(kpis.N) > 0)
    until = F.trunc(F.coalesce(F.add_months("_next", -1), last), "MM")
    months = F.sequence(F.trunc("as_of", "MM"), until, F.expr("INTERVAL 1 MONTH"))
    return totals.withColumn("as_of", F.explode(F.transform(months, F.last_day))).drop("_next")


def kpi_restatement(versions: DataFrame, type_map_ordered: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """KPIs per month's end ``as_of``, market and posting month, over the versions delivered by then.

    Facts without a market or posting date are left out.
    """
    held = kpis.drop_null_keys(counters_as_of(versions, type_map_ordered, KEYS, rules), KEYS)
    return kpis.measures(held, ("as_of", *KEYS)).select(*COLUMNS)


def anomaly_history(
    versions: DataFrame,
    type_map_ordered: DataFrame,
    rules: IngestRules = IngestRules(),
    anomaly_rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Anomalies that the default rules find at every month's end ``as_of``, over the versions delivered by then.

    ``rule`` names the group of rules. ``since`` is the first month's end of the
    unbroken run up to ``as_of`` in which the same metric of the same dimension
    was off in the same direction; for a new anomaly that is ``as_of`` itself.
    """
    held = counters_as_of(versions, type_map_ordered, ("country", "medicine", "month"), rules)
    # Small, as it holds one row for each combination of business dimensions, and four tables are made from it.
    held = session.stage(held, session.work_dir(held.sparkSession, "counters-as-of"))

    def cut(*keys: str) -> DataFrame:
        rolled = kpis.drop_null_keys(held, keys).groupBy("as_of", *keys).agg(*kpis.rollup_aggs())
        return kpis.measures(rolled, ("as_of", *keys))

    found = anomalies.default_rules(
        cut("month"), cut("country", "month"), cut("country"), cut("medicine"), anomaly_rules, scope=("as_of",)
    )
    fired = reduce(DataFrame.unionByName, found)
    fired = fired.withColumn("rule", F.element_at(F.array(*map(F.lit, anomalies.RULE_GROUPS)), F.col("_rule")))
    series = ("rule", "metric", "dimension", "direction")
    # Within an unbroken run, months and row numbers rise together.
    month = F.year("as_of") * 12 + F.month("as_of")
    run = fired.withColumn("_run", month - F.row_number().over(Window.partitionBy(*series).orderBy("as_of")))
    return run.select(
        "as_of", "rule", "metric", "dimension", "severity", "direction", "current_value", "reference_value",
        F.min("as_of").over(Window.partitionBy(*series, "_run")).alias("since"),
    )
