"""Taking faulty extract days back out of the fact table.

Only a suggestion whose latest version came on a withdrawn day can change. It
falls back to its latest version from the other days, or disappears. So each
suggestion needs two versions at most, the latest of the withdrawn and of the
other days, and the table as it was isn't built a second time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import IngestRules
from uptake.operators.dedup import keep_last, rows_at, with_mark
from uptake.operators.suggestion_types import filter_actionable
from uptake.plans import facts as fact_plan
from uptake.session import stage
from uptake.sources.sinks import write_facts

COMPARED = ("country", "is_accepted", "is_dismissed", "generated_date")


class Withdrawal(NamedTuple):
    """The fact table without the withdrawn days, and a row for each suggestion whose fact changed."""

    facts: DataFrame
    changes: DataFrame


def withdraw(
    versions: DataFrame, type_map_ordered: DataFrame, withdrawn: Column, out_dir: str, rules: IngestRules = IngestRules()
) -> Withdrawal:
    """Write the facts without the versions for which ``withdrawn`` holds, and tell what that changes.

    ``versions`` is ``sources.lake.read_lake``'s output, and ``withdrawn`` a condition on ``generated_date``. The change is ``removed`` if
    the suggestion has no fact any more, ``restored`` if an older version makes it
    a fact again, else ``changed``: the fact then comes from another extract day.
    Suggestions without a guid count as one. Withdrawing all days leaves an
    empty table.
    """
    raw = versions.withColumn("_withdrawn", F.coalesce(withdrawn, F.lit(False)))
    order = ["recency", *fact_plan.LAKE_TIE_BREAK]
    best = keep_last(fact_plan.dated(raw, rules).select(rules.guid, "_withdrawn", *order), [rules.guid, "_withdrawn"], [F.col(c) for c in order])
    latest_first = Window.partitionBy(rules.guid).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    best = best.withColumn("_place", F.row_number().over(latest_first))
    # A withdrawn version that was superseded anyway never was a fact.
    best = best.where(~F.col("_withdrawn") | (F.col("_place") == 1))
    best = fact_plan.dated(with_mark(rows_at(raw, best), best.where("_place = 2"), "_fallback"), rules)
    typed = filter_actionable(fact_plan.typed(best, type_map_ordered, rules), rules.actionable_types)
    states = stage(fact_plan.finish(typed, rules), f"{out_dir}/states")
    facts = write_facts(states.where(~F.col("_withdrawn")).drop("_withdrawn", "_fallback"), out_dir)

    touched = states.where("_withdrawn OR _fallback")
    before, after = F.col("_withdrawn"), ~F.col("_withdrawn")
    # There is one row at most on either side, so max just picks it.
    sides = [F.max(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in COMPARED for name, side in (("before", before), ("after", after))]
    change = F.when(~F.bool_or(after), "removed").when(~F.bool_or(before), "restored").otherwise("changed")
    return Withdrawal(facts, touched.groupBy(rules.guid).agg(change.alias("change"), *sides))
