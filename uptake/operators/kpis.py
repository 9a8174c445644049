"""The fourteen adoption KPIs, the funnel, and the cuts the reports use.

Every KPI is a ratio of six additive counters (rows and the sums of the five
funnel flags), so each cut is a plain hash aggregate with map-side partial
sums: the shuffle carries one small row per key per task, and a hot key costs
nothing extra. The multi-cut jobs first sum the counters once at the finest
grain (market x medicine x month x use case), which is tiny next to the facts,
and roll that up; nothing but the counters is ever re-read.

Zero denominators give null (``try_divide``), except in the funnel where
they give 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.labels import fold_usecase

# Counter columns: rows, accepted, dismissed, adhered, executed, ignored.
N, A, D, H, E, I = "_n", "_a", "_d", "_h", "_e", "_i"
COUNTERS = (N, A, D, H, E, I)
_FLAG_OF = {A: "is_accepted", D: "is_dismissed", H: "is_adhered", E: "is_executed", I: "is_ignored"}

# The fourteen measures, in report order.
MEASURES = (
    "total_suggestions",
    "adherence_rate",
    "acceptance_rate",
    "acceptance_rate_total",
    "execution_rate",
    "dismissal_rate_total",
    "dismissal_rate",
    "no_action_rate",
    "ignored_cnt",
    "accept_count",
    "dismiss_count",
    "exec_count",
    "adherence_due_to_acceptance",
    "adherence_due_to_dismissal",
)

# Standard cuts: name -> key columns (after ``with_cut_keys``).
CUTS = {
    "overall": (),
    "country": ("country",),
    "medicine": ("medicine",),
    "month": ("month",),
    "country_medicine": ("country", "medicine"),
    "country_month": ("country", "month"),
    "medicine_usecase": ("medicine", "sugg_name"),
    "usecase": ("sugg_name",),
}
CUBE_KEYS = ("country", "medicine", "month", "sugg_name")


def with_cut_keys(facts: DataFrame, family: str = "CEI") -> DataFrame:
    """Add ``month`` and fold the use-case family in ``sugg_name``."""
    return facts.withColumns(
        {"month": F.date_format("sugg_posted_date", "yyyy-MM"), "sugg_name": fold_usecase("sugg_name", family)}
    )


def counter_aggs() -> list[Column]:
    aggs = [F.count(F.lit(1)).alias(N)]
    aggs += [F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(c) for c, flag in _FLAG_OF.items()]
    return aggs


def counters(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Six counters per key combination (one row overall when ``keys`` is empty)."""
    if not keys:
        return facts.agg(*counter_aggs())
    return facts.groupBy(*keys).agg(*counter_aggs())


def rollup_aggs() -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in COUNTERS]


def measure_columns() -> list[Column]:
    n, a, d, h, e, i = (F.col(c) for c in COUNTERS)
    ratio = F.try_divide
    return [
        n.alias("total_suggestions"),
        ratio(h, n).alias("adherence_rate"),
        ratio(a, a + d).alias("acceptance_rate"),
        ratio(a, n).alias("acceptance_rate_total"),
        ratio(e, a).alias("execution_rate"),
        ratio(d, n).alias("dismissal_rate_total"),
        ratio(d, a + d).alias("dismissal_rate"),
        ratio(i, n).alias("no_action_rate"),
        i.alias("ignored_cnt"),
        a.alias("accept_count"),
        d.alias("dismiss_count"),
        e.alias("exec_count"),
        ratio(a, h).alias("adherence_due_to_acceptance"),
        ratio(d, h).alias("adherence_due_to_dismissal"),
    ]


def measures(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keys followed by the fourteen measures."""
    return counts.select(*keys, *measure_columns())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond) if keys else df


def kpi_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fourteen KPIs per combination of non-null ``keys``."""
    return measures(counters(drop_null_keys(facts, keys), keys), keys)


def kpi_overall(facts: DataFrame) -> DataFrame:
    """One row over all facts, even with none (counts 0, rates null)."""
    return measures(counters(facts))


def kpi_cube(facts_with_keys: DataFrame, cuts: dict[str, Sequence[str]] = CUTS) -> DataFrame:
    """All cuts in one table tagged with ``cut``; keys outside a cut are null.

    Counters are summed once at the finest grain and rolled up with grouping
    sets; ``grouping_id`` tells a rolled-up key from a real null, and each
    cut drops its own null keys exactly like the single-cut tables. Without any
    facts there is one row, that of the cut without keys.
    """
    base = counters(facts_with_keys, CUBE_KEYS)
    zeros = [F.lit(None).cast(base.schema[k].dataType).alias(k) for k in CUBE_KEYS] + [F.lit(0).cast("long").alias(c) for c in COUNTERS]
    base = base.unionByName(base.sparkSession.range(1).select(*zeros))
    sets = [[F.col(k) for k in keys] for keys in cuts.values()]
    rolled = base.groupingSets(sets, *[F.col(k) for k in CUBE_KEYS]).agg(
        *rollup_aggs(), F.grouping_id(*CUBE_KEYS).alias("_gid")
    )
    conditions = []
    for name, keys in cuts.items():
        gid = sum(1 << (len(CUBE_KEYS) - 1 - i) for i, k in enumerate(CUBE_KEYS) if k not in keys)
        cond = F.col("_gid") == gid
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        conditions.append((cond, name))
    tag = F.when(conditions[0][0], F.lit(conditions[0][1]))
    for cond, name in conditions[1:]:
        tag = tag.when(cond, F.lit(name))
    rolled = rolled.withColumn("cut", tag).where(F.col("cut").isNotNull())
    return rolled.select("cut", *CUBE_KEYS, *measure_columns())


def cut_of(cube: DataFrame, cut: str, cuts: dict[str, Sequence[str]] = CUTS) -> DataFrame:
    """Rows of one cut with only its key columns, as the single-cut table gives them."""
    return cube.where(F.col("cut") == cut).select(*cuts[cut], *MEASURES)


def zero_safe(num: Column, den: Column) -> Column:
    """Ratio that is 0 instead of null when the denominator is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


FUNNEL_STAGES = (
    (1, "Total Suggestions", N),
    (2, "Adhered", H),
    (3, "Accepted", A),
    (4, "Executed", E),
)


def funnel(facts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Four funnel stages with share of total and drop-off from the previous stage.

    One aggregate gives the counters; the stages come from ``inline`` of a
    four-element array, so the work is one pass whatever the scope. Zero
    denominators give 0; with ``scope`` keys, one funnel per non-null scope.
    """
    base = counters(drop_null_keys(facts, scope), scope)
    stages = F.array(
        *[
            F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), F.col(c).alias("count"))
            for order, name, c in FUNNEL_STAGES
        ]
    )
    first = F.col(N)
    prev = F.array(F.col(N), F.col(N), F.col(H), F.col(A))
    rows = base.select(*scope, first.alias("_first"), prev.alias("_prev"), F.inline(stages))
    previous = F.get(F.col("_prev"), F.col("stage_order") - 1)
    return rows.select(
        *scope,
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        F.col("count").cast("long").alias("count"),
        F.when(F.col("stage_order") == 1, F.lit(1.0))
        .otherwise(zero_safe(F.col("count"), F.col("_first")))
        .alias("pct_of_total"),
        F.when(F.col("stage_order") == 1, F.lit(0.0))
        .otherwise(zero_safe(previous - F.col("count"), previous))
        .alias("drop_off_pct"),
    )


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank", scope: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``row_number`` over ``order`` (within ``scope``), for aggregated rows."""
    w = Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))
