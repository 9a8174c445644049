"""Why a market's rates moved in its latest month: by the mix of its suggestions, or by their own rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators import kpis

METRICS = {"acceptance_rate_total": kpis.A, "dismissal_rate_total": kpis.D, "no_action_rate": kpis.I}
SEGMENT = ("medicine", "sugg_name")


def rate_change_causes(counters: DataFrame, share: float = 0.8) -> DataFrame:
    """Effects of every medicine and use case on each rate's ``change`` from all earlier months to a market's last.

    ``counters`` are KPI counters per ``country``, ``month``, ``medicine`` and ``sugg_name``.
    ``mix_effect`` comes from a segment's share of the suggestions, ``rate_effect`` from
    its own rate; over all segments they add up to ``change``. ``main_cause`` marks the
    fewest segments that explain ``share`` of it, strongest first. Null segments are
    segments of their own. Markets with a single month are left out.
    """
    market = Window.partitionBy("country")
    dated = kpis.drop_null_keys(counters, ["country", "month"]).withColumn("_last", F.max("month").over(market))
    last = F.col("month") == F.col("_last")
    columns = (kpis.N, *METRICS.values())
    sums = [F.sum(F.when(now, F.col(c)).otherwise(0)).alias(f"{c}{i}") for c in columns for i, now in enumerate((~last, last))]
    segments = dated.groupBy("country", *SEGMENT).agg(*sums)
    totals = {f"{c}{i}_all": F.sum(f"{c}{i}").over(market) for c in columns for i in (0, 1)}
    segments = segments.withColumns(totals).where(F.col(f"{kpis.N}0_all") > 0)
    effects = F.array(*[_effects(metric, counter) for metric, counter in METRICS.items()])
    found = segments.select("country", *SEGMENT, F.inline(effects))

    exact = lambda value: F.round(value, 9).cast("decimal(20,9)")
    change, effect = exact(F.col("change")), exact(F.col("mix_effect") + F.col("rate_effect"))
    towards = found.withColumns({"_change": F.abs(change), "_effect": F.signum("change").cast("int") * effect})
    strongest = Window.partitionBy("country", "metric").orderBy(F.desc("_effect"), *[F.asc_nulls_last(c) for c in SEGMENT])
    before = F.coalesce(F.sum("_effect").over(strongest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    main = (F.col("_change") > 0) & (before < F.lit(str(share)).cast("decimal(3,2)") * F.col("_change"))
    return towards.select("country", "metric", *SEGMENT, "change", "mix_effect", "rate_effect", main.alias("main_cause"))


def _effects(metric: str, counter: str) -> Column:
    """``metric``, its change in the market, and the two effects of a segment on it."""
    total = [F.col(f"{counter}{i}_all") / F.col(f"{kpis.N}{i}_all") for i in (0, 1)]
    part = [F.col(f"{kpis.N}{i}") / F.col(f"{kpis.N}{i}_all") for i in (0, 1)]
    own = [F.try_divide(f"{counter}{i}", f"{kpis.N}{i}") for i in (0, 1)]
    # A segment without suggestions in one of the periods keeps its rate of the other.
    rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    return F.struct(
        F.lit(metric).alias("metric"),
        (total[1] - total[0]).alias("change"),
        ((part[1] - part[0]) * (rate[0] + rate[1] - total[0] - total[1]) / 2).alias("mix_effect"),
        ((rate[1] - rate[0]) * (part[0] + part[1]) / 2).alias("rate_effect"),
    )
