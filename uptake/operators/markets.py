"""Per-market tables: labels, scorecards, scoping, run summary and summary context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import BandRules
from uptake.functions.labels import band, fold_usecase
from uptake.functions.text import percent_or_na, thousands


class EmptyScopeError(ValueError):
    """Raised when a market scope leaves no facts."""


def labels(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Display label for every non-null market in the facts: ``Name (CODE)``, falling back to the code."""
    markets = facts.where(F.col("country").isNotNull()).select("country").distinct()
    lookup = names.select(F.col("code"), F.col("name").alias("_name"))
    joined = markets.join(lookup, markets["country"] == lookup["code"], "left")
    name = F.coalesce(F.col("_name"), F.col("country"))
    return joined.select("country", name.alias("name"), F.concat(name, F.lit(" ("), F.col("country"), F.lit(")")).alias("label"))


def scorecard(kpi_by_market: DataFrame, market_labels: DataFrame, bands: BandRules = BandRules()) -> DataFrame:
    """Per market: label, headline rates as report text, and their colour bands."""
    joined = kpi_by_market.join(market_labels.select("country", "label"), "country", "left")
    acc, dis, noa = F.col("acceptance_rate_total"), F.col("dismissal_rate_total"), F.col("no_action_rate")
    return joined.select(
        "country",
        F.coalesce(F.col("label"), F.col("country")).alias("label"),
        thousands("total_suggestions").alias("total_text"),
        percent_or_na(acc, 0).alias("acc_text"),
        percent_or_na(dis, 0).alias("dis_text"),
        percent_or_na(noa, 0).alias("noa_text"),
        band(acc, bands.acceptance).alias("acc_band"),
        band(dis, bands.dismissal).alias("dis_band"),
        band(noa, bands.no_action).alias("noa_band"),
    )


def scope(facts: DataFrame, code: str, check: bool = True) -> DataFrame:
    """Facts of one market (code compared upper-cased), or all facts for ``ALL``.

    Applied to clean facts, so after the latest version per guid is chosen.
    Raises ``EmptyScopeError`` when nothing remains and ``check`` is set.
    """
    wanted = code.strip().upper()
    scoped = facts if wanted == "ALL" else facts.where(F.col("country") == F.lit(wanted))
    if check and scoped.isEmpty():
        raise EmptyScopeError(f"no facts for market {code!r}")
    return scoped


def run_summary(facts: DataFrame) -> DataFrame:
    """One row: rows, sorted distinct markets and medicines, counts and shares of outcomes."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("country")).alias("markets"),
        F.array_sort(F.collect_set("medicine")).alias("medicines"),
        F.coalesce(F.sum("is_accepted"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.sum("is_dismissed"), F.lit(0)).cast("long").alias("dismissed"),
        F.coalesce(F.sum("is_ignored"), F.lit(0)).cast("long").alias("ignored"),
    )
    return agg.select(
        "*",
        *[F.try_divide(F.col(c), F.col("rows")).alias(f"{c}_share") for c in ("accepted", "dismissed", "ignored")],
    )


FLAG_ITEM = "struct<brand:string,usecase:string,metric:string,value:double,suggestions:bigint>"
STRONG_ITEM = "struct<brand:string,usecase:string,acceptance:double,suggestions:bigint,tier:string>"


def context(
    kpi_by_market: DataFrame,
    kpi_by_market_usecase: DataFrame,
    market_flagged: DataFrame,
    market_strong: DataFrame,
) -> DataFrame:
    """Per market: totals, headline rates (0 for null), use-case count, flagged and strong lists.

    The lists are per-market aggregates over use-case KPI rows, whose number
    is bounded by medicines x use cases, not by the facts.
    """
    base = kpi_by_market.select(
        "country",
        "total_suggestions",
        F.coalesce("acceptance_rate_total", F.lit(0.0)).alias("acceptance_rate"),
        F.coalesce("dismissal_rate_total", F.lit(0.0)).alias("dismissal_rate"),
        F.coalesce("no_action_rate", F.lit(0.0)).alias("no_action_rate"),
    )
    ucs = kpi_by_market_usecase.groupBy("country").agg(F.count(F.lit(1)).alias("total_ucs"))
    flags = market_flagged.groupBy("country").agg(
        F.array_sort(F.collect_list(F.struct("brand", "usecase", "metric", "value", "suggestions"))).alias("flagged")
    )
    strong_sorted = F.array_sort(
        F.collect_list(F.struct((-F.col("acceptance")).alias("k"), "brand", "usecase", "acceptance", "suggestions", "tier"))
    )
    strong = market_strong.groupBy("country").agg(
        F.transform(strong_sorted, lambda x: F.struct(x["brand"].alias("brand"), x["usecase"].alias("usecase"),
                                                      x["acceptance"].alias("acceptance"), x["suggestions"].alias("suggestions"),
                                                      x["tier"].alias("tier"))).alias("strong")
    )
    out = base.join(ucs, "country", "left").join(flags, "country", "left").join(strong, "country", "left")
    return out.select(
        "country",
        "total_suggestions",
        "acceptance_rate",
        "dismissal_rate",
        "no_action_rate",
        F.coalesce("total_ucs", F.lit(0)).cast("long").alias("total_ucs"),
        F.coalesce("flagged", F.array().cast(f"array<{FLAG_ITEM}>")).alias("flagged"),
        F.coalesce("strong", F.array().cast(f"array<{STRONG_ITEM}>")).alias("strong"),
    )


def distinct_usecases(facts: DataFrame, family: str = "CEI") -> DataFrame:
    """Number of distinct non-null folded use cases per market."""
    folded = facts.where(F.col("country").isNotNull()).select("country", fold_usecase("sugg_name", family).alias("uc"))
    return folded.groupBy("country").agg(F.count_distinct("uc").alias("total_ucs"))
