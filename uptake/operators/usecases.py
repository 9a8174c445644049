"""Use-case report tables: ranking pages, call-outs, flags, strong performers, bands, heat map.

All of these read KPI tables (one row per medicine and use case, optionally
per market), never facts, so their windows and sorts run over aggregated rows.
``scope`` keys (usually ``country``) run the same logic for every market at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import BandRules, UsecaseRules
from uptake.functions.labels import band
from uptake.functions.text import py_round


def _window(scope: Sequence[str], *order):
    return Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)


def ranking_pages(kmu: DataFrame, rules: UsecaseRules = UsecaseRules(), scope: Sequence[str] = ()) -> DataFrame:
    """Medicines by summed volume, use cases by volume within a medicine, pages of ``page_size``."""
    brand_total = F.sum("total_suggestions").over(Window.partitionBy(*scope, "medicine"))
    with_total = kmu.withColumn("_brand_total", brand_total)
    return with_total.select(
        *scope,
        "medicine",
        "sugg_name",
        F.dense_rank().over(_window(scope, F.col("_brand_total").desc(), F.col("medicine").asc())).cast("int").alias("brand_rank"),
        F.row_number()
        .over(Window.partitionBy(*scope, "medicine").orderBy(F.col("total_suggestions").desc(), F.col("sugg_name").asc()))
        .cast("int")
        .alias("uc_rank"),
        *[c for c in kmu.columns if c not in (*scope, "medicine", "sugg_name")],
    ).withColumn("page", (F.expr("(uc_rank - 1) div {}".format(rules.page_size)) + 1).cast("int"))


CALLOUT_TESTS = (
    ("acceptance_rate_total", "<", "low_acceptance", "acceptance rate"),
    ("dismissal_rate_total", ">", "high_dismissal", "dismissal rate"),
    ("no_action_rate", ">", "high_no_action", "no action rate"),
)


def _breach(metric: str, op: str, bound: float):
    c = F.col(metric)
    return c < bound if op == "<" else c > bound


def callouts(pages: DataFrame, rules: UsecaseRules = UsecaseRules()) -> DataFrame:
    """Every breach of every use case as a call-out; the first ``callouts_per_page`` per medicine page."""
    items = F.array(
        *[
            F.when(_breach(m, op, getattr(rules, attr)), F.struct(F.lit(i).alias("_test"), F.lit(label).alias("metric")))
            for i, (m, op, attr, label) in enumerate(CALLOUT_TESTS)
        ]
    )
    exploded = pages.select("*", F.explode(items).alias("_c")).where(F.col("_c").isNotNull())
    seq = F.row_number().over(Window.partitionBy("medicine", "page").orderBy("uc_rank", "_c._test"))
    return (
        exploded.withColumn("seq", seq)
        .where(F.col("seq") <= rules.callouts_per_page)
        .select(
            "medicine",
            "page",
            F.col("seq").cast("int").alias("seq"),
            F.col("sugg_name").alias("use_case"),
            F.col("_c.metric").alias("metric"),
            py_round("acceptance_rate_total", 3).alias("acceptance_rate"),
            py_round("dismissal_rate_total", 3).alias("dismissal_rate"),
            py_round("no_action_rate", 3).alias("no_action_rate"),
            "total_suggestions",
        )
    )


def flagged(kmu: DataFrame, rules: UsecaseRules = UsecaseRules(), scope: Sequence[str] = ()) -> DataFrame:
    """Use cases failing a test, first failing test only: low acceptance, dismissal, no action."""
    acc, dis, noa = F.col("acceptance_rate_total"), F.col("dismissal_rate_total"), F.col("no_action_rate")
    metric = (
        F.when(acc < rules.low_acceptance, F.lit("low acceptance"))
        .when(dis > rules.high_dismissal, F.lit("dismissal"))
        .when(noa > rules.high_no_action, F.lit("no action"))
    )
    value = F.when(acc < rules.low_acceptance, acc).when(dis > rules.high_dismissal, dis).when(noa > rules.high_no_action, noa)
    out = kmu.select(
        *scope,
        F.col("medicine").alias("brand"),
        F.col("sugg_name").alias("usecase"),
        metric.alias("metric"),
        value.alias("value"),
        F.col("total_suggestions").alias("suggestions"),
    ).where(F.col("metric").isNotNull())
    if scope:
        out = out.withColumn("low_volume", F.col("suggestions") < rules.min_volume)
    return out


def strong(kmu: DataFrame, rules: UsecaseRules = UsecaseRules(), scope: Sequence[str] = ()) -> DataFrame:
    """Use cases with volume, high acceptance and low friction, tiered and ordered by acceptance."""
    acc = F.col("acceptance_rate_total")
    kept = kmu.where(
        (F.col("total_suggestions") >= rules.min_volume)
        & (acc >= rules.strong_acceptance)
        & (F.col("dismissal_rate_total") <= rules.strong_max_dismissal)
        & (F.col("no_action_rate") <= rules.strong_max_no_action)
    ).select(
        *scope,
        F.col("medicine").alias("brand"),
        F.col("sugg_name").alias("usecase"),
        acc.alias("acceptance"),
        F.col("total_suggestions").alias("suggestions"),
        F.when(acc >= rules.very_good_acceptance, F.lit("very good")).otherwise(F.lit("good")).alias("tier"),
    )
    order = _window(scope, F.col("acceptance").desc(), F.col("brand").asc(), F.col("usecase").asc())
    return kept.withColumn("position", F.row_number().over(order).cast("int")).select(
        *scope, "position", "brand", "usecase", "acceptance", "suggestions", "tier"
    )


def rate_bands(kmu: DataFrame, bands: BandRules = BandRules()) -> DataFrame:
    """Ordinal colour bands of each medicine-usecase's rates."""
    acc, dis, noa = F.col("acceptance_rate_total"), F.col("dismissal_rate_total"), F.col("no_action_rate")
    return kmu.select(
        "medicine",
        "sugg_name",
        band(acc, bands.heat).alias("heat_band"),
        band(acc, bands.acceptance).alias("acc_band"),
        band(dis, bands.dismissal).alias("dis_band"),
        band(noa, bands.no_action).alias("noa_band"),
        (dis <= bands.zero_below).alias("dis_zero"),
        (noa <= bands.zero_below).alias("noa_zero"),
    )


def top_usecases(kmu: DataFrame, n: int = 10, scope: Sequence[str] = ()) -> DataFrame:
    """The ``n`` use cases with most summed suggestions (ties by name), with ``column_order``."""
    sums = kmu.groupBy(*scope, "sugg_name").agg(F.sum("total_suggestions").alias("_volume"))
    order = _window(scope, F.col("_volume").desc(), F.col("sugg_name").asc())
    top = sums.withColumn("column_order", F.row_number().over(order)).where(F.col("column_order") <= n)
    return top.select(*scope, "sugg_name", F.col("column_order").cast("int").alias("column_order"))


def heatmap(kmu: DataFrame, n: int = 10) -> DataFrame:
    """Medicine x top-``n`` use case matrix of total acceptance rate, null where the pair is absent."""
    whole = kmu.withColumn("_all", F.lit(1))
    return heatmap_by(whole, n, ("_all",)).drop("_all")


def heatmap_by(kmmu: DataFrame, n: int = 10, scope: Sequence[str] = ("country",)) -> DataFrame:
    """The heat map inside every scope at once: each scope's own top-``n`` use cases.

    Each (scope, medicine) row is paired with its scope's at most ``n`` top
    use cases by an equi-join on the scope, then the rates are attached.
    """
    top = top_usecases(kmmu, n, scope)
    medicines = kmmu.select(*scope, "medicine").distinct()
    grid = medicines.join(top, list(scope), "inner")
    values = kmmu.select(*scope, "medicine", "sugg_name", "acceptance_rate_total")
    return grid.join(values, [*scope, "medicine", "sugg_name"], "left").select(
        *scope, "medicine", "sugg_name", "column_order", "acceptance_rate_total"
    )
