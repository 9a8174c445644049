"""Reporting plans over clean facts: the KPI suite, anomalies, report tables, market context.

``KpiTables`` derives every KPI cut from one finest-grain counter table, so a
run that needs several cuts scans the facts once for KPIs. Distinct counts
(reach, coverage) and reasons still read the facts, which a run materialises
once (``session.stage``) before fanning out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake import session
from uptake.config import AnomalyRules, ReportRules
from uptake.operators import anomalies, dismissals, kpis, markets, reach, usecases

FINEST = ("country", "medicine", "month", "sugg_name")


@dataclass
class KpiTables:
    """KPI cuts of one fact table, sharing one aggregation of counters.

    ``facts`` are clean facts; month and the folded use case are added here.
    Each property is a lazy DataFrame rolled up from ``counters``.
    """

    facts: DataFrame
    rules: ReportRules = ReportRules()
    materialize: bool = False

    @cached_property
    def keyed(self) -> DataFrame:
        return kpis.with_cut_keys(self.facts, self.rules.usecases.usecase_family)

    @cached_property
    def counters(self) -> DataFrame:
        """Counters at the finest grain; checkpointed once when ``materialize`` is set.

        The finest grain (market x medicine x month x use case) is bounded by
        the business dimensions, not by the facts, so a job that derives many
        cuts computes the facts plan once and rolls every cut up from this
        small checkpointed table in the shared checkpoint folder.
        """
        counts = kpis.counters(self.keyed, FINEST)
        if self.materialize:
            session.shared_root(counts.sparkSession)
            counts = counts.checkpoint(eager=True)
        return counts

    def cut(self, keys: Sequence[str]) -> DataFrame:
        """The fourteen KPIs per non-null ``keys``, rolled up from the shared counters."""
        rows = kpis.drop_null_keys(self.counters, keys)
        if keys:
            rolled = rows.groupBy(*keys).agg(*kpis.rollup_aggs())
        else:
            rolled = rows.agg(*[F.coalesce(a, F.lit(0)).cast("long").alias(c) for a, c in zip(kpis.rollup_aggs(), kpis.COUNTERS)])
        return kpis.measures(rolled, keys)

    @property
    def overall(self) -> DataFrame:
        return self.cut(())

    @property
    def by_country(self) -> DataFrame:
        return self.cut(("country",))

    @property
    def by_medicine(self) -> DataFrame:
        return self.cut(("medicine",))

    @property
    def by_month(self) -> DataFrame:
        return self.cut(("month",))

    @property
    def by_country_medicine(self) -> DataFrame:
        return self.cut(("country", "medicine"))

    @property
    def by_country_month(self) -> DataFrame:
        return self.cut(("country", "month"))

    @property
    def by_medicine_usecase(self) -> DataFrame:
        return self.cut(("medicine", "sugg_name"))

    @property
    def by_usecase(self) -> DataFrame:
        return self.cut(("sugg_name",))

    @property
    def by_country_usecase(self) -> DataFrame:
        return self.cut(("country", "sugg_name"))

    @property
    def by_country_medicine_usecase(self) -> DataFrame:
        return self.cut(("country", "medicine", "sugg_name"))


def suite(t: KpiTables) -> dict[str, DataFrame]:
    """The eleven KPI result tables of one run, by name."""
    return {
        "overall": t.overall,
        "by_country": t.by_country,
        "by_brand": t.by_medicine,
        "by_month": t.by_month,
        "by_country_brand": t.by_country_medicine,
        "by_country_month": t.by_country_month,
        "by_brand_usecase": t.by_medicine_usecase,
        "by_usecase": t.by_usecase,
        "dismissal_reasons": dismissals.pareto(t.facts, t.rules.suite_top_reasons),
        "dismissal_by_country": dismissals.share_within(t.facts, "country"),
        "funnel": kpis.funnel(t.facts),
    }


def suite_long(tables: dict[str, DataFrame]) -> DataFrame:
    """All suite tables in one long table: ``table``, ``row`` (JSON of the row)."""
    parts = [df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def anomaly_report(t: KpiTables, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """The twelve default anomaly rules over one fact table."""
    return anomalies.default_report(t.by_month, t.by_country_month, t.by_country, t.by_medicine, rules)


def market_anomaly_report(t: KpiTables, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """The default rules run inside every market's own facts, all markets in one pass."""
    scoped = ("scope",)
    by_month = t.cut(("country", "month")).withColumn("scope", F.col("country")).drop("country")
    by_market_month = t.cut(("country", "month")).withColumn("scope", F.col("country"))
    by_market = t.cut(("country",)).withColumn("scope", F.col("country"))
    by_medicine = t.cut(("country", "medicine")).withColumnRenamed("country", "scope")
    return anomalies.default_report(by_month, by_market_month, by_market, by_medicine, rules, scoped)


def market_context(t: KpiTables, rules: ReportRules = ReportRules()) -> DataFrame:
    """Per-market snapshot: totals, rates, use-case count, flagged and strong lists."""
    kmmu = t.by_country_medicine_usecase
    return markets.context(
        t.by_country,
        t.by_country_usecase,
        usecases.flagged(kmmu, rules.usecases, ("country",)),
        usecases.strong(kmmu, rules.usecases, ("country",)),
    )


def callouts(t: KpiTables, rules: ReportRules = ReportRules()) -> DataFrame:
    return usecases.callouts(usecases.ranking_pages(t.by_medicine_usecase, rules.usecases), rules.usecases)


def report_tables(t: KpiTables, names: DataFrame) -> dict[str, DataFrame]:
    """The ranked, report-ready tables of one run, by name."""
    facts, rules = t.facts, t.rules
    kmu = t.by_medicine_usecase
    pareto = dismissals.pareto(facts, rules.top_reasons)
    labels = markets.labels(facts, names)
    report = anomaly_report(t)
    return {
        "medicine_ranking": medicine_ranking(t.by_medicine),
        "usecase_ranking_pages": usecases.ranking_pages(kmu, rules.usecases),
        "usecase_callouts": callouts(t, rules),
        "rate_bands": usecases.rate_bands(kmu, rules.bands),
        "usecase_heatmap": usecases.heatmap(kmu, rules.heatmap_columns),
        "top_dismissal_reasons": dismissals.top_labels(pareto, rules.reason_labels, rules.reason_label_width,
                                                       rules.numbered_reasons, rules.numbered_width),
        "customer_reach": reach.customer_reach(facts, (), rules.customer_suffix),
        "salesforce_coverage": reach.salesforce_coverage(facts, rules.coverage_rows, rules.salesforce_prefix, (),
                                                         rules.customer_suffix),
        "anomalies": report,
        "top_anomalies": anomalies.top(report, rules.top_anomalies, rules.anomaly_text_width),
        "market_scorecard": markets.scorecard(t.by_country, labels, rules.bands),
        "run_summary": markets.run_summary(facts),
    }


def medicine_ranking(by_medicine: DataFrame) -> DataFrame:
    """Medicines by volume with adherence and its acceptance / dismissal split."""
    ranked = kpis.ranked(by_medicine, [F.col("total_suggestions").desc(), F.col("medicine").asc()])
    return ranked.select(
        "rank",
        "medicine",
        "total_suggestions",
        "adherence_rate",
        "acceptance_rate",
        "dismissal_rate",
        "accept_count",
        "dismiss_count",
        (F.col("accept_count") + F.col("dismiss_count")).alias("adhered"),
    )
