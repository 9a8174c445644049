"""Named jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (``suggestion_versions``, ``suggestion_type_map``,
``extract_lines``, ``market_names``, ``market_owners``, ``model_responses``),
and returns a DataFrame. Jobs that write (the ingest, per-market and export
jobs) write under a fresh folder of the session's work area
(``uptake.session.work_dir``) and return what they wrote.

The jobs are thin: each composes the library's operators with the default
rules. Teams with other column names or thresholds call the operators
directly with their own ``uptake.config`` values.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import session
from uptake.config import FLAG_COLUMNS, AnomalyRules, IngestRules, ReportRules
from uptake.functions.labels import clean_reason, split_product
from uptake.functions.dates import period_label
from uptake.functions.text import ellipsis, strip_ws
from uptake.operators import anomalies, causes, churn, cleaning, dismissals, kpis, markets, reach, reason_variants as variants, responses, routing
from uptake.operators import shifts, timeliness, transitions, usecases
from uptake.operators.suggestion_types import dedup_type_map, filter_actionable
from uptake.plans import audit, day_quality, incremental, ingest, market_reports, period_summaries, reporting, restatement, withdrawal
from uptake.plans import facts as fact_plan
from uptake.plans.store import SnapshotStore
from uptake.sources import extracts, sinks
from uptake.sources.lake import read_lake, scan_lake
from uptake.sources.tables import read_ordered, read_table, table_path

VERSIONS = "suggestion_versions"
TYPE_MAP = "suggestion_type_map"
LINES = "extract_lines"
MARKET_NAMES = "market_names"
OWNERS = "market_owners"
RESPONSES = "model_responses"

RULES = IngestRules()
REPORT = ReportRules()
ANOMALY = AnomalyRules()


# ---------------------------------------------------------------- inputs


def versions(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw suggestion versions, optionally of a range of extract days, with their delivery order."""
    return read_lake(spark, table_path(data_dir, VERSIONS), start, end)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delimited extract lines."""
    return read_table(spark, data_dir, LINES)


def type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw type map with its delivery order."""
    return read_ordered(spark, data_dir, TYPE_MAP)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts over every extract day (lazy; no write)."""
    return fact_plan.clean_facts(versions(spark, data_dir), type_map(spark, data_dir), RULES)


def written_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts written once, for jobs that read them several times."""
    return session.stage(facts(spark, data_dir), session.work_dir(spark, "facts"))


# ---------------------------------------------------------------- cleaning steps


def strip_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw versions with the record type and external id stripped of Unicode whitespace."""
    cols = RULES.strip_columns
    df = cleaning.strip_text_columns(read_table(spark, data_dir, VERSIONS), cols)
    return df.select("guid", "generated_date", *[c for c in sorted(cols) if c in df.columns])


def parse_suggestion_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version's five date texts as ``timestamp_ntz``."""
    df = cleaning.parse_dates(read_table(spark, data_dir, VERSIONS), RULES.date_columns)
    return df.select("guid", "generated_date", *RULES.date_columns)


def latest_suggestion_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw version per guid (latest of its dates, then later extract day, then later row)."""
    raw = versions(spark, data_dir)
    dated = lambda rows: cleaning.add_recency_from_texts(rows, RULES.date_columns)
    keep = fact_plan.latest_versions(raw, RULES.guid, "recency", fact_plan.LAKE_TIE_BREAK, dated)
    lead = ["guid", "generated_date", "recency", "actioned_vod__c", "dismissed_vod__c",
            "marked_as_complete_vod__c", "metric_group_sk"]
    rest = [c for c in raw.columns if c not in lead and not c.startswith("_order")]
    return keep.select(*lead, *rest)


def type_map_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One suggestion type per stripped map key, first row winning."""
    return dedup_type_map(type_map(spark, data_dir), RULES.map_right_key)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = fact_plan.latest(versions(spark, data_dir), RULES)
    return fact_plan.typed(latest, type_map(spark, data_dir), RULES)


def suggestion_type_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest version with its suggestion type, unmatched versions kept."""
    key = strip_ws(RULES.map_left_key).alias(RULES.map_left_key)
    return _typed(spark, data_dir).select("guid", key, RULES.map_right_key, "suggestion_type")


def actionable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions whose type is actionable."""
    kept = filter_actionable(_typed(spark, data_dir), RULES.actionable_types)
    return kept.select("guid", "suggestion_type")


def split_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market code and medicine for every distinct raw product name."""
    names = read_table(spark, data_dir, VERSIONS).select(RULES.product_column).distinct()
    country, medicine = split_product(RULES.product_column)
    return names.select(F.col(RULES.product_column), country.alias("country"), medicine.alias("medicine"))


def coerce_raw_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version's four raw flags as integers."""
    df = cleaning.coerce_flags(read_table(spark, data_dir, VERSIONS), FLAG_COLUMNS)
    return df.select("guid", "generated_date", *[F.col(raw).alias(short) for raw, short in FLAG_COLUMNS.items()])


def derive_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five funnel flags of every clean fact."""
    return facts(spark, data_dir).select("guid", "is_accepted", "is_dismissed", "is_adhered", "is_executed", "is_ignored")


def clean_dismissal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean label for every distinct raw dismissal answer."""
    raw = read_table(spark, data_dir, VERSIONS).select(F.col(RULES.reason_column).alias("raw")).distinct()
    return raw.select("raw", clean_reason("raw").alias("reason_clean"))


def lake_range_scan(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-03-31") -> DataFrame:
    """Raw versions delivered between two extract days, bounds included."""
    df = scan_lake(spark, table_path(data_dir, VERSIONS), start, end)
    return df.drop("_order_file", "_order_row")


# ---------------------------------------------------------------- ingest


def ingest_clean_facts(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Clean the extract lake (optionally an extract-day range) and write the fact table."""
    out = session.work_dir(spark, "ingest_clean_facts")
    return ingest.ingest_lake(versions(spark, data_dir, start, end), type_map(spark, data_dir), out, start, end, RULES)


def delimited_extract_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines parsed into string columns by each file's header."""
    return extracts.parse_lines(lines(spark, data_dir))


def extract_file_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files a run would read, in name order, with line counts."""
    return extracts.select_files(lines(spark, data_dir))


def extract_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines whose field count differs from their header's, written beside the parsed rows."""
    return ingest.parse_and_quarantine(lines(spark, data_dir), session.work_dir(spark, "extract_bad_lines"))


def ingest_delimited_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delimited extract files and write the fact table and quarantine list."""
    out = session.work_dir(spark, "ingest_delimited_extract")
    return ingest.ingest_delimited(lines(spark, data_dir), type_map(spark, data_dir), out).facts


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delimited extract files, write the fact table, and account for every line of every file."""
    out = session.work_dir(spark, "ingest_reconciliation")
    return ingest.ingest_reconciled(lines(spark, data_dir), type_map(spark, data_dir), out).files


def withdraw_extract_days(spark: SparkSession, data_dir: str, start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Write the fact table without the extract days from ``start`` to ``end``, and list the suggestions whose fact changes."""
    days = F.col("generated_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    out = session.work_dir(spark, "withdraw_extract_days")
    return withdrawal.withdraw(versions(spark, data_dir), type_map(spark, data_dir), days, out, RULES).changes


def ingest_mixed_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Clean a landing ``folder`` of text and Parquet extracts, and write the fact table and quarantine list."""
    out = session.work_dir(spark, "ingest_mixed_folder")
    written = ingest.ingest_folder(spark, folder, type_map(spark, data_dir), out).facts
    return written.select(*fact_plan.FACT_COLUMNS, "generated_date", "_source_file")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts of an ingest over every extract day."""
    work = session.work_dir(spark, "ingest_audit")
    return audit.ingest_audit(versions(spark, data_dir), type_map(spark, data_dir), RULES, f"{work}/typed")


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract day: versions arrived, exact repeats, new suggestions, later versions."""
    return churn.version_churn(read_table(spark, data_dir, VERSIONS))


def market_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean facts into one folder per market; returns the markets written."""
    work = session.work_dir(spark, "market_partitioned_write")
    staged = session.stage(facts(spark, data_dir), f"{work}/facts")
    return sinks.write_by_market(staged, f"{work}/by_market")


# ---------------------------------------------------------------- KPIs


def _kpis(spark: SparkSession, data_dir: str, materialize: bool = False) -> reporting.KpiTables:
    return reporting.KpiTables(facts(spark, data_dir), REPORT, materialize)


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs over all clean facts, one row."""
    return kpis.kpi_overall(facts(spark, data_dir))


def kpi_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per market."""
    return kpis.kpi_by(facts(spark, data_dir), ["country"])


def kpi_by_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per medicine."""
    return kpis.kpi_by(facts(spark, data_dir), ["medicine"])


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per posting month."""
    return kpis.kpi_by(fact_plan.with_month(facts(spark, data_dir)), ["month"])


def kpi_by_market_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per market and medicine."""
    return kpis.kpi_by(facts(spark, data_dir), ["country", "medicine"])


def kpi_by_market_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per market and posting month."""
    return kpis.kpi_by(fact_plan.with_month(facts(spark, data_dir)), ["country", "month"])


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.with_cut_keys(facts(spark, data_dir), REPORT.usecases.usecase_family)


def kpi_by_medicine_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per medicine and folded use case."""
    return kpis.kpi_by(_folded(spark, data_dir), ["medicine", "sugg_name"])


def kpi_by_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per folded use case."""
    return kpis.kpi_by(_folded(spark, data_dir), ["sugg_name"])


def kpi_by_market_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per market and folded use case."""
    return kpis.kpi_by(_folded(spark, data_dir), ["country", "sugg_name"])


def kpi_by_market_medicine_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen KPIs per market, medicine and folded use case.

    The measures the flag and strong-performer rules read come first.
    """
    out = kpis.kpi_by(_folded(spark, data_dir), ["country", "medicine", "sugg_name"])
    lead = ["country", "medicine", "sugg_name", "total_suggestions", "acceptance_rate_total",
            "dismissal_rate_total", "no_action_rate", "acceptance_rate", "adherence_rate"]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight KPI cuts in one table, tagged by cut."""
    return kpis.kpi_cube(_folded(spark, data_dir))


def kpi_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPI result tables of one run, stacked as (table, JSON row)."""
    work = session.work_dir(spark, "kpi_suite")
    staged = session.stage(facts(spark, data_dir), f"{work}/facts")
    return reporting.suite_long(reporting.suite(reporting.KpiTables(staged, REPORT, materialize=True)))


def adoption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, adhered, accepted, executed with shares and drop-offs."""
    return kpis.funnel(facts(spark, data_dir))


def funnel_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adoption funnel inside every market."""
    return kpis.funnel(facts(spark, data_dir), ["country"])


# ---------------------------------------------------------------- dismissals


def dismissal_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten dismissal reasons with share and running share."""
    return dismissals.pareto(facts(spark, data_dir), REPORT.top_reasons)


def dismissal_share_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each dismissal reason within each market."""
    return dismissals.share_within(facts(spark, data_dir), "country")


def dismissal_share_by_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each dismissal reason within each medicine."""
    return dismissals.share_within(facts(spark, data_dir), "medicine")


def top_dismissal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels of the top five reasons; the top two numbered."""
    rows = dismissals.pareto(facts(spark, data_dir), REPORT.top_reasons)
    return dismissals.top_labels(rows, REPORT.reason_labels, REPORT.reason_label_width,
                                 REPORT.numbered_reasons, REPORT.numbered_width).select(
        "rank", "reason", "count", "pct", "label", "numbered")


def top_reasons_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five reasons inside every market."""
    rows = dismissals.pareto(facts(spark, data_dir), REPORT.reason_labels, ["country"])
    return rows.withColumn("label", ellipsis("reason", REPORT.reason_label_width))


# ---------------------------------------------------------------- anomalies


def monthly_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month of four rates scored against all earlier months."""
    t = _kpis(spark, data_dir)
    out = anomalies.zscore(t.by_month, ANOMALY.monthly_metrics, "month", None, (), ANOMALY)
    return out.select(*anomalies.ANOMALY_COLUMNS)


def market_month_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's latest month of three rates scored against its earlier months."""
    t = _kpis(spark, data_dir)
    out = anomalies.zscore(t.by_country_month, ANOMALY.market_month_metrics, "month", "country", (), ANOMALY)
    return out.select(*anomalies.ANOMALY_COLUMNS)


def market_threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets past the adherence, no-action or dismissal thresholds."""
    out = anomalies.thresholds(kpis.kpi_by(facts(spark, data_dir), ["country"]), "country", ANOMALY.market_thresholds)
    return out.select(*anomalies.ANOMALY_COLUMNS)


def medicine_threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicines past the adherence or no-action thresholds."""
    out = anomalies.thresholds(kpis.kpi_by(facts(spark, data_dir), ["medicine"]), "medicine", ANOMALY.medicine_thresholds)
    return out.select(*anomalies.ANOMALY_COLUMNS)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve default anomaly rules in one ordered list."""
    return reporting.anomaly_report(_kpis(spark, data_dir, materialize=True), ANOMALY)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twelve anomalies for the report."""
    report = reporting.anomaly_report(_kpis(spark, data_dir, materialize=True), ANOMALY)
    return anomalies.top(report, REPORT.top_anomalies, REPORT.anomaly_text_width)


def market_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default anomaly rules inside every market's own facts."""
    return reporting.market_anomaly_report(_kpis(spark, data_dir, materialize=True), ANOMALY)


# ---------------------------------------------------------------- use-case report tables


def usecase_ranking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicines and their use cases by volume, in report pages."""
    pages = usecases.ranking_pages(_kpis(spark, data_dir).by_medicine_usecase, REPORT.usecases)
    return pages.select("medicine", "sugg_name", "brand_rank", "uc_rank", "page", "total_suggestions")


def usecase_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every threshold breach as a report call-out, six per medicine page."""
    return reporting.callouts(_kpis(spark, data_dir), REPORT)


def flagged_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use cases flagged by their first failing test."""
    return usecases.flagged(_kpis(spark, data_dir).by_medicine_usecase, REPORT.usecases)


def strong_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong use cases, tiered good or very good."""
    return usecases.strong(_kpis(spark, data_dir).by_medicine_usecase, REPORT.usecases)


def market_flagged_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged use cases inside every market, tagging low volume."""
    return usecases.flagged(_kpis(spark, data_dir).by_country_medicine_usecase, REPORT.usecases, ["country"])


def market_strong_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong use cases inside every market."""
    return usecases.strong(_kpis(spark, data_dir).by_country_medicine_usecase, REPORT.usecases, ["country"])


def rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour bands of each medicine-usecase's rates."""
    return usecases.rate_bands(_kpis(spark, data_dir).by_medicine_usecase, REPORT.bands)


def medicine_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicines by volume with adherence and its split."""
    return reporting.medicine_ranking(kpis.kpi_by(facts(spark, data_dir), ["medicine"]))


def usecase_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicine x top-ten use case acceptance matrix."""
    return usecases.heatmap(_kpis(spark, data_dir, materialize=True).by_medicine_usecase, REPORT.heatmap_columns)


def usecase_heatmap_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acceptance matrix inside every market."""
    t = _kpis(spark, data_dir, materialize=True)
    return usecases.heatmap_by(t.by_country_medicine_usecase, REPORT.heatmap_columns, ["country"])


# ---------------------------------------------------------------- reach and coverage


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions, distinct customers and reps per customer type."""
    return reach.customer_reach(facts(spark, data_dir), (), REPORT.customer_suffix)


def reach_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer reach per market and customer type."""
    return reach.customer_reach(facts(spark, data_dir), ["country"], REPORT.customer_suffix)


def reach_by_market_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and reps per market and customer type."""
    return reach.customer_reach_approx(facts(spark, data_dir), ["country"], REPORT.customer_suffix)


def salesforce_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sales force, customer type and medicine groups."""
    return reach.salesforce_coverage(facts(spark, data_dir), REPORT.coverage_rows, REPORT.salesforce_prefix, (),
                                     REPORT.customer_suffix)


def salesforce_coverage_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten coverage rows inside every market."""
    return reach.salesforce_coverage(facts(spark, data_dir), REPORT.coverage_rows, REPORT.salesforce_prefix,
                                     ["country"], REPORT.customer_suffix)


# ---------------------------------------------------------------- markets


def market_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every market seen in the facts."""
    return markets.labels(facts(spark, data_dir), read_table(spark, data_dir, MARKET_NAMES))


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: label, headline rates as text, bands."""
    f = written_facts(spark, data_dir)
    labels = markets.labels(f, read_table(spark, data_dir, MARKET_NAMES))
    return markets.scorecard(kpis.kpi_by(f, ["country"]), labels, REPORT.bands)


def market_scope(spark: SparkSession, data_dir: str, code: str = "ALL") -> DataFrame:
    """Clean facts of one market code, or all for ALL; fails when empty."""
    return markets.scope(written_facts(spark, data_dir), code).select("guid", "country", "medicine")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a run."""
    return markets.run_summary(facts(spark, data_dir))


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market totals, rates, use-case count, flagged and strong lists."""
    return reporting.market_context(_kpis(spark, data_dir, materialize=True), REPORT)


def _period(f: DataFrame) -> DataFrame:
    """Per market: the posting period label, ``Jan 2025 - Dec 2025``."""
    span = f.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.date_format(F.min("sugg_posted_date"), "yyyy-MM-dd").alias("_first"),
        F.date_format(F.max("sugg_posted_date"), "yyyy-MM-dd").alias("_last"),
    )
    return span.select("country", period_label("_first", "_last").alias("period"))


def market_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plain-text brief per market, the input to a summary model."""
    f = written_facts(spark, data_dir)
    ctx = reporting.market_context(reporting.KpiTables(f, REPORT, materialize=True), REPORT)
    labels = markets.labels(f, read_table(spark, data_dir, MARKET_NAMES))
    withp = ctx.join(_period(f), "country", "left")
    out = responses.briefs(withp, F.col("period"), REPORT.usecases.min_volume)
    return out.join(labels.select("country", "label"), "country", "left").select("country", "label", "brief")


def market_summary_generation(
    spark: SparkSession, data_dir: str, model: Callable[[pd.Series], pd.Series] | None = None
) -> DataFrame:
    """Each market's brief with its model summary, screened and cleaned.

    ``model`` answers a batch of briefs, once per market. Without one, the
    recorded ``model_responses`` are used.
    """
    briefs = market_briefs(spark, data_dir)
    if model is None:
        raw = read_table(spark, data_dir, RESPONSES)
    else:
        briefs = session.stage(briefs, session.work_dir(spark, "briefs"))
        raw = session.stage(responses.generate(briefs, model), session.work_dir(spark, "summaries"))
    screened = responses.screen(raw).where(F.col("key").startswith("summary|")).select(
        F.substring("key", 9, 1 << 30).alias("country"), "status")
    cleaned = responses.summaries(raw).withColumnRenamed("market", "country")
    out = briefs.join(screened, "country", "left").join(cleaned, "country", "left")
    status = F.coalesce(F.col("status"), F.lit("missing"))
    return out.select("country", "label", "brief", status.alias("status"),
                      F.when(status == "ok", F.col("text")).alias("summary"))


# ---------------------------------------------------------------- model responses


def response_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model response classified ok or error, with stripped text when ok."""
    return responses.screen(read_table(spark, data_dir, RESPONSES))


def callout_reason_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason arrays of call-out responses with a status."""
    return responses.extract_reasons(read_table(spark, data_dir, RESPONSES))


def response_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary responses with markup and escapes removed."""
    return responses.summaries(read_table(spark, data_dir, RESPONSES))


def callout_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document of call-outs per medicine report page."""
    return responses.callout_payloads(reporting.callouts(_kpis(spark, data_dir), REPORT))


def callout_reasons_attach(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Call-outs with the model's reason at their position; on request, fails where one is missing."""
    extracted = responses.extract_reasons(read_table(spark, data_dir, RESPONSES))
    return responses.attach_reasons(reporting.callouts(_kpis(spark, data_dir), REPORT), extracted, fail_on_error=fail_on_error)


# ---------------------------------------------------------------- routing


def owner_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner table normalised and checked row by row."""
    return routing.audit_owners(read_table(spark, data_dir, OWNERS))


def unrouted_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets with facts that cannot be routed to one resolved owner."""
    return routing.unrouted(facts(spark, data_dir), routing.audit_owners(read_table(spark, data_dir, OWNERS)))


def routed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the summary message for its owner or why it cannot be sent."""
    f = written_facts(spark, data_dir)
    ctx = reporting.market_context(reporting.KpiTables(f, REPORT, materialize=True), REPORT)
    labels = markets.labels(f, read_table(spark, data_dir, MARKET_NAMES))
    raw = read_table(spark, data_dir, RESPONSES)
    audited = routing.audit_owners(read_table(spark, data_dir, OWNERS))
    return routing.routed_summaries(ctx, labels, audited, responses.screen(raw), responses.summaries(raw))


# ---------------------------------------------------------------- incremental upkeep


def clean_facts_incremental_merge(
    spark: SparkSession, data_dir: str, days_per_batch: int = 240, store_dir: str | None = None
) -> DataFrame:
    """Merge extract days into a fact store batch by batch; returns the final stored facts.

    Each call to ``incremental.merge_pending`` is one run: it resumes after
    the last committed day. The loop below runs one batch per run until the
    lake is fully merged, as a scheduler would. Name a ``store_dir`` to go on
    with the facts of earlier calls; without one, a new store is built.
    """
    store = SnapshotStore(spark, store_dir or session.work_dir(spark, "incremental_facts"))
    lake, tmap = versions(spark, data_dir), type_map(spark, data_dir)
    while incremental.pending_days(lake, store.last().days if store.last() else ()):
        incremental.merge_pending(store, lake, tmap, days_per_batch, max_batches=1, rules=RULES)
    out = incremental.facts(store, RULES.guid)
    return out.select(*[c for c in fact_plan.FACT_COLUMNS if c in out.columns], "generated_date")


# ---------------------------------------------------------------- whole runs


def export_folder(name: str) -> str:
    """Folder of an exported result: ``kpi_<name>``, and ``anomalies`` for the anomaly list."""
    return name if name == "anomalies" else f"kpi_{name}"


def kpi_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI suite and the anomaly list as CSV folders; returns what was written."""
    work = session.work_dir(spark, "kpi_result_export")
    staged = session.stage(facts(spark, data_dir), f"{work}/facts")
    t = reporting.KpiTables(staged, REPORT, materialize=True)
    tables = reporting.suite(t) | {"anomalies": reporting.anomaly_report(t, ANOMALY)}
    return sinks.export_results(spark, tables, f"{work}/results", export_folder)


def market_report_run(
    spark: SparkSession,
    data_dir: str,
    code: str = "ALL",
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole reporting run for one market code or ALL, over a range of extract days if given.

    Ingests the lake (writing the fact table), scopes it, then writes the KPI
    suite, the anomaly report, the ranked report tables, the per-market
    context and the routed summaries as Parquet under one run folder, a new one
    inside ``out_dir`` if that is given.
    Returns one row per table written: ``table``, ``rows``, ``path``.
    """
    work = session.run_dir(out_dir, "market_report_run") if out_dir else session.work_dir(spark, "market_report_run")
    raw_versions = versions(spark, data_dir, start, end)
    written = ingest.ingest_lake(raw_versions, type_map(spark, data_dir), f"{work}/ingest", start, end, RULES)
    scoped = session.stage(markets.scope(written, code), f"{work}/scoped")
    t = reporting.KpiTables(scoped, REPORT, materialize=True)
    names = read_table(spark, data_dir, MARKET_NAMES)
    raw = read_table(spark, data_dir, RESPONSES)
    ctx = reporting.market_context(t, REPORT)
    tables = {f"kpi_{name}": df for name, df in reporting.suite(t).items()}
    tables.update(reporting.report_tables(t, names))
    tables["market_context"] = ctx
    tables["routed_summaries"] = routing.routed_summaries(
        ctx, markets.labels(scoped, names), routing.audit_owners(read_table(spark, data_dir, OWNERS)),
        responses.screen(raw), responses.summaries(raw),
    )
    return sinks.write_results(spark, tables, f"{work}/report")


def market_period_reports(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-03-31",
    code: str = "ALL",
    out_dir: str | None = None,
) -> DataFrame:
    """A report folder for every market over a range of extract days; returns the index of the reports.

    A later run into the same ``out_dir`` replaces the reports of its own markets.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    clean = fact_plan.clean_facts(versions(spark, data_dir, start, end), type_map(spark, data_dir), RULES)
    scoped = markets.scope(session.stage(clean, session.work_dir(spark, "facts")), code)
    out = out_dir or session.work_dir(spark, "market_period_reports")
    return market_reports.write_reports(scoped, read_table(spark, data_dir, MARKET_NAMES), out, REPORT, ANOMALY)


# ---------------------------------------------------------------- further adoption views


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market KPIs as they stood at every month's end, to reproduce past reports."""
    return restatement.kpi_restatement(versions(spark, data_dir), type_map(spark, data_dir), RULES)


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies as of every past month's end, and since when each has lasted."""
    return restatement.anomaly_history(versions(spark, data_dir), type_map(spark, data_dir), RULES, ANOMALY)


def usecase_report_pages(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Every use-case page of the report with its rates, call-outs and the model's reasons."""
    pages = usecases.ranking_pages(_kpis(spark, data_dir, materialize=True).by_medicine_usecase, REPORT.usecases)
    extracted = responses.extract_reasons(read_table(spark, data_dir, RESPONSES))
    return responses.report_pages(pages, usecases.callouts(pages, REPORT.usecases), extracted, fail_on_error=fail_on_error)


def rep_adoption(spark: SparkSession, data_dir: str, min_volume: int = 50) -> DataFrame:
    """The fourteen KPIs per market and rep, with ``low_volume`` under ``min_volume`` suggestions.

    A coaching view: which reps in a market act on suggestions and which ignore
    them. Rows with a null market or rep are left out.
    """
    by_rep = kpis.kpi_by(facts(spark, data_dir), ["country", "rep_id"])
    return by_rep.withColumn("low_volume", F.col("total_suggestions") < min_volume)


def dismissal_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each dismissal reason within each market's dismissed suggestions.

    Shows reasons rising or fading month by month; months are ``yyyy-MM`` of
    the posting date, and rows with a null market, month or reason are left out.
    """
    return dismissals.share_within(fact_plan.with_month(facts(spark, data_dir)), "country", "month")


def market_kpi_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per market with its headline KPIs, flagged and strong use cases."""
    return responses.market_payloads(reporting.market_context(_kpis(spark, data_dir, materialize=True), REPORT))


def market_month_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adoption funnel per market and posting month, to see where adoption drops over time."""
    return kpis.funnel(fact_plan.with_month(facts(spark, data_dir)), ["country", "month"])


def version_supersession_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract day, days from posting to delivery of the kept versions, to size late-data windows."""
    raw = versions(spark, data_dir)
    return timeliness.supersession_lag(raw, fact_plan.latest(raw, RULES), RULES.guid)


def response_time_by_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long reps take to act per market and use case, and how often only after expiry."""
    return timeliness.response_times(_folded(spark, data_dir))


def customer_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers with many recent suggestions accept fewer, per market."""
    return timeliness.customer_pressure(facts(spark, data_dir))


def extract_day_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing extract days, and damaged values per extract day."""
    names = read_table(spark, data_dir, MARKET_NAMES)
    return day_quality.extract_day_quality(read_table(spark, data_dir, VERSIONS), type_map(spark, data_dir), names, RULES)


# ---------------------------------------------------------------- changes over time


def _summaries(spark: SparkSession, data_dir: str, name: str, stored: str | None) -> DataFrame:
    """The daily summaries ``stored`` by an earlier call or, without any, new ones from the facts."""
    if stored:
        return spark.read.parquet(stored)
    return session.stage(getattr(period_summaries, name)(facts(spark, data_dir)), session.work_dir(spark, name))


def reach_change(spark: SparkSession, data_dir: str, periods: DataFrame | None = None, stored: str | None = None) -> DataFrame:
    """Customers that each market reached, lost and regained per quarter, or in any ``periods``.

    ``stored`` names a folder of ``period_summaries.daily_reach``; the facts are then not read.
    """
    return period_summaries.reach_change(_summaries(spark, data_dir, "daily_reach", stored), periods)


def action_delay_by_period(spark: SparkSession, data_dir: str, periods: DataFrame | None = None, stored: str | None = None) -> DataFrame:
    """How long reps take to act, per market and month, quarter and year, or in any ``periods``.

    ``stored`` names a folder of ``period_summaries.daily_delays``; the facts are then not read.
    """
    return period_summaries.action_delays(_summaries(spark, data_dir, "daily_delays", stored), periods)


def action_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of suggestions still open after each number of days, per market and use case."""
    last = read_table(spark, data_dir, VERSIONS).agg(F.max("generated_date")).first()[0]
    return timeliness.open_shares(_folded(spark, data_dir), last)


def adoption_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from which a market's acceptance rate lastingly rose or fell."""
    return shifts.adoption_shifts(facts(spark, data_dir))


def rate_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which medicines and use cases moved a market's rates in its latest month, by their mix or their own rates."""
    return causes.rate_change_causes(_kpis(spark, data_dir).counters)


def version_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often suggestions move between open, accepted and dismissed, per market, and how long it takes."""
    raw = versions(spark, data_dir)
    dated = cleaning.add_recency_from_texts(raw, RULES.date_columns)
    states = cleaning.derive_funnel_flags(cleaning.coerce_flags(dated, FLAG_COLUMNS))
    kept = fact_plan.clean_facts(raw, type_map(spark, data_dir), RULES)
    return transitions.version_transitions(states, kept, ("recency", *fact_plan.LAKE_TIE_BREAK), RULES.guid)


def reason_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label for all spelling variants of each dismissal reason."""
    return variants.reason_variants(facts(spark, data_dir).where("is_dismissed = 1"))
