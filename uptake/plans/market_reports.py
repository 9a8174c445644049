"""One report folder per market, for all markets of a run at once.

Every table is computed for all markets together and written split by market,
so the number of Spark jobs doesn't grow with the number of markets. A run
writes into a folder of its own. The index, written last, names each market's
current report: readers never see half a report, and a run replaces only the
reports of its own markets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake import session
from uptake.config import AnomalyRules, ReportRules
from uptake.operators import dismissals, kpis, markets
from uptake.plans import reporting

INDEX = "index"


def folder_key(country: Column) -> Column:
    """A folder name for each market code: itself if it is plain, else ``x-`` and its bytes in hex."""
    return F.when(country.rlike("^[A-Za-z0-9]+$"), country).otherwise(F.concat(F.lit("x-"), F.hex(country)))


def suite_by_market(facts: DataFrame, t: reporting.KpiTables, rules: ReportRules = ReportRules()) -> dict[str, DataFrame]:
    """The eleven KPI result tables inside every market, each with the market as ``country``."""
    by_medicine, by_month = t.by_country_medicine, t.by_country_month
    return {
        "kpi_overall": t.by_country,
        "kpi_by_country": t.by_country,
        "kpi_by_brand": by_medicine,
        "kpi_by_month": by_month,
        "kpi_by_country_brand": by_medicine,
        "kpi_by_country_month": by_month,
        "kpi_by_brand_usecase": t.by_country_medicine_usecase,
        "kpi_by_usecase": t.by_country_usecase,
        "kpi_dismissal_reasons": dismissals.pareto(facts, rules.suite_top_reasons, ["country"]),
        "kpi_dismissal_by_country": dismissals.share_within(facts, "country"),
        "kpi_funnel": kpis.funnel(facts, ["country"]),
    }


def write_reports(
    facts: DataFrame, names: DataFrame, out_dir: str, rules: ReportRules = ReportRules(), anomaly_rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Write each market's report under ``out_dir`` and return the index rows of this run.

    A report holds the market's facts as Parquet, and its KPI tables and anomalies
    as CSV with a header; tables without rows are left out. ``facts`` are clean
    facts that were written before; rows without a market belong to no report.
    Reports that were replaced stay in their run's folder, out of the index.
    """
    run = session.run_dir(out_dir, "reports")

    def write(df: DataFrame, table: str, form: str) -> None:
        placed = df.withColumns({"market": folder_key(F.col("country")), "table": F.lit(table)})
        placed.write.mode("append").partitionBy("market", "table").option("header", True).format(form).save(run)

    facts = facts.where("country IS NOT NULL")
    write(facts.hint("rebalance", F.col("country")), "facts", "parquet")
    t = reporting.KpiTables(facts, rules, materialize=True)
    for table, df in suite_by_market(facts, t, rules).items():
        write(df, table, "csv")
    found = session.stage(reporting.market_anomaly_report(t, anomaly_rules), session.work_dir(facts.sparkSession, "anomalies"))
    write(found.withColumn("country", F.col("scope")).drop("scope"), "anomalies", "csv")

    context = reporting.market_context(t, rules).select(
        "country", F.size("flagged").cast("long").alias("flagged"), F.size("strong").cast("long").alias("strong")
    )
    rows = (
        t.by_country.join(markets.labels(t.by_country, names).select("country", "label"), "country")
        .join(found.groupBy(F.col("scope").alias("country")).agg(F.count("*").alias("anomalies")), "country", "left")
        .join(context, "country")
        .select(
            "country", "label", "total_suggestions", "adherence_rate", "acceptance_rate_total", "dismissal_rate_total",
            "no_action_rate", F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"), "flagged", "strong",
            F.concat(F.lit(f"{run}/market="), folder_key(F.col("country"))).alias("folder"),
        )
    )
    rows = session.stage(rows, session.work_dir(facts.sparkSession, "report-index"))
    (
        rows.withColumn("market", folder_key(F.col("country"))).coalesce(1)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("market")
        .parquet(os.path.join(out_dir, INDEX))
    )
    return rows
