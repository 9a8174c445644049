"""Alerts for suggestions that are about to expire and that nobody has acted on.

The stream keeps the latest version of every suggestion, from which follows the day on which
it is due for an alert. It is alerted once that day is over without a version that settles or
postpones it. A day is over when the stream brings a later one, or when ``close_day`` says so,
whatever batches its rows came in. Extract days must arrive in order: rows of a day that
is over are left out.

Each micro-batch appends the suggestions that it changed or alerted to ``suggestions/batch=<number>``,
and reads only those of earlier batches. So one that is repeated after a stop writes the same again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uptake.config import IngestRules
from uptake.operators.cleaning import add_recency, parse_dates
from uptake.plans import facts as fact_plan
from uptake.sources.folders import matching
from uptake.sources.tables import ORDER_FILE, ORDER_ROW
from uptake.streaming.facts_stream import version_stream

#: What is kept of a version: its order among versions, then what an alert says; days count from 1970.
VERSION = ("recency", "day", "file", "row", "ignored", "expiry", "country", "sugg_name", "hcp_id", "rep_id")


def _versions(lake: DataFrame, type_map_ordered: DataFrame, rules: IngestRules) -> DataFrame:
    """Every version with its place in the order, and whether it is a fact with an expiry that nobody acted on.

    Versions without a date come first in the order.
    """
    dated = add_recency(parse_dates(lake, rules.date_columns), rules.date_columns)
    facts = fact_plan.finish(fact_plan.typed(dated, type_map_ordered, rules).withColumns({"_file": F.col(ORDER_FILE), "_row": F.col(ORDER_ROW)}), rules)
    expiry = F.unix_date(F.col("sugg_expiry_date").cast("date"))
    ignored = (F.col("is_ignored") == 1) & expiry.isNotNull() & F.col("suggestion_type").isin(list(rules.actionable_types))
    return facts.select(
        F.col(rules.guid).alias("guid"), F.coalesce(F.unix_micros(F.col("recency").cast("timestamp")), F.lit(-(1 << 62))).alias("recency"),
        F.unix_date("generated_date").alias("day"), F.col("_file").alias("file"), F.col("_row").alias("row"),
        F.coalesce(ignored, F.lit(False)).alias("ignored"), F.coalesce(expiry, F.lit(0)).alias("expiry"),
        "country", "sugg_name", "hcp_id", "rep_id",
    )


def _follow(rows: DataFrame, batch: int, today: int, lead_days: int) -> DataFrame:
    """The suggestions that ``batch`` changes or alerts.

    ``rows`` holds what earlier batches kept and the new versions, with the day ``at`` which they were
    delivered. All days before ``today`` are over.
    """
    delivered = Window.partitionBy("guid").orderBy("batch", "at")
    known = rows.select(
        "guid", "batch", "at", "alert_day", F.max(F.struct(*VERSION)).over(delivered).alias("latest"),
        F.lead("at", 1, today).over(delivered).alias("until"), F.lead("batch", 1, batch).over(delivered).alias("next_batch"),
    )
    # A version holds from the day it was delivered; that day is the earliest that can still be alerted.
    expiry = F.col("latest.expiry")
    due = F.greatest("at", expiry - lead_days)
    # What a batch kept holds until the next version, not until what a later batch kept.
    alerted = F.col("latest.ignored") & (due <= expiry) & (due < F.col("until")) & (F.col("next_batch") == batch)
    told = known.groupBy("guid").agg(
        F.min(F.when(alerted, F.struct("at", due.alias("alert_day"), "latest"))).alias("alert"),
        F.max("latest").alias("latest"), F.max("at").alias("at"), F.max("batch").alias("batch"), F.max("alert_day").alias("before"),
    )
    changed = told.where(F.col("before").isNull() & ((F.col("batch") == batch) | F.col("alert").isNotNull()))
    return changed.select("guid", "at", "alert.alert_day", F.coalesce("alert.latest", "latest").alias("latest")).select("guid", "at", "alert_day", "latest.*")


def start(
    spark: SparkSession, lake_path: str, type_map_ordered: DataFrame, store_root: str, lead_days: int = 3,
    rules: IngestRules = IngestRules(), max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Read all new extract days and write the alerts that they bring; resumes from ``store_root``."""
    closed = f"{store_root}/closed_days"
    if not matching(spark, closed):
        spark.createDataFrame([(None,)], "day int").write.parquet(closed)
    versions = _versions(version_stream(spark, lake_path, max_files_per_trigger), type_map_ordered, rules)
    days = versions.unionByName(spark.readStream.schema("day int").parquet(closed), allowMissingColumns=True)

    def write(arrived: DataFrame, number: int) -> None:
        session = arrived.sparkSession
        arrived.write.mode("overwrite").parquet(f"{store_root}/arrived/batch={number}")
        table = session.read.parquet(f"{store_root}/arrived").where(F.col("batch") <= number)
        latest_day = lambda rows: rows.agg(F.max("day")).first()[0]
        today, over = latest_day(table), latest_day(table.where(F.col("batch") < number))
        rows = table.where((F.col("batch") == number) & F.col("guid").isNotNull() & (F.col("day") >= (over or F.col("day"))))
        rows = rows.withColumns({"at": F.col("day"), "alert_day": F.lit(None).cast("int")})
        if number and matching(session, f"{store_root}/suggestions/batch=*"):
            rows = rows.unionByName(session.read.parquet(f"{store_root}/suggestions").where(F.col("batch") < number))
        _follow(rows, number, today or 0, lead_days).write.mode("overwrite").parquet(f"{store_root}/suggestions/batch={number}")

    writer = days.writeStream.foreachBatch(write).option("checkpointLocation", f"{store_root}/_checkpoint")
    return writer.trigger(availableNow=True).start()


def close_day(spark: SparkSession, store_root: str, day: date) -> None:
    """Note that all of ``day`` has arrived, so that the next run of the stream can alert on it."""
    following = (day + timedelta(days=1) - date(1970, 1, 1)).days
    spark.createDataFrame([(following,)], "day int").write.mode("append").parquet(f"{store_root}/closed_days")


def alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """All alerts so far, one per suggestion."""
    rows = spark.read.parquet(f"{store_root}/suggestions").where("alert_day IS NOT NULL")
    day = lambda column: F.date_from_unix_date(column)
    return rows.select("guid", day("alert_day").alias("alert_date"), day("expiry").alias("expiry_date"), "country", "sugg_name", "hcp_id", "rep_id")
