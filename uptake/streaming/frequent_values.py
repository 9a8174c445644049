"""Frequent dismissal reasons and customers of incoming extracts, over any run of extract days.

The stream keeps one frequent-items sketch per extract day and kind of value in its
state, of limited size however many values a day brings. Each micro-batch writes
the sketches that it changed to a folder of its own, so that a batch repeated after
a stop writes the same folder again and nothing counts twice. Sketches of several days merge
without losing accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uptake.config import IngestRules
from uptake.functions.labels import clean_reason
from uptake.plans.period_summaries import calendar_periods, stretches

#: Values that a sketch tracks. Its counts are off by at most 0.05 percent of the rows.
TRACKED = 5000


def daily_values(versions: DataFrame, rules: IngestRules = IngestRules(), customer: str = "hcp_id") -> DataFrame:
    """Per extract day and kind of value: ``total`` rows that have one, and a sketch of the ``values``.

    Every delivered row counts, repeats included.
    """
    kinds = {"reason": clean_reason(rules.reason_column), "customer": F.col(customer)}
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()])
    rows = versions.select(F.col("generated_date").alias("day"), F.inline(pairs)).where("value IS NOT NULL")
    return rows.groupBy("day", "kind").agg(F.count("*").alias("total"), F.expr(f"approx_top_k_accumulate(value, {TRACKED})").alias("values"))


def start(spark: SparkSession, lake_path: str, store_root: str, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over new lake files, or resume it from ``store_root``."""
    schema = spark.read.parquet(lake_path).schema
    lake = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lake_path)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store_root}/days/batch={batch}")

    writer = daily_values(lake).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{store_root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_days(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest sketch of every extract day and kind."""
    latest = F.row_number().over(Window.partitionBy("day", "kind").orderBy(F.desc("batch")))
    return spark.read.parquet(f"{store_root}/days").withColumn("_age", latest).where("_age = 1").drop("_age", "batch")


def frequent_values(daily: DataFrame, periods: DataFrame | None = None, share: float = 0.01) -> DataFrame:
    """Values on at least ``share`` of a period's rows, with their approximate ``count`` and the exact ``total``.

    ``periods`` has ``period_start`` and ``period_end``, both included; without it, every calendar
    month with rows is one. No value on less than nine tenths of ``share`` is listed.
    """
    periods = periods if periods is not None else calendar_periods(daily, "month")
    spans = periods.select("period_start", "period_end", F.col("period_start").alias("since")).distinct()
    joined = F.expr(f"approx_top_k_combine(values, {TRACKED})").alias("values")
    merged, parts = stretches(daily, spans, ["kind"], F.sum("total").alias("total"), joined)
    whole = merged.join(parts, "stretch").groupBy("period_start", "period_end", "kind").agg(F.sum("total").alias("total"), joined)
    most = int(1 / (0.9 * share)) + 1
    items = whole.select("period_start", "period_end", "kind", "total", F.expr(f"inline(approx_top_k_estimate(values, {most}))"))
    listed = items.where(F.col("count") >= 0.95 * share * F.col("total"))
    return listed.select("period_start", "period_end", "kind", F.col("item").alias("value"), "count", "total")
