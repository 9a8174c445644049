"""Writers: the clean fact table, per-market folders and result exports."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.session import stage, work_dir


def write_facts(facts: DataFrame, out_dir: str) -> DataFrame:
    """Write the fact table as Parquet (``facts/``) and a CSV copy with header (``facts_csv/``).

    The CSV copy is written from the Parquet just written, so the plan that
    built the facts runs once. Returns the written Parquet table.
    """
    spark = facts.sparkSession
    parquet = os.path.join(out_dir, "facts")
    facts.write.mode("overwrite").parquet(parquet)
    written = spark.read.parquet(parquet)
    written.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "facts_csv"))
    return written


def write_by_market(facts: DataFrame, root: str, column: str = "country") -> DataFrame:
    """Write facts as Parquet partitioned by market, replacing only the markets present.

    Rows with a null market go to no folder. Dynamic partition overwrite
    leaves the folders of markets absent from ``facts`` untouched. Returns one
    row per market written: ``market``, ``rows``, ``folder``.
    """
    keyed = facts.where(F.col(column).isNotNull())
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )
    summary = keyed.groupBy(F.col(column).alias("market")).agg(F.count(F.lit(1)).alias("rows"))
    return summary.withColumn("folder", F.concat(F.lit(f"{column}="), F.col("market")))


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def export_results(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    root: str,
    folder_of: Callable[[str], str] = lambda name: name,
) -> DataFrame:
    """Write each non-empty result as a CSV folder with header; skip empty ones.

    ``results`` maps a result name to a table, written under
    ``root/folder_of(name)``. Returns ``name``, ``rows``, ``written`` per
    table. Each result is computed once: it is staged, then counted and exported.
    """
    rows = []
    for name, result in results.items():
        df = stage(result, work_dir(spark, name))
        n = df.count()
        if n > 0:
            df.write.mode("overwrite").option("header", True).csv(os.path.join(root, folder_of(name)))
        rows.append((name, n, n > 0))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def write_results(spark: SparkSession, results: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write every result as Parquet under ``root/<name>``; returns ``table``, ``rows``, ``path``.

    Row counts are read back from the written files, so each result's plan
    runs once.
    """
    rows = []
    for name, df in results.items():
        path = os.path.join(root, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    schema = "table string, rows bigint, path string"
    return spark.createDataFrame(rows, schema)
