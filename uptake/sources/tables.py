"""Reading the input tables, with delivery order where a job needs it.

Spark has no row order of its own. Jobs whose ties fall to "the later row"
take it from the Parquet scan itself: the file path and the row's position in
that file (``_metadata.row_index``), which are stable across reruns and cost
nothing extra to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FILE = "_order_file"
ORDER_ROW = "_order_row"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``: ``name.parquet`` or a folder ``name``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_row_order(df: DataFrame) -> DataFrame:
    """Add the scan's delivery order: ``_order_file`` then ``_order_row``.

    Must be applied directly to a DataFrame read from Parquet files.
    """
    return df.withColumns(
        {
            ORDER_FILE: F.col("_metadata.file_path"),
            ORDER_ROW: F.col("_metadata.row_index"),
        }
    )


def read_ordered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` with its delivery order columns."""
    return with_row_order(read_table(spark, data_dir, name))


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_FILE, ORDER_ROW)
