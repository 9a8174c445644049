"""The dated extract lake: suggestion versions stored by extract day.

A lake is either a folder of ``generated_date=YYYY-MM-DD/`` partitions (the
layout the extract system writes) or a single Parquet table carrying a
``generated_date`` column. In a folder, the days in range are chosen by
their names before any file is opened; a single table gets a pushed row-group
filter (``PushedFilters``). Nothing outside the range is read, and folders
that are not partitions (a ``backup/`` copy) are never listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources.folders import matching
from uptake.sources.tables import with_row_order

PARTITION = "generated_date"

DateLike = str | dt.date | None


def _as_date(value: DateLike) -> Column | None:
    if value is None:
        return None
    return F.lit(str(value)).cast("date")


def _inside(folder: str, start: DateLike, end: DateLike) -> bool:
    """Whether a day folder lies in the range; ISO dates sort as text."""
    day = folder.rpartition("=")[2]
    return (start is None or day >= str(start)[:10]) and (end is None or day <= str(end)[:10])


def read_lake(
    spark: SparkSession, path: str, start: DateLike = None, end: DateLike = None, merge_schema: bool = True
) -> DataFrame:
    """Versions with extract day in ``[start, end]`` (ISO dates), with their delivery order.

    ``path`` ending in ``.parquet`` is read as one table; any other path as a
    folder of ``generated_date=*`` folders or, when it has none, as a flat
    folder of Parquet files. With ``merge_schema`` the schemas of the files in
    range are merged, so deliveries that gained or lost a column stack by name
    with nulls for the missing column.
    """
    reader, root = spark.read.option("mergeSchema", merge_schema), path.rstrip("/")
    if root.endswith(".parquet"):
        df = reader.parquet(path)
    else:
        reader = reader.option("pathGlobFilter", "*.parquet")
        days = matching(spark, f"{root}/{PARTITION}=*")
        wanted = [d for d in days if _inside(d, start, end)]
        # A range without deliveries still needs a schema: that of the last day.
        df = reader.option("basePath", root).parquet(*(wanted or days[-1:])) if days else reader.parquet(path)
    return in_range(with_row_order(df), start, end)


def in_range(df: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows with ``start <= generated_date <= end``; an omitted bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(PARTITION) >= _as_date(start))
    if end is not None:
        cond = cond & (F.col(PARTITION) <= _as_date(end))
    return df if start is None and end is None else df.where(cond)


def scan_lake(spark: SparkSession, path: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Raw versions with extract day in ``[start, end]``, unchanged, repeats kept."""
    return read_lake(spark, path, start, end)
