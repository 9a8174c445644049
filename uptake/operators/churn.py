"""Delivery churn of the extract lake: arrivals, exact repeats, new suggestions, later versions.

Everything is an aggregate with map-side combining, never a window over a
group: identical rows are collapsed by a digest of all columns (a row
delivered a million times becomes one short row per task before the shuffle,
without its free text), and first sightings come from a per-guid ``min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_churn(versions: DataFrame, guid: str = "guid", day: str = "generated_date") -> DataFrame:
    """Per extract day: ``rows``, ``repeats``, ``new_guids``, ``later_versions``.

    A repeat equals an earlier row in every column (so it shares its extract
    day); a new guid is first seen that day; a later version is a non-repeat
    row whose guid was seen before. ``versions`` holds only data columns.
    """
    # Named fields keep a null apart from a blank and from its neighbours' values.
    content = F.to_json(F.struct(*versions.columns), {"ignoreNullFields": "false"})
    rows = versions.select(day, F.col(guid).isNotNull().alias("_named"), F.unhex(F.sha2(content, 256)).alias("_digest"))
    groups = rows.groupBy(day, "_named", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = groups.groupBy(day).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeats"),
        F.count_if("_named").alias("_distinct_guid_rows"),
    )
    first_seen = (
        versions.where(F.col(guid).isNotNull())
        .groupBy(guid)
        .agg(F.min(day).alias(day))
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("new_guids"))
    )
    joined = per_day.join(first_seen, day, "left").fillna(0, ["new_guids"])
    return joined.select(
        day,
        F.col("rows").cast("long").alias("rows"),
        F.col("repeats").cast("long").alias("repeats"),
        F.col("new_guids").cast("long").alias("new_guids"),
        (F.col("_distinct_guid_rows") - F.col("new_guids")).cast("long").alias("later_versions"),
    )
