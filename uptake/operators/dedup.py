"""Keeping one version per key.

The latest version per suggestion is a top-1-per-group: ``row_number`` over a
window partitioned by the key and ordered by recency and delivery order, kept
where it equals 1. Spark plans this with a partial ``WindowGroupLimit`` before
the shuffle, so every map task forwards at most one row per key: a key that
holds a third of all rows costs one row per task in the exchange, not a third
of the data in one reducer. Column pruning passes through the window, so a
job that needs four columns shuffles four columns.

Rows read from files know their place there (``sources.tables.with_row_order``).
For them the window runs over the keys, the order and the place alone. The places
of the kept rows, one bit per row of the files, are then sent to every machine,
and a second read of the files picks these rows. So whole rows are
neither sorted nor shuffled, however many columns they have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.sources.tables import ORDER_FILE, ORDER_ROW

RANK = "_version_rank"

#: Rows of a file that ``bitmap_construct_agg`` marks in one bitmap, and those in each part that is sent.
BITMAP_ROWS, PART_ROWS = 32768, 4096


def keep_last(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (compared left to right, nulls lowest).

    Null keys form one group, like any other value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order])
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the least by ``order`` (the first delivered)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_last() for c in order])
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


def with_mark(df: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the row's place in its file is among ``places``.

    Both have ``_order_file`` and ``_order_row``, which name one row of ``df`` at most.
    """
    parts = BITMAP_ROWS // PART_ROWS
    bitmaps = places.groupBy(ORDER_FILE, F.floor(F.col(ORDER_ROW) / BITMAP_ROWS).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.col(ORDER_ROW) % BITMAP_ROWS).alias("_bits"))
    split = bitmaps.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        F.col(ORDER_FILE).alias("_file"), (F.col("_bitmap") * parts + F.col("_i")).alias("_part"),
        F.expr(f"substring(_bits, _i * {PART_ROWS // 8} + 1, {PART_ROWS // 8})").alias("_bits"))
    marks = F.broadcast(split.where(F.bitmap_count("_bits") > 0))
    here = (F.col(ORDER_FILE) == F.col("_file")) & (F.floor(F.col(ORDER_ROW) / PART_ROWS) == F.col("_part"))
    byte = F.expr(f"cast(conv(hex(substring(_bits, cast({ORDER_ROW} % {PART_ROWS} div 8 as int) + 1, 1)), 16, 10) as int)")
    mark = F.getbit(byte, (F.col(ORDER_ROW) % 8).cast("int")) == 1
    return df.join(marks, here, "left").select(*df.columns, F.coalesce(mark, F.lit(False)).alias(name))


def rows_at(df: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``df`` whose place in their file is among ``places``, as for ``with_mark``."""
    return with_mark(df, places, "_marked").where("_marked").drop("_marked")


def latest_versions(
    df: DataFrame,
    guid: str | Sequence[str] = "guid",
    recency: str = "recency",
    tie_break: Sequence[str] = ("generated_date", ORDER_FILE, ORDER_ROW),
    dated: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Per guid, the version with the latest recency; undated versions lose.

    Ties go to the later value of each ``tie_break`` column in turn (by default
    the later extract day, then the later row in delivery order). ``dated`` adds
    the recency, if ``df`` has none yet.
    """
    rows, keys = dated(df), [guid] if isinstance(guid, str) else list(guid)
    order = [recency, *[c for c in tie_break if c in rows.columns]]
    if not {ORDER_FILE, ORDER_ROW} <= set(order):
        return keep_last(rows, keys, [F.col(c) for c in order])
    return dated(rows_at(df, keep_last(rows.select(*keys, *order), keys, [F.col(c) for c in order])))
