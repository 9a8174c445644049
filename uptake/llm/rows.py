"""Row identity, word splitting and staging shared by the training-data operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from uptake.session import stage, work_dir

#: Names of the two columns that identify a row of an input table.
ROW = ("_row_file", "_row_no")

BLANKS = " \t\n\x0b\f\r"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    return stage(df, work_dir(df.sparkSession, name))


def sorted_join(rows: DataFrame, others: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join by sorting both sides, for tables that grow with the input.

    Spark goes by the size of the compressed files and doesn't count the rows that ``explode``
    adds. It would take such tables for small ones, and collect them in the driver.
    """
    return rows.join(others.hint("merge"), on, how)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the columns ``ROW``: the row's file (hashed) and its position there.

    Ids can be null or repeated, so decisions are joined back to rows by this
    key. Only rows straight from files have a place of their own there, so any other
    DataFrame is written first; one that has the columns already keeps them.
    """
    if set(ROW) <= set(df.columns):
        return df
    return (df if _is_scan(df) else staged(df, "rows")).withColumns(_row_key())


def _is_scan(df: DataFrame) -> bool:
    """Whether ``df`` only selects columns and filters rows of files."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return False
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.children().isEmpty()


def _row_key() -> dict[str, Column]:
    return {ROW[0]: F.xxhash64("_metadata.file_path"), ROW[1]: F.col("_metadata.row_index")}


def per_text(df: DataFrame, function: Callable[[str | None], Any], name: str, kind: T.DataType, text: str = "text", rows: int = 200) -> DataFrame:
    """``df`` with ``name``, the value of ``function``, in place of its column ``text``.

    A task holds one text as a Python object at a time, and the values of ``rows`` texts.
    """
    kept = [f for f in df.schema.fields if f.name != text]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = pa.array([function(t.as_py()) for t in part.column(text)], to_arrow_type(kind))
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], values], [*[f.name for f in kept], name])

    return df.mapInArrow(apply, T.StructType([*kept, T.StructField(name, kind)]))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """The non-empty pieces of ``text`` between runs of separators; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")
