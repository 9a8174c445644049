"""Row-level cleaning of suggestion versions, as ``DataFrame -> DataFrame`` steps.

Each step only adds or replaces columns with built-in expressions, so a chain
of them stays one whole-stage-codegen span. Listed columns that a table lacks
are skipped, because extract layouts drift between deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.config import DATE_COLUMNS, FLAG_COLUMNS
from uptake.functions.dates import latest_of, parse_stripped
from uptake.functions.flags import coerce_stripped, funnel_flags
from uptake.functions.labels import clean_reason, split_product
from uptake.functions.text import strip_ws


def _present(df: DataFrame, cols: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def strip_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip Unicode whitespace from both ends of the listed columns that exist."""
    return df.withColumns({c: strip_ws(c) for c in _present(df, columns)})


def parse_dates(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Replace date texts with ``timestamp_ntz`` values (null for blanks, tokens and junk).

    Stripping is its own projection, so each value is stripped once and the
    parse reads the stripped text.
    """
    cols = _present(df, columns)
    return df.withColumns({c: strip_ws(c) for c in cols}).withColumns({c: parse_stripped(c) for c in cols})


def add_recency(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS, name: str = "recency") -> DataFrame:
    """``recency`` = latest non-null of the (already parsed) date columns."""
    return df.withColumn(name, latest_of([F.col(c) for c in _present(df, columns)]))


def add_recency_from_texts(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS, name: str = "recency") -> DataFrame:
    """Add the latest parsed value of raw date texts, leaving the texts themselves untouched."""
    cols = _present(df, columns)
    tmp = {c: f"_stripped_{c}" for c in cols}
    staged = df.withColumns({t: strip_ws(c) for c, t in tmp.items()})
    return staged.withColumn(name, latest_of([parse_stripped(t) for t in tmp.values()])).drop(*tmp.values())


def coerce_flags(df: DataFrame, columns: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Replace raw flag texts with integers (junk and nulls become 0); missing flags are 0."""
    cols = list(columns)
    present = _present(df, cols)
    stripped = df.withColumns({c: strip_ws(c) for c in present})
    return stripped.withColumns({c: coerce_stripped(c) if c in present else F.lit(0) for c in cols})


def split_product_name(df: DataFrame, column: str = "prod_name") -> DataFrame:
    """Add ``country`` and ``medicine`` from ``<market>_<medicine>``."""
    country, medicine = split_product(column)
    return df.withColumns({"country": country, "medicine": medicine})


def derive_funnel_flags(
    df: DataFrame,
    actioned: str = "actioned_vod__c",
    dismissed: str = "dismissed_vod__c",
    completed: str = "marked_as_complete_vod__c",
) -> DataFrame:
    """Add the five funnel flags from coerced raw flags (a raw flag counts only when it is 1)."""
    return df.withColumns(funnel_flags(F.col(actioned), F.col(dismissed), F.col(completed)))


def clean_dismissal_reasons(
    df: DataFrame, column: str = "survey_dismissal_answer_1", name: str = "dismissal_reason_clean"
) -> DataFrame:
    """Add the normalised reason label (empty result is null)."""
    if column not in df.columns:
        return df.withColumn(name, F.lit(None).cast("string"))
    return df.withColumn(name, clean_reason(column))
