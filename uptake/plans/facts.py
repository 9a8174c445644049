"""Clean facts: the one lazy plan from raw suggestion versions to one row per suggestion.

Raw versions -> parse dates -> keep the latest version per guid -> type it ->
keep actionable types -> strip, split product, coerce flags, derive funnel
flags, clean reasons. Filters on type or market are applied only after the
latest version is chosen, so a superseded version can never survive.

Only the date parsing happens before the dedup shuffle (recency needs it);
every other row step runs after it, on one row per guid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import FLAG_COLUMNS, FUNNEL_FLAGS, IngestRules
from uptake.operators.cleaning import (
    add_recency,
    clean_dismissal_reasons,
    coerce_flags,
    derive_funnel_flags,
    parse_dates,
    split_product_name,
    strip_text_columns,
)
from uptake.operators.dedup import latest_versions
from uptake.operators.suggestion_types import attach_types, dedup_type_map, filter_actionable
from uptake.sources.tables import ORDER_FILE, ORDER_ROW

# Leading columns of a clean fact table; every other raw column follows them.
FACT_COLUMNS = (
    "guid",
    "country",
    "medicine",
    "sugg_name",
    "suggestion_type",
    "sugg_posted_date",
    "hcp_id",
    "rep_id",
    "salesforce_sk",
    "dismissal_reason_clean",
    *FUNNEL_FLAGS,
)

# Delivery-order columns used to break ties between versions of one guid.
LAKE_TIE_BREAK = ("generated_date", ORDER_FILE, ORDER_ROW)
FILE_TIE_BREAK = ("_source_file", "line_no")


def dated(versions: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Versions with parsed dates and the latest of them as ``recency``."""
    return add_recency(parse_dates(versions, rules.date_columns), rules.date_columns)


def latest(versions: DataFrame, rules: IngestRules = IngestRules(), tie_break: Sequence[str] = LAKE_TIE_BREAK) -> DataFrame:
    """Parsed versions reduced to the latest one per guid, with ``recency``."""
    return latest_versions(versions, rules.guid, "recency", tie_break, lambda rows: dated(rows, rules))


def typed(latest_df: DataFrame, type_map_ordered: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Latest versions with ``metric_sk`` and ``suggestion_type`` from the first-row-wins map."""
    return attach_types(
        latest_df,
        dedup_type_map(type_map_ordered, rules.map_right_key),
        rules.map_left_key,
        rules.map_right_key,
    )


def finish(actionable: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Row steps after the dedup: strip, split product, flags, reasons, column order."""
    df = strip_text_columns(actionable, rules.strip_columns)
    df = split_product_name(df, rules.product_column)
    df = coerce_flags(df, FLAG_COLUMNS)
    df = derive_funnel_flags(df)
    df = clean_dismissal_reasons(df, rules.reason_column)
    lead = [c for c in FACT_COLUMNS if c in df.columns]
    hidden = {ORDER_FILE, ORDER_ROW}
    rest = [c for c in df.columns if c not in lead and c not in hidden]
    return df.select(*lead, *rest)


def clean_facts(
    versions: DataFrame,
    type_map_ordered: DataFrame,
    rules: IngestRules = IngestRules(),
    tie_break: Sequence[str] = LAKE_TIE_BREAK,
) -> DataFrame:
    """One clean fact row per kept guid, from raw versions and the raw type map."""
    kept = filter_actionable(typed(latest(versions, rules, tie_break), type_map_ordered, rules), rules.actionable_types)
    return finish(kept, rules)


def with_month(facts: DataFrame, posted: str = "sugg_posted_date") -> DataFrame:
    """Add ``month`` (``yyyy-MM`` of the posted date; null when undated)."""
    return facts.withColumn("month", F.date_format(posted, "yyyy-MM"))
