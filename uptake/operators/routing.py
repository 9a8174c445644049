"""Routing per-market summaries to their owners.

The owner table is validated as a whole (required columns, not empty) and
audited row by row (normalised code, cc list, address check, duplicates).
Markets are then matched to owners with an equi-join on the normalised code,
and every market gets a ``status`` instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.contacts import is_resolved, normalise_code, split_cc
from uptake.functions.text import strip_ws

OWNER_COLUMNS = ("country_code", "owner_name", "owner_email", "cc_emails", "role")


class OwnerTableError(ValueError):
    """Raised when the owner table cannot be used at all."""


def audit_owners(owners: DataFrame) -> DataFrame:
    """Owner rows with a non-blank code: normalised code, stripped name and address,
    cc list, ``resolved`` address check and ``duplicate`` code flag.

    Raises ``OwnerTableError`` when a required column is missing or the table is empty.
    """
    missing = [c for c in OWNER_COLUMNS if c not in owners.columns]
    if missing:
        raise OwnerTableError(f"owner table lacks columns {missing}")
    if owners.isEmpty():
        raise OwnerTableError("owner table is empty")
    rows = owners.select(
        normalise_code("country_code").alias("country_code"),
        strip_ws("owner_name").alias("owner_name"),
        strip_ws("owner_email").alias("owner_email"),
        split_cc("cc_emails").alias("cc"),
        F.col("role"),
    ).where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    per_code = F.count(F.lit(1)).over(Window.partitionBy("country_code"))
    return rows.withColumns({"resolved": is_resolved("owner_email"), "duplicate": per_code > 1})


def routes(facts_markets: DataFrame, audited: DataFrame) -> DataFrame:
    """Every market with its routing outcome: ``reason`` is null when routable.

    ``facts_markets`` has a ``country`` column. Reasons: ``no_owner``,
    ``duplicate_owner``, ``unresolved_owner``. Owner fields are set when routable.
    """
    markets = facts_markets.where(F.col("country").isNotNull()).select(normalise_code("country").alias("country")).distinct()
    owners = audited.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_owners"),
        F.first("owner_email").alias("owner_email"),
        F.first("owner_name").alias("owner_name"),
        F.first("cc").alias("cc"),
        F.bool_and("resolved").alias("_resolved"),
    )
    joined = markets.join(owners, markets["country"] == owners["country_code"], "left")
    reason = (
        F.when(F.col("_owners").isNull(), F.lit("no_owner"))
        .when(F.col("_owners") > 1, F.lit("duplicate_owner"))
        .when(~F.col("_resolved"), F.lit("unresolved_owner"))
    )
    return joined.select("country", reason.alias("reason"), "owner_name", "owner_email", "cc")


def unrouted(facts_markets: DataFrame, audited: DataFrame) -> DataFrame:
    """Markets with facts that cannot be routed to exactly one resolved owner."""
    return routes(facts_markets, audited).where(F.col("reason").isNotNull()).select("country", "reason")


def routed_summaries(
    context: DataFrame,
    market_labels: DataFrame,
    audited: DataFrame,
    screened: DataFrame,
    cleaned: DataFrame,
    prefix: str = "summary|",
) -> DataFrame:
    """Per market: the message ready for its owner, or the reason it cannot be sent.

    ``screened`` is ``responses.screen`` output and ``cleaned`` is
    ``responses.summaries`` output. Status is the routing reason when there
    is one, else ``failed_summary`` when the summary is missing or an error,
    else ``ready``.
    """
    route = routes(context.select("country"), audited).withColumnRenamed("country", "_code")
    base = context.select("country", F.size("flagged").cast("int").alias("flagged_count"), normalise_code("country").alias("_code"))
    summary_status = screened.where(F.col("key").startswith(prefix)).select(
        F.substring("key", len(prefix) + 1, 1 << 30).alias("country"), F.col("status").alias("_summary_status")
    )
    texts = cleaned.select(F.col("market").alias("country"), F.col("text").alias("_text"))
    joined = (
        base.join(route, "_code", "left")
        .join(summary_status, "country", "left")
        .join(texts, "country", "left")
        .join(market_labels.select("country", "label"), "country", "left")
    )
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_summary_status").isNull() | (F.col("_summary_status") == "error"), F.lit("failed_summary"))
        .otherwise(F.lit("ready"))
    )
    ready = status == "ready"
    label = F.coalesce(F.col("label"), F.col("country"))
    opening = F.concat_ws(" ", F.lit("Adoption news for"), label, F.concat(F.lit("- to "), F.col("owner_name")))
    body = F.concat_ws("\n\n", opening, F.col("_text"), F.lit("This message was compiled from the suggestion records."))
    return joined.select(
        "country",
        status.alias("status"),
        F.when(ready, F.col("owner_email")).alias("to"),
        F.when(ready, F.col("cc")).alias("cc"),
        F.when(ready, F.concat(F.lit("Suggestion adoption summary - "), label)).alias("subject"),
        F.when(ready, body).alias("body"),
        "flagged_count",
    )
