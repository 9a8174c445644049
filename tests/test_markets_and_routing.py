"""Market context, briefs, routing and scoping on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from uptake.operators import markets, responses, routing
from uptake.operators.markets import FLAG_ITEM, STRONG_ITEM

CONTEXT_SCHEMA = (
    f"country string, total_suggestions bigint, acceptance_rate double, dismissal_rate double, "
    f"no_action_rate double, total_ucs bigint, flagged array<{FLAG_ITEM}>, strong array<{STRONG_ITEM}>"
)


def context(spark, flagged, strong):
    return spark.createDataFrame([("GB", 6146, 0.582, 0.218, 0.200, 14, flagged, strong)], CONTEXT_SCHEMA)


def test_brief_states_figures_and_evidence(spark):
    flagged = [("Zeta", "reminder", "dismissal rate", 0.375, 49), ("Zeta", "webinar", "ignored", 3.0, 50)]
    strong = [("Yotta", "visit", 0.9, 300, "very good")]
    brief = responses.briefs(context(spark, flagged, strong)).first()["brief"]
    assert "Of 6146 suggestions across 14 use cases, 58.2% were accepted, 21.8% dismissed and 20% left alone." in brief
    assert "1. visit for Yotta is very good: 90% accepted [300 shown]" in brief
    assert "1. reminder for Zeta stands out by dismissal rate = 37.5% [49 shown, thin evidence]" in brief
    assert "2. webinar for Zeta stands out by ignored = 3.0 [50 shown]" in brief


def test_brief_with_period_and_nothing_to_report(spark):
    ctx = context(spark, [], []).withColumn("period", F.lit("May 2024"))
    brief = responses.briefs(ctx, F.col("period")).first()["brief"]
    assert "suggestions in May 2024." in brief
    assert "Nothing stands out yet." in brief and "Nothing is flagged." in brief


# Made-up owner rows for the test: a byte-order mark, padded lower-case code, a duplicate, placeholders.
OWNERS = [
    ("﻿GB", " Ann ", "ann@mail.example", "cc1@mail.example; cc2@mail.example", "Lead"),
    (" fr ", "Bo", "bo@mail.example", None, "Lead"),
    ("PL", "Cy", "cy@mail.example", "", "Analyst"),
    ("PL", "Di", "di@mail.example", "", "Analyst"),
    ("IT", "Ed", "<TBD>", "<TBD>", "Lead"),
    ("  ", "Nobody", "x@mail.example", None, "Vacant"),
]
OWNER_SCHEMA = "country_code string, owner_name string, owner_email string, cc_emails string, role string"


def test_owner_audit(spark):
    audited = routing.audit_owners(spark.createDataFrame(OWNERS, OWNER_SCHEMA))
    got = {(r["country_code"], r["owner_name"]): (r["cc"], r["resolved"], r["duplicate"]) for r in audited.collect()}
    assert got == {
        ("GB", "Ann"): (["cc1@mail.example", "cc2@mail.example"], True, False),
        ("FR", "Bo"): ([], True, False),
        ("PL", "Cy"): ([], True, True),
        ("PL", "Di"): ([], True, True),
        ("IT", "Ed"): ([], False, False),
    }


def test_owner_table_is_rejected_when_unusable(spark):
    with pytest.raises(routing.OwnerTableError):
        routing.audit_owners(spark.createDataFrame([], OWNER_SCHEMA))
    with pytest.raises(routing.OwnerTableError):
        routing.audit_owners(spark.createDataFrame([("GB", "a")], "country_code string, owner_name string"))


def test_unrouted_markets(spark):
    audited = routing.audit_owners(spark.createDataFrame(OWNERS, OWNER_SCHEMA))
    facts = spark.createDataFrame([("gb",), ("FR",), ("PL",), ("IT",), ("SE",), (None,)], "country string")
    got = {r["country"]: r["reason"] for r in routing.unrouted(facts, audited).collect()}
    assert got == {"PL": "duplicate_owner", "IT": "unresolved_owner", "SE": "no_owner"}


def test_routed_summaries(spark):
    audited = routing.audit_owners(spark.createDataFrame(OWNERS, OWNER_SCHEMA))
    ctx = spark.createDataFrame(
        [(c, [("M", "u", "dismissal", 0.3, 5)]) for c in ("GB", "FR", "SE")],
        f"country string, flagged array<{FLAG_ITEM}>",
    )
    labels = spark.createDataFrame([("GB", "United Kingdom (GB)")], "country string, label string")
    # Made-up model responses for the test.
    raw = spark.createDataFrame(
        [("summary|GB", "**Good** month", 0), ("summary|FR", "⚠ timeout", 0)], "key string, text string, expected int"
    )
    out = {r["country"]: r for r in routing.routed_summaries(
        ctx, labels, audited, responses.screen(raw), responses.summaries(raw)).collect()}
    assert out["GB"]["status"] == "ready" and out["GB"]["to"] == "ann@mail.example"
    assert "Good month" in out["GB"]["body"] and "United Kingdom (GB)" in out["GB"]["subject"]
    assert out["GB"]["cc"] == ["cc1@mail.example", "cc2@mail.example"] and out["GB"]["flagged_count"] == 1
    assert out["FR"]["status"] == "failed_summary" and out["FR"]["body"] is None
    assert out["SE"]["status"] == "no_owner"


def test_scope(spark):
    facts = spark.createDataFrame([("a", "GB"), ("b", "gb"), ("c", "FR")], "guid string, country string")
    assert {r["guid"] for r in markets.scope(facts, "gb").collect()} == {"a"}
    assert markets.scope(facts, "all").count() == 3
    with pytest.raises(markets.EmptyScopeError):
        markets.scope(facts, "SE")


def test_labels_fall_back_to_the_code(spark):
    facts = spark.createDataFrame([("GB",), ("gb",), ("XK",), (None,)], "country string")
    names = spark.createDataFrame([("GB", "United Kingdom")], "code string, name string")
    got = {r["country"]: r["label"] for r in markets.labels(facts, names).collect()}
    assert got == {"GB": "United Kingdom (GB)", "gb": "gb (gb)", "XK": "XK (XK)"}


def test_single_market_report_run(spark, sf0001):
    from uptake import jobs

    written = {r["table"]: (r["rows"], r["path"]) for r in jobs.market_report_run(spark, sf0001, "gb").collect()}
    assert {"kpi_by_country", "anomalies", "market_context", "routed_summaries", "run_summary"} <= set(written)
    markets_seen = {r["country"] for r in spark.read.parquet(written["kpi_by_country"][1]).collect()}
    assert markets_seen == {"GB"}
