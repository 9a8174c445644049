"""Reasons attached to call-outs by position, on made-up responses."""

from __future__ import annotations

import pytest

from uptake import jobs
from uptake.operators import responses


def test_missing_reasons_are_empty_or_fail_the_job(spark):
    callouts = spark.createDataFrame(
        [("Med", 1, 1, "Call", "acceptance rate"), ("Med", 1, 2, "Visit", "no action rate"), ("Med", 2, 1, "Mail", "dismissal rate")],
        "medicine string, page int, seq int, use_case string, metric string",
    )
    extracted = spark.createDataFrame([("callouts|Med|1", "ok", ["too late"])], "key string, status string, reasons array<string>")
    got = {r["use_case"]: r["reason"] for r in responses.attach_reasons(callouts, extracted).collect()}
    assert got == {"Call": "too late", "Visit": "", "Mail": ""}
    answered = callouts.where("seq = 1 AND page = 1")
    assert responses.attach_reasons(answered, extracted, fail_on_error=True).first()["reason"] == "too late"
    with pytest.raises(Exception, match="no reason for a call-out of"):
        responses.attach_reasons(callouts, extracted, fail_on_error=True).collect()


def test_summaries_come_from_the_callers_model(spark, sf0001):
    """The model is a stand-in that repeats the first words of each brief, and fails for one market."""

    def model(briefs):
        return briefs.map(lambda b: "\u26a0 timeout" if "in FR " in b else f"**{b[:11]}**")

    rows = {r["country"]: r for r in jobs.market_summary_generation(spark, sf0001, model).collect()}
    assert rows["FR"]["status"] == "error" and rows["FR"]["summary"] is None
    assert {r["summary"] for c, r in rows.items() if c != "FR"} == {"Write three"}
