"""Each job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small table copy with extra nulls,
repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import duck, rows_of_duck, rows_of_spark
from uptake import jobs
from uptake.reference_sql import reference_sql

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": duck(sf001), "odd": duck(odd)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, cons, sf001, odd, name, which):
    folder = sf001 if which == "sf0.01" else odd
    df = getattr(jobs, name)(spark, folder)
    sql = reference_sql()[name]
    con = cons[which]
    columns = [c for c in con.sql(sql).columns]
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{name}: first differences {mismatches[:3]}"


def test_approximate_reach_is_within_tolerance(spark, sf001):
    exact = {(r["country"], r["customer_type"]): r for r in jobs.reach_by_market(spark, sf001).collect()}
    approx = {(r["country"], r["customer_type"]): r for r in jobs.reach_by_market_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a["suggestions"] == e["suggestions"]
        for col in ("customers", "reps"):
            allowed = 1 if e[col] < 20 else 0.05 * e[col]
            assert abs(a[col] - e[col]) <= allowed, (key, col, a[col], e[col])


def test_callout_payloads_list_each_page_in_order(spark, sf001):
    import json

    callouts = jobs.usecase_callouts(spark, sf001).collect()
    pages: dict = {}
    for r in sorted(callouts, key=lambda r: (r["medicine"], r["page"], r["seq"])):
        item = {k: r[k] for k in ("use_case", "metric", "acceptance_rate", "dismissal_rate", "no_action_rate", "total_suggestions")}
        pages.setdefault((r["medicine"], r["page"]), []).append(item)
    payloads = {(r["medicine"], r["page"]): (json.loads(r["payload"]), r["n_items"]) for r in jobs.callout_payloads(spark, sf001).collect()}
    assert set(payloads) == set(pages)
    for key, items in pages.items():
        assert payloads[key] == (items, len(items))


def test_kpi_suite_tables_equal_the_single_jobs(spark, sf001):
    from uptake.plans import reporting

    facts = jobs.facts(spark, sf001)
    suite = reporting.suite(reporting.KpiTables(facts, materialize=True))
    singles = {
        "overall": jobs.kpi_overall,
        "by_country": jobs.kpi_by_market,
        "by_brand": jobs.kpi_by_medicine,
        "by_month": jobs.kpi_by_month,
        "by_country_brand": jobs.kpi_by_market_medicine,
        "by_country_month": jobs.kpi_by_market_month,
        "by_brand_usecase": jobs.kpi_by_medicine_usecase,
        "by_usecase": jobs.kpi_by_usecase,
        "dismissal_by_country": jobs.dismissal_share_by_market,
        "funnel": jobs.adoption_funnel,
    }
    assert set(suite) == set(singles) | {"dismissal_reasons"}
    for name, job in singles.items():
        single = job(spark, sf001)
        cols = single.columns
        assert rows_of_spark(suite[name], cols) == rows_of_spark(single, cols), name
    reasons = facts.where("is_dismissed = 1 AND dismissal_reason_clean IS NOT NULL")
    assert suite["dismissal_reasons"].count() == min(15, reasons.select("dismissal_reason_clean").distinct().count())
