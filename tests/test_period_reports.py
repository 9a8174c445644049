"""Report folders per market, restated KPIs, report pages and mixed landing folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from uptake import jobs
from uptake.operators import kpis, responses
from uptake.plans import facts as fact_plan
from uptake.plans.ingest import NoInputError, ingest_folder
from uptake.plans.market_reports import folder_key


def test_a_later_run_replaces_only_its_own_markets(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = {r["country"]: r for r in jobs.market_period_reports(spark, sf0001, out_dir=out).collect()}
    market = max(first, key=lambda c: first[c]["total_suggestions"])
    again = jobs.market_period_reports(spark, sf0001, "2025-01-01", "2025-06-30", market, out).collect()
    assert [r["country"] for r in again] == [market] and again[0]["total_suggestions"] >= first[market]["total_suggestions"]
    index = {r["country"]: r["folder"] for r in spark.read.parquet(f"{out}/index").collect()}
    assert index == {c: r["folder"] for c, r in first.items()} | {market: again[0]["folder"]}
    for row in (*first.values(), *again):
        assert spark.read.parquet(f"{row['folder']}/table=facts").count() == row["total_suggestions"]
        overall = spark.read.option("header", True).csv(f"{row['folder']}/table=kpi_overall").collect()
        assert [int(r["total_suggestions"]) for r in overall] == [row["total_suggestions"]]
        assert os.path.exists(f"{row['folder']}/table=anomalies") == (row["anomalies"] > 0)


def test_ranges_without_facts_fail(spark, sf0001):
    with pytest.raises(ValueError, match="after its end"):
        jobs.market_period_reports(spark, sf0001, "2025-02-01", "2025-01-01")
    with pytest.raises(ValueError, match="no facts"):
        jobs.market_period_reports(spark, sf0001, "1990-01-01", "1990-01-02")


def test_folder_names_are_safe_and_distinct(spark):
    codes = ["GB", "gb", "", "a/b", "x-2F", "ü", "__HIVE_DEFAULT_PARTITION__"]
    keys = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string").select(folder_key(F.col("c"))).collect()]
    assert keys[:4] == ["GB", "gb", "x-", "x-612F62"] and len(set(keys)) == len(codes)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restated_kpis_equal_a_rebuild_as_of_that_day(spark, folder, request):
    data = request.getfixturevalue(folder)
    restated = jobs.kpi_restatement(spark, data).cache()
    days = [r[0] for r in restated.select("as_of").distinct().orderBy("as_of").collect()]
    columns = restated.columns[1:]
    for day in (days[1], days[len(days) // 2], days[-1]):
        known = jobs.versions(spark, data, None, str(day))
        rebuilt = fact_plan.with_month(fact_plan.clean_facts(known, jobs.type_map(spark, data)))
        want = rows_of_spark(kpis.kpi_by(rebuilt, ["country", "month"]), columns)
        assert rows_of_spark(restated.where(F.col("as_of") == day), columns) == want


def test_report_pages_name_why_reasons_are_missing(spark):
    """Use cases, call-outs and responses are made up."""
    pages = spark.createDataFrame(
        [("Med", p, 1, u, f"Case {u}", 0.4, 0.1, 0.5, 9) for p, u in [(1, 2), (1, 1), (2, 9), (3, 17), (4, 25)]],
        "medicine string, page int, brand_rank int, uc_rank int, sugg_name string, acceptance_rate_total double, "
        "dismissal_rate_total double, no_action_rate double, total_suggestions long",
    )
    callouts = spark.createDataFrame(
        [("Med", 1, 1, "Case 1", "acceptance rate"), ("Med", 2, 1, "Case 9", "acceptance rate"), ("Med", 3, 1, "Case 17", "no action rate")],
        "medicine string, page int, seq int, use_case string, metric string",
    )
    extracted = spark.createDataFrame(
        [("callouts|Med|1", "ok", ["too late"]), ("callouts|Med|2", "bad_json", None)], "key string, status string, reasons array<string>"
    )
    got = {r["page"]: r for r in responses.report_pages(pages, callouts, extracted).collect()}
    assert {p: r["reason_status"] for p, r in got.items()} == {1: "ok", 2: "bad_json", 3: "no_response", 4: "not_needed"}
    assert [u["sugg_name"] for u in got[1]["use_cases"]] == ["Case 1", "Case 2"]
    assert [c["reason"] for p in (1, 2, 3) for c in got[p]["callouts"]] == ["too late", "", ""] and got[4]["callouts"] == []
    whole = responses.report_pages(pages.where("page IN (1, 4)"), callouts.where("page = 1"), extracted, fail_on_error=True)
    assert whole.count() == 2 and len(whole.collect()) == 2
    with pytest.raises(Exception, match="callouts.Med.2"):
        responses.report_pages(pages.where("page = 2"), callouts, extracted, fail_on_error=True).collect()


def test_text_and_parquet_extracts_of_one_folder(spark, sf0001, tmp_path):
    """The text lines are made up; one suggestion is delivered in both forms."""
    folder, out = tmp_path / "in", str(tmp_path / "out")
    known = fact_plan.clean_facts(jobs.versions(spark, sf0001), jobs.type_map(spark, sf0001)).where("guid IS NOT NULL").first()
    raw = spark.read.parquet(f"{sf0001}/suggestion_versions.parquet")
    raw.where(F.col("guid") == known["guid"]).coalesce(1).write.parquet(str(folder))
    head = "guid|prod_name|metric_group_sk|sugg_posted_date"
    text = [head, f"{known['guid']}|GB_NEW|{known['metric_group_sk']}|2035-01-01", f"only-text|GB_CAF\xc9|{known['metric_group_sk']}|2025-01-01",
            "too|many|fields|for|the header", "short|GB_X", ""]
    (folder / "NBX_SUGGESTION_EXTRACT_1.txt").write_bytes("\r\n".join(text).encode("latin-1"))
    (folder / "notes.txt").write_text("not an extract")
    run = ingest_folder(spark, str(folder), jobs.type_map(spark, sf0001), out)
    rows = {r["guid"]: r for r in run.facts.collect()}
    assert set(rows) == {known["guid"], "only-text"}
    assert rows[known["guid"]]["medicine"] == "NEW" and rows[known["guid"]]["generated_date"] is None
    assert rows["only-text"]["medicine"] == "CAF\xc9" and rows["only-text"]["_source_file"] == "NBX_SUGGESTION_EXTRACT_1.txt"
    assert run.skipped == 1 and sorted(r["action"] for r in run.bad_lines.collect()) == ["dropped", "padded"]
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(NoInputError):
        ingest_folder(spark, str(empty), jobs.type_map(spark, sf0001), out)
