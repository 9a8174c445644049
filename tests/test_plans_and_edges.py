"""What jobs read, and what they return and write where there is nothing or damage."""

from __future__ import annotations

import os

from uptake import jobs
from uptake.operators import kpis, responses
from uptake.plans import ingest
from tests.test_sources_and_plans import FILES, lines_table


def test_kpis_do_not_read_free_text(spark, sf0001, capsys):
    jobs.kpi_by_market(spark, sf0001).explain("formatted")
    scan = next(line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line and "metric_group_sk" in line)
    read = scan.split("ReadSchema")[1]
    assert "prod_name" in read
    for column in ("survey_dismissal_answer_1", "rep_name", "hcp_id", "sugg_name", "salesforce_sk"):
        assert column not in read


def test_cube_without_facts_has_the_overall_row_only(spark, sf0001):
    none = jobs.facts(spark, sf0001).where("false")
    rows = kpis.kpi_cube(kpis.with_cut_keys(none)).drop("country", "medicine", "month", "sugg_name").collect()
    assert [r.asDict() for r in rows] == [{"cut": "overall"} | r.asDict() for r in kpis.kpi_overall(none).collect()]


def test_numbers_that_json_lacks_are_bad_json(spark):
    texts = {"NaN": "[NaN]", "infinite": "[-Infinity]", "quoted": '["NaN"]'}
    rows = spark.createDataFrame([(f"callouts|{k}", t, 1) for k, t in texts.items()], "key string, text string, expected int")
    got = {r["key"]: (r["status"], r["reasons"]) for r in responses.extract_reasons(rows).collect()}
    assert got == {"callouts|NaN": ("bad_json", None), "callouts|infinite": ("bad_json", None), "callouts|quoted": ("ok", ["NaN"])}


def test_misfit_lines_are_written_beside_the_parsed_rows(spark, tmp_path, caplog):
    out = os.path.join(tmp_path, "run")
    bad = ingest.parse_and_quarantine(lines_table(spark, FILES), out)
    listed = bad.collect()
    assert listed and sorted(spark.read.parquet(f"{out}/bad_lines").collect()) == sorted(listed)
    parsed = {(r["_source_file"], r["line_no"]) for r in spark.read.parquet(f"{out}/parsed").collect()}
    for r in listed:
        assert ((r["file_name"], r["line_no"]) in parsed) == (r["action"] == "padded")
    dropped = sum(r["action"] == "dropped" for r in listed)
    assert f"skipped {dropped} malformed" in caplog.text
