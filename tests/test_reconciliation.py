"""Line accounts of an ingest, withdrawn extract days, and the history of anomalies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from uptake import jobs
from uptake.config import FLAG_COLUMNS, IngestRules
from uptake.operators.anomalies import RULE_GROUPS
from uptake.plans import facts as fact_plan
from uptake.plans.ingest import NoInputError, ingest_reconciled
from uptake.plans.reporting import KpiTables, anomaly_report
from uptake.plans.withdrawal import COMPARED, withdraw


def test_every_line_is_accounted_for(spark, tmp_path):
    """The extract lines are made up."""
    a, b = "NBX_SUGGESTION_EXTRACT_202501_A.txt", "NBX_SUGGESTION_EXTRACT_202502_B.txt"
    rules = IngestRules()
    first = ["guid", "sugg_posted_date", "metric_group_sk", "prod_name"]
    others = {*rules.date_columns, *rules.strip_columns, *FLAG_COLUMNS, rules.reason_column, "sugg_name", "hcp_id", "rep_id", "salesforce_sk"}
    head = "|".join([*first, *sorted(others - {*first})])
    long = "g3" + "|x" * 30
    files = {
        a: [head, "g1|2025-01-01|1|DE_x", "g2|2025-01-01|1|DE_x", "  ", long, "g4|2025-01-01|2|DE_x", "g4|2025-01-01|2|DE_x", "g5|2025-01-01|1"],
        b: [head, "g1|2025-02-01|1|DE_x", "", "g2|2024-01-01|1|DE_x"],
        "NBX_SUGGESTION_EXTRACT_202503_C.txt": [head],
        "readme.txt": ["nothing"],
    }
    rows = [(name, i, bytearray(line, "latin-1")) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    types = spark.createDataFrame([("1", "Send a VAE", "f", 0), ("2", "Other", "f", 1)], "metric_sk string, suggestion_type string, _order_file string, _order_row long")
    run = ingest_reconciled(lines, types, str(tmp_path))
    got = {r["file_name"][-5:-4]: tuple(r)[1:] for r in run.files.collect()}
    assert got == {"A": (8, 1, 1, 5, 2, 1, 2), "B": (4, 1, 0, 2, 1, 0, 1), "C": (1, 0, 0, 0, 0, 0, 0)}
    assert sorted(r["guid"] for r in run.facts.collect()) == ["g1", "g2", "g5"]
    misfits = spark.read.parquet(f"{tmp_path}/misfit_lines")
    assert [bytes(r["line"]).decode() for r in misfits.where("action = 'dropped'").collect()] == [long]
    assert misfits.where("action = 'padded'").count() == 7
    with pytest.raises(NoInputError):
        ingest_reconciled(lines.where("file_name = 'readme.txt'"), types, f"{tmp_path}/none")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_accounts_add_up(spark, folder, request):
    data = request.getfixturevalue(folder)
    files = jobs.ingest_reconciliation(spark, data).collect()
    assert len(files) == jobs.extract_file_select(spark, data).count()
    for r in files:
        assert r["lines"] == 1 + r["blank"] + r["dropped"] + r["superseded"] + r["not_actionable"] + r["facts"]
    assert sum(r["facts"] for r in files) == jobs.ingest_delimited_extract(spark, data).count()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("start, end", [("2025-03-01", "2025-03-31"), ("2024-01-01", "2025-06-30"), ("2000-01-01", "2099-12-31"), ("1999-01-01", "1999-01-02")])
def test_withdrawn_days_equal_a_rebuild_without_them(spark, folder, start, end, request, tmp_path):
    data = request.getfixturevalue(folder)
    versions, types = jobs.versions(spark, data), jobs.type_map(spark, data)
    gone = F.col("generated_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    got = withdraw(versions, types, gone, str(tmp_path))
    columns = [*fact_plan.FACT_COLUMNS, "generated_date"]
    before, after = (
        {r["guid"]: r for r in fact_plan.clean_facts(rows, types).select(*columns).collect()} for rows in (versions, versions.where(~gone))
    )
    assert {r["guid"]: r for r in got.facts.select(*columns).collect()} == after
    want = {}
    for guid in before.keys() | after.keys():
        old, new = before.get(guid), after.get(guid)
        if old != new:
            change = "removed" if new is None else "restored" if old is None else "changed"
            want[guid] = (change, *[side and side[c] for c in COMPARED for side in (old, new)])
    assert {r["guid"]: tuple(r)[1:] for r in got.changes.collect()} == want
    assert bool(want) == (start > "2000" or start == "2000-01-01")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_past_anomalies_equal_a_report_of_that_day(spark, folder, request):
    data = request.getfixturevalue(folder)
    history = jobs.anomaly_history(spark, data).cache()
    columns = ["metric", "dimension", "severity", "direction", "current_value", "reference_value"]
    days = [r[0] for r in history.select("as_of").distinct().orderBy("as_of").collect()]
    for day in (days[len(days) // 2], days[-1]):
        known = fact_plan.clean_facts(jobs.versions(spark, data, None, str(day)), jobs.type_map(spark, data))
        want = rows_of_spark(anomaly_report(KpiTables(known, materialize=True)), columns)
        assert rows_of_spark(history.where(F.col("as_of") == day), columns) == want
    fired = {tuple(r[c] for c in ("as_of", "rule", "metric", "dimension", "direction")): r["since"] for r in history.collect()}
    month = {day: day.year * 12 + day.month for day in {key[0] for key in fired}}
    for (day, *series), since in fired.items():
        earlier = [d for d in month if month[d] == month[day] - 1 and (d, *series) in fired]
        assert since == (fired[(earlier[0], *series)] if earlier else day)
    assert {key[1] for key in fired} <= set(RULE_GROUPS)
