"""Sources, sinks and whole plans on small tables written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from uptake.config import EXTRACT_COLUMNS
from uptake.plans import facts as fact_plan
from uptake.plans import incremental
from uptake.plans.store import SnapshotStore
from uptake.sources import lake, sinks
from uptake.streaming import facts_stream

HEADER = "|".join(EXTRACT_COLUMNS)


def line(**values) -> str:
    return "|".join(values.get(c, "") for c in EXTRACT_COLUMNS)


def lines_table(spark, files: dict[str, list[str]]):
    rows = []
    for name, content in files.items():
        for i, text in enumerate(content, start=1):
            rows.append((name, i, text.encode("latin-1")))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


# Made-up extract lines for the test: a quoted pipe, short, long and blank lines, a Latin-1 accent.
FILES = {
    "NBX_SUGGESTION_EXTRACT_202501_000.txt": [
        HEADER,
        line(guid="g1", rep_name="Zéfer", survey_dismissal_answer_1='"a | b"'),
        "g2|x",
        line(guid="g3") + "|extra|more",
        "",
        line(guid="g4", rep_id='"R1"', hcp_id='""'),
    ],
    "NBX_SUGGESTION_EXTRACT_202502_000.txt": [
        "guid|rep_id|prod_name",
        "g5|R9|GB_X",
    ],
    "README.txt": ["notes", "not|an|extract"],
    "NBX_SUGGESTION_EXTRACT_202501_000.txt.bak": ["x", "y"],
}


def version_rows(spark, rows):
    schema = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", generated_date date"
    import datetime as dt

    full = []
    for r in rows:
        base = {c: None for c in EXTRACT_COLUMNS}
        base.update({"metric_group_sk": "1", "prod_name": "GB_X", "sugg_name": "uc", "actioned_vod__c": "0"})
        base.update({k: v for k, v in r.items() if k != "generated_date"})
        full.append(tuple(base[c] for c in EXTRACT_COLUMNS) + (dt.date.fromisoformat(r["generated_date"]),))
    return spark.createDataFrame(full, schema)


def write_lake(df, root):
    df.repartition(1).write.partitionBy("generated_date").parquet(root)
    return root


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="uptake-test-")


def test_lake_range_scan_prunes_partitions_and_ignores_other_folders(spark, tmp_root):
    rows = [{"guid": f"g{d}", "sugg_posted_date": "2025-01-01", "generated_date": f"2025-01-0{d}"} for d in range(1, 6)]
    root = write_lake(version_rows(spark, rows), os.path.join(tmp_root, "lake"))
    version_rows(spark, [{"guid": "junk", "generated_date": "2025-01-03"}]).write.parquet(os.path.join(root, "backup"))
    scanned = lake.scan_lake(spark, root, "2025-01-02", "2025-01-04")
    assert sorted(r["guid"] for r in scanned.collect()) == ["g2", "g3", "g4"]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(generated_date" in plan


def test_facts_sink_writes_parquet_and_csv(spark, tmp_root):
    rows = [{"guid": "g", "sugg_posted_date": "2025-01-01", "generated_date": "2025-01-01"}]
    tmap = spark.createDataFrame([("1", "Send a VAE")], "metric_sk string, suggestion_type string")
    tmap = tmap.withColumns({"_order_file": F.lit("m"), "_order_row": F.lit(0)})
    facts = fact_plan.clean_facts(version_rows(spark, rows).withColumns({"_order_file": F.lit("f"), "_order_row": F.lit(0)}), tmap)
    written = sinks.write_facts(facts, tmp_root)
    assert written.count() == 1
    csv = spark.read.option("header", True).csv(os.path.join(tmp_root, "facts_csv"))
    assert csv.count() == 1 and "is_accepted" in csv.columns


def test_partitioned_write_replaces_only_present_markets(spark, tmp_root):
    first = spark.createDataFrame([("a", "GB"), ("b", "FR"), ("c", None)], "guid string, country string")
    summary = {r["market"]: (r["rows"], r["folder"]) for r in sinks.write_by_market(first, tmp_root).collect()}
    assert summary == {"GB": (1, "country=GB"), "FR": (1, "country=FR")}
    sinks.write_by_market(spark.createDataFrame([("d", "GB"), ("e", "GB")], "guid string, country string"), tmp_root)
    stored = {(r["guid"], r["country"]) for r in spark.read.parquet(tmp_root).collect()}
    assert stored == {("d", "GB"), ("e", "GB"), ("b", "FR")}


LATE_ROWS = [
    {"guid": "a", "sugg_posted_date": "2025-01-01", "metric_group_sk": "1", "generated_date": "2025-01-01"},
    {"guid": "b", "sugg_posted_date": "2025-01-01", "metric_group_sk": "1", "generated_date": "2025-01-01"},
    {"guid": "b", "sugg_posted_date": "2025-01-01", "metric_group_sk": "1", "generated_date": "2025-01-01"},
    {"guid": "c", "sugg_posted_date": "2025-01-02", "metric_group_sk": "1", "generated_date": "2025-01-02"},
    # a late version moves b to another month and market, and a turns non-actionable
    {"guid": "b", "sugg_posted_date": "2025-02-10", "prod_name": "FR_Y", "generated_date": "2025-02-11"},
    {"guid": "a", "sugg_posted_date": "2025-02-01", "metric_group_sk": "2", "generated_date": "2025-02-12"},
    {"guid": None, "sugg_posted_date": "2025-01-03", "generated_date": "2025-01-03"},
    {"guid": None, "sugg_posted_date": "2025-02-03", "generated_date": "2025-02-13"},
]


def type_map_table(spark):
    tmap = spark.createDataFrame([("1", "Schedule a Call"), ("2", "Alert")], "metric_sk string, suggestion_type string")
    return tmap.withColumns({"_order_file": F.lit("m"), "_order_row": F.monotonically_increasing_id()}).coalesce(1)


FACT_COLS = ["guid", "country", "medicine", "sugg_posted_date", "is_accepted", "is_ignored"]


def rebuild(spark, lake_root):
    return sorted(map(tuple, fact_plan.clean_facts(lake.read_lake(spark, lake_root), type_map_table(spark)).select(*FACT_COLS).collect()), key=str)


def test_incremental_merge_resumes_and_equals_rebuild(spark, tmp_root):
    lake_root = write_lake(version_rows(spark, LATE_ROWS), os.path.join(tmp_root, "lake"))
    store = SnapshotStore(spark, os.path.join(tmp_root, "store"))
    source = lake.read_lake(spark, lake_root)
    incremental.merge_pending(store, source, type_map_table(spark), days_per_batch=2, max_batches=1)
    assert store.last().days == ("2025-01-01", "2025-01-02")
    incremental.merge_pending(store, source, type_map_table(spark), days_per_batch=2)
    got = sorted(map(tuple, incremental.facts(store).select(*FACT_COLS).collect()), key=str)
    assert got == rebuild(spark, lake_root)
    assert {r[0] for r in got} == {"b", "c", None}
    incremental.compact(store)
    assert sorted(map(tuple, incremental.facts(store).select(*FACT_COLS).collect()), key=str) == got
    before = store.last().version
    incremental.merge_pending(store, source, type_map_table(spark), days_per_batch=2)
    assert store.last().version == before


def test_versions_that_come_too_late_write_nothing(spark, tmp_root):
    rows = [{"guid": "a", "sugg_posted_date": "2025-01-09", "generated_date": "2025-01-09"}, {"guid": "a", "sugg_posted_date": "2025-01-02", "generated_date": "2025-01-10"}]
    source = lake.read_lake(spark, write_lake(version_rows(spark, rows), os.path.join(tmp_root, "lake")))
    store = SnapshotStore(spark, os.path.join(tmp_root, "store"))
    incremental.merge_pending(store, source, type_map_table(spark), days_per_batch=1)
    assert len(store.last().days) == 2 and store.table("facts").count() == store.table("state").count() == 1
    assert set(store.table("state").columns) == {"guid", "recency", "generated_date", "_order_file", "_order_row"}


def test_stream_restart_keeps_counts_exact(spark, tmp_root):
    lake_root = os.path.join(tmp_root, "lake")
    store_root = os.path.join(tmp_root, "store")
    early = [r for r in LATE_ROWS if r["generated_date"] < "2025-02-01"]
    late = [r for r in LATE_ROWS if r["generated_date"] >= "2025-02-01"]
    version_rows(spark, early).coalesce(1).write.mode("append").parquet(lake_root)
    facts_stream.start(spark, lake_root, type_map_table(spark), store_root).awaitTermination()
    version_rows(spark, late).coalesce(1).write.mode("append").parquet(lake_root)
    facts_stream.start(spark, lake_root, type_map_table(spark), store_root).awaitTermination()
    got = sorted(map(tuple, facts_stream.facts(spark, store_root).select(*FACT_COLS).collect()), key=str)
    assert got == rebuild(spark, lake_root)
    kpis = {(r["country"], r["month"]): r["total_suggestions"] for r in facts_stream.market_month_kpis(spark, store_root).collect()}
    # c stays in January; the late versions move b to FR in February and the null guid to February.
    assert kpis == {("GB", "2025-01"): 1, ("FR", "2025-02"): 1, ("GB", "2025-02"): 1}


def test_dedup_plan_limits_rows_before_the_shuffle_and_runs_no_python(spark, sf0001):
    from uptake import jobs

    plan = jobs.kpi_by_market(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    formatted = jobs.kpi_by_market(spark, sf0001)
    text = formatted._jdf.queryExecution().simpleString()
    partial = text.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in text
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_lake_stacks_deliveries_with_different_columns(spark, tmp_root):
    root = os.path.join(tmp_root, "lake")
    first = version_rows(spark, [{"guid": "a", "rep_name": "Ann", "generated_date": "2025-01-01"}])
    second = version_rows(spark, [{"guid": "b", "generated_date": "2025-01-02"}]).drop("rep_name")
    write_lake(first, root)
    second.repartition(1).write.mode("append").partitionBy("generated_date").parquet(root)
    got = {r["guid"]: r["rep_name"] for r in lake.read_lake(spark, root).collect()}
    assert got == {"a": "Ann", "b": None}


def test_range_scan_never_opens_files_outside_the_range(spark, tmp_root):
    rows = [{"guid": g, "generated_date": f"2025-01-0{i}"} for i, g in enumerate("abc", 1)]
    root = write_lake(version_rows(spark, rows), os.path.join(tmp_root, "lake"))
    assert lake.scan_lake(spark, root, end="2024-12-31").count() == 0
    os.makedirs(f"{root}/generated_date=2025-02-01")
    with open(f"{root}/generated_date=2025-02-01/broken.parquet", "w") as fh:
        fh.write("deliberately damaged for this test")
    assert {r["guid"] for r in lake.scan_lake(spark, root, "2025-01-02", "2025-01-31").collect()} == {"b", "c"}


def test_store_commits_again_after_a_stop_inside_the_commit_record(spark, tmp_root):
    store = SnapshotStore(spark, os.path.join(tmp_root, "store"))
    assert store.last() is None
    os.makedirs(os.path.join(store.root, "commits", "v=00000001-stopped", "_temporary"))
    assert store.last() is None
    store.commit(append={"t": spark.range(3)}, days=("2025-01-01",))
    os.makedirs(os.path.join(store.root, "commits", "v=00000002-stopped", "_temporary"))
    store.commit(append={"t": spark.range(2)}, days=("2025-01-02",))
    assert store.last().version == 2 and store.last().days == ("2025-01-01", "2025-01-02")
    assert store.table("t").count() == 5
