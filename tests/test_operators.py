"""Operators on small hand-made tables: dedup, typing, KPIs, anomalies, report rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from uptake.config import EXTRACT_COLUMNS, AnomalyRules, ThresholdRule, UsecaseRules
from uptake.operators import anomalies, churn, dedup, kpis, usecases
from uptake.operators.suggestion_types import dedup_type_map
from uptake.plans import facts as fact_plan
from uptake.sources.tables import read_ordered, with_row_order

VERSION_SCHEMA = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", generated_date date"


def versions(spark, rows):
    """Rows as dicts of the columns that matter; others null. Delivery order = list order."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in EXTRACT_COLUMNS}
        base.update({"metric_group_sk": "1", "prod_name": "GB_X", "sugg_name": "uc"})
        base.update({k: v for k, v in r.items() if k != "generated_date"})
        full.append(tuple(base[c] for c in EXTRACT_COLUMNS) + (F_date(r.get("generated_date", "2025-01-01")),))
    df = spark.createDataFrame(full, VERSION_SCHEMA)
    return df.withColumns({"_order_file": F.lit("f"), "_order_row": F.monotonically_increasing_id()}).coalesce(1)


def F_date(s):
    import datetime as dt

    return dt.date.fromisoformat(s)


def type_map(spark, rows):
    df = spark.createDataFrame(rows, "metric_sk string, suggestion_type string")
    return df.withColumns({"_order_file": F.lit("m"), "_order_row": F.monotonically_increasing_id()}).coalesce(1)


ACTIONABLE_MAP = [("1", "Schedule a Call"), ("2", "Alert")]


def test_latest_version_prefers_dated_then_later_day_then_later_row(spark):
    rows = [
        {"guid": "a", "sugg_posted_date": "2025-01-01", "sugg_name": "old"},
        {"guid": "a", "sugg_posted_date": "", "sugg_name": "undated", "generated_date": "2025-02-01"},
        {"guid": "b", "sugg_posted_date": "2025-01-05", "sugg_name": "first", "generated_date": "2025-01-06"},
        {"guid": "b", "sugg_posted_date": "01/05/2025", "sugg_name": "tied later row", "generated_date": "2025-01-06"},
        {"guid": "c", "sugg_posted_date": "2025-01-05", "sugg_name": "later day", "generated_date": "2025-01-07"},
        {"guid": "c", "sugg_posted_date": "2025-01-05", "sugg_name": "earlier day", "generated_date": "2025-01-06"},
        {"guid": None, "sugg_posted_date": "2025-01-01", "sugg_name": "null 1"},
        {"guid": None, "sugg_posted_date": "2025-03-01", "sugg_name": "null 2"},
    ]
    got = {r["guid"]: r["sugg_name"] for r in fact_plan.latest(versions(spark, rows)).collect()}
    assert got == {"a": "old", "b": "tied later row", "c": "later day", None: "null 2"}


def test_latest_version_is_idempotent(spark):
    rows = [{"guid": "a", "sugg_posted_date": d} for d in ("2025-01-01", "2025-02-01", "")]
    once = fact_plan.latest(versions(spark, rows))
    twice = fact_plan.latest(once.drop("recency"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rows_are_found_by_their_places_in_several_files(spark, tmp_path):
    spark.range(80_000).repartitionByRange(2, "id").sortWithinPartitions("id").write.parquet(str(tmp_path / "rows"))
    rows = with_row_order(spark.read.parquet(str(tmp_path / "rows")))
    wanted = {0, 7, 8, 4095, 4096, 32767, 32768, 39_999, 40_000, 45_000, 79_999}
    assert {r["id"] for r in dedup.rows_at(rows, rows.where(F.col("id").isin(list(wanted)))).collect()} == wanted
    marked = dedup.with_mark(rows, rows.where("id % 3 = 0"), "third")
    assert marked.where("third != (id % 3 = 0)").isEmpty() and marked.count() == 80_000


def test_latest_version_of_files_shuffles_no_whole_rows(spark, sf0001):
    latest = fact_plan.latest(read_ordered(spark, sf0001, "suggestion_versions"))
    assert "rep_name" in latest.columns
    ranked = latest._jdf.queryExecution().optimizedPlan().toString().split("WindowGroupLimit")[1]
    assert "sugg_posted_date" in ranked and "rep_name" not in ranked.split("Relation")[0]


def test_type_map_first_row_wins_after_stripping(spark):
    rows = [("A", "first"), (" A", "second"), (None, "x"), ("nan", "y"), ("B", None), ("B", "later"), ("", "z")]
    got = {r["metric_sk"]: r["suggestion_type"] for r in dedup_type_map(type_map(spark, rows)).collect()}
    assert got == {"A": "first", "B": None}


def test_superseded_actionable_version_does_not_survive(spark):
    rows = [
        {"guid": "g", "sugg_posted_date": "2025-01-01", "metric_group_sk": "1"},
        {"guid": "g", "sugg_posted_date": "2025-02-01", "metric_group_sk": "2", "generated_date": "2025-02-02"},
        {"guid": "h", "sugg_posted_date": "2025-01-01", "metric_group_sk": " 1 "},
        {"guid": "i", "sugg_posted_date": "2025-01-01", "metric_group_sk": "nan"},
    ]
    facts = fact_plan.clean_facts(versions(spark, rows), type_map(spark, ACTIONABLE_MAP))
    assert sorted(r["guid"] for r in facts.collect()) == ["h"]


def test_flags_and_overlap(spark):
    rows = [
        {"guid": "both", "sugg_posted_date": "2025-01-01", "actioned_vod__c": "1.0", "dismissed_vod__c": "1"},
        {"guid": "complete", "sugg_posted_date": "2025-01-01", "marked_as_complete_vod__c": "1"},
        {"guid": "two", "sugg_posted_date": "2025-01-01", "actioned_vod__c": "2", "dismissed_vod__c": "x"},
    ]
    facts = fact_plan.clean_facts(versions(spark, rows), type_map(spark, ACTIONABLE_MAP))
    got = {r["guid"]: (r["is_accepted"], r["is_dismissed"], r["is_adhered"], r["is_executed"], r["is_ignored"])
           for r in facts.collect()}
    assert got == {"both": (1, 1, 1, 1, 0), "complete": (1, 0, 1, 0, 0), "two": (0, 0, 0, 0, 1)}
    kpi = kpis.kpi_overall(facts).collect()[0]
    assert kpi["acceptance_rate"] == pytest.approx(2 / 3)
    assert kpi["adherence_due_to_acceptance"] == 1.0


FACT_SCHEMA = ("guid string, country string, medicine string, sugg_name string, sugg_posted_date timestamp_ntz, "
               "is_accepted int, is_dismissed int, is_adhered int, is_executed int, is_ignored int, "
               "dismissal_reason_clean string, hcp_id string, rep_id string, salesforce_sk string")


def test_empty_facts_give_one_overall_row_and_a_flat_funnel(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    row = kpis.kpi_overall(empty).collect()[0]
    assert row["total_suggestions"] == 0 and row["accept_count"] == 0 and row["adherence_rate"] is None
    stages = [(r["count"], r["pct_of_total"], r["drop_off_pct"]) for r in kpis.funnel(empty).orderBy("stage_order").collect()]
    assert stages == [(0, 1.0, 0.0), (0, 0.0, 0.0), (0, 0.0, 0.0), (0, 0.0, 0.0)]


def test_cube_matches_single_cuts(spark):
    import datetime as dt

    rows = [
        ("g1", "GB", "A", "CEI_x", dt.datetime(2025, 1, 3), 1, 0, 1, 1, 0, None, None, None, None),
        ("g2", "GB", None, "CEI_y", dt.datetime(2025, 2, 3), 0, 1, 1, 0, 0, "r", None, None, None),
        ("g3", None, "A", None, None, 0, 0, 0, 0, 1, None, None, None, None),
        ("g4", "FR", "B", "uc", dt.datetime(2025, 1, 9), 1, 1, 1, 0, 0, "r", None, None, None),
    ]
    facts = kpis.with_cut_keys(spark.createDataFrame(rows, FACT_SCHEMA))
    cube = kpis.kpi_cube(facts)
    for cut, keys in kpis.CUTS.items():
        single = kpis.kpi_by(facts, list(keys)) if keys else kpis.kpi_overall(facts)
        want = sorted(map(tuple, single.collect()), key=str)
        got = sorted(map(tuple, kpis.cut_of(cube, cut).collect()), key=str)
        assert got == want, cut


def monthly(spark, values):
    rows = [(f"2025-{i + 1:02d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "month string, adherence_rate double")


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.5, 0.6, 0.7, 0.9], ("critical", "spike")),
        ([0.5, 0.6, 0.7, 0.77], ("warning", "spike")),
        ([0.5, 0.6, 0.7, 0.65], None),
        ([0.6, 0.6, 0.6, 0.9], None),
        ([0.5, 0.9], None),
        ([0.5, 0.6, 0.7, None], None),
    ],
)
def test_zscore_vectors(spark, values, expected):
    out = anomalies.zscore(monthly(spark, values), ["adherence_rate"]).collect()
    got = (out[0]["severity"], out[0]["direction"]) if out else None
    assert got == expected


def test_zscore_explanation_text(spark):
    row = anomalies.zscore(monthly(spark, [0.5, 0.6, 0.7, 0.9]), ["adherence_rate"]).collect()[0]
    assert row["explanation"] == (
        "adherence_rate for overall in 2025-04: 90.0% (spike of 50% vs historical avg 60.0%). Z-score: +3.0"
    )
    assert row["current_value"] == 0.9 and row["reference_value"] == 0.6


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([("A", 0.5), ("B", 0.4999), ("C", None)], "country string, adherence_rate double")
    out = anomalies.thresholds(df, "country", [ThresholdRule("adherence_rate", 0.5, "min")]).collect()
    assert [(r["dimension"], r["direction"]) for r in out] == [("B", "drop")]
    assert out[0]["explanation"] == "adherence_rate for B: 50.0% is below the minimum threshold of 50.0%"


KMU_SCHEMA = "medicine string, sugg_name string, total_suggestions bigint, acceptance_rate_total double, dismissal_rate_total double, no_action_rate double"


def test_callouts_flags_and_strong(spark):
    rows = [("M", "bad", 10, 0.4, 0.3, 0.3), ("M", "great", 50, 0.80, 0.20, 0.0), ("M", "fine", 60, 0.6, 0.1, 0.1)]
    kmu = spark.createDataFrame(rows, KMU_SCHEMA)
    call = usecases.callouts(usecases.ranking_pages(kmu)).orderBy("seq").collect()
    assert [(r["use_case"], r["metric"]) for r in call] == [
        ("bad", "acceptance rate"), ("bad", "dismissal rate"), ("bad", "no action rate")]
    flagged = usecases.flagged(kmu).collect()
    assert [(r["usecase"], r["metric"]) for r in flagged] == [("bad", "low acceptance")]
    strong = usecases.strong(kmu).collect()
    assert [(r["usecase"], r["tier"]) for r in strong] == [("great", "very good")]


def test_pages_of_eight(spark):
    rows = [("M", f"uc{i:02d}", 100 - i, 0.6, 0.1, 0.1) for i in range(10)]
    pages = usecases.ranking_pages(spark.createDataFrame(rows, KMU_SCHEMA), UsecaseRules()).collect()
    assert {r["sugg_name"]: r["page"] for r in pages}["uc08"] == 2
    assert max(r["uc_rank"] for r in pages) == 10


def test_churn_law(spark):
    rows = [
        {"guid": "a", "sugg_posted_date": "1"},
        {"guid": "a", "sugg_posted_date": "1"},
        {"guid": "a", "sugg_posted_date": "2"},
        {"guid": None, "sugg_posted_date": "3"},
        {"guid": "a", "sugg_posted_date": "1", "generated_date": "2025-01-02"},
        {"guid": "b", "sugg_posted_date": "1", "generated_date": "2025-01-02"},
    ]
    df = versions(spark, rows).drop("_order_file", "_order_row")
    got = {str(r["generated_date"]): (r["rows"], r["repeats"], r["new_guids"], r["later_versions"])
           for r in churn.version_churn(df).collect()}
    assert got == {"2025-01-01": (4, 1, 1, 1), "2025-01-02": (2, 0, 1, 1)}


def test_default_rules_are_the_documented_ones():
    rules = AnomalyRules()
    assert [r.metric for r in rules.market_thresholds] == ["adherence_rate", "no_action_rate", "dismissal_rate_total"]
    assert rules.market_thresholds[2].severity == "critical"


def test_type_join_keeps_unkeyed_rows(spark):
    from uptake.operators.suggestion_types import attach_types

    rows = [{"guid": g, "sugg_posted_date": "2025-01-01", "metric_group_sk": k}
            for g, k in [("a", "1"), ("b", " 2 "), ("c", ""), ("d", "nan"), ("e", None), ("f", "9")]]
    tmap = dedup_type_map(type_map(spark, ACTIONABLE_MAP))
    typed = attach_types(versions(spark, rows), tmap)
    want = {"a": "Schedule a Call", "b": "Alert", "c": None, "d": None, "e": None, "f": None}
    for df in (typed, attach_types(versions(spark, rows), tmap.hint("merge"))):
        assert {r["guid"]: r["suggestion_type"] for r in df.collect()} == want
        assert df.count() == 6
