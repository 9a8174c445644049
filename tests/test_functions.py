"""Column expressions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uptake.functions import contacts, dates, flags, labels, text
from uptake.operators import responses


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_only_at_the_ends(spark):
    got = apply(spark, ["  x\t", " a b　", "   ", None, "\x1cz "], text.strip_ws)
    assert got == ["x", "a b", "", None, "z"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2025-01-20", dt.datetime(2025, 1, 20)),
        ("01/20/2025", dt.datetime(2025, 1, 20)),
        ("20.01.2025", dt.datetime(2025, 1, 20)),
        ("2025-01-20 10:11:12", dt.datetime(2025, 1, 20, 10, 11, 12)),
        ("01/20/2025 10:11:12", dt.datetime(2025, 1, 20, 10, 11, 12)),
        ("20.01.2025 23:59:59", dt.datetime(2025, 1, 20, 23, 59, 59)),
        ("2025-01-20T10:11:12+01:00", dt.datetime(2025, 1, 20, 10, 11, 12)),
        ("2025-01-20T10:11:12-0500", dt.datetime(2025, 1, 20, 10, 11, 12)),
        ("  2025-01-20\t", dt.datetime(2025, 1, 20)),
        ("", None),
        ("nan", None),
        ("None", None),
        ("TBD", None),
        ("2025-02-30", None),
        ("13/01/2025", None),
        ("2025-1-2", None),
        ("01/20.2025", None),
        ("2025-01-20T10:11:12", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, raw, expected):
    assert apply(spark, [raw], dates.parse_timestamp) == [expected]


def test_flags_coerce_and_truncate(spark):
    raw = ["1", "1.0", "1.9", "2", "x", None, "", "0.0", " 1 ", "-1.5", "1e0"]
    assert apply(spark, raw, flags.coerce_flag) == [1, 1, 1, 2, 0, 0, 0, 0, 1, -1, 1]


def test_reason_cleaning(spark):
    raw = ["1. Busy..", " 1. Busy", "2. ", "12. Déjà vu.", "no number", None, "3.Tight"]
    assert apply(spark, raw, labels.clean_reason) == ["Busy", "1. Busy", None, "Déjà vu", "no number", None, "Tight"]


def test_reason_cleaning_keeps_empty_when_asked(spark):
    assert apply(spark, ["2. "], lambda c: labels.clean_reason(c, empty_as_null=False)) == [""]


def test_split_product(spark):
    df = one_col(spark, ["GB_X_Y", "GB", None, "gb_x", "GB_"])
    country, medicine = labels.split_product("v")
    got = [tuple(r) for r in df.select(country, medicine).collect()]
    assert got == [("GB", "X_Y"), ("GB", None), (None, None), ("gb", "x"), ("GB", "")]


def test_fold_usecase_and_customer_type(spark):
    assert apply(spark, ["CEI_x", "CEI", "cei_x", None], labels.fold_usecase) == ["CEI", "CEI", "cei_x", None]
    assert apply(spark, ["ORG1HCO", "ORG1hco", None, "HCP1"], labels.customer_type) == ["HCO", "HCP", "HCP", "HCP"]


def test_band_counts_inclusive_lower_bounds(spark):
    got = apply(spark, [0.30, 0.31, 0.51, 0.71, None], lambda c: labels.band(c, (0.31, 0.51, 0.71)), "double")
    assert got == [0, 1, 2, 3, None]


def test_percent_compact(spark):
    got = apply(spark, [0.582, 0.5827, 0.5, 0.0, 1.0, 0.036], text.percent_compact, "double")
    assert got == ["58.2", "58.3", "50", "0", "100", "3.6"]


def test_python_style_rounding_uses_the_binary_value(spark):
    # 0.15 is stored just below 0.15 and 0.125 exactly: half-to-even on the binary value.
    assert apply(spark, [0.15, 0.125, 0.01875], lambda c: text.py_round(c, 1), "double")[0] == 0.1
    assert apply(spark, [0.125], lambda c: text.py_round(c, 2), "double") == [0.12]
    assert apply(spark, [0.01875], lambda c: text.py_round(c, 4), "double") == [0.0187]
    assert apply(spark, [0.4832, None], lambda c: text.percent(c, 1), "double") == ["48.3%", None]


def test_ellipsis_counts_code_points(spark):
    long = "é" * 60
    got = apply(spark, [long, "short"], lambda c: text.ellipsis(c, 50))
    assert got == ["é" * 47 + "...", "short"]


def test_split_cc(spark):
    raw = ["ops@one.example;  lead@two.example", "ops@one.example; <TBD>, ,lead@two.example", " <TBD> ", " ", None]
    got = apply(spark, raw, contacts.split_cc)
    assert got == [["ops@one.example", "lead@two.example"], ["ops@one.example", "<TBD>", "lead@two.example"], [], [], []]


def test_is_resolved(spark):
    raw = ["owner@mail.example", "<TBD>", "", "no-at-sign.mail.example", "first last@mail.example", None]
    assert apply(spark, raw, contacts.is_resolved) == [True, False, False, False, False, False]


def test_normalise_code(spark):
    assert apply(spark, ["﻿GB", " fr ", "gb"], contacts.normalise_code) == ["GB", "FR", "GB"]


# Made-up model responses for the test, including deliberately broken ones.
RESPONSES = [
    ("r1", "  padded text  ", 0),
    ("r2", None, 0),
    ("r3", "⚠ Service unavailable", 0),
    ("r4", "   ⚠ quota", 0),
    ("r5", "   ", 0),
]


def test_screening(spark):
    df = spark.createDataFrame(RESPONSES, "key string, text string, expected int")
    got = {r["key"]: (r["status"], r["clean"]) for r in responses.screen(df).collect()}
    assert got == {
        "r1": ("ok", "padded text"),
        "r2": ("error", None),
        "r3": ("error", None),
        "r4": ("error", None),
        "r5": ("ok", ""),
    }


# Made-up call-out responses for the test.
CALLOUT_RESPONSES = [
    ("callouts|a|1", 'Here: ["x", "y"] done', 2),
    ("callouts|a|2", '```json\n["one", "two", "three"]\n```', 3),
    ("callouts|a|3", '["only", "two"]', 3),
    ("callouts|a|4", '["one", "two"', 2),
    ("callouts|a|5", "[one, two, three]", 3),
    ("callouts|a|6", "[]", 0),
    ("callouts|a|7", '[42, true, " padded "]', 3),
    ("callouts|a|8", None, 1),
    ("callouts|a|9", "['single', 'quotes']", 2),
    ("summary|GB", "[]", 0),
]


def test_reason_extraction(spark):
    df = spark.createDataFrame(CALLOUT_RESPONSES, "key string, text string, expected int")
    got = {r["key"]: (r["status"], r["reasons"]) for r in responses.extract_reasons(df).collect()}
    assert got == {
        "callouts|a|1": ("ok", ["x", "y"]),
        "callouts|a|2": ("ok", ["one", "two", "three"]),
        "callouts|a|3": ("wrong_length", None),
        "callouts|a|4": ("no_array", None),
        "callouts|a|5": ("bad_json", None),
        "callouts|a|6": ("ok", []),
        "callouts|a|7": ("ok", ["42", "true", "padded"]),
        "callouts|a|8": ("error", None),
        "callouts|a|9": ("bad_json", None),
    }


def test_reasons_keep_numbers_and_refuse_text_after_the_array(spark):
    # Made-up responses, one deliberately not valid JSON.
    rows = [("callouts|z|1", 'see [1.50, "a, 2.0", -3e2, true]', 4), ("callouts|z|2", '["a"] or ["b"]', 1)]
    got = responses.extract_reasons(spark.createDataFrame(rows, "key string, text string, expected int")).collect()
    assert {r.key: (r.status, r.reasons) for r in got} == {
        "callouts|z|1": ("ok", ["1.50", "a, 2.0", "-3e2", "true"]), "callouts|z|2": ("bad_json", None),
    }


def test_text_cleaning(spark):
    raw = ["**bold text**", "**across\nlines** tail", "Rep\\_and\\_digital\\_1", "\\[note\\]", None, "  a**b  "]
    got = apply(spark, raw, responses.clean_text)
    assert got == ["bold text", "across\nlines tail", "Rep_and_digital_1", "[note]", None, "a**b"]


def test_report_number_text_matches_python_formatting(spark):
    values = sorted({a / b for b in range(1, 120) for a in range(0, b + 1)}) + [0.0125, 0.01875, 2.675, 1234.5, -0.05]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = df.select(
        "v", text.percent("v", 1).alias("p"), text.fixed("v", 0).alias("f0"),
        text.py_round("v", 4).alias("r4"), text.signed("v", 1).alias("s"),
    ).collect()
    for r in rows:
        v = r["v"]
        assert (r["p"], r["f0"], r["r4"], r["s"]) == (f"{v:.1%}", f"{v:.0f}", round(v, 4), f"{v:+.1f}"), v


def test_period_label(spark):
    df = spark.createDataFrame([("2025-01-05", "12/31/2025"), ("2025-03-01", "TBD")], "a string, b string")
    short = [r[0] for r in df.select(dates.period_label("a", "b")).collect()]
    long = [r[0] for r in df.select(dates.period_label("a", "b", long_months=True)).collect()]
    assert short == ["Jan 2025 - Dec 2025", "Mar 2025 - TBD"]
    assert long == ["January 2025 - December 2025", "March 2025 - TBD"]
