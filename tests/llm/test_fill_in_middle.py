"""Filling in the middle, against plain slicing."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest

from uptake.llm import fill_in_middle as fim

TEXTS = ["", "a", "naïve 日本語 \U0001f600!", "<P>", "a < b <S b>", "x" * 50, "line\r\nline \n", "<", "tail<S", None]


def plain_version(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_exactly(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(300)] + [(None, "no id", "x"), (7, "again", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    out = fim.rearranged(docs)
    got = out.withColumn("back", fim.restored("output", "form")).collect()
    place = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = [(i, *plain_version(i, t), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=place) == sorted(want, key=place)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fim.rearranged(docs.where("false")).count() == 0


@pytest.mark.parametrize("block", [1, 5, 64])
def test_long_texts_are_cut_in_blocks(monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", max(block, 4))
    texts = [t or "" for t in TEXTS] + ["é日\U0001f600a" * 40]
    first = [len(t) // 3 for t in texts]
    second = [len(t) // 2 for t in texts]
    # A slice of a longer array, as Arrow hands batches over.
    array = pa.array(["before", *texts, "after"]).slice(1, len(texts))
    got = [p.to_pylist() for p in fim.parts(array, pa.array(first), pa.array(second))]
    cut = list(zip(texts, first, second))
    assert got == [[t[:a] for t, a, _ in cut], [t[a:b] for t, a, b in cut], [t[b:] for t, _, b in cut]]


def test_a_text_of_megabytes():
    text = "añ日\U0001f600" * 1_500_000
    prefix, middle, suffix = (p[0].as_py() for p in fim.parts(pa.array([text]), pa.array([1_000_001]), pa.array([5_999_999])))
    assert (prefix, middle, suffix) == (text[:1_000_001], text[1_000_001:5_999_999], text[5_999_999:])
