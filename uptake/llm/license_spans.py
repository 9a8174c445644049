"""License notices found by diagonal voting on word runs.

All runs of ``k`` words of all texts are joined to the runs of short templates.
Hits on one diagonal (place in the text minus place in the template) belong
together; neighbouring diagonals are merged, so a notice with a word more or
less still counts as one span. Each span is then verified: the share of template runs
that follow each other in order decides.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.rows import ascii_lower, split_words

#: ASCII letters in lower case, digits, and everything outside ASCII make up words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """``text`` in lower case stands for ``label``; ``exact`` ones must occur word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "this work is licensed under the gnu general public license version 3"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
)


def _template_runs(spark: SparkSession, templates: tuple[Template, ...], k: int) -> DataFrame:
    rows = [
        (no, t.label, t.exact, len(t.text.split()) - k + 1, at, " ".join(t.text.split()[at : at + k]))
        for no, t in enumerate(templates)
        for at in range(len(t.text.split()) - k + 1)
    ]
    schema = "template int, label string, exact boolean, runs int, template_at int, template_run string"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("template_run"))


def license_spans(
    docs: DataFrame,
    templates: tuple[Template, ...] = PHRASES + NOTICES,
    k: int = 2,
    drift: int = 2,
    least: float = 0.7,
) -> DataFrame:
    """One row per document: its ``n_words`` and ``spans`` (label, exact, first, last, score).

    Words are compared with A-Z in lower case; ``first`` and ``last`` are word
    places from 0. ``least`` is the share of a template's runs that a span of an
    inexact template holds in their order, each counted once; exact ones hold all in one piece. Diagonals up to
    ``drift`` words apart are merged. Documents without spans, and null or empty
    texts, have an empty list. The templates are a short list that the caller
    writes, so their runs are sent to every executor. Columns other than
    ``doc_id`` and ``text`` are ignored; repeated ids stay separate rows.
    """
    known = _template_runs(docs.sparkSession, templates, k)
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        split_words(ascii_lower(F.col("text")), SEPARATORS).alias("words"),
    )
    run = lambda i: F.concat_ws(" ", *[F.get("words", (i + j).cast("int")) for j in range(k)])
    places = F.transform(F.sequence(F.lit(0), F.size("words") - k), lambda i: F.struct(i.alias("at"), run(i).alias("run")))
    # The first element stands for the document itself and carries its length.
    itself = F.array(F.struct(F.size("words").alias("at"), F.lit(None).cast("string").alias("run")))
    runs = words.select("row", "doc_id", F.when(F.size("words") < k, itself).otherwise(F.concat(itself, places)).alias("runs"))
    hits = (
        runs.select("row", "doc_id", F.inline("runs"))
        .join(F.broadcast(known), (F.xxhash64("run") == F.col("hash")) & (F.col("run") == F.col("template_run")), "left")
        .where("run IS NULL OR template IS NOT NULL")
    )
    diagonals = hits.groupBy("row", "doc_id", "template", "label", "exact", "runs", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.count("template").alias("votes"), F.collect_list(F.struct("at", "template_at")).alias("hits")
    )
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order)
    begins = F.col("exact") | F.coalesce(apart > drift, F.lit(True))
    spans = (
        diagonals.withColumn("span", F.sum(begins.cast("int")).over(in_order))
        .groupBy("row", "doc_id", "template", "label", "exact", "runs", "span")
        .agg(F.max("votes").alias("votes"), F.flatten(F.collect_list("hits")).alias("hits"))
        .withColumn("share", F.when(F.col("exact"), F.col("votes")).otherwise(F.size(F.array_distinct("hits.template_at"))) / F.col("runs"))
        .where("template IS NULL OR share >= IF(exact, 1.0, %s)" % least)
        .withColumn("held", _verified(drift)("hits.at", "hits.template_at"))
        .select("*", "held.first", "held.last", (F.col("held.runs") / F.col("runs")).alias("score"))
        .where("template IS NULL OR score >= IF(exact, 1.0, %s)" % least)
    )
    found = F.struct("label", "exact", F.col("first").cast("long").alias("first"), (F.col("last") + k - 1).cast("long").alias("last"), "score")
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("last"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("template").isNotNull(), found))).alias("spans"),
    ).drop("row")


def longest_chain(places: list[int], template_places: list[int], drift: int) -> tuple[int, int, int]:
    """Most template runs that follow each other in the text, and the first and last of their places.

    From one run to the next, the text may have up to ``drift`` words more or fewer than the template.
    """
    ends: dict[int, tuple[int, int, int]] = {}
    best = (0, 0, 0)
    for at, place in sorted(zip(places, template_places)):
        chain = (1, at, at)
        for before, (runs, first, last) in ends.items():
            if before < place and last < at and abs((at - place) - (last - before)) <= drift and runs >= chain[0]:
                chain = (runs + 1, first, at)
        ends[place] = chain
        best = max(best, chain, key=lambda c: c[0])
    return best


def _verified(drift: int):
    @F.pandas_udf("runs int, first int, last int")
    def verified(places: pd.Series, template_places: pd.Series) -> pd.DataFrame:
        # The row that stands for the document itself has a null template place, its length in front.
        found = [(0, int(p[0]), int(p[0])) if pd.isna(t[0]) else longest_chain(p.tolist(), t.tolist(), drift) for p, t in zip(places, template_places)]
        return pd.DataFrame(found, columns=["runs", "first", "last"])

    return verified


def license_summary(spans: DataFrame) -> DataFrame:
    """Per document: counts and places of the exact phrases, all labels, and the best score."""
    exact = F.filter("spans", lambda s: s["exact"])
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    return spans.select(
        "doc_id", "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first"])).alias("last_word"),
        names(exact).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
