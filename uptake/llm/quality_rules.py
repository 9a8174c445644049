"""Quality rules: text statistics and decision lists learned over them.

The statistics are Spark expressions over whole texts. Sequential covering
grows threshold conjunctions that pick out low-quality rows, prunes each on
rows that it was not grown on, and turns the list into one ``CASE WHEN``.
"""

from __future__ import annotations

import string
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.rows import BLANKS, split_words

SYMBOLS = "#*$%&|<>"
FEATURES = (
    "n_words", "word_length", "symbol_share", "capital_share", "exclamation_share",
    "repeat_share", "dup_line_share", "distinct_share",
)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), window: int = 5) -> DataFrame:
    """``keys``, counts and shares that describe each text; a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``word_chars``
    are the code points in them, ``n_symbols`` the characters of ``SYMBOLS``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in ``window``-word runs that occur twice or
    more. Shares of an empty text are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    removed = lambda characters: F.length("t") - F.length(F.translate("t", characters, ""))
    lines = F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    # One projection for each array, so that none is computed again for every element.
    found = docs.select(*keys, text.alias("t")).select(*keys, "t", split_words(F.col("t")).alias("words"), lines.alias("lines"))
    found = found.select(
        *keys,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("t", BLANKS, "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        removed(string.ascii_uppercase).alias("capitals"),
        removed("!").alias("exclamations"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - window),
        lambda i: F.xxhash64(*[F.get("words", (i + k).cast("int")) for k in range(window)]),
    )
    found = found.withColumn("distinct", F.size(F.array_distinct("words")))
    found = found.withColumn("runs", F.when(F.size("words") >= window, runs).otherwise(F.array().cast("array<bigint>")))
    in_order = F.array_sort(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    found = found.withColumn("runs", F.when(repeated, in_order)).withColumn("starts", _repeated("runs")).drop("runs")
    reach = F.transform("starts", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("starts", i + 1) - at, F.lit(window))))
    found = found.withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    statistics = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("capitals", "word_chars").alias("capital_share"),
        share("exclamations", "n_words").alias("exclamation_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("distinct", "n_words").alias("distinct_share"),
    )
    # Filters on the result stay above a generator. Below it, Spark would repeat all of the above for each mention.
    return found.select(*keys, F.inline_outer(F.array(statistics)))


def _repeated(runs: str) -> Column:
    """Sorted starts of the runs that equal a neighbour in sorted order."""
    same = lambda x, other: F.coalesce(x["run"] == other["run"], F.lit(False))
    twice = F.filter(runs, lambda x, i: same(x, F.get(runs, i - 1)) | same(x, F.get(runs, i + 1)))
    return F.array_sort(F.transform(twice, lambda x: x["at"]))


def base_failure() -> Column:
    """The fixed rule: fewer than 10 words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(
    docs: DataFrame, labels: DataFrame, rows: int = 20_000, precision: float = 0.95, most_rules: int = 12
) -> list[list[Condition]]:
    """Conjunctions that mark low quality, in order, from ``labels`` (doc_id, quality 0 or 1).

    The rules are fitted on at most ``rows`` labelled documents, chosen by a hash of
    their id. Rows with a null label or id, and those that fail the fixed rule,
    are left out. Without labels of both kinds there are no rules. A rule must
    reach ``precision`` on the rows it was grown on and on those it is pruned on.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = (
        text_statistics(chosen, ("doc_id", "quality")).select("doc_id", *FEATURES, "quality", base_failure().alias("failed"))
        .orderBy(F.xxhash64("doc_id"), *FEATURES).limit(rows).collect()
    )
    sample = [r for r in sample if not r.failed]
    return cover([r[1:-2] for r in sample], [r.quality == 0 for r in sample], precision, most_rules)


def cover(rows: list[tuple], bad: list[bool], precision: float = 0.95, most_rules: int = 12) -> list[list[Condition]]:
    """Sequential covering; sets of rows are the bits of integers."""
    grown_on = sum(1 << i for i in range(len(rows)) if i % 3)
    pruned_on = sum(1 << i for i in range(0, len(rows), 3))
    wrong = sum(1 << i for i, b in enumerate(bad) if b)
    tests = {}
    for k, feature in enumerate(FEATURES):
        values = sorted(r[k] for r in rows)
        steps = sorted({values[(len(values) - 1) * i // 64] for i in range(65)}) if values else []
        for cut in ((a + b) / 2 for a, b in zip(steps, steps[1:])):
            above = sum(1 << i for i, r in enumerate(rows) if r[k] > cut)
            tests[Condition(feature, True, float(cut))] = above
            tests[Condition(feature, False, float(cut))] = ~above & ((1 << len(rows)) - 1)

    def right(covered: int) -> float:
        return (covered & wrong).bit_count() / max(1, covered.bit_count())

    rules, left = [], (1 << len(rows)) - 1
    while len(rules) < most_rules and (left & wrong & grown_on):
        rule, covered = [], left
        while right(covered & grown_on) < 1 and len(rule) < 4:
            before = log(right(covered & grown_on))

            def gain(condition: Condition) -> float:
                """Information gained on the low-quality rows that stay covered."""
                stays = covered & tests[condition] & grown_on
                hits = (stays & wrong).bit_count()
                return hits * (log(right(stays)) - before) if hits else 0.0

            best = max(tests, key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            rule.append(best)
            covered &= tests[best]
        while len(rule) > 1:
            shorter = _covered(rule[:-1], tests, left)
            if right(shorter & pruned_on) < right(covered & pruned_on):
                break
            rule, covered = rule[:-1], shorter
        enough = (covered & wrong & grown_on).bit_count() >= 3
        if not rule or not enough or min(right(covered & grown_on), right(covered & pruned_on)) < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covered(rule: list[Condition], tests: dict[Condition, int], rows: int) -> int:
    for condition in rule:
        rows &= tests[condition]
    return rows


def keep(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered expression: false from the first rule that fits, else true."""
    verdict = F.when(base_failure(), False)
    for first, *others in rules:
        fits = first.column()
        for condition in others:
            fits &= condition.column()
        verdict = verdict.when(fits, False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, statistics, ``base_failed`` and ``kept`` of every document, by rules learned from ``labels``."""
    rules = learn_rules(docs, labels)
    return text_statistics(docs).withColumns({"base_failed": base_failure(), "kept": keep(rules)})


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns only."""
    rules = learn_rules(docs, labels)
    rows = docs.select(F.struct(*docs.columns).alias("_document"), "text")
    return text_statistics(rows, ("_document",)).where(keep(rules)).select("_document.*")
