"""Groups spelling variants of words: each rare word points at a frequent one that is one edit away.

Words are compared by pivotal bigrams. One edit spoils at most one of two disjoint
bigrams, so each word is looked up by its two rarest disjoint ones among the three
rarest bigrams, the prefix, of the others, at nearly the same place. One edit also leaves one
half of a word whole, so that must be equal too. What those find is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.llm.rows import sorted_join, staged

#: Letters of Latin-1 text, A-Z being in lower case already.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Characters from which on a text's words are not listed at once, and distinct words held by a task.
LONG_TEXT, HELD = 1 << 18, 100_000


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over the whole texts of ``docs``.

    Words are the longest runs of letters, A-Z in lower case. Shorter and rarer
    words than asked for are left out. Null and empty texts have none; repeated
    rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                lower = text.as_py().encode().lower().decode()  # on bytes, this acts on ASCII only
                found.update(LETTERS.findall(lower) if len(lower) < LONG_TEXT else (m[0] for m in LETTERS.finditer(lower)))
                if len(found) > HELD:
                    yield _table(found)
                    found.clear()
        yield _table(found)

    def _table(found: Counter[str]) -> pa.RecordBatch:
        words = [word for word in found if len(word) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    counts = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """The frequent form of every word, from ``words`` (``word``, ``n``), each word once and of four characters or more.

    Two words are near if one inserted, deleted or replaced character makes them
    equal. ``form`` is the near word with the greatest ``n``, ties to the first in
    code-point order, if it occurs at least ``factor`` times (2 or more) as often as the
    word; ``form_n`` is its ``n``. ``root`` is where the forms lead in the end, the
    word itself if it has no form. ``n_near`` counts the near words. Null words
    are left out.
    """
    words = staged(words.where("word IS NOT NULL").select("word", "n"), "words")
    pairs = staged(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = sorted_join(both, words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("b").alias("form"))).alias("best")
    )
    taken = -F.col("best.minus") >= factor * F.col("n")
    formed = staged(
        sorted_join(words, near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("best.form")).alias("form"), F.when(taken, -F.col("best.minus")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return sorted_join(formed, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a before b, of words that are one edit apart."""
    size = F.length("word")
    grams = words.select(
        "word", size.alias("size"), F.posexplode(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.substring("word", i, 2))).alias("at", "gram")
    )
    frequency = grams.groupBy("gram").agg(F.count("*").alias("uses"))
    by_rarity = F.sort_array(F.collect_list(F.struct("uses", "gram", "at")))
    ranked = sorted_join(grams, frequency, "gram").groupBy("word", "size").agg(by_rarity.alias("grams"))
    # The prefix holds every place of its last bigram, or an equal one elsewhere could be missed.
    last = F.element_at("grams", F.least(F.lit(3), F.size("grams")))
    ranked = ranked.withColumn("last", F.struct(last["uses"].alias("uses"), last["gram"].alias("gram")))
    prefix = F.filter("grams", lambda g: F.struct(g["uses"], g["gram"]) <= F.col("last"))
    ranked = staged(ranked.select("word", "size", "last", prefix.alias("prefix")), "ranked-words")

    index = _by_half(ranked.select("word", "size", "last", F.inline("prefix"), F.col("size").alias("other")))
    chosen = ranked.withColumn("pivots", _pivots("prefix.at", "prefix.uses"))
    pivots = chosen.select("word", "size", "last", F.inline(F.filter("prefix", lambda g: F.array_contains("pivots", g["at"]))))
    probes = _by_half(pivots.withColumn("other", F.explode(F.array(*[F.col("size") + i for i in (-1, 0, 1)]))))
    found = sorted_join(probes.alias("p"), index.alias("i"), "half").where("p.last <= i.last AND p.word != i.word AND abs(p.at - i.at) <= 1")
    pairs = found.select(F.least("p.word", "i.word").alias("a"), F.greatest("p.word", "i.word").alias("b"))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).distinct()


def _by_half(grams: DataFrame) -> DataFrame:
    """Two rows for each bigram of a word: ``half`` stands for the bigram and either half of a near word of ``other`` characters.

    One edit leaves one half whole, so the word begins or ends with it.
    """
    middle = F.floor(F.col("other") / 2).cast("int")
    begin = F.substring("word", F.lit(1), middle)
    end = F.substring("word", F.col("size") - F.col("other") + middle + 1, F.col("size"))
    halves = F.array(*[F.xxhash64("gram", "other", F.lit(side), text) for side, text in (("begin", begin), ("end", end))])
    return grams.select("word", "last", "at", F.explode(halves).alias("half"))


def pivots(places: list[int], uses: list[int]) -> list[int]:
    """The two places, at least two apart, whose bigrams are rarest together; all places if there is no such pair."""
    best, free, last = None, None, None
    for at, cost in sorted(zip(places, uses)):
        # ``free`` is the cheapest place that a bigram starting here doesn't touch.
        if last and last[1] < at - 1:
            free, last = min(filter(None, (free, last))), None
        if free and (best is None or free[0] + cost < best[0]):
            best = (free[0] + cost, free[1], at)
        if last:
            free, last = min(filter(None, (free, last))), (cost, at)
        else:
            last = (cost, at)
    return list(best[1:]) if best else list(places)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _pivots(places: pd.Series, uses: pd.Series) -> pd.Series:
    return pd.Series([pivots(p.tolist(), u.tolist()) for p, u in zip(places, uses)])


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``root`` until it has none of its own. Steps double in length each turn."""
    while True:
        links = staged(links, "roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = sorted_join(links, onward, "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return links
        links = further.select("word", F.coalesce("next", "root").alias("root"))
