"""Near-duplicate documents from bottom-k sketches of word shingles.

One hash function gives each distinct shingle set its ``k`` smallest hashes.
Inverted lists of those values propose pairs, an estimate on the union's
sketch thins them, and the full sets decide. Exact copies are folded into one
set first, so a group of copies costs one sketch.

Large groups of edited copies never become all pairs. The members of each list
are first compared with one hub, the text with the fewest shingles of its own.
Only pairs that are then still in different components, and that what they share
with their hub lets reach the threshold at all, go on to the estimate.
"""

from __future__ import annotations

from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.llm.rows import ROW, per_text, staged, with_row_key
from uptake.operators.components import connected_components

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_PRINT = T.StructType().add("n", T.LongType()).add("print", T.BinaryType()).add("sketch", T.ArrayType(T.LongType()))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; see `near_duplicates`."""
    found = (text or "").encode().lower().split()  # on bytes, both act on ASCII only
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    count = len(found) - width + 1
    rolled = np.full(count, width, np.uint64)
    for i in range(width):
        rolled = rolled * _FACTOR + hashes[i : i + count]
        rolled ^= rolled >> _SHIFT
    return np.unique((rolled * _FACTOR).view(np.int64))


def least_overlap(size: int, similarity: float, miss: float = 1e-7) -> int:
    """Values that two sketches of ``size`` share, but for a chance of ``miss``, at this similarity."""
    below = 0.0
    for shared in range(size + 1):
        below += comb(size, shared) * similarity**shared * (1 - similarity) ** (size - shared)
        if below > miss:
            return max(1, shared)
    return size


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, size: int = 32) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Text is compared with A-Z in lower case and split at ASCII white space.
    A text of fewer than ``words`` words is one shingle. Null and blank texts
    have no shingles and stay alone. Returns one row per input row: the row
    key, ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by
    links; null if all ids there are null), ``kept`` (the id is that smallest
    one) and ``stays`` (true for exactly one row of each component, even where
    ids repeat). Other columns of ``docs`` are ignored.
    """
    need = least_overlap(size, percent / 100)
    docs = with_row_key(docs).select(*ROW, "doc_id", "text")
    prints = staged(per_text(docs, _printer(words, size), "p", _PRINT).select(*ROW, "doc_id", "p.*"), "prints")

    sets = staged(
        prints.where("n > 0")
        .groupBy("print")
        .agg(F.min(F.struct(*ROW)).alias("row"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
        .withColumn("no", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    index = staged(_inverted(sets, need, percent), "index")
    compared = docs.join(sets.join(index, "no", "left_semi").select("no", "n", "row.*"), list(ROW)).select("no", "n", "text")
    full = staged(per_text(compared, lambda text: shingle_set(text, words), "shingles", T.ArrayType(T.LongType())), "full-sets")
    links = staged(_links(index, sets, full, percent, size, need), "links")
    roots = sets.join(connected_components(links), F.col("no") == F.col("node"), "left")
    return _per_row(prints, roots.select("print", F.coalesce("root", "no").alias("root")))


def _printer(words: int, size: int):
    def describe(text: str | None) -> dict:
        shingles = shingle_set(text, words)
        # A list of its own: a slice would keep all shingles in memory.
        return {"n": len(shingles), "print": xxhash.xxh3_128_digest(shingles.tobytes()), "sketch": shingles[:size].tolist()}

    return describe


def _inverted(sets: DataFrame, need: int, percent: int) -> DataFrame:
    """The retained values by which each set is looked up: its rarest ones.

    Similar sets share ``need`` values or more, so at least one common value is
    left when each drops its ``need - 1`` most frequent ones. Sets that share
    fewer values with any others have no partner and drop out here.
    """
    values = sets.select("no", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    least = F.least(F.lit(need), F.ceil(F.col("n") * percent / 100))
    return (
        values.join(shared, "value")
        .groupBy("no", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("values"))
        .withColumn("spare", (F.size("values") - least + 1).cast("int"))
        .where("spare > 0")
        .select("no", F.slice("values.value", F.lit(1), F.col("spare")).alias("values"))
    )


def _reaches(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _links(index: DataFrame, sets: DataFrame, full: DataFrame, percent: int, size: int, need: int) -> DataFrame:
    """Pairs (a, b) of similar sets that connect every component."""
    own = (
        full.select("no", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("sets"), F.min("no").alias("no"))
        .where("sets = 1").groupBy("no").agg(F.count("*").alias("own"))
    )
    nodes = full.select("no", "n").join(own, "no", "left").na.fill(0, ["own"])
    lists = index.select("no", F.explode("values").alias("value")).join(nodes, "no")
    hubs = lists.groupBy("value").agg(F.min(F.struct("own", "no", "n")).alias("h"))
    members = (
        lists.join(hubs.select("value", F.col("h.no").alias("hub"), F.col("h.n").alias("hub_n")), "value")
        .where("no != hub").select("no", "n", "own", "hub", "hub_n").distinct()
    )
    side = lambda df, column, name: df.select(F.col("no").alias(name), F.col(column).alias(f"{column}_{name}"))
    both = lambda a, b: F.size(F.array_intersect(f"shingles_{a}", f"shingles_{b}"))
    near = staged(
        members.join(full.select("no", F.col("shingles").alias("shingles_no")), "no").join(side(full, "shingles", "hub"), "hub")
        .select("no", "n", "own", "hub", "hub_n", both("no", "hub").alias("common")),
        "near-hubs",
    )
    first = near.where(_reaches(F.col("common"), F.col("n"), F.col("hub_n"), percent)).select(
        F.least("no", "hub").alias("a"), F.greatest("no", "hub").alias("b")
    ).distinct()

    placed = near.join(connected_components(first), F.col("no") == F.col("node"), "left")
    placed = staged(
        placed.select(
            "hub", "no", "n", "common", (F.col("n") - F.col("own") - F.col("common")).alias("other"),
            F.coalesce("root", "no").alias("root"),
        ),
        "placed",
    )
    # Two texts share at most what both share with their hub, and as much again as neither has alone.
    most = F.least("x.common", "y.common") + F.greatest(F.lit(0), F.least("x.other", "y.other"))
    rest = (
        placed.alias("x").join(placed.alias("y"), "hub")
        .where((F.col("x.root") < F.col("y.root")) & _reaches(most, F.col("x.n"), F.col("y.n"), percent))
        .select(F.least("x.no", "y.no").alias("a"), F.greatest("x.no", "y.no").alias("b")).distinct()
    )
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size)
    overlap = F.size(F.array_intersect(F.array_intersect(union, F.col("sketch_a")), F.col("sketch_b")))
    likely = (
        rest.join(side(sets, "sketch", "a"), "a").join(side(sets, "sketch", "b"), "b")
        .where((F.size(union) < size) | (overlap >= need)).select("a", "b")
    )
    sure = (
        likely.join(side(full, "shingles", "a"), "a").join(side(full, "shingles", "b"), "b")
        .where(_reaches(both("a", "b"), F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b")
    )
    return first.unionByName(sure)


def _per_row(prints: DataFrame, roots: DataFrame) -> DataFrame:
    place = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW)
    groups = prints.where("n > 0").groupBy("print").agg(F.min("doc_id").alias("id"), F.min(place).alias("first"))
    groups = staged(groups.join(roots, "print"), "groups")
    whole = groups.groupBy("root").agg(F.min("id").alias("component_id"), F.min("first").alias("first"))
    named = groups.select("print", "root").join(whole, "root").select("print", "component_id", "first")
    linked = prints.where("n > 0").join(named, "print").withColumn("stays", place == F.col("first"))
    alone = prints.where("n = 0").withColumns({"component_id": F.col("doc_id"), "stays": F.lit(True)})
    columns = [*ROW, "doc_id", F.col("n").alias("n_shingles"), "component_id",
               F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "stays"]
    return linked.select(*columns).unionByName(alone.select(*columns))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, columns unchanged."""
    keyed = with_row_key(docs)
    gone = near_duplicates(keyed, percent).where(~F.col("stays")).select(*ROW)
    return keyed.join(gone, list(ROW), "left_anti").select(*docs.columns)
