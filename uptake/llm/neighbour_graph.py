"""Approximate nearest neighbours from a graph that links every vector to close ones.

The graph starts from exact neighbours within small blocks of vectors that lie on
the same side of random planes. NN-descent then mends it: all vectors that have
one neighbour in common are introduced to each other, and each keeps the closest it
has met. Every turn is a Spark join of neighbours of neighbours, written before the next.

A query walks the graph greedily: it looks up the neighbours of the closest vectors
found so far until none of those is left to look up. All this uses vectors of one
byte per component; the final ranking uses the exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.llm.rows import staged

#: Neighbours in order of distance; ``fresh`` ones haven't been introduced, or looked up, yet.
_NEAR = "array<struct<d:float,other:bigint,fresh:boolean>>"
_FOUND = "no long, other long, d float"
#: Vectors that are compared with each other to start the graph.
BLOCK = 512


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, degree: int = 30, width: int = 300, vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query row.

    Queries are the rows of ``vectors`` where ``is_query`` holds; all rows but the
    query's own are candidates. ``score`` is the exact Euclidean distance, ties go
    to the smaller ``vec_id``. Each vector has ``degree`` links, and a query keeps ``width``
    vectors in view; more of either find more of the true neighbours.

    Only vectors of the same length are compared. Rows with a null id, or a vector
    that is null, empty, zero or holds null or non-finite components, take no part. Equal
    vectors share one place in the graph, however many there are, and an id
    that repeats with the same vector counts once. Other columns are ignored.
    """
    rows = vectors.where(usable(vector) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col(vector).alias("vector"), is_query.alias("asks"))
    nodes = staged(_nodes(rows, k + 1), "nodes")
    graph = neighbour_graph(nodes.select("no", "code", "scale"), degree)
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    queries = staged(asked.join(nodes.select("no", "code", "scale", "vector"), "vector"), "queries")
    seen = search(graph, queries.select("no", "code", "scale").distinct(), width)

    # Distances between coded vectors are close enough to leave the true order to a few times k.
    close = seen.select("no", F.explode(F.slice("near.other", 1, 4 * k)).alias("other"))
    found = close.join(nodes.select(F.col("no").alias("other"), F.col("vector").alias("found"), "ids"), "other")
    squares = F.zip_with("vector", "found", lambda a, b: F.pow(a.cast("double") - b.cast("double"), F.lit(2.0)))
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    scored = queries.select("query_id", "no", "vector").join(found, "no").select("query_id", "ids", score.alias("score"))
    scored = scored.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def neighbour_graph(nodes: DataFrame, degree: int = 30, turns: int = 12, settled: float = 0.1) -> DataFrame:
    """``nodes`` (``no``, ``code``, ``scale``) with ``near``, up to ``degree`` close others in order of distance.

    Turns end when a smaller share of links than ``settled`` is new.
    """
    start = [_block_neighbours(nodes, degree, seed) for seed in (1, 2)]
    graph = nodes.withColumn("near", F.array().cast(_NEAR))
    graph = staged(_closest(graph, start[0].unionByName(start[1]), degree), "graph")
    for turn in range(turns):
        fresh, links = graph.agg(F.sum(F.size(F.filter("near", lambda x: x["fresh"]))), F.sum(F.size("near"))).first()
        if not links or fresh <= settled * links:
            break
        known = F.transform("near", lambda x: F.struct(x["d"].alias("d"), x["other"].alias("other"), F.lit(False).alias("fresh")))
        graph = staged(_closest(graph.withColumn("near", known), _introduced(graph, degree, turn), degree), "graph")
    return graph


def search(graph: DataFrame, queries: DataFrame, width: int = 300) -> DataFrame:
    """``queries``, which are nodes of ``graph``, with ``near``, the ``width`` closest nodes found from there."""
    codes = graph.select(F.col("no").alias("other"), F.col("code").alias("other_code"), F.col("scale").alias("other_scale"))
    itself = F.array(F.struct(F.lit(0.0), F.col("no"), F.lit(True))).cast(_NEAR)
    views = queries.select("no", "code", "scale", itself.alias("near"))
    while True:
        ahead = F.slice(F.filter("near", lambda x: x["fresh"]), 1, max(1, width // 4))
        views = staged(views.withColumn("ahead", ahead["other"]), "views")
        if views.where(F.size("ahead") > 0).isEmpty():
            return views
        steps = views.select("no", "code", "scale", _reach(width).alias("reach"), F.explode("ahead").alias("via"))
        steps = steps.join(graph.select(F.col("no").alias("via"), F.col("near.other").alias("next")), "via")
        met = steps.select("no", "code", "scale", "reach", F.explode("next").alias("other")).distinct().join(codes, "other")
        found = met.withColumn("d", _distance("code", "scale", "other_code", "other_scale")).where("d < reach")
        looked_up = F.transform("near", lambda x: F.struct(
            x["d"].alias("d"), x["other"].alias("other"), (x["fresh"] & ~F.array_contains("ahead", x["other"])).alias("fresh")))
        views = _closest(views.withColumn("near", looked_up).drop("ahead"), found.select("no", "other", "d"), width)


def different_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """One row per different ``vector``, with the smallest ``ids`` of its ids; a large group of copies costs no more."""
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.select("vector", "vec_id", place.alias("place")).where(F.col("place") <= ids)
    return first.groupBy("vector").agg(F.collect_set("vec_id").alias("ids"))


def _nodes(rows: DataFrame, ids: int) -> DataFrame:
    """Different vectors with their ids, a number and a code each."""
    groups = different_vectors(rows, ids)
    scale = F.array_max(F.transform("vector", F.abs)).cast("double") / 127
    return groups.select(F.monotonically_increasing_id().alias("no"), "vector", "ids", scale.alias("scale"), _coded("vector").alias("code"))


@F.pandas_udf(T.BinaryType())
def _coded(vectors: pd.Series) -> pd.Series:
    return pd.Series([np.round(v * (127 / np.abs(v).max())).astype(np.int8).tobytes() for v in (np.asarray(v, np.float64) for v in vectors)])


def _stacked(codes: pd.Series) -> np.ndarray:
    """Codes of one length as rows of whole numbers, so that their products are exact in any order."""
    return np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float64)


def _distances(codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Distances between all rows; infinite to themselves."""
    norms = (codes * codes).sum(1) * scale * scale
    squares = norms[:, None] + norms - 2 * np.outer(scale, scale) * (codes @ codes.T)
    np.fill_diagonal(squares, np.inf)
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


@F.pandas_udf(T.FloatType())
def _distance(code: pd.Series, scale: pd.Series, other: pd.Series, other_scale: pd.Series) -> pd.Series:
    """Distances between pairs of codes, equal to those of ``_distances``."""
    out = pd.Series(np.zeros(len(code), np.float32))
    for _, rows in code.groupby(code.str.len()).groups.items():
        a, b, s, t = _stacked(code[rows]), _stacked(other[rows]), scale[rows].to_numpy(), other_scale[rows].to_numpy()
        squares = (a * a).sum(1) * s * s + (b * b).sum(1) * t * t - 2 * (s * t) * (a * b).sum(1)
        out[rows] = np.sqrt(np.maximum(squares, 0)).astype(np.float32)
    return out


def _table(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
    return pd.DataFrame(dict(zip(("no", "other", "d"), columns)))


def _block_neighbours(nodes: DataFrame, degree: int, seed: int) -> DataFrame:
    """Closest others within blocks of vectors that lie on the same side of most random planes."""

    @F.pandas_udf(T.LongType())
    def side(codes: pd.Series) -> pd.Series:
        out = pd.Series(np.zeros(len(codes), np.int64))
        for length, rows in codes.groupby(codes.str.len()).groups.items():
            planes = np.random.default_rng(seed).standard_normal((length, 24))
            out[rows] = (_stacked(codes[rows]) @ planes > 0) @ (1 << np.arange(24))
        return out

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["code"].str.len()):
                for part in np.array_split(np.arange(len(rows)), -(-len(rows) // BLOCK)):
                    block = rows.iloc[part]
                    no, d = block["no"].to_numpy(), _distances(_stacked(block["code"]), block["scale"].to_numpy())
                    near = np.argsort(d, axis=1, kind="stable")[:, : min(degree, len(no) - 1)]
                    yield _table([(np.repeat(no, near.shape[1]), no[near].ravel(), np.take_along_axis(d, near, 1).ravel())])

    length = F.length("code")
    sided = nodes.withColumn("side", side("code")).repartitionByRange(length, "side").sortWithinPartitions(length, "side")
    return sided.select("no", "code", "scale").mapInPandas(compare, _FOUND)


def _reach(size: int) -> Column:
    """How close another must be to get into a list of ``size``."""
    return F.when(F.size("near") >= size, F.element_at("near", -1)["d"]).otherwise(F.lit(float("inf"))).cast("float")


def _introduced(graph: DataFrame, degree: int, turn: int) -> DataFrame:
    """Pairs of nodes that link to the same one, where one of the links is fresh and the pair is close enough.

    Of the links to a node, 40 take part in a turn, fresh ones first.
    """
    links = graph.select("no", "code", "scale", _reach(degree).alias("reach"), F.inline("near"))
    drawn = Window.partitionBy("other").orderBy(F.col("fresh").desc(), F.xxhash64("no", "other", F.lit(turn)), "no")
    links = links.withColumn("place", F.row_number().over(drawn)).where("place <= 40")
    guests = links.groupBy("other").agg(F.collect_list(F.struct("no", "code", "scale", "reach", "fresh")).alias("g"))
    guests = guests.where(F.exists("g", lambda x: x["fresh"])).select("g.no", "g.code", "g.scale", "g.reach", "g.fresh")

    def introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for no, code, scale, reach, fresh in batch.itertuples(index=False):
                d = _distances(_stacked(code), scale)
                a, b = np.nonzero((d < reach[:, None]) & (fresh[:, None] | fresh))
                found.append((no[a], no[b], d[a, b]))
            yield _table(found)

    return guests.mapInPandas(introduce, _FOUND)


def _closest(rows: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """``rows`` whose ``near`` takes in what was ``found`` and keeps the ``size`` closest."""
    new = found.groupBy("no").agg(F.collect_set(F.struct("d", "other", F.lit(True).alias("fresh"))).cast(_NEAR).alias("new"))
    joined = rows.join(new, "no", "left").withColumn("all", F.array_sort(F.concat("near", F.coalesce("new", F.array().cast(_NEAR)))))
    # Equal pairs have equal distances, so that repeats are side by side, the one known before first.
    once = F.filter("all", lambda x, i: F.coalesce(F.get("all", i - 1)["other"] != x["other"], F.lit(True)))
    return joined.withColumn("near", F.slice(once, 1, size)).drop("new", "all")
