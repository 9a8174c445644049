"""Exact top-k inner products by a vector-approximation file.

The file holds every vector as one-byte cells, apart from the exact vectors. Queries
scan the cells alone, whose width bounds every score from below and above. Only
vectors whose upper bound reaches the ``k``-th best lower bound of a query can be among its best; those
few are read exactly and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.neighbour_graph import different_vectors
from uptake.llm.rows import staged

_CELLS = "dims int, no binary, cells binary, low double, step double"
_QUERIES = "q_dims int, q_no binary, q_vectors binary"
_BOUNDS = "q_no long, no long, low double, high double"


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Length, numbers and vectors of the rows of each length in a batch."""
    for batch in batches:
        for dims, rows in batch.groupby(batch["vector"].map(len)):
            yield dims, rows["no"].to_numpy(np.int64).tobytes(), np.stack(rows["vector"].to_numpy()).astype(np.float64)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """256 equal steps between the least and greatest component of a block."""
    for dims, no, vectors in _by_length(batches):
        low = vectors.min()
        step = max((vectors.max() - low) / 255, np.finfo(float).tiny)
        cells = np.round((vectors - low) / step).astype(np.uint8)
        yield pd.DataFrame({"dims": [dims], "no": [no], "cells": [cells.tobytes()], "low": [low], "step": [step]})


def _query_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for dims, no, vectors in _by_length(batches):
        yield pd.DataFrame({"q_dims": [dims], "q_no": [no], "q_vectors": [vectors.tobytes()]})


def bounds(queries: np.ndarray, cells: np.ndarray, low: float, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with the vectors that lie in the cells."""
    centres = low + cells * step
    size = np.abs(queries).sum(1)
    slack = size * step * 0.5 + 1e-9 * size * max(1.0, np.abs(centres).max(initial=0.0) + step)
    rough = queries @ centres.T
    return rough - slack[:, None], rough + slack[:, None]


def _scan(k: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.dims != pair.q_dims:
                    continue
                cells = np.frombuffer(pair.cells, np.uint8).reshape(-1, pair.dims)
                low, high = bounds(np.frombuffer(pair.q_vectors).reshape(-1, pair.dims), cells, pair.low, pair.step)
                least = np.partition(low, -k, axis=1)[:, -k] if k < len(cells) else np.full(len(low), -np.inf)
                query, place = np.nonzero(high >= least[:, None])
                q_no, no = np.frombuffer(pair.q_no, np.int64), np.frombuffer(pair.no, np.int64)
                yield pd.DataFrame({"q_no": q_no[query], "no": no[place], "low": low[query, place], "high": high[query, place]})

    return scan


def candidates(queries: DataFrame, vectors: DataFrame, k: int, block: int = 2048) -> DataFrame:
    """Pairs (``q_no``, ``no``) of ``queries`` and ``vectors`` (``no``, ``vector``) that may be among each query's ``k`` best."""

    def blocks(rows: DataFrame, function, schema: str, name: str) -> DataFrame:
        parts = -(-rows.count() // block) or 1
        return staged(rows.select("no", "vector").repartition(parts).mapInPandas(function, schema), name).repartition(parts)

    asked = blocks(queries, _query_blocks, _QUERIES, "query-blocks")
    pairs = blocks(vectors, _cells, _CELLS, "cell-blocks").crossJoin(asked)
    found = staged(pairs.mapInPandas(_scan(k), _BOUNDS), "bounds")
    best = F.row_number().over(Window.partitionBy("q_no").orderBy(F.desc("low")))
    least = found.withColumn("place", best).where(F.col("place") <= k).groupBy("q_no").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    return found.join(least, "q_no").where((F.col("high") >= F.col("least")) | (F.col("n") < k)).select("q_no", "no")


def top_k(vectors: DataFrame, every: int = 50, k: int = 5, block: int = 2048) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and an array ``vector``. Rows whose id is divisible by
    ``every`` are queries against every other row of the same length. Rows
    with a null id, and vectors that are null, empty or hold null or non-finite
    components, take no part; other columns are ignored. An id that repeats with the same vector counts once.
    Ties go to smaller ids. Scores are doubles, exact for whole-number components. Queries meet all
    cells block by block, so the work grows with both numbers while a task holds one pair of blocks.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL AND size(vector) > 0").where(finite)
    known = staged(different_vectors(usable, k + 1).withColumn("no", F.monotonically_increasing_id()), "vectors")
    asked = usable.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    asked = staged(asked.join(known.select("no", "vector"), "vector"), "queries")

    # One more than asked for, as a query's own vector is among its best.
    close = candidates(asked.select("no", "vector").dropDuplicates(["no"]), known, k + 1, block)
    read = close.join(known.select("no", F.col("vector").alias("found"), "ids"), "no").drop("no")
    product = F.aggregate(F.zip_with("vector", "found", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = asked.withColumnRenamed("no", "q_no").join(read, "q_no").select("query_id", "ids", product.alias("score"))
    scored = scored.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
