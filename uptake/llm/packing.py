"""Packing token sequences: best-fit decreasing over piece lengths.

Pieces of equal length are interchangeable, so the search runs once per length
and places whole runs of pieces. The driver sees one count per length, at most
``capacity`` of them however large the corpus is. Spark numbers the pieces
within their length and looks up each one's place.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from uptake.llm.rows import per_text, staged

ID_BYTES = 4


#: How the vocabulary's texts are split before pairs are merged.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class _Encoder:
    """Token ids of a text by the vocabulary ``path``, a file name without its suffix."""

    def __init__(self, path: str):
        with open(f"{path}.tiktoken", "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._path = path
        self._fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def __call__(self, text: str) -> bytes:
        try:
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on millions of blanks in a row; the same vocabulary's other form doesn't
            ids = np.array(Tokenizer.from_file(f"{self._path}.json").encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids.

    ``tokenizer`` is the path, without suffix, of a byte-level BPE vocabulary that
    every executor can read as ``.tiktoken`` and ``.json``. Each document ends with ``end_id``, so null and empty texts have
    one id. Only longer documents are cut; their first piece takes the odd rest
    and all others are full. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(text: str | None) -> bytes:
        return _encoder(tokenizer)(text or "") + end

    def piece(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.col("first") + (i - 1) * capacity)
        length = F.when(i == 0, F.col("first")).otherwise(capacity)
        return F.struct(
            i.cast("int").alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
            F.substring(F.col("ids"), (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"),
        )

    total = (F.octet_length("ids") / ID_BYTES).cast("int")
    return (
        per_text(docs.select("doc_id", "text"), encode, "ids", T.BinaryType())
        .select("doc_id", "ids", total.alias("total"))
        .withColumn("first", (F.col("total") - 1) % capacity + 1)
        .select("doc_id", F.transform(F.sequence(F.lit(0), F.expr(f"(total - first) div {capacity}").cast("int")), piece).alias("pieces"))
        .select("doc_id", F.inline("pieces"))
    )


class Run(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1`` of one length, ``per_bin`` in each bin from ``first_bin`` on."""

    length: int
    rank: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


class _OpenBins:
    """Bins by remaining room; a segment tree finds the tightest that still fits."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._spans: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        self._spans[room].append((first, count))
        self._mark(room, True)

    def tightest(self, length: int) -> int | None:
        """The least room of an open bin that holds ``length``, in logarithmic time."""
        node = length + self._leaves
        while not self._any[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._any[2 * node])
        return node - self._leaves

    def take(self, room: int) -> tuple[int, int]:
        span = self._spans[room].pop()
        if not self._spans[room]:
            self._mark(room, False)
        return span

    def _mark(self, room: int, state: bool) -> None:
        node = room + self._leaves
        self._any[node] = state
        while node > 1:
            node >>= 1
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length."""
    bins, runs, opened = _OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, fresh = capacity, -(-left // (capacity // length))
                bins.add(room, opened, fresh)
                opened += fresh
            first, count = bins.take(room)
            # The tightest bin stays the tightest while it fits another piece.
            per_bin = min(room // length, left)
            used = min(count, left // per_bin)
            runs.append(Run(length, rank, used * per_bin, first, per_bin, capacity - room))
            bins.add(room - per_bin * length, first, used)
            if count > used:
                bins.add(room, first + used, count - used)
            rank += used * per_bin
            left -= used * per_bin
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``, gapless from 0.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are
    carried along. An empty table stays empty.
    """
    numbered = staged(
        pieces.withColumns({"_part": F.spark_partition_id(), "_no": F.monotonically_increasing_id()}), "pieces"
    )
    thin = numbered.select("_no", "_part", "length")
    parts = staged(thin.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(best_fit(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_no")) - 1
    ranked = thin.withColumn("own", own).join(parts.withColumn("before", before), ["length", "_part"])
    places = ranked.select("_no", _locator(runs)("length", F.col("own") + F.col("before")).alias("p"))
    return numbered.join(places.select("_no", "p.*"), "_no").drop("_no", "_part")


def _locator(runs: list[Run]):
    table = np.array(runs, np.int64).reshape(-1, len(Run._fields))
    starts = {int(length): np.flatnonzero(table[:, 0] == length) for length in np.unique(table[:, 0])}

    @F.pandas_udf("sequence_id long, offset long")
    def locate(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.empty(len(ranks), np.int64)
        for length, where in lengths.groupby(lengths).groups.items():
            rows = starts[length]
            at = lengths.index.get_indexer(where)
            found[at] = rows[np.searchsorted(table[rows, 1], ranks.to_numpy()[at], "right") - 1]
        length, rank, _, first_bin, per_bin, offset = table[found].T
        within = ranks.to_numpy() - rank
        return pd.DataFrame({"sequence_id": first_bin + within // per_bin, "offset": offset + within % per_bin * length})

    return locate
