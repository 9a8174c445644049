"""Word-piece counts by a linear longest-match automaton.

Greedy longest match restarts in the middle of a word whenever a piece ends.
The automaton knows beforehand how many pieces are complete at that point and
where in the vocabulary trie to go on, so each character is read once and no
piece is ever built.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

START = "▁"
_KNOWN_WORDS = 500_000


class PieceCounter:
    """Number of pieces that greedy longest match cuts a word into.

    Pieces that begin with ``START`` begin words; all others continue them. Each
    character that no piece holds counts as one piece, or as its bytes with ``as_bytes``, and the
    rest of the word goes on after it. A part that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[str], as_bytes: bool = False):
        pieces = list(pieces)
        self._as_bytes = as_bytes
        self._spelled = re.compile(f"([{re.escape(''.join(sorted(set().union(*pieces) - {START})))}]+)")
        self._next: list[dict[str, int]] = [{}, {}]  # node 0 begins words, node 1 continues them
        ends = {}
        for piece in pieces:
            begins = piece.startswith(START)
            node = 0 if begins else 1
            for letter in piece[1:] if begins else piece:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                node = self._next[node][letter]
            ends[node] = True
        # A lone START is a piece of its own, after which the word goes on.
        self._fail: list[int | None] = [1 if 0 in ends else None, None] + [None] * (len(self._next) - 2)
        self._popped = [int(0 in ends), 0] + [0] * (len(self._next) - 2)
        self._link(ends)
        self._known: dict[str, int] = {}

    def _link(self, ends: dict[int, bool]) -> None:
        """Failure links and the pieces complete when they are taken, level by level."""
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in self._next[parent].items():
                queue.append(node)
                if node in ends:
                    self._fail[node], self._popped[node] = 1, 1
                    continue
                back, popped = self._fail[parent], self._popped[parent]
                while back is not None and letter not in self._next[back]:
                    popped += self._popped[back]
                    back = self._fail[back]
                if back is not None:
                    self._fail[node], self._popped[node] = self._next[back][letter], popped

    def __call__(self, word: str) -> int:
        count = self._known.get(word)
        if count is None:
            count = self._count(word)
            if len(word) < 50:
                if len(self._known) >= _KNOWN_WORDS:
                    self._known.clear()
                self._known[word] = count
        return count

    def _count(self, word: str) -> int:
        # Parts at even places hold unknown characters only, those at odd places known ones.
        parts = self._spelled.split(word)
        if len(parts) == 3 and not parts[0] and not parts[2]:
            return self._count_part(word, 0)
        count = self._popped[0] if parts[0] else 0
        for i, part in enumerate(parts):
            if i % 2:
                count += self._count_part(part, int(i > 1 or bool(parts[0])))
            else:
                count += len(part.encode()) if self._as_bytes else len(part)
        return count

    def _count_part(self, part: str, node: int) -> int:
        count = 0
        for letter in part:
            while letter not in self._next[node]:
                if self._fail[node] is None:
                    return 1
                count += self._popped[node]
                node = self._fail[node]
            node = self._next[node][letter]
        while node != 1:  # what is left of the last piece
            if self._fail[node] is None:
                return 1
            count += self._popped[node]
            node = self._fail[node]
        return count


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    ids = range(model.get_piece_size())
    return PieceCounter((model.id_to_piece(i) for i in ids if not special(i)), as_bytes=any(map(model.is_byte, ids)))


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_pieces of every document; both 0 for null and blank texts.

    ``vocabulary`` is the path of a sentence-piece model that every executor can
    read. Words are split at white space. Repeated rows stay separate.
    """

    @F.pandas_udf("n_words long, n_pieces long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(vocabulary)
        words = [(t or "").split() for t in texts]
        return pd.DataFrame({"n_words": list(map(len, words)), "n_pieces": [sum(map(counter, w)) for w in words]})

    return docs.select("doc_id", counts("text").alias("c")).select("doc_id", "c.*")
