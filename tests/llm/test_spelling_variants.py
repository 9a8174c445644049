"""Grouping of spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from uptake.llm import spelling_variants as sv


def near(a, b):
    """Whether one edit separates two different words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)) :] == long[i + 1 :]


def plain_version(counts, factor=2):
    close = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(close[word]), counts[form[word]] if form[word] else None))
    return sorted(rows)


def test_all_near_words_are_found(spark):
    """Made-up words of few letters, so that most have neighbours and repeat their bigrams."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(600)} | {"aaaaa", "aaaaaa", "ababab", "bababa"}
    counts = {w: rng.choice([3, 4, 6, 9, 20, 50]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    assert sorted(map(tuple, sv.spelling_variants(table).collect())) == plain_version(counts)
    assert sv.spelling_variants(table.where("false")).count() == 0


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(5)
    for _ in range(500):
        places = rng.sample(range(8), rng.randint(3, 6))
        uses = [rng.randint(1, 5) for _ in places]
        cost = dict(zip(places, uses))
        a, b = sv.pivots(places, uses)
        assert abs(a - b) >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(places, 2) if abs(x - y) >= 2)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    texts = ["Hello, HELLO hello-world×world", None, "", "École école 日本hello " * 3, "one two", "x" * 50 + " hello"]
    docs = spark.createDataFrame([(t, "other") for t in texts * 2], "text string, word string")
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts * 2]
    want = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    got = {r["word"]: r["n"] for r in sv.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_bigrams_of_words_are_not_sent_to_every_machine(spark):
    """Words written to files look smaller than the bigrams that they hold."""
    pairs = sv.near_words(spark.createDataFrame([("letter",), ("leter",)], "word string"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("leter", "letter")]
