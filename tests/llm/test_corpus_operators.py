"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from uptake.llm import jobs
from uptake.llm.license_spans import license_spans, license_summary
from uptake.llm.mixing import mix_sources, mixed_documents
from uptake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from uptake.llm.packing import best_fit, cut_documents, pack
from uptake.llm.piece_counts import START, PieceCounter, count_pieces
from uptake.llm.quality_model import score_quality
from uptake.llm.quality_rules import cover, judge, keep_good, text_statistics
from uptake.llm.secret_scan import find_secrets, mask_secrets, without
from uptake.llm.url_rules import holding, judge_urls, mine_rules
from uptake.llm.vector_search import candidates, top_k

SCHEMA = "doc_id long, text string, source string, size string, component_id string"
BASE = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls everywhere, empty and blank texts, repeats, a long text; two columns have clashing names."""
    edited = BASE.replace("word60", "other")
    made_up_key = "4f" * 20
    texts = [
        (1, BASE), (2, BASE.upper()), (3, edited), (3, edited), (None, None), (4, ""), (5, " \t\n"), (6, "one two"), (7, "one two"),
        (8, "very " * 3000), (9, f'set\ntoken = "{made_up_key}" now'), (10, "CC BY and All Rights Reserved, cc-by again"), (None, BASE + " end"),
        (11, "### $$$ a b c d e f g h i j"), (12, "x <|endoftext|>  y\n z"),
    ]
    return [(i, t, (None, "a", "b", "c")[n % 4], "x", None) for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicates(docs, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(docs, none):
    found = near_duplicates(docs).collect()
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert {r.component_id for r in found if r.doc_id in (6, 7)} == {6}
    assert all(r.kept for r in found if r.n_shingles == 0)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(found) - 5
    assert near_duplicates(none).count() == 0


def test_best_fit_places_every_piece_once():
    counts = {7: 5, 5: 3, 4: 9, 1: 2}
    runs = best_fit(counts, 10)
    assert Counter({n: sum(r.count for r in runs if r.length == n) for n in counts}) == counts
    filled = Counter()
    for r in runs:
        for i in range(r.count):
            filled[r.first_bin + i // r.per_bin] += r.length
    assert max(filled.values()) <= 10


def test_packed_ids_round_trip(docs, none, rows):
    path = jobs.tokenizer_file("byte_bpe_50k")
    placed = pack(cut_documents(docs, path, 64), 64).collect()
    plain = Tokenizer.from_file(f"{path}.json")
    expected = sorted((*plain.encode(t or "", add_special_tokens=False).ids, 0) for _, t, *_ in rows)
    found, sequences = [], {}
    for r in placed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.append((r.doc_id, r.piece, ids))
    assert sum(len(i) for *_, i in found) == sum(map(len, expected))
    long = sorted((p, i) for d, p, i in found if d == 8)
    assert tuple(t for _, i in long for t in i) in expected and all(len(i) == 64 for _, i in long[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(cut_documents(none, path)).count() == 0


def test_mix_meets_targets(docs, none):
    found = mix_sources(docs).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert own[0].target <= 2 * own[0].source_size
    assert all(r.taken <= 2 * r.size for r in found)
    total = sum(r.size for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1e-6 * total
    again = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in found) == Counter((r.doc_id, r.size, r.taken) for r in again)
    assert mixed_documents(docs).columns == docs.columns and mix_sources(none).count() == 0


def test_statistics_match_plain_python(docs, rows):
    repeated = [(20, "a b c d e f a b c d e x\nline\n\nline\n # "), (21, "a a a a a a a")]
    more = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(repeated, "doc_id long, text string"))
    expected = []
    for i, text in [(r[0], r[1] or "") for r in rows] + repeated:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)))
    found = text_statistics(more).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_rules_are_learned_and_applied(docs, none, labels, sf001, spark):
    rows = [(100, 5.0, i % 2 / 5, 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(60)]
    (rule,) = cover(rows, [r[2] > 0 for r in rows])
    assert [c.feature for c in rule] == ["symbol_share"] and rule[0].above
    known = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = judge(spark.read.parquet(f"{sf001}/documents.parquet"), known).join(known, "doc_id")
    assert judged.where("NOT base_failed AND kept != (quality = 1)").count() == 0
    assert keep_good(docs, labels).columns == docs.columns
    assert keep_good(none, labels).count() == 0


def test_licenses_of_odd_rows(docs, none):
    found = {r.doc_id: r for r in license_summary(license_spans(docs)).collect()}
    assert (found[10].n_base, found[10].first_word, found[10].last_word) == (3, 0, 6)
    assert found[10].base_labels == "cc-by,reserved"
    assert (found[4].n_words, found[4].n_base, found[4].labels, found[4].first_word) == (0, 0, "", None)
    assert license_spans(docs).count() == docs.count() and license_spans(none).count() == 0


def test_piece_counts_match_greedy_search(docs):
    def greedy(word, pieces):
        count, at = 0, -1
        letters = set("".join(pieces))
        while at < len(word):
            start, mark = max(at, 0), START if at < 0 else ""
            if start < len(word) and word[start] not in letters:
                count, at = count + 1 + (at < 0 and START in pieces), start + 1
                continue
            stop = next((i for i in range(start, len(word)) if word[i] not in letters), len(word))
            end = next((e for e in range(stop, start - (at < 0), -1) if mark + word[start:e] in pieces), None)
            if end is None:
                return None
            count, at = count + 1, end
        return count

    draw = random.Random(4)
    for _ in range(300):
        pieces = {"".join(draw.choices("abc", k=draw.randint(1, 4))) for _ in range(8)}
        pieces |= {START + "".join(draw.choices("abc", k=draw.randint(0, 3))) for _ in range(5)}
        counter = PieceCounter(pieces)
        for _ in range(10):
            word = "".join(draw.choices("abcd", [9, 9, 9, 1], k=draw.randint(1, 9)))
            assert greedy(word, pieces) in (None, counter(word))
    counted = count_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model")).collect()
    assert {(r.n_words, r.n_pieces) for r in counted if r.doc_id in (None, 4, 5)} >= {(0, 0)}


def test_text_without_blanks_counts_in_proportion(spark):
    texts = ["日本語の文章" * 300, "hello\U0001f600" * 50, "hello" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r.n_pieces for r in count_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model")).collect()}
    assert counts[0] >= 900 and counts[1] >= counts[2] + 50


def test_repeated_or_shuffled_notice_words_are_no_notice(spark):
    texts = [
        "under the under the under the", "mit license " * 9, "the mit license released under",
        "It was Released under the MIT License, twice.", "released under the well known mit license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.label, s.first, s.last) for s in r.spans] for r in license_spans(docs).collect()}
    assert found[0] == found[1] == found[2] == []
    assert found[3] == [("mit", 2, 6)] and found[4] == [("mit", 0, 6)]


def test_rows_of_an_exploded_table_stay_apart(spark, tmp_path):
    from pyspark.sql import functions as F

    spark.createDataFrame([(1, ["a b c d e f", "g h i j k l"]), (2, ["g h i j k l", "m"])], "doc_id long, texts array<string>").write.parquet(f"{tmp_path}/t")
    docs = spark.read.parquet(f"{tmp_path}/t").select("doc_id", F.explode("texts").alias("text"))
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == ["a b c d e f", "g h i j k l", "m"]


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (400, 6)).astype(float)
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 6), (None, [1.0] * 6), (650, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, block=64).collect()}
    assert len(found) == 8 * 5
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        for rank, i in enumerate(np.lexsort((np.arange(400), -scores))[:5], 1):
            assert found[query, rank] == (i, scores[i])


def test_few_exact_vectors_are_read(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((4000, 32))
    table = spark.createDataFrame([(i, v.tolist(), i) for i, v in enumerate(vectors)], "no long, vector array<double>, vec_id long")
    close = {(r.q_no, r.no) for r in candidates(table.where("no < 40"), table, 5, block=512).collect()}
    assert len(close) < 0.01 * 40 * 4000
    for query in range(40):
        assert {(query, int(i)) for i in np.argsort(-(vectors @ vectors[query]))[:5]} <= close


def test_top_k_with_copies_repeated_ids_and_small_tables(spark):
    rows = [(i, [1.0, 2.0], "x", 0) for i in range(300)] + [(300, [3.0, 0.0], "x", 0)] * 3 + [(301, [5.0], "x", 0), (350, [2.0], "x", 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, ids string, no int")
    found = {}
    for r in top_k(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found[0] == [(i, 5.0) for i in (1, 2, 3, 4, 5)] and found[50] == [(i, 5.0) for i in range(5)]
    assert found[300] == [(i, 3.0) for i in range(5)] and found[350] == [(301, 10.0)]
    assert top_k(table.where("false")).count() == 0 and top_k(table.where("vec_id = 350")).count() == 0


def test_quality_model_on_held_out_rows(spark, sf001, docs, labels):
    known = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"), known).join(known, "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert score_quality(docs, labels).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_secrets_are_found_and_masked(docs, none, spark):
    dictionary = jobs.tokenizer_file("word_bpe_49k.json")
    (found,) = find_secrets(docs, dictionary).collect()
    assert (found.doc_id, found.start, found.length) == (9, 13, 40)
    masked = mask_secrets(docs, dictionary)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 9").first().text == 'set\ntoken = "[SECRET]" now'
    assert find_secrets(none, dictionary).count() == 0


def test_assigned_secrets_of_any_form(spark):
    made_up = {  # invented credentials, each with its line
        'password = "hunter2"': "hunter2", "DB_PASSWORD=p@ss!w#rd": "p@ss!w#rd", 'api_key = "QwErTyUiOpAsDfGhJkLz"': "QwErTyUiOpAsDfGhJkLz",
        "API_KEY=" + "4f" * 20: "4f" * 20, "see https://example.com/a?id=7&token=Hunter2!x&page=1": "Hunter2!x",
        '{"password": "correct horse battery"}': "correct horse battery", 'secret = "ab@' + "4f" * 12 + '"': "ab@" + "4f" * 12,
    }
    harmless = ['password = os.environ["DB_PASSWORD"]', "def f(password: str, key=None)", 'sort_key = "name"', "max_tokens=4096"]
    texts = [*made_up, *harmless]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dictionary = jobs.tokenizer_file("word_bpe_49k.json")
    found = sorted((r.doc_id, texts[r.doc_id][r.start : r.start + r.length]) for r in find_secrets(docs, dictionary).collect())
    assert found == list(enumerate(made_up.values()))
    masked = [r.text for r in mask_secrets(docs, dictionary).orderBy("doc_id").collect()]
    assert masked == [line.replace(value, "[SECRET]") for line, value in made_up.items()] + harmless


def test_url_verdicts(spark):
    cases = {
        "http://A.Example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://plain.com?a=/fr/": ("plain.com", "", None, "allow"),
        "x.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)) + [(9, "http://casino-x.net/en/1")] * 30, "page_id long, url string")
    found = judge_urls(pages, jobs.URL_RULES, jobs.BLOCK_WORDS).collect()
    for r in found:
        assert tuple(r)[1:] == (list(cases.values())[r.page_id] if r.page_id < 9 else ("casino-x.net", "/en/1", None, "block"))


def test_rare_kinds_of_blocked_urls_get_rules(spark):
    common = [f"http://site{i % 50}.net/en/{i}" for i in range(12_000)]
    rare = [f"http://{host}.net/en/{i}" for host in ("casino-win", "cheap-pills", "ads-track") for i in range(3)]
    urls = common + rare + ["http://site1.net/en/1"] * 6_000
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, jobs.URL_RULES, jobs.BLOCK_WORDS).where("verdict = 'block'")
    assert sorted(r.page_id for r in found.collect()) == list(range(len(common), len(common) + len(rare)))


def test_listed_urls_teach_rules_for_others(spark):
    """Made-up URLs: the list blocks ``com/de/``, and all that have ``warez`` there."""
    urls = [f"http://site{i}.com/de/warez/{i}" for i in range(20)] + [f"http://site{i}.{end}" for i in range(20) for end in ("com/en/", "net/de/")]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://other.net/en/warez/1"])), "page_id long, url string")
    found = judge_urls(pages, jobs.URL_RULES, jobs.BLOCK_WORDS).where("verdict = 'block'")
    assert sorted(r.page_id for r in found.collect()) == [*range(20), len(urls)]


def test_mining_sends_no_table_of_urls_to_every_machine(spark):
    """URLs written to files look smaller than the tokens that they hold."""
    index = holding(spark.range(1).select(F.array(F.lit("a")).alias("tokens")), spark.range(1).select(F.array(F.lit("a")).alias("rule")))
    assert "Broadcast" not in index._jdf.queryExecution().executedPlan().toString() and index.count() == 1


def test_late_path_tokens_are_mined(spark):
    start = "/" + "/".join(f"part{i}x" for i in range(14))
    urls = [("site.net", f"{start}/{'bad' if i % 2 else 'good'}/{i}", bool(i % 2), True) for i in range(40)]
    labelled = spark.createDataFrame(urls, "host string, path string, blocked boolean, open boolean")
    assert [r.rule for r in mine_rules(labelled).collect()] == [["p:bad"]]


def test_token_pairs_are_mined_where_no_token_is_sure(spark):
    """Long made-up URLs: those with both ``red`` and ``north`` are blocked."""
    long = "/".join(f"same{i}x" for i in range(150))
    urls = []
    for i in range(120):
        colour, side = ("red", "blue")[i % 2], ("north", "south")[i // 2 % 2]
        urls.append((f"site{i}.net", f"/{long}/{colour}/{side}", (colour, side) == ("red", "north"), True))
    labelled = spark.createDataFrame(urls * 2, "host string, path string, blocked boolean, open boolean")
    rules = [set(r.rule) for r in mine_rules(labelled).collect()]
    assert len(rules) == 1 and {"p:red", "p:north"} <= rules[0]
    assert mine_rules(labelled.where("NOT blocked")).count() == mine_rules(labelled.where("false")).count() == 0


def test_many_secrets_in_one_text_are_cut_out_at_once():
    """Made-up text: every second word stands for a secret."""
    words = [f"w{i}" for i in range(80_000)]
    text, starts = " ".join(words), [0]
    for word in words[:-1]:
        starts.append(starts[-1] + len(word) + 1)
    picked = range(1, len(words), 2)
    got = without(text, [starts[i] for i in picked], [len(words[i]) for i in picked], "#")
    assert got == " ".join("#" if i % 2 else word for i, word in enumerate(words))
