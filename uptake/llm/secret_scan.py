"""Secrets in text: candidate strings, thinned by a random forest.

Patterns propose long strings with digits, and whatever is assigned to a credential
name, however short. Most are harmless: checksums, account numbers, file names,
identifiers, variables. The forest learns from labelled findings to tell them apart by
their length, letter transitions, share of dictionary words, path, and the words
before them.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from uptake.llm.rows import ROW, staged, with_row_key

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.\-])(?=[A-Za-z+/_=.\-]*[0-9])[A-Za-z0-9+/_=.\-]{16,}")
#: ``NAME=`` at the start of a candidate, which isn't part of its value.
_LABEL = re.compile(r"[A-Za-z_][A-Za-z0-9_.\-]*=+(?=[^=])")
_NAME = (
    r"(?:pass(?!ed|es|ing|ion|ive|age|eng)|pwd|secret|token|credential|bearer|auth(?!or(?!i))|key(?!board|word|note)"
    r"|(?<![a-z])(?:api|pw)(?![a-z]))"
)
_SIGN = r"[\"'`\]]{0,3}[ \t]*(?::[ \t]*[\w.]{1,40}[ \t]+=[ \t]+|={1,3}>?|:=?(?!:))[ \t]*(?:(?:bearer|basic|token)[ \t]+)?"
#: A credential name up to where its value starts.
_ASSIGNED = re.compile(rf"(?<![\w.\-])(?=[\w.\-]*?{_NAME})[\w.\-]++{_SIGN}", re.I)
_PARAMETER = re.compile(rf"(?<=[?&])(?=[\w.\-]*?{_NAME})[\w.\-]++=([^\s&#\"'`<>]+)", re.I)
_QUOTED = re.compile(r"(\"\"\"|\'\'\'|[\"'`])((?:\\.|(?!\1)[^\\\n])++)\1")
_BARE = re.compile(r"[\"'`]*(\S*[^\s\"'`,;)\]}>])")
_NAMED = re.compile(rf"{_NAME}[\w.\-]*{_SIGN}[\"'`]*$", re.I)
_PASSWORD = re.compile(r"(pass|pwd|pw)[\w.\-]*[^\w]*(\w+[ \t]+=[ \t]+)?[\"'`]*$", re.I)
_SECRET = re.compile(r"(secret|credential)[\w.\-]*[^\w]*(\w+[ \t]+=[ \t]+)?[\"'`]*$", re.I)
#: Values that stand for another one, or name a type: calls, variables, templates, stars.
_STANDS_FOR = re.compile(
    r"[$%]?[{(<\[].*|[$%]\w+|[\w.]+[(\[].*|[*.x\-_]+|(self|this|os|config|settings|env|process|args|request)\..*"
    r"|\w*(password|passwd|token|secret|api_?key)|key|true|false|yes|no|none|null|nil|undefined|str|string|text|bytes|int|integer"
    r"|number|bool|boolean|object|any|optional|required|must|should|the|an?|is|are|not|your|enter|see",
    re.I | re.S,
)
_CREDENTIAL = re.compile(r"api|auth|bearer|credential|key|passw|pwd|secret|token", re.I)
_DIGEST = re.compile(r"build|checksum|commit|digest|etag|hash|md5|order|ref|revision|sha\d*|trace|uuid|version", re.I)
_HARMLESS_PATH = re.compile(r"(^|[/_.\-])(docs?|examples?|fixtures?|lock|samples?|sum|tests?)([/_.\-]|$)", re.I)
_CANDIDATES = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("length", T.IntegerType()).add("inputs", T.ArrayType(T.DoubleType())))
_KINDS = str.maketrans(
    string.ascii_lowercase + string.ascii_uppercase + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


class Finding(NamedTuple):
    """A candidate with the text before it on its line, its path, and whether it is a secret."""

    value: str
    before: str
    path: str | None
    secret: int


class Dictionary:
    """Words of four letters or more, and how usual each pair of letters is in them."""

    def __init__(self, words: set[str]):
        self.words = words
        self.longest = max(map(len, words), default=0)
        pairs = np.ones((26, 26))
        for word in words:
            codes = np.frombuffer(word.encode(), np.uint8) - 97
            np.add.at(pairs, (codes[:-1], codes[1:]), 1)
        self.usual = np.log(pairs / pairs.sum(1, keepdims=True))

    def coverage(self, text: str) -> float:
        """Share of ``text`` (lower case) that the longest dictionary words cover, from left to right."""
        at = covered = 0
        while at < len(text):
            length = next((n for n in range(min(self.longest, len(text) - at), 3, -1) if text[at : at + n] in self.words), 0)
            covered += length
            at += length or 1
        return covered / max(1, len(text))

    def transitions(self, text: str) -> float:
        """Mean log-likelihood of neighbouring letters; that of a random pair if there are none."""
        pairs = re.findall(r"(?=([a-z])([a-z]))", text)
        return float(np.mean([self.usual[ord(a) - 97, ord(b) - 97] for a, b in pairs])) if pairs else -float(np.log(26))


@lru_cache(maxsize=2)
def load_dictionary(path: str) -> Dictionary:
    """Whole words of a tokenizer file whose word ends are marked ``</w>``."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return Dictionary({t[:-4] for t in tokens if re.fullmatch(r"[a-z]{4,14}</w>", t)})


def describe(value: str, before: str, path: str | None, words: Dictionary) -> list[float]:
    """The forest's inputs for one candidate."""
    lower, kinds = value.lower(), value.translate(_KINDS)
    near = before[-40:]
    return [
        float(len(value)),
        words.transitions(lower),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1),
        words.coverage(lower),
        kinds.count("0") / len(value),
        len(set(value)) / len(value),
        float(bool(re.search(r"[=:]\s*[\"']?$", near))),
        float(bool(_CREDENTIAL.search(near))),
        float(bool(_DIGEST.search(near))),
        float(bool(_HARMLESS_PATH.search(path or ""))),
        float(value.count("/") + value.count(".")),
        float(bool(_NAMED.search(near))),
        2.0 if _PASSWORD.search(near) else float(bool(_SECRET.search(near))),
        float(near.endswith(('"', "'", "`"))),
        float(bool(_STANDS_FOR.fullmatch(value))),
        sum(not c.isalnum() for c in value) / len(value),
    ]


def propose(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``; one can lie within another.

    A value assigned to a credential name is a candidate whatever its length and
    characters. It ends with its quotes or, if it has none, at white space, without closing
    punctuation; as a URL parameter it ends at the next one.
    """
    spans = set()
    for m in CANDIDATE.finditer(text):
        label = _LABEL.match(text, m.start(), m.end())
        spans.add((label.end() if label else m.start(), m.end()))
    spans.update(m.span(1) for m in _PARAMETER.finditer(text))
    done = 0
    for m in _ASSIGNED.finditer(text):
        if m.start() < done or text[m.start() - 1 : m.start()] in ("?", "&"):
            continue
        if value := _QUOTED.match(text, m.end()):
            spans.add(value.span(2))
        elif value := _BARE.match(text, m.end()):
            spans.add(value.span(1))
        done = value.end() if value else m.end()
    return sorted(spans)


def starter_findings(count: int = 3000, seed: int = 11) -> list[Finding]:
    """Labelled findings to begin with, until reviewed ones exist.

    All values are invented: random keys beside credential names, and
    random look-alikes beside names of digests, numbers, files and identifiers. As
    many again are assigned to credential names: passwords and keys of any length, and
    variables, types, numbers and plain words.
    """
    random = np.random.default_rng(seed)
    pick = lambda *options: options[random.integers(len(options))]
    letters = lambda alphabet, least, most: "".join(random.choice(list(alphabet), random.integers(least, most + 1)))
    hexes, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    part = lambda: pick("order", "invoice", "report", "user", "table", "north", "update", "summary", "client", "market")
    findings = []
    for i in range(count):
        path = pick(None, None, "src/app/settings.py", "deploy/config.yaml", "tests/test_login.py", "docs/setup.md")
        if i % 2:
            value = pick(letters(hexes, 32, 64), letters(mixed, 20, 64), pick("sk_", "key-", "tok_") + letters(mixed, 20, 40))
            name = pick("token", "api_key", "secret", "password", "auth_token", "client_secret", "access key", "Bearer")
            before = pick("", "the ", "export ", "set ") + name + pick(' = "', "=", ": ", ' = ', " ", "='")
            findings.append(Finding(*_shout(value, before, random), path, 1))
        else:
            value, before = pick(
                (letters(hexes, 32, 64), pick("sha256: ", "commit ", "md5=", "checksum = ", "etag: ")),
                (letters(string.digits, 16, 20), pick("", "card ", "account ", "order: ", "key ", "number = ")),
                ("/".join(part() for _ in range(4)) + f"/{random.integers(100)}.txt", pick("see ", "file = ", "token file ", "")),
                ("_".join(part() for _ in range(3)) + str(random.integers(100)), pick("", "table ", "key = ", "password for ")),
                (".".join(str(random.integers(1000, 9999)) for _ in range(4)), pick("", "version ", "token count ")),
                (letters(hexes, 32, 40), pick("the ", "", "build ", "trace id ")),
            )
            findings.append(Finding(*_shout(value, before, random), path, 0))
    return findings + [_assigned(random, i % 2) for i in range(count)]


def _assigned(random: np.random.Generator, secret: int) -> Finding:
    """An invented value right after a credential name and its sign."""
    pick = lambda *options: options[random.integers(len(options))]
    letters = lambda alphabet, least, most: "".join(random.choice(list(alphabet), random.integers(least, most + 1)))
    word = lambda: pick("sunshine", "dragon", "hunter", "monkey", "winter", "orange", "welcome", "flower", "silver", "tiger", "coffee", "letmein")
    plain = lambda: pick("name", "value", "count", "first", "north", "user", "index", "primary", "order", "market", "title", "patience")
    path = pick(None, None, None, "src/app/settings.py", "deploy/config.yaml", "tests/test_login.py", "docs/setup.md")
    mixed, marks = string.ascii_letters + string.digits, "!@#$%^&*?+-_."
    password = pick("password", "DB_PASSWORD", "passwd", "pwd", "db_pass", "user.password", "Password")
    hidden = pick("secret", "client_secret", "SECRET_KEY", "credential")
    other = pick("token", "api_key", "API_KEY", "auth_token", "access key", "apiKey", "auth")
    lead = pick("", "", "export ", "the ", "set ", "https://example.com/?", "id=7&")
    quoted, bare = pick(' = "', '="', "='", ': "', '": "', " = '", "'] = '", ': str = "'), pick("=", "=", ": ", " = ", ":")
    if secret:
        value, name, sign = pick(
            (word() + letters(string.digits, 0, 4), pick(password, password, hidden), pick(quoted, bare)),
            (word().capitalize() + letters(marks, 1, 2) + letters(string.digits, 0, 4), pick(password, hidden, other), pick(quoted, bare)),
            (" ".join(word() for _ in range(random.integers(2, 6))), pick(password, hidden), quoted),
            (letters(string.digits, 4, 10), password, pick(quoted, bare)),
            (letters(mixed + marks, 6, 40), pick(password, hidden, other), pick(quoted, bare)),
            (letters(mixed, 8, 40), pick(password, hidden, other), pick(quoted, bare)),
            (letters(pick(string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters), 8, 48), pick(password, hidden, other), pick(quoted, bare)),
        )
    else:
        any_name = pick(password, hidden, other)
        value, name, sign = pick(
            (pick("None", "null", "true", "False", "str", "string", "required", "must", "the", "not", "your"), any_name, bare),
            (pick("password", "token", "api_key", "user_password", "self.token", "config.secret", "args.password"), any_name, bare),
            (pick('os.environ["', "get_secret(", "getpass(", "load(") + plain(), any_name, bare),
            (pick("${DB_PASSWORD", "{token", "<your-password", "$SECRET", "%(pwd)s", "********", "xxxxxxxx", "{{ secret"), any_name, pick(quoted, bare)),
            (plain() + pick("", "_" + plain(), "." + plain()), pick("key", "sort_key", "token", "auth", "primary_key"), pick(quoted, bare)),
            (letters(string.digits, 1, 6), pick("key", "max_tokens", "token_count", "api", "token"), bare),
            ("https://example.com/" + plain() + "/" + plain(), pick("api", "auth_url", "token_url", "api"), pick(quoted, bare)),
        )
    return Finding(value, lead + name + sign, path, secret)


def _shout(value: str, before: str, random: np.random.Generator) -> tuple[str, str]:
    """Now and then all in capitals, as in headlines and constants."""
    return (value.upper(), before.upper()) if random.random() < 0.1 else (value, before)


def train_forest(
    spark: SparkSession, findings: list[Finding], dictionary: str, trees: int = 30, depth: int = 8
) -> RandomForestClassificationModel:
    """Fit the forest on a reviewed list of findings, which the caller holds."""
    words = load_dictionary(dictionary)
    rows = [(describe(f.value, f.before, f.path, words), float(f.secret)) for f in findings]
    table = spark.createDataFrame(rows, "inputs array<double>, label double").coalesce(1)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3)
    return forest.fit(table.select(array_to_vector("inputs").alias("features"), "label"))


def find_secrets(
    docs: DataFrame, dictionary: str, findings: list[Finding] | None = None, least: float = 0.5, path: str | None = None
) -> DataFrame:
    """One row per secret: row key, doc_id, start, length (characters) and probability.

    ``dictionary`` is a tokenizer file that every executor can read. ``path`` names
    a column with each text's file path, if there is one. Candidates with a
    probability of ``least`` or more are secrets; those that overlap are one row. Null,
    empty and clean texts have no rows; repeated rows are scanned one by one. The secret
    itself isn't returned.
    """
    model = train_forest(docs.sparkSession, findings or starter_findings(), dictionary)
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")

    @F.arrow_udf(_CANDIDATES)
    def candidates(texts: pa.Array, paths: pa.Array) -> pa.Array:
        words = load_dictionary(dictionary)

        def found(text: str, p: str | None) -> list[dict]:
            return [
                {"start": start, "length": end - start, "inputs": describe(text[start:end], _line_before(text, start), p, words)}
                for start, end in propose(text)
            ]

        # One text as a Python object at a time.
        return pa.array([found(text.as_py() or "", p.as_py()) for text, p in zip(texts, paths)], to_arrow_type(_CANDIDATES))

    found = with_row_key(docs).select(*ROW, "doc_id", F.inline(candidates("text", where)))
    judged = model.transform(found.withColumn("features", array_to_vector("inputs")))
    sure = judged.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= least)
    return _united(sure.select(*ROW, "doc_id", "start", "length", "probability"))


def _united(spans: DataFrame) -> DataFrame:
    """``spans`` with those that overlap in a text made one, as sure as the surest."""
    end = F.col("start") + F.col("length")
    in_text = Window.partitionBy(*ROW).orderBy("start", F.desc("length"))
    before = F.max(end).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("_opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    numbered = opens.withColumn("_group", F.sum("_opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*ROW, "_group").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"),
        (F.max(end) - F.min("start")).alias("length"), F.max("probability").alias("probability"),
    ).drop("_group")


def _line_before(text: str, start: int) -> str:
    return text[max(0, start - 60) : start].rpartition("\n")[2]


def mask_secrets(docs: DataFrame, dictionary: str, mask: str = "[SECRET]", **settings) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all rows and columns stay."""
    keyed = with_row_key(docs)
    spans = staged(
        find_secrets(keyed, dictionary, **settings).groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans")),
        "secrets",
    )

    @F.arrow_udf(T.StringType())
    def masked(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py(), s.as_py(), n.as_py(), mask) for t, s, n in zip(texts, starts, lengths)], pa.string())

    found = keyed.join(spans, list(ROW)).withColumn("text", masked("text", "_spans.start", "_spans.length"))
    return keyed.join(spans, list(ROW), "left_anti").select(*docs.columns).unionByName(found.select(*docs.columns))


def without(text: str, starts: list[int], lengths: list[int], mask: str) -> str:
    """``text`` with ``mask`` in place of each span; spans are in order and don't overlap."""
    ends = [0, *[start + length for start, length in zip(starts, lengths)]]
    return mask.join(text[end:start] for end, start in zip(ends, [*starts, len(text)]))
