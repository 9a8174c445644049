"""Named jobs on the corpus tables, each ``(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import fill_in_middle
from uptake.llm import license_spans as licenses
from uptake.llm import mixing, near_duplicates, neighbour_graph, packing, quality_model, quality_rules, secret_scan, url_rules, vector_search
from uptake.llm import piece_counts as pieces
from uptake.sources.tables import read_table

URL_RULES = [
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
]
#: Host words that label a page as gambling, adult, spam, pill shop or advertising for the rule miner.
BLOCK_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in the documents, so that they can be masked and revoked."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "start", "length", "probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles, with the one to keep."""
    groups = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is a good text, learned from the labelled ones."""
    return quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token piece in training sequences of 2048 tokens."""
    cut = packing.cut_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k"))
    placed = packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses and reservations that each document states, and where."""
    return licenses.license_summary(licenses.license_spans(read_table(spark, data_dir, "documents")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half corpora."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL alone."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, BLOCK_WORDS)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece length of each document, for budgets that need no ids."""
    return pieces.count_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components scaled to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return vector_search.top_k(vectors).withColumn("score", F.col("score").cast("long"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten nearest embeddings to every hundredth one, from a neighbour graph."""
    return neighbour_graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the result and of the text restored from it."""
    out = fill_in_middle.rearranged(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256).alias(f"{text}_sha256")
    out = out.withColumn("restored", fill_in_middle.restored("output", "form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
