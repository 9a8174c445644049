"""URL verdicts from a curated list and from mined association rules.

Combinations of URL tokens that mean a block are mined from all labelled URLs, by
FP-growth where one token isn't enough. For each kind of blocked URL the most common
one is kept, and looked up by its rarest token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.rows import sorted_join, staged


class UrlRule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


def split_url(url: Column) -> dict[str, Column]:
    """``host`` (A-Z in lower case) and ``path``; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "#", 1))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(F.when(rest.isNotNull(), url), pattern, n), F.lit(""))
    return {"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)}


def curated(rules: list[UrlRule]) -> tuple[Column, Column]:
    """The longest fitting rule's name (host and path) and verdict, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        name = F.when(rule.fits(), rule.host + rule.path).otherwise(name)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return name, verdict


def url_tokens() -> Column:
    """Distinct words of the host, marked by ``h:``, and of the path, with numbers as one token."""
    words = lambda text, mark: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), F.when(w.rlike(r"^\p{N}+$"), "0").otherwise(w)),
    )
    return F.array_distinct(F.concat(words(F.col("host"), "h:"), words(F.col("path"), "p:")))


def mine_rules(labelled: DataFrame, least: int = 2, confidence: float = 0.9) -> DataFrame:
    """``rule``, a set of tokens, for every kind of URL that ``labelled`` (host, path, blocked) blocks.

    A rule is sure if ``least`` blocked URLs hold all its tokens, and ``confidence`` of all URLs
    that do are blocked. Every blocked URL gets the sure rule that most blocked URLs share, so
    there are about as many rules as kinds of blocked URLs. Where no single token is sure,
    FP-growth finds the token sets to choose from. All URLs count, each once however often it is
    repeated. No labels or no blocked rows give no rules.
    """
    urls = labelled.select("host", "path", "blocked").distinct().withColumn("tokens", F.array_sort(url_tokens()))
    # URLs of the same tokens are one kind: ``n`` of its ``of`` URLs are blocked.
    kinds = urls.groupBy("tokens").agg(F.count_if("blocked").alias("n"), F.count("*").alias("of"))
    kinds = staged(kinds.select(F.monotonically_increasing_id().alias("kind"), "tokens", "n", "of"), "url-kinds")
    counts = F.sum("n").alias("n"), F.sum("of").alias("of")
    is_sure = (F.col("n") >= least) & (F.col("n") >= confidence * F.col("of"))
    tokens = kinds.select("n", "of", F.explode("tokens").alias("token")).groupBy("token").agg(*counts).where(F.col("n") >= least)
    tokens = staged(tokens.select("token", "n", is_sure.alias("sure")), "blocked-tokens")

    blocked = kinds.where("n > 0").select("kind", F.col("n").alias("urls"), F.explode("tokens").alias("token"))
    best = sorted_join(blocked, tokens, "token").groupBy("kind", "urls").agg(
        F.max_by(F.when(F.col("sure"), F.col("token")), F.struct("sure", "n", "token")).alias("token"), F.collect_list("token").alias("tokens")
    )
    best = staged(best, "url-baskets")
    single = best.where("token IS NOT NULL").select(F.array("token").alias("rule")).distinct()
    rest = best.where("token IS NULL").select("kind", "urls", "tokens")
    return single.unionByName(_token_sets(kinds, rest, least, is_sure)).distinct()


def _token_sets(kinds: DataFrame, rest: DataFrame, least: int, is_sure: Column) -> DataFrame:
    """The sure set of tokens that most blocked URLs share, for each kind of URL in ``rest``."""
    # Tokens of the same URLs stand for one item: long URLs of one kind would have countless sets otherwise.
    held = rest.select("kind", "urls", F.explode("tokens").alias("token"))
    # Such tokens agree in the number of their URLs and in two sums of hashes.
    sums = [F.sum(F.xxhash64("kind", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in (1, 2)]
    where = held.groupBy("token").agg(F.sum("urls").alias("urls"), *sums).where(F.col("urls") >= least)
    items = where.select("token", F.sort_array(F.collect_list("token").over(Window.partitionBy("urls", "sum1", "sum2"))).alias("item"))
    baskets = sorted_join(held, items, "token").groupBy("kind", "urls").agg(F.collect_set("item").alias("items"))
    # More than ``least`` URLs of a kind don't change which sets are frequent.
    copies = F.explode(F.sequence(F.lit(1), F.least("urls", F.lit(least)).cast("int")))
    baskets = staged(baskets.select("kind", "items", copies.alias("copy")), "url-items")
    count = baskets.count()
    if not count:
        return rest.select(F.col("tokens").alias("rule")).where("false")
    # Half a URL less, so that rounding never asks for one more.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / count).fit(baskets).freqItemsets
    sets = staged(sets.select(F.array_sort(F.flatten("items")).alias("rule")), "token-sets")
    matched = holding(kinds, sets)
    sure = matched.groupBy("rule").agg(F.sum("n").alias("n"), F.sum("of").alias("of")).where(is_sure)
    matched = holding(sorted_join(kinds, baskets.select("kind"), "kind", "left_semi").select("kind", "tokens"), sure)
    choices = sorted_join(matched, sure.select("rule", "n"), "rule")
    return choices.groupBy("kind").agg(F.max_by("rule", F.struct("n", -F.size("rule"), "rule")).alias("rule")).select("rule").distinct()


def holding(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` whose ``tokens`` hold all of a ``rule``, with that rule; rules are looked up by their rarest token among ``rules``."""
    listed = rules.select("rule", F.explode("rule").alias("token"))
    often = listed.groupBy("token").agg(F.count("*").alias("rules"))
    index = sorted_join(listed, often, "token").groupBy("rule").agg(F.min(F.struct("rules", "token"))["token"].alias("token"))
    found = sorted_join(rows.withColumn("token", F.explode("tokens")), index, "token")
    return found.where(F.size(F.array_except("rule", "tokens")) == 0).drop("token")


def judge_urls(pages: DataFrame, rules: list[UrlRule], block_words: tuple[str, ...]) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every page.

    A curated rule decides where one fits. Other pages are blocked if a mined
    rule fits. The miner learns from all pages: from the curated verdicts and, where there is
    none, from hosts that name one of ``block_words``. What curated rules block gives rules for other pages too. Null URLs and those without a host
    are allowed; repeated rows get the same verdict. An empty table stays empty.
    """
    name, verdict = curated(rules)
    judged = pages.select("page_id", *[c.alias(n) for n, c in split_url(F.col("url")).items()])
    judged = judged.withColumns({"rule": name, "listed": verdict})
    named = F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, block_words)))
    mined = staged(mine_rules(judged.withColumn("blocked", F.coalesce(F.col("listed") == "block", named))), "url-rules")
    unlisted = judged.where("listed IS NULL").select("host", "path").distinct().withColumn("tokens", url_tokens())
    blocked = holding(unlisted, mined).select("host", "path", F.lit("block").alias("mined")).distinct()
    return judged.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    )
