"""Spelling variants of dismissal reasons, brought under one label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.components import connected_components
from uptake.session import stage, work_dir

#: Most letters that alike reasons differ by, and letters that each difference takes.
MOST, LETTERS_EACH = 2, 8


def reason_variants(facts: DataFrame, reason: str = "dismissal_reason_clean") -> DataFrame:
    """Every different ``reason`` with its ``count`` of facts, its group's ``label`` and that label's ``label_count``.

    Reasons are compared by their letters alone, whatever their case. Alike ones, and those
    that a chain of alike ones joins, form a group; its most frequent reason is the label,
    ties going to the first in code-point order. A reason without letters stands alone. Null reasons are left out.
    """
    spark = facts.sparkSession
    reasons = facts.select(F.col(reason).alias("reason")).dropna().groupBy("reason").agg(F.count("*").alias("count"))
    reasons = reasons.withColumn("letters", F.lower(F.regexp_replace("reason", r"\P{L}+", "")))
    reasons = stage(reasons, work_dir(spark, "reasons"))
    keys = reasons.where("letters != ''").select("letters").distinct().withColumn("no", F.monotonically_increasing_id())
    keys = stage(keys, work_dir(spark, "reason-keys"))
    roots = connected_components(stage(alike(keys), work_dir(spark, "alike-reasons")))
    named = keys.join(roots, F.col("no") == F.col("node"), "left").select("letters", F.coalesce("root", "no").alias("root"))
    grouped = reasons.join(named, "letters", "left")
    # Reasons without letters have no root; each is its own group.
    group = Window.partitionBy("root", F.when(F.col("root").isNull(), F.col("reason")))
    label = F.min(F.struct((-F.col("count")).alias("minus"), "reason")).over(group)
    return grouped.select("reason", "count", label["reason"].alias("label"), F.sum("count").over(group).alias("label_count"))


def allowed(length: Column) -> Column:
    """Letters by which a text of ``length`` may differ from one that isn't shorter."""
    return F.least(F.lit(MOST), F.floor(length / LETTERS_EACH)).cast("int")


def alike(keys: DataFrame) -> DataFrame:
    """Pairs of numbers (a, b) of ``keys`` (``no``, ``letters``) that few inserted, deleted or replaced letters set apart.

    The shorter text is cut into one part more than letters may differ, so that one part
    at least occurs unchanged in the other, moved by no more places than that. The parts are
    looked up by their text, place and length of the whole; only what they find is compared.
    """
    size = F.length("letters")
    texts = keys.select("no", "letters", size.alias("size")).where(size >= LETTERS_EACH)

    def pieces(shorter: Column, letters: Column, moved: list[int]) -> Column:
        """Parts of a text of length ``shorter``, at their places in ``letters`` moved by so many."""
        parts = allowed(shorter) + 1
        start = lambda i: F.floor(i * shorter / parts).cast("int")
        at_part = lambda i: F.transform(F.array(*map(F.lit, moved)), lambda by: F.struct(
            shorter.alias("shorter"), i.alias("part"), (start(i) + by).alias("at"), letters.substr(start(i) + by + 1, start(i + 1) - start(i)).alias("piece")))
        return F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), at_part))

    whole = texts.select("no", "letters", F.inline(pieces(F.col("size"), F.col("letters"), [0]))).drop("at")
    other = texts.select("no", "letters", "size", F.explode(F.sequence(F.greatest(F.col("size") - MOST, F.lit(LETTERS_EACH)), "size")).alias("length"))
    other = other.where(F.col("size") - F.col("length") <= allowed(F.col("length")))
    moved = other.select("no", "letters", F.inline(pieces(F.col("length"), F.col("letters"), list(range(-MOST, MOST + 1))))).where("at >= 0")
    found = whole.alias("s").join(moved.drop("at").distinct().alias("t"), ["shorter", "part", "piece"]).where("s.no != t.no")
    near = F.levenshtein("s.letters", "t.letters", MOST).between(0, allowed(F.col("shorter")))
    return found.where(near).select(F.least("s.no", "t.no").alias("a"), F.greatest("s.no", "t.no").alias("b")).distinct()
