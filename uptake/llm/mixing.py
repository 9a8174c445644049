"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, and a
source is taken in key order until its word budget is spent. Budgets above the
source's size first take whole epochs. A source is never sorted as one group:
two rounds of 256 partial sums find the narrow range of keys in which the
budget runs out, and only documents in that range are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.rows import ROW, count_words, staged, with_row_key

_SLICES = 256


def symbol_quality(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of characters that are not markup symbols."""
    plain = F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, null last, take ``weights`` in turn. They divide
    ``share`` times all words, but none gets over ``most`` times its own size;
    the excess goes to the others by weight. That is one common level: sources
    are filled in the order in which they run out.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * F.lit(float(most))
    weighed = sizes.withColumn("no", order).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("no") - 1) % len(weights) + 1).cast("int")),
        "cap": cap,
    })
    by_end = Window.orderBy(F.col("cap") / F.col("weight"), "no")
    full = F.sum("cap").over(by_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    weight_left = F.sum("weight").over(by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    all_rows = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(all_rows) * F.lit(float(share)) - full) / weight_left)
    return levels.withColumn("target", F.least("cap", F.max("level").over(all_rows) * F.col("weight"))).select(
        "no", "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns the row key, doc_id, source, size (words; 0 for null or blank
    texts), source_size, target (of the source) and taken. A source's taken words
    add up to its target, rounded: the document at which the budget runs out
    gives only the words still wanted. Null is a source of its own. The draw
    depends on id, text, position in its file and ``seed``, so reruns agree.
    """
    docs = with_row_key(docs)
    weight = symbol_quality(F.col("text")) if quality is None else quality
    drawn = (F.pmod(F.xxhash64("doc_id", "text", ROW[1], F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    sized = staged(
        docs.select(*ROW, "doc_id", "source", count_words(F.col("text")).alias("size"), (-F.log(drawn) / weight).alias("key"))
        .withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * _SLICES**2).cast("int")),
        "sized",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    targets = staged(targets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "targets")
    rows = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # (no, slot, left): the slot in which a source's budget runs out, and the words left for it.
    coarse = _runs_out(rows, F.floor(F.col("slot") / _SLICES), targets.select("no", F.col("rest").alias("left")))
    inside = rows.join(coarse.select("no", F.col("part").alias("_part")), "no").where(F.floor(F.col("slot") / _SLICES) == F.col("_part"))
    ends = staged(_runs_out(inside, F.col("slot"), coarse.select("no", "left")), "ends")

    rows = rows.join(ends, "no", "left")
    last = F.coalesce(F.col("slot") == F.col("part"), F.lit(False))
    in_order = Window.partitionBy("no").orderBy("key", *ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.sum("size").over(in_order) - F.col("size")
    some = rows.where(last).withColumn("extra", F.least("size", F.greatest(F.lit(0), F.col("left") - spent)))
    others = rows.where(~last).withColumn("extra", F.when(F.col("slot") < F.col("part"), F.col("size")).otherwise(0))
    taken = (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    return some.unionByName(others).select(*ROW, "doc_id", "source", "size", "source_size", "target", taken)


def _runs_out(rows: DataFrame, part: Column, budgets: DataFrame) -> DataFrame:
    """(no, part, left): where the running total by ``part`` passes each source's ``left``."""
    sums = rows.groupBy("no", part.alias("part")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("no").orderBy("part")) - F.col("words")
    return (
        sums.withColumn("before", before).join(budgets, "no")
        .where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("words")))
        .select("no", "part", (F.col("left") - F.col("before")).alias("left"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole copy."""
    keyed = with_row_key(docs)
    takes = mix_sources(keyed, **settings).select(*ROW, F.round(F.try_divide("taken", "size")).cast("int").alias("_copies"))
    copies = keyed.join(takes.where("_copies > 0"), list(ROW))
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
