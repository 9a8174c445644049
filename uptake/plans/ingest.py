"""Ingest jobs: raw extracts in, the clean fact table written out.

Two kinds of input feed the same cleaning plan (``plans.facts``): the dated Parquet
lake, scanned over an extract-day range, and delimited text extracts, parsed
line by line against each file's header. A landing folder may hold both. All write the fact table as Parquet
plus a CSV copy and return the written table, so later jobs of a run read the
materialised facts instead of recomputing the plan.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.config import ExtractFormat, IngestRules
from uptake.operators.suggestion_types import filter_actionable
from uptake.plans import facts as fact_plan
from uptake.plans.facts import FILE_TIE_BREAK, LAKE_TIE_BREAK, clean_facts
from uptake.session import stage
from uptake.sources import extracts
from uptake.sources.folders import matching
from uptake.sources.lake import PARTITION, DateLike, in_range, read_lake
from uptake.sources.sinks import write_facts
from uptake.sources.tables import ORDER_FILE, ORDER_ROW

log = logging.getLogger(__name__)

BAD_LINES = "file_name string, line_no long, fields int, expected int, action string"


class NoInputError(ValueError):
    """Raised when a run finds nothing to ingest."""


def ingest_lake(
    versions: DataFrame,
    type_map_ordered: DataFrame,
    out_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    rules: IngestRules = IngestRules(),
) -> DataFrame:
    """Clean the lake's versions in ``[start, end]`` and write the fact table under ``out_dir``.

    ``versions`` is ``sources.lake.read_lake``'s output; the range filter on
    the partition column prunes whole extract days before any file is read.
    Fails when the range holds no rows.
    """
    scoped = in_range(versions, start, end)
    if scoped.isEmpty():
        raise NoInputError(f"no extract rows between {start} and {end}")
    return write_facts(clean_facts(scoped, type_map_ordered, rules, LAKE_TIE_BREAK), out_dir)


class DelimitedRun(NamedTuple):
    """The written facts, the quarantined lines, and how many lines were skipped as malformed."""

    facts: DataFrame
    bad_lines: DataFrame
    skipped: int


def _split_once(lines: DataFrame, out_dir: str, fmt: ExtractFormat) -> tuple[DataFrame, DataFrame, int]:
    """Raw versions from the lines, the quarantined lines as written, and the count of skipped ones.

    Lines are split into fields once; both results read what was written then.
    The log names the count and where the lines are.
    """
    split = stage(extracts.tokenized(lines, fmt), f"{out_dir}/split_lines")
    bad = stage(extracts.misfits(split), f"{out_dir}/bad_lines")
    parsed = extracts.by_header(split, extracts.header_columns(lines, fmt))
    skipped = bad.where("action = 'dropped'").count()
    if skipped:
        log.warning("skipped %d malformed extract lines, listed in %s/bad_lines", skipped, out_dir)
    return parsed, bad, skipped


def parse_and_quarantine(lines: DataFrame, out_dir: str, fmt: ExtractFormat = ExtractFormat()) -> DataFrame:
    """Write the parsed lines to ``parsed/`` and the misfits to ``bad_lines/``; returns the misfits.

    Misfits that have too few fields are in both.
    """
    parsed, bad, _ = _split_once(lines, out_dir, fmt)
    parsed.write.parquet(f"{out_dir}/parsed")
    return bad


def ingest_delimited(
    lines: DataFrame,
    type_map_ordered: DataFrame,
    out_dir: str,
    fmt: ExtractFormat = ExtractFormat(),
    rules: IngestRules = IngestRules(),
) -> DelimitedRun:
    """Clean delimited extracts and write the fact table and the quarantined lines.

    Ties between versions of one guid go to the later file name, then the later line.
    """
    if extracts.matching_files(lines, fmt).isEmpty():
        raise NoInputError(f"no extract file matches {fmt.pattern}")
    parsed, bad, skipped = _split_once(lines, out_dir, fmt)
    facts = clean_facts(parsed, type_map_ordered, rules, FILE_TIE_BREAK).drop("line_no")
    return DelimitedRun(write_facts(facts, out_dir), bad, skipped)


class ReconciledRun(NamedTuple):
    """The written facts, and per file what became of each of its lines."""

    facts: DataFrame
    files: DataFrame


def ingest_reconciled(
    lines: DataFrame,
    type_map_ordered: DataFrame,
    out_dir: str,
    fmt: ExtractFormat = ExtractFormat(),
    rules: IngestRules = IngestRules(),
) -> ReconciledRun:
    """`ingest_delimited` that accounts for every line of every file.

    After the header, each line is either ``blank``, ``dropped`` (too many fields),
    ``superseded`` by another version of its suggestion, in whichever file,
    ``not_actionable``, or one of the ``facts``. ``padded`` lines (too few fields)
    are among the last three. All counts are taken from the tables that this
    run wrote, so a repeated task can't distort them. Dropped and padded
    lines are written as they came to ``misfit_lines/action=dropped`` and ``action=padded``.
    """
    if extracts.matching_files(lines, fmt).isEmpty():
        raise NoInputError(f"no extract file matches {fmt.pattern}")
    parsed, bad, _ = _split_once(lines, out_dir, fmt)
    lines.join(bad, ["file_name", "line_no"]).write.partitionBy("action").parquet(f"{out_dir}/misfit_lines")
    kept = stage(fact_plan.typed(fact_plan.latest(parsed, rules, FILE_TIE_BREAK), type_map_ordered, rules), f"{out_dir}/kept_lines")
    actionable = filter_actionable(kept, rules.actionable_types)
    facts = write_facts(fact_plan.finish(actionable, rules).drop("line_no"), out_dir)

    per_file = lambda df, name: df.groupBy(F.col("_source_file").alias("file_name")).agg(F.count("*").alias(name))
    actions = bad.groupBy("file_name").agg(*[F.count_if(F.col("action") == a).alias(a) for a in ("dropped", "padded")])
    counts = [extracts.line_counts(lines, fmt), actions, per_file(parsed, "parsed"), per_file(kept, "kept"), per_file(facts, "facts")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    total = stacked.groupBy("file_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in stacked.columns[1:]])
    superseded, not_actionable = F.col("parsed") - F.col("kept"), F.col("kept") - F.col("facts")
    return ReconciledRun(facts, total.select(
        "file_name", "lines", "blank", "dropped", "padded",
        superseded.alias("superseded"), not_actionable.alias("not_actionable"), "facts",
    ))


def ingest_folder(
    spark: SparkSession,
    folder: str,
    type_map_ordered: DataFrame,
    out_dir: str,
    fmt: ExtractFormat = ExtractFormat(),
    rules: IngestRules = IngestRules(),
) -> DelimitedRun:
    """Clean a landing folder that holds delimited text extracts, Parquet extracts, or both.

    Rows are stacked by column name before the latest version of each guid is
    chosen, so a guid delivered in both forms gives one fact. Text rows have no
    extract day and lose ties to rows that have one; then the later file name and
    the later row win. ``_source_file`` names the file of the kept version. Files of
    other kinds are ignored; a folder without any extract fails.
    """
    parts, bad, skipped = [], spark.createDataFrame([], BAD_LINES), 0
    if matching(spark, f"{folder}/{fmt.pattern}"):
        parsed, bad, skipped = _split_once(extracts.read_extract_files(spark, folder, fmt), out_dir, fmt)
        order = {ORDER_FILE: F.col("_source_file"), ORDER_ROW: F.col("line_no")}
        parts.append(parsed.withColumns(order).drop("_source_file", "line_no", PARTITION))
    if matching(spark, f"{folder}/*.parquet") or matching(spark, f"{folder}/{PARTITION}=*"):
        parts.append(read_lake(spark, folder))
    if not parts:
        raise NoInputError(f"no extract file in {folder}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if PARTITION not in stacked.columns:
        stacked = stacked.withColumn(PARTITION, F.lit(None).cast("date"))
    named = stacked.withColumn("_source_file", F.substring_index(ORDER_FILE, "/", -1))
    return DelimitedRun(write_facts(clean_facts(named, type_map_ordered, rules, LAKE_TIE_BREAK), out_dir), bad, skipped)


def fact_columns(df: DataFrame, lead: tuple[str, ...]) -> DataFrame:
    """``lead`` columns first, in that order, then the rest."""
    rest = [c for c in df.columns if c not in lead]
    return df.select(*[F.col(c) for c in lead if c in df.columns], *rest)
