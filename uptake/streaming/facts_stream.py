"""Structured Streaming upkeep of the fact table and of per-market monthly KPIs.

The extract lake is read as a file stream. ``foreachBatch`` compares the latest
versions of each micro-batch with the places that the store keeps, per guid, in
the rebuild's total order (recency, extract day, delivery order). So late
versions for old suggestions replace earlier ones and a replayed row changes
nothing. What changed is appended to a ``SnapshotStore``:

* ``facts``: appended fact rows of the changed guids; the current table is
  the latest micro-batch's row per guid, where present;
* ``counters``: appended deltas of the six KPI counters per (market, month):
  the new rows' counters minus the replaced rows' counters, so a late
  version moves its count between months or markets. Current counters are
  the sum of all deltas, a table bounded by markets x months.

The source offsets live in the query's checkpoint; each
commit records the micro-batch id, and a batch that is replayed after a
restart is recognised and skipped, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uptake.config import IngestRules
from uptake.operators import kpis
from uptake.operators.suggestion_types import dedup_type_map
from uptake.plans.incremental import BATCH, PRESENT, by_guid, current_facts, stage_newer
from uptake.plans.store import SnapshotStore
from uptake.sources.tables import ORDER_FILE, ORDER_ROW, with_row_order

MONTH_KEYS = ("country", "month")


def version_stream(spark: SparkSession, lake_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw versions of the lake folder as a stream, with delivery order from the file source."""
    schema = spark.read.parquet(lake_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lake_path)
    return stream.withColumns({ORDER_FILE: F.col("_metadata.file_path"), ORDER_ROW: F.col("_metadata.row_index")})


def _month_counters(facts: DataFrame) -> DataFrame:
    keyed = facts.withColumn("month", F.date_format("sugg_posted_date", "yyyy-MM"))
    return kpis.counters(kpis.drop_null_keys(keyed, MONTH_KEYS), MONTH_KEYS)


def _negate(counters: DataFrame) -> DataFrame:
    return counters.select(*MONTH_KEYS, *[(-F.col(c)).alias(c) for c in kpis.COUNTERS])


class FactStreamSink:
    """``foreachBatch`` handler appending changed guids to the fact and counter tables.

    Each micro-batch writes rows in proportion to the guids it changed: their
    new fact rows, and counter deltas (new rows' counters minus the counters
    of the rows they replace, found by a semi-join on the changed guids).
    """

    def __init__(self, store: SnapshotStore, type_map_ordered: DataFrame, rules: IngestRules = IngestRules()):
        self.store = store
        self.type_map = dedup_type_map(type_map_ordered, rules.map_right_key)
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = self.store.last()
        if last is not None and last.batch >= batch_id:
            return
        guid = self.rules.guid
        append, delta = stage_newer(self.store, batch, self.type_map, self.rules)
        new_facts = delta.where(F.col(PRESENT)).drop(PRESENT, BATCH)
        counters = _month_counters(new_facts)
        old_rows = self.store.table("facts", last)
        if old_rows is not None:
            replaced = current_facts(by_guid(old_rows, delta.select(guid), guid, "left_semi"), guid)
            counters = counters.unionByName(_negate(_month_counters(replaced)))
        self.store.commit(append=append | {"counters": counters}, batch=batch_id)


def start(
    spark: SparkSession,
    lake_path: str,
    type_map_ordered: DataFrame,
    store_root: str,
    rules: IngestRules = IngestRules(),
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``store_root/_checkpoint``) the fact stream."""
    store = SnapshotStore(spark, store_root)
    writer = (
        version_stream(spark, lake_path, max_files_per_trigger)
        .writeStream.foreachBatch(FactStreamSink(store, type_map_ordered, rules))
        .option("checkpointLocation", f"{store_root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def facts(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The fact table as of the last committed micro-batch."""
    rows = SnapshotStore(spark, store_root).table("facts")
    return None if rows is None else current_facts(with_row_order(rows))


def market_month_kpis(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Per-market monthly KPIs as of the last committed micro-batch."""
    deltas = SnapshotStore(spark, store_root).table("counters")
    if deltas is None:
        return None
    counters = deltas.groupBy(*MONTH_KEYS).agg(*kpis.rollup_aggs()).where(F.col(kpis.N) != 0)
    return kpis.measures(counters, MONTH_KEYS)
