"""Incremental upkeep of the fact table as extract days arrive.

The store keeps two append-only tables:

* ``state``: per batch, the place of each new latest version in the rebuild's
  total order (recency, then extract day, then delivery order), by guid.
* ``facts``: per batch, a fact row for every guid of which the batch delivered
  the latest version so far, tagged with the batch number and
  whether it is a fact (a guid whose latest version is not actionable gets a
  row marking it absent). The current fact table is the row of the latest
  batch per guid, where present.

A batch therefore writes rows in proportion to what it delivered, never the
whole table: it compares its versions with the places stored for their guids,
and appends those that come later. A version that doesn't changes nothing. ``compact``
folds all deltas into one base when they pile up. Because every merge keeps
the maximum under a total order, the result after all days equals a full
rebuild whatever the batch boundaries, and a replayed day or repeated row
changes nothing. Processed days are read from the commit log, so a stopped
job resumes with the first unprocessed day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.config import IngestRules
from uptake.operators.dedup import keep_last, latest_versions, rows_at
from uptake.operators.suggestion_types import attach_types, dedup_type_map
from uptake.plans import facts as fact_plan
from uptake.plans.store import Commit, SnapshotStore
from uptake.sources.tables import ORDER_FILE, ORDER_ROW, drop_order, with_row_order

BATCH = "_batch"
PRESENT = "_present"
PLACE = "_place"
KNOWN = "_known"


def pending_days(lake: DataFrame, done: tuple[str, ...]) -> list[str]:
    """Extract days present in the lake and not yet processed, ascending.

    One value per extract day comes back to the driver: the list of days,
    never rows.
    """
    days = lake.select(F.col("generated_date").cast("string").alias("d")).distinct()
    if done:
        days = days.where(~F.col("d").isin(list(done)))
    return [r["d"] for r in days.orderBy("d").collect()]


def by_guid(df: DataFrame, keys: DataFrame, guid: str, how: str) -> DataFrame:
    """Rows of ``df`` whose guid is (semi) or is not (anti) among ``keys``; nulls match nulls."""
    k = keys.select(F.col(guid).alias("_k"))
    return df.join(k, df[guid].eqNullSafe(k["_k"]), how)


def fact_rows(latest: DataFrame, type_map: DataFrame, rules: IngestRules, batch: int) -> DataFrame:
    """A fact row per latest version, marked present when actionable, tagged with ``batch``.

    ``type_map`` is already deduplicated.
    """
    typed = attach_types(latest, type_map, rules.map_left_key, rules.map_right_key)
    present = F.coalesce(F.col("suggestion_type").isin(list(rules.actionable_types)), F.lit(False))
    return fact_plan.finish(typed.withColumn(PRESENT, present), rules).withColumn(BATCH, F.lit(batch))


def current_facts(rows: DataFrame, guid: str = "guid") -> DataFrame:
    """The fact table from stored fact rows: the latest batch's row per guid, where present."""
    latest = latest_versions(rows, guid, BATCH, (ORDER_FILE, ORDER_ROW))
    return drop_order(latest.where(F.col(PRESENT)).drop(PRESENT, BATCH, PLACE))


def current_state(rows: DataFrame, guid: str = "guid") -> DataFrame:
    """The latest place per guid, of the store's if others equal it."""
    return keep_last(rows, guid, [F.col(c) for c in ("recency", *fact_plan.LAKE_TIE_BREAK, KNOWN) if c in rows.columns])


def stage_newer(store: SnapshotStore, versions: DataFrame, type_map: DataFrame, rules: IngestRules) -> tuple[dict[str, str | DataFrame], DataFrame]:
    """Write fact rows of the raw ``versions`` that are the latest of their guids, stored ones included.

    Returns what to append to the store, and the written rows. ``versions`` has its
    delivery order, and ``type_map`` is already deduplicated.
    """
    last, guid = store.last(), rules.guid
    place = ["recency", *fact_plan.LAKE_TIE_BREAK]
    places = fact_plan.dated(versions, rules).select(guid, *place, F.lit(False).alias(KNOWN))
    stored = store.table("state", last)
    if stored is not None:
        places = places.unionByName(stored.select(guid, *place, F.lit(True).alias(KNOWN)))
    newer = fact_plan.dated(rows_at(versions, current_state(places, guid).where(~F.col(KNOWN))), rules)
    newer = newer.withColumn(PLACE, F.struct(*place))
    path, delta = store.stage("facts", fact_rows(newer, type_map, rules, (last.version if last else 0) + 1))
    return {"facts": path, "state": delta.select(guid, f"{PLACE}.*")}, delta.drop(PLACE)


def merge_days(
    store: SnapshotStore,
    lake: DataFrame,
    type_map_ordered: DataFrame,
    days: list[str],
    rules: IngestRules = IngestRules(),
) -> Commit:
    """Merge the lake rows of ``days`` into the store and commit."""
    batch = lake.where(F.col("generated_date").cast("string").isin(days))
    append, _ = stage_newer(store, batch, dedup_type_map(type_map_ordered, rules.map_right_key), rules)
    return store.commit(append=append, days=tuple(days))


def merge_pending(
    store: SnapshotStore,
    lake: DataFrame,
    type_map_ordered: DataFrame,
    days_per_batch: int = 30,
    max_batches: int | None = None,
    rules: IngestRules = IngestRules(),
) -> Commit | None:
    """Merge unprocessed extract days in ascending batches; stops after ``max_batches``."""
    last = store.last()
    todo = pending_days(lake, last.days if last else ())
    done = 0
    while todo and (max_batches is None or done < max_batches):
        last = merge_days(store, lake, type_map_ordered, todo[:days_per_batch], rules)
        todo = todo[days_per_batch:]
        done += 1
    return last


def facts(store: SnapshotStore, guid: str = "guid") -> DataFrame | None:
    """The current fact table of the store."""
    rows = store.table("facts")
    return None if rows is None else current_facts(with_row_order(rows), guid)


def compact(store: SnapshotStore, guid: str = "guid") -> Commit | None:
    """Fold every delta into one base per table; the current tables do not change."""
    last = store.last()
    if last is None:
        return None
    state = current_state(store.table("state", last), guid)
    rows = store.table("facts", last)
    kept = keep_last(rows, guid, [F.col(BATCH)]).where(F.col(PRESENT)).withColumn(BATCH, F.lit(last.version))
    return store.commit(replace={"state": state, "facts": kept})
