"""A small versioned table store on plain Parquet: appended deltas plus a commit log.

Each table is a list of Parquet folders: a base and the deltas appended after
it. A commit writes its new folders first and then one commit record
(``commits/v=<version>-<attempt>``) naming every table's folder list, the extract days
and the stream batch it covers. Readers take the highest committed version,
so a job stopped before its commit record is complete leaves unreferenced
folders and no visible change; the rerun commits again, under a record name
of its own. Nothing is ever overwritten or removed. A store has one writer at
a time.

Appending keeps the cost of a batch proportional to the batch: only the rows
of the keys it touched are written. Readers resolve the latest row per key
across base and deltas; ``replace`` (used by compaction) writes a new base.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from uptake.sources.folders import matching

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("days", T.ArrayType(T.StringType())),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


@dataclass(frozen=True)
class Commit:
    version: int
    batch: int
    days: tuple[str, ...]
    tables: dict[str, list[str]]


class SnapshotStore:
    """Versioned, append-mostly tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last(self) -> Commit | None:
        """The highest committed version, or None for an empty store."""
        records = f"{self.root}/commits/v=*"
        if not matching(self.spark, records):
            return None
        log = self.spark.read.schema(COMMIT_SCHEMA).json(records)
        # One small record per committed batch; ordered on the cluster, one row returned.
        rows = log.orderBy(log["version"].desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        tables = {k: list(v) for k, v in (r["tables"] or {}).items()}
        return Commit(int(r["version"]), int(r["batch"]), tuple(r["days"] or ()), tables)

    def table(self, name: str, commit: Commit | None = None) -> DataFrame | None:
        """Every stored row of ``name`` (base and deltas), or None when absent."""
        commit = commit if commit is not None else self.last()
        if commit is None or not commit.tables.get(name):
            return None
        return self.spark.read.parquet(*commit.tables[name])

    def commit(
        self,
        append: dict[str, DataFrame | str] | None = None,
        replace: dict[str, DataFrame] | None = None,
        days: tuple[str, ...] = (),
        batch: int = -1,
    ) -> Commit:
        """Write ``append`` tables as deltas and ``replace`` tables as new bases, then record them.

        An ``append`` value may be the path of a folder already written with
        ``stage``, so a delta can be written once and also read within the batch.
        """
        prev = self.last()
        version = (prev.version if prev else 0) + 1
        paths = {k: list(v) for k, v in prev.tables.items()} if prev else {}
        for name, df in (append or {}).items():
            path = df if isinstance(df, str) else self._write(name, version, df)
            paths[name] = paths.get(name, []) + [path]
        for name, df in (replace or {}).items():
            paths[name] = [self._write(name, version, df)]
        all_days = tuple(sorted(set(prev.days if prev else ()) | set(days)))
        record = self.spark.createDataFrame([(version, batch, list(all_days), paths)], COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{self.root}/commits/v={version:08d}-{uuid.uuid4().hex[:8]}")
        return Commit(version, batch, all_days, paths)

    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a delta folder for the next version without committing it; returns path and table."""
        prev = self.last()
        path = self._write(name, (prev.version if prev else 0) + 1, df)
        return path, self.spark.read.parquet(path)

    def _write(self, name: str, version: int, df: DataFrame) -> str:
        path = f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return path
