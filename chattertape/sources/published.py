"""Tables with atomic commits, so readers never see a partial write.

Each day partition is double-buffered: readers use one slot while the writer fills the other. A
*snapshot* is a small versioned metadata file that records each partition's active slot and the
table schema. Writing the next snapshot commits all new partitions at once. A failed write commits
nothing, and a reader that opened the table before a write remains valid until the following write.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattertape import schemas
from chattertape.functions.times import date_in
from chattertape.sources import folders
from chattertape.sources.datasets import Dataset

SNAPSHOTS_DIR = "_editions"

Days = Collection[date | None]


class Snapshot(NamedTuple):
    """A table version: the active slot of each non-empty partition, and the run that committed it.

    Version 0 means nothing has been committed.
    """

    number: int
    slots: Mapping[date | None, int]
    run_id: str | None = None


class StagedWrite(NamedTuple):
    """An uncommitted write: its pending snapshot and the metrics observed while writing."""

    edition: Snapshot
    measures: Mapping[str, int]


def _find_latest_snapshot_file(spark: SparkSession, path: str) -> str | None:
    return folders.find_last_glob_match(spark, f"{path}/{SNAPSHOTS_DIR}/*.json")


@dataclass(frozen=True)
class PublishedTable:
    """A single-writer table at ``path``, partitioned by the date column named in ``day``."""

    path: str
    schema: StructType
    day: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PublishedTable":
        """Open the table at ``path`` using the schema from its latest snapshot."""
        file = _find_latest_snapshot_file(spark, path)
        if file is None:
            raise FileNotFoundError(path)
        metadata = json.loads(folders.read_file(spark, file))
        return cls(path, StructType.fromJson(metadata["schema"]), metadata["day"])

    @property
    def partition_by(self) -> list[str]:
        return [self.day]

    @property
    def files(self) -> Dataset:
        """The underlying dataset, including both slots of every partition, committed or not."""
        schema = schemas.fields(self.schema, slot=schemas.INT)
        return Dataset(f"{self.path}/_days", schema, ["slot", self.day])

    def _edition_file(self, version: int) -> str:
        return f"{self.path}/{SNAPSHOTS_DIR}/{version:010}.json"

    def edition(self, spark: SparkSession, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version``, or the latest snapshot by default."""
        file = (
            _find_latest_snapshot_file(spark, self.path)
            if version is None
            else self._edition_file(version)
        )
        if file is None or version == 0:
            return Snapshot(0, {})
        metadata = json.loads(folders.read_file(spark, file))
        slots = {
            day and date.fromisoformat(day): slot for day, slot in metadata["slots"]
        }
        return Snapshot(metadata["number"], slots, metadata["run_id"])

    def _read(
        self, spark: SparkSession, snapshot: Snapshot, days: Iterable | None
    ) -> DataFrame:
        selected_days = (
            snapshot.slots.keys() if days is None else snapshot.slots.keys() & set(days)
        )
        return self.files.read_present(
            spark, [(snapshot.slots[d], d) for d in selected_days]
        ).drop("slot")

    def read(self, spark: SparkSession, days: Days | None = None) -> DataFrame:
        """Read committed rows, optionally only for ``days``. A table with no commits is empty."""
        return self._read(spark, self.edition(spark), days)

    def require(self, spark: SparkSession) -> DataFrame:
        """Read all rows, raising if the table is missing so a mistyped path does not look empty."""
        return self.open(spark, self.path).read(spark)

    def _last_two(self, spark: SparkSession) -> tuple[Snapshot, Snapshot]:
        current = self.edition(spark)
        return self.edition(spark, max(current.number - 1, 0)), current

    def last_days(self, spark: SparkSession) -> Days:
        """Return the day partitions added, overwritten or removed by the latest commit."""
        previous, current = self._last_two(spark)
        return {day for day, _ in current.slots.items() ^ previous.slots.items()}

    def last_change(self, spark: SparkSession) -> list[DataFrame]:
        """Read the :meth:`last_days` partitions from the previous and current snapshots."""
        days = self.last_days(spark)
        return [self._read(spark, snapshot, days) for snapshot in self._last_two(spark)]

    def draft(
        self,
        df: DataFrame,
        days: Days | None = None,
        *,
        arranged: bool = False,
        **metrics: Column,
    ) -> StagedWrite:
        """Stage ``df`` as an uncommitted overwrite of ``days``, or of the whole table by default.

        ``df`` may be derived from this table. Aggregate ``metrics`` are observed during the write.
        """
        current = self.edition(df.sparkSession)
        staging_slot = int(2 * sum(current.slots.values()) < len(current.slots))
        occupied_days = [
            day for day, slot in current.slots.items() if slot == staging_slot
        ]
        observation = Observation()
        df = df.select(*self.schema.names)
        df = (df if arranged else df.hint("rebalance", self.day)).observe(
            observation,
            F.collect_set(self.day).alias("days"),
            F.bool_or(F.isnull(self.day)).alias("undated"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        if days is None and not occupied_days:
            slot_dataset = Dataset(
                f"{self.files.path}/slot={staging_slot}", self.schema, [self.day]
            )
            slot_dataset.rebuild(df, arranged=True)
        else:
            slot = F.when(
                date_in(F.col(self.day), occupied_days), 1 - staging_slot
            ).otherwise(staging_slot)
            self.files.replace_partitions(df.withColumn("slot", slot), arranged=True)

        observed = observation.get
        slots = (
            {}
            if days is None
            else {d: s for d, s in current.slots.items() if d not in days}
        )
        for day in [*observed["days"], *([None] if observed["undated"] else [])]:
            slots[day] = 1 - staging_slot if day in occupied_days else staging_slot
        metric_values = {name: observed[name] for name in metrics}
        return StagedWrite(Snapshot(current.number + 1, slots), metric_values)

    def publish(
        self, spark: SparkSession, staged: StagedWrite, run_id: str | None = None
    ) -> None:
        """Commit a staged write. ``run_id`` lets a retried run detect that it already committed."""
        version, slots, _ = staged.edition
        metadata = {
            "number": version,
            "run_id": run_id,
            "schema": self.schema.jsonValue(),
            "day": self.day,
            "slots": [
                (day and day.isoformat(), slots[day]) for day in sorted(slots, key=str)
            ],
        }
        folders.create_file(
            spark, self._edition_file(version), json.dumps(metadata).encode()
        )

    def replace(
        self,
        df: DataFrame,
        days: Days | None = None,
        *,
        arranged: bool = False,
        run_id: str | None = None,
        **metrics: Column,
    ) -> Mapping[str, int]:
        """Atomically overwrite ``days``, or the whole table, with ``df`` and return the metrics."""
        staged = self.draft(df, days, arranged=arranged, **metrics)
        self.publish(df.sparkSession, staged, run_id)
        return staged.measures
