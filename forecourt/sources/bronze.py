"""The bronze layer: raw source rows, stored as one Parquet folder per batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.runtime import files
from forecourt.schemas import BRONZE_SCHEMA
from forecourt.sources.layers import LayerFolder
from forecourt.sources.manifest import Manifest
from forecourt.sources.sales import LowerBound
from forecourt.sources.tables import empty_dataframe


class BronzeBatch(NamedTuple):
    """A bronze folder and its date id range. The range is unknown for adopted external data."""

    path: str
    start: LowerBound | None = None
    last: str | None = None
    superseded_from: LowerBound | None = None
    """Rows from this bound onward are superseded. They remain only in adopted data and are filtered out on read."""

    @classmethod
    def from_record(cls, record: dict) -> BronzeBatch:
        """Deserialize a manifest record, converting JSON lists back to lower bounds."""
        return cls(
            **{
                name: LowerBound(*value) if isinstance(value, list) else value
                for name, value in record.items()
            }
        )

    def may_reach(self, start: LowerBound) -> bool:
        """Return whether the batch may contain active rows from ``start`` onward."""
        ends_before_start = self.last is not None and LowerBound(self.last) < start
        is_range_superseded = (
            self.superseded_from is not None and self.superseded_from <= start
        )
        return not (ends_before_start or is_range_superseded)


class BronzeLayer:
    """A warehouse's bronze batches. ``folder`` holds exactly the committed ones, for batch and streaming readers.

    A new batch supersedes all rows in older batches from its lower bound onward. This handles replays,
    lookback windows and leftover rows in adopted data. A partially superseded batch is rewritten, but adopted
    data is never modified: its superseded rows are filtered out on read.
    """

    def __init__(self, manifest: Manifest):
        self.folder = LayerFolder(manifest.spark, manifest.root, "bronze/batches")
        self._manifest = manifest
        self._spark = manifest.spark

    def batches(self) -> list[BronzeBatch]:
        """Return the active batches, oldest first."""
        return [
            BronzeBatch.from_record(record)
            for record in self._manifest.read().get("bronze_batches", [])
        ]

    def revision(self) -> int:
        """Return the number of committed changes, which downstream stages use to check if they are up to date."""
        return len(self._changes())

    def changed_from(self, revision: int) -> LowerBound | None:
        """Return the lower bound of the rows changed since ``revision``, or None if any row may have changed."""
        later_changes = self._changes()[revision:] if revision > 0 else []
        return (
            LowerBound(*min(later_changes))
            if later_changes and None not in later_changes
            else None
        )

    def read(self, batches: list[BronzeBatch] | None = None) -> DataFrame:
        """Read the active rows of the given batches, or of all batches by default."""
        paths_by_cutoff = defaultdict(list)
        for batch in self.batches() if batches is None else batches:
            paths_by_cutoff[batch.superseded_from].append(batch.path)
        dfs = [
            self._scan(paths, superseded_from)
            for superseded_from, paths in paths_by_cutoff.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(self._spark, BRONZE_SCHEMA)
        )

    def read_from(self, start: LowerBound) -> DataFrame:
        """Read the rows from ``start`` onward. Batches that end earlier are pruned without listing their files."""
        return self.read(
            [batch for batch in self.batches() if batch.may_reach(start)]
        ).filter(start.reached())

    def stage(
        self, sales_df: DataFrame, start: LowerBound, max_date_id: str
    ) -> BronzeBatch:
        """Stage the sales for a date id range as a new batch, invisible to readers until :meth:`publish`."""
        return BronzeBatch(
            self._write(sales_df.withColumn("batch_name", lit(_new_batch_name()))),
            start,
            max_date_id,
        )

    def publish(self, batch: BronzeBatch, extra_entries: Mapping[str, str]) -> None:
        """Commit a staged batch and ``extra_entries`` to the manifest atomically."""
        self._store([*self._before(batch.start), batch], batch.start, extra_entries)

    def discard(self, start: LowerBound) -> None:
        """Remove the rows from ``start`` onward."""
        remaining_batches = self._before(start)
        if remaining_batches != self.batches():
            self._store(remaining_batches, changed_from=start)

    def replace_all(self, df: DataFrame) -> None:
        """Replace all batches with a single one. The old batches stay readable until the write completes."""
        self._store([BronzeBatch(self._write(df))])

    def arrange(self) -> None:
        """Sync ``folder`` with the manifest, in case a job stopped after committing but before moving the batches."""
        self.folder.show([batch.path for batch in self.batches()])

    def mark_as_changed(self) -> None:
        """Mark every row as changed to force a full rebuild of all downstream tables."""
        self._store(self.batches())

    def adopt(self, path: str) -> None:
        """Register existing Parquet data in place as the oldest batch. The data is never modified."""
        self._store(
            [BronzeBatch(files.qualify_path(self._spark, path)), *self.batches()]
        )

    def _before(self, start: LowerBound) -> list[BronzeBatch]:
        """Return the batches that remain after dropping the rows from ``start`` onward, truncating as needed."""
        earlier_batches = [
            batch
            for batch in self.batches()
            if batch.start is None or batch.start < start
        ]
        return [
            self._cut(batch, start) if batch.may_reach(start) else batch
            for batch in earlier_batches
        ]

    def _cut(self, batch: BronzeBatch, start: LowerBound) -> BronzeBatch:
        truncated_batch = batch._replace(superseded_from=start)
        if (
            self.folder.owns(batch.path)
            and not self.read([batch]).filter(start.reached()).isEmpty()
        ):
            return truncated_batch._replace(
                path=self._write(self.read([truncated_batch]))
            )
        return truncated_batch

    def _write(self, df: DataFrame) -> str:
        return self.folder.write(df.to(BRONZE_SCHEMA))

    def _scan(self, paths: list[str], superseded_from: LowerBound | None) -> DataFrame:
        df = self._spark.read.schema(BRONZE_SCHEMA).parquet(*self.folder.locate(paths))
        return df.filter(superseded_from.not_reached()) if superseded_from else df

    def _changes(self) -> list[list | None]:
        """Return the lower bound of each revision's changes. None means that all rows changed."""
        return self._manifest.read().get("bronze_changes", [])

    def _store(
        self,
        batches: list[BronzeBatch],
        changed_from: LowerBound | None = None,
        extra_entries: Mapping[str, str] | None = None,
    ) -> None:
        records = [batch._asdict() for batch in batches]
        changes = [*self._changes(), changed_from]
        self._manifest.update(
            {
                "bronze_batches": records,
                "bronze_changes": changes,
                **(extra_entries or {}),
            }
        )
        self.arrange()


def _new_batch_name() -> str:
    """Return a timestamped batch name that sorts chronologically."""
    return datetime.now(timezone.utc).strftime("run_%Y%m%dT%H%M%S_%f")
