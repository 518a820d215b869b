"""An append-only table with idempotent writes keyed by batch id."""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adtally.schema import create_empty_df
from adtally.stores.files import Folder, literal_path

logger = logging.getLogger(__name__)

# Six hours of micro-batches at the usual trigger interval.
BATCHES_PER_COMPACTION = 360

_BATCH_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_BATCH_PREFIX = "batch_id="
_COMPACTED_PREFIX = "compacted-"
_SUPERSEDED_LIST = "_supersedes"


class TableSnapshot(NamedTuple):
    """A point-in-time listing of a table's folders. Each list is sorted by name."""

    compacted: list[str]
    batches: list[str]
    superseded: list[str]

    @property
    def current(self) -> list[str]:
        """The active folders, which together contain every row exactly once."""
        return self.compacted + self.batches


class BatchTable:
    """A Parquet table with a `batch_id=ID` folder per batch and a `compacted-N` folder per rewrite.

    Appending an existing batch is a no-op, so a job can safely replay it after a crash. A rewrite
    records the folders it supersedes, so it never hides concurrent appends.

    Columns of `schema` missing from a batch are read as null. Without a schema, the table accepts
    any columns but cannot be read until its first batch is written.

    If `compact_after` is set, an append first triggers compaction when the number of uncompacted
    batches exceeds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        compact_after: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.compact_after = compact_after

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Write `df` as `batch_id` unless that batch exists. Return whether it was written."""
        if self.has(batch_id):
            return False
        self._compact_if_due()
        with self.folder.staged(_format_batch_folder(batch_id)) as staging_dir:
            df.write.parquet(self.folder / staging_dir)
        return True

    def has(self, batch_id: str) -> bool:
        """Return whether the batch was committed, even if it has since been compacted."""
        return self.folder.exists(_format_batch_folder(batch_id))

    def parts(self) -> TableSnapshot:
        """Return a snapshot of the table's folders."""
        names = self.folder.names()
        compacted = [name for name in names if name.startswith(_COMPACTED_PREFIX)]
        batches = [name for name in names if name.startswith(_BATCH_PREFIX)]
        superseded = set()
        if compacted:
            superseded.update(
                self.folder.read_text(f"{compacted[-1]}/{_SUPERSEDED_LIST}").split()
            )
        return TableSnapshot(
            compacted=[name for name in compacted if name not in superseded],
            batches=[name for name in batches if name not in superseded],
            superseded=[name for name in names if name in superseded],
        )

    def batch_ids(self) -> list[str]:
        """Return the sorted ids of the uncompacted batches."""
        return [name.removeprefix(_BATCH_PREFIX) for name in self.parts().batches]

    def superseded(self) -> list[str]:
        """Return the superseded paths. Expire them only once their batches cannot be replayed."""
        return [self.folder / name for name in self.parts().superseded]

    def size(self) -> int:
        """Return the table size in bytes, excluding superseded folders."""
        return self._size(self.parts().current)

    def read(self, parts: TableSnapshot | None = None) -> DataFrame:
        """Read all rows as of the snapshot `parts`, or the latest snapshot by default."""
        return self._scan((parts or self.parts()).current)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows committed under `batch_id`."""
        if not self.has(batch_id):
            raise KeyError(f"{self.folder.path} holds no batch {batch_id}")
        return self._scan([_format_batch_folder(batch_id)])

    def compact(self) -> None:
        """Merge the batches appended since the last compaction into a few large files."""
        parts = self.parts()
        if parts.batches:
            self._supersede(
                parts, parts.batches, self._arranged(self._scan(parts.batches))
            )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table's contents with the result of applying `transform`."""
        parts = self.parts()
        self._supersede(parts, parts.current, transform(self._scan(parts.current)))

    def _compact_if_due(self) -> None:
        if self.compact_after is None or not self._needs_compaction(self.parts()):
            return
        try:
            self.compact()
        except FileExistsError:
            logger.info("another job has just compacted %s", self.folder.path)

    def _needs_compaction(self, parts: TableSnapshot) -> bool:
        return len(parts.batches) > self.compact_after

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into the layout used for compacted files."""
        return df.hint("rebalance")

    def _write_compacted(
        self, df: DataFrame, name: str, old_folders: Sequence[str]
    ) -> None:
        """Write `df` as the replacement for `old_folders`."""
        df.write.parquet(self.folder / name)

    def _supersede(
        self, parts: TableSnapshot, old_folders: Sequence[str], df: DataFrame
    ) -> None:
        """Atomically replace `old_folders` with `df`.

        Concurrent rewrites of the same snapshot target the same folder, so only one can commit.
        """
        version = (
            int(parts.compacted[-1].removeprefix(_COMPACTED_PREFIX))
            if parts.compacted
            else 0
        )
        with self.folder.staged(f"{_COMPACTED_PREFIX}{version + 1:08d}") as staging_dir:
            self._write_compacted(df, staging_dir, old_folders)
            superseded = "\n".join([*parts.superseded, *old_folders])
            self.folder.write_text(f"{staging_dir}/{_SUPERSEDED_LIST}", superseded)

    def _size(self, names: Sequence[str]) -> int:
        return sum(map(self.folder.size, names))

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if self.schema and not names:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        paths = (literal_path(self.folder / name) for name in names)
        return reader.parquet(
            *paths, recursiveFileLookup=True, mergeSchema=not self.schema
        )


@dataclass(frozen=True)
class StagedBatch:
    """A batch staged in the table's subfolder `name` until it is committed."""

    table: BatchTable
    name: str

    def exists(self) -> bool:
        """Return whether the batch has been fully written."""
        return self.table.folder.exists(self.name)

    def write(self, df: DataFrame) -> None:
        """Write `df` unless an earlier attempt already wrote this batch."""
        if not self.exists():
            with self.table.folder.staged(self.name) as staging_dir:
                df.write.parquet(self.table.folder / staging_dir)

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table._scan([self.name])


class StagedBatchTable(BatchTable):
    """A table whose batches can be staged in advance, invisible to readers until committed."""

    def draft(self, batch_id: str, sources: Sequence[str] | None) -> StagedBatch:
        """Return the staging location for a batch of `sources`, or its final one if committed.

        A batch that has lost a source since a crash gets a new location and is therefore rewritten.
        """
        if self.has(batch_id):
            return StagedBatch(self, _format_batch_folder(batch_id))
        digest = hashlib.sha256(json.dumps(sorted(sources or ())).encode()).hexdigest()
        return StagedBatch(self, f"_drafts/{batch_id}-{digest[:16]}")

    def append(self, batch_id: str, batch: DataFrame | StagedBatch) -> bool:
        """Commit `batch` unless `batch_id` exists. Return whether it was committed.

        A staged batch is committed by renaming its folder.
        """
        if not isinstance(batch, StagedBatch):
            return super().append(batch_id, batch)
        if self.has(batch_id):
            return False
        self._compact_if_due()
        self.folder.move(batch.name, _format_batch_folder(batch_id))
        return True


def _format_batch_folder(batch_id: str) -> str:
    if not _BATCH_ID.fullmatch(batch_id):
        raise ValueError(f"a batch id must match {_BATCH_ID.pattern}, not {batch_id!r}")
    return _BATCH_PREFIX + batch_id
