"""First-seen state shared by the batch and streaming jobs."""

import logging
import math
import secrets
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    current_timestamp,
    left,
    length,
    lit,
    nvl2,
    sha2,
)

from adtally.operators.first_seen import deduplicate_by_row_key, drop_known_keys
from adtally.operators.joins import prefilter_by_keys
from adtally.operators.key_owners import (
    MIN_UNAMBIGUOUS_UUID_LENGTH,
    find_keys_for_ads,
    keys_of_devices,
    keys_of_other_devices,
)
from adtally.operators.key_ranges import build_key_range_filter
from adtally.operators.ranking import first_rows
from adtally.rules import ParsingRules
from adtally.schema import AD_KEYS, GROUP_KEYS, build_string_ddl
from adtally.session import materialize, settings
from adtally.stores.batch_table import BatchTable, TableSnapshot

logger = logging.getLogger(__name__)

# Imported keys populate only the first two columns.
SCHEMA = (
    "row_key string, written_at timestamp, "
    f"kind string, job string, source string, {build_string_ddl(GROUP_KEYS)}"
)
BUCKET_BYTES = 256 << 20
# Above this many uncompacted batches, prefiltering by the incoming keys before shuffling pays off.
FEW_BATCHES = 8

# Approximate size of a stored key.
_KEY_BYTES = 32
# Minimum common prefix length for an ad's keys, unless its ids are empty or irregular.
_AD_CHARACTERS = 12
_SPELLING_PREFIX = "_keys="
# Lets a sort-merge join reuse the sort order of the buckets, each of which is a single file.
_BUCKET_ORDERING_CONFIG = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class AudienceState(BatchTable):
    """Stores every show and click key seen, with the job, source and group it is attributed to.

    The table is created on first write. It grows without bound while batches do not, so most data
    is kept in a few bucketed, sorted runs that can be joined without shuffling them. Keys are
    prefixed by ad, so a batch reads only the Parquet pages for its own ads. Only the batch and the
    uncompacted keys are shuffled. Once those keys exceed `compact_after` batches or `recent_bytes`,
    a background compaction merges them into a new run without blocking later batches.

    Jobs may run concurrently without locking. If two see a new key at the same time, both insert
    it; the key is attributed to the earlier write, and a later compaction drops the duplicate.

    Keys of inactive ads can be moved to the `retired` table, which batches do not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 30,
        recent_bytes: int = 1 << 30,
    ):
        super().__init__(spark, path, SCHEMA, compact_after)
        self.retired = BatchTable(spark, f"{path}/retired", SCHEMA)
        self.recent_bytes = recent_bytes
        self._compaction: Thread | None = None

    def reserve_for(self, rules: ParsingRules) -> None:
        """Record the key format of `rules`, raising if the table already uses a different one.

        With mismatched formats, every key would be treated as unseen.
        """
        format_marker = _SPELLING_PREFIX + (
            "by-event" if rules.audience_by_event else "by-record"
        )
        if set(self.folder.names(prefix=_SPELLING_PREFIX)) - {format_marker}:
            raise ValueError(
                f"{self.folder.path} holds the audience keys of other rules"
            )
        self.folder.create(format_marker)

    def take_over(self, keys: DataFrame) -> None:
        """Import keys from another state, given as unique `row_key` values with `written_at`."""
        keys = keys.select("row_key", "written_at")
        parts = self.parts()
        if not parts.current and keys.count() * _KEY_BYTES > self.recent_bytes:
            self._supersede(
                parts, [], self.read(parts).unionByName(keys, allowMissingColumns=True)
            )
        else:
            self._claim(f"taken-over-{uuid.uuid4().hex}", keys)

    def add(self, batch_id: str, job: str, df: DataFrame) -> None:
        """Insert the unseen keys from `df`, the output of `get_first_occurrences`.

        Use `read_batch` to get the inserted rows. Replays are idempotent: a batch keeps the keys
        from its first run, so it neither duplicates them nor treats them as already seen.
        """
        metadata = {"written_at": current_timestamp(), "job": lit(job)}
        self._claim(
            batch_id, deduplicate_by_row_key(df).withColumns(metadata).drop("position")
        )

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose `row_key` is not in the state."""
        parts = self.parts()
        recent_df = self._scan(parts.batches)
        if not parts.compacted and len(parts.batches) <= FEW_BATCHES:
            return drop_known_keys(candidates, recent_df)

        candidates = materialize(candidates)
        ad_columns = [name for name in ("kind", *AD_KEYS) if name in candidates.columns]
        key_prefix = left("row_key", lit(_AD_CHARACTERS))
        range_filter = build_key_range_filter(
            candidates, "row_key", [*ad_columns, key_prefix]
        )
        if len(parts.batches) > FEW_BATCHES:
            recent_df = prefilter_by_keys(recent_df, candidates, ["row_key"])
        # Spark shuffles the join side with fewer partitions, which must be the incoming batch.
        runs = map(self._bucketed_keys, sorted(parts.compacted, key=self._buckets))
        for existing_df in (recent_df, *runs):
            candidates = drop_known_keys(candidates, existing_df.filter(range_filter))
        return candidates

    def credits(self) -> DataFrame:
        """Return the keys attributed to jobs, excluding imported keys."""
        keys = self.read().filter("job IS NOT NULL").union(self.retired.read())
        return _get_earliest_per_key(keys).filter("job IS NOT NULL")

    def keep_only(self, active_ads: DataFrame) -> None:
        """Move keys that cannot belong to any of the `active_ads` to the `retired` table.

        Batch cost then scales with the audience of active ads rather than all historical ads.
        If an ad is reactivated, batches treat its audience as new, but `credits` does not.
        """

        def retire_inactive_keys(keys: DataFrame) -> DataFrame:
            inactive_df = drop_known_keys(keys, find_keys_for_ads(keys, active_ads))
            batch_id = f"ended-{uuid.uuid4().hex}"
            self.retired.append(batch_id, inactive_df)
            return drop_known_keys(keys, self.retired.read_batch(batch_id))

        self.rewrite(retire_inactive_keys)

    def forget(self, devices: DataFrame, ads: DataFrame | None = None) -> None:
        """Erase the active and retired keys for every `uuid` in `devices`.

        An imported key matches a short uuid only if its ad appears in `ads` or in the state itself.
        Keys used by `credits` are anonymized rather than deleted, so historical metrics do not
        change. The original keys remain in storage until the superseded folders are expired.
        """
        short_uuids = devices.filter(
            length("uuid").between(1, MIN_UNAMBIGUOUS_UUID_LENGTH - 1)
        )
        if ads is None and not short_uuids.isEmpty():
            logger.warning(
                "without a list of ads, short uuids may stay in imported keys"
            )
        self._erase(keys_of_devices, devices, ads)

    def forget_all_but(self, devices: DataFrame, ads: DataFrame | None = None) -> None:
        """Like `forget`, but erase every device not in `devices`. Keys without a uuid are kept."""
        self._erase(keys_of_other_devices, devices, ads)

    def compact(self) -> None:
        """Merge the uncompacted keys and any runs of similar or smaller size into a bucketed run.

        Each run stays over twice as large as the next, which limits write amplification.
        """
        self.await_compaction()
        self._merge_runs(self.parts())

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        self.await_compaction()
        super().rewrite(transform)

    def await_compaction(self) -> None:
        """Wait for any running background compaction to finish."""
        if self._compaction:
            self._compaction.join()

    def _erase(
        self,
        find_keys: Callable[..., DataFrame],
        devices: DataFrame,
        ads: DataFrame | None,
    ) -> None:
        uuids = materialize(devices.select("uuid").filter("uuid != ''").distinct())
        stored_ads = self.read().union(self.retired.read()).select(*AD_KEYS)
        all_ads = stored_ads if ads is None else stored_ads.union(ads.select(*AD_KEYS))
        known_ads = materialize(all_ads.dropna().distinct())
        salted_hash = sha2(concat(lit(secrets.token_hex()), "row_key"), 256)

        def erase_keys(keys: DataFrame, affects_attribution: Column) -> DataFrame:
            matches = (
                find_keys(keys, uuids, known_ads)
                .distinct()
                .withColumn("erase", lit(True))
            )
            return (
                keys.join(matches.hint("merge"), "row_key", "left")
                .filter(col("erase").isNull() | affects_attribution)
                .withColumn("row_key", nvl2("erase", salted_hash, "row_key"))
                .drop("erase")
            )

        self.rewrite(lambda keys: erase_keys(keys, col("job").isNotNull()))
        if self.retired.parts().current:
            self.retired.rewrite(lambda keys: erase_keys(keys, lit(True)))

    def _claim(self, batch_id: str, candidates: DataFrame) -> None:
        if not self.has(batch_id):
            with settings(candidates.sparkSession, _BUCKET_ORDERING_CONFIG):
                self.append(batch_id, self.unseen(candidates))

    def _needs_compaction(self, parts: TableSnapshot) -> bool:
        return (
            super()._needs_compaction(parts)
            or self._size(parts.batches) > self.recent_bytes
        )

    def _compact_if_due(self) -> None:
        is_compacting = self._compaction and self._compaction.is_alive()
        if not is_compacting and self._needs_compaction(parts := self.parts()):
            self._compaction = Thread(
                target=self._merge_beside_batches, args=[parts], daemon=False
            )
            self._compaction.start()

    def _merge_beside_batches(self, parts: TableSnapshot) -> None:
        # Use a separate scheduler pool so a long compaction leaves half the executors for batches.
        self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", "compaction")
        try:
            self._merge_runs(parts)
        except FileExistsError:
            logger.info("another job has just compacted %s", self.folder.path)

    def _merge_runs(self, parts: TableSnapshot) -> None:
        to_merge = parts.batches
        total_bytes = self._size(parts.batches)
        for run in reversed(parts.compacted):
            if self.folder.size(run) > 2 * total_bytes:
                break
            to_merge = [run, *to_merge]
            total_bytes = total_bytes + self.folder.size(run)
        if parts.batches:
            self._supersede(parts, to_merge, self._scan(to_merge))

    def _write_compacted(
        self, df: DataFrame, name: str, old_folders: Sequence[str]
    ) -> None:
        min_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        total_bytes = self._size(old_folders) or df.count() * _KEY_BYTES
        num_buckets = min(
            max(min_buckets, math.ceil(total_bytes / BUCKET_BYTES)), max_buckets
        )
        keys = _get_earliest_per_key(df.repartition(num_buckets, "row_key"))
        writer = keys.write.bucketBy(num_buckets, "row_key").sortBy("row_key")
        with self._catalog_entry() as table:
            writer.saveAsTable(table, format="parquet", path=self.folder / name)
        self.folder.write_text(f"{name}/_buckets", str(num_buckets))

    def _buckets(self, name: str) -> int:
        return int(self.folder.read_text(f"{name}/_buckets"))

    def _bucketed_keys(self, name: str) -> DataFrame:
        num_buckets = self._buckets(name)
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (row_key string) USING parquet CLUSTERED BY (row_key) "
                f"SORTED BY (row_key) INTO {num_buckets} BUCKETS LOCATION :path",
                args={"path": self.folder / name},
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark keeps bucketing metadata in its catalog.

        Dropping the table on exit affects neither its files nor query plans already built from it.
        """
        table = f"adtally_keys_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _get_earliest_per_key(keys: DataFrame) -> DataFrame:
    return first_rows(keys, ["row_key"], ["written_at", asc_nulls_last("job")])
