"""An upsert table that keeps one current row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, desc, lit

from adtally.operators.joins import prefilter_by_keys
from adtally.operators.ranking import first_rows
from adtally.session import cached
from adtally.stores.batch_table import BatchTable

# Up to this size, merging an increment with the full table is cheaper than prefiltering by key.
SMALL_TABLE_BYTES = 32 << 20


class UpsertTable:
    """A merge-on-read table with idempotent batch upserts and null-safe key matching.

    Each batch appends a new version of only the rows it changes, and replaying a batch is a no-op.
    Compaction drops superseded versions every `compact_after` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 30,
    ):
        self.versions = BatchTable(spark, path, f"{schema}, version int")
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self.versions.parts()
        stored_df = self.versions.read(parts)
        # Keys are unique within a directory, so a single one needs no deduplication shuffle.
        return (
            self._newest(stored_df)
            if len(parts.current) > 1
            else stored_df.drop("version")
        )

    def upsert(self, batch_id: str, df: DataFrame) -> bool:
        """Upsert `df`, which must be unique by key, and return whether the batch was new."""
        if self.versions.has(batch_id):
            return False
        if len(self.versions.batch_ids()) > self.compact_after:
            self.versions.rewrite(
                lambda stored_df: self._newest(stored_df).withColumn("version", lit(0))
            )
        version = len(self.versions.batch_ids()) + 1
        return self.versions.append(batch_id, df.withColumn("version", lit(version)))

    def accumulate(
        self, batch_id: str, increment_df: DataFrame, *agg_exprs: Column
    ) -> None:
        """Merge `increment_df` into the stored totals, unless the batch is already committed.

        `increment_df` has the table's columns and any number of rows per key. `agg_exprs` combine
        those rows with each other and with the stored row.
        """
        if self.versions.has(batch_id):
            return
        stored_df = self.versions.read()
        if self.versions.size() <= SMALL_TABLE_BYTES:
            self.upsert(batch_id, self._merged(stored_df, increment_df, agg_exprs))
            return
        with cached(increment_df.groupBy(self.keys).agg(*agg_exprs)) as totals_df:
            self.upsert(
                batch_id,
                self._merged(
                    prefilter_by_keys(stored_df, totals_df, self.keys),
                    totals_df,
                    agg_exprs,
                ),
            )

    def _merged(
        self, stored_df: DataFrame, increment_df: DataFrame, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        combined_df = increment_df.withColumn("touched", lit(True)).unionByName(
            self._newest(stored_df).withColumn("touched", lit(False))
        )
        merged_df = combined_df.groupBy(self.keys).agg(
            *agg_exprs, bool_or("touched").alias("touched")
        )
        return merged_df.filter("touched").drop("touched")

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return first_rows(stored_df, self.keys, [desc("version")]).drop("version")
