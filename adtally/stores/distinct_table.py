"""A table that deduplicates rows across batches, however late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.operators.joins import prefilter_by_keys
from adtally.operators.ranking import first_rows
from adtally.session import cached
from adtally.stores.batch_table import BatchTable

# A batch that spans more periods than this falls back to a full table scan.
MAX_LISTED_PERIODS = 1000


class DeduplicatedTable(BatchTable):
    """A batch table whose rows are unique on `keys`.

    Every row needs a non-null numeric `period` that is the same for all its duplicates, such as the
    event hour. A batch is compared only with stored rows from the same periods, and Parquet
    statistics let the scan skip the compacted files of other periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 120,
    ):
        super().__init__(spark, path, f"{schema}, period bigint", compact_after)
        self.keys = list(keys)

    def add(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, insert the rows with new keys, and return them as stored.

        Replaying a batch returns the rows inserted by its first run.
        """
        if not self.has(batch_id):
            self._append_unseen(batch_id, first_rows(df, self.keys, ["period"]))
        return self.read_batch(batch_id)

    def read_periods(self, periods_df: DataFrame) -> DataFrame:
        """Read the rows for each `period` in `periods_df`, or all rows if it has too many."""
        periods = periods_df.select("period").distinct().take(MAX_LISTED_PERIODS + 1)
        if len(periods) > MAX_LISTED_PERIODS:
            return self.read()
        return self.read().filter(col("period").isin([row.period for row in periods]))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "period").sortWithinPartitions("period")

    def _append_unseen(self, batch_id: str, df: DataFrame) -> None:
        if not self.parts().current:
            self.append(batch_id, df)
            return
        with cached(df):
            stored_df = self.read_periods(df)
            known_keys = prefilter_by_keys(
                stored_df.select(self.keys), df, self.keys
            ).hint("merge")
            self.append(batch_id, df.join(known_keys, self.keys, "anti"))
