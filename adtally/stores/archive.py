"""The record archive used by historical reports."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, shiftright

from adtally.operators.joins import lookup_join
from adtally.operators.lines import tokenize
from adtally.operators.ranking import with_global_row_number
from adtally.schema import LINE_ID, LOG_FIELDS, build_string_ddl
from adtally.session import materialize
from adtally.sources.log_folder import is_pending
from adtally.stores.batch_table import BatchTable

_MAX_ID = (1 << 63) - 1
_ID_BLOCK_BITS = 48


class RecordArchive(BatchTable):
    """Stores tokenized but uncleaned records with their source file and line number.

    Each load is one batch, so files are archived atomically. The set of loaded files is derived
    from the records, so there is no separate manifest that a crash could leave out of sync.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"file_name string, line_no bigint, record_id bigint, {build_string_ddl(LOG_FIELDS)}"
        super().__init__(spark, path, schema)

    def take_over(self, records: DataFrame) -> None:
        """Seed the archive with `records` imported from an earlier one, preserving their ids."""
        self.append("taken-over", records.select("record_id", *LOG_FIELDS))

    def load(self, lines: DataFrame) -> int:
        """Ingest completed log files that are not yet archived and return the number of rows added.

        Every line with a non-empty field becomes a record, even if malformed. Within a file, ids
        increase with the line number.
        """
        archived = materialize(
            self.loaded().groupBy("file_name").agg(lit(True).alias("is_in"))
        )
        completed_df = lines.filter(
            ~is_pending(col("file_name")) & col("line").rlike("[^,]")
        )
        new_df = lookup_join(completed_df, archived, ["file_name"]).filter(
            "is_in IS NULL"
        )
        numbered = with_global_row_number(new_df.select(*LINE_ID, "line"), LINE_ID)
        if num_rows := numbered.count():
            start_id = self._free_ids(num_rows)
            record_id = (col("place") - 1 + start_id).alias("record_id")
            fields = (
                get("tokens", index).alias(name)
                for index, name in enumerate(LOG_FIELDS)
            )
            self.append(
                f"from_{start_id}",
                tokenize(numbered).select(*LINE_ID, record_id, *fields),
            )
        return num_rows

    def loaded(self) -> DataFrame:
        """Return the records ingested from log files, excluding imported records."""
        return self.read().filter("file_name IS NOT NULL")

    def _free_ids(self, num_ids: int) -> int:
        """Return the start of a range of `num_ids` unused ids.

        The range follows the current maximum id, or starts an unused block if that would overflow.
        """
        current_max = self.read().agg(F.max("record_id")).first()[0] or 0
        if current_max + num_ids <= _MAX_ID:
            return current_max + 1
        blocks_df = (
            self.read().select(shiftright("record_id", _ID_BLOCK_BITS)).distinct()
        )
        used_blocks = {block for (block,) in blocks_df.collect()}
        return (
            next(block for block in count() if block not in used_blocks)
            << _ID_BLOCK_BITS
        )
