"""Real-time spend per order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from adtally.functions.times import HOUR, period_number
from adtally.operators.lines import validate_lines
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import sum_columns
from adtally.reports.hourly import apply_margins
from adtally.schema import MESSAGE_ID, MESSAGE_ID_SCHEMA, ORDER_KEYS, build_string_ddl
from adtally.stores.distinct_table import DeduplicatedTable
from adtally.stores.keyed_table import UpsertTable
from adtally.streaming.base import StreamJob

_ORDER_DAY_KEYS = (*ORDER_KEYS, "reqdate")
_CHARGES_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, {build_string_ddl(_ORDER_DAY_KEYS)}, "
    "cost double, payment double"
)
_TOTALS_SCHEMA = (
    f"{build_string_ddl(_ORDER_DAY_KEYS)}, messages bigint, cost double, payment double, "
    "last_arrived_at timestamp"
)


class LiveBilling(StreamJob):
    """Maintains running daily cost and payment totals for each order.

    `margins` is called for every batch, so margin changes apply without a restart. The `charges`
    table deduplicates by message ID, so redelivered messages are not billed twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, margins: Callable[[], DataFrame]
    ):
        super().__init__(spark, path)
        self.margins = margins
        self.charges = DeduplicatedTable(
            spark, f"{path}/charges", _CHARGES_SCHEMA, MESSAGE_ID
        )
        self.totals = UpsertTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, _ORDER_DAY_KEYS
        )

    def plan(self, source: DataFrame) -> DataFrame:
        period = period_number(unix_seconds("arrived_at"), HOUR).alias("period")
        billable_df = filter_without_pushdown(
            validate_lines(source), "reason IS NULL AND billable"
        )
        return billable_df.select(
            *MESSAGE_ID, "arrived_at", *_ORDER_DAY_KEYS, "cost", period
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        increment_df = self.charges.add(
            batch_id, apply_margins(batch_df, self.margins())
        ).select(
            *_ORDER_DAY_KEYS,
            lit(1).alias("messages"),
            "cost",
            "payment",
            col("arrived_at").alias("last_arrived_at"),
        )
        last_arrival = F.max("last_arrived_at").alias("last_arrived_at")
        self.totals.accumulate(
            batch_id,
            increment_df,
            *sum_columns("messages", "cost", "payment"),
            last_arrival,
        )

    def read(self) -> DataFrame:
        return self.totals.read()
