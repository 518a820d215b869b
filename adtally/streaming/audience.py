"""Streaming audience metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate

from adtally.operators.first_seen import get_first_occurrences
from adtally.operators.lines import filter_valid_lines, validate_lines
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates
from adtally.reports.estimates import build_user_sketch
from adtally.schema import GROUP_KEYS, build_string_ddl
from adtally.session import cached
from adtally.stores.audience_state import AudienceState
from adtally.streaming.base import LiveAggregate, StreamJob


class NewAudience(StreamJob):
    """Adds unseen keys to the audience state and tracks each key's first arrival time."""

    name = "new-audience"

    def __init__(self, spark: SparkSession, path: str, state: AudienceState):
        super().__init__(spark, path)
        self.state = state
        self.arrivals = self._output(
            "arrivals", "kind string, row_key string, arrived_at timestamp"
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        records_df = filter_valid_lines(validate_lines(batch_df)).withColumnRenamed(
            "topic", "source"
        )
        with cached(
            get_first_occurrences(records_df, ["arrived_at"], ["source", *GROUP_KEYS])
        ) as first_seen_df:
            self.state.add(batch_id, self.name, first_seen_df)
            # Record known keys too, because a later batch may contain an earlier arrival time.
            arrivals_df = first_seen_df.select("kind", "row_key", "position.arrived_at")
            self.arrivals.append(batch_id, arrivals_df)

    def read(self) -> DataFrame:
        added_keys_df = self.state.read().filter(col("job") == self.name).hint("merge")
        return (
            self.arrivals.read()
            .join(added_keys_df, "row_key", "semi")
            .groupBy("kind", "row_key")
            .agg(F.min("arrived_at").alias("first_arrived_at"))
        )


class HourlyReach(LiveAggregate):
    """Estimates unique users reached per advertiser and hour, with a small HLL sketch per group."""

    _KEYS = ("advertisersid", "reqdate", "reqhour")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{build_string_ddl(self._KEYS)}, shows bigint, reach bigint"
        super().__init__(spark, path, schema, self._KEYS)

    def plan(self, source: DataFrame) -> DataFrame:
        return (
            filter_without_pushdown(
                validate_lines(source), "reason IS NULL AND isshow = 1 AND uuid != ''"
            )
            .groupBy(*self._KEYS)
            .agg(
                *build_metric_aggregates("shows"),
                hll_sketch_estimate(build_user_sketch()).alias("reach"),
            )
        )
