"""Load margin service documents into tables and apply their margins to records."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, unix_micros, when

from adtally.functions.money import gross_up_cost
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import first_rows
from adtally.reports.hourly import apply_margins
from adtally.reports.margins import get_latest_margins, get_margins_by_document
from adtally.rules import ParsingRules
from adtally.session import materialize
from adtally.sources.margin_service import (
    ENTRY_SCHEMA,
    FETCH_ORDER,
    parse_margin_entries,
    filter_valid_margins,
)
from adtally.stores.batch_table import BATCHES_PER_COMPACTION, BatchTable
from adtally.stores.keyed_table import UpsertTable
from adtally.stores.plain import write_table

logger = logging.getLogger(__name__)

_MAX_TIMESTAMP = (1 << 63) - 1


class MarginFeed:
    """Provides each report batch with margins from the latest document returned by `fetch`.

    Each batch's margins are persisted at `path`, along with any validation errors. A replay reads
    that snapshot, so it produces the same payments even if the margins have since changed.
    """

    def __init__(self, spark: SparkSession, path: str, fetch: Callable[[], DataFrame]):
        self.entries = BatchTable(spark, path, ENTRY_SCHEMA, BATCHES_PER_COMPACTION)
        self.fetch = fetch

    def margins_for(self, batch_id: str) -> DataFrame | None:
        """Return a batch's `advertiser_id` and `margin` rows, or None without a valid document."""
        if not self.entries.has(batch_id):
            latest_document = (
                self.fetch().orderBy(*FETCH_ORDER, ascending=False).limit(1)
            )
            self.entries.append(batch_id, parse_margin_entries(latest_document))
        entries = self.entries.read_batch(batch_id)
        problem_counts = dict(entries.groupBy("problem").count().collect())
        if not problem_counts or "bad_body" in problem_counts:
            logger.warning(
                "%s has no good margin document, so payment equals cost", batch_id
            )
            return None
        if non_numeric_count := problem_counts.get("not_a_number"):
            logger.warning(
                "%d margins for %s are no numbers", non_numeric_count, batch_id
            )
        return filter_valid_margins(entries).select("advertiser_id", "margin")

    def price(
        self, batch_id: str, records: DataFrame, rules: ParsingRules
    ) -> DataFrame:
        """Return the records with `payment` calculated from the batch's margins, if any."""
        margins = self.margins_for(batch_id)
        return records if margins is None else apply_margins(records, margins, rules)


class MarginHistory:
    """Prices each record using the latest margin response as of its arrival time.

    A backlog is therefore billed as if it had been processed on arrival, regardless of batch
    boundaries. Arrival time is `arrived_at` for a message and, for a log line, the `modified_at`
    that `listing` returns for its `file_name`; unlisted files use the latest response. Both
    callables are invoked for every batch, so new margins take effect without a restart.
    """

    def __init__(
        self,
        responses: Callable[[], DataFrame],
        listing: Callable[[], DataFrame] | None = None,
    ):
        self.responses = responses
        self.listing = listing

    def price(
        self, batch_id: str, records: DataFrame, rules: ParsingRules
    ) -> DataFrame:
        """Calculate each record's `payment`, falling back to cost if no valid response applies."""
        timestamped = self._timed(records)
        fetched = unix_micros("fetched_at").alias("fetched")
        entries = materialize(parse_margin_entries(self._in_force_during(timestamped)))
        effective_fetch_time = when(lit(False), col("came_in"))
        responses = entries.select(fetched, "good").distinct().collect()
        for fetch_time, is_valid in sorted(responses, reverse=True):
            effective_fetch_time = effective_fetch_time.when(
                col("came_in") >= fetch_time, fetch_time if is_valid else None
            )
            if not is_valid:
                logger.warning(
                    "%s spans a bad margin document, where payment is cost", batch_id
                )
        advertiser = col("advertiser_id").alias("advertisersid")
        margins = filter_valid_margins(entries).select(advertiser, fetched, "margin")
        timestamped = timestamped.withColumn("fetched", effective_fetch_time)
        joined = lookup_join(timestamped, margins, ["advertisersid", "fetched"])
        bill_at_cost = col("fetched").isNull() | (col("advertisersid") == "")
        payment = gross_up_cost(
            col("cost"), when(bill_at_cost, 0.0).otherwise(col("margin")), rules
        )
        return joined.withColumn("payment", payment).select(records.columns)

    def _timed(self, records: DataFrame) -> DataFrame:
        """Add the arrival time as `came_in`, in epoch microseconds."""
        if "arrived_at" in records.columns:
            return records.withColumn("came_in", unix_micros("arrived_at"))
        if not self.listing:
            return records.withColumn("came_in", lit(_MAX_TIMESTAMP))
        files = self.listing().select(col("file_name").alias("source"), "modified_at")
        arrival_time = coalesce(unix_micros("modified_at"), lit(_MAX_TIMESTAMP))
        return lookup_join(records, files, ["source"]).withColumn(
            "came_in", arrival_time
        )

    def _in_force_during(self, timestamped: DataFrame) -> DataFrame:
        fetched = unix_micros("fetched_at")
        min_arrival, max_arrival = timestamped.agg(
            F.min("came_in"), F.max("came_in")
        ).first()
        responses = self.responses().filter(fetched <= max_arrival)
        lower_bound = (
            responses.filter(fetched <= min_arrival).agg(F.max(fetched)).first()[0]
        )
        if lower_bound is not None:
            responses = responses.filter(fetched >= lower_bound)
        return first_rows(responses, ["fetched_at"], [desc("fetch_id")])


class MarginDimension(UpsertTable):
    """Dimension table of each advertiser's current margin and its source document's `fetch_id`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "advertiser_id string, margin double, fetch_id bigint"
        super().__init__(spark, path, schema, ["advertiser_id"])

    def apply(self, batch_id: str, documents: DataFrame) -> None:
        """Upsert the margins from `documents` in fetch order. Advertisers are never deleted."""
        latest = get_latest_margins(parse_margin_entries(documents))
        self.upsert(batch_id, latest.select("advertiser_id", "margin", "fetch_id"))


def load_all_margins(
    documents: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write each document's margins to `table_path` and invalid documents to `quarantine_path`."""
    entries = materialize(parse_margin_entries(documents))
    write_table(
        documents.join(entries.filter("NOT good"), "fetch_id", "semi"), quarantine_path
    )
    return write_table(get_margins_by_document(entries), table_path)
