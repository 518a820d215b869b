"""Plans for audience state maintenance and for exact and approximate audience metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from adtally.jobs.upkeep import rebuild_audience, seed_corrected_audience
from adtally.operators.bloom import build_filter
from adtally.operators.first_seen import get_first_occurrences
from adtally.operators.lines import filter_valid_lines, validate_lines
from adtally.operators.records import filter_without_pushdown
from adtally.plans.workspace import create_empty_state, create_seeded_state
from adtally.reports import audience, estimates, feeds
from adtally.session import make_work_path
from adtally.sources.tables import archive, read_pending_lines, read_table
from adtally.stores.plain import write_table

ACTIVE_SINCE = "2024-03-25"


def audience_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the keys of the pending lines to the state, and return all keys with their source."""
    state = create_seeded_state(spark, data_dir)
    lines = read_pending_lines(spark, data_dir).withColumnRenamed("file_name", "source")
    first_occurrences = get_first_occurrences(
        filter_valid_lines(validate_lines(lines)), order=["source"], carry=["source"]
    )
    state.add("pending", "batch", first_occurrences)
    is_new = col("job").isNotNull()
    return state.read().select(
        "row_key",
        is_new.alias("is_new"),
        col("source").alias("file_name"),
        when(~is_new, col("written_at")).alias("old_written_at"),
    )


def audience_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing state keys from the archive, and return all keys with their source."""
    state = create_seeded_state(spark, data_dir)
    return rebuild_audience(
        state, archive(spark, data_dir), make_work_path(spark, "rebuild-audit")
    )


def corrected_audience_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new state from the archive using the corrected rules, and return its keys."""
    state = create_empty_state(spark)
    seed_corrected_audience(state, archive(spark, data_dir))
    return state.read().select("row_key", "written_at")


def retire_ended_ads(
    spark: SparkSession, data_dir: str, since: str = ACTIVE_SINCE
) -> DataFrame:
    """Retire the keys of ads with no records on or after `since`, and return all keys."""
    state = create_seeded_state(spark, data_dir)
    state.keep_only(
        filter_without_pushdown(
            archive(spark, data_dir), col("day") >= date.fromisoformat(since)
        )
    )
    active_keys = state.read().withColumn("retired", lit(False))
    retired_keys = state.retired.read().withColumn("retired", lit(True))
    return active_keys.union(retired_keys).select("row_key", "written_at", "retired")


def forget_idle_devices(
    spark: SparkSession, data_dir: str, since: str = ACTIVE_SINCE
) -> DataFrame:
    """Delete devices with no records on or after `since`, and return the remaining keys."""
    state = create_seeded_state(spark, data_dir)
    records = archive(spark, data_dir)
    state.forget_all_but(
        filter_without_pushdown(records, col("day") >= date.fromisoformat(since)),
        ads=records,
    )
    return state.read().select("row_key", "written_at")


def audience_state_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpaired audience keys per day to show when writes were lost."""
    return feeds.count_unpaired_keys(read_table(spark, data_dir, "audience_keys"))


def audience_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audience keys shared by different ads and devices, which undercount new audience."""
    return audience.find_key_collisions(archive(spark, data_dir))


def hourly_unique_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users with impressions and with clicks per ad and hour."""
    return audience.count_unique_audience(archive(spark, data_dir))


def daily_and_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative reach per order."""
    return audience.compute_daily_reach(archive(spark, data_dir))


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by impression frequency for each order."""
    return audience.compute_frequency_distribution(archive(spark, data_dir))


def frequency_cap_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's impressions above a cap of three per user in any 24-hour window."""
    return audience.count_shows_over_cap(archive(spark, data_dir))


def creative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each ad's click-through rate decays as the same users see it on more days."""
    return audience.compute_creative_fatigue(archive(spark, data_dir))


def creative_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify creatives that engage significantly more or fewer users than others in the order."""
    return audience.compare_creatives(archive(spark, data_dir))


def provider_exclusive_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach that each advertiser would lose if it stopped buying from a provider."""
    return audience.compute_exclusive_reach(archive(spark, data_dir))


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each daily cohort of new devices."""
    return audience.compute_cohort_retention(archive(spark, data_dir))


def advertiser_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between each pair of advertisers."""
    return audience.compute_advertiser_overlap(archive(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a targeting profile for each device."""
    return audience.build_user_profiles(archive(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach at each level from creative up to platform."""
    return estimates.estimate_reach_rollup(archive(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day reach per advertiser from stored daily sketches."""
    sketches = estimates.build_daily_sketches(archive(spark, data_dir))
    return estimates.estimate_rolling_reach(
        write_table(sketches, make_work_path(spark, "daily-sketches"))
    )


def approx_new_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new audience per ad in the pending lines with a stored Bloom filter of the state."""
    bloom_filter = build_filter(read_table(spark, data_dir, "audience_keys"), "row_key")
    bloom_filter = write_table(bloom_filter, make_work_path(spark, "audience-filter"))
    return estimates.new_audience(
        filter_valid_lines(validate_lines(read_pending_lines(spark, data_dir))),
        bloom_filter,
    )


def sampled_user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a deterministic 10% sample of devices, and return its records."""
    panel = estimates.sample_user_panel(read_table(spark, data_dir, "ad_records"))
    stored_df = write_table(panel, make_work_path(spark, "panel"))
    return stored_df.select("record_id", "uuid", "advertisersid", "weight")
