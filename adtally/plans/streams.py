"""Plans that run each streaming job over the stored input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.plans.workspace import run_over_messages, create_seeded_state
from adtally.session import make_work_path
from adtally.sources.log_folder import LogFolder, restore_logs
from adtally.sources.tables import read_table
from adtally.stores.files import Folder, scratch_path
from adtally.streaming.audience import HourlyReach, NewAudience
from adtally.streaming.billing import LiveBilling
from adtally.streaming.event_time import ClickShowJoin, SlidingClickRate, UserVisits
from adtally.streaming.intake import LateCorrections, MessageTriage, RecordDeduplication
from adtally.streaming.reports import LogFolderTotals, MinutePartials


def stream_minute_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a partial hourly report for each arrival minute."""
    return run_over_messages(
        MinutePartials(spark, make_work_path(spark, "partials")), data_dir
    )


def stream_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message delivery outcomes per partition."""
    return run_over_messages(
        MessageTriage(spark, make_work_path(spark, "triage")), data_dir
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per ad after deduplicating redeliveries and retries."""
    return run_over_messages(
        RecordDeduplication(spark, make_work_path(spark, "clean")), data_dir
    )


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-data corrections to each advertiser's closed hours."""
    return run_over_messages(
        LateCorrections(spark, make_work_path(spark, "corrections")), data_dir
    )


def stream_billing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per order using the stored margins."""
    load_margins = partial(read_table, spark, data_dir, "advertiser_margins")
    return run_over_messages(
        LiveBilling(spark, make_work_path(spark, "billing"), load_margins), data_dir
    )


def stream_new_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience keys that the messages add to the state, with their first arrival."""
    job = NewAudience(
        spark,
        make_work_path(spark, "new-audience"),
        create_seeded_state(spark, data_dir),
    )
    return run_over_messages(job, data_dir)


def stream_approx_hourly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach per advertiser and hour."""
    return run_over_messages(
        HourlyReach(spark, make_work_path(spark, "reach")), data_dir
    )


def stream_sliding_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's click rate over a 15-minute window sliding every 5 minutes."""
    return run_over_messages(
        SlidingClickRate(spark, make_work_path(spark, "rates")), data_dir
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events into visits, including visits that are still open."""
    return run_over_messages(
        UserVisits(spark, make_work_path(spark, "visits")), data_dir
    )


def stream_click_show_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join clicks to impressions from the same auction in the preceding 30 minutes."""
    return run_over_messages(
        ClickShowJoin(spark, make_work_path(spark, "clicks")), data_dir
    )


def stream_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals from a watched folder, ingesting the logs in two separate runs."""
    job = LogFolderTotals(spark, make_work_path(spark, "folder-totals"))
    with scratch_path(spark) as path:
        root = Folder(spark, path)
        root.create("inbox")
        outbox = restore_logs(read_table(spark, data_dir, "log_lines"), root / "outbox")
        inbox = LogFolder(spark, root / "inbox", outbox.line_end)
        logs = outbox.logs()
        for batch in (logs[: len(logs) // 2], logs[len(logs) // 2 :]):
            for log in batch:
                root.move(f"outbox/{log.name}", f"inbox/{log.name}")
            job.start(inbox.watch()).awaitTermination()
    return job.read()
