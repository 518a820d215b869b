"""Plans for the hourly ad report and the batch and streaming jobs that write it."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adtally.jobs.ingest import (
    write_hourly_report,
    write_stateless_report,
    report_with_margins,
    run_reports,
)
from adtally.jobs.margins import MarginFeed
from adtally.jobs.offline import OfflineReportJob, run_offline_report
from adtally.jobs.reporter import Reporter
from adtally.plans.workspace import (
    create_empty_state,
    create_empty_store,
    read_message_stream,
    restored_logs,
    run_in_arrival_order,
    create_seeded_state,
)
from adtally.reports.hourly import merge_partials
from adtally.reports.sql_reports import ReportSet
from adtally.rules import CORRECTED_RULES
from adtally.schema import GROUP_KEYS, SUM_COLUMNS
from adtally.session import make_work_path
from adtally.sources.messages import Subscription
from adtally.sources.tables import read_pending_lines, read_table, get_table_path
from adtally.streaming.reports import (
    ReportStream,
    TopicConsumer,
    start_streaming_report,
)

BREAKDOWNS = {
    "advertiser": "advertisersid",
    "hour": "reqhour",
    "slot": "adspacetype",
    "pay_mode": "paymode",
}
BREAKDOWN_SQL = """
    SELECT {key} AS report_key, count(*) AS records, sum(isshow) AS shows,
           sum(isclick) AS clicks, sum(payment) AS payment, sum(cost) AS cost
    FROM adloginfo
    GROUP BY {key}
"""
PROVINCE_AUDIENCE_SQL = """
    SELECT provincename, count(*) AS records, sum(isshow) AS shows, sum(isclick) AS clicks,
           sum(cost) AS cost, sum(newaudience) AS new_audience
    FROM adloginfo
    GROUP BY provincename
"""


def hourly_ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all ten metrics, including new audience, per ad and hour over the pending lines."""
    lines = read_pending_lines(spark, data_dir)
    known_keys = read_table(spark, data_dir, "audience_keys")
    return write_hourly_report(lines, known_keys, make_work_path(spark, "hourly"))


def corrected_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report under the corrected rules.

    New audience is tied to impressions and clicks.
    """
    margins = read_table(spark, data_dir, "advertiser_margins")
    path = make_work_path(spark, "corrected")
    return write_stateless_report(
        read_pending_lines(spark, data_dir), margins, CORRECTED_RULES, path
    )


def offline_report_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pending lines' report, priced by the latest margin service response."""
    store = create_empty_store(spark)
    read_responses = partial(read_table, spark, data_dir, "margin_documents")
    feed = MarginFeed(spark, f"{store.path}/margins", read_responses)
    report_with_margins(read_pending_lines(spark, data_dir), feed, store, "pending")
    return store.documents.read().select(*GROUP_KEYS, *SUM_COLUMNS)


def multi_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four SQL breakdowns from a single scan of the pending lines, each with its own output."""
    reports = ReportSet(
        {name: BREAKDOWN_SQL.format(key=key) for name, key in BREAKDOWNS.items()}
    )
    outputs = run_reports(
        read_pending_lines(spark, data_dir),
        reports,
        make_work_path(spark, "breakdowns"),
    )
    labeled_dfs = (
        df.select(lit(name).alias("report_name"), "*") for name, df in outputs.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def offline_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over the logs, and return the documents written for each file."""
    store = create_empty_store(spark)
    state = create_seeded_state(spark, data_dir)
    with restored_logs(spark, data_dir) as logs:
        run_offline_report(
            spark, logs.folder.path, store.path, state.folder.path, logs.line_end
        )
    return store.documents.read().select(
        col("source").alias("file_name"), *GROUP_KEYS, *SUM_COLUMNS
    )


def streaming_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the messages, and return its documents aggregated per group."""
    store = create_empty_store(spark)
    state = create_seeded_state(spark, data_dir)
    messages = read_message_stream(spark, data_dir)
    query = start_streaming_report(
        messages, store.path, state.folder.path, interval=None
    )
    query.awaitTermination()
    return merge_partials(store.documents.read())


def stream_topic_catchup(
    spark: SparkSession,
    data_dir: str,
    topics: str = "ad-log-main,ad-log-edge",
    max_rows: int = 0,
) -> DataFrame:
    """Consume the backlog of `topics`, and return the consumer's progress per partition.

    Each batch reads at most `max_rows`, by default a quarter of all stored messages. The job runs
    twice, and the second run is a no-op.
    """
    max_rows = (
        max_rows
        or math.ceil(read_table(spark, data_dir, "ad_messages").count() / 4)
        or 1
    )
    source_path = get_table_path(data_dir, "ad_messages")
    subscription = Subscription(source_path, "catch-up", topics.split(","), max_rows)
    reporter = Reporter(create_empty_store(spark), create_empty_state(spark))
    for _ in range(2):
        job = TopicConsumer(reporter, subscription)
        job.start(job.messages()).awaitTermination()
    return job.progress()


def batch_then_stream_shared_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs on a shared store and audience state to avoid double-counting new audience."""
    totals = _run_batch_and_stream_jobs(spark, data_dir, ReportSet()).totals("job")
    return totals.select(
        "job",
        *GROUP_KEYS,
        "isshowsum",
        "isclicksum",
        "newaudiencesum",
        "newclickaudiencesum",
    )


def custom_sql_report(
    spark: SparkSession, data_dir: str, sql: str = PROVINCE_AUDIENCE_SQL
) -> DataFrame:
    """Run `sql` in both jobs, per file and per minute of messages, and return the results."""
    return _run_batch_and_stream_jobs(
        spark, data_dir, ReportSet({"custom": sql})
    ).results("custom")


def _run_batch_and_stream_jobs(
    spark: SparkSession, data_dir: str, reports: ReportSet
) -> Reporter:
    reporter = Reporter(
        create_empty_store(spark), create_seeded_state(spark, data_dir), reports=reports
    )
    with restored_logs(spark, data_dir) as logs:
        OfflineReportJob(logs, reporter).run()
    run_in_arrival_order(ReportStream(reporter), data_dir)
    return reporter
