"""The command line: the report jobs, the live monitors, upkeep of stores, and every plan."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from adtally.jobs.margins import MarginFeed, MarginHistory
from adtally.jobs.offline import FILES_PER_BATCH, OfflineReportJob
from adtally.jobs.reporter import Reporter
from adtally.plans.catalog import PLANS
from adtally.reports.sql_reports import ReportSet
from adtally.rules import CORRECTED_RULES, STANDARD_RULES
from adtally.session import build_session
from adtally.sources.log_folder import LogFolder
from adtally.sources.margin_service import fetch_document
from adtally.sources.messages import KAFKA_SCHEME, Subscription, watch_messages
from adtally.stores.archive import RecordArchive
from adtally.stores.audience_state import AudienceState
from adtally.stores.batch_table import BatchTable
from adtally.stores.documents import DocumentSink
from adtally.stores.plain import write_table
from adtally.stores.report_store import ReportStore
from adtally.streaming.audience import HourlyReach, NewAudience
from adtally.streaming.base import StreamJob
from adtally.streaming.billing import LiveBilling
from adtally.streaming.event_time import ClickShowJoin, SlidingClickRate, UserVisits
from adtally.streaming.intake import LateCorrections, MessageTriage, RecordDeduplication
from adtally.streaming.progress import logging_progress
from adtally.streaming.reports import (
    BATCH_INTERVAL,
    LogFolderTotals,
    MinutePartials,
    ReportStream,
    TopicConsumer,
)

RULES = {"standard": STANDARD_RULES, "corrected": CORRECTED_RULES}
MONITORS = {
    "minute-partials": MinutePartials,
    "triage": MessageTriage,
    "dedupe": RecordDeduplication,
    "late-corrections": LateCorrections,
    "billing": LiveBilling,
    "new-audience": NewAudience,
    "reach": HourlyReach,
    "click-rate": SlidingClickRate,
    "visits": UserVisits,
    "click-show": ClickShowJoin,
    "folder-totals": LogFolderTotals,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    args.command(args)


def offline(args: Namespace) -> None:
    """Report every pending log file of a folder and mark it done."""
    spark = _create_session(args)
    logs = LogFolder(spark, args.folder)
    reporter = _build_reporter(spark, args, logs.listing)
    job = OfflineReportJob(logs, reporter, files_per_batch=args.files_per_batch)
    print(f"reported {job.run()} files")


def stream(args: Namespace) -> None:
    """Report log messages in micro-batches, resuming where the last run stopped."""
    reporter = _build_reporter(_create_session(args), args)
    subscription = _build_subscription(args)
    _run_stream_job(
        (
            TopicConsumer(reporter, subscription)
            if subscription
            else ReportStream(reporter)
        ),
        args,
    )


def monitor(args: Namespace) -> None:
    """Keep a live table current, resuming where the last run stopped."""
    _run_stream_job(_build_monitor(_create_session(args), args), args)


def snapshot(args: Namespace) -> None:
    """Write the result of a monitor over all that it has taken in so far."""
    write_table(_build_monitor(_create_session(args), args).read(), args.output)


def totals(args: Namespace) -> None:
    """Write all ten sums per ad and hour over everything that the jobs have stored."""
    write_table(_build_read_only_reporter(args).totals(), args.output)


def summary(args: Namespace) -> None:
    """Write what is stored of each file or minute: documents, rejects, cost and new keys."""
    write_table(_build_read_only_reporter(args).source_summary(), args.output)


def export(args: Namespace) -> None:
    """Write the rows of a table of the report store as plain Parquet, each of them once."""
    write_table(BatchTable(_create_session(args), args.table).read(), args.output)


def archive(args: Namespace) -> None:
    """Load the lines of done logs into the archive of records, each file once."""
    spark = _create_session(args)
    added = RecordArchive(spark, args.archive).load(spark.read.parquet(args.lines))
    print(f"archived {added} lines")


def import_keys(args: Namespace) -> None:
    """Add a Parquet table of `row_key`, and of `written_at` if known, to an audience state."""
    spark = _create_session(args)
    keys = spark.read.parquet(args.keys)
    if "written_at" not in keys.columns:
        keys = keys.withColumn("written_at", current_timestamp())
    AudienceState(spark, args.state).take_over(keys)


def retire(args: Namespace) -> None:
    """Set aside the audience keys of all ads but the running ones, so that batches read fewer."""
    spark = _create_session(args)
    AudienceState(spark, args.state).keep_only(spark.read.parquet(args.running))


def forget(args: Namespace) -> None:
    """Erase devices from an audience state. Figures that were reported stay as they are."""
    spark = _create_session(args)
    state = AudienceState(spark, args.state)
    erase = state.forget_all_but if args.all_but else state.forget
    erase(
        spark.read.parquet(args.devices),
        spark.read.parquet(args.ads) if args.ads else None,
    )


def compact(args: Namespace) -> None:
    """Merge the small files of the report store and the audience state. Jobs may go on running."""
    spark = _create_session(args)
    ReportStore(spark, args.store).compact()
    AudienceState(spark, args.state).compact()


def superseded(args: Namespace) -> None:
    """List the folders that compaction has replaced, so that they can be expired."""
    spark = _create_session(args)
    for table in args.tables:
        for folder in BatchTable(spark, table).superseded():
            print(folder)


def run(args: Namespace) -> None:
    """Run a plan over a folder of tables and write its result as Parquet."""
    plan = PLANS[args.plan]
    settings = {
        name: _parse_plan_parameter(plan, name, text) for name, text in args.set
    }
    write_table(plan(_create_session(args), args.data, **settings), args.output)


def plans(args: Namespace) -> None:
    """List the plans with their purposes."""
    for name, plan in PLANS.items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="adtally", description="Reports over ad-buying logs, on Spark."
    )
    parser.add_argument(
        "--log-level", default="WARN", help="Spark's log level (default: WARN)"
    )
    _add_key_value_option(
        parser, "--conf", "KEY=VALUE", "a Spark setting, for runs without spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None]) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        return subparser

    sub = add(offline)
    sub.add_argument("folder", help="the folder of log files")
    sub.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    _add_reporter_options(sub)

    sub = add(stream)
    _add_stream_options(sub)
    _add_reporter_options(sub)

    sub = add(monitor)
    _add_monitor_options(sub)
    _add_stream_options(sub)

    sub = add(snapshot)
    _add_monitor_options(sub)
    sub.add_argument("output", help="a path that does not exist yet")

    for sub in (add(totals), add(summary)):
        sub.add_argument("output", help="a path that does not exist yet")
        _add_store_options(sub)

    sub = add(export)
    sub.add_argument("table", help="such as STORE/documents or STORE/quarantine")
    sub.add_argument("output", help="a path that does not exist yet")

    sub = add(archive)
    sub.add_argument("lines", help="Parquet of file_name, line_no and line")
    sub.add_argument("archive", help="the folder of the archive")

    sub = add(import_keys)
    sub.add_argument("keys", help="the table of keys")
    _add_state_option(sub)

    sub = add(retire)
    sub.add_argument(
        "--running", required=True, help="Parquet of the three ids of the ads to keep"
    )
    _add_state_option(sub)

    sub = add(forget)
    sub.add_argument("devices", help="Parquet with the column uuid")
    sub.add_argument(
        "--all-but", action="store_true", help="erase all devices but the listed ones"
    )
    sub.add_argument(
        "--ads", help="Parquet of the three ids of ads, for reading imported keys"
    )
    _add_state_option(sub)

    _add_store_options(add(compact))

    add(superseded).add_argument(
        "tables", nargs="+", help="such as STATE or STORE/documents"
    )

    sub = add(run)
    sub.add_argument("plan", choices=PLANS, metavar="plan", help="see `adtally plans`")
    sub.add_argument("data", help="the folder of tables")
    sub.add_argument("output", help="a path that does not exist yet")
    _add_key_value_option(sub, "--set", "NAME=VALUE", "a further parameter of the plan")

    add(plans)
    return parser


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the folder of the report store")
    _add_state_option(parser)


def _add_state_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="the folder of the audience state"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka's bootstrap servers")
    source.add_argument(
        "--messages", help="a folder in which Parquet files of messages arrive"
    )
    source.add_argument(
        "--logs", help="for folder-totals: a folder in which log files arrive"
    )
    parser.add_argument(
        "--topics", nargs="+", help="the topics to read; Kafka needs them"
    )
    parser.add_argument("--group", help="with --topics: the name of the consumer group")
    parser.add_argument(
        "--max-rows", type=int, help="with --topics: the most messages in a batch"
    )
    _add_key_value_option(
        parser, "--source-option", "KEY=VALUE", "an option of the Kafka source"
    )
    parser.add_argument(
        "--interval", type=int, default=BATCH_INTERVAL, help="seconds per batch"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the input runs out"
    )


def _add_monitor_options(parser: ArgumentParser) -> None:
    parser.add_argument("monitor", choices=MONITORS)
    parser.add_argument(
        "--path", required=True, help="the folder of its checkpoint and tables"
    )
    parser.add_argument(
        "--margin-table", help="for billing: Parquet of advertiser_id and margin"
    )
    parser.add_argument(
        "--state", help="for new-audience: the folder of the audience state"
    )


def _add_reporter_options(parser: ArgumentParser) -> None:
    _add_store_options(parser)
    parser.add_argument("--rules", choices=RULES, default="standard")
    margins = parser.add_mutually_exclusive_group()
    margins.add_argument("--margins", help="the address or file of the margin document")
    margins.add_argument(
        "--margin-history", help="Parquet of all fetched margin documents"
    )
    _add_key_value_option(
        parser, "--report", "NAME=FILE", "a file with SQL over the view adloginfo"
    )
    parser.add_argument(
        "--sink", metavar="FORMAT", help="a data source that gets the documents"
    )
    _add_key_value_option(
        parser, "--sink-option", "KEY=VALUE", "an option of that data source"
    )


def _add_key_value_option(
    parser: ArgumentParser, flag: str, form: str, purpose: str
) -> None:
    def pair(text: str) -> list[str]:
        if "=" not in text:
            raise ArgumentTypeError(f"expected {form}, not {text!r}")
        return text.split("=", 1)

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar=form,
        help=f"{purpose}; repeatable",
    )


def _create_session(args: Namespace) -> SparkSession:
    return build_session(
        f"adtally {args.command.__name__}", args.log_level, dict(args.conf)
    )


def _build_read_only_reporter(args: Namespace) -> Reporter:
    """A reporter that is only read from."""
    spark = _create_session(args)
    return Reporter(ReportStore(spark, args.store), AudienceState(spark, args.state))


def _build_reporter(
    spark: SparkSession, args: Namespace, listing: Callable[[], DataFrame] | None = None
) -> Reporter:
    margins = None
    if args.margins:
        fetch = partial(fetch_document, spark, args.margins)
        margins = MarginFeed(spark, f"{args.store}/margins", fetch)
    elif args.margin_history:
        margins = MarginHistory(
            partial(spark.read.parquet, args.margin_history), listing
        )
    return Reporter(
        ReportStore(spark, args.store),
        AudienceState(spark, args.state),
        margins=margins,
        reports=ReportSet(
            {name: Path(file).read_text("utf-8") for name, file in args.report}
        ),
        sink=DocumentSink(args.sink, dict(args.sink_option)) if args.sink else None,
        rules=RULES[args.rules],
    )


def _build_monitor(spark: SparkSession, args: Namespace) -> StreamJob:
    kind = MONITORS[args.monitor]
    _require_together(
        "billing and --margin-table", kind is LiveBilling, args.margin_table
    )
    _require_together("new-audience and --state", kind is NewAudience, args.state)
    if kind is LiveBilling:
        return LiveBilling(
            spark, args.path, partial(spark.read.parquet, args.margin_table)
        )
    if kind is NewAudience:
        return NewAudience(spark, args.path, AudienceState(spark, args.state))
    return kind(spark, args.path)


def _build_subscription(args: Namespace) -> Subscription | None:
    """Stored messages can stand in for a broker, for working off what is there."""
    if not (args.messages and args.once):
        _require_together("--brokers and --topics", args.brokers, args.topics)
    if not args.topics:
        return None
    source = KAFKA_SCHEME + args.brokers if args.brokers else args.messages
    group = args.group or getattr(args, "monitor", ReportStream.name)
    return Subscription(
        source, group, args.topics, args.max_rows, dict(args.source_option)
    )


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    """Run a streaming job on the source that the options name."""
    _require_together(
        "folder-totals and --logs", isinstance(job, LogFolderTotals), args.logs
    )
    if subscription := _build_subscription(args):
        source = subscription.open(job.spark, f"{job.path}/queue")
    elif args.logs:
        source = LogFolder(job.spark, args.logs).watch()
    else:
        source = watch_messages(job.spark, args.messages)
    interval = None if args.once else args.interval
    with logging_progress(job.spark, interval):
        job.start(source, interval).awaitTermination()


def _require_together(names: str, one: object, other: object) -> None:
    if bool(one) != bool(other):
        raise SystemExit(f"{names} go together")


def _parse_plan_parameter(plan: Callable, name: str, text: str) -> object:
    """The value of a plan's parameter, of the type of its default. Lists are comma-separated."""
    parameter = inspect.signature(plan).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{plan.__name__} has no parameter {name}")
    kind = type(parameter.default)
    return tuple(text.split(",")) if kind is tuple else kind(text)
