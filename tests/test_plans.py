"""Test each plan that produces an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from adtally import limits
from adtally.plans.catalog import PLANS
from adtally.plans.sql import load_queries
from adtally.session import settings
from adtally.sources.tables import get_table_path
from tests.hostile import FILES_PER_TABLE
from tests.support import LARGE_SCALE_CONFIG, query_tables, write_tables

STATEMENTS = load_queries()
MESSAGE_PLANS = [
    "batch_then_stream_shared_state",
    "custom_sql_report",
    "priced_report_delivery",
    "stream_billing_upsert",
    "stream_click_show_join",
    "stream_dedupe_messages",
    "stream_late_corrections",
    "stream_message_triage",
    "stream_minute_partials",
    "stream_new_audience",
    "stream_sliding_click_rate",
    "stream_user_visits",
    "streaming_report_job",
]
PLANS_WITH_STORES = [
    "archive_done_logs",
    "audience_state_rebuild",
    "batch_then_stream_shared_state",
    "forget_idle_devices",
    "offline_report_restart",
    "offline_report_with_margins",
    "parsed_log_table",
    "priced_report_delivery",
    "report_date_backfill",
    "report_json_export",
    "retire_ended_ads",
    "stream_click_show_join",
    "stream_log_folder",
    "streaming_report_restart",
]
PLANS_WITH_GRAND_TOTALS = ["campaign_rollup", "region_report", "terminal_cube_report"]


@pytest.fixture(scope="module")
def inputs(usual, hostile, tmp_path_factory):
    """Return the data directory and session config for each test scenario."""
    total_bytes = sum(
        part.stat().st_size
        for part in Path(get_table_path(hostile, "ad_messages")).iterdir()
    )
    return {
        "usual": (usual, {}),
        "hostile": (hostile, {}),
        "hostile_in_batches": (
            hostile,
            {limits.BYTES_PER_BATCH: str(total_bytes // FILES_PER_TABLE + 1)},
        ),
        "hostile_at_scale": (hostile, LARGE_SCALE_CONFIG),
        "empty": (write_tables(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, inputs):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""

    def run_case(kind, name):
        data_dir, config = inputs[kind]
        session = spark.newSession()
        with settings(session, config):
            result_df = PLANS[name](session, data_dir)
            return (
                result_df,
                result_df.toArrow(),
                query_tables(data_dir, STATEMENTS[name]),
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["kind"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_reference_query_has_a_plan():
    assert STATEMENTS.keys() <= PLANS.keys()
