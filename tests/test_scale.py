"""Test the physical plan properties required to scale to large tables."""

import re

import pytest

from adtally import session
from adtally.jobs import ingest
from adtally.plans.catalog import PLANS
from adtally.reports.sql_reports import ReportSet
from adtally.sources.tables import read_pending_lines, read_table
from adtally.stores import files
from tests.support import get_query_plan

INVALID_LINE_PROJECTION_PATTERN = (
    r"WHEN isnotnull\(reason#\d+\) THEN line#\d+ END AS line"
)


def get_shuffle_keys(plan):
    """Return the hash partitioning columns of each shuffle in the plan."""
    matches = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#\d+", keys) for keys in matches]


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column.split(":")[0] for schema in schemas for column in schema.split(",")}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the ingest jobs' query plans by table name instead of writing the tables."""
    plans = {}

    def capture_plan(df, path):
        plans[path.rpartition("/")[2]] = get_query_plan(df)

    monkeypatch.setattr(ingest, "write_table", capture_plan)
    return plans


def test_hourly_report_shuffles_only_keys_and_aggregates(
    spark, usual, tmp_path, written_plans
):
    known_keys_df = read_table(spark, usual, "audience_keys")
    ingest.write_hourly_report(
        read_pending_lines(spark, usual), known_keys_df, str(tmp_path)
    )
    plan = written_plans["report"]
    assert {keys[-1] for keys in get_shuffle_keys(plan)} == {
        "audience",
        "row_key",
        "reqhour",
    }
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "Not(StringEndsWith(file_name,.done))" in plan
    assert "Broadcast" not in plan
    assert re.search(INVALID_LINE_PROJECTION_PATTERN, plan)


def test_sql_report_skips_audience_lookup_when_new_audience_is_unused(
    spark, usual, tmp_path, written_plans
):
    reports = ReportSet(
        {"cities": "SELECT CityName, sum(cost) FROM adloginfo GROUP BY CityName"}
    )
    known_keys_df = read_table(spark, usual, "audience_keys")
    ingest.run_reports(
        read_pending_lines(spark, usual), reports, str(tmp_path), known_keys_df
    )
    assert get_shuffle_keys(written_plans["cities"]) == [["CityName"]]
    assert re.search(INVALID_LINE_PROJECTION_PATTERN, written_plans["cities"])


@pytest.mark.parametrize(
    "name, columns",
    [
        ("approx_heavy_hitters", "ip uuid appid"),
        ("audience_retention", "uuid requestdate"),
        (
            "frequency_distribution",
            "advertisersid adorderid uuid requestmode iseffective",
        ),
        ("hourly_show_anomalies", "advertisersid reqdate reqhour isshowsum"),
    ],
)
def test_scans_prune_unused_columns(spark, usual, name, columns):
    assert get_scanned_columns(get_query_plan(PLANS[name](spark, usual))) == set(
        columns.split()
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("repair_shifted_lines", 0),
        ("auction_funnel", 2),
        ("app_report", 2),
        ("region_report", 2),
        ("terminal_cube_report", 2),
    ],
)
def test_reports_avoid_unnecessary_shuffles(spark, usual, name, shuffles):
    plan = get_query_plan(PLANS[name](spark, usual))
    assert len(get_shuffle_keys(plan)) == shuffles
    assert "SinglePartition" not in plan


def test_plan_cleans_up_temporary_log_copies(spark, hostile, tmp_path, monkeypatch):
    # Use an isolated directory, since other jobs may be writing to the session's shared folder.
    for module in (session, files):
        monkeypatch.setattr(module, "shared_folder", lambda _: str(tmp_path))
    assert not PLANS["offline_report_job"](spark, hostile).isEmpty()
    remaining_prefixes = sorted(
        path.name.partition("-")[0] for path in tmp_path.iterdir()
    )
    assert remaining_prefixes == ["audience", "reports"]
