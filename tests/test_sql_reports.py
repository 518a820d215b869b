"""Test user-defined SQL reports over the log table."""

import pytest
from pyspark.errors import AnalysisException

from adtally.jobs.ingest import run_reports
from adtally.jobs.offline import OfflineReportJob
from adtally.jobs.reporter import Reporter
from adtally.reports.sql_reports import LOG_VIEW, ReportSet
from adtally.schema import GROUP_KEYS, LOG_TABLE_SCHEMA, MEASURES
from adtally.sources.log_folder import LogFolder
from adtally.stores.audience_state import AudienceState
from adtally.stores.report_store import ReportStore
from tests.support import (
    assert_same_rows,
    line,
    make_lines_df,
    collect_sorted_tuples,
    write_log,
)


def make_reporter(spark, base_dir, **reports):
    store = ReportStore(spark, str(base_dir / "store"))
    return Reporter(
        store, AudienceState(spark, str(base_dir / "state")), reports=ReportSet(reports)
    )


def test_sql_reports_run_separately_for_each_file(spark, tmp_path):
    write_log(
        tmp_path / "logs/a.log", line(uuid="u1"), line(uuid="u1"), line(uuid="u2")
    )
    write_log(tmp_path / "logs/b.log", line(uuid="u2"))
    reporter = make_reporter(
        spark,
        tmp_path,
        top="SELECT Uuid FROM adloginfo GROUP BY Uuid ORDER BY count(*) DESC LIMIT 1;",
        rolled="SELECT Uuid, sum(NewAudience) FROM adloginfo GROUP BY ROLLUP (Uuid) -- {all}",
        nested="WITH t AS (SELECT DISTINCT Uuid FROM adloginfo) SELECT count(*) AS n FROM t",
    )
    OfflineReportJob(LogFolder(spark, str(tmp_path / "logs")), reporter).run()
    assert collect_sorted_tuples(reporter.results("top")) == [
        ("a.log", "u1"),
        ("b.log", "u2"),
    ]
    assert collect_sorted_tuples(reporter.results("nested")) == [
        ("a.log", 2),
        ("b.log", 1),
    ]
    assert collect_sorted_tuples(reporter.results("rolled")) == [
        ("a.log", "u1", 1),
        ("a.log", "u2", 1),
        ("a.log", None, 2),
        ("b.log", "u2", 0),
        ("b.log", None, 0),
    ]
    assert spark.catalog.listTables() == []


def test_sql_supports_source_alias_both_longitude_names_and_all_measures(
    spark, tmp_path
):
    write_log(
        tmp_path / "logs/a.log",
        line(lng="1.5"),
        line(lng="1.5", advertisersid="Click7"),
    )
    click_line = line(lng="2.5", uuid="u2", processnode="n2", requestmode="3")
    write_log(tmp_path / "logs/b.log", click_line)
    sum_exprs = [
        f"sum({name}) AS {name}sum"
        for name in (*MEASURES, "newaudience", "newclickaudience")
    ]
    reporter = make_reporter(
        spark,
        tmp_path,
        places="SELECT DISTINCT processnode AS source, lng, Long FROM adloginfo",
        hourly=f"SELECT {', '.join([*GROUP_KEYS, *sum_exprs])} FROM adloginfo GROUP BY ALL",
    )
    OfflineReportJob(LogFolder(spark, str(tmp_path / "logs")), reporter).run()
    expected_places = [("a.log", "x", "1.5", "1.5"), ("b.log", "n2", "2.5", "2.5")]
    assert collect_sorted_tuples(reporter.results("places")) == expected_places
    hourly_df = reporter.results("hourly").withColumnRenamed("report_source", "source")
    assert_same_rows(hourly_df, reporter.totals("source"))


@pytest.mark.parametrize("columns", ["uuid AS Report_Source", "uuid, UUID"])
def test_reporter_fails_fast_on_reserved_or_duplicate_column_names(
    spark, tmp_path, columns
):
    with pytest.raises(ValueError, match="must differ"):
        make_reporter(spark, tmp_path, bad=f"SELECT {columns} FROM adloginfo")


@pytest.mark.parametrize(
    "everything", ["SELECT * FROM adloginfo", "TABLE adloginfo |>"]
)
def test_log_view_exposes_full_schema_regardless_of_referenced_columns(
    spark, tmp_path, everything
):
    reports = ReportSet({"all": f"{everything} WHERE Long = '1.5'"})
    lines_df = make_lines_df(spark, [line(lng=" 1.5", cityname="Port "), line()])
    (row,) = run_reports(lines_df, reports, str(tmp_path))["all"].collect()
    assert list(row.asDict()) == [
        name.replace("lng", "long") for name in LOG_TABLE_SCHEMA.names
    ]
    assert (row.cityname, row.cost, row.newaudience) == ("Port", 0.5, 1)


def test_invalid_report_leaves_no_output_or_temp_view(spark, tmp_path):
    reports = ReportSet(
        {"good": "SELECT 1 FROM adloginfo", "bad": "SELECT typo FROM adloginfo"}
    )
    with pytest.raises(AnalysisException, match="typo"):
        run_reports(make_lines_df(spark, [line()]), reports, str(tmp_path))
    assert not (tmp_path / "reports").exists()
    assert not spark.catalog.tableExists(LOG_VIEW)


def test_invalid_sql_fails_before_reading_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="typo"):
        make_reporter(spark, tmp_path, bad="SELECT typo FROM adloginfo")


@pytest.mark.parametrize("name", ["../up", "", "taken"])
def test_report_names_must_be_unique_and_path_safe(name):
    with pytest.raises(ValueError, match="report name"):
        ReportSet({"taken": "SELECT 1"}).register(name, "SELECT 2")
