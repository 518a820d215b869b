"""End-to-end CLI tests, from synthetic logs and messages to stored reports."""

import subprocess
import sys
from pathlib import Path

import pytest

from adtally.cli import main
from adtally.plans.catalog import PLANS
from adtally.schema import DOCUMENT_KEYS
from adtally.stores.audience_state import AudienceState
from tests.support import (
    line,
    make_message,
    collect_sorted_tuples,
    parse_utc,
    write_log,
    write_part,
)


@pytest.fixture
def adtally(spark, monkeypatch):
    monkeypatch.setattr("adtally.cli.build_session", lambda *_: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_batch_and_streaming_jobs_share_stores(spark, adtally, tmp_path, capsys):
    existing_keys = [("ASS7200001200001u1", parse_utc("2024-01-01 00:00:00"))]
    write_part(tmp_path / "keys", "audience_keys", existing_keys)
    write_log(tmp_path / "logs/a.log", line(), line(uuid="u2"))
    write_part(tmp_path / "inbox", "ad_messages", [make_message(0, line(uuid="u2"))])
    (tmp_path / "margins.json").write_text('{"7": 0.5}')
    (tmp_path / "paid.sql").write_text("SELECT sum(Payment) AS paid FROM adloginfo")
    store_args = ["--store", tmp_path / "store", "--state", tmp_path / "state"]
    options = [
        "--margins",
        tmp_path / "margins.json",
        "--report",
        f"paid={tmp_path}/paid.sql",
    ]
    options += ["--sink", "json", "--sink-option", f"path={tmp_path}/sent"]

    adtally("import-keys", tmp_path / "keys", "--state", tmp_path / "state")
    adtally("offline", tmp_path / "logs", *store_args, *options)
    adtally("stream", "--messages", tmp_path / "inbox", "--once", *store_args, *options)
    adtally("compact", *store_args)
    adtally("totals", tmp_path / "totals", *store_args)

    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    metrics_df = totals_df.select(
        "isshowsum", "paymentsum", "newaudiencesum", "newclickaudiencesum"
    )
    assert collect_sorted_tuples(metrics_df) == [(3, 3.0, 1, 2)]
    paid_df = spark.read.parquet(
        str(tmp_path / "store/reports/paid"), recursiveFileLookup=True
    )
    assert collect_sorted_tuples(paid_df) == [
        ("a.log", 2.0),
        ("stream-202404031345", 1.0),
    ]
    sink_df = spark.read.json(str(tmp_path / "sent"), recursiveFileLookup=True)
    assert set(sink_df.columns) == {"_id", *DOCUMENT_KEYS}
    assert sink_df.select("_id").distinct().count() == 2
    assert "reported 1 files" in capsys.readouterr().out

    adtally("superseded", tmp_path / "store/documents", tmp_path / "state")
    assert len(capsys.readouterr().out.splitlines()) == 5
    adtally("export", tmp_path / "store/documents", tmp_path / "documents")
    documents_df = spark.read.parquet(str(tmp_path / "documents")).select(
        "job", "isshowsum"
    )
    assert collect_sorted_tuples(documents_df) == [("batch", 2), ("stream", 1)]


def test_retire_and_forget_remove_audience_keys(spark, adtally, tmp_path):
    tables = {
        "keys": "SELECT explode(array('ASS123u1', 'ASS123u2', 'ASS923u1')) AS row_key",
        "ads": "SELECT '1' AS advertisersid, '2' AS adorderid, '3' AS adcreativeid",
        "devices": "SELECT 'u2' AS uuid",
    }
    for name, sql in tables.items():
        spark.sql(sql).write.parquet(str(tmp_path / name))
    state_dir = tmp_path / "state"
    adtally("import-keys", tmp_path / "keys", "--state", state_dir)
    adtally("retire", "--running", tmp_path / "ads", "--state", state_dir)
    adtally(
        "forget", tmp_path / "devices", "--ads", tmp_path / "ads", "--state", state_dir
    )
    assert collect_sorted_tuples(
        AudienceState(spark, str(state_dir)).read().select("row_key")
    ) == [("ASS123u1",)]


def test_batch_and_streaming_jobs_apply_margin_history(spark, adtally, tmp_path):
    margin_history = [
        (1, parse_utc("2024-04-03 00:00:00"), '{"7": 0.5}'),
        (2, parse_utc("2024-04-04"), '{"7": 0.75}'),
    ]
    write_part(tmp_path / "margins", "margin_documents", margin_history)
    write_log(tmp_path / "logs/a.log", line())
    write_part(tmp_path / "inbox", "ad_messages", [make_message(0, line())])
    options = ["--store", tmp_path / "store", "--state", tmp_path / "state"]
    options += ["--margin-history", tmp_path / "margins"]
    adtally("offline", tmp_path / "logs", *options)
    source_args = [
        "--messages",
        tmp_path / "inbox",
        "--topics",
        "main",
        "--group",
        "team",
        "--once",
    ]
    adtally("stream", *source_args, "--max-rows", 10, *options)
    adtally("export", tmp_path / "store/documents", tmp_path / "documents")
    documents_df = spark.read.parquet(str(tmp_path / "documents")).select(
        "job", "paymentsum"
    )
    assert collect_sorted_tuples(documents_df) == [("batch", 2.0), ("team", 1.0)]


def test_archive_includes_only_completed_logs(adtally, tmp_path, capsys):
    write_part(
        tmp_path / "lines", "log_lines", [("a.done", 0, line()), ("b.log", 0, line())]
    )
    adtally("archive", tmp_path / "lines", tmp_path / "archive")
    assert capsys.readouterr().out == "archived 1 lines\n"


def test_monitor_consumes_messages_and_exports_snapshot(spark, adtally, tmp_path):
    spark.sql("SELECT 'ASS7200001200001u1' AS row_key").write.parquet(
        str(tmp_path / "keys")
    )
    write_part(tmp_path / "inbox", "ad_messages", [make_message(0, line())])
    job_args = [
        "new-audience",
        "--path",
        tmp_path / "job",
        "--state",
        tmp_path / "state",
    ]
    adtally("import-keys", tmp_path / "keys", "--state", tmp_path / "state")
    adtally("monitor", *job_args, "--messages", tmp_path / "inbox", "--once")
    adtally("snapshot", *job_args, tmp_path / "now")
    new_keys_df = spark.read.parquet(str(tmp_path / "now")).select("row_key")
    assert collect_sorted_tuples(new_keys_df) == [("ASSClick7200001200001u1",)]


def test_snapshot_in_separate_process_includes_open_visits(spark, tmp_path):
    write_part(tmp_path / "inbox", "ad_messages", [make_message(0, line())])
    job_args = ["visits", "--path", tmp_path / "job"]
    base_command = [
        sys.executable,
        "-m",
        "adtally",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    for args in (
        ["monitor", *job_args, "--messages", tmp_path / "inbox", "--once"],
        ["snapshot", *job_args, tmp_path / "now"],
    ):
        subprocess.run(
            base_command + args, cwd=Path(__file__).parents[1], check=True, timeout=300
        )
    visits_df = spark.read.parquet(str(tmp_path / "now"))
    assert collect_sorted_tuples(visits_df.select("uuid", "records")) == [("u1", 1)]


def test_monitor_reads_log_directory(spark, adtally, tmp_path):
    write_log(tmp_path / "logs/a.log", line(), line())
    job_args = ["folder-totals", "--path", tmp_path / "job"]
    adtally("monitor", *job_args, "--logs", tmp_path / "logs", "--once")
    adtally("snapshot", *job_args, tmp_path / "now")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "now")).select("isshowsum")
    ) == [(2,)]


@pytest.mark.parametrize("name", ["billing", "new-audience", "folder-totals"])
def test_monitor_exits_when_required_input_is_missing(adtally, tmp_path, name):
    with pytest.raises(SystemExit, match=f"{name} and --"):
        adtally("monitor", name, "--path", tmp_path, "--messages", tmp_path)


def test_rules_option_selects_corrected_rules(spark, adtally, tmp_path):
    write_log(
        tmp_path / "logs/a.log", line(cnywinprice=""), line(uuid="u2", requestmode="1")
    )
    store_args = ["--store", tmp_path / "store", "--state", tmp_path / "state"]
    adtally("offline", tmp_path / "logs", "--rules", "corrected", *store_args)
    adtally("totals", tmp_path / "totals", *store_args)
    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    metrics_df = totals_df.select("isshowsum", "newaudiencesum", "newclickaudiencesum")
    assert collect_sorted_tuples(metrics_df) == [(1, 1, 0)]


def test_summary_reports_metrics_per_file(spark, adtally, tmp_path):
    write_log(tmp_path / "logs/a.log", line(), "cut")
    store_args = ["--store", tmp_path / "store", "--state", tmp_path / "state"]
    adtally("offline", tmp_path / "logs", *store_args)
    adtally("summary", tmp_path / "out", *store_args)
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("a.log", 1, 1, 1, 0, 0.5, 2)
    ]


def test_run_applies_plan_parameters_and_rejects_unknown_ones(
    spark, adtally, tmp_path, hostile
):
    adtally(
        "run",
        "report_date_backfill",
        hostile,
        tmp_path / "out",
        "--set",
        "dates=20240328",
    )
    restated_df = spark.read.parquet(str(tmp_path / "out")).filter("restated")
    assert collect_sorted_tuples(restated_df.select("reqdate").distinct()) == [
        ("20240328",)
    ]
    with pytest.raises(SystemExit, match="no parameter"):
        adtally("run", "app_report", hostile, tmp_path / "other", "--set", "dates=1")


def test_plans_command_lists_all_plans_with_descriptions(adtally, capsys):
    adtally("plans")
    descriptions = dict(
        row.split(": ", 1) for row in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == PLANS.keys()


def test_brokers_option_requires_topics(adtally):
    with pytest.raises(SystemExit, match="go together"):
        adtally(
            "stream", "--brokers", "broker.example:9092", "--store", "s", "--state", "a"
        )
