"""Tests for ad retirement, device erasure and rule changes in the audience state, on synthetic logs."""

from itertools import count

import pytest

from adtally.jobs.offline import OfflineReportJob
from adtally.jobs.reporter import Reporter
from adtally.rules import CORRECTED_RULES, STANDARD_RULES
from adtally.schema import AD_KEYS, build_string_ddl
from adtally.sources.log_folder import LogFolder
from adtally.sources.tables import SCHEMAS
from adtally.stores.audience_state import AudienceState
from adtally.stores.report_store import ReportStore
from tests.support import frame, line, collect_sorted_tuples, parse_utc, write_log

RUNNING_AD = ("7", "200001", "200001")


class Crash(Exception):
    pass


class BatchJobHarness:
    """Test harness that runs the batch job with its own log directory and stores."""

    def __init__(self, spark, path, rules=STANDARD_RULES):
        self.spark = spark
        self.logs = path / "logs"
        self.names = count()
        self.state = AudienceState(spark, str(path / "state"))
        self.reporter = Reporter(
            ReportStore(spark, str(path / "store")), self.state, rules=rules
        )

    def take_over(self, *keys):
        rows = [(key, parse_utc("2024-01-01 00:00:00")) for key in keys]
        self.state.take_over(frame(self.spark, rows, SCHEMAS["audience_keys"]))

    def show(self, *impressions):
        lines = (
            line(advertisersid=advertiser_id, uuid=uuid)
            for advertiser_id, uuid in impressions
        )
        write_log(self.logs / f"{next(self.names)}.log", *lines)
        OfflineReportJob(LogFolder(self.spark, str(self.logs)), self.reporter).run()

    def retire(self):
        self.state.keep_only(frame(self.spark, [RUNNING_AD], build_string_ddl(AD_KEYS)))

    def new_audience(self):
        return dict(
            collect_sorted_tuples(
                self.reporter.totals().select("advertisersid", "newaudiencesum")
            )
        )


def read_row_keys(table):
    return [key for (key,) in collect_sorted_tuples(table.read().select("row_key"))]


def test_reactivated_ad_does_not_double_count_audience(spark, tmp_path):
    harness = BatchJobHarness(spark, tmp_path)
    harness.take_over("ASS8200001200001old")
    harness.show(("7", "u1"), ("8", "u1"))
    harness.retire()
    assert read_row_keys(harness.state) == [
        "ASS7200001200001u1",
        "ASSClick7200001200001u1",
    ]
    assert harness.new_audience() == {"7": 1, "8": 1}

    harness.show(("7", "u1"), ("8", "u1"), ("8", "old"), ("8", "u2"))
    assert harness.new_audience() == {"7": 1, "8": 2}


def test_corrected_keys_are_retired_on_retry_after_crash(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise Crash

    harness = BatchJobHarness(spark, tmp_path, CORRECTED_RULES)
    harness.show(("7", "u1"), ("8", "u1"))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(AudienceState, "_write_compacted", simulate_crash)
        harness.retire()
    harness.retire()
    assert read_row_keys(harness.state) == ["show,7,200001,200001,u1"]
    assert harness.new_audience() == {"7": 1, "8": 1}


def test_device_erasure_removes_id_and_preserves_metrics(spark, tmp_path):
    harness = BatchJobHarness(spark, tmp_path)
    harness.take_over("ASS8200001200001gone")
    harness.retire()
    harness.show(("7", "gone"), ("7", "stays"), ("8", "gone"))
    harness.state.forget(frame(spark, [("gone",), ("",), (None,)], "uuid string"))
    keys = read_row_keys(harness.state) + read_row_keys(harness.state.retired)
    assert not any("gone" in key for key in keys)
    assert harness.new_audience() == {"7": 2, "8": 0}

    harness.show(("7", "gone"), ("7", "stays"))
    assert harness.new_audience() == {"7": 3, "8": 0}


@pytest.mark.parametrize("rules", [STANDARD_RULES, CORRECTED_RULES])
def test_device_erasure_preserves_other_uuids_with_same_suffix(spark, tmp_path, rules):
    harness = BatchJobHarness(spark, tmp_path, rules)
    long_id = "0123456789abcdef"
    unrelated_keys = ["ASS7200001200001", "ASS7200001200001x1", "ASS999x1"]
    harness.take_over(*unrelated_keys, "ASS72000012000011", f"ASS999{long_id}")
    harness.show(("7", "u1"), ("8", "1"), ("8", ""))
    keys_before = set(read_row_keys(harness.state))
    harness.state.forget(frame(spark, [("1",), (long_id,)], "uuid string"))
    device_keys = {
        "ASS82000012000011",
        "ASSClick82000012000011",
        "show,8,200001,200001,1",
    } & keys_before
    assert keys_before - set(read_row_keys(harness.state)) == {
        "ASS72000012000011",
        f"ASS999{long_id}",
        *device_keys,
    }
    assert device_keys


def test_state_rejects_different_rule_set(spark, tmp_path):
    BatchJobHarness(spark, tmp_path).show(("7", "u1"))
    corrected_harness = BatchJobHarness(spark, tmp_path, CORRECTED_RULES)
    with pytest.raises(ValueError, match="other rules"):
        corrected_harness.show(("7", "u1"))
    assert corrected_harness.new_audience() == {"7": 1}
