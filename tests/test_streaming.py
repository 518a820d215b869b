"""Tests for streaming jobs across restarts and batch replays, using synthetic messages."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from adtally.jobs.reporter import Reporter
from adtally.sources.messages import watch_messages
from adtally.sources.tables import SCHEMAS
from adtally.stores.audience_state import AudienceState
from adtally.stores.report_store import ReportStore
from adtally.streaming.audience import HourlyReach, NewAudience
from adtally.streaming.billing import LiveBilling
from adtally.streaming.event_time import ClickShowJoin, SlidingClickRate, UserVisits
from adtally.streaming.intake import LateCorrections, MessageTriage, RecordDeduplication
from adtally.streaming.reports import (
    MinutePartials,
    ReportStream,
    start_streaming_report,
)
from tests.support import frame, line, make_message, collect_sorted_tuples, write_part


class Crash(Exception):
    pass


def make_event_message(offset, event_time, arrival_time=None, **fields):
    payload = line(requestdate=f"2024-04-03 {event_time}", **fields)
    return make_message(offset, payload, f"2024-04-03 {arrival_time or event_time}")


SHOW = make_event_message(0, "10:00:00")
RETRY = make_event_message(3, "10:00:00", "10:21:00")
LATE_SHOW = make_event_message(5, "10:10:00", "11:10:00", uuid="u2", sessionid="s2")
BATCHES = [
    [SHOW, make_message(1, "noise"), make_message(2, line(cnywinprice=""))],
    [SHOW, RETRY, make_event_message(4, "10:20:00", requestmode="3"), LATE_SHOW],
]


def make_reporter(spark, path):
    return Reporter(
        ReportStore(spark, f"{path}/store"), AudienceState(spark, f"{path}/state")
    )


def report_stream(spark, path):
    return ReportStream(make_reporter(spark, path))


def new_audience(spark, path):
    return NewAudience(spark, path, AudienceState(spark, f"{path}/state"))


def make_margins_df(spark, margin):
    return frame(spark, [("7", margin)], SCHEMAS["advertiser_margins"])


def live_billing(spark, path):
    return LiveBilling(spark, path, lambda: make_margins_df(spark, 0.5))


# Test cases: (job factory, output columns, expected rows after processing `BATCHES`).
JOBS = [
    (report_stream, ["isshowsum", "isclicksum"], [(4, 1)]),
    (MinutePartials, ["isshowsum", "isclicksum"], [(0, 1), (1, 0), (1, 0), (2, 0)]),
    (
        MessageTriage,
        ["outcome", "deliveries"],
        [("accepted", 5), ("dropped", 1), ("short_45", 1)],
    ),
    (RecordDeduplication, ["records", "shows"], [(3, 2)]),
    (LateCorrections, ["on_time_records", "late_records"], [(4, 1)]),
    (live_billing, ["messages", "cost", "payment"], [(4, 2.0, 4.0)]),
    (new_audience, ["kind"], [("click",), ("click",), ("show",), ("show",)]),
    (HourlyReach, ["shows", "reach"], [(4, 2)]),
    (SlidingClickRate, ["records"], [(1,), (1,), (1,), (2,), (3,), (3,), (4,)]),
    (UserVisits, ["uuid", "records"], [("u1", 4), ("u2", 1)]),
    (
        ClickShowJoin,
        ["click_offset", "show_offset", "delay_seconds"],
        [(4, 0, 1200), (4, 3, 1200)],
    ),
]


def send_and_process(job, input_dir, messages):
    """Write messages to the input directory and run the job on all available input."""
    write_part(input_dir, "ad_messages", messages)
    job.start(watch_messages(job.spark, str(input_dir))).awaitTermination()


def send_and_crash_before_commit(job, input_dir, messages):
    """Send messages and fail the job after the batch write but before the checkpoint commit."""

    def write_and_crash(batch_id, batch_df, original_write=job.write):
        original_write(batch_id, batch_df)
        raise Crash

    job.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="Crash"):
        send_and_process(job, input_dir, messages)


@pytest.mark.parametrize(
    "make, columns, expected", JOBS, ids=[case[0].__name__ for case in JOBS]
)
def test_batch_replay_is_idempotent(spark, tmp_path, make, columns, expected):
    input_dir = tmp_path / "inbox"
    job = make(spark, str(tmp_path))
    send_and_process(job, input_dir, BATCHES[0])
    send_and_crash_before_commit(job, input_dir, BATCHES[1])

    restarted_job = make(spark, str(tmp_path))
    send_and_process(restarted_job, input_dir, [])
    assert collect_sorted_tuples(restarted_job.read().select(columns)) == expected


def test_report_stream_drops_noise_and_quarantines_malformed_records(spark, tmp_path):
    write_part(tmp_path / "inbox", "ad_messages", [*BATCHES[0], make_message(9, None)])
    messages_df = watch_messages(spark, str(tmp_path / "inbox"))
    query = start_streaming_report(
        messages_df, f"{tmp_path}/store", f"{tmp_path}/state", interval=1
    )
    try:
        query.processAllAvailable()
        write_part(tmp_path / "inbox", "ad_messages", BATCHES[1])
        query.processAllAvailable()
    finally:
        query.stop()
    reporter = make_reporter(spark, tmp_path)
    quarantined_df = reporter.store.quarantine.read().select(
        "source", "msg_offset", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        ("stream-202404031345", 2, "short_45")
    ]
    totals_df = reporter.totals("source").select(
        "source", "isshowsum", "newaudiencesum"
    )
    assert collect_sorted_tuples(totals_df) == [
        ("stream-202404031000", 2, 1),
        ("stream-202404031020", 0, 0),
        ("stream-202404031021", 1, 0),
        ("stream-202404031110", 1, 1),
    ]


def test_margin_update_applies_to_subsequent_batches(spark, tmp_path):
    margins = [0.5, 0.75]
    job = LiveBilling(
        spark, str(tmp_path), lambda: make_margins_df(spark, margins.pop(0))
    )
    for messages in ([SHOW], [SHOW, RETRY]):
        send_and_process(job, tmp_path / "inbox", messages)
    assert collect_sorted_tuples(job.read().select("messages", "payment")) == [(2, 3.0)]


def test_side_outputs_identify_source_messages(spark, tmp_path):
    triage_job = MessageTriage(spark, str(tmp_path / "triage"))
    corrections_job = LateCorrections(spark, str(tmp_path / "late"))
    send_and_process(triage_job, tmp_path / "inbox", BATCHES[0])
    send_and_process(corrections_job, tmp_path / "inbox", BATCHES[1])
    assert collect_sorted_tuples(triage_job.quarantine.read()) == [
        ("main", 0, 2, line(cnywinprice=""), "short_45")
    ]
    assert collect_sorted_tuples(
        corrections_job.corrections.read().select("msg_offset", "line")
    ) == [(5, LATE_SHOW[-1])]


def test_late_record_merges_visits_regardless_of_event_time_progress(spark, tmp_path):
    job = UserVisits(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    assert job.read().isEmpty()
    send_and_process(
        job,
        input_dir,
        [
            make_event_message(0, "01:00:00"),
            make_event_message(1, "02:00:00"),
            make_event_message(2, "02:30:01"),
        ],
    )
    assert job.read().count() == 3
    send_and_process(
        job,
        input_dir,
        [make_event_message(4, "23:00:00"), make_event_message(5, "23:01:00")],
    )
    send_and_process(job, input_dir, [make_event_message(3, "01:30:00", "03:00:00")])
    assert collect_sorted_tuples(
        job.read().select("visit_start", "visit_end", "records")
    ) == [
        (datetime(2024, 4, 3, 1), datetime(2024, 4, 3, 2), 3),
        (datetime(2024, 4, 3, 2, 30, 1), datetime(2024, 4, 3, 2, 30, 1), 1),
        (datetime(2024, 4, 3, 23), datetime(2024, 4, 3, 23, 1), 2),
    ]


def test_click_joins_late_arriving_show(spark, tmp_path):
    job = ClickShowJoin(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    send_and_process(
        job, input_dir, [make_event_message(0, "10:30:00", requestmode="3")]
    )
    assert collect_sorted_tuples(job.read().select("click_offset", "show_offset")) == [
        (0, None)
    ]
    send_and_process(
        job,
        input_dir,
        [
            make_event_message(1, "10:00:00", "12:00:00"),
            make_event_message(2, "09:59:59", "11:00:00"),
        ],
    )
    assert collect_sorted_tuples(job.read().select("click_offset", "show_offset")) == [
        (0, 1)
    ]


@pytest.mark.usefixtures("at_scale")
def test_skewed_join_returns_one_row_per_pair_or_unmatched_click(spark, tmp_path):
    job = ClickShowJoin(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    hot_key_shows = [make_event_message(offset, "10:00:00") for offset in range(100)]
    cold_key_show = make_event_message(100, "10:00:00", sessionid="quiet")
    clicks = [
        make_event_message(offset, "10:05:00", requestmode="3", sessionid=auction_id)
        for offset, auction_id in enumerate(["s1", "quiet", "lone"], 200)
    ]
    send_and_process(job, input_dir, [*hot_key_shows[:70], cold_key_show, *clicks])
    send_and_process(job, input_dir, [*hot_key_shows[60:], *clicks])
    joined_df = job.read().select("click_offset", "show_offset")
    assert collect_sorted_tuples(joined_df) == [
        *((200, offset) for offset in range(100)),
        (201, 100),
        (202, None),
    ]


@pytest.mark.parametrize("make", [SlidingClickRate, UserVisits, ClickShowJoin])
def test_reversed_batches_match_single_batch_output(spark, tmp_path, make):
    event_times = [
        "01:00:00",
        "01:10:00",
        "12:00:00",
        "12:29:59",
        "23:00:00",
        "23:01:00",
    ]
    messages = [
        make_event_message(offset, event_time, requestmode=str(2 + offset % 2))
        for offset, event_time in enumerate(event_times)
    ]
    single_batch_job, reversed_job = (
        make(spark, str(tmp_path / name)) for name in ("whole", "reverse")
    )
    send_and_process(single_batch_job, tmp_path / "at-once", messages)
    for batch in (messages[5:], messages[3:5], messages[:3]):
        send_and_process(reversed_job, tmp_path / "in-reverse", batch)
    assert collect_sorted_tuples(reversed_job.read()) == collect_sorted_tuples(
        single_batch_job.read()
    )
    assert single_batch_job.read().count() >= 3
