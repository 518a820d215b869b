"""Tests models against brute-force results and held-out data. Hand-built records are synthetic."""

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from adtally.models.attribution import removal_effects
from adtally.models.forecast import HOURS_PER_WEEK, weekly_forecast
from adtally.models.fraud import fraud_scores, evaluate_thresholds
from adtally.models.households import assign_households
from adtally.models.predictors import ClickModel, PriceModel, WinModel
from adtally.models.segments import segment_users
from adtally.plans import models
from adtally.plans.models import CUTOFF
from adtally.plans.sql import expand_sql_terms
from adtally.sources.tables import SCHEMAS, archive
from tests.support import (
    make_archive_df,
    make_archive_rows,
    frame,
    group_by_key,
    query_tables,
    make_record,
    collect_sorted_tuples,
    write_tables,
)

CUTOFF_TIME = datetime(1970, 1, 1) + timedelta(seconds=CUTOFF)
BEFORE = "2024-03-20 10:00:00"
AFTER = "2024-03-26 10:00:00"


def query_archive(data_dir, columns, condition):
    """Query the archive using the reference SQL terms, independently of the code under test."""
    sql = expand_sql_terms(f"SELECT {columns} FROM archive WHERE {condition}")
    return collect_sorted_tuples(query_tables(data_dir, sql))


def backtest(model, records_df, output_dir):
    """Run a backtest and return the scores sorted by ID and the saved evaluation metrics."""
    scores_df = model.backtest(records_df, CUTOFF, str(output_dir))
    return (
        collect_sorted_tuples(scores_df),
        records_df.sparkSession.read.parquet(str(output_dir / "quality")).first(),
    )


def area_under_curve(scores):
    _, labels, probabilities = map(np.array, zip(*scores))
    positives = labels.sum()
    negatives = (1 - labels).sum()
    ranks = pd.Series(probabilities).rank()[labels == 1]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def log_loss(labels_and_probabilities):
    return -statistics.fmean(
        math.log(p if label else 1 - p) for label, p in labels_and_probabilities
    )


def click_examples(data_dir):
    clicked_sessions = set(query_archive(data_dir, "sessionid", "clicked"))
    impressions = query_archive(
        data_dir, "record_id, ts, sessionid", "shown AND sessionid <> ''"
    )
    return [
        (record_id, ts, int((session_id,) in clicked_sessions))
        for record_id, ts, session_id in impressions
    ]


def win_examples(data_dir):
    return query_archive(
        data_dir, "record_id, ts, won::INT AS outcome", "bid AND bid_price > 0"
    )


def price_examples(data_dir):
    return query_archive(data_dir, "record_id, ts, win_price", "won AND win_price > 0")


def training_labels(examples):
    return [label for _, ts, label in examples if ts and ts < CUTOFF_TIME]


def test_click_model_predicts_clicks_on_held_out_impressions(spark, large, tmp_path):
    scores, metrics = backtest(ClickModel(), archive(spark, large), tmp_path)
    _, labels, probabilities = zip(*scores)
    assert area_under_curve(scores) >= 0.65
    assert statistics.fmean(probabilities) == pytest.approx(
        statistics.fmean(labels), abs=0.05
    )
    assert metrics.scored == len(scores)
    assert metrics.auc == pytest.approx(area_under_curve(scores), abs=1e-3)


def test_win_model_beats_baseline_on_held_out_bids(spark, large, tmp_path):
    scores, metrics = backtest(WinModel(), archive(spark, large), tmp_path)
    base_rate = statistics.fmean(training_labels(win_examples(large)))
    loss = log_loss((won, probability) for _, won, probability in scores)
    assert area_under_curve(scores) >= 0.8
    assert loss < log_loss((won, base_rate) for _, won, _ in scores)
    assert metrics.log_loss == pytest.approx(loss)


def test_price_model_beats_baseline_on_held_out_wins(spark, large, tmp_path):
    scores, metrics = backtest(PriceModel(), archive(spark, large), tmp_path)
    median = statistics.median(training_labels(price_examples(large)))
    mae = statistics.fmean(abs(price - predicted) for _, price, predicted in scores)
    assert mae <= 0.7 * statistics.fmean(abs(price - median) for _, price, _ in scores)
    assert metrics.mean_error == pytest.approx(mae)


@pytest.mark.parametrize(
    "model, examples, bound",
    [
        (ClickModel, click_examples, 1),
        (WinModel, win_examples, 1),
        (PriceModel, price_examples, math.inf),
    ],
)
def test_all_held_out_examples_are_scored_including_edge_cases(
    spark, hostile, tmp_path, model, examples, bound
):
    scores, _ = backtest(model(), archive(spark, hostile), tmp_path)
    held_out = [
        (record_id, label)
        for record_id, ts, label in examples(hostile)
        if ts and ts >= CUTOFF_TIME
    ]
    assert [row[:2] for row in scores] == held_out
    assert all(0 < score < bound for _, _, score in scores)


@pytest.mark.parametrize("model", [ClickModel, WinModel, PriceModel])
def test_model_scores_with_empty_training_set(spark, tmp_path, model):
    scores, _ = backtest(
        model(), make_archive_df(spark, [make_record(requestdate=AFTER)]), tmp_path
    )
    ((_, _, score),) = scores
    assert 0 < score < math.inf


def test_bid_outcome_does_not_leak_into_score(spark, tmp_path):
    won = {"iswin": "1", "winprice": "9"}
    lost = {"iswin": "0", "winprice": "", "requestmode": "1"}
    bids = [
        make_record(requestdate=ts, **outcome)
        for ts in (BEFORE, AFTER)
        for outcome in (won, lost)
    ]
    (won_row, lost_row), _ = backtest(
        WinModel(), make_archive_df(spark, bids), tmp_path
    )
    assert (won_row[1], lost_row[1]) == (1, 0)
    assert won_row[2] == lost_row[2]


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    columns = "provider, date_trunc('hour', ts) AS hour_start"
    impressions = Counter(
        query_archive(
            large, columns, "shown AND ts IS NOT NULL AND provider IS NOT NULL"
        )
    )
    providers = sorted(
        {provider for provider, hour in impressions if hour < CUTOFF_TIME}
    )
    forecast_hours = [
        CUTOFF_TIME + timedelta(hours=hour) for hour in range(HOURS_PER_WEEK)
    ]
    rows = collect_sorted_tuples(models.hourly_traffic_forecast(spark, large))
    assert [row[:3] for row in rows] == [
        (p, h, impressions[p, h]) for p in providers for h in forecast_hours
    ]
    _, _, actual, forecast = zip(*rows)
    previous_week = [
        impressions[provider, hour - timedelta(days=7)] for provider, hour, _, _ in rows
    ]
    assert math.dist(actual, forecast) <= 0.95 * math.dist(actual, previous_week)


def test_forecast_uses_only_data_before_cutoff(spark, hostile):
    records_df = archive(spark, hostile)
    full_data_forecast, history_only_forecast = (
        collect_sorted_tuples(weekly_forecast(df, CUTOFF).drop("actual_shows"))
        for df in (records_df, records_df.where(f"epoch < {CUTOFF}"))
    )
    assert full_data_forecast == history_only_forecast
    assert all(0 <= forecast < math.inf for _, _, forecast in full_data_forecast)


def make_hourly_impressions(start_date, days):
    start = datetime.fromisoformat(start_date)
    return [
        make_record(requestdate=str(start + timedelta(hours=hour)))
        for hour in range(24 * days)
    ]


def run_weekly_forecast(spark, records):
    return [
        row[-1]
        for row in collect_sorted_tuples(
            weekly_forecast(make_archive_df(spark, records), CUTOFF)
        )
    ]


def test_forecast_uses_old_history_and_is_robust_to_outlier_dates(spark):
    outliers = [
        make_record(requestdate=f"{day} 08:00:00")
        for day in ("1970-01-01", "2024-03-20")
    ]
    forecast = run_weekly_forecast(
        spark, make_hourly_impressions("2024-02-01", 24) + outliers
    )
    assert forecast == pytest.approx([1] * HOURS_PER_WEEK, abs=0.12)


def test_traffic_spike_does_not_suppress_forecast_for_other_days(spark):
    forecast = run_weekly_forecast(
        spark,
        make_hourly_impressions("2024-03-04", 21)
        + make_hourly_impressions("2024-03-11", 1) * 150,
    )
    assert min(forecast) >= 1 and max(forecast[24:]) < 1.2 < min(forecast[:24])


def fit_and_validate_segments(spark, data_dir, output_dir):
    """Fit segments, assert their invariants, and return device assignments and category shares."""
    categories_by_device = group_by_key(
        query_archive(data_dir, "uuid, apptype", "uuid <> '' AND apptype <> ''")
    )
    counts = pd.DataFrame(
        list(map(Counter, categories_by_device.values())),
        index=list(categories_by_device),
    ).fillna(0)
    shares = counts.div(counts.sum(axis=1), axis=0)
    result_df = segment_users(archive(spark, data_dir), str(output_dir / "centres"))
    rows_by_uuid = {row.uuid: row.asDict() for row in result_df.collect()}
    assert rows_by_uuid.keys() == set(shares.index)
    devices = pd.DataFrame([rows_by_uuid[uuid] for uuid in shares.index])
    segments = devices.segment.to_numpy()
    residuals = (
        shares.to_numpy() - shares.groupby(segments).transform("mean").to_numpy()
    )
    assert list(devices.records) == list(counts.sum(axis=1))
    assert list(devices.distance) == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-9
    )
    segments_by_shares = group_by_key(zip(map(tuple, shares.to_numpy()), segments))
    assert all(len(set(labels)) == 1 for labels in segments_by_shares.values())
    sizes_df = spark.read.parquet(str(output_dir / "centres")).select("segment", "size")
    assert dict(collect_sorted_tuples(sizes_df)) == Counter(segments)
    return devices, shares


def test_six_segments_explain_at_least_half_of_variance(spark, large, tmp_path):
    devices, shares = fit_and_validate_segments(spark, large, tmp_path)
    assert set(devices.segment) == set(range(6))
    assert (devices.distance**2).sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2


def test_segmentation_separates_clusters_differing_only_in_rarest_categories(
    spark, tmp_path
):
    rows = make_archive_rows(
        make_record(uuid=f"{device % 6}-{device}", apptype=category)
        for device in range(120)
        for category in [*map(str, range(40)), *[f"rare{device % 6}"] * 5]
    )
    devices, _ = fit_and_validate_segments(
        spark, write_tables(tmp_path / "data", ad_records=rows), tmp_path
    )
    assert set(devices.segment) == set(range(6))
    assert devices.distance.max() < 1e-6


def test_edge_case_devices_are_assigned_a_segment(spark, hostile, tmp_path):
    devices, _ = fit_and_validate_segments(spark, hostile, tmp_path)
    assert set(devices.segment) <= set(range(6))


def test_identical_devices_share_one_segment(spark, tmp_path):
    rows = make_archive_rows(make_record(uuid=uuid) for uuid in "abc")
    devices, _ = fit_and_validate_segments(
        spark, write_tables(tmp_path / "data", ad_records=rows), tmp_path
    )
    assert len(set(devices.segment)) == 1


@pytest.mark.parametrize(
    "plan",
    [
        models.audience_segments,
        models.click_fraud_scores,
        models.click_probability_model,
        models.device_households,
        models.hourly_traffic_forecast,
        models.lookalike_audience,
        models.multi_touch_attribution,
        models.win_price_model,
    ],
)
def test_empty_archive_returns_empty_result(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).isEmpty()


def compute_click_probability(transitions, removed_state=None):
    """Compute the probability of reaching the click state by iterating the Markov chain."""
    outgoing_counts = Counter()
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    probabilities = Counter()
    for _ in range(2000):
        next_probabilities = Counter({"click": 1.0})
        for (source, target), count in transitions.items():
            if target != removed_state:
                next_probabilities[source] += (
                    count / outgoing_counts[source] * probabilities[target]
                )
        probabilities = next_probabilities
    return probabilities["start"]


def compute_brute_force_attribution(data_dir):
    columns = "uuid, advertisersid, ts, record_id, clicked, apptype"
    events = query_archive(
        data_dir, columns, "(shown OR clicked) AND uuid <> '' AND ts IS NOT NULL"
    )
    transitions = Counter()
    touches = Counter()
    click_paths = 0
    for history in group_by_key((event[:2], event[2:]) for event in events).values():
        first_click = min(
            (ts for ts, _, clicked, _ in history if clicked), default=None
        )
        impressions = [
            (ts, category) for ts, _, clicked, category in history if not clicked
        ]
        if path := [
            (category,)
            for ts, category in impressions
            if not first_click or ts <= first_click
        ]:
            transitions.update(
                pairwise(["start", *path, "click" if first_click else "none"])
            )
            touches.update(path)
            click_paths += bool(first_click)
    base_probability = compute_click_probability(transitions)
    effects = {
        state: 1 - compute_click_probability(transitions, state) / base_probability
        for state in sorted(touches)
    }
    clicks_per_effect = click_paths / sum(effects.values())
    return [
        (*state, touches[state], effect, effect * clicks_per_effect)
        for state, effect in effects.items()
    ]


def test_attribution_matches_brute_force(spark, hostile):
    rows = collect_sorted_tuples(models.multi_touch_attribution(spark, hostile))
    assert rows == [
        pytest.approx(row) for row in compute_brute_force_attribution(hostile)
    ]


@pytest.mark.usefixtures("at_scale")
def test_attribution_matches_brute_force_on_long_paths(spark, hostile):
    rows = collect_sorted_tuples(removal_effects(archive(spark, hostile)))
    assert rows == [
        pytest.approx(row) for row in compute_brute_force_attribution(hostile)
    ]


@pytest.mark.parametrize(
    "categories, devices, length", [(1000, 600, 10), (40, 2, 3000)]
)
def test_attribution_matches_matrix_inversion(spark, categories, devices, length):
    paths = np.random.default_rng(0).integers(categories, size=(devices, length))
    start = categories
    click = categories + 1
    records = []
    transitions = np.zeros((categories + 3, categories + 3))
    for device, path in enumerate(paths):
        records += (
            make_record(uuid=f"u{device}", apptype=str(category)) for category in path
        )
        if device % 3 == 0:
            records.append(make_record(uuid=f"u{device}", requestmode="3"))
        np.add.at(transitions, ([start, *path], [*path, click + bool(device % 3)]), 1)
    visits = np.linalg.inv(
        np.eye(len(transitions))
        - transitions / np.maximum(transitions.sum(1, keepdims=True), 1)
    )
    effects = (
        visits[start] / visits.diagonal() * visits[:, click] / visits[start, click]
    )
    actual_df = removal_effects(make_archive_df(spark, records)).select(
        "apptype", "removal_effect"
    )
    expected = {str(category): effects[category] for category in np.unique(paths)}
    assert dict(collect_sorted_tuples(actual_df)) == pytest.approx(expected, rel=1e-8)


def test_attribution_is_zero_without_clicks(spark):
    impressions_df = make_archive_df(
        spark,
        [
            make_record(apptype="news"),
            make_record(apptype="news"),
            make_record(apptype=""),
        ],
    )
    assert collect_sorted_tuples(removal_effects(impressions_df)) == [
        ("", 1, 0, 0),
        ("news", 2, 0, 0),
    ]


def test_gateway_ips_and_placeholder_ids_do_not_link_households(spark):
    edges = [
        ("a", "home"),
        ("b", "home"),
        ("b", "office"),
        ("c", "office"),
        ("alone", None),
    ]
    edges += [(uuid, "gateway") for uuid in ("a", "d", "e", "f")]
    edges += [("zeros", ip) for ip in ("office", "cafe", "park", "pier")] + [
        ("d", "cafe")
    ]
    records_df = make_archive_df(
        spark, [make_record(uuid=uuid, ip=ip) for uuid, ip in edges]
    )
    multi_device_df = assign_households(records_df, max_links=3).where(
        "household_size > 1"
    )
    assert collect_sorted_tuples(multi_device_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
    ]


def make_auction_records(session_number, offset_seconds, click_delay=None, **fields):
    """Yield an impression and, if `click_delay` is given, a click that many seconds later."""
    events = (
        {"2": offset_seconds}
        if click_delay is None
        else {"2": offset_seconds, "3": offset_seconds + click_delay}
    )
    for mode, event_offset in events.items():
        ts = str(CUTOFF_TIME + timedelta(seconds=event_offset))
        yield make_record(
            sessionid=f"s{session_number}", requestmode=mode, requestdate=ts, **fields
        )


def make_human_and_bot_records():
    records = []
    for n in range(600):
        human_fields = {
            "uuid": f"person{n % 97}",
            "ip": f"10.0.0.{n % 97}",
            "appid": f"app{n % 3}",
        }
        records += make_auction_records(
            n, 100 * n, 20 if n % 5 == 0 else None, **human_fields
        )
    for n in range(40):
        records += make_auction_records(
            1000 + n, 3 * n, 1, uuid="robot", ip="10.9.9.9", appid="farm"
        )
    records += make_auction_records(
        2000, 9000, 20, uuid="quiet", ip="10.9.9.9", appid="farm"
    )
    return records


def test_threshold_evaluation_uses_latest_review_per_click(spark):
    records = make_human_and_bot_records()
    impression_id = 1
    human_id = 2
    bot_id = len(records) - 2
    quiet_bot_id = len(records)
    verdicts = [
        (bot_id, "human"),
        (bot_id, "robot"),
        (quiet_bot_id, "robot"),
        (human_id, "human"),
    ]
    verdicts += [
        (bot_id - 2, "robot"),
        (bot_id - 2, "unclear"),
        (impression_id, "robot"),
        (-1, "robot"),
    ]
    rows = [
        (review_id, record_id, CUTOFF_TIME, verdict)
        for review_id, (record_id, verdict) in enumerate(verdicts)
    ]
    reviews_df = frame(spark, rows, SCHEMAS["click_reviews"])
    metrics_df = evaluate_thresholds(
        make_archive_df(spark, records), reviews_df, steps=4
    )
    assert collect_sorted_tuples(
        metrics_df.where("entity_type = 'device' AND threshold IN (0, 0.75)")
    ) == [
        ("device", 0.75, 1, 1, 1.0, 0.5),
        ("device", 0.0, 3, 2, 2 / 3, 1.0),
    ]


def test_fraud_threshold_of_one_half_meets_precision_and_recall_targets(spark, large):
    targets = {"device": 0.8, "address": 0.85, "app": 0.7}
    metrics = (
        models.click_fraud_thresholds(spark, large).where("threshold = 0.5").collect()
    )
    assert {row.entity_type for row in metrics} == targets.keys()
    assert all(
        min(row.precision, row.recall) > targets[row.entity_type] for row in metrics
    )


def test_bot_and_linked_entities_have_elevated_scores_despite_effective_clicks(spark):
    records_df = make_archive_df(spark, make_human_and_bot_records())
    scores = dict(
        collect_sorted_tuples(fraud_scores(records_df).select("entity", "score"))
    )
    assert min(scores.pop(entity) for entity in ("robot", "10.9.9.9", "farm")) > 0.9
    assert 0.3 < scores.pop("quiet") < 0.6
    assert len(scores) == 2 * 97 + 3
    assert max(scores.values()) < 0.05


@pytest.mark.usefixtures("at_scale")
def test_every_clicking_entity_gets_one_fraud_score(spark, hostile):
    attempts = Counter(
        (entity_type, entity)
        for entities in query_archive(hostile, "uuid, ip, appid", "mode_no = 3")
        for entity_type, entity in zip(("device", "address", "app"), entities)
        if entity
    )
    scores_df = models.click_fraud_scores(spark, hostile)
    rows = collect_sorted_tuples(
        scores_df.select("entity_type", "entity", "attempts", "score")
    )
    assert [row[:3] for row in rows] == [
        (*key, count) for key, count in sorted(attempts.items())
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
