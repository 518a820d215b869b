"""Tests that approximate results match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from adtally.plans.catalog import PLANS
from adtally.plans.sql import load_query, expand_sql_terms
from adtally.reports.estimates import PRICE_QUANTILES, sample_user_panel
from adtally.schema import LOG_FIELDS
from adtally.sources.tables import SCHEMAS
from tests.support import (
    make_archive_rows,
    frame,
    query_tables,
    make_record,
    collect_sorted_tuples,
)


@pytest.fixture(params=["large", "hostile"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_estimated_and_exact(spark, data_dir, plan_name, num_key_columns):
    """Return the estimated and exact results as dicts from leading key columns to value columns."""
    results = PLANS[plan_name](spark, data_dir), query_tables(
        data_dir, load_query(f"exact/{plan_name}")
    )
    return [
        {
            row[:num_key_columns]: row[num_key_columns:]
            for row in collect_sorted_tuples(df)
        }
        for df in results
    ]


@pytest.mark.parametrize(
    "name, key_columns",
    [
        ("approx_reach_rollup", 4),
        ("approx_rolling_reach", 2),
        ("stream_approx_hourly_reach", 3),
    ],
)
def test_reach_is_within_five_percent(spark, data_dir, name, key_columns):
    estimated, exact = get_estimated_and_exact(spark, data_dir, name, key_columns)
    assert estimated.keys() == exact.keys()
    for key, (impressions, *reach_counts) in exact.items():
        assert estimated[key][0] == impressions
        assert estimated[key][1:] == pytest.approx(reach_counts, rel=0.05, abs=2)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimated, exact = get_estimated_and_exact(
        spark, data_dir, "approx_win_price_quantiles", 2
    )
    assert estimated.keys() == exact.keys()
    for key, (prices,) in exact.items():
        wins, min_price, max_price, *quantiles = estimated[key]
        assert (wins, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert quantiles == sorted(quantiles)
        for probability, price in zip(PRICE_QUANTILES.values(), quantiles, strict=True):
            assert price in prices
            assert bisect_left(prices, price) / wins <= probability + 0.005
            assert bisect_right(prices, price) / wins >= probability - 0.005


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    estimated, exact = get_estimated_and_exact(
        spark, data_dir, "approx_heavy_hitters", 2
    )
    heavy_hitters = {
        key
        for key, (record_count, total) in exact.items()
        if record_count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= estimated.keys()
    for key, (estimated_count, estimated_total) in estimated.items():
        record_count, total = exact[key]
        assert estimated_total == total
        assert record_count >= 0.004 * total
        assert abs(estimated_count - record_count) <= 0.001 * total


def test_known_audience_key_is_never_counted_as_new(spark, data_dir):
    estimated, exact = get_estimated_and_exact(
        spark, data_dir, "approx_new_audience", 3
    )
    assert estimated.keys() == exact.keys()
    for ad_key, (audience_size, new_count) in exact.items():
        assert estimated[ad_key][0] == audience_size
        assert 0 <= estimated[ad_key][1] <= new_count
    estimated_total, exact_total = (
        sum(new_count for _, new_count in result.values())
        for result in (estimated, exact)
    )
    assert exact_total - estimated_total <= max(0.02 * exact_total, 5)


def test_panel_samples_ten_percent_of_devices_with_full_history(spark, data_dir):
    history_sql = expand_sql_terms(
        "SELECT record_id, uuid, advertisersid FROM archive WHERE uuid <> ''"
    )
    histories = collect_sorted_tuples(query_tables(data_dir, history_sql))
    panel = collect_sorted_tuples(PLANS["sampled_user_panel"](spark, data_dir))
    devices, sampled_devices = ({row[1] for row in rows} for rows in (histories, panel))
    assert panel == [(*row, 10) for row in histories if row[1] in sampled_devices]
    assert (
        abs(len(sampled_devices) - len(devices) / 10)
        <= 1.2 * math.sqrt(len(devices)) + 1
    )


def test_device_sampling_depends_only_on_trimmed_uuid(spark):
    def count_sampled_records(uuids):
        rows = make_archive_rows(make_record(uuid=uuid) for uuid in uuids)
        panel_df = sample_user_panel(frame(spark, rows, SCHEMAS["ad_records"]))
        assert set(LOG_FIELDS) <= set(panel_df.columns)
        return Counter(row.uuid for row in panel_df.collect())

    clean_uuids = [f"u{i}" for i in range(200)]
    baseline = count_sampled_records(clean_uuids)
    assert baseline
    assert (
        count_sampled_records(
            [None, "", " ", *(f"\t{uuid} " for uuid in clean_uuids), *clean_uuids]
        )
        == baseline + baseline
    )
