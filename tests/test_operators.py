"""Test the operators against brute-force references on small datasets with a hot key."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    format_string,
    lit,
    spark_partition_id,
)

from adtally import limits
from adtally.operators.affixes import ending_with, starting_with
from adtally.operators.bloom import build_filter, probe_filter
from adtally.operators.components import connected_components
from adtally.operators.first_seen import get_first_occurrences, log_order
from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.operators.key_ranges import build_key_range_filter
from adtally.operators.lines import checked_once
from adtally.operators.median import exact_median
from adtally.operators.overlap import count_shared_members
from adtally.operators.ranking import with_global_row_number
from adtally.operators.runs import sessionize_events
from adtally.operators.sequences import count_steps
from adtally.operators.trailing import add_rolling_counts
from adtally.rules import CORRECTED_RULES, STANDARD_RULES
from adtally.session import settings
from tests.support import (
    get_query_plan,
    frame,
    group_by_key,
    line,
    make_lines_df,
    collect_sorted_tuples,
)

SKEWED_KEYS = ["hot"] * 5 + list("abcde")


@pytest.fixture
def rng():
    return random.Random(0)


def test_fits_broadcast_checks_measured_size_against_threshold(spark):
    with settings(spark, {limits.BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(frame(spark, [("short",), (None,)], "text string"))
        long_text_df = frame(spark, [("x" * 1000,)], "text string")
        assert not fits_broadcast(long_text_df)
        assert not fits_broadcast(long_text_df.select(array("text").alias("texts")))
        assert not fits_broadcast(spark.range(100))


@pytest.mark.usefixtures("at_scale")
def test_large_lookup_join_distributes_hot_key_and_preserves_rows(spark, rng):
    facts = [(row_id, rng.choice([*SKEWED_KEYS, None])) for row_id in range(600)]
    labels = {"hot": ["H1", "H2"], "a": ["A"], "unused": ["U"]}
    dimension = [
        (key, label) for key, key_labels in labels.items() for label in key_labels
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            frame(spark, facts, "id bigint, key string"),
            frame(spark, dimension, "key string, label string"),
            ["key"],
        )
        partitions = (
            joined_df.filter("key = 'hot'")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert "SortMergeJoin" in get_query_plan(joined_df)
    expected = [
        (n, key, label) for n, key in facts for label in labels.get(key, [None])
    ]
    assert collect_sorted_tuples(joined_df) == expected
    assert (
        max(row["count"] for row in partitions)
        < sum(row["count"] for row in partitions) / 3
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "affixes", [["a", "é%", "%_a", "aaaaaaa", "a", None], [""], []]
)
@pytest.mark.parametrize(
    "matching, matches", [(starting_with, str.startswith), (ending_with, str.endswith)]
)
def test_prefix_and_suffix_matching(spark, rng, matching, matches, affixes):
    texts = ["".join(rng.choices("aaé%_", k=rng.randrange(6))) for _ in range(200)]
    non_null_affixes = tuple(affix for affix in affixes if affix is not None)
    matched_df = matching(
        frame(spark, zip([*texts, None]), "text string"),
        frame(spark, zip(affixes), "affix string"),
    )
    assert collect_sorted_tuples(matched_df) == sorted(
        {(text,) for text in texts if matches(text, non_null_affixes)}
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_global_row_number_spans_partitions(spark, rng, count):
    ids = rng.sample(range(10_000), count)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            frame(spark, zip(ids), "id bigint"), ["id"]
        )
        assert "SinglePartition" not in get_query_plan(numbered_df)
        assert collect_sorted_tuples(numbered_df) == [
            (n, row_number) for row_number, n in enumerate(sorted(ids), 1)
        ]


def test_exact_median(spark, rng):
    prices = [1e-300, 0.5, 100.0, 100.001, 100.002, 7e300]
    values = [
        (rng.choice([*SKEWED_KEYS, None]), rng.choice(prices)) for _ in range(200)
    ]
    values += [("one", 3.0), ("two", 1.0), ("two", 1000.0)]
    counts_df = (
        frame(spark, values, "key string, price double").groupBy("key", "price").count()
    )
    expected = {
        key: statistics.median(group) for key, group in group_by_key(values).items()
    }
    assert (
        dict(collect_sorted_tuples(exact_median(counts_df, ["key"], "price", "count")))
        == expected
    )


@pytest.mark.parametrize("tile_size", [3, 64])
def test_count_shared_members(spark, rng, tile_size):
    rows = [(str(rng.randrange(12)), rng.choice(SKEWED_KEYS)) for _ in range(70)] + [
        ("alone", "z")
    ]
    sets = {name: set(members) for name, members in group_by_key(rows).items()}
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    overlap_df = count_shared_members(
        frame(spark, rows, "owner string, id string"), "owner", "id", tile_size
    )
    assert (
        collect_sorted_tuples(overlap_df.select("a", "b", "size_a", "size_b", "shared"))
        == expected
    )


@pytest.mark.parametrize("slots_per_block", [1, 3, 8192])
def test_sessions_are_merged_across_blocks(spark, rng, slots_per_block):
    events = [(rng.choice(SKEWED_KEYS), rng.randrange(-300, 300)) for _ in range(300)]
    expected = []
    for key, epochs in sorted(group_by_key(events).items()):
        session_start = previous_epoch = None
        for epoch in sorted(epochs):
            if previous_epoch is None or epoch - previous_epoch > 10:
                session_start = epoch
            expected.append((key, epoch, session_start))
            previous_epoch = epoch
    events_df = frame(spark, events, "key string, epoch bigint")
    sessionized_df = sessionize_events(events_df, "key", "epoch", 10, slots_per_block)
    assert (
        collect_sorted_tuples(sessionized_df.select("key", "epoch", "run_start"))
        == expected
    )


@pytest.mark.parametrize("block_lengths", [(), (4, 40)])
def test_transitions_are_counted_across_blocks(spark, rng, block_lengths):
    events = [(rng.choice(SKEWED_KEYS), i, rng.choice("xyz")) for i in range(200)] + [
        ("one", 0, "x")
    ]
    paths = group_by_key((key, value) for key, _, value in events).values()
    expected = Counter(
        transition for path in paths for transition in pairwise([None, *path, None])
    )
    events_df = frame(spark, events, "key string, turn bigint, value string")
    blocks = [[floor(col("turn") / length)] for length in block_lengths]
    transitions_df = count_steps(events_df, ["key"], ["turn"], "value", blocks)
    assert {
        (origin, target): count
        for origin, target, count in collect_sorted_tuples(transitions_df)
    } == expected


def test_rolling_counts(spark, rng):
    window_size = 7
    events = {
        (rng.choice(SKEWED_KEYS), rng.randrange(-40, 40)): rng.randrange(3)
        for _ in range(200)
    }
    rows = [
        (key, ts, count, ts if count else None)
        for (key, ts), count in sorted(events.items())
    ]
    expected = []
    for key, epoch, _, _ in rows:
        window_counts = {
            ts: events.get((key, ts), 0)
            for ts in range(epoch - window_size + 1, epoch + 1)
        }
        latest = max((ts for ts, count in window_counts.items() if count), default=None)
        expected.append((key, epoch, sum(window_counts.values()), latest))
    events_df = frame(
        spark, rows, "key string, epoch bigint, events bigint, mark bigint"
    )
    rolling_df = add_rolling_counts(events_df, ["key"], window_size, latest="mark")
    assert (
        collect_sorted_tuples(rolling_df.select("key", "epoch", "in_span", "latest"))
        == expected
    )


def test_connected_components_handles_long_chains(spark, rng):
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), pair, pair[::-1]]
    labels_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    components = group_by_key(
        (component, node) for node, component in collect_sorted_tuples(labels_df)
    ).values()
    assert sorted(components) == sorted(map(sorted, [chain, star, pair]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", concat(lit("key"), "id").alias("key"))
    probed_df = probe_filter(
        keys_df, "key", build_filter(keys_df.filter("id < 20000"), "key")
    )
    assert probed_df.filter("id < 20000 AND NOT maybe_present").count() == 0
    assert probed_df.filter("id >= 20000 AND maybe_present").count() < 60


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = frame(spark, [("a",)], "key string")
    assert collect_sorted_tuples(
        probe_filter(keys_df, "key", build_filter(keys_df.limit(0), "key"))
    ) == [("a", False)]


def collect_first_occurrences(spark, lines, rules=STANDARD_RULES):
    with checked_once(make_lines_df(spark, lines), rules) as validated:
        first_occurrences_df = get_first_occurrences(
            validated, log_order("logged_ids"), ["line_no"], rules
        )
        return collect_sorted_tuples(first_occurrences_df.select("kind", "line_no"))


def test_undated_record_is_not_the_first_occurrence(spark):
    assert collect_first_occurrences(spark, [line(requestdate=""), line()]) == [
        ("click", 1),
        ("show", 1),
    ]


def test_ad_key_collisions_are_resolved_by_line_sort_order(spark):
    ads = [("12", "3", "4"), ("1", "23", "4"), ("1", "2", "34"), ("1", "23 ", "4")]
    lines = [line(advertisersid=a, adorderid=o, adcreativeid=c) for a, o, c in ads]
    first_line_no = lines.index(min(lines))
    assert collect_first_occurrences(spark, lines) == [
        ("click", first_line_no),
        ("show", first_line_no),
    ]


def test_corrected_rules_count_only_effective_shows_and_clicks_as_audience(spark):
    lines = [
        line(requestmode="1"),
        line(iseffective="0"),
        line(),
        line(requestmode="3"),
    ]
    lines += [
        line(advertisersid="1", adorderid="23"),
        line(advertisersid="12", adorderid="3"),
    ]
    expected = [("click", 3), ("show", 2), ("show", 4), ("show", 5)]
    assert collect_first_occurrences(spark, lines, CORRECTED_RULES) == expected


def test_key_range_filter_covers_all_lookup_keys_and_skips_large_gaps(spark):
    keys_df = spark.range(10_000).select(format_string("%04d", "id").alias("key"), "id")
    lookup_df = keys_df.filter("id % 1000 < 200 AND id % 7 = 0")
    filtered_df = keys_df.filter(build_key_range_filter(lookup_df, "key", ["id"]))
    assert lookup_df.subtract(filtered_df).isEmpty()
    assert filtered_df.filter("id % 1000 >= 200").isEmpty()
    assert keys_df.filter(
        build_key_range_filter(lookup_df.limit(0), "key", ["id"])
    ).isEmpty()
