import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from adtally.llm import queries
from adtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_pairs,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)

UINT64_MASK = (1 << 64) - 1


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = "".join(
        str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
    )
    return int(bits or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def compute_reference_groups(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_prose(4000, 1)
    near_duplicates = [
        f"{base_text} {generate_prose(3 * step, 2)}" for step in range(8)
    ]
    return with_edge_case_rows(
        with_doc_ids(
            [
                *near_duplicates,
                base_text.upper(),
                generate_prose(100, 3),
                generate_prose(100, 4),
            ],
            10,
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c d",
        "a a a a a b",
        pytest.param(generate_prose(70_000, 0), id="long"),
    ],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(
        (text or "").encode(), 3
    ) & UINT64_MASK == compute_reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_ball_join_components_match_brute_force(spark, radius):
    rng = Random(radius)
    fingerprints = {0, -1, -(1 << 63), 7, -8}
    for _ in range(150):
        base_fp = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints |= {base_fp - (1 << 63), (base_fp ^ flip_mask) - (1 << 63)}
    fingerprints |= {rng.getrandbits(14) << 30 for _ in range(60)}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    pairs = find_near_duplicate_pairs(fingerprints_df, radius).collect()
    assert all(find_pairs_within_radius(pair, radius) for pair in pairs)
    assert find_connected_components(fingerprints, pairs) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_each_join_side_shuffles_variants_once(spark, capsys):
    find_near_duplicate_pairs(spark.range(100).toDF("fingerprint"), 3).explain()
    implicit_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w*).*ENSURE_REQ", capsys.readouterr().out
    )
    assert implicit_shuffle_keys == ["a"]


def test_groups_match_brute_force_on_edge_cases(spark, rows, at_scale):
    actual = near_duplicate_groups(documents(spark, rows, clashing=True)).collect()
    assert to_multiset(
        (doc_id, fp & UINT64_MASK, component_id) for doc_id, fp, component_id in actual
    ) == to_multiset(compute_reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_prose(80, 1)
    text_b = generate_prose(80, 2)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "no id"), (None, "no id")], clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, text_a), (3, text_b), (8, None), (None, "no id")]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, usual):
    expected = compute_reference_groups(
        read_sample_rows(usual, "documents", "doc_id", "text")
    )
    groups_df = queries.simhash_groups(spark, usual)
    assert to_multiset(groups_df) == to_multiset(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
