import re
from collections import Counter
from random import Random

import pytest

from adtally.limits import BROADCAST_BYTES
from adtally.llm import queries, sql
from adtally.llm.substring_dedup import remove_repeated_passages
from adtally.llm.suffix_automaton import (
    BYTES_PER_SYMBOL,
    build_automaton,
    find_maximal_matches,
)
from adtally.session import settings
from tests.llm.support import (
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    sha256,
    query_duckdb,
    read_sample_rows,
    with_edge_case_rows,
)


def words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_dedup(rows, min_words):
    tokenized_docs = [(doc_id, words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tokens[i : i + min_words]
        for _, tokens in tokenized_docs
        for i in range(len(tokens) - min_words + 1)
    )
    for doc_id, tokens in tokenized_docs:
        removed_positions = set()
        for i in range(len(tokens) - min_words + 1):
            if ngram_counts[tokens[i : i + min_words]] > 1:
                removed_positions.update(range(i, i + min_words))
        remaining_tokens = tuple(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), remaining_tokens


def assert_equals_brute_force(actual_rows, input_rows, min_words):
    summary = (
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in actual_rows
    )
    assert to_multiset(summary) == to_multiset(brute_force_dedup(input_rows, min_words))


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_exactly_the_maximal_matches(seed):
    rng = Random(seed)
    reference, text = (
        bytes(rng.choices(b"abc", [5, 3, seed % 2], k=k)) for k in (3 * seed, 60)
    )
    automaton = build_automaton(reference)
    matches = list(find_maximal_matches(automaton, text, 3))
    assert all(
        text[start : start + length] == reference[ref_start : ref_start + length]
        for start, ref_start, length in matches
    )
    assert [(start, start + length) for start, _, length in matches] == [
        (start, end)
        for start in range(60)
        for end in range(start + 3, 61)
        if text[start:end] in reference
        and (start == 0 or text[start - 1 : end] not in reference)
        and (end == 60 or text[start : end + 1] not in reference)
    ]
    assert sum(array.nbytes for array in automaton) <= BYTES_PER_SYMBOL * max(
        len(reference), 1
    )


def test_dedup_matches_brute_force_on_edge_cases_and_preserves_whitespace(spark):
    shared_passage = generate_prose(35, 1)
    long_text = generate_prose(45_000, 2)
    texts = [
        generate_prose(50, 3),
        f"Before\tit:\n{shared_passage}\n\nand  after. ",
        shared_passage.replace(" ", "\n"),
        " ".join(shared_passage.split()[:34]) + " differs",
        shared_passage.upper(),
        "la " * 36,
        "li " * 35,
        *(f"{first} {second} " * 17 + first for first, second in ("xy", "qp")),
        *(f"{prefix} {'x y ' * 300} {prefix} {'p q ' * 300}" for prefix in "abc"),
        f"{generate_prose(40, 4)} between {generate_prose(40, 4)}",
        long_text,
        long_text.replace(" that ", " this ", 400),
    ]
    rows = with_edge_case_rows(with_doc_ids(texts))
    actual_rows = remove_repeated_passages(
        documents(spark, rows, clashing=True)
    ).collect()
    assert_equals_brute_force(actual_rows, rows, 35)
    whitespace_row = next(row for row in actual_rows if row.doc_id == 1)
    assert (whitespace_row.text, whitespace_row.spans) == (
        "Before\tit:\nand  after. ",
        [(2, 37)],
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "20000"])
def test_overlapping_repeats_match_brute_force_regardless_of_broadcast_threshold(
    spark, broadcast_bytes
):
    rng = Random(broadcast_bytes)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(80)]
    texts += [
        f"{generate_prose(9, seed)} {generate_prose(30, 0, 'de')} {generate_prose(9, -seed)}"
        for seed in range(60)
    ]
    rows = with_doc_ids(texts)
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        actual_rows = remove_repeated_passages(
            documents(spark, rows), min_words=9, shard_words=100
        ).collect()
    assert_equals_brute_force(actual_rows, rows, 9)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_results_match_brute_force_and_reference_sql(spark, usual):
    expected = brute_force_dedup(
        read_sample_rows(usual, "documents", "doc_id", "text"), 35
    )
    actual = to_multiset(queries.repeated_passages(spark, usual))
    assert actual == to_multiset(
        (*counts, sha256(" ".join(remaining_tokens)))
        for *counts, remaining_tokens in expected
    )
    assert actual == to_multiset(query_duckdb(usual, sql.REPEATED_PASSAGES))
