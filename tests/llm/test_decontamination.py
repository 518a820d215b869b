import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from adtally.llm import queries, sql
from adtally.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    longest_matches,
)
from adtally.llm.suffix_array import SuffixArray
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
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for i in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index[item_words[i : i + 13]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        doc_words = words(text)
        hit_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for i in range(len(doc_words) - n + 1):
                if doc_words[i : i + n] in ngram_index:
                    hit_positions.update(range(i, i + n))
                    item_ids |= ngram_index[doc_words[i : i + n]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        yield doc_id, len(doc_words), len(hit_positions), tuple(
            sorted(item_ids)
        ), contaminated


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_finds_longest_matches_and_all_occurrences(seed):
    rng = Random(seed)
    text = (
        "".join(rng.choices("0123", [1, 20, 5 * (seed % 3), seed % 2], k=seed * 15))
        + "0"
    )
    query = "".join(rng.choices("123", [6, 2, 1], k=30))
    index = SuffixArray(np.array(list(text), np.int32))
    symbols = np.array(list(query), np.int32)
    starts = np.arange(len(query))
    lengths, offsets = index.longest_matches(symbols, starts, len(query) - starts)
    for start, length, offset in zip(starts, lengths, offsets):
        assert text[offset : offset + length] == query[start : start + length]
        assert (
            start + length == len(query)
            or query[start : start + length + 1] not in text
        )
    (lower_bound,) = index.bisect(symbols, starts[:1], np.array([3]))
    (upper_bound,) = index.bisect(symbols, starts[:1], np.array([3]), past=True)
    occurrences = [i for i in range(len(text)) if text.startswith(query[:3], i)]
    assert sorted(index.order[lower_bound:upper_bound]) == occurrences


def test_contamination_matches_brute_force_on_edge_cases(spark, at_scale):
    question = generate_prose(40, 1)
    periodic_text = "ha ho " * 30
    items = [
        (10, question),
        (9, question),
        (9, "Short, Été!"),
        (2, periodic_text),
        (None, "no id"),
    ]
    items += [(3, None), (4, "..."), (10, question), (5, generate_prose(13, 5))]
    texts = [
        f"{generate_prose(30, 2)} {question.upper().replace(' ', ', ')}",
        " ".join(question.split()[:12]),
        " ".join(question.split()[12:25]),
        "short été, SHORT-Été short",
        "ho ha " * 40_000,
        f"{generate_prose(13, 5)} {generate_prose(247, 6, 'de')}",
        f"{generate_prose(13, 5)} {generate_prose(248, 6, 'de')}",
    ]
    rows = with_edge_case_rows(with_doc_ids(texts))
    docs = documents(spark, rows, clashing=True)
    expected = list(brute_force_contamination(rows, items))
    actual = measure_contamination(docs, make_benchmark_df(spark, items)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    ) == to_multiset(expected)
    assert next(row.spans for row in actual if row.doc_id == 3) == [(2, 4, "9")]

    decontaminated_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert decontaminated_df.columns == docs.columns
    assert to_multiset(decontaminated_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected if not row[-1]
    )


def test_longest_matches_are_located_across_shards(spark):
    docs = documents(spark, with_doc_ids(["x a b y", None, "x y b c d e z", "c d"]))
    matches_df = longest_matches(
        docs, make_benchmark_df(spark, [(1, "a b c d e f"), (2, "q r"), (3, "q z")])
    )
    assert to_multiset(matches_df) == to_multiset([("1", 4, 2, 2), ("3", 1, 2, 6)])


def test_searches_blocks_sequentially_and_merges_spans(spark, at_scale, capsys):
    items = [
        (str(item_id), " ".join(f"w{item_id}x{i}" for i in range(15)))
        for item_id in range(8)
    ]
    text = " ".join(text for _, text in items)
    docs = documents(spark, [(1, text), (1, text), (2, "clean")])
    result_df = measure_contamination(
        docs, spark.createDataFrame(items, "item_id string, text string")
    )
    result_df.explain()
    assert capsys.readouterr().out.count("search(") == 1
    spans = [(15 * item_id, 15 * item_id + 15, str(item_id)) for item_id in range(8)]
    assert [row.spans for row in result_df.orderBy("doc_id").collect()] == [
        spans,
        spans,
        [],
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert measure_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    row = measure_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_contamination_matches_brute_force_and_sql_on_sample_data(spark, usual):
    rows = read_sample_rows(usual, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, read_sample_rows(usual, "benchmark", "item_id", "text")
    )
    actual = to_multiset(queries.benchmark_contamination(spark, usual))
    assert actual == to_multiset(
        (*counts, len(ids), sha256(",".join(ids)), contaminated)
        for *counts, ids, contaminated in expected
    )
    assert actual == to_multiset(query_duckdb(usual, sql.BENCHMARK_CONTAMINATION))
