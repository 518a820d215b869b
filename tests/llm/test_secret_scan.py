"""All keys, tokens and passwords in this file are fake test values."""

import re
from random import Random

import pytest

from adtally.llm import queries
from adtally.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets
from adtally.llm.trigrams import MATCH_ALL, build_index, matching, regex_to_query
from tests.llm.support import (
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    sha256,
    read_sample_rows,
    with_edge_case_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXTS = [
    f"😀 é PassWord' : \"{'ab12' * 8}\" and ApiKey=1234567 api_key=12345678",
    "token=token :12345678 toKen=12345678 secret=secret=x",
    f"AKIA{'X' * 11} AKIA{'X' * 12} akia{'x' * 16} {'f' * 31} {'F' * 40} z{'0' * 33}z",
    f"ghp_{'a1Z' * 12} https://user:made-up@host.example -----BEGIN RSA PRIVATE KEY-----",
    f"{generate_prose(100_000, 1)} passwd=at.the.very.end",
    "pass",
    "word=12345678",
]


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def collect_spans_by_row(secrets_df):
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in secrets_df.collect()
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "ab", "abc|x", "(abc)?", "(abc)*", "[^a]bc"]
)
def test_pattern_without_required_trigrams_compiles_to_match_all(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert regex_to_query(r"AKIA\w+").trigrams() == {b"aki", b"kia"}


def test_trigram_query_has_no_false_negatives():
    rng = Random(0)
    atoms = ["a", "b", "ab", "Ba", "abé", "[ab]", "[^a]", ".", r"(?:\b)", "(?=a)"]
    templates = [
        "{}{}",
        "{}{}",
        "({}|{})",
        "({})?{}",
        "({})+{}",
        "({}){{2,5}}{}",
        "(?i:{}){}",
    ]

    def generate_pattern(depth):
        if not depth:
            return rng.choice(atoms)
        return rng.choice(templates).format(
            generate_pattern(depth - 1), generate_pattern(depth - 1)
        )

    texts = ["".join(rng.choices("abBé ", [6, 6, 2, 1, 1], k=12)) for _ in range(150)]
    n_excluded = 0
    for pattern in (generate_pattern(rng.randint(1, 3)) for _ in range(300)):
        query = regex_to_query(pattern)
        for text in texts:
            if not matches_query(query, text):
                n_excluded += 1
                assert not re.search(pattern, text, re.ASCII), (pattern, text)
    assert n_excluded > 5000


def test_base_rule_spans_match_full_scan_on_edge_cases(spark, at_scale):
    rows = with_edge_case_rows(with_doc_ids(TEXTS))
    secrets_df = find_secrets(documents(spark, rows, clashing=True), BASE_RULES)
    assert collect_spans_by_row(secrets_df) == to_multiset(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_full_index_supports_any_rule_set(spark):
    docs_df = documents(spark, with_doc_ids(TEXTS))
    index_df = build_index(docs_df)
    assert (
        sum(
            len(row[0])
            for row in index_df.select(matching(regex_to_query("AKIA"))).collect()
        )
        == 1
    )
    secrets_df = find_secrets(docs_df, index=index_df)
    assert collect_spans_by_row(secrets_df) == collect_spans_by_row(
        find_secrets(docs_df)
    )
    kinds = [span.kind for span in secrets_df.filter("doc_id = 3").first().spans]
    assert kinds == ["github_token", "url_password", "private_key"]


def test_rules_without_trigrams_need_no_index(spark):
    secrets_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert secrets_df.first().spans == [("pin", 4, 8)]


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_sample_spans_match_full_scan(spark, usual):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        return doc_id, *counts, sha256(serialized_spans), serialized_spans

    rows = read_sample_rows(usual, "documents", "doc_id", "text")
    assert to_multiset(queries.secret_spans(spark, usual)) == to_multiset(
        build_expected_row(*row) for row in rows
    )
