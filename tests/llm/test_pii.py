"""Tests for PII redaction. All names, addresses and numbers in this file are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

from adtally.llm import queries
from adtally.llm.pii import sanitise
from tests.llm.support import (
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    sha256,
    read_sample_rows,
    with_edge_case_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def find_reference_term_spans(texts):
    """Return the spans of identifying terms in each distinct text.

    Every entity-term pair is scored by pointwise mutual information (PMI).
    """
    terms_by_text = {
        text: {word.lower() for word in re.findall(r"[^\W_]+", text)} for text in texts
    }
    doc_freq = Counter(term for text in texts for term in terms_by_text[text])
    texts_by_entity = defaultdict(list)
    for text in texts:
        for entity in {
            text[start:end].lower() for _, start, end in find_reference_spans(text)
        }:
            texts_by_entity[entity].append(text)
    spans = defaultdict(set)
    for entity_texts in texts_by_entity.values():
        cooccurrences = Counter(
            term for text in entity_texts for term in terms_by_text[text]
        )
        threshold = 0.9 * math.log2(len(texts) / len(entity_texts))
        for text in set(entity_texts):
            entity_spans = find_reference_spans(text)
            for word in re.finditer(r"[^\W_]+", text):
                term = word[0].lower()
                pmi = math.log2(
                    cooccurrences[term]
                    * len(texts)
                    / (len(entity_texts) * doc_freq[term])
                )
                in_entity = any(
                    start <= word.start() and word.end() <= end
                    for _, start, end in entity_spans
                )
                if pmi > threshold and not in_entity:
                    spans[text].add(f"term:{word.start()}:{word.end()}")
    return spans


def collect_entity_spans(rows):
    return to_multiset(
        (row.doc_id, tuple(s[:3] for s in row.spans if s.kind != "term"))
        for row in rows
    )


def test_entity_spans_match_reference_patterns_on_edge_cases(spark):
    rng = Random(0)
    fragments = [*"a@.10 -+_(é", "25", "4242 ", "x@y.z", "1.2.3"]
    texts = [
        "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.0.1 99999999999.1.1.1",
        "4242 4242 4242 4242, 4242-4242-4242-4241, +4242424242424242, +1 (555) 010-9999, +1 23",
        "1.2.3.4@mail.example +424242424242",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    rows = with_edge_case_rows(with_doc_ids(texts))
    actual = sanitise(documents(spark, rows, clashing=True)).collect()
    assert collect_entity_spans(actual) == to_multiset(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    text_by_id = {row.doc_id: row.text for row in actual}
    assert (text_by_id[2], text_by_id[9000], text_by_id[9001]) == (
        "[EMAIL] [PHONE]",
        None,
        "",
    )


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    actual = sanitise(documents(spark, with_doc_ids(texts))).collect()
    assert collect_entity_spans(actual) == to_multiset(
        [(0, ()), (1, ()), (2, ()), (3, (("email", 0, 200_003),))]
    )


def test_identifying_terms_are_generalised_or_removed(spark, at_scale):
    texts = [
        "Write to Zyxa of Thornby at z@mail.example",
        "ZYXA moved to Thornby, says Z@mail.example today",
        "Zyxa has no address here",
        "Quux wrote from once@mail.example",
        "Quux wrote from once@mail.example",
        *(
            f"write to those of us at home {generate_prose(20, seed)}"
            for seed in range(200)
        ),
    ]
    text_by_id = {
        row.doc_id: row.text
        for row in sanitise(documents(spark, with_doc_ids(texts))).collect()
    }
    assert text_by_id[0] == "Write to [REMOVED] of tho* at [EMAIL]"
    assert text_by_id[1] == "[REMOVED] [REMOVED] to tho*, [REMOVED] [EMAIL] [REMOVED]"
    assert text_by_id[3] == text_by_id[4] == "[REMOVED] [REMOVED] [REMOVED] [EMAIL]"
    assert all(
        text_by_id[doc_id] == text
        for doc_id, text in with_doc_ids(texts)
        if "@" not in text
    )


def test_single_cooccurrence_with_entity_triggers_redaction(spark):
    texts = [
        "Write to Quux at once@mail.example",
        "Write to Zyxa at twice@mail.example",
        "Write to us at twice@mail.example",
        *(f"write to us at home {generate_prose(20, seed)}" for seed in range(20)),
    ]
    text_by_id = {
        row.doc_id: row.text
        for row in sanitise(documents(spark, with_doc_ids(texts))).collect()
    }
    assert text_by_id[0] == text_by_id[1] == "Write to [REMOVED] at [EMAIL]"
    assert text_by_id[2] == "Write to us at [EMAIL]"


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_pii_spans_match_brute_force_on_sample_data(spark, usual):
    texts = dict(read_sample_rows(usual, "documents", "doc_id", "text"))
    term_spans = find_reference_term_spans(list(texts.values()))
    actual = queries.personal_data_spans(spark, usual).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    assert any("term:" in row.spans for row in actual)
    for row in actual:
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(row.spans.split(",")) - {""} == {
            *formatted_spans,
            *term_spans[texts[row.doc_id]],
        }
