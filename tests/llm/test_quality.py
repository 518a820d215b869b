import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from adtally.llm import corpus, queries
from adtally.llm.quality import (
    QualityRules,
    js_distance,
    evaluate_quality,
    filter_by_quality,
    fit_references,
)
from tests.llm.support import (
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def distance(p_dist, q_dist):
    def kl_to_mixture(dist, other_dist):
        return sum(
            p * math.log2(2 * p / (p + q)) for p, q in zip(dist, other_dist) if p > 0
        )

    return math.sqrt(
        (kl_to_mixture(p_dist, q_dist) + kl_to_mixture(q_dist, p_dist)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_prose(400, seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(10)
    ]
    duplicate_spam_rows = [(50, "BUY NOW", "en")] * 3000
    ineligible_rows = [
        (51, generate_prose(20, 0, "fr"), "fr"),
        (52, None, "en"),
        (53, generate_prose(2000, 0), None),
    ]
    return fit_references(
        documents(spark, rows + duplicate_spam_rows + ineligible_rows, clashing=True)
    )


def test_fit_references_deduplicates_texts_and_requires_min_words(references):
    assert sorted(reference.lang for reference in references) == ["de", "en"]
    for reference in references:
        assert sum(reference.characters) == pytest.approx(1)
        assert "BUY" not in reference.words and "in" in reference.words


def test_counts_match_brute_force_on_edge_cases(spark, references):
    repeated_text = " ".join(f"w{i}" for i in range(25))
    unique_text = " ".join(f"x{i}" for i in range(50))
    texts = [
        "a b c a b c d\n\n \n \na b c a b c d\r\n<x> & #\n<x> & #",
        "a a a a",
        f"{repeated_text} {unique_text} {repeated_text}",
        f"{repeated_text} y {unique_text} {repeated_text} y",
        generate_prose(60_000, 1),
    ]
    rows = with_edge_case_rows(with_doc_ids(texts))
    scored_df = evaluate_quality(documents(spark, rows, clashing=True), references)
    assert to_multiset(scored_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )


def test_js_distance_matches_reference_implementation(spark, references):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5], [0.5, 0.5]),
        ([0.1, 0.9, 0.0], [0.3, 0.3, 0.4]),
    ]
    actual = (
        spark.range(1).select(*(js_distance(lit(p), lit(q)) for p, q in pairs)).first()
    )
    assert list(actual) == pytest.approx([distance(p, q) for p, q in pairs])

    words = generate_prose(300, 99, "de").split()
    reference_freqs = next(
        reference.words for reference in references if reference.lang == "de"
    )
    doc_dist = [words.count(word) / len(words) for word in reference_freqs]
    reference_dist = list(reference_freqs.values())
    row = evaluate_quality(documents(spark, [(1, " ".join(words))]), references).first()
    expected = distance(
        [*doc_dist, 1 - sum(doc_dist)], [*reference_dist, 1 - sum(reference_dist)]
    )
    assert row.word_distance == pytest.approx(expected)


def test_filter_drops_junk_and_keeps_prose_regardless_of_language_tag(
    spark, references
):
    text = generate_prose(300, 77)
    rows = [
        (1, text, "en"),
        (2, text, "de"),
        (3, generate_prose(55, 78, "de"), None),
        (4, " ".join(f"СЛОВО{number}" for number in range(200)), "ru"),
        (5, text.upper(), "en"),
        (6, text.replace(" ", "### "), None),
        (
            7,
            " ".join(word for word in generate_prose(900, 79).split() if len(word) > 4),
            "en",
        ),
        (8, generate_prose(49, 80), "en"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    filtered_df = filter_by_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3]
    assert (
        filter_by_quality(
            docs_df, references, QualityRules(guard_chars=10**6, guard_words=10**6)
        ).count()
        == 7
    )
    assert filter_by_quality(docs_df, []).count() == 7


def test_filter_applies_to_languages_without_quality_labels(spark):
    # The junk documents are synthetic.
    labelled_rows = [(seed, generate_prose(400, seed), "en") for seed in range(5)]
    unlabelled_rows = [
        (seed, generate_prose(400, seed, "fr"), "fr") for seed in range(5, 25)
    ]
    untagged_rows = [
        (30, generate_prose(300, 30), "und"),
        (31, generate_prose(300, 31), ""),
    ]
    junk_rows = [
        (40, generate_prose(200, 40, "fr").upper(), "fr"),
        (41, generate_prose(200, 41).upper(), "rare"),
    ]
    junk_rows += [
        (42, generate_prose(3000, 42).upper(), lang) for lang in ("und", "", "en", None)
    ]
    docs_df = documents(
        spark, labelled_rows + unlabelled_rows + untagged_rows + junk_rows
    )
    junk_only_lang_df = documents(spark, [(50, generate_prose(3000, 50).upper(), "xx")])
    labels_df = spark.createDataFrame(
        [(row[0], 1) for row in labelled_rows], "doc_id long, quality int"
    )
    filtered_df = filter_by_quality(
        docs_df,
        corpus.build_language_references(docs_df.union(junk_only_lang_df), labels_df),
    )
    assert to_multiset(filtered_df.select("doc_id", "text", "lang")) == to_multiset(
        labelled_rows + unlabelled_rows + untagged_rows
    )


def test_every_language_with_enough_words_has_a_reference(spark):
    rows = [(i, "one two", f"lang{i}") for i in range(300)]
    assert len(fit_references(documents(spark, rows), min_words=2)) == 300


def test_empty_input_returns_no_references_or_rows(spark, references):
    empty_df = documents(spark, [])
    assert fit_references(empty_df) == []
    assert evaluate_quality(empty_df, references).isEmpty()


def test_sample_counts_match_brute_force_and_predictions_match_labels(spark, usual):
    results_by_id = {
        row.doc_id: row for row in queries.quality_divergence(spark, usual).collect()
    }
    texts = dict(read_sample_rows(usual, "documents", "doc_id", "text"))
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in results_by_id.items()
    } == {doc_id: compute_reference_counts(text) for doc_id, text in texts.items()}
    labels = read_sample_rows(usual, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, results_by_id[doc_id].kept)
        for doc_id, label in labels
        if not results_by_id[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_drops_short_keyword_lists_and_keeps_short_prose(spark, large):
    scored_df = queries.quality_divergence(spark, large).filter(
        "not base_failed and n_words < 100"
    )
    labelled_df = scored_df.join(corpus.read(spark, large, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
