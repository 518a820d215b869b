import zlib
from random import Random

import pyarrow as pa
import pytest

from adtally.llm import queries
from adtally.llm.language_id import count_phrases, fit, identify_language
from adtally.llm.suffix_automaton import build_automaton
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)


def count_greedy_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_match_greedy_parse(seed):
    rng = Random(seed)
    reference = bytes(rng.choices(b"ab c", k=2500)) + b"x" * 7
    texts = [bytes(rng.choices(b"ab cd", k=rng.randint(0, 3000))) for _ in range(8)]
    texts += [b"", b"x" * 9000, reference, b"ab" * 3000, b"?", reference[100:] * 2]
    counts = count_phrases(pa.array(texts), build_automaton(reference))
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(spark):
    training_rows = [
        (n, generate_prose(200, n, lang), lang)
        for lang in ("en", "de", "fr")
        for n in range(9)
    ]
    invalid_rows = [(1, generate_prose(50, 0), None), (2, None, "xx"), (3, "123", "yy")]
    model = fit(
        documents(spark, training_rows * 2 + invalid_rows, clashing=True),
        language_bytes=5000,
    )
    assert {
        lang: int(automaton.length.max()) for lang, automaton in model.automata.items()
    } == dict.fromkeys(["en", "de", "fr"], 5000)
    mostly_german = f"{generate_prose(2000, 50)} {generate_prose(60_000, 51, 'de')}"
    rows = with_edge_case_rows(
        [(1, generate_prose(12, 52, "fr").upper(), "en"), (2, mostly_german, "en")]
    )
    predictions = identify_language(
        documents(spark, rows, clashing=True), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 1].count("fr") >= 2
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["de"]
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(9000, 0), (9001, 0), (9002, 0), (9005, 0)}


def test_fit_respects_rows_per_language_limit(spark):
    docs = documents(spark, [(ord(letter), letter * 4, "en") for letter in "abcd"])
    assert fit(docs, rows_per_language=2).automata["en"].length.max() == len(
        " aaaa bbbb "
    )


def test_breaks_language_ties_alphabetically(spark):
    model = fit(documents(spark, [(1, "same text", "b"), (2, "same text", "a")]))
    row = identify_language(documents(spark, [(1, "same")]), model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_handles_empty_inputs(spark):
    empty_model = fit(documents(spark, []))
    assert identify_language(documents(spark, []), empty_model).isEmpty()
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_samples(spark, usual):
    labels = dict(read_sample_rows(usual, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, usual).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
