"""Tests for the corpus CLI. All text, addresses and keys in this file are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from adtally.llm.cli import main
from tests.llm.support import to_multiset, generate_prose
from tests.llm.test_pipeline import write_corpus

SENSITIVE_TEXT = "mail a@b.example the token=abcdefgh"
PROSE_ROWS = [(seed, generate_prose(200, seed), "en") for seed in range(8)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [*PROSE_ROWS, (8, generate_prose(200, 1), "en"), (9, SENSITIVE_TEXT, None)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, generate_prose(30, 2))]
    )


@pytest.fixture
def run(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("adtally.llm.cli.build_session", lambda *_, **__: spark)

    def run_step(name, *options):
        main([name, folder, str(tmp_path / name), *map(str, options)])
        return spark.read.parquet(str(tmp_path / name))

    return run_step


def test_each_step_accepts_previous_step_output(run, tmp_path):
    steps = ["filter-quality", "drop-near-duplicates", "decontaminate", "mix", "shard"]
    result_df = run(steps[0])
    for previous_step, step in zip(steps, steps[1:]):
        result_df = run(step, "--documents", tmp_path / previous_step)
    assert to_multiset(result_df.select("doc_id", "text", "lang")) == to_multiset(
        row for row in PROSE_ROWS if row[0] != 2
    )
    assert [path.name for path in tmp_path.glob("shard/shard=*")] == ["shard=1"]


@pytest.mark.parametrize(
    ("name", "doc_id", "column", "expected"),
    [
        ("identify", 9, "lang_pred", "en"),
        ("cut-repeats", 8, "text", ""),
        ("locate-benchmark", 2, "n_words", 30),
        ("find-secrets", 9, "spans", [("assign", 21, 35)]),
        ("sanitise", 9, "text", "[REMOVED] [EMAIL] the [REMOVED]=[REMOVED]"),
    ],
)
def test_step_writes_operator_output(run, name, doc_id, column, expected):
    assert [row[column] for row in run(name).collect() if row.doc_id == doc_id] == [
        expected
    ]


def test_existing_output_is_not_overwritten(run):
    output_df = run("shard")
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard")
    assert output_df.count() == 10
