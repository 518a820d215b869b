import pytest

import corpus_pipeline
from adtally.llm import corpus
from adtally.llm.columns import materialize_to_storage
from tests.llm import test_decontamination, test_quality, test_simhash
from tests.llm.support import (
    to_multiset,
    documents,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)


def write_corpus(spark, output_dir, rows, benchmark_items=()):
    documents(spark, rows, clashing=True).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, usual):
    stage_dfs = [corpus.read(spark, usual, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_to_storage(stage(spark, stage_dfs[-1], usual), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    stage_rows = [df.select("doc_id", "text").collect() for df in stage_dfs]
    raw, filtered, deduplicated, decontaminated, mixed, sharded = stage_rows

    rule_filtered = {
        row for row in raw if not test_quality.compute_reference_counts(row.text)[-1]
    }
    assert set(filtered) < rule_filtered and len(filtered) > 0.9 * len(rule_filtered)
    canonical_ids = {
        group_id for _, _, group_id in test_simhash.compute_reference_groups(filtered)
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(canonical_ids)
    benchmark_items = read_sample_rows(usual, "benchmark", "item_id", "text")
    contamination_rows = test_decontamination.brute_force_contamination(
        deduplicated, benchmark_items
    )
    assert sorted(row.doc_id for row in decontaminated) == sorted(
        row[0] for row in contamination_rows if not row[-1]
    )
    assert set(mixed) < set(decontaminated)
    chars_by_lang = dict(stage_dfs[4].groupBy("lang").sum("n_chars").collect())
    shares = {
        lang: n_chars / sum(chars_by_lang.values())
        for lang, n_chars in chars_by_lang.items()
    }
    assert shares | {corpus.LOW_QUALITY: 0} == pytest.approx(
        corpus.TARGET_MIX.weights, abs=0.05
    )
    assert (
        to_multiset(sharded) == to_multiset(mixed) and "shard" in stage_dfs[-1].columns
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    rows = [(seed, generate_prose(200, seed), "en") for seed in range(12)] + [
        (20, generate_prose(200, 1), "en")
    ]
    data_dir = write_corpus(
        spark, tmp_path, with_edge_case_rows(rows), [(1, generate_prose(30, 2))]
    )
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "key", "shard")
    assert to_multiset(result_df) == to_multiset(
        (seed, "extra", 1) for seed in range(12) if seed != 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
