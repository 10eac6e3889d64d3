from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sha256, table


def test_each_stage_processes_previous_stage_output(
    spark, sample, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda spark, purpose: str(tmp_path)
    )
    encoded_rows = corpus_pipeline.run(spark, sample.path).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == spark.read.parquet(sample.file("documents")).schema
        for df in stage_dfs
    )
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, resampled_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )

    retention_counts = Counter(
        (row.toxic, row.doc_id in non_toxic_ids) for row in sample.rows("labels")
    )
    assert (
        retention_counts[1, True] <= 0.15 * retention_counts[1, False]
        and retention_counts[0, False] <= 0.02 * retention_counts[0, True]
    )

    ids_by_ascending_priority = sorted(
        non_toxic_ids, key=lambda doc_id: (len(texts[doc_id]), -doc_id)
    )
    assert sorted(exact_dedup_ids) == sorted(
        {
            "".join(texts[doc_id].split()): doc_id
            for doc_id in ids_by_ascending_priority
        }.values()
    )

    components = brute_force.components(
        {doc_id: brute_force.simhash(texts[doc_id]) for doc_id in exact_dedup_ids}, 4
    )
    assert sorted(near_dedup_ids) == sorted(set(components.values()))

    words_before, words_after = (
        sum(len(texts[doc_id].split()) for doc_id in ids)
        for ids in (near_dedup_ids, resampled_ids)
    )
    assert (
        set(resampled_ids) < set(near_dedup_ids)
        and max(Counter(resampled_ids).values()) == 2
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    assert sorted(row.doc_id for row in encoded_rows) == sorted(resampled_ids)
    assert all(row.decoded_sha256 == sha256(texts[row.doc_id]) for row in encoded_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus, name, stage):
    documents_df = table(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(["size", "kept", "token_ids", "toxicity"], F.lit(1))
    )
    result_df = stage(spark, documents_df, odd_corpus.path)
    if name == "byte_bpe":
        assert Counter(row.decoded_sha256 for row in result_df.collect()) == Counter(
            sha256(row[1] or "") for row in EDGE_CASE_ROWS
        )
    else:
        assert (
            set() < set(result_df.collect()) <= set(documents_df.collect())
            and result_df.columns == documents_df.columns
        )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.path).collect() == []
