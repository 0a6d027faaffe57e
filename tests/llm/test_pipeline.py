"""Tests for the corpus pipeline, using sample documents with injected synthetic defects."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakelayers.llm.queries import read_table
from lakelayers.scratch import materialize
from tests.llm.corpora import replace_words, with_conflicting_columns


def test_each_stage_removes_only_its_target_defects(spark, data_dir):
    high_quality_ids_df = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    sample_df = read_table(spark, data_dir, "documents")
    english_rows = (
        sample_df.join(high_quality_ids_df, "doc_id")
        .where("lang = 'en'")
        .orderBy("doc_id")
        .head(60)
    )
    words = " ".join(row.text for row in english_rows).split()
    clean_texts = [" ".join(words[start::40]) for start in range(40)]
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text

    defects_by_stage = {
        "quality": {100: " | ".join(clean_texts[0].split()), 101: None, 102: ""},
        "exact_dedup": {110: clean_texts[1]},
        "near_dedup": {
            120: replace_words(clean_texts[2], 7),
            121: replace_words(clean_texts[2], 50),
        },
        "decontamination": {130: f"{' '.join(words[::41])}\n{benchmark_text}"},
    }
    expected_texts = dict(enumerate(clean_texts)) | {None: " ".join(words[::-1] * 20)}
    defective_rows = (
        row for defects in defects_by_stage.values() for row in defects.items()
    )
    rows = [*expected_texts.items(), (3, clean_texts[3]), *defective_rows]
    rows = [(n, text, None, f"src{n % 2}" if n else None, None) for n, text in rows]
    docs = with_conflicting_columns(spark.createDataFrame(rows, sample_df.schema))

    def collect_ids(df):
        return {doc_id for (doc_id,) in df.select("doc_id").collect()}

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_df.dtypes
            and collect_ids(input_df) - collect_ids(docs)
            == defects_by_stage[name].keys()
        )
    assert (
        docs.count() == len(expected_texts)
        and dict(docs.select("doc_id", "text").collect()) == expected_texts
    )
    assert collect_ids(mix_stage(spark, docs, data_dir)) <= expected_texts.keys()


def test_main_writes_one_and_a_half_epochs_and_cleans_up_checkpoints(
    spark, data_dir, tmp_path, monkeypatch
):
    word_counts = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def materialize_and_count_words(df):
        materialized_df = materialize(df)
        word_counts.append(
            materialized_df.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_count_words)
    checkpoints_before = set(checkpoint_dir.iterdir())
    corpus_pipeline.main([data_dir, str(tmp_path / "mix")])
    assert set(checkpoint_dir.iterdir()) == checkpoints_before

    *filtered_counts, mixed_count = word_counts
    assert filtered_counts == sorted(set(filtered_counts), reverse=True)
    assert mixed_count == pytest.approx(1.5 * filtered_counts[-1], rel=0.02)
    mixed_df = spark.read.parquet(str(tmp_path / "mix"))
    assert mixed_df.select("text", "copy").distinct().count() == mixed_df.count()
    assert mixed_df.agg(F.max("copy")).first()[0] == 2


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, data_dir, stage):
    docs = materialize(read_table(spark, data_dir, "documents").limit(0))
    result_df = materialize(stage(spark, docs, data_dir))
    assert result_df.columns[:5] == docs.columns and result_df.count() == 0
