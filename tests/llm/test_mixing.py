"""Tests for mixing data sources according to target weights."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakelayers.llm.mixing import apply_mix, plan_mix
from lakelayers.session import session_setting
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def make_corpus(spark, sizes_by_source):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(source_sizes)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def weights(spark, weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source STRING, weight INT"
    )


def collect_source_totals(plan):
    totals_df = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    return {source: tuple(metrics) for source, *metrics in totals_df.collect()}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {
        "tiny": [10],
        "small": [10] * 20,
        None: [10] * 40,
        "large": [10] * 88,
        "out": [10],
    }
    weights_df = weights(
        spark, {"tiny": 20, "small": 3, None: 1, "large": 1, "absent": 5}
    )
    assert collect_source_totals(
        plan_mix(make_corpus(spark, sizes), weights_df, total_share=1.0, max_copies=2)
    ) == {
        "tiny": (20, 20, 2, 2),
        "small": (400, 400, 2, 2),
        None: (540, 540, 1, 2),
        "large": (540, 540, 0, 1),
        "out": (0, 0, 0, 0),
    }


def test_budget_above_all_caps_assigns_max_copies_to_every_document(spark):
    plan = plan_mix(
        make_corpus(spark, {"a": [3, 4]}), weights(spark, {"a": 1}), 9.0, max_copies=3
    )
    assert collect_source_totals(plan) == {"a": (21, 21, 3, 3)}


def test_sampling_rates_match_length_weighted_probabilities(spark):
    docs = make_corpus(spark, {"a": [1, 2, 4] * 3000 + [100] * 30})
    plan = plan_mix(
        docs, weights(spark, {"a": 1}), 0.5, max_copies=1, length_preference=1.0
    )
    rates_by_size = collect_sorted_rows(
        plan.groupBy("size").agg(F.avg("chance"), F.avg("copies"))
    )
    assert rates_by_size == [
        (size, pytest.approx(probability), pytest.approx(probability, abs=0.025))
        for size, probability in ((1, 1 / 7), (2, 2 / 7), (4, 4 / 7), (100, 1))
    ]
    assert collect_source_totals(plan)["a"][:2] == (
        12_000,
        pytest.approx(12_000, abs=2),
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus(spark, {"a": range(80), "b": range(40)})
    weights_df = weights(spark, {"a": 1, "b": 1})

    def collect_plan(df, seed):
        return collect_sorted_rows(
            plan_mix(df, weights_df, 0.7, 2, length_preference=0.5, seed=seed)
        )

    assert (
        collect_plan(docs.coalesce(1), seed=1)
        == collect_plan(docs.repartition(7), seed=1)
        != collect_plan(docs, seed=2)
    )


def test_plans_and_replicates_edge_case_rows_individually(spark):
    long_text = "w\x0b" * 500_000
    rows = [
        (None, "a", "x y"),
        (1, "a", None),
        (2, "a", " "),
        (3, "b", "x"),
        (4, "a", long_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, *[(3, "a", "x")] * 2], SCHEMA)
    )
    plan = plan_mix(
        docs, weights(spark, {"a": 1, "b": None}), total_share=2.0, max_copies=2
    )
    assert collect_sorted_rows(plan.select("doc_id", "size", "copies")) == [
        (None, 2, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        *[(3, 1, 2)] * 2,
        (4, 500_000, 2),
    ]
    mixed_df = apply_mix(docs.withColumn("copy", F.lit("earlier")), plan)
    assert mixed_df.dtypes == [*docs.dtypes, ("copy", "bigint")]
    copies = collect_sorted_rows(mixed_df.select("doc_id", "source", "copy").distinct())
    assert Counter(row[:2] for row in copies) == {
        (None, "a"): 2,
        (3, "a"): 4,
        (4, "a"): 2,
    }


def test_source_with_only_duplicate_rows_meets_target(spark):
    docs = spark.createDataFrame([(1, "a", "w")] * 100, SCHEMA)
    plan = plan_mix(docs, weights(spark, {"a": 1}), total_share=0.3, max_copies=2)
    assert apply_mix(docs, plan).count() == 30


def test_copies_of_heavily_duplicated_row_are_numbered_across_partitions(spark):
    docs = spark.range(5000).selectExpr("1L AS doc_id", "'a' AS source", "'w' AS text")
    plan = plan_mix(docs, weights(spark, {"a": 1}), total_share=1.5, max_copies=2)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        copies = collect_sorted_rows(
            apply_mix(docs, plan).select("copy", F.spark_partition_id())
        )
    assert [copy_number for copy_number, _ in copies] == list(range(1, 7501))
    assert max(Counter(partition_id for _, partition_id in copies).values()) < 7500 / 2


def test_apply_mix_shuffles_rows_once(spark):
    docs = make_corpus(spark, {"a": [1, 2, 3]})
    physical_plan = get_physical_plan(
        apply_mix(docs, plan_mix(docs, weights(spark, {"a": 1}), 1.5, 2))
    )
    assert (
        len(
            re.findall(
                r"Exchange\nInput.*(row#|valueWithExtremumOrdering)", physical_plan
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, {})
    assert apply_mix(docs, plan_mix(docs, weights(spark, {}), 1.5, 2)).count() == 0
