"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakelayers import Ingestion, evaluate
from lakelayers.ingestion.fetch import FetchResults
from lakelayers.jobs.rest import MAY_1, load_deployed_entries, create_recorded_transport
from lakelayers.jobs.sandbox import Sandbox, shipped
from lakelayers.jobs.trip_gold import gold_merge_actions
from lakelayers.operators.merge import get_latest_per_key, join_aggregate
from lakelayers.operators.skew import salted_join
from tests.support import get_physical_plan


@pytest.fixture
def sandbox(spark, data_dir):
    return Sandbox(spark, data_dir)


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["taxi_metrics", "bike_revenue"])
def test_product_runs_in_jvm_and_shuffles_only_partial_aggregates(sandbox, name):
    plan = get_physical_plan(evaluate(shipped(name), sandbox))
    *narrow_ops, partial_agg, shuffle, final_agg, _ = extract_operators(plan)
    assert set(narrow_ops) <= {"Scan", "Generate", "Filter", "Project"}
    assert (partial_agg, shuffle, final_agg) == (
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    )
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert plan.count("from_json(StructField(docs") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(sandbox):
    plan = get_physical_plan(evaluate(shipped("vendor_totals"), sandbox))
    assert "GreaterThan(fare_amount,0.0), GreaterThan(trip_distance,0.0)" in plan
    assert "datetime" not in plan


def test_ingestion_parses_and_shuffles_bodies_once_without_broadcast(
    sandbox, monkeypatch
):
    plans = []
    for method_name in ("parquet", "text"):

        def capture_plan_and_write(
            self, path, original_write=getattr(DataFrameWriter, method_name)
        ):
            plans.append(get_physical_plan(self._df))
            original_write(self, path)

        monkeypatch.setattr(DataFrameWriter, method_name, capture_plan_and_write)
    ingestion = Ingestion(create_recorded_transport(sandbox), sandbox.landing_zone())
    ingestion.run(load_deployed_entries(sandbox), MAY_1)

    (parsing_plan,) = (plan for plan in plans if "from_json" in plan)
    assert len(re.findall("ReadSchema: .*body:", parsing_plan)) == 1
    body_exchanges = re.findall(
        r"^\(\d+\) (\w*Exchange)\nInput.*\bbody#", "".join(plans), re.MULTILINE
    )
    assert body_exchanges == ["Exchange"]
    assert not re.search("Python|Arrow", "".join(plans))


def test_merge_actions_use_one_scan_and_one_shuffle(spark, data_dir):
    operator_counts = Counter(
        extract_operators(get_physical_plan(gold_merge_actions(spark, data_dir)))
    )
    assert (operator_counts["Scan"], operator_counts["Exchange"]) == (1, 1)


def test_shared_response_fans_out_across_partitions(spark):
    bodies_df = spark.createDataFrame(
        [("/a", Random(7).randbytes(2000).hex())], ["url", "body"]
    )
    fetch_results = FetchResults(bodies_df.select("url"), bodies_df, last_attempt=1)
    entries_df = spark.createDataFrame(
        [(entry_id, "/a") for entry_id in range(3000)], ["id", "url"]
    )
    joined_df = fetch_results.attach_bodies(entries_df, "id").select(
        F.spark_partition_id(), "body"
    )
    partition_sizes = Counter(partition_id for partition_id, _ in joined_df.collect())
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 2000


def test_latest_per_key_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        get_latest_per_key(
            spark.range(9).selectExpr("id % 2 key", "id"), ["key"], ["id"]
        )
    )
    assert "partial_max_by" in plan and "Window" not in extract_operators(plan)


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(key, value)
    skewed_df = session.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id"
    )
    result_df = join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).agg(F.max("count"), F.max("id"))
    assert tuple(result_df.collect()[0]) == (30_000, 89_999)
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("counted", [False, True])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_and_preserves_all_rows(
    spark, hot_key, counted
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(90_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) key"
    )
    counts_df = skewed_df.groupBy("key").count().where("NOT key <=> 1")
    joined_df = salted_join(
        skewed_df, counts_df, "key", "left", counts=counts_df if counted else None
    )
    rows = joined_df.select("count", F.spark_partition_id()).collect()
    assert Counter(count for count, _ in rows) == {30_000: 30_000, 1: 59_999, None: 1}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 12_000


@pytest.mark.parametrize("sizes", [[], [(1, 5)], [(1, 5), (2, 90_000)]])
def test_salted_join_with_precomputed_counts_does_not_scan_input_for_hot_keys(
    spark, sizes
):
    fail_on_read_df = spark.range(10).where("assert_true(id < 0) IS NULL").toDF("key")
    counts_df = spark.createDataFrame(sizes, "key BIGINT, size BIGINT")
    assert salted_join(fail_on_read_df, counts_df, "key", counts=counts_df).columns == [
        "key",
        "size",
    ]
