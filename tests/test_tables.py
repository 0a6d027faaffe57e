"""Tests for Parquet table upserts and catalog tables."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrameWriter

from lakelayers import Lake, LakeError, Location, StaleLayerError, refresh
from lakelayers.tables.parquet import ParquetTable
from lakelayers.tables.partitioning import (
    SINGLE_PARTITION_EXPR,
    by_key_hash,
    by_window_start,
)
from tests.samples import FARE_FIELDS, make_fares_product, send, make_trip
from tests.support import get_file_mtimes, get_physical_plan, collect_sorted_rows

KEY_COLUMNS = ["id"]
ID_RANGE_PARTITION_EXPR = "coalesce(id, 0) DIV 10"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "id INT, value STRING")


@pytest.fixture
def table(lake, rows):
    table = lake.table("gold.values")
    table.create_or_upsert(
        rows((None, "a"), (1, "b"), (2, "c"), (11, "d")),
        KEY_COLUMNS,
        ID_RANGE_PARTITION_EXPR,
    )
    return table


def test_upsert_updates_and_inserts_idempotently(table, rows):
    for _ in range(2):
        table.create_or_upsert(
            rows((None, "e"), (2, None), (21, "f")),
            KEY_COLUMNS,
            ID_RANGE_PARTITION_EXPR,
        )
        assert collect_sorted_rows(table.read()) == [
            (None, "e"),
            (1, "b"),
            (2, None),
            (11, "d"),
            (21, "f"),
        ]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    mtimes_before = get_file_mtimes(table.folder, "*.parquet")
    table.upsert(rows((1, "e")), KEY_COLUMNS)
    mtimes_after = get_file_mtimes(table.folder, "*.parquet")
    assert len(mtimes_after) == len(mtimes_before)
    assert {Path(name).parent.name for name in mtimes_before.keys() & mtimes_after} == {
        "lake_partition=1"
    }
    (replaced_file,), (retired_file,) = (
        mtimes_before.keys() - mtimes_after,
        get_file_mtimes(f"{table.folder}.retired"),
    )
    assert retired_file.endswith(replaced_file) and not get_file_mtimes(
        f"{table.folder}.staging", "*.parquet"
    )


def test_empty_upsert_is_noop(table, rows):
    mtimes_before = get_file_mtimes(table.location, "*.parquet")
    table.upsert(rows(), KEY_COLUMNS)
    assert get_file_mtimes(table.location, "*.parquet") == mtimes_before


def test_upsert_recovers_from_crash_during_partition_overwrite(
    table, rows, monkeypatch
):
    original_overwrite = table.overwrite_partitions

    def partially_overwrite_and_crash(*_):
        original_overwrite(rows((1, "half written")))
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            ParquetTable, "overwrite_partitions", partially_overwrite_and_crash
        )
        table.upsert(rows((1, "e")), KEY_COLUMNS)
    table.upsert(rows((11, "f")), KEY_COLUMNS)
    assert collect_sorted_rows(table.read()) == [
        (None, "a"),
        (1, "e"),
        (2, "c"),
        (11, "f"),
    ]


@pytest.mark.parametrize("renames_done", range(4))
def test_upsert_recovers_from_crash_between_renames(
    table, rows, monkeypatch, renames_done
):
    original_move = Location.move_to
    remaining_renames = iter(range(renames_done))

    def move_or_crash(source, target):
        if next(remaining_renames, None) is None:
            raise OSError("made-up crash")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_or_crash)
        table.upsert(rows((1, "e"), (12, "f")), KEY_COLUMNS)
    table.finish_upsert()
    assert collect_sorted_rows(table.read()) == [
        (None, "a"),
        (1, "e"),
        (2, "c"),
        (11, "d"),
        (12, "f"),
    ]


def test_small_upsert_updates_data_files_and_writes_unchanged_rows_once(
    spark, lake, rows, monkeypatch
):
    table = lake.table("gold.large")
    initial_df = spark.range(4000).selectExpr(
        "int(id) AS id", "md5(string(id)) AS value"
    )
    table.create(initial_df, by_key_hash(KEY_COLUMNS, 1))
    original_write = DataFrameWriter.parquet
    rows_written = []

    def write_and_count(writer, path):
        original_write(writer, path)
        rows_written.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    table.upsert(rows((1, "a"), (9000, "b")), KEY_COLUMNS)
    stored_df = spark.read.parquet(table.folder.path).select("id", "value")
    assert collect_sorted_rows(stored_df) == sorted(
        (dict(initial_df.collect()) | {1: "a", 9000: "b"}).items()
    )
    assert rows_written == [2, 4001]


def test_upsert_without_keys_overwrites_table(lake, rows):
    table = lake.table("gold.total")
    for value in "ab":
        table.create_or_upsert(rows((ord(value), value)), [], SINGLE_PARTITION_EXPR)
    assert collect_sorted_rows(table.read()) == [(98, "b")]


def test_keys_are_distributed_evenly_across_buckets(spark):
    buckets_df = spark.range(4000).selectExpr(
        f"{by_key_hash(KEY_COLUMNS, 4)} AS bucket"
    )
    bucket_sizes = dict(buckets_df.groupBy("bucket").count().collect())
    assert bucket_sizes == pytest.approx(dict.fromkeys(range(4), 1000), rel=0.1)


def test_unpartitioned_table_rejects_upsert(lake, rows):
    table = lake.table("silver.values")
    table.create(rows((1, "a")))
    with pytest.raises(LakeError, match="only be appended to"):
        table.upsert(rows((1, "b")), KEY_COLUMNS)


def test_upserted_table_rejects_streaming_read(table):
    with pytest.raises(LakeError, match="would count its rows again"):
        table.read_stream()


def test_lake_root_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(LakeError, match="as a pattern"):
        Lake(spark, str(tmp_path / "lake [1]"))


def test_cluster_accepts_local_root_only_if_declared_shared(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakelayers.lake.is_local", lambda _: False)
    with pytest.raises(LakeError, match="local to each machine"):
        Lake(spark, str(tmp_path))
    for root in (tmp_path.as_uri(), f"{spark.conf.get('spark.checkpoint.dir')}/lake"):
        assert Lake(spark, root).root == root


def test_table_names_cannot_traverse_outside_lake(lake):
    for name in ("../outside", "/absolute", "a/../../b", ".."):
        folder = Path(lake.table(name).location.path).resolve()
        assert Path(lake.root, "tables").resolve() in folder.parents


@pytest.fixture
def catalog_lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), catalog_format="parquet")


@pytest.fixture
def database(spark):
    name = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def make_catalog_product(database, **bronze_overrides):
    layer_configs = {
        layer: {"table": f"{database}.{layer}"}
        for layer in ("bronze", "silver", "gold")
    }
    return make_fares_product(
        **layer_configs | {"bronze": layer_configs["bronze"] | bronze_overrides}
    )


def test_catalog_tables_support_incremental_refresh_and_schema_evolution(
    spark, catalog_lake, database
):
    send(catalog_lake, make_trip("a", "10:00", 1, tip=1))
    refresh(make_catalog_product(database), catalog_lake, ["bronze", "silver"])
    send(catalog_lake, make_trip("b", "10:00", 2, tip=2))
    evolved_product = make_catalog_product(
        database, schema_string=f"{FARE_FIELDS}, tip INT"
    )
    refresh(evolved_product, catalog_lake, ["bronze", "silver"])
    silver_df = catalog_lake.table(f"{database}.silver").read()
    assert collect_sorted_rows(silver_df.select("vendor", "tip")) == [
        ("a", None),
        ("b", 2),
    ]


def test_catalog_upsert_issues_merge_unsupported_by_parquet(
    catalog_lake, database, rows
):
    table = catalog_lake.table(f"{database}.values")
    table.create(rows((1, "a")), ID_RANGE_PARTITION_EXPR)
    assert "ON target.`id` <=> source.`id` " in table.upsert_statement(
        "changes", KEY_COLUMNS
    )
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.upsert(rows((1, "b")), KEY_COLUMNS)


def test_catalog_merge_prunes_partitions_despite_outlier_timestamp(
    spark, catalog_lake, database, monkeypatch
):
    def make_windows(*days):
        starts_df = spark.createDataFrame([(day,) for day in days], ["day"])
        return starts_df.selectExpr("named_struct('start', timestamp(day)) AS window")

    table = catalog_lake.table(f"{database}.windows")
    table.create(
        make_windows("2009-01-01", "2024-04-30", "2024-05-01"), by_window_start("day")
    )
    changes_df = make_windows("1969-12-31", "2024-05-01")
    pruned_df = table.read_partitions_of(changes_df)
    assert pruned_df.columns == ["window"] and pruned_df.count() == 1
    assert "PartitionFilters: [lake_partition" in get_physical_plan(pruned_df)

    statements = []
    build_statement = table.upsert_statement

    def capture_statement(*args):
        statements.append(build_statement(*args))
        return statements[-1]

    monkeypatch.setattr(table, "upsert_statement", capture_statement)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.upsert(changes_df, ["window"])
    partition_literals = "CAST('1969-12-31' AS date), CAST('2024-05-01' AS date)"
    assert f"ON target.lake_partition IN ({partition_literals}) AND" in statements[0]


def test_externally_created_catalog_table_is_never_replaced(
    spark, catalog_lake, database
):
    spark.sql(
        f"CREATE TABLE {database}.bronze USING parquet AS SELECT 'theirs' AS vendor"
    )
    send(catalog_lake, make_trip("a", "10:00", 1))
    with pytest.raises(StaleLayerError, match="not built from a definition"):
        refresh(make_catalog_product(database), catalog_lake, ["bronze"])
    with pytest.raises(LakeError, match="refusing to replace"):
        refresh(make_catalog_product(database), catalog_lake, ["bronze"], rebuild=True)
    assert collect_sorted_rows(spark.table(f"{database}.bronze")) == [("theirs",)]
