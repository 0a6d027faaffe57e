"""Tests for exact deduplication."""

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakelayers.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from lakelayers.session import session_setting
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def collect_dedup_results(docs_df, **options):
    return collect_sorted_rows(
        find_exact_duplicates(docs_df, **options).drop("digest", "key")
    )


@pytest.mark.parametrize("digest", [sha256, lambda content: F.length(content) % 2])
def test_keeps_longest_duplicate_with_lowest_id_regardless_of_digest(spark, digest):
    texts = [
        "a b",
        "a \t\n\x0b\x0c\rb",
        "ab      ",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        None,
        "",
        " ",
    ]
    assert collect_dedup_results(make_documents(spark, texts), digest=digest) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
    ]


def test_digest_is_sha256_of_text_without_whitespace(spark):
    digest = (
        find_exact_duplicates(make_documents(spark, ["é \N{GRINNING FACE}"]))
        .first()
        .digest
    )
    assert digest == hashlib.sha256("é\N{GRINNING FACE}".encode()).hexdigest()


def test_long_texts_are_compared_in_full(spark):
    long_text = generate_text(1, 300_000)
    results = collect_dedup_results(
        make_documents(spark, [f"{long_text}a", f"{long_text}b", f"{long_text} a"])
    )
    assert [keep_id for _, keep_id, *_ in results] == [2, 1, 2]


def test_skewed_group_size_is_exact(spark):
    docs_df = spark.range(6000, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'copy') AS text"
    )
    duplicates_df = find_exact_duplicates(docs_df).where("group_size > 1")
    assert collect_sorted_rows(
        duplicates_df.groupBy("keep_id", "group_size").count()
    ) == [(1, 4000, 4000)]


def test_keeps_one_row_per_content_with_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "d")]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    assert collect_dedup_results(docs_df) == [
        (None, None, 1, True),
        (None, None, 2, True),
        (1, None, 2, False),
        (2, 2, 1, True),
        *[(2, 2, 2, True)] * 2,
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "a"),
        (None, "d"),
        (2, "b"),
        (2, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_aggregates_in_three_stages_without_python_udfs(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs_df = spark.range(10, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id % 2) AS text"
    )
    plans.append(get_physical_plan(find_exact_duplicates(docs_df)))
    grouping_keys = re.findall(
        r"^Keys \[\d\]: \[(.*)\]", re.sub(r"#\d+", "", plans[0]), re.MULTILINE
    )
    assert grouping_keys == [*["digest, salt, content"] * 2, *["digest, content"] * 2]
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_dropping_duplicates_shuffles_rows_once(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(drop_exact_duplicates(make_documents(spark, "abc")))
    assert (
        len(re.findall(r"Exchange\nInput.*(row#|valueWithExtremumOrdering)", plan)) == 1
    )
