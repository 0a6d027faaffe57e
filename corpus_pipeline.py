"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the directory containing the corpus tables.
Stages leave edge cases to the underlying operator and pass all columns through unchanged.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import queries
from lakelayers.llm.decontamination import drop_contaminated
from lakelayers.llm.exact_dedup import drop_exact_duplicates
from lakelayers.llm.jaccard_join import drop_near_duplicates
from lakelayers.llm.mixing import apply_mix
from lakelayers.llm.quality import score_quality
from lakelayers.scratch import materialize, temporary_scratch
from lakelayers.session import create_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all that have no words."""
    input_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = score_quality(input_df, queries.train_quality_model(spark, sf_dir))
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY).select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by the `copy` column."""
    return apply_mix(docs, queries.build_mix_plan(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training mix to a new directory and clean up the intermediate tables."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    options = parser.parse_args(argv)
    with temporary_scratch():
        run(create_session("corpus pipeline"), options.tables).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
