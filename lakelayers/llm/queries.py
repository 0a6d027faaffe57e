"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains `documents`, `pages`, `labels` (`doc_id`, `quality`, `toxic`) and `benchmark`
(`item_id`, `text`), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.decontamination import find_benchmark_leaks, split_items
from lakelayers.llm.documents import document_key
from lakelayers.llm.exact_dedup import find_exact_duplicates
from lakelayers.llm.html_extraction import extract_main_text
from lakelayers.llm.identifiers import BASE_KINDS
from lakelayers.llm.jaccard_join import find_near_duplicates
from lakelayers.llm.labels import is_held_out
from lakelayers.llm.mixing import plan_mix
from lakelayers.llm.ordering import with_running_sum
from lakelayers.llm.pii import detect_pii
from lakelayers.llm.quality import QualityModel, fit_quality_model, score_quality
from lakelayers.llm.token_counts import compute_length_histogram
from lakelayers.llm.toxicity import fit_lexicon, score_toxicity
from lakelayers.llm.url_filters import ALLOW, BLOCK, filter_urls
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize
from lakelayers.session import configure

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (3, 1, 2)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "shared_lines")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with the amount retained at each length limit.

    The vocabulary is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    ranks_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), ranks_file
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through an alias."""
    rules = pa.table(
        list(map(list, zip(*URL_RULES))), names=["verdict", "host", "path"]
    )
    return filter_urls(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256").drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label of each document."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        score_quality(docs, train_quality_model(spark, data_dir)), MIN_QUALITY
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of base spans, and all spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    kind, is_base = F.col("kind"), F.col("is_base")
    kind_order = F.array_position(F.lit(list(BASE_KINDS)), kind)
    span = F.struct(
        kind_order, "start", F.concat_ws(":", kind, "start", "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {f"n_{name}": F.count_if(is_base & (kind == name)) for name in BASE_KINDS}
    pii_by_doc = detect_pii(docs).distinct().groupBy("key")
    pii_by_doc = pii_by_doc.agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_span_labels(F.when(is_base, span)).alias("base"),
        concat_span_labels(span).alias("spans"),
    )
    joined = _join_to_documents(docs, pii_by_doc).fillna(0, list(counts)).fillna("")
    return joined.select(
        "key.doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def flag_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum overlaps."""
    docs = read_table(spark, data_dir, "documents")
    metrics = ["score", "question_overlap", "answer_overlap"]
    leaks = find_benchmark_leaks(docs, read_benchmark_items(spark, data_dir)).distinct()
    leaks_by_doc = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"),
        *(F.max(metric).alias(metric) for metric in metrics),
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    joined = _join_to_documents(docs, leaks_by_doc).fillna(0)
    return joined.select("key.doc_id", is_contaminated, "n_items", *metrics)


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label of each document."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(docs, read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(score_toxicity(docs, lexicon), MIN_TOXICITY)


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "chance"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `label_col` as `label`, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(read_table(spark, data_dir, "benchmark"))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 epochs over `docs`, with at most two copies of each document.

    `SOURCE_WEIGHTS` are assigned round-robin to sources sorted by name. Within a source, sampling
    probability grows with the square root of document length, favouring whole texts over fragments.
    """
    sources = materialize(docs.select("source").distinct())
    numbered = with_running_sum(
        sources, "number", F.lit(1), [F.col("source").asc_nulls_last()]
    )
    weight_idx = (F.col("number") % len(SOURCE_WEIGHTS)).cast("int")
    weights = numbered.withColumn(
        "weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_idx)
    )
    return plan_mix(docs, weights, total_share=1.5, max_copies=2, length_preference=0.5)


def _predict_labels(scored_docs: DataFrame, threshold: float) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _join_to_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    return salted_join(materialize(docs.select(document_key())), results, "key", "left")
