"""Token statistics for a corpus, computed from an exact histogram of document token counts."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.ordering import with_running_sum
from lakelayers.llm.tasks import BroadcastObject
from lakelayers.scratch import materialize

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)

# A run of a million whitespace characters overflows the encoder's stack, unless it ends the text.
_MIN_LONG_WHITESPACE_CHARS = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{{_MIN_LONG_WHITESPACE_CHARS},}}+(?!\Z)"
)


def count_tokens(
    spark: SparkSession, text: Column, ranks_file: str, pattern: str = BYTE_BPE_PATTERN
) -> Column:
    """Count the tokens in each full text, using the vocabulary in a `.tiktoken` file.

    Nulls are treated as empty strings, and special tokens are encoded as ordinary text. The file
    is read only by the submitting process.
    """
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    broadcast_ranks = BroadcastObject(
        spark, {base64.b64decode(token): int(rank) for token, rank in entries}
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tiktoken.Encoding(
            "corpus",
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.load(),
            special_tokens={},
        ).encode_ordinary
        for texts in batches:
            chunked_texts = (
                _split_at_long_whitespace(text.as_py() or "") for text in texts
            )
            yield pa.array(
                [
                    sum(len(encode(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ],
                pa.int64(),
            )

    return count_tokens_udf(text)


def compute_length_histogram(
    docs: DataFrame, ranks_file: str, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Count the `documents` for each distinct token length `n_tokens`.

    `documents_from` and `tokens_from` are suffix sums over this length and all greater lengths.
    `total_documents` and `total_tokens` are corpus totals. `quantile` is the fraction of documents
    at or below this length, and `truncated_tokens` is the number of tokens that remain if every
    document is truncated to it.

    Counts are partially aggregated before the shuffle, so a frequent length shuffles only one row
    per task. Null and empty texts have length 0, and duplicate rows are all counted. Only the
    `text` column is read. Empty input returns an empty result.
    """
    n_tokens = count_tokens(docs.sparkSession, F.col("text"), ranks_file, pattern)
    lengths_df = docs.select(n_tokens.alias("n_tokens"))
    histogram = materialize(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )

    n_tokens = F.col("n_tokens")
    doc_count = F.col("documents")
    bin_tokens = n_tokens * doc_count
    totals = histogram.agg(F.sum(doc_count), F.sum(bin_tokens)).first()
    total_docs, total_tokens = (F.lit(total).cast("bigint") for total in totals)
    histogram = with_running_sum(histogram, "longer", doc_count, [n_tokens.desc()])
    histogram = with_running_sum(histogram, "in_longer", bin_tokens, [n_tokens.desc()])
    longer_doc_count = F.col("longer")
    longer_doc_tokens = F.col("in_longer")
    return histogram.select(
        n_tokens,
        doc_count,
        (longer_doc_count + doc_count).alias("documents_from"),
        (longer_doc_tokens + bin_tokens).alias("tokens_from"),
        total_docs.alias("total_documents"),
        total_tokens.alias("total_tokens"),
        ((total_docs - longer_doc_count) / total_docs).alias("quantile"),
        (total_tokens - longer_doc_tokens + n_tokens * longer_doc_count).alias(
            "truncated_tokens"
        ),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` covering each `share` of documents, or null if none does."""
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_from") + F.col("documents")
    )

    def build_quantile(probability: float) -> Column:
        reaches_quantile = cumulative_docs >= F.lit(Decimal(str(probability))) * F.col(
            "total_documents"
        )
        n_tokens = F.min(F.when(reaches_quantile, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), n_tokens.alias("n_tokens")
        )

    return histogram.agg(
        F.array(*map(build_quantile, probabilities)).alias("rows")
    ).select(F.inline("rows"))


def compute_truncation_stats(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Compute `documents_cut` and `tokens_kept` when truncating to each `context_limit`."""

    def build_stats(limit: int) -> Column:
        longer_doc_count, longer_doc_tokens = (
            F.zeroifnull(
                F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)))
            )
            for suffix_sum_col in ("documents_from", "tokens_from")
        )
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            longer_doc_count.alias("documents_cut"),
            (
                F.zeroifnull(F.max("total_tokens"))
                - longer_doc_tokens
                + limit * longer_doc_count
            ).alias("tokens_kept"),
        )

    return histogram.agg(
        F.array(*map(build_stats, context_limits)).alias("rows")
    ).select(F.inline("rows"))


def _split_at_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each long whitespace run, as the encoder would anyway."""
    split_points = (
        [match.end() - 1 for match in _LONG_WHITESPACE_PATTERN.finditer(text)]
        if len(text) > _MIN_LONG_WHITESPACE_CHARS
        else []
    )
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
