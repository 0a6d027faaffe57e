"""Manually annotated document labels for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.scratch import materialize


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold used to evaluate a classifier."""
    return F.crc32(doc_id.cast("string")) % num_folds == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and mean `label` for a sample of at most `max_examples` ids.

    Ids are sampled from `labels` by hash. The limit keeps them small enough to broadcast, which
    avoids shuffling the corpus to find a few labelled rows. Null ids and labels are ignored.
    """
    doc_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    if (count := doc_labels.count()) > max_examples:
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(count))
        doc_labels = (
            doc_labels.where(sample_key < 2 * max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
    return docs.select("doc_id", "text").join(
        F.broadcast(materialize(doc_labels)), "doc_id"
    )
