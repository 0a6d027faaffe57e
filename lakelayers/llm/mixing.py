"""Mix sources to target weights using whole copies plus Pareto order sampling for the remainder."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.documents import document_key, deduplicate_by_key
from lakelayers.llm.ordering import with_running_sum
from lakelayers.operators.skew import SALT_COLUMN, salted_join, add_salt_columns
from lakelayers.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_BINS_PER_DOUBLING = 32


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_copies: int,
    length_preference: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include so sources get their weighted shares.

    A budget of `total_share` times the total word count is split by `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to
    the other sources. Every document gets as many whole copies as fit its source's target. A Pareto
    sample (Rosén, 1997) gets one extra copy, with inclusion probabilities proportional to size to
    the power `length_preference`, capped at 1. The sample size is fixed in words: sampling stops
    when the source is closest to its target, with an error of at most half a document. The result
    is deterministic for a given `seed`.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, `target`,
    `chance` (the probability of the extra copy), `copies`, `taken` (words included) and `key`.

    Null texts and texts with no words are never selected. A null source is treated like any other,
    and a source without a positive weight gets no copies. Null ids are allowed. Duplicate rows are
    all counted and rank consecutively. Other columns are ignored, and empty input returns an empty
    result.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD))).cast("bigint")
    doc_sizes = docs.select(document_key("source"), "source", word_count.alias("size"))
    priority = F.when(F.col("size") > 0, F.pow("size", F.lit(length_preference)))
    doc_sizes = materialize(
        doc_sizes.withColumns(
            {"priority": priority, "row": F.monotonically_increasing_id()}
        )
    )
    quotas = _compute_quotas(doc_sizes, weights, total_share, max_copies)

    probability = F.least(F.zeroifnull(F.col("priority") * F.col("scale")), F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2.0**52
    odds_ratio = F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    ranked = materialize(
        salted_join(doc_sizes, quotas, "source").withColumns(
            {"chance": probability, "rank": odds_ratio}
        )
    )
    order_by = [F.col("rank").asc_nulls_last(), F.col("key"), F.col("row")]
    ranked = with_running_sum(
        ranked, "before", F.col("size"), order_by, within=["source"]
    )

    is_sampled = F.col("before") + F.col("size") / 2 < F.col("remainder")
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return ranked.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "chance",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to `plan`, adding a 1-based `copy` number.

    Rows with the same id, text and source are numbered together as copies of one of them. The
    copies may not fit in one task, so they are generated in chunks of about the square root of
    their count. An existing `copy` column is replaced, and empty input returns an empty result.
    """
    copy_counts = (
        plan.where("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    copy_counts = materialize(copy_counts)
    chunk_size = F.ceil(F.sqrt("copies"))
    chunks = copy_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", chunk_size))
    )
    unique_docs = deduplicate_by_key(docs.drop("copy"), "source")
    chunks, unique_docs = add_salt_columns(
        chunks, unique_docs, ["key"], counts=copy_counts, spread_by="first"
    )
    # Force a sort-merge join: broadcasting the chunks would put all of a row's copies in one task.
    joined = unique_docs.join(chunks.hint("merge"), ["key", SALT_COLUMN])
    last_copy = F.least("copies", F.col("first") + chunk_size - 1)
    return joined.select(
        "row.*", F.explode(F.sequence("first", last_copy)).alias("copy")
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Return each source's target, as whole copies plus a remainder, and its probability scale."""
    size, priority = F.col("size"), F.col("priority")
    # Integer sums do not depend on row order, which keeps reruns bit-for-bit identical.
    mass = F.sum(F.ceil(size * priority * 1024).cast("decimal(30, 0)"))
    bins = doc_sizes.groupBy(
        "source", F.floor(F.log2(priority) * _BINS_PER_DOUBLING).alias("bin")
    )
    bins = materialize(bins.agg(F.sum(size).alias("words"), mass.alias("mass")))

    weight = F.greatest(F.max("weight").cast("decimal(28, 12)"), F.lit(0))
    sources = materialize(
        bins.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.zeroifnull(F.sum("words")).alias("source_size"), weight.alias("weight"))
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources = (
        sources.withColumn(
            "target", _target_word_count(sources, total_share, max_copies)
        )
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "remainder", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
    )

    # For each split, give the top bins probability 1 and solve for the scale at which the other
    # bins fill the remainder. No split overestimates the scale, and the maximum is the correct one.
    window = Window.partitionBy("source").orderBy(F.col("bin").desc())
    capped_words = F.sum("words").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_mass = (
        F.sum("mass").over(window.rowsBetween(0, Window.unboundedFollowing)) / 1024.0
    )
    splits = bins.select(
        F.col("source").alias("of"),
        capped_words.alias("certain"),
        uncapped_mass.alias("uncertain"),
    )
    scale = F.try_divide(
        F.col("remainder") - F.zeroifnull("certain"), F.col("uncertain")
    )
    return (
        sources.join(splits, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "whole_copies", "remainder")
        .agg(F.max(scale).alias("scale"))
    )


def _target_word_count(
    sources: DataFrame, total_share: float, max_copies: int
) -> Column:
    """Compute each source's word target by water-filling, redistributing any excess over a cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    level = 0.0
    while math.isfinite(level):
        is_capped = (weight > 0) & (cap <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        remaining_words = total_share * total_words - capped_words
        next_level = (
            remaining_words / float(uncapped_weight) if uncapped_weight else math.inf
        )
        if next_level <= level:
            break
        level = next_level
    return F.when(weight > 0, F.least(cap.cast("double"), weight * level)).otherwise(
        0.0
    )
