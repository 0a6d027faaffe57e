"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.folding import normalize_words
from lakelayers.llm.labels import sample_labelled_documents
from lakelayers.llm.tasks import BroadcastObject
from lakelayers.scratch import materialize

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_DENSITY_BIN_WIDTH = 1e-4


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their `weights`. An entry ending in "*" matches as a word prefix.

    Matches inside any of the `exceptions` are ignored. Match density is the total match weight
    divided by the word count plus `padding`, a smoothing term that stops a single match from
    dominating a short text. `cut` is the density threshold at which a text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    cut: float = 0.01
    padding: int = 100


# Common abusive English terms. Words that also have a benign meaning get a lower weight, and
# harmless phrases containing them are listed as exceptions.
ENGLISH_ABUSE_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(["go to hell", "kill yourself", "piece of shit"], 2.0),
        **dict.fromkeys(
            ["asshole*", "bastard", "bitch*", "cretin", "dumbass", "fuck*"], 1.0
        ),
        **dict.fromkeys(["idiot*", "imbecile*", "moron*", "scumbag*", "shut up"], 1.0),
        **dict.fromkeys(
            ["dumb", "jerk", "loser", "pathetic", "scum", "stupid", "trash"], 0.5
        ),
    },
    exceptions=[
        "dumb luck",
        "idiot proof",
        "idiot savant",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ],
)


class LexiconMatcher:
    """Finds all entries and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._padding = lexicon.padding
        self._automaton = ahocorasick.Automaton()
        entries_by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for entry, weight in [
            *entries_by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := normalize_words(entry):
                pattern = f" {' '.join(words)}{'' if entry.endswith('*') else ' '}"
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Compute match density, counting only the highest-weight match starting at each word."""
        words = normalize_words(text)
        if not words or not len(self._automaton):
            return 0.0
        weight_by_start, exception_offsets = {}, set()
        for end_index, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            start = end_index + 1 - length
            if weight is None:
                exception_offsets.update(range(start, end_index))
            else:
                weight_by_start[start] = max(weight, weight_by_start.get(start, 0))
        total_weight = sum(
            weight
            for start, weight in weight_by_start.items()
            if start not in exception_offsets
        )
        return total_weight / (len(words) + self._padding)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE_LEXICON
) -> DataFrame:
    """Add a `score` from 0 to 1 that increases with match density. Requires no shuffle.

    The score depends only on `text`, so duplicate rows get the same score. Null and empty texts
    score 0. An existing `score` column is overwritten and other columns are unchanged. Empty input
    returns an empty result.
    """
    density = _compute_match_density(docs.sparkSession, lexicon)
    return docs.withColumn("score", 1 - lexicon.cut / (density + lexicon.cut))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_ABUSE_LEXICON,
    min_precision: float = 0.7,
    max_examples: int = 500_000,
    max_entries: int = 100_000,
) -> Lexicon:
    """Extend `seed_lexicon` with entries learned from up to `max_examples` labelled documents.

    A word or stem is added if its precision (the fraction of its occurrences in toxic documents)
    is at least `min_precision` and the association is statistically significant. Its precision
    becomes its weight. Only the `max_entries` most significant entries are kept, which bounds the
    broadcast size. The threshold `cut` is then chosen to minimize misclassified documents.

    `labels` has the columns `doc_id` and `label` (0 or 1). Null ids and labels are ignored, and a
    document with multiple labels is toxic if at least half of them are 1. The seed lexicon is
    returned unchanged unless both classes have examples.
    """
    sampled_df = sample_labelled_documents(docs, labels, max_examples)
    examples = materialize(
        sampled_df.select("text", (F.col("label") >= 0.5).alias("toxic"))
    )
    learned_weights = _select_lexicon_entries(
        materialize(_count_words_by_label(examples)), min_precision, max_entries
    )
    lexicon = replace(seed_lexicon, weights={**seed_lexicon.weights, **learned_weights})
    return replace(lexicon, cut=_find_best_threshold(examples, lexicon))


def _compute_match_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_lexicon = BroadcastObject(spark, lexicon)

    @F.arrow_udf("double")
    def compute_density_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(broadcast_lexicon.load())
        for texts in batches:
            yield pa.array(
                [matcher.density(text.as_py() or "") for text in texts], pa.float64()
            )

    return compute_density_udf("text")


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each normalized `word` in `toxic` and `clean` documents.

    Toxic occurrences are deduplicated by context (the previous and next word). Otherwise every
    rare word in a heavily duplicated toxic document would appear abusive.
    """

    @F.arrow_udf("string")
    def normalize_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_words(text.as_py() or "")) for text in texts],
            pa.string(),
        )

    is_toxic = F.col("toxic")
    position = F.col("place")
    context_hash = F.hash(F.get("words", position - 1), F.get("words", position + 1))
    return (
        examples.select(
            "toxic", F.split(normalize_text_udf("text"), " ").alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .groupBy("word", F.when(is_toxic, context_hash).alias("context"))
        .agg(F.count_if(~is_toxic).alias("clean"))
        .groupBy("word")
        .agg(F.count("context").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _select_lexicon_entries(
    word_counts: DataFrame, min_precision: float, max_entries: int
) -> dict[str, float]:
    word = F.col("word")
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    word_counts = word_counts.where(word != "")
    totals = word_counts.agg(
        F.sum(toxic_count), F.sum(clean_count), F.count_if(toxic_count > 0)
    )
    total_toxic, total_clean, num_tested_words = totals.first()
    if not total_toxic or not total_clean:
        return {}

    stems = (
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    # Discount each stem's most frequent toxic word, so "loser" alone cannot qualify "lose*".
    discount = F.when(F.col("entry").endswith("*"), F.max(toxic_count)).otherwise(0)
    candidates_df = (
        word_counts.withColumn(
            "entry", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("entry")
        .agg(
            (F.sum(toxic_count) - discount).alias("toxic"),
            F.sum(clean_count).alias("clean"),
        )
        .where(toxic_count > 0)
    )

    def compute_log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (toxic_count + clean_count) * (
            class_total / (total_toxic + total_clean)
        )
        return F.zeroifnull(observed * F.log(observed / expected))

    # Multiple-testing correction: about one of N words reaches a likelihood ratio of N by chance.
    log_likelihood_ratio = compute_log_likelihood_term(
        toxic_count, total_toxic
    ) + compute_log_likelihood_term(clean_count, total_clean)
    precision = toxic_count / (toxic_count + clean_count + 1)
    predicts_toxicity = (toxic_count / total_toxic > clean_count / total_clean) & (
        precision >= min_precision
    )
    significant_df = candidates_df.where(
        predicts_toxicity & (log_likelihood_ratio > math.log(num_tested_words))
    )
    top_entries_df = significant_df.orderBy(log_likelihood_ratio.desc(), "entry").limit(
        max_entries
    )
    return dict(top_entries_df.select("entry", precision).collect())


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the thresholds with the fewest errors, using a fixed-size histogram."""
    num_bins = round(1 / _DENSITY_BIN_WIDTH)
    density_bin = F.least(
        F.floor(_compute_match_density(examples.sparkSession, lexicon) * num_bins),
        F.lit(num_bins),
    )
    counts = np.zeros((2, num_bins + 1), np.int64)
    histogram = (
        examples.select("toxic", density_bin.alias("step"))
        .groupBy("toxic", "step")
        .count()
    )
    for is_toxic, bin_index, count in histogram.collect():
        counts[int(is_toxic), bin_index] = count
    if not counts[0].any() or not counts[1, 1:].any():
        return lexicon.cut
    cumulative_clean, cumulative_toxic = counts.cumsum(axis=1)
    errors = cumulative_toxic - cumulative_clean
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) * _DENSITY_BIN_WIDTH
