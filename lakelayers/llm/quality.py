"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.labels import sample_labelled_documents
from lakelayers.llm.tasks import BroadcastObject, iter_text_slices
from lakelayers.llm.words import (
    RaggedArray,
    hash_strings,
    letters_and_digits,
    hash_ngrams,
    sorted_distinct,
    split_words,
)

# Feature layout: hashed words, hashed word shapes, word lengths and two repetition counts.
_WORD_TERMS = 768
_SHAPE_TERMS = 238
_LENGTH_TERMS = 16
_REPETITION_TERMS = 2
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _REPETITION_TERMS
_SHAPE_CLASSES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
)

_COSINES_AT_ONCE = 1_000_000
_EXAMPLE_BATCH_SIZE = 1000
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and the unit-length embeddings of its labelled training examples."""

    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, features: np.ndarray) -> np.ndarray:
        return _l2_normalize_rows((features - self.centre) @ self.axes)

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted mean label of each vector's neighbours, using exact cosine k-NN."""
        scores = np.full(
            len(vectors), (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        )
        if not len(self.labels):
            return scores
        kth = max(len(self.labels) - neighbours, 0)
        block_size = max(1, _COSINES_AT_ONCE // len(self.labels))
        for start in range(0, len(vectors), block_size):
            block = slice(start, start + block_size)
            cosines = vectors[block] @ self.examples.T
            cutoff = np.partition(cosines, kth, axis=1)[:, [kth]]
            query_idx, example_idx = np.nonzero(
                cosines > np.maximum(cutoff - _EPSILON, _EPSILON)
            )
            weights = cosines[query_idx, example_idx] ** sharpness
            positive_weight = np.bincount(
                query_idx, weights * self.labels[example_idx], len(cosines)
            )
            total_weight = np.bincount(query_idx, weights, len(cosines))
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 48
) -> QualityModel:
    """Fit a quality model on the documents listed in `labels` (`doc_id`, `label` 0 or 1).

    At most `max_examples` documents are sampled by hash, which bounds the model size. Fitting
    takes 2 kB per example. Null ids, null labels and texts without words are ignored. Rows with
    the same id are merged into one example with their mean label.
    """

    @F.arrow_udf("binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = (
                term_vectors(batch[rows]).astype(np.float16)
                for rows in iter_text_slices(batch)
            )
            yield pa.array(
                [row.tobytes() for chunk in chunks for row in chunk], pa.binary()
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        features = np.frombuffer(b"".join(row["terms"] for row in rows), np.float16)
        example_labels = np.array([row["label"] for row in rows])
        model = _fit_lsa(
            features.reshape(-1, _NUM_FEATURES), example_labels, dimensions
        )
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .groupBy("doc_id", "label")
        .agg(F.max(encode_features("text")).alias("terms"))
    )
    # Fit the bounded sample on one executor so that only the model is collected to the driver.
    model_df = (
        examples.repartition(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(fit_partition, "model BINARY")
    )
    if model_rows := model_df.collect():
        return QualityModel(**pickle.loads(model_rows[0].model))
    return _fit_lsa(np.zeros((0, _NUM_FEATURES)), np.zeros(0), dimensions)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 10, sharpness: float = 4.0
) -> DataFrame:
    """Add a `score` from 0 to 1: the weighted mean label of each text's nearest `neighbours`.

    Each neighbour is weighted by its cosine similarity raised to the power `sharpness`, and is
    ignored if the similarity is not positive. All ties for k-th place are included. Texts with no
    neighbours get the smoothed mean label, or 0.5 for an empty model. No shuffle is required.

    The score depends only on `text`, so duplicate rows score the same. Null, empty and blank texts
    score 0. An existing `score` column is overwritten and other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.load()
        for texts in batches:
            scores = np.zeros(len(texts))
            for rows in iter_text_slices(texts):
                features = term_vectors(texts[rows])
                knn_scores = model.vote(model.embed(features), neighbours, sharpness)
                scores[rows] = knn_scores * features.any(axis=1)
            yield pa.array(scores)

    return docs.withColumn("score", score("text"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with sqrt(count / word count) for each hashed term."""
    vocabulary, word_ids = split_words(texts)
    text_indices = word_ids.owners()

    def count_terms(term_ids: np.ndarray, num_terms: int) -> np.ndarray:
        flat_idx = (
            text_indices * num_terms
            + (term_ids % num_terms).astype(np.int64)[word_ids.values]
        )
        return np.bincount(flat_idx, minlength=len(texts) * num_terms).reshape(
            -1, num_terms
        )

    word_hashes = hash_strings(letters_and_digits(vocabulary))
    word_lengths = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LENGTH_TERMS)
    term_counts = np.column_stack(
        [
            count_terms(word_hashes, _WORD_TERMS),
            count_terms(hash_strings(_word_shapes(vocabulary)), _SHAPE_TERMS),
            count_terms(word_lengths, _LENGTH_TERMS),
            *_count_repetitions(
                RaggedArray(word_hashes[word_ids.values], word_ids.bounds), text_indices
            ),
        ]
    )
    return np.sqrt(term_counts / np.maximum(word_ids.lengths(), 1)[:, None])


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map words to their shapes, e.g. "Word," to "Aa," and "SALE99!" to "AA0!"."""
    for pattern, symbol in (*_SHAPE_CLASSES, (r"\pN+", "0")):
        encoded = words.dictionary_encode()
        replaced = pc.replace_substring_regex(encoded.dictionary, pattern, symbol)
        words = replaced.take(encoded.indices)
    return words


def _count_repetitions(
    words: RaggedArray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count consecutive duplicate words and repeated trigrams in each text."""
    is_repeat = (np.diff(words.values) == 0) & (np.diff(text_indices) == 0)
    trigrams = hash_ngrams(words, 3)
    distinct = sorted_distinct(
        trigrams.owners() << 44 | (trigrams.values >> 20).astype(np.int64)
    )
    return (
        np.bincount(text_indices[1:][is_repeat], minlength=len(words)),
        trigrams.lengths() - np.bincount(distinct >> 44, minlength=len(words)),
    )


def _fit_lsa(features: np.ndarray, labels: np.ndarray, dimensions: int) -> QualityModel:
    """Fit LSA with a truncated SVD of the centred features, computed from their Gram matrix."""
    has_words = features.any(axis=1)
    features = features[has_words]
    labels = labels[has_words]
    mean = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
    blocks = np.array_split(features, len(features) // _EXAMPLE_BATCH_SIZE + 1)
    gram = sum((centred := block - mean).T @ centred for block in blocks)
    eigenvalues, components = np.linalg.eigh(gram)
    components = components[:, eigenvalues > _EPSILON][:, -dimensions:].copy()
    embeddings = np.vstack(
        [_l2_normalize_rows((block - mean) @ components) for block in blocks]
    )
    return QualityModel(mean, components, embeddings, labels)


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
