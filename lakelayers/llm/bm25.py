"""A BM25 inverted index with batched query evaluation using block-max WAND."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_K1, _B = 1.2, 0.75
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """Posting lists over integer entry IDs, with the maximum impact per list and per block.

    An entry's BM25 score for a query is normalized by its score against its own terms, so a
    single threshold works regardless of entry length and term rarity.
    """

    def __init__(
        self, term_hashes: np.ndarray, entry_ids: np.ndarray, block_size: int = 8
    ):
        """Index term occurrences, given as parallel arrays. At least one is required."""
        vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        lengths = np.bincount(entry_ids)
        self._vocabulary = pd.Index(vocabulary)
        self._size = len(lengths)

        # Encode each posting as an integer so one binary search can seek to any entry in any list.
        postings, term_freq = np.unique(
            term_ids * self._size + entry_ids, return_counts=True
        )
        term, entry = np.divmod(postings, self._size)
        doc_freq = np.bincount(term)
        idf = np.log1p((self._size - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        impacts = idf[term] * term_freq * (_K1 + 1) / (term_freq + length_norm[entry])
        impacts /= np.bincount(entry, impacts)[entry]

        self._list_starts = np.cumsum(doc_freq) - doc_freq
        self._list_maxima = np.maximum.reduceat(impacts, self._list_starts)
        offset_in_list = np.arange(len(postings)) - self._list_starts[term]
        block_starts = np.flatnonzero(offset_in_list % block_size == 0)
        sentinel = np.iinfo(np.int64).max
        self._block_ends = np.r_[np.maximum.reduceat(postings, block_starts), sentinel]
        self._block_maxima = np.r_[np.maximum.reduceat(impacts, block_starts), 0]
        self._postings = np.r_[postings, sentinel]
        self._impacts = np.r_[impacts, 0]

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(term_hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that meets `threshold`, given each query's term IDs.

        Uses block-max WAND (Ding and Suel, 2011) with a fixed threshold. Each query has one cursor
        per term's posting list, and all queries advance in lockstep.
        """
        threshold -= _ROUNDING_TOLERANCE
        cursors = pd.unique(query_ids * len(self._vocabulary) + term_ids)
        query, term = np.divmod(cursors, len(self._vocabulary))
        position = self._list_starts[term]
        while True:
            query, term, entry, pivot = self._pivots(query, position, threshold)
            if not len(query):
                return
            starts, group = _find_runs(query)
            term_base = term * self._size
            up_to_pivot = entry <= pivot

            # Block maxima give a tighter upper bound on the pivot's score than list maxima.
            block = np.searchsorted(self._block_ends, term_base + pivot)
            block_end = np.minimum(self._block_ends[block] - term_base, self._size)
            maxima = self._block_maxima[block] * (
                up_to_pivot & (block_end < self._size)
            )
            is_candidate = (np.add.reduceat(maxima, starts) >= threshold)[group]

            # If the pivot is pruned, skip ahead until a block ends or another list can contribute.
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end + 1, entry), starts
            )
            target = np.maximum(entry, np.where(is_candidate, pivot, skip_to[group]))
            position = np.searchsorted(self._postings, term_base + target)

            on_pivot = is_candidate & (self._postings[position] == term_base + pivot)
            scores = np.add.reduceat(self._impacts[position] * on_pivot, starts)
            is_hit = scores >= threshold
            hits = (
                query[starts[is_hit]],
                pivot[starts[is_hit]],
                np.minimum(scores[is_hit], 1),
            )
            yield from zip(*(column.tolist() for column in hits))

            position += on_pivot
            has_postings = self._postings[position] < term_base + self._size
            query = query[has_postings]
            position = position[has_postings]

    def _pivots(
        self, query: np.ndarray, position: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return each cursor's query, term, entry and pivot, omitting queries without a pivot.

        The pivot is the first entry at which the summed maximum impacts of the lists positioned
        at or before it meet the threshold. No earlier entry can qualify.
        """
        term, entry = np.divmod(self._postings[position], self._size)
        order = np.argsort(query * self._size + entry)
        query = query[order]
        term = term[order]
        entry = entry[order]
        starts, group = _find_runs(query)
        maxima = self._list_maxima[term]
        upper_bound = np.cumsum(maxima)
        upper_bound -= (upper_bound - maxima)[starts][group]
        pivot = np.minimum.reduceat(
            np.where(upper_bound >= threshold, entry, self._size), starts
        )[group]
        has_pivot = pivot < self._size
        return query[has_pivot], term[has_pivot], entry[has_pivot], pivot[has_pivot]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal values, and each value's run index."""
    is_start = np.diff(sorted_values, prepend=-1) != 0
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1
