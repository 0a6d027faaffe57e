"""Shared helpers for the operators' Python UDFs: size-limited batching and model broadcasting."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

# Per-word arrays use about 20 times as much memory as the source text.
_CHUNK_BYTES = 2_000_000
_BYTES_PER_ROW = 500


class BroadcastObject(Generic[T]):
    """A broadcast object serialized with its class, so executors need not install the package."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        return pickle.loads(self._broadcast.value)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split `costs` into consecutive slices, each exceeding `budget` by at most its last item."""
    cost_offsets = np.cumsum(costs) - costs
    starts = np.flatnonzero(np.diff(cost_offsets // budget, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def iter_text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `_CHUNK_BYTES` to limit memory use. Texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in columns
    )
    return slice_by_budget(sum(sizes) + _BYTES_PER_ROW, _CHUNK_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to limit memory use."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal numeric `keys`."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.r_[True, key_changed])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. Input must be sorted by `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := find_group_starts(batch, keys)[-1]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
