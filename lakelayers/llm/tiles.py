"""Compare nodes within MinHash buckets of any size without materializing pairs as rows.

Each bucket is split into blocks of bounded size. Each pair of blocks forms a tile, processed by a
single task, and a node is replicated to every tile involving its block. Nodes with the same `core`
are already known to be connected and are never compared, so no tiles are created between the
blocks of a bucket's main core.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.minhash import SKETCH_DTYPE, MinHashSimilarity
from lakelayers.llm.tasks import (
    find_group_starts,
    slice_by_budget,
    split_text_batches,
    rebatch_by_group,
)
from lakelayers.llm.words import sorted_distinct
from lakelayers.operators.skew import salted_join, get_shuffle_partitions

_TILE_KEYS = ("bucket", "low_block", "high_block")
_TILE_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "band", "node", "core")
_SHINGLES_PER_BLOCK = 1_000_000
_PAIR_BATCH_SIZE = 50_000


def assign_seats(
    members: DataFrame, bucket_sizes: DataFrame, block_size: int
) -> DataFrame:
    """Assign bucket `members` (`bucket`, `band`, `node`, `core`, `shingles`) to tiles.

    `bucket_sizes` holds the member count of each bucket. A block contains about `block_size` nodes,
    or fewer if their documents are long.
    """
    cost = F.greatest("shingles", F.lit(_SHINGLES_PER_BLOCK // block_size))
    core_stats = members.groupBy("bucket", "core")
    core_stats = core_stats.agg(F.count("*").alias("nodes"), F.sum(cost).alias("cost"))
    main_core = F.max(F.when(F.col("nodes") > 1, F.struct("cost", "core")))
    main_cost = F.zeroifnull(main_core["cost"])
    layouts = core_stats.groupBy("bucket").agg(
        main_core["core"].alias("main_core"),
        F.ceil(main_cost / _SHINGLES_PER_BLOCK).cast("int").alias("inner"),
        F.ceil((F.sum("cost") - main_cost) / _SHINGLES_PER_BLOCK)
        .cast("int")
        .alias("outer"),
    )

    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.hash("node")
    in_main_core = F.col("core") == F.col("main_core")
    block = F.when(in_main_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_blocks = F.when(in_main_core, n_outer).otherwise(n_outer + n_inner)
    return (
        salted_join(members, layouts.where(n_outer > 0), "bucket", counts=bucket_sizes)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*_TILE_MEMBER_COLUMNS)
    )


def prune_tile_members(members: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Keep tile members in at least one pair that passes pruning. Requires a `sketch` column."""
    return _repartition_by_tile(members).mapInArrow(
        partial(_prune_partition, similarity),
        members.select(*_TILE_MEMBER_COLUMNS).schema,
    )


def verify_candidate_pairs(
    members: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Verify pairs per tile and return each matched `node`, its `links` count and component `root`.

    `members` must include each node's `text` and number of `copies`.
    """
    schema = "node BIGINT, links BIGINT, root BIGINT"
    return _repartition_by_tile(members).mapInArrow(
        partial(_verify_partition, similarity), schema
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    # Tiles are compute-heavy for their byte size, so Spark must not coalesce small partitions.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    return members.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "node"
    )


def _prune_partition(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        sketches = np.frombuffer(b"".join(tiles["sketch"].to_pylist()), SKETCH_DTYPE)
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(
            similarity, tiles, sketches.reshape(len(tiles), -1)
        ):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(_TILE_MEMBER_COLUMNS).filter(is_candidate)


def _verify_partition(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(split_text_batches(batches), _TILE_KEYS):
        shingles = similarity.shingles(tiles["text"])
        shingle_sets = [sorted_distinct(doc_shingles) for doc_shingles in shingles]
        bounds = np.r_[find_group_starts(tiles, _TILE_KEYS), len(tiles)]
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        link_counts = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))

        candidates = _iter_candidate_pairs(
            similarity, tiles, similarity.sketches(shingles)
        )
        left, right = map(np.concatenate, zip(*candidates))
        is_similar = np.zeros(len(left), bool)
        for (start, end), pair_bounds in zip(
            pairwise(bounds), pairwise(np.searchsorted(left, bounds))
        ):
            pair_slice = slice(*pair_bounds)
            is_similar[pair_slice] = similarity.are_similar(
                shingle_sets[start:end],
                left[pair_slice] - start,
                right[pair_slice] - start,
            )
        left, right = left[is_similar], right[is_similar]

        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        _union_components(roots, left, right)
        result = pa.record_batch(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        )
        yield result.filter(link_counts > 0)


def _iter_candidate_pairs(
    similarity: MinHashSimilarity, tiles: pa.RecordBatch, sketches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that pass pruning, ordered by left index."""
    row_indices = np.arange(len(tiles), dtype=np.int32)

    def get_group_ends(keys: tuple[str, ...]) -> np.ndarray:
        bounds = np.r_[find_group_starts(tiles, keys), len(tiles)].astype(np.int32)
        return np.repeat(bounds[1:], np.diff(bounds))

    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal, row_indices + 1, get_group_ends((*_TILE_KEYS, "block"))
    )
    pair_counts = get_group_ends(_TILE_KEYS) - right_starts
    bands = tiles["band"].to_numpy()
    cores = tiles["core"].to_numpy()
    for rows in slice_by_budget(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[rows]
        offsets = right_starts[rows] - (np.cumsum(counts, dtype=np.int32) - counts)
        right = np.arange(counts.sum(), dtype=np.int32) + np.repeat(offsets, counts)
        left = np.repeat(row_indices[rows], counts)
        is_cross_core = cores[left] != cores[right]
        yield similarity.surviving_pairs(
            sketches, bands, left[is_cross_core], right[is_cross_core]
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on `roots` in place, merging each pair's components under the lowest root."""
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots[:] = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
