"""Jaccard similarity self-join on word n-grams, with Bayesian pruning of candidate pairs.

1. Documents with identical shingle sets collapse into one node, so duplicates never form pairs.
2. Nodes are hashed into LSH buckets by MinHash band.
3. In hot buckets, each node is compared with a centre node. Jaccard distance is a metric, so nodes
   within half the maximum distance of the centre are all similar to each other. They form a core,
   whose links are counted without enumerating its pairs.
4. The sketches of all other pairs are compared incrementally, and a pair is pruned as soon as it
   is unlikely to reach the threshold (Satuluri and Parthasarathy, 2012).
5. The remaining pairs are verified on their full texts and clustered by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.components import connected_components
from lakelayers.llm.documents import KEY_TYPE, document_key, filter_documents_by_key
from lakelayers.llm.minhash import MinHashSimilarity
from lakelayers.llm.tasks import split_text_batches, iter_text_slices
from lakelayers.llm.tiles import (
    assign_seats,
    prune_tile_members,
    verify_candidate_pairs,
)
from lakelayers.llm.words import sorted_distinct
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize

_HOT_BUCKET_BLOCK_RATIO = 0.25


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_size: int = 1000,
) -> DataFrame:
    """Link similar documents and group them into clusters of near-duplicates.

    Returns one row per input row: `doc_id`, `class_id` (the lowest id in its cluster), `n_links`
    (the number of other rows similar to it), `kept` (whether it has the lowest key in its cluster)
    and its `key`. `block_size` bounds memory per task and does not affect the result.

    A text shorter than the shingle size is a single shingle. Null, empty and blank texts count as
    duplicates of each other, as do repeated rows. Null ids sort first. Other columns are ignored,
    and empty input returns an empty result.
    """
    return _cluster_documents(
        docs, similarity, block_size, (1 + similarity.threshold) / 2
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_size: int = 1000,
) -> DataFrame:
    """Return the one row per cluster that `find_near_duplicates` keeps, with all its columns."""
    # Link counts are not needed here, so a core can include every node similar to its centre.
    clustered = _cluster_documents(docs, similarity, block_size, similarity.threshold)
    return filter_documents_by_key(docs, clustered.where("kept"))


def _cluster_documents(
    docs: DataFrame,
    similarity: MinHashSimilarity,
    block_size: int,
    core_threshold: float,
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    schema = f"key {KEY_TYPE}, digest BINARY, shingles BIGINT, sketch BINARY"
    sketched = materialize(
        texts.mapInArrow(partial(_sketch_batches, similarity), schema)
    )
    nodes = materialize(
        sketched.groupBy("digest", "shingles", "sketch")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets, members = _find_candidate_buckets(nodes, similarity)
    candidates = nodes.select("node", "key", "copies").join(
        members.select("node").distinct(), "node"
    )
    node_texts = materialize(
        texts.dropDuplicates(["key"]).join(candidates, "key").drop("key")
    )

    is_hot = F.col("nodes") > _HOT_BUCKET_BLOCK_RATIO * block_size
    core_similarity = replace(similarity, threshold=core_threshold)
    cores = _assign_cores(
        buckets.where(is_hot), members.where(is_hot), node_texts, core_similarity
    )
    core_id = F.coalesce("core", -1 - F.col("node"))
    members = members.join(cores.drop("copies"), "node", "left").withColumn(
        "core", core_id
    )

    tile_members = assign_seats(materialize(members), buckets, block_size)
    tile_members = prune_tile_members(
        tile_members.join(nodes.select("node", "sketch"), "node"), similarity
    )
    links = verify_candidate_pairs(
        materialize(tile_members).join(node_texts, "node"), similarity
    )
    clusters = _assign_clusters(
        nodes, materialize(links.unionByName(_intra_core_links(cores)))
    )
    digest_counts = nodes.select("digest", "copies")
    return salted_join(
        sketched.select("key", "digest"), clusters, "digest", counts=digest_counts
    ).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        (F.col("key") == F.col("first")).alias("kept"),
        "key",
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: MinHashSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each LSH `bucket` with multiple `nodes`, and its members' `node` and `band`."""
    band_bytes = similarity.band_bytes
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    exploded_buckets = F.posexplode(F.array(*buckets)).alias("band", "bucket")
    banded = nodes.select("node", "shingles", exploded_buckets)
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("nodes"))
    candidate_buckets = materialize(bucket_sizes.where("nodes > 1"))
    return candidate_buckets, materialize(
        salted_join(banded, candidate_buckets, "bucket", counts=candidate_buckets)
    )


def _assign_cores(
    buckets: DataFrame,
    members: DataFrame,
    node_texts: DataFrame,
    core_similarity: MinHashSimilarity,
) -> DataFrame:
    """Return each `node` similar to the centre of its buckets, with its `core` and `copies`.

    `members` holds the nodes in the hot `buckets`. The centre is the node that shares its buckets
    with the most other nodes.
    """
    if buckets.isEmpty():
        return node_texts.select("node", F.col("node").alias("core"), "copies").limit(0)

    @F.arrow_udf("boolean")
    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        results = []
        left = np.array([0])
        right = np.array([1])
        for chunk in iter_text_slices(texts, centres):
            for pair in zip(
                core_similarity.shingles(texts[chunk]),
                core_similarity.shingles(centres[chunk]),
            ):
                results.extend(
                    core_similarity.are_similar(
                        list(map(sorted_distinct, pair)), left, right
                    )
                )
        return pa.array(results, pa.bool_())

    centrality = members.groupBy("node").agg(
        F.struct(F.sum("nodes"), "node").alias("standing")
    )
    bucket_centres = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max("standing").alias("leader"))
    )
    assignments = salted_join(
        members, bucket_centres, "bucket", counts=buckets
    ).groupBy("node")
    assignments = materialize(assignments.agg(F.max("leader")["node"].alias("core")))
    centres = node_texts.selectExpr("node AS core", "text AS centre")
    paired = salted_join(
        assignments.join(node_texts, "node"), centres, "core", census=assignments
    )
    return materialize(
        paired.where(is_near_centre("text", "centre")).select("node", "core", "copies")
    )


def _intra_core_links(cores: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    joined = salted_join(cores, core_sizes, "core")
    return joined.selectExpr("node", "size - copies AS links", "core AS root")


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `digest` with its `n_links` and the lowest key in its cluster (`first`)."""
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    canonical_keys = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("key").alias("first"))
    )
    return (
        nodes.join(salted_join(components, canonical_keys, "component"), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("first", "key").alias("first"),
        )
    )


def _sketch_batches(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        shingles = similarity.shingles(chunk["text"])
        shingle_sets = [sorted_distinct(doc_shingles) for doc_shingles in shingles]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "shingles": [len(shingle_set) for shingle_set in shingle_sets],
                "sketch": [
                    sketch.tobytes() for sketch in similarity.sketches(shingles)
                ],
            }
        )
