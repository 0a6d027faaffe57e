"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another node by an edge (`a`, `b`).

    Each iteration relabels every node with the minimum of itself and its neighbours, then
    contracts nodes that share a label. Two iterations with the same ordering collapse a star of
    any size. The first two use the natural node order; later ones use random orderings, which
    shrink any graph by a constant factor. Even a long chain therefore converges in O(log n)
    iterations (Łącki, Mirrokni and Włodarczyk, 2018).

    The label is one of the component's nodes. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    label_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        nodes = _lowest_neighbours(edges, seed=len(label_mappings) // 2)
        mapping = nodes.select("node", "name")
        degrees = nodes.select("node", "degree")
        label_mappings.append(mapping)
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = salted_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                counts=degrees,
            )
        edges = _normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))

    labels = label_mappings.pop() if label_mappings else edges
    for mapping in reversed(label_mappings):
        joined = salted_join(mapping, labels.toDF("name", "label"), "name", "left")
        labels = joined.select("node", F.coalesce("label", "name").alias("name"))
    return materialize(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node`, its `degree` and the minimum of itself and its neighbours as `name`."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("low"),
    )
    label = F.min("low")["name"].alias("name")
    degree = F.count("*").alias("degree")
    return materialize(candidates.groupBy("node").agg(label, degree))
