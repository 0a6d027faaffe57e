"""JSON profiling and schema inference. The input has a `feed` name and a variant `record`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.json import json_type, variant_kind
from lakelayers.functions.schemas import quoted
from lakelayers.scratch import materialize

_JSON_TYPES = ("string", "integer", "fraction", "boolean", "array", "object")

# A node is one JSON path in a feed's records. A path lists field names, or null for array elements.
_NODE_KEYS = ["feed", "path"]

_EMPTY_CONTAINER_TYPES = {"ARRAY": "ARRAY<STRING>", "STRUCT": "MAP<STRING, STRING>"}


def profile_fields(records: DataFrame) -> DataFrame:
    """Count `records` by feed, top-level `field_name` and `json_type`."""
    exploded_fields = F.explode(_cast_to_map(F.col("record"))).alias(
        "field_name", "value"
    )
    fields_df = records.select("feed", exploded_fields)
    grouped = fields_df.groupBy(
        "feed", "field_name", json_type(F.col("value")).alias("json_type")
    )
    return grouped.agg(F.count("*").alias("records"))


def propose_schemas(records: DataFrame, min_share: float = 0.95) -> DataFrame:
    """Infer a bronze `type` for each field of each feed, at any depth, using all records.

    Spark's built-in inference widens a numeric field to a string if even one record quotes it.
    This function picks the type that matches at least `min_share` of the field's `values`, and
    otherwise falls back to STRING, which accepts any value. `lost_values` counts the values that
    would decode to null.

    Returns one row per `path`, however wide or deeply nested the records are. A path lists field
    names, with null for array elements, and `field` is its readable form. The children of a STRUCT
    or ARRAY have their own rows. The type is null if the field is nested under a STRING, or if a
    more frequent name differs from it only in case, which Spark does not support. Use
    `schema_string` to render the result as DDL.
    """
    type_counts = reduce(
        DataFrame.unionByName,
        (level.drop("value") for level in _flatten_by_depth(records)),
    )
    type_counts = type_counts.groupBy(*_NODE_KEYS).agg(
        F.count_if(F.col("kind") != "null").alias("values"),
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in _JSON_TYPES),
    )
    nodes = type_counts.select(
        *_NODE_KEYS, "values", F.inline(F.array(_infer_type(min_share)))
    )
    parent_path = F.slice("path", 1, F.size("path") - 1)
    name = F.element_at("path", -1)
    case_variant_window = Window.partitionBy(
        "feed", parent_path, F.lower(name)
    ).orderBy(F.desc("values"), name)
    nodes = materialize(
        nodes.withColumn("is_commonest", F.row_number().over(case_variant_window) == 1)
    )

    is_reachable = F.zeroifnull("enclosing") == F.size("path") - 1
    retained_count = F.when(F.col("is_commonest"), F.col("fits")).otherwise(0)
    path_segments = F.transform(
        "path", lambda segment: F.coalesce(F.concat(F.lit("."), segment), F.lit("[]"))
    )
    return nodes.join(_count_matching_ancestors(nodes), _NODE_KEYS, "left").select(
        "feed",
        F.substr(F.array_join(path_segments, ""), F.lit(2)).alias("field"),
        F.when(is_reachable & F.col("is_commonest"), F.col("type")).alias("type"),
        "values",
        F.when(is_reachable, F.col("values") - retained_count)
        .otherwise(0)
        .alias("lost_values"),
        "path",
    )


def schema_string(proposal: DataFrame, feed: str) -> str:
    """Render a feed's proposed schema as a DDL string to paste into a definition."""
    ddl_by_parent = defaultdict(list)
    typed_fields = proposal.where(F.col("feed").eqNullSafe(feed) & F.isnotnull("type"))
    for path, type_ddl in (
        typed_fields.orderBy(F.size("path").desc(), "path")
        .select("path", "type")
        .collect()
    ):
        if type_ddl in _EMPTY_CONTAINER_TYPES:
            children_ddl = ", ".join(ddl_by_parent.pop(tuple(path), []))
            type_ddl = (
                f"{type_ddl}<{children_ddl}>"
                if children_ddl
                else _EMPTY_CONTAINER_TYPES[type_ddl]
            )
        *parent_path, name = path
        ddl_by_parent[tuple(parent_path)].append(
            type_ddl if name is None else f"{quoted(name)} {type_ddl}"
        )
    return ", ".join(ddl_by_parent[()])


def _cast_to_map(value: Column) -> Column:
    return value.try_cast("MAP<STRING, VARIANT>")


def _cast_to_array(value: Column) -> Column:
    return value.try_cast("ARRAY<VARIANT>")


def _flatten_by_depth(records: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per nesting level, holding each value with its node keys and kind.

    Records that are not JSON objects are skipped.
    """
    containers = records.where(_cast_to_map(F.col("record")).isNotNull()).select(
        "feed",
        F.array().cast("ARRAY<STRING>").alias("path"),
        F.col("record").alias("value"),
    )
    is_container = F.isnotnull(_cast_to_map(F.col("value"))) | F.isnotnull(
        _cast_to_array(F.col("value"))
    )
    yield (level := _explode_children(materialize(containers)))
    while not (
        containers := materialize(level.where(is_container).drop("kind"))
    ).isEmpty():
        yield (level := _explode_children(containers))


def _explode_children(containers: DataFrame) -> DataFrame:
    value = F.col("value")
    array_entries = F.transform(
        _cast_to_array(value),
        lambda element: F.struct(
            F.lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    entries = F.coalesce(F.map_entries(_cast_to_map(value)), array_entries)
    children = containers.select(*_NODE_KEYS, F.inline(entries))
    path = F.array_append("path", F.col("key"))
    return children.select(
        "feed", path.alias("path"), "value", variant_kind(value).alias("kind")
    )


def _infer_type(min_share: float) -> Column:
    """Infer a node's `type`, excluding nested types, and count its compatible values as `fits`."""
    value_count = F.col("values")
    numeric_type = F.when(F.col("fraction") > 0, "DOUBLE").otherwise("BIGINT")
    candidates = (
        (numeric_type, F.col("integer") + F.col("fraction")),
        (F.lit("BOOLEAN"), F.col("boolean")),
        (F.lit("ARRAY"), F.col("array")),
        (F.lit("STRUCT"), F.col("object")),
    )

    def build_type_struct(type_name: Column, match_count: Column) -> Column:
        return F.struct(type_name.alias("type"), match_count.alias("fits"))

    eligible_types = (
        F.when(
            (match_count > 0) & (match_count >= min_share * value_count),
            build_type_struct(type_name, match_count),
        )
        for type_name, match_count in candidates
    )
    return F.coalesce(*eligible_types, build_type_struct(F.lit("STRING"), value_count))


def _count_matching_ancestors(nodes: DataFrame) -> DataFrame:
    """Count each nested node's ancestors that have the container type its path requires."""
    depth = F.col("depth")
    path_segments = nodes.select(
        *_NODE_KEYS, F.posexplode("path").alias("depth", "step")
    ).where(depth > 0)
    required_ancestors = path_segments.select(
        "feed",
        F.col("path").alias("descendant"),
        F.slice("path", 1, depth).alias("path"),
        F.when(F.isnull("step"), "ARRAY").otherwise("STRUCT").alias("type"),
    )
    matched_ancestors = required_ancestors.join(
        nodes.where("is_commonest"), [*_NODE_KEYS, "type"], "left_semi"
    )
    grouped = matched_ancestors.groupBy("feed", F.col("descendant").alias("path"))
    return grouped.agg(F.count("*").alias("enclosing"))
