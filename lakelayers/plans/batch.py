"""Run a product's definition as batch jobs over all of its input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from lakelayers.errors import LakeError
from lakelayers.lake import Lake
from lakelayers.operators.merge import compare_rows
from lakelayers.plans.lifecycle import reset
from lakelayers.plans.product import Product
from lakelayers.plans.stages import ProductPlan


def backfill(product: Product, lake: Lake) -> None:
    """Rebuild every table of the product from the full source, overwriting existing data.

    Each table switches to its new data only once the write is complete. Products with snapshot
    sources are also refreshed this way, since a stream would accumulate successive snapshots.
    """
    plan = ProductPlan(product, lake)
    for stage in plan.stages(plan.layers):
        reset(stage, stage.flow.batch())
        for derived in stage.followers:
            derived.update(stage.table, stage.table.read(), batch_id=0)


def evaluate(product: Product, lake: Lake) -> DataFrame:
    """Compute the product's final layer from the source without writing any tables."""
    bronze = product.bronze and replace(product.bronze, table=None)
    unmaterialized = replace(
        product, bronze=bronze, silver=replace(product.silver, table=None)
    )
    return ProductPlan(unmaterialized, lake).output.batch()


def compare_gold(product: Product, lake: Lake) -> DataFrame:
    """Diff the stored gold table against a full recomputation from the source.

    With a revised definition, this previews a rebuild. With the current one it audits the table,
    and the diff is empty after a refresh. See `compare_rows` for the output columns.
    """
    if product.gold is None or not lake.table(product.gold.table).exists():
        raise LakeError(f"{product.name} has no gold table to compare with")
    stored_df = lake.table(product.gold.table).read()
    computed_df = evaluate(product, lake)
    keys = product.gold.aggregation.key_columns(computed_df)
    if missing_keys := [key for key in keys if key not in stored_df.columns]:
        raise LakeError(f"{product.gold.table} is not grouped by {missing_keys[0]}")
    return compare_rows(stored_df, computed_df, keys)
