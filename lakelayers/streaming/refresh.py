"""Incrementally refresh a product's tables with the data that arrived since the last run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from lakelayers.errors import LakeError
from lakelayers.lake import Lake
from lakelayers.plans.definitions import Definitions
from lakelayers.plans.lifecycle import (
    prepare_stage,
    reset,
    reset_if_stale,
    validate_stage,
)
from lakelayers.plans.product import LAYERS, Product
from lakelayers.plans.stages import ProductPlan, Stage
from lakelayers.session import run_concurrently
from lakelayers.streaming.progress import BatchReport, LayerFailedError, await_streams
from lakelayers.streaming.sinks import start_append, start_upsert

log = logging.getLogger(__name__)


def run_step(
    lake: Lake,
    definition_folder: str | Path,
    product_name: str,
    step: str | None = None,
    rebuild: bool = False,
    rebuild_from: str | None = None,
) -> list[BatchReport]:
    """Refresh one or all layers of a named product. This is the entry point for scheduled tasks."""
    product = Definitions.from_folder(definition_folder).product(product_name)
    return refresh(product, lake, [step] if step else None, rebuild, rebuild_from)


def refresh(
    product: Product,
    lake: Lake,
    layers: Sequence[str] | None = None,
    rebuild: bool = False,
    rebuild_from: str | None = None,
) -> list[BatchReport]:
    """Run the product's layers in order, each from its own checkpoint until it has caught up.

    The whole definition is validated before anything is written. A layer is stale if it is
    incompatible with its checkpoint or has read a landed file that was later replaced. This is an
    error unless `rebuild` is set, which rebuilds that layer and downstream layers from their input
    while upstream layers resume. `rebuild_from` forces a rebuild from the given layer onward.

    Raises:
        DefinitionError: The product definition is invalid.
        StaleLayerError: A layer cannot resume, and `rebuild` is not set.
        LayerFailedError: A stream failed. Downstream layers did not start; it is safe to retry.
    """
    if product.source.snapshot:
        raise LakeError(
            f"{product.name} reads snapshots, which cannot be streamed; backfill it"
        )
    plan = ProductPlan(product, lake)
    stages = plan.stages(layers or plan.layers)
    plan.check_streamable()
    layers_to_reset = LAYERS[LAYERS.index(rebuild_from) :] if rebuild_from else ()
    for stage in stages:
        if not rebuild and stage.layer not in layers_to_reset:
            validate_stage(stage)

    reports: list[BatchReport] = []
    for layer, layer_stages in groupby(stages, key=lambda stage: stage.layer):
        log.info("refreshing %s of %s", layer, product.name)
        reports += _run_layer(list(layer_stages), rebuild, layer in layers_to_reset)
        if any(report.error for report in reports):
            raise LayerFailedError(reports)
    return reports


def refresh_together(products: Sequence[Product], lake: Lake) -> list[BatchReport]:
    """Refresh products concurrently. They may share inputs but not read each other's tables."""
    product_reports = run_concurrently(lambda product: refresh(product, lake), products)
    return [report for reports in product_reports for report in reports]


def _run_layer(
    stages: Sequence[Stage], rebuild: bool, force_reset: bool
) -> list[BatchReport]:
    streams: list[tuple[Stage, StreamingQuery]] = []
    try:
        for stage in stages:
            streams.append((stage, _start(stage, rebuild, force_reset)))
        return await_streams(streams)
    finally:
        for _, query in streams:
            if query.isActive:
                query.stop()


def _start(stage: Stage, rebuild: bool, force_reset: bool) -> StreamingQuery:
    for feed in stage.flow.feeds:
        if not feed.exists():
            raise LakeError(
                f"{stage.table.name} has no input yet; run the layer before it first"
            )
    stream_df = stage.flow.stream()
    if force_reset:
        reset(stage)
    elif rebuild:
        reset_if_stale(stage)
    checkpoint = prepare_stage(stage)
    if stage.keys is None:
        return start_append(stream_df, stage.table, checkpoint)
    return start_upsert(stream_df, stage.table, checkpoint, stage.keys, stage.followers)
