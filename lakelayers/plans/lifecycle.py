"""Keep each table consistent with its checkpoint and its definition.

Spark resumes from any checkpoint with a compatible state schema. It would silently mix hourly and
10-minute windows, or repopulate a deleted table with only the latest groups. To prevent this,
each table records the rules and inputs it was built from, and every run validates them first.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

from lakelayers.errors import LostTableError, StaleLayerError
from lakelayers.filesystem import Location
from lakelayers.functions.schemas import merge_schemas
from lakelayers.plans.stages import Stage
from lakelayers.sources.landing import LandedRecords
from lakelayers.tables.base import GENERATION_PROPERTY, new_generation_id

_RULES_PROPERTY = "lakelayers.rules"
_INPUTS_PROPERTY = "lakelayers.inputs"

log = logging.getLogger(__name__)


def validate_stage(stage: Stage) -> None:
    """Raise a `StaleLayerError` unless the stage is new or can resume. Does not modify tables."""
    _validate_tables(stage)
    for index, feed in enumerate(stage.flow.feeds):
        if isinstance(feed, LandedRecords) and (generation := stage.table.generation()):
            source_log = stage.checkpoints / generation / "sources" / str(index)
            if file := feed.replaced_file(source_log):
                raise StaleLayerError(
                    f"{stage.table.name} has read {file}, which was replaced"
                )


def reset_if_stale(stage: Stage) -> None:
    try:
        validate_stage(stage)
    except StaleLayerError as error:
        log.warning("rebuilding %s: %s", stage.table.name, error)
        reset(stage)


def prepare_stage(stage: Stage) -> Location:
    """Prepare the stage's table for streaming writes, and return the checkpoint location.

    Creates the table if it is missing, or evolves its schema if the definition adds columns.
    Raises a `StaleLayerError` if an upstream stage has just replaced its input.
    """
    _validate_tables(stage)
    if stage.table.exists():
        _evolve_schema(stage)
    else:
        reset(stage)
    return stage.checkpoints / stage.table.generation()


def reset(stage: Stage, df: DataFrame | None = None) -> None:
    """Recreate the stage's tables under a new generation, which uses a new checkpoint."""
    generation_props = {GENERATION_PROPERTY: new_generation_id()}
    for derived in stage.followers:
        derived.table.create(derived.schema, derived.partition_by, generation_props)
    provenance = {
        _RULES_PROPERTY: _serialize_rules(stage),
        _INPUTS_PROPERTY: _serialize_inputs(stage),
    }
    if df is None and stage.is_single_row:
        df = stage.flow.empty_batch()
    schema_or_df = stage.schema if df is None else df
    stage.table.create(
        schema_or_df, properties={**stage.layout, **generation_props, **provenance}
    )


def _validate_tables(stage: Stage) -> None:
    table = stage.table
    if not table.exists():
        if any(
            _has_offsets(stage.checkpoints / name) for name in stage.checkpoints.names()
        ):
            raise LostTableError(
                f"{table.name} is gone, but its checkpoint has been used"
            )
        return

    properties = table.properties()
    if GENERATION_PROPERTY not in properties:
        raise StaleLayerError(
            f"{table.name} exists, but was not built from a definition"
        )
    _validate_definition(stage, properties)
    generation = properties[GENERATION_PROPERTY]
    if not (
        _has_offsets(stage.checkpoints / generation)
        or stage.is_single_row
        or table.is_empty()
    ):
        raise StaleLayerError(
            f"{table.name} holds rows that no checkpoint accounts for"
        )
    for derived in stage.followers:
        if derived.table.generation() != generation:
            raise LostTableError(f"{derived.table.name} no longer follows {table.name}")


def _validate_definition(stage: Stage, properties: dict[str, str]) -> None:
    table_name = stage.table.name
    stored_schema = stage.table.schema()
    new_columns = set(merge_schemas(stored_schema, stage.schema).names) - set(
        stored_schema.names
    )
    # Rules that populate a new column or declare a new field are compatible with existing rows.
    stored_rules = json.loads(properties.get(_RULES_PROPERTY, "[]"))
    rules = (rule for rule in stage.flow.rules if rule.column not in new_columns)
    if [
        rule.text for rule in rules if rule.text in stored_rules or not rule.declares
    ] != stored_rules:
        raise StaleLayerError(f"{table_name} was built under other rules")
    if not stage.layout.items() <= properties.items():
        raise StaleLayerError(f"{table_name} is merged or partitioned differently")
    if _serialize_inputs(stage) != properties.get(_INPUTS_PROPERTY):
        raise StaleLayerError(f"the input of {table_name} was changed or rebuilt")


def _evolve_schema(stage: Stage) -> None:
    stored_schema = stage.table.schema()
    merged_schema = merge_schemas(stored_schema, stage.schema)
    if (
        merged_schema != stored_schema
        or _serialize_rules(stage) != stage.table.properties()[_RULES_PROPERTY]
    ):
        stage.table.alter(merged_schema, {_RULES_PROPERTY: _serialize_rules(stage)})


def _serialize_rules(stage: Stage) -> str:
    return json.dumps([rule.text for rule in stage.flow.rules])


def _serialize_inputs(stage: Stage) -> str:
    return json.dumps([feed.identity() for feed in stage.flow.feeds])


def _has_offsets(checkpoint: Location) -> bool:
    return (checkpoint / "offsets").has_data()
