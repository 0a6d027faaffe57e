"""Bind a product to a lake, resolving the inputs and transformations of each target table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.errors import DefinitionError
from lakelayers.filesystem import Location, ScratchFolder
from lakelayers.functions.schemas import column, iter_leaf_fields, find_duplicate_names
from lakelayers.lake import Lake
from lakelayers.operators.aggregate import aggregate
from lakelayers.operators.decode import (
    ENVELOPE_COLUMNS,
    decode_messages,
    find_malformed_messages,
)
from lakelayers.operators.refine import (
    apply_assignments,
    filter_failing_rows,
    filter_passing_rows,
    resolve_expressions,
)
from lakelayers.plans.flows import Flow, Rule
from lakelayers.plans.followers import ChangeLog, DerivedTable, RollupTable, TopNTable
from lakelayers.plans.product import Bronze, Gold, Product, Silver
from lakelayers.sources.feeds import Feed, create_empty_stream
from lakelayers.sources.landing import PROVENANCE_COLUMNS
from lakelayers.tables.base import PARTITION_BY_PROPERTY, Table


@dataclass(frozen=True)
class Stage:
    """A target table and its flow. Rows are appended if `keys` is None, and upserted otherwise.

    `layout` holds the table properties that determine how upserted rows are partitioned.
    """

    layer: str
    table: Table
    checkpoints: Location
    flow: Flow
    keys: tuple[str, ...] | None
    layout: Mapping[str, str]
    followers: tuple[DerivedTable, ...]

    @property
    def schema(self) -> StructType:
        return self.flow.sample.schema

    @property
    def is_single_row(self) -> bool:
        """Whether the table is a global aggregate, which has one row even for empty input."""
        return self.keys == ()


class ProductPlan:
    """A product's stages on a lake. Building the plan resolves all SQL without writing data.

    Raises `DefinitionError` if the product cannot run.
    """

    def __init__(self, product: Product, lake: Lake):
        self.product = product
        self._lake = lake
        self._stages: list[Stage] = []
        self._sources: list[Feed] = []
        self._table_names: set[str] = set()
        try:
            flow = (
                self._bronze(product.bronze) if product.bronze else self._source_table()
            )
            flow = self._silver(product.silver, flow)
            self.output = self._gold(product.gold, flow) if product.gold else flow
        except (AnalysisException, IllegalArgumentException) as error:
            raise _to_definition_error(product, error) from error

    def stages(self, layers: Sequence[str]) -> list[Stage]:
        """Return the stages of `layers` in execution order, checking that their sources exist."""
        if missing_layers := [layer for layer in layers if layer not in self.layers]:
            raise DefinitionError(
                f"{self.product.name} stores no {missing_layers[0]} table"
            )
        stages = [stage for stage in self._stages if stage.layer in layers]
        for source in self._sources:
            if (
                any(source in stage.flow.feeds for stage in stages)
                and not source.exists()
            ):
                raise DefinitionError(
                    f"{self.product.name} reads unknown {source.identity()}"
                )
        return stages

    @property
    def layers(self) -> list[str]:
        """The layers that write a table."""
        return list(dict.fromkeys(stage.layer for stage in self._stages))

    def check_streamable(self) -> None:
        """Dry-run the stream on empty input, as Spark only rejects unsupported queries on start."""
        checkpoint = ScratchFolder(self._lake.location, "dry-run")
        writer = self.output.sample.writeStream.format("noop").outputMode("update")
        try:
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint.path
            )
            query.awaitTermination()
        except AnalysisException as error:
            raise _to_definition_error(self.product, error) from error
        finally:
            checkpoint.remove()

    def _bronze(self, bronze: Bronze) -> Flow:
        source = self.product.source
        schema = bronze.schema()
        flow = (
            self._landed(bronze, schema)
            if source.landing
            else self._decoded(bronze, schema)
        )
        if bronze.table is None:
            # Track field types as rules, since there is no stored schema to detect type changes.
            flow = flow.then(lambda df: df, _build_field_rules(schema))
        if source.archive:
            decoded_schema = flow.sample.schema
            archive = self._source_table(source.archive).then(
                lambda df: _conform_to_schema(df, decoded_schema)
            )
            flow = flow.union(archive)
        return self._store("bronze", bronze.table, flow)

    def _landed(self, bronze: Bronze, schema: StructType) -> Flow:
        if bronze.quarantine_table:
            raise DefinitionError(
                f"{self.product.name}: only messages can be quarantined"
            )
        source = self.product.source
        zone = self._lake.landing_zone(dated=not source.snapshot)
        records = self._source(
            zone.feed(source.landing, schema, self._lake.stream_options)
        )
        envelope_columns = PROVENANCE_COLUMNS if bronze.keep_envelope else ()
        return records.then(lambda df: df.select(*envelope_columns, "record.*"))

    def _decoded(self, bronze: Bronze, schema: StructType) -> Flow:
        topic = self.product.source.topic
        messages = (
            self._source(self._lake.topic(topic)) if topic else self._source_table()
        )
        if bronze.quarantine_table:
            malformed = messages.then(lambda df: find_malformed_messages(df, schema))
            self._store("bronze", bronze.quarantine_table, malformed)
        envelope_columns = ENVELOPE_COLUMNS if bronze.keep_envelope else ()
        return messages.then(lambda df: decode_messages(df, schema, envelope_columns))

    def _silver(self, silver: Silver, flow: Flow) -> Flow:
        transformed = _with_expressions(flow, silver.expressions)
        filter_rules = [Rule(f"WHERE {sql}") for sql in silver.filters]
        if rejects := silver.rejects:
            failing = transformed.then(
                lambda df: filter_failing_rows(df, silver.filters), filter_rules
            )
            self._store(
                "silver", rejects.table, _with_expressions(failing, rejects.enrichments)
            )
        passing = transformed.then(
            lambda df: filter_passing_rows(df, silver.filters), filter_rules
        )
        return self._store("silver", silver.table, passing)

    def _gold(self, gold: Gold, flow: Flow) -> Flow:
        flow = flow.then(
            lambda df: aggregate(df, gold.aggregation), _build_gold_rules(gold)
        )
        keys = gold.aggregation.key_columns(flow.sample)
        derived_tables = tuple(self._followers(gold, flow.sample, keys))
        layout = {PARTITION_BY_PROPERTY: gold.partition_by(keys)}
        self._store("gold", gold.table, flow, keys, layout, derived_tables)
        return flow

    def _followers(
        self, gold: Gold, sample: DataFrame, keys: Sequence[str]
    ) -> Iterator[DerivedTable]:
        if gold.change_log_table:
            yield ChangeLog(self._claim_table(gold.change_log_table), sample, keys)
        if rollup := gold.rollup:
            yield RollupTable(self._claim_table(rollup.table), sample, gold)
        if top := gold.top:
            yield TopNTable(
                self._claim_table(top.table), sample, keys, top.by, top.limit
            )

    def _claim_table(self, table_name: str) -> Table:
        """Register and return a target table, rejecting one that the product already uses."""
        source = self.product.source
        if table_name in self._table_names or table_name in (
            source.table,
            source.archive,
        ):
            raise DefinitionError(
                f"{self.product.name} uses the table {table_name} twice"
            )
        self._table_names.add(table_name)
        return self._lake.table(table_name)

    def _source_table(self, table_name: str | None = None) -> Flow:
        table_name = table_name or self.product.source.table
        feed = self._lake.input_table(table_name)
        if not feed.exists():
            raise DefinitionError(
                f"{self.product.name} reads unknown table {table_name}"
            )
        return self._source(feed)

    def _source(self, feed: Feed) -> Flow:
        self._sources.append(feed)
        return Flow.of(feed, create_empty_stream(self._lake.location, feed.schema()))

    def _store(
        self,
        layer: str,
        table_name: str | None,
        flow: Flow,
        keys: tuple[str, ...] | None = None,
        layout: Mapping[str, str] | None = None,
        derived_tables: tuple[DerivedTable, ...] = (),
    ) -> Flow:
        """Add the stage that writes `flow` to a table, and return the flow that reads it back."""
        if table_name is None:
            return flow
        if duplicates := find_duplicate_names(flow.sample.columns):
            raise DefinitionError(
                f"{table_name} would have several columns named {min(duplicates)}"
            )
        table = self._claim_table(table_name)
        checkpoints = self._lake.checkpoints(
            table_name, getattr(self.product, layer).checkpoint_path
        )
        self._stages.append(
            Stage(layer, table, checkpoints, flow, keys, layout or {}, derived_tables)
        )
        return flow.stored_in(table)


def _with_expressions(flow: Flow, expressions: Sequence[str]) -> Flow:
    assignments = resolve_expressions(flow.sample, expressions)
    rules = [Rule(sql, column_name) for sql, column_name in assignments]
    return flow.then(lambda df: apply_assignments(df, assignments), rules)


def _build_field_rules(schema: StructType) -> list[Rule]:
    fields = sorted(
        f"FIELD {path} {dtype.simpleString()}"
        for path, dtype in iter_leaf_fields(schema)
    )
    return [Rule(field, declares=True) for field in fields]


def _build_gold_rules(gold: Gold) -> Iterator[Rule]:
    yield Rule(str(gold.aggregation))
    if gold.rollup:
        yield Rule(f"ROLLUP {gold.rollup.aggregation}")
    if gold.top:
        yield Rule(f"TOP {gold.top.limit} BY {gold.top.by}")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    input_columns = {name.lower() for name in df.columns}
    values = (
        column(name) if name.lower() in input_columns else F.lit(None)
        for name in schema.names
    )
    return df.select(
        *(v.cast(f.dataType).alias(f.name) for v, f in zip(values, schema))
    )


def _to_definition_error(product: Product, error: Exception) -> DefinitionError:
    return DefinitionError(
        f"{product.name} cannot run: {str(error).strip().splitlines()[0]}"
    )
