"""Read products from YAML definition files. The README describes the keys."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any, TypeVar

import yaml

from lakelayers.errors import DefinitionError, ProductNotFoundError
from lakelayers.operators.aggregate import Aggregation, TimeWindow
from lakelayers.plans.product import (
    Bronze,
    Gold,
    Product,
    Rejects,
    Rollup,
    Silver,
    Source,
    TopList,
)
from lakelayers.tables.partitioning import DEFAULT_BUCKETS, DEFAULT_PERIOD

DEFINITION_SUFFIX = ".yml"

T = TypeVar("T")

log = logging.getLogger(__name__)


class Definitions:
    """Definition files keyed by file name. The product `name` is declared in `<name>.yml`."""

    def __init__(self, files: Mapping[str, str]):
        self.files = dict(files)

    @classmethod
    def from_folder(cls, folder: str | Path) -> Definitions:
        """Load the definition files in a local folder, non-recursively."""
        if not Path(folder).is_dir():
            raise ProductNotFoundError(f"there is no folder {folder}")
        paths = sorted(Path(folder).glob(f"*{DEFINITION_SUFFIX}"))
        return cls(
            {path.name: path.read_text("utf-8", "surrogateescape") for path in paths}
        )

    def product(self, name: str) -> Product:
        """Parse the first product in `<name>.yml` whose name matches exactly.

        Raises `ProductNotFoundError` if there is none, and `DefinitionError` if it is incomplete.
        """
        return _Section(self._resolve(name, ()), name).parse(_product)

    def _resolve(self, name: str, extended_by: tuple[str, ...]) -> dict:
        config = self._find(name)
        base_name = config.pop("extends", None)
        if base_name is None:
            return config
        if base_name in (name, *extended_by):
            raise DefinitionError(f"{base_name} extends itself")
        try:
            return _deep_merge(self._resolve(base_name, (name, *extended_by)), config)
        except ProductNotFoundError as error:
            raise DefinitionError(
                f"{name} extends an unknown product: {error}"
            ) from error

    def _find(self, name: str) -> dict:
        file_name = f"{name}{DEFINITION_SUFFIX}"
        if file_name not in self.files:
            raise ProductNotFoundError(f"there is no {file_name}")
        try:
            document = yaml.safe_load(self.files[file_name])
        except (yaml.YAMLError, ValueError) as error:
            raise ProductNotFoundError(f"{file_name} is not readable YAML") from error
        items = document.get("data_products") if isinstance(document, dict) else None
        for item in items if isinstance(items, list) else ():
            if isinstance(item, dict) and item.get("product_name") == name:
                return item
        raise ProductNotFoundError(f"{file_name} does not declare {name}")


def _deep_merge(base: Any, overrides: Any) -> Any:
    """Merge mappings recursively. Any other value, including a list, replaces the base value."""
    if not (isinstance(base, dict) and isinstance(overrides, dict)):
        return overrides
    return base | {
        key: _deep_merge(base.get(key), value) for key, value in overrides.items()
    }


class _Section:
    """A mapping within a definition. Validation errors include the path of the invalid key."""

    def __init__(self, values: dict, where: str):
        self._unread = dict(values)
        self._where = where

    def parse(self, parser: Callable[[_Section], T]) -> T:
        parsed = parser(self)
        for key in self._unread:
            log.warning("ignoring unknown key %s.%s", self._where, key)
        return parsed

    def optional(
        self, key: str, expected_type: type[T], default: T | None = None
    ) -> T | None:
        value = self._unread.pop(key, None)
        if value is None:
            return default
        if not isinstance(value, expected_type):
            raise DefinitionError(
                f"{self._where}.{key} must be of type {expected_type.__name__}"
            )
        return value

    def required(self, key: str, expected_type: type[T]) -> T:
        if value := self.optional(key, expected_type):
            return value
        raise DefinitionError(f"{self._where}.{key} is missing or empty")

    def positive(self, key: str, default: int = 0) -> int:
        if (value := self.optional(key, int, default)) > 0:
            return value
        raise DefinitionError(f"{self._where}.{key} must be a positive number")

    def sql_list(self, key: str, required: bool = False) -> tuple[str, ...]:
        items = self.required(key, list) if required else self.optional(key, list, [])
        if not all(isinstance(item, str) for item in items):
            raise DefinitionError(f"{self._where}.{key} must list SQL as text")
        return tuple(item.strip() for item in items)

    def child(self, key: str, parser: Callable[[_Section], T]) -> T:
        """Parse a nested section, treating a missing one as empty."""
        return _Section(self.optional(key, dict, {}), f"{self._where}.{key}").parse(
            parser
        )

    def optional_child(self, key: str, parser: Callable[[_Section], T]) -> T | None:
        values = self.optional(key, dict)
        return (
            _Section(values, f"{self._where}.{key}").parse(parser) if values else None
        )


def _product(section: _Section) -> Product:
    name = section.required("product_name", str)
    source = section.child("source", _source)
    parse_bronze = (
        section.optional_child if source.table and not source.archive else section.child
    )
    return Product(
        name,
        source,
        parse_bronze("bronze", lambda layer: _bronze(layer, f"bronze.{name}")),
        section.child("silver", lambda layer: _silver(layer, f"silver.{name}")),
        section.optional_child("gold", lambda layer: _gold(layer, f"gold.{name}")),
    )


def _source(section: _Section) -> Source:
    return Source(
        topic=section.optional("topic", str),
        landing=section.optional("landing", str),
        table=section.optional("table", str),
        archive=section.optional("archive", str),
        snapshot=section.optional("snapshot", bool, False),
    )


def _parse_stored_table(section: _Section, default_table: str) -> str | None:
    table = section.optional("table", str) or default_table
    return table if section.optional("stored", bool, True) else None


def _bronze(section: _Section, default_table: str) -> Bronze:
    return Bronze(
        table=_parse_stored_table(section, default_table),
        checkpoint_path=section.optional("checkpoint_path", str),
        schema_string=section.required("schema_string", str),
        keep_envelope=section.optional("keep_envelope", bool, False),
        quarantine_table=section.optional("quarantine_table", str),
    )


def _silver(section: _Section, default_table: str) -> Silver:
    return Silver(
        table=_parse_stored_table(section, default_table),
        checkpoint_path=section.optional("checkpoint_path", str),
        transformations=section.sql_list("transformations"),
        enrichments=section.sql_list("enrichments"),
        filters=section.sql_list("filters"),
        rejects=section.optional_child("rejects", _rejects),
    )


def _rejects(section: _Section) -> Rejects:
    return Rejects(section.required("table", str), section.sql_list("enrichments"))


def _gold(section: _Section, default_table: str) -> Gold:
    return Gold(
        table=section.optional("table", str) or default_table,
        checkpoint_path=section.optional("checkpoint_path", str),
        aggregation=section.child("aggregation", _aggregation),
        partition_period=section.optional("partition_period", str, DEFAULT_PERIOD),
        buckets=section.positive("buckets", DEFAULT_BUCKETS),
        change_log_table=section.optional("change_log_table", str),
        rollup=section.optional_child("rollup", _rollup),
        top=section.optional_child("top", _top_list),
    )


def _aggregation(section: _Section) -> Aggregation:
    return Aggregation(
        expressions=section.sql_list("expressions", required=True),
        group_by=section.sql_list("group_by"),
        window=section.optional_child("window", _window),
    )


def _window(section: _Section) -> TimeWindow:
    return TimeWindow(
        section.required("time_column", str), section.required("duration", str)
    )


def _rollup(section: _Section) -> Rollup:
    return Rollup(section.required("table", str), _aggregation(section))


def _top_list(section: _Section) -> TopList:
    table = section.required("table", str)
    order_by = section.required("by", str)
    return TopList(table, order_by, section.positive("limit"))
