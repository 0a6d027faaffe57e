"""Helpers for column names and schema evolution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lakelayers.errors import SchemaChangeError


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or brackets."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.expr(quoted(name))


def find_duplicate_names(names: Iterable[str]) -> set[str]:
    """Return duplicate names in lowercase, since Spark column names are case-insensitive."""
    return {name for name, count in Counter(map(str.lower, names)).items() if count > 1}


def merge_schemas(existing: DataType, declared: DataType, path: str = "") -> DataType:
    """Recursively merge newly declared fields into the existing schema.

    Existing fields keep their position, even if they are no longer declared, and all fields become
    nullable. Raises `SchemaChangeError` if a field's type changes.
    """
    match existing, declared:
        case StructType(), StructType():
            new_fields = {field.name.lower(): field for field in declared}
            merged = StructType()
            for field in existing:
                new_type = new_fields.pop(field.name.lower(), field).dataType
                merged.add(
                    field.name,
                    merge_schemas(field.dataType, new_type, f"{path}.{field.name}"),
                )
            for field in new_fields.values():
                merged.add(field.name, as_nullable(field.dataType))
            return merged
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_schemas(existing.elementType, declared.elementType, path)
            )
        case MapType(), MapType() if existing.keyType == declared.keyType:
            return MapType(
                existing.keyType,
                merge_schemas(existing.valueType, declared.valueType, path),
            )
        case _ if existing == declared:
            return existing
    raise SchemaChangeError(
        f"column {path[1:]} is stored as {existing.simpleString()}, "
        f"but would now be {declared.simpleString()}"
    )


def iter_leaf_fields(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the path and type of each leaf field, recursing into structs, arrays and maps."""
    match data_type:
        case StructType():
            for field in data_type:
                yield from iter_leaf_fields(
                    field.dataType, f"{path}.{quoted(field.name)}".lstrip(".")
                )
        case ArrayType():
            yield from iter_leaf_fields(data_type.elementType, f"{path}[]")
        case MapType():
            yield from iter_leaf_fields(
                data_type.valueType, f"{path}[{data_type.keyType.simpleString()}]"
            )
        case _:
            yield path, data_type


def as_nullable(data_type: DataType) -> DataType:
    """Return the type with all fields nullable and field metadata removed."""
    return merge_schemas(data_type, data_type)
