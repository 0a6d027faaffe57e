"""Strict JSON parsing with built-in functions.

By default, `from_json` accepts single quotes, NaN, trailing text and some documents with malformed
nested values. It parses "1,50" as the decimal 150, and drops an entire array if one element has
the wrong type. Here, a malformed document parses to null. In a well-formed document, a field or
element with a type mismatch becomes null without affecting the others.
"""

from __future__ import annotations

import operator
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}

# Each document is parsed inside an envelope: an array of the document and an end marker.
# Trailing text would add an element or close the array before the marker. The names are random so
# that input cannot forge the marker or reopen the array.
_DOCS_FIELD = f"docs_{secrets.token_hex(4)}"
_END_MARKER = f"end_{secrets.token_hex(4)}"

_PERMISSIVE_TYPES = (StringType(), VariantType())


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse JSON as `data_type`, returning null if it is malformed or has the wrong root type.

    Supports arbitrarily nested structs, variants, and arrays or maps of strings.
    """
    fast_type = _parsing_type(data_type, decimals=VariantType())
    fallback_type = _parsing_type(
        data_type, decimals=VariantType(), elements=VariantType()
    )

    def extract_document(envelope: Column) -> Column:
        document = _convert_to_declared_type(
            envelope[_DOCS_FIELD][0], fast_type, data_type, rebuild=True
        )
        # An error may be a type mismatch or invalid syntax. Only rows with errors are reparsed.
        is_valid = envelope["error"].isNull()
        if fallback_type != fast_type:
            is_intact = is_valid | _collections_intact(
                envelope[_DOCS_FIELD][0], fast_type
            )
            reparsed = F.from_json(text, fallback_type, STRICT_OPTIONS)
            fallback = _let(
                reparsed,
                lambda x: _convert_to_declared_type(x, fallback_type, data_type),
            )
            document = F.when(is_intact, document).otherwise(fallback)
        return F.when(
            _is_single_document(envelope) & (is_valid | _is_well_formed(text)), document
        )

    return _let(_parse_framed(text, fast_type), extract_document)


def matches_schema(text: Column, data_type: DataType) -> Column:
    """Return whether `text` is one well-formed JSON document matching `data_type`. Never null."""

    def is_valid(envelope: Column) -> Column:
        is_present = F.get(envelope[_DOCS_FIELD], 0).isNotNull()
        return (
            _is_single_document(envelope) & envelope["error"].isNull() & is_present
        ).eqNullSafe(True)

    # Parsing as decimal detects overflow; parsing as double rejects quoted numbers.
    schemas = dict.fromkeys(
        [data_type, _parsing_type(data_type, decimals=DoubleType())]
    )
    return reduce(
        operator.and_,
        (_let(_parse_framed(text, schema), is_valid) for schema in schemas),
    )


def object_fields(text: Column) -> Column:
    """Return a JSON object's top-level fields as a map of strings, or null for other input."""
    return parse_strict(text, MapType(StringType(), StringType()))


def array_elements(text: Column) -> Column:
    """Return each element of a JSON array as JSON text, or null for other input."""

    def as_json(raw: Column, variant: Column) -> Column:
        return F.when(json_type(variant) == "string", F.to_json(variant)).otherwise(raw)

    # Parsing as strings preserves field order but unquotes string elements, so a string containing
    # JSON could be mistaken for an object. The variants identify which elements to quote again.
    return F.zip_with(
        parse_strict(text, ArrayType(StringType())),
        F.from_json(text, "ARRAY<VARIANT>"),
        as_json,
    )


def record_count(text: Column) -> Column:
    """Return the length of a JSON array, 1 for an object, or null for other input."""
    array_length = F.array_size(parse_strict(text, ArrayType(StringType())))
    return F.coalesce(array_length, F.when(object_fields(text).isNotNull(), 1)).cast(
        "long"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    kind = variant_kind(value)
    return F.when(kind.isin("integer", "fraction"), "number").otherwise(kind)


def variant_kind(value: Column) -> Column:
    """Like `json_type`, but classify numbers as "integer" or "fraction"."""
    kinds = {
        "STR": "string",
        "BIG": "integer",
        "DEC": "fraction",
        "DOU": "fraction",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    kind_by_prefix = F.create_map(
        *(F.lit(item) for pair in kinds.items() for item in pair)
    )
    return kind_by_prefix[F.left(F.schema_of_variant(value), F.lit(3))]


def encode_object(*columns: Column | str) -> Column:
    """Serialize the columns as a UTF-8 JSON object, omitting null fields."""
    options = {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*columns), options).cast("binary")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` in a lambda so it is evaluated once, however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _parse_framed(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField(_END_MARKER, StringType())])
    end_marker = (
        f'["{_END_MARKER}"]'
        if isinstance(data_type, ArrayType)
        else f'{{"{_END_MARKER}":"{_END_MARKER}"}}'
    )
    schema = (
        StructType().add(_DOCS_FIELD, ArrayType(data_type)).add("error", StringType())
    )
    envelope = F.concat(F.lit(f'{{"{_DOCS_FIELD}":['), text, F.lit(f",{end_marker}]}}"))
    return F.from_json(
        envelope, schema, STRICT_OPTIONS | {"columnNameOfCorruptRecord": "error"}
    )


def _is_single_document(envelope: Column) -> Column:
    return (F.array_size(envelope[_DOCS_FIELD]) == 2) & F.get(
        envelope[_DOCS_FIELD], 1
    ).cast("string").contains(_END_MARKER)


def _is_well_formed(text: Column) -> Column:
    envelope = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    elements = F.from_json(envelope, ArrayType(StringType()), STRICT_OPTIONS)
    return F.get(elements, 1) == _END_MARKER


def _parsing_type(
    declared_type: DataType, decimals: DataType, elements: DataType | None = None
) -> DataType:
    """Substitute `decimals` for decimal types and `elements` for non-permissive element types."""

    def resolve_element_type(element_type: DataType) -> DataType:
        should_replace = elements is not None and element_type not in _PERMISSIVE_TYPES
        return elements if should_replace else _parsing_type(element_type, decimals)

    match declared_type:
        case StructType():
            types = (
                _parsing_type(field.dataType, decimals, elements)
                for field in declared_type
            )
            return StructType(list(map(StructField, declared_type.names, types)))
        case ArrayType():
            return ArrayType(resolve_element_type(declared_type.elementType))
        case MapType():
            return MapType(
                declared_type.keyType, resolve_element_type(declared_type.valueType)
            )
    return decimals if isinstance(declared_type, DecimalType) else declared_type


def _collections_intact(value: Column, parsed_type: DataType) -> Column:
    """Return true if no array or map in `value` could have lost data to a type mismatch."""
    match parsed_type:
        case StructType():
            nested = (
                f
                for f in parsed_type
                if isinstance(f.dataType, StructType | ArrayType | MapType)
            )
            checks = [
                _collections_intact(value[field.name], field.dataType)
                for field in nested
            ]
            return value.isNull() | reduce(operator.and_, checks, F.lit(True))
        case ArrayType() if parsed_type.elementType not in _PERMISSIVE_TYPES:
            all_intact = F.forall(
                value, lambda x: _collections_intact(x, parsed_type.elementType)
            )
            return value.isNotNull() & all_intact
    return F.lit(
        not isinstance(parsed_type, MapType)
        or parsed_type.valueType in _PERMISSIVE_TYPES
    )


def _convert_to_declared_type(
    value: Column, parsed_type: DataType, declared_type: DataType, rebuild: bool = False
) -> Column:
    """Convert a parsed value to `declared_type`. Set `rebuild` to drop extra struct fields."""
    match parsed_type:
        case StructType() if rebuild or parsed_type != declared_type:
            fields = (
                _convert_to_declared_type(
                    value[source.name], source.dataType, target.dataType
                ).alias(source.name)
                for source, target in zip(parsed_type, declared_type)
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case _ if parsed_type == declared_type:
            return value
        case ArrayType():
            types = parsed_type.elementType, declared_type.elementType
            return F.transform(
                value, lambda element: _convert_to_declared_type(element, *types)
            )
        case MapType():
            types = parsed_type.valueType, declared_type.valueType
            return F.transform_values(
                value, lambda _, element: _convert_to_declared_type(element, *types)
            )
    return _from_variant(value, declared_type)


def _from_variant(value: Column, declared_type: DataType) -> Column:
    """Convert a variant without a cast's string-to-number or number-to-boolean coercion."""
    match declared_type:
        case StructType():
            shallow_type = StructType(
                [StructField(name, VariantType()) for name in declared_type.names]
            )
        case ArrayType():
            shallow_type = ArrayType(VariantType())
        case MapType():
            shallow_type = MapType(declared_type.keyType, VariantType())
        case IntegralType():
            return F.when(
                F.schema_of_variant(value) == "BIGINT", value.try_cast(declared_type)
            )
        case FractionalType():
            is_number = F.left(F.schema_of_variant(value), F.lit(3)).isin(
                "BIG", "DEC", "DOU"
            )
            return F.when(is_number, value.try_cast(declared_type))
        case BooleanType():
            return F.when(
                F.schema_of_variant(value) == "BOOLEAN", value.try_cast(declared_type)
            )
        case StringType():
            return value.try_cast(declared_type)
        case _:
            text = F.to_json(F.struct(value.alias("value")))
            return F.from_json(
                text, StructType().add("value", declared_type), STRICT_OPTIONS
            )["value"]
    return _let(
        value.try_cast(shallow_type),
        lambda x: _convert_to_declared_type(x, shallow_type, declared_type),
    )
