"""Tables in the session's catalog. Upserts require MERGE support, as in Delta Lake."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from lakelayers.errors import LakeError
from lakelayers.functions.schemas import as_nullable, quoted
from lakelayers.session import cached
from lakelayers.tables.base import (
    GENERATION_PROPERTY,
    PARTITION_BY_PROPERTY,
    PARTITION_COLUMN,
    Table,
)


class CatalogTable(Table):
    """A catalog table that relies on its table format for atomic commits."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str,
        stream_options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self._spark = spark
        self._sql_name = ".".join(map(quoted, name.split(".")))
        self._format = table_format
        self._stream_options = dict(stream_options or {})

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._sql_name)

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def schema(self) -> StructType:
        return as_nullable(
            self._spark.table(self._sql_name).drop(PARTITION_COLUMN).schema
        )

    def properties(self) -> dict[str, str]:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}").collect())

    def read(self) -> DataFrame:
        return self._stored().drop(PARTITION_COLUMN)

    def alter(self, schema: StructType, properties: Mapping[str, str]) -> None:
        if added_columns := ", ".join(_find_added_columns(self.schema(), schema)):
            self._spark.sql(
                f"ALTER TABLE {self._sql_name} ADD COLUMNS ({added_columns})"
            )
        for key, value in properties.items():
            statement = (
                f"ALTER TABLE {self._sql_name} SET TBLPROPERTIES (:key = :value)"
            )
            self._spark.sql(statement, {"key": key, "value": value})

    def start_append(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format(self._format).toTable(self._sql_name)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        view = f"changes_{uuid.uuid4().hex}"
        df.withColumn(PARTITION_COLUMN, F.expr(self._partition_by())).createTempView(
            view
        )
        try:
            with cached(df):
                df.sparkSession.sql(
                    self.upsert_statement(view, keys, self._partitions_of(df))
                )
        finally:
            df.sparkSession.catalog.dropTempView(view)

    def upsert_statement(
        self, view: str, keys: Sequence[str], partitions: Sequence[str] = ()
    ) -> str:
        """Build the SQL that upserts `view`, pruning the target to `partitions` if provided."""
        if not keys:
            return f"INSERT OVERWRITE {self._sql_name} BY NAME SELECT * FROM {view}"
        partition_filters = [f"target.{self._is_in(partitions)}"] if partitions else []
        key_conditions = [f"target.{key} <=> source.{key}" for key in map(quoted, keys)]
        return (
            f"MERGE INTO {self._sql_name} AS target USING {view} AS source "
            f"ON {' AND '.join([*partition_filters, *key_conditions])} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )

    def _stored(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._sql_name)
        return self._spark.table(self._sql_name)

    def _read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        return self._stored().where(self._is_in(partitions)).drop(PARTITION_COLUMN)

    def _is_in(self, partitions: Sequence[str]) -> str:
        """Build an IN predicate directly on the partition column, so any format can prune by it."""
        data_type = self._spark.table(self._sql_name).schema[PARTITION_COLUMN].dataType
        values = (
            f"CAST('{value}' AS {data_type.simpleString()})"
            for value in sorted(partitions)
        )
        return f"{PARTITION_COLUMN} IN ({', '.join(values) or 'NULL'})"

    def _read_stream(self) -> DataFrame:
        return self._spark.readStream.options(**self._stream_options).table(
            self._sql_name
        )

    def _create(
        self, schema: StructType, properties: Mapping[str, str], df: DataFrame | None
    ) -> None:
        if df is None:
            df = self._spark.createDataFrame([], as_nullable(schema))
        writer = df.writeTo(self._sql_name)
        if partition_by := properties.get(PARTITION_BY_PROPERTY):
            output_df = df.withColumn(PARTITION_COLUMN, F.expr(partition_by))
            writer = output_df.writeTo(self._sql_name).partitionedBy(
                F.col(PARTITION_COLUMN)
            )
        writer = writer.using(self._format)
        for key, value in properties.items():
            writer = writer.tableProperty(key, value)
        if not self.exists():
            writer.create()
        elif GENERATION_PROPERTY in self.properties():
            writer.replace()
        else:
            raise LakeError(
                f"refusing to replace {self.name}, which this library did not create"
            )


def _find_added_columns(
    current_type: DataType, new_type: DataType, prefix: str = ""
) -> Iterator[str]:
    """Yield the ADD COLUMNS DDL for each field added in `new_type`, including nested fields."""
    match new_type:
        case StructType():
            for field in new_type:
                if field.name in current_type.names:
                    nested_prefix = f"{prefix}{quoted(field.name)}."
                    yield from _find_added_columns(
                        current_type[field.name].dataType, field.dataType, nested_prefix
                    )
                else:
                    yield prefix + StructType(
                        [StructField(field.name, field.dataType)]
                    ).toDDL()
        case ArrayType():
            yield from _find_added_columns(
                current_type.elementType, new_type.elementType, f"{prefix}element."
            )
        case MapType():
            yield from _find_added_columns(
                current_type.valueType, new_type.valueType, f"{prefix}value."
            )
