"""Streaming sinks that append or upsert into a table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakelayers.filesystem import Location
from lakelayers.plans.followers import DerivedTable
from lakelayers.session import cached, session_setting
from lakelayers.tables.base import Table

ROWS_WRITTEN = "rows_written"


def start_append(df: DataFrame, table: Table, checkpoint: Location) -> StreamingQuery:
    """Start a streaming query that appends each row to `table` exactly once."""
    return table.start_append(
        _create_available_now_writer(df, checkpoint).outputMode("append")
    )


def start_upsert(
    aggregated_df: DataFrame,
    table: Table,
    checkpoint: Location,
    keys: Sequence[str],
    derived_tables: Sequence[DerivedTable] = (),
) -> StreamingQuery:
    """Start a streaming query that upserts a streaming aggregate into `table`.

    Each micro-batch contains the cumulative values of the updated groups, so replaying it after a
    failure is idempotent. There is no watermark, so late data always updates its group.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution, but the jobs started here need it.
        aqe_context = session_setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        )
        with aqe_context, cached(batch_df) if derived_tables else nullcontext():
            table.upsert(batch_df, keys)
            for derived_table in derived_tables:
                derived_table.update(table, batch_df, batch_id)

    return (
        _create_available_now_writer(aggregated_df, checkpoint)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def _create_available_now_writer(
    df: DataFrame, checkpoint: Location
) -> DataStreamWriter:
    observed_df = df.observe(ROWS_WRITTEN, F.count(F.lit(1)))
    writer = observed_df.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.trigger(availableNow=True)
