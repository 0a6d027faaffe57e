"""Command-line interface. Each command runs one scheduled task and exits with 1 on failure."""

from __future__ import annotations

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from lakelayers.errors import LakeError, StaleLayerError
from lakelayers.filesystem import Location
from lakelayers.ingestion.manifests import (
    read_manifest_files,
    read_manifest,
    validate_manifests,
)
from lakelayers.ingestion.runs import Ingestion
from lakelayers.ingestion.transports import (
    DEFAULT_TIMEOUT_SECONDS,
    OK,
    HttpTransport,
    RecordedTransport,
    Transport,
)
from lakelayers.lake import Lake
from lakelayers.plans.batch import backfill
from lakelayers.plans.definitions import Definitions
from lakelayers.plans.product import LAYERS, Product
from lakelayers.plans.stages import ProductPlan
from lakelayers.scratch import materialize, temporary_scratch
from lakelayers.session import create_session
from lakelayers.sources.kafka import KafkaBroker, SaslPlain
from lakelayers.sources.topics import Broker, FileBroker
from lakelayers.streaming.folder import refresh_folder
from lakelayers.streaming.refresh import run_step

# Credentials come from the environment, because arguments show up in process lists and job logs.
USERNAME_ENV_VAR = "LAKELAYERS_KAFKA_USERNAME"
PASSWORD_ENV_VAR = "LAKELAYERS_KAFKA_PASSWORD"

Command = Callable[[SparkSession, Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = create_session(f"lakelayers {options.command}")
    try:
        with temporary_scratch():
            return 0 if options.run(spark, options) else 1
    except LakeError as error:
        hint = "; refresh with --rebuild" if isinstance(error, StaleLayerError) else ""
        print(f"error: {error}{hint}", file=sys.stderr)
        return 1


def _check(spark: SparkSession, options: Namespace) -> bool:
    """Validate a product definition and print its table schemas without writing any tables."""
    plan = ProductPlan(_load_product(options), _lake(spark, options))
    stages = plan.stages(plan.layers)
    if not plan.product.source.snapshot:
        plan.check_streamable()
    for stage in stages:
        print(f"{stage.table.name}: {stage.schema.simpleString()}")
    return True


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """Refresh a product's tables with new source data."""
    step_args = options.definitions, options.product, options.step
    for batch in run_step(
        _lake(spark, options), *step_args, options.rebuild, options.rebuild_from
    ):
        metrics = f"read {batch.rows_read}, wrote {batch.rows_written}"
        print(f"{batch.table_name}, batch {batch.batch_id}: {metrics}")
    return True


def _refresh_all(spark: SparkSession, options: Namespace) -> bool:
    """Refresh every product in a directory. A failed product does not stop the others."""
    lake = _lake(spark, options)
    results = refresh_folder(
        Definitions.from_folder(options.definitions), lambda _: lake
    )
    for result in results:
        print(
            ": ".join(filter(None, (result.file_name, result.status, result.problem)))
        )
    return all(result.status == "ok" for result in results)


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Overwrite a product's tables by reprocessing its entire source in one batch run."""
    backfill(_load_product(options), _lake(spark, options))
    return True


def _publish(spark: SparkSession, options: Namespace) -> bool:
    """Publish each row of a table to a topic as a JSON message."""
    lake = _lake(spark, options)
    table = lake.input_table(options.table)
    if not table.exists():
        raise LakeError(f"there is no table {options.table}")
    lake.topic(options.topic).publish(table.read())
    return True


def _ingest(spark: SparkSession, options: Namespace) -> bool:
    """Fetch the endpoints in a manifest and write the responses to the landing zone."""
    lake = Lake(spark, options.lake)
    manifest = Location(spark, options.manifest)
    ingestion = Ingestion(
        _create_transport(spark, options),
        lake.landing_zone(options.dated, options.packed, options.direct),
        lake.status_table(manifest.name),
        options.retries,
        options.follow_pages,
    )
    if options.restart:
        ingestion.restart(options.date)
    else:
        ingestion.run(read_manifest(manifest), options.date)
    status_df = ingestion.status_table.read_partition(options.date)
    status_counts = dict(status_df.groupBy("status").count().collect())
    for status, count in sorted(status_counts.items()):
        print(f"{status}: {count}")
    return set(status_counts) <= {OK}


def _validate(spark: SparkSession, options: Namespace) -> bool:
    """Report validation errors for the manifests in a directory tree."""
    errors_df = materialize(
        validate_manifests(read_manifest_files(Location(spark, options.manifests)))
    )
    if options.report:
        errors_df.write.parquet(options.report)
    preview = errors_df.orderBy(*errors_df.columns).head(options.show)
    total = errors_df.count()
    for file_path, entry_pos, message in preview:
        print(f"{file_path}, entry {entry_pos}: {message}")
    if total > len(preview):
        print(f"and {total - len(preview)} more")
    return not total


def _load_product(options: Namespace) -> Product:
    return Definitions.from_folder(options.definitions).product(options.product)


def _lake(spark: SparkSession, options: Namespace) -> Lake:
    file_options = (
        {"maxBytesPerTrigger": options.max_batch_bytes}
        if options.max_batch_bytes
        else {}
    )
    broker = _create_broker(options, file_options)
    external_tables = dict(options.external_table)
    return Lake(
        spark, options.lake, broker, options.catalog, external_tables, file_options
    )


def _create_broker(options: Namespace, file_options: dict[str, str]) -> Broker | None:
    if options.kafka:
        username = os.environ.get(USERNAME_ENV_VAR)
        password = os.environ.get(PASSWORD_ENV_VAR)
        if bool(username) != bool(password):
            raise LakeError(
                f"set both {USERNAME_ENV_VAR} and {PASSWORD_ENV_VAR}, or neither"
            )
        credentials = SaslPlain(username, password) if username else None
        return KafkaBroker(options.kafka, credentials, dict(options.kafka_option))
    return (
        FileBroker(options.topic_folder, file_options) if options.topic_folder else None
    )


def _create_transport(spark: SparkSession, options: Namespace) -> Transport:
    if options.recording:
        return RecordedTransport.of(
            spark.read.parquet(options.recording), options.timeout
        )
    delays = options.request_interval, options.retry_pause
    return HttpTransport(options.timeout, *delays, options.parallel_requests)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakelayers", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command, **positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    definition_args = {"definitions": "folder of definition files"}
    product_args = definition_args | {"product": "name of the product, and of its file"}
    _add_lake_options(add_command("check", _check, **product_args))
    refresh = add_command("refresh", _refresh, **product_args)
    refresh.add_argument("--step", choices=LAYERS, help="run only this layer")
    refresh.add_argument(
        "--rebuild", action="store_true", help="start stale layers over"
    )
    refresh.add_argument(
        "--rebuild-from", choices=LAYERS, help="start over here, stale or not"
    )
    _add_lake_options(refresh)
    _add_lake_options(add_command("refresh-all", _refresh_all, **definition_args))
    _add_lake_options(add_command("backfill", _backfill, **product_args))
    _add_lake_options(
        add_command("publish", _publish, table="table to read", topic="topic to write")
    )
    _add_ingest_options(
        add_command("ingest", _ingest, manifest="manifest file, or a folder of them")
    )
    validate = add_command(
        "validate", _validate, manifests="manifest file, or a folder tree of them"
    )
    validate.add_argument(
        "--report", metavar="PATH", help="write all problems here, as Parquet"
    )
    validate.add_argument(
        "--show", type=int, default=100, help="how many problems to print"
    )
    return parser


def _add_lake_options(parser: ArgumentParser) -> None:
    add_option = parser.add_argument
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    add_option("--lake", required=True, help="shared folder for tables and checkpoints")
    broker_group = parser.add_mutually_exclusive_group()
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the topics"
    )
    broker_group.add_argument(
        "--topic-folder", help="folder of topics recorded as Parquet"
    )
    add_option(
        "--kafka-option",
        metavar=("KEY", "VALUE"),
        help="passed to the connector",
        **pair_kwargs,
    )
    add_option(
        "--catalog", metavar="FORMAT", help="keep tables in the catalog, in this format"
    )
    add_option(
        "--external-table",
        metavar=("NAME", "PATH"),
        help="Parquet that others write",
        **pair_kwargs,
    )
    add_option(
        "--max-batch-bytes", metavar="BYTES", help="bound each batch that reads files"
    )


def _add_ingest_options(parser: ArgumentParser) -> None:
    add_option = parser.add_argument
    today = datetime.now(UTC).date()
    add_option(
        "--lake", required=True, help="shared folder for landed files and statuses"
    )
    add_option(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="run date; by default today, UTC",
    )
    add_option(
        "--dated",
        action="store_true",
        help="keep each date, rather than replace the last",
    )
    add_option("--packed", action="store_true", help="let destinations share files")
    add_option(
        "--direct",
        action="store_true",
        help="let the tasks create the folders on a mount",
    )
    add_option(
        "--restart", action="store_true", help="request only what failed on that date"
    )
    add_option("--follow-pages", action="store_true", help="land whole listings")
    add_option(
        "--retries", type=int, default=0, help="further attempts per failed request"
    )
    add_option(
        "--timeout",
        type=float,
        default=DEFAULT_TIMEOUT_SECONDS,
        help="seconds per response",
    )
    interval = HttpTransport.request_interval_seconds
    delay = HttpTransport.retry_pause_seconds
    add_option(
        "--request-interval",
        type=float,
        default=interval,
        help="seconds between requests",
    )
    add_option(
        "--retry-pause",
        type=float,
        default=delay,
        help="seconds before a further attempt",
    )
    add_option("--parallel-requests", type=int, help="by default one per core")
    add_option(
        "--recording", help="answer from recorded responses, rather than over HTTP"
    )
