"""Turn raw JSON from topics and REST endpoints into incrementally updated analytics tables."""

from lakelayers.errors import (
    DefinitionError,
    LakeError,
    LostTableError,
    ManifestError,
    ProductNotFoundError,
    SchemaChangeError,
    StaleLayerError,
)
from lakelayers.filesystem import Location
from lakelayers.ingestion.manifests import read_manifest
from lakelayers.ingestion.runs import Ingestion
from lakelayers.ingestion.transports import HttpTransport, RecordedTransport
from lakelayers.lake import Lake
from lakelayers.plans.batch import backfill, compare_gold, evaluate
from lakelayers.plans.definitions import Definitions
from lakelayers.session import create_session
from lakelayers.sources.kafka import KafkaBroker, SaslPlain
from lakelayers.sources.topics import FileBroker
from lakelayers.streaming.folder import refresh_folder
from lakelayers.streaming.progress import LayerFailedError
from lakelayers.streaming.refresh import refresh, refresh_together, run_step

__all__ = [
    "DefinitionError",
    "Definitions",
    "FileBroker",
    "HttpTransport",
    "Ingestion",
    "KafkaBroker",
    "Lake",
    "LakeError",
    "LayerFailedError",
    "Location",
    "LostTableError",
    "ManifestError",
    "ProductNotFoundError",
    "RecordedTransport",
    "SaslPlain",
    "SchemaChangeError",
    "StaleLayerError",
    "backfill",
    "compare_gold",
    "create_session",
    "evaluate",
    "read_manifest",
    "refresh",
    "refresh_folder",
    "refresh_together",
    "run_step",
]
