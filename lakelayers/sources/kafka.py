"""Kafka topics. Spark's `spark-sql-kafka-0-10` connector must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakelayers.functions.json import encode_object
from lakelayers.sources.topics import MESSAGE_SCHEMA

# Without a record limit, a single task reads an entire topic partition regardless of its size.
_READ_DEFAULTS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}

# Maps message columns to the connector's column names.
_CONNECTOR_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "arrived_at": "timestamp",
    "time_type": "timestampType",
}


@dataclass(frozen=True)
class SaslPlain:
    """SASL/PLAIN credentials, sent over TLS. Set `login_module` on platforms that shade Kafka."""

    username: str
    password: str = field(repr=False)
    login_module: str = "org.apache.kafka.common.security.plain.PlainLoginModule"

    def options(self) -> dict[str, str]:
        # Spark redacts the JAAS config in plans and logs because its value contains "password".
        credentials = f"username={_quote_jaas_string(self.username)} password={_quote_jaas_string(self.password)}"
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{self.login_module} required {credentials};",
        }


@dataclass(frozen=True)
class KafkaBroker:
    """Connection settings for a Kafka cluster.

    Attributes:
        options: Passed through to the connector; `maxOffsetsPerTrigger` limits the batch size.
        connector: The name of the Spark data source used to connect to the cluster.
    """

    servers: str
    credentials: SaslPlain | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def topic(self, spark: SparkSession, name: str) -> KafkaTopic:
        auth_options = self.credentials.options() if self.credentials else {}
        options = {
            "kafka.bootstrap.servers": self.servers,
            **auth_options,
            **self.options,
        }
        return KafkaTopic(spark, name, self.connector, options)


class KafkaTopic:
    """A topic on a `KafkaBroker`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        connector: str,
        connection_options: Mapping[str, str],
    ):
        self.name = name
        self._spark = spark
        self._connector = connector
        self._connection = dict(connection_options)

    def identity(self) -> str:
        return f"topic {self.name}"

    def exists(self) -> bool:
        """Always return True. The connector checks with the broker when the stream starts."""
        return True

    def schema(self) -> StructType:
        return MESSAGE_SCHEMA

    def read(self) -> DataFrame:
        return self._subscribe(self._spark.read)

    def read_stream(self) -> DataFrame:
        return self._subscribe(self._spark.readStream)

    def publish(self, df: DataFrame) -> None:
        """Publish rows as JSON with at-least-once delivery: a retried task resends its messages."""
        writer = df.select(encode_object("*").alias("value")).write.format(
            self._connector
        )
        writer.options(**self._connection, topic=self.name).mode("append").save()

    def read_options(self) -> dict[str, str]:
        """Return the connector options for subscribing to the topic, including credentials."""
        return _READ_DEFAULTS | self._connection | {"subscribe": self.name}

    def _subscribe(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = reader.format(self._connector).options(**self.read_options()).load()
        return df.select(
            *(F.col(source).alias(name) for name, source in _CONNECTOR_COLUMNS.items())
        )


def _quote_jaas_string(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
