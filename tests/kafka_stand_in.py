"""A fake data source with the Kafka connector's options and schema, for testing without a broker.

The bootstrap servers option is a directory, and each topic is a file in it with one message
per line.
"""

import sys
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)


def register_fake_kafka(spark):
    """Register the fake Kafka data source and return its format name."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return (
            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
            "timestamp TIMESTAMP, timestampType INT"
        )

    def streamReader(self, schema):
        return _Consumer(self._log("subscribe"))

    def writer(self, schema, overwrite):
        return _Producer(self._log("topic"))

    def _log(self, topic_option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[topic_option])


class _Consumer(DataSourceStreamReader):
    def __init__(self, log_path):
        self._log = log_path

    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": len(self._log.read_bytes().splitlines())}

    def partitions(self, start, end):
        return [InputPartition(range(start["next"], end["next"]))]

    def read(self, partition):
        messages = self._log.read_bytes().splitlines()
        for offset in partition.value:
            yield None, messages[offset], self._log.name, 0, offset, None, 1


class _Producer(DataSourceWriter):
    def __init__(self, log_path):
        self._log = log_path

    def write(self, iterator):
        with self._log.open("ab") as log_file:
            log_file.writelines(bytes(row.value) + b"\n" for row in iterator)
        return WriterCommitMessage()
