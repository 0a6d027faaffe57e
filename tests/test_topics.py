"""Tests for topic publishing and Kafka connections. All credentials are dummy values."""

import json
from pathlib import Path

from lakelayers import KafkaBroker, Lake, SaslPlain, refresh
from lakelayers.operators.decode import decode_messages
from lakelayers.sources.topics import MESSAGE_SCHEMA
from tests.kafka_stand_in import register_fake_kafka
from tests.samples import at, make_fares_product, make_trip
from tests.support import get_file_mtimes, collect_sorted_rows


def test_published_messages_have_no_key_omit_nulls_and_round_trip(spark, lake):
    input_df = spark.createDataFrame(
        [
            ('a "b"\n😀', 1e-7, at("10:00:00.000001")),
            (None, 0.1, None),
            (None, None, None),
        ],
        "text STRING, amount DOUBLE, moment TIMESTAMP",
    )
    topic = lake.topic("out")
    topic.publish(input_df)
    messages = topic.read().collect()
    assert {message.msg_key for message in messages} == {None}
    assert sorted(len(json.loads(message.msg_value)) for message in messages) == [
        0,
        1,
        3,
    ]
    assert collect_sorted_rows(
        decode_messages(topic.read(), input_df.schema)
    ) == collect_sorted_rows(input_df)


def test_repeated_publishes_assign_unique_offsets_per_partition(spark, lake):
    topic = lake.topic("out")
    for num_partitions in (3, 2):
        topic.publish(spark.range(10, numPartitions=num_partitions))
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 20


def test_read_options_use_earliest_offsets_and_sasl_ssl(spark):
    credentials = SaslPlain("reader", 'made"up\\')
    broker = KafkaBroker(
        "broker.example:9093", credentials, {"maxOffsetsPerTrigger": "5"}
    )
    options = broker.topic(spark, "trips").read_options()
    expected = {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert expected.items() <= options.items()
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="made\"up\\";'
    )


def test_broker_and_topic_string_representations_omit_secrets(spark):
    options = {"kafka.ssl.key.password": "made-up"}
    broker = KafkaBroker("broker.example:9093", SaslPlain("reader", "made-up"), options)
    topic = broker.topic(spark, "trips")
    assert "made-up" not in f"{broker} {topic} {topic.identity()}"


def test_bronze_ingestion_resumes_via_connector_without_persisting_secrets(
    spark, tmp_path
):
    connector = register_fake_kafka(spark)
    broker = KafkaBroker(
        str(tmp_path), SaslPlain("reader", "made-up"), connector=connector
    )
    lake = Lake(spark, str(tmp_path / "lake"), broker)
    topic = lake.topic("trips")
    product = make_fares_product(bronze={"keep_envelope": True})
    assert topic.read_stream().schema == MESSAGE_SCHEMA
    for vendor in "ab":
        topic.publish(
            spark.createDataFrame([make_trip(vendor, "10:00", 1)]).coalesce(1)
        )
        refresh(product, lake, ["bronze"])
    bronze_df = (
        lake.table("bronze.trips").read().select("topic", "msg_offset", "vendor")
    )
    assert collect_sorted_rows(bronze_df) == [("trips", 0, "a"), ("trips", 1, "b")]
    assert not any(
        b"made-up" in Path(lake.root, name).read_bytes()
        for name in get_file_mtimes(lake.root)
    )
