from unittest import mock

import pytest

from martsmith.streaming.runner import StreamOptions, run_stream
from martsmith.streaming.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.building import (
    ts,
    row_multiset,
    force_last_batch_replay,
    make_df,
    fail_before_commit,
)

ARRIVAL = ts("2022-03-13 02:30:00.250")


@pytest.fixture
def topic(warehouse) -> FolderTopic:
    return FolderTopic(warehouse.path("topic"))


def make_messages_df(spark, *offsets):
    return make_df(
        spark, MESSAGE_SCHEMA, [(offset, ARRIVAL, '"é"') for offset in offsets]
    ).coalesce(1)


def copy(topic, warehouse, name="copy", pace=StreamOptions(batch_bytes=1)):
    stream_df = topic.stream(warehouse.spark, pace)
    return run_stream(
        stream_df,
        lambda batch: batch.append_once("copy", batch.rows),
        warehouse,
        name,
        pace,
    )


def test_folder_topic_publish_is_atomic_and_idempotent(spark, topic):
    with fail_before_commit("topic"):
        topic.publish(make_messages_df(spark, 1, 2), "a")
    for _ in range(2):
        topic.publish(make_messages_df(spark, 1, 2), "a")
    assert row_multiset(topic.read(spark), "msg_offset") == row_multiset([(1,), (2,)])


def test_replayed_batch_is_appended_exactly_once(spark, topic, warehouse):
    for offset in (1, 2):
        topic.publish(make_messages_df(spark, offset), str(offset))
    copy(topic, warehouse)
    force_last_batch_replay(warehouse)
    topic.publish(make_messages_df(spark, 3), "3")
    copy(topic, warehouse)
    assert row_multiset(warehouse.read("copy"), "msg_offset") == row_multiset(
        [(1,), (2,), (3,)]
    )
    assert warehouse.table("copy").version == 3


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, topic, warehouse):
    topic.publish(make_messages_df(spark, 1), "1")
    copy(topic, warehouse, "first")
    copy(topic, warehouse, "second")
    assert warehouse.read("copy").count() == 2


def test_polling_stream_ingests_messages_as_they_arrive(spark, topic, warehouse):
    query = copy(topic, warehouse, pace=StreamOptions(every="100 milliseconds"))
    try:
        for offset in (1, 2):
            topic.publish(make_messages_df(spark, offset), str(offset))
            # Call twice: the first call may return after a trigger that started before the message was published.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.read("copy").count() == offset
    finally:
        query.stop()


def test_kafka_offset_and_timestamp_use_headers_with_broker_fallback(spark):
    records_df = to_kafka_records(
        make_messages_df(spark, 2**40).selectExpr("*", "'k' AS msg_key")
    )
    kafka_exprs = [
        "binary(value) AS value",
        "3 AS `partition`",
        "2L AS `offset`",
        "timestamp_seconds(60) AS `timestamp`",
    ]
    assert row_multiset(
        from_kafka_records(records_df.selectExpr(*kafka_exprs, "headers"))
    ) == row_multiset([(2**40, ARRIVAL, '"é"')])
    no_headers_df = records_df.selectExpr(
        *kafka_exprs, "if(false, headers, NULL) AS headers"
    )
    assert row_multiset(from_kafka_records(no_headers_df)) == row_multiset(
        [(2 * 2**16 + 3, ts("1970-01-01 00:01"), '"é"')]
    )


def test_kafka_topic_streams_from_earliest_offset_with_batch_limit():
    # The broker address is a placeholder.
    mock_spark = mock.Mock()
    kafka_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    KafkaTopic("orders", kafka_options).stream(
        mock_spark, StreamOptions(batch_messages=100)
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    mock_spark.readStream.format().options.assert_called_once_with(
        subscribe="orders",
        includeHeaders=True,
        startingOffsets="earliest",
        maxOffsetsPerTrigger=100,
        **kafka_options
    )
