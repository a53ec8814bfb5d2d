"""Tests for FolderTopic and KafkaTopic, using a fake Kafka connector."""

import json
import os

import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from tallybrook.plans.live import jobs
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.topics import FolderTopic, KafkaTopic, StartPosition, open_topic
from tests import stand_in_broker
from tests.support import (
    add_csv_file,
    assert_rows_equal,
    uncommit_last_batch,
    create_df,
)


def values(spark, *payloads):
    return create_df(
        spark, [(payload.encode(),) for payload in payloads], "value binary"
    )


def read_recorded_options(directory):
    return json.loads((directory / "options.json").read_text())


def read_sent_rows(directory):
    return [
        row for path in directory.glob("sent-*") for row in json.loads(path.read_text())
    ]


@pytest.fixture(scope="module")
def connector(spark):
    cloudpickle.register_pickle_by_value(stand_in_broker)
    spark.dataSource.register(stand_in_broker.FakeBroker)
    return stand_in_broker.FakeBroker.name()


@pytest.fixture
def broker(spark, tmp_path, connector):
    return KafkaTopic(
        spark, "broker.example:9092", "records", {"notes": str(tmp_path)}, connector
    )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    assert open_topic(spark, "kafka://a:1,b:2/feed") == KafkaTopic(
        spark, "a:1,b:2", "feed"
    )
    assert open_topic(spark, "hdfs:///feeds/x") == FolderTopic(spark, "hdfs:///feeds/x")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://a:1")


def test_subscribe_to_missing_folder_raises(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderTopic(spark, str(tmp_path / "mistyped")).subscribe(output)


def test_folder_publish_is_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(values(spark, "a", "a"), "first")
    topic.publish(values(spark, "a", "a"), "first")
    with pytest.raises(Exception, match="cut off"):
        topic.publish(
            values(spark, "b").filter(raise_error("cut off").isNull()), "second"
        )
    topic.publish(values(spark, "c"), "second")
    assert_rows_equal(topic.read().select("value"), [(b"a",), (b"a",), (b"c",)])


@pytest.mark.parametrize("earlier", [0, 1])
def test_subscribe_from_latest_reads_only_messages_published_after_first_start(
    spark, tmp_path, output, earlier
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def consume_countries():
        return jobs.stream_report(topic, output, start=StartPosition.LATEST).select(
            "country"
        )

    topic.create()
    if earlier:
        topic.publish(values(spark, '{"country": "before"}'), "first")
    assert_rows_equal(consume_countries(), [])
    topic.publish(values(spark, '{"country": "while stopped"}'), "second")
    for file in (tmp_path / "topic/second").iterdir():
        os.utime(file, (1e9, 1e9))
    assert_rows_equal(consume_countries(), [("while stopped",)])


def test_resume_with_latest_start_position_does_not_skip_messages(
    spark, tmp_path, output
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for start in StartPosition:
        topic.publish(values(spark, json.dumps({"country": start})), start)
        rates_df = jobs.stream_report(topic, output, start=start)
    assert_rows_equal(rates_df.select("country"), [("earliest",), ("latest",)])


def test_published_messages_have_shard_and_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for delivery_id in "ab":
        topic.publish(
            values(spark, *delivery_id * 4).coalesce(1).repartition(2), delivery_id
        )
    messages = (
        topic.read()
        .select("shard", "shard_offset", "value")
        .dropna()
        .distinct()
        .collect()
    )
    assert b"".join(value for _, _, value in sorted(messages)) == b"aabbaabb"


def test_batch_republished_to_kafka_is_deduplicated(spark, broker, tmp_path, output):
    add_csv_file(tmp_path / "inbox", "header", *["A,2009,male,75+ years,1,100"] * 2)
    csv_source = CsvFolder(spark, str(tmp_path / "inbox"))
    jobs.csv_to_live_rate(csv_source, broker, output)
    uncommit_last_batch(f"{output}/publisher")
    rates_df = jobs.csv_to_live_rate(csv_source, broker, output)

    assert len(read_sent_rows(tmp_path)) == 4
    assert_rows_equal(rates_df, [("A", 2.0, 200.0, 1.0)])


def test_stream_report_consumes_from_kafka(broker, tmp_path):
    rates_df = jobs.stream_report(broker, str(tmp_path / "rates"))
    assert_rows_equal(rates_df, [("A", 4.0, 200.0, 2.0), (None, None, None, None)])
    expected_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "records",
    }
    assert expected_options.items() <= read_recorded_options(tmp_path).items()
    assert_rows_equal(
        jobs.stream_report(broker, str(tmp_path / "late"), start=StartPosition.LATEST),
        [],
    )


def test_kafka_records_are_mapped_to_common_message_schema(broker):
    messages_df = broker.read()
    sent_at = stand_in_broker.SENT_AT.replace(tzinfo=None)
    assert dict(messages_df.dtypes) == schemas.MESSAGES
    assert_rows_equal(
        messages_df.drop("value"),
        [
            (0, 0, 0, sent_at, sent_at),
            (2**48, 1, 0, sent_at, sent_at),
            (2**48 + 1, 1, 1, sent_at, sent_at),
        ],
    )


def test_kafka_publish_drops_key_and_uses_acks_all(spark, broker, tmp_path):
    broker.publish(values(spark, "a").withColumn("key", lit(b"dropped")), "first")
    (sent_row,) = read_sent_rows(tmp_path)
    assert sent_row.keys() == {"value", "headers"} and sent_row["value"] == "a"
    assert {"topic": "records", "kafka.acks": "all"}.items() <= read_recorded_options(
        tmp_path
    ).items()
