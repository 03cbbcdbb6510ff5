"""Test Kafka jobs using a fake file-backed connector with Kafka's options and schema."""

import pickle
import struct
import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
)
from pyspark.sql.datasource import WriterCommitMessage as Written

from tests.support import KAFKA_SCHEMA, to_datetime, number_key, to_sorted_tuples
from wordtide import cli
from wordtide.jobs.publish import publish_pairs
from wordtide.sources.topics import CREATE_TIME, LOG_APPEND_TIME, KafkaTopic
from wordtide.streaming.landing import archive_table, archive_topic
from wordtide.streaming.run import StreamRun
from wordtide.streaming.running import publish_average_length, publish_longest_word
from wordtide.streaming.top_words import publish_top_words
from wordtide.streaming.wall_clock import stop_when_quiet


def process_all_and_stop(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.fixture(scope="module")
def connector(spark) -> str:
    """Register a fake connector that treats the bootstrap servers as a directory and emits one record per micro-batch.

    Records go round-robin to three partitions, two seconds apart. The ``stamped_by`` option sets the timestamp type.
    """
    kafka_schema = KAFKA_SCHEMA
    start_ts = to_datetime(0)

    def get_topic_dir(options, topic_option):
        return Path(options["kafka.bootstrap.servers"], options[topic_option])

    def read_records(options):
        messages = [
            msg
            for file in get_topic_dir(options, "subscribe").iterdir()
            for msg in pickle.loads(file.read_bytes())
        ]
        topic = options["subscribe"]
        timestamp_type = int(options.get("stamped_by", 0))
        return [
            (
                key,
                value,
                topic,
                i % 3,
                i // 3,
                start_ts + timedelta(seconds=2 * i),
                timestamp_type,
                headers,
            )
            for i, (key, value, headers) in enumerate(sorted(messages))
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(read_records(self.options))

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            if (
                self.options["startingOffsets"] != "earliest"
                or int(self.options["maxOffsetsPerTrigger"]) < 1
            ):
                raise ValueError(
                    "a stream must start at the earliest record and limit its batches"
                )
            return {"next": 0}

        def read(self, start):
            records = read_records(self.options)[start["next"] :][:1]
            return iter(records), {"next": start["next"] + len(records)}

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            messages = [
                (row["key"], row["value"], [tuple(header) for header in row["headers"]])
                for row in rows
            ]
            get_topic_dir(self.options, "topic").mkdir(exist_ok=True)
            temp_file = get_topic_dir(self.options, "topic").with_name(uuid.uuid4().hex)
            temp_file.write_bytes(pickle.dumps(messages))
            temp_file.rename(get_topic_dir(self.options, "topic") / temp_file.name)
            return Written()

    class StandInKafka(DataSource):
        def schema(self):
            return kafka_schema

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(StandInKafka)
    return StandInKafka.name()


@pytest.mark.parametrize(
    ("job", "values"),
    [
        (publish_longest_word, [b"there", b"there"]),
        (publish_average_length, [struct.pack(">d", 3.0), struct.pack(">d", 3.5)]),
    ],
)
def test_job_reads_source_topic_and_publishes_to_output_topic(
    spark, connector, tmp_path, job, values
):
    source, output = (
        KafkaTopic(str(tmp_path), name, connector=connector)
        for name in ("greetings", "results")
    )
    publish_pairs(spark, [(1, "hi there"), (2, "hi")], source)
    assert to_sorted_tuples(source.read(spark), "record_key", "topic") == [
        (number_key(key), "greetings") for key in (1, 2)
    ]

    process_all_and_stop(
        job(
            source.read_stream(spark),
            output,
            StreamRun(str(tmp_path / "checkpoint")),
            include_key=False,
        )
    )
    assert to_sorted_tuples(output.read(spark), "record_key", "record_value") == [
        (b"", value) for value in values
    ]


def test_publish_top_words_windows_by_log_append_time(spark, connector, tmp_path):
    source = KafkaTopic(
        str(tmp_path), "words", {"stamped_by": str(LOG_APPEND_TIME)}, connector
    )
    output = KafkaTopic(str(tmp_path), "top", connector=connector)
    publish_pairs(spark, list(enumerate(["a b", "a c", "a b", "next window"])), source)
    run = StreamRun(str(tmp_path / "checkpoint"), interval_seconds=0)
    process_all_and_stop(
        publish_top_words(
            source.read_stream(spark), output, run, k=2, include_key=False
        )
    )
    assert to_sorted_tuples(output.read(spark), "record_key", "record_value") == [
        (b"a", number_key(3)),
        (b"b", number_key(2)),
    ]


@pytest.mark.parametrize("stamped_by", [CREATE_TIME, LOG_APPEND_TIME])
def test_archive_deduplicates_redelivered_records(
    spark, connector, tmp_path, out, stamped_by
):
    source = KafkaTopic(
        str(tmp_path), "words", {"stamped_by": str(stamped_by)}, connector
    )
    publish_pairs(spark, [(1, "a"), (2, "a")], source)
    for delivery in ("first", "second"):
        process_all_and_stop(
            archive_topic(
                source.read_stream(spark),
                out,
                StreamRun(str(tmp_path / delivery), interval_seconds=0),
            )
        )
    assert to_sorted_tuples(
        archive_table(out).read(spark), "partition_id", "record_offset"
    ) == [(0, 0), (1, 0)]


def test_idle_topic_closes_last_window_by_default(
    spark, connector, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "KafkaTopic", partial(KafkaTopic, connector=connector))
    monkeypatch.setattr(cli, "await_all", partial(stop_when_quiet, window_seconds=1))
    source, output = (
        KafkaTopic(str(tmp_path), name, connector=connector)
        for name in ("words", "top")
    )
    publish_pairs(spark, [(1, "a a")], source)
    kafka_args = ["--kafka-option", "kafka.bootstrap.servers", str(tmp_path)]
    job_args = ["--window-seconds", "1", "--checkpoint", str(tmp_path / "checkpoint")]
    cli.main(
        [
            "top-words",
            "kafka://broker/words",
            "kafka://broker/top",
            *kafka_args,
            *job_args,
        ]
    )
    assert to_sorted_tuples(output.read(spark), "record_key", "record_value") == [
        (b"a", number_key(2))
    ]
