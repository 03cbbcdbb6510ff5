"""Run word analytics from the command line.

Specify a Kafka topic as kafka://SERVERS/NAME; any other location is treated as a folder.
"""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.jobs import backfill, configured_runs, publish
from wordtide.operators.audits import audit_published_top_words
from wordtide.operators.records import decode_numbered_records
from wordtide.operators.words import IGNORE_LIST, WATCH_LIST, get_list_entries
from wordtide.plans.catalog import all_plans
from wordtide.sinks import messages
from wordtide.sources.folders import ParquetFolder, TextFolder, tune_for_small_files
from wordtide.sources.replay import replay
from wordtide.sources.tables import RECORD_ORDER, REPORT_SCHEMA, SCHEMAS
from wordtide.sources.topics import FolderTopic, KafkaTopic, Topic
from wordtide.streaming import (
    approximate,
    combined,
    corrections,
    current_values,
    landing,
    repeats,
    running,
    sessions,
    site_history,
    sliding,
    top_words,
    totals,
    two_topics,
    watched,
)
from wordtide.streaming.run import StreamRun, await_all
from wordtide.streaming.wall_clock import with_processing_time

_KAFKA_PREFIX = "kafka://"

# Help text for the CLI options generated from the jobs' keyword-only parameters.
_SETTING_HELP = {
    "window_seconds": "the length of a window",
    "slide_seconds": "the time from one window's start to the next",
    "k": "how many words a list holds",
    "include_key": "whether a record's key counts as text",
    "ignored": "a table of listed words; those on its ignore list are left out",
    "watched": "a table of listed words; those on its watch list are counted",
    "numbered_records": "the second input, whose keys are numbers",
    "set_aside_path": "a folder for the records that do not count",
    "lateness_seconds": "how long after its end a window closes",
    "max_ahead_seconds": "how far a sender's clock may be ahead",
    "horizon_seconds": "stop correcting a window this long after its end",
    "repeat_seconds": "how soon a copy must follow to be a repeat",
    "first_date": "the first UTC date to rebuild, as YYYY-MM-DD",
    "last_date": "the last UTC date to rebuild",
    "gap_seconds": "the longest silence within a session",
    "max_error_share": "the greatest error of a count, as a share of the window's words",
}


def open_topic(location: str, kafka_options: dict[str, str]) -> Topic:
    if not location.startswith(_KAFKA_PREFIX):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_PREFIX}SERVERS/NAME, got {location!r}")
    return KafkaTopic(servers, name, kafka_options)


def _open_topic_from_args(location: str, args: argparse.Namespace) -> Topic:
    return open_topic(location, dict(args.kafka_option))


def _open_subtopic(location: str, args: argparse.Namespace, name: str) -> Topic:
    if not re.fullmatch(r"[\w-][\w.-]*", name):
        raise ValueError(f"{name!r} is not the name of a topic")
    return _open_topic_from_args(f"{location.rstrip('/')}/{name}", args)


def _open_analytics_outputs(
    location: str, args: argparse.Namespace
) -> combined.AnalyticsOutputs:
    return combined.AnalyticsOutputs.named(partial(_open_subtopic, location, args))


def _resolve_folder(location: str, args: argparse.Namespace) -> str:
    return location


def _open_record_source(
    location: str, args: argparse.Namespace
) -> Topic | ParquetFolder:
    is_topic = args.messages or location.startswith(_KAFKA_PREFIX)
    return (
        _open_topic_from_args(location, args) if is_topic else ParquetFolder(location)
    )


@dataclass(frozen=True)
class StreamCommand:
    """A streaming job, its source and sink factories, and whether it closes windows as time advances."""

    job: Callable
    open_output: Callable = _resolve_folder
    open_input: Callable = _open_record_source
    closes_windows: bool = False


STREAM_COMMANDS = {
    "top-words": StreamCommand(
        top_words.publish_top_words, _open_topic_from_args, closes_windows=True
    ),
    "longest-word": StreamCommand(running.publish_longest_word, _open_topic_from_args),
    "average-length": StreamCommand(
        running.publish_average_length, _open_topic_from_args
    ),
    "all-analytics": StreamCommand(
        combined.publish_all_analytics, _open_analytics_outputs, closes_windows=True
    ),
    "top-words-sliding": StreamCommand(
        sliding.publish_sliding_top_words, _open_topic_from_args, closes_windows=True
    ),
    "top-words-sender-time": StreamCommand(
        top_words.publish_top_words_by_sender_time,
        _open_topic_from_args,
        closes_windows=True,
    ),
    "top-words-no-repeats": StreamCommand(
        repeats.publish_top_words_without_repeats,
        _open_topic_from_args,
        closes_windows=True,
    ),
    "top-words-two-topics": StreamCommand(
        two_topics.publish_top_words_of_two_topics,
        _open_topic_from_args,
        closes_windows=True,
    ),
    "top-words-corrected": StreamCommand(
        corrections.keep_corrected_top_words, closes_windows=True
    ),
    "top-words-hourly": StreamCommand(
        approximate.store_hourly_top_words, closes_windows=True
    ),
    "closed-counts": StreamCommand(
        top_words.store_closed_window_counts, closes_windows=True
    ),
    "watched-words": StreamCommand(
        watched.publish_watched_word_counts, _open_topic_from_args, closes_windows=True
    ),
    "sliding-lengths": StreamCommand(
        sliding.store_sliding_length_stats, closes_windows=True
    ),
    "minute-history": StreamCommand(running.keep_minute_history, closes_windows=True),
    "sessions": StreamCommand(sessions.store_key_sessions, closes_windows=True),
    "leaderboard": StreamCommand(running.keep_leaderboard),
    "sender-stats": StreamCommand(running.keep_sender_stats),
    "word-totals": StreamCommand(totals.keep_word_totals),
    "current-counts": StreamCommand(current_values.keep_current_word_counts),
    "decode": StreamCommand(landing.store_decoded_records),
    "decode-numbered": StreamCommand(landing.store_numbered_records),
    "archive": StreamCommand(landing.archive_topic),
    "latest-counts": StreamCommand(
        totals.keep_latest_top_counts, open_input=_open_topic_from_args
    ),
    "folder-counts": StreamCommand(
        totals.keep_word_counts, open_input=lambda path, _: TextFolder(path)
    ),
    "site-history": StreamCommand(
        site_history.keep_site_history,
        open_input=lambda path, _: ParquetFolder(path, REPORT_SCHEMA),
    ),
}

# Message decoders, keyed by the command that published the messages.
DECODERS = {
    "top-words": messages.decode_word_counts,
    "longest-word": messages.decode_longest_word,
    "average-length": messages.decode_average_length,
    "publish": decode_numbered_records,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wordtide {args.command}").getOrCreate()
    try:
        with tune_for_small_files(spark):
            args.execute(spark, args)
    except ValueError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = _get_doc_summary(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--kafka-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="for the connector",
        )
        subparser.set_defaults(execute=handler)
        _add_job_arguments(subparser, job)
        return subparser

    for name, stream in STREAM_COMMANDS.items():
        _add_stream_arguments(
            add_command(name, stream.job, partial(_run_stream, stream)), stream
        )

    subparser = add_command("publish", _run_publish, _run_publish)
    subparser.add_argument("output", help="the topic to publish to")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--pair",
        nargs=2,
        action="append",
        metavar=("KEY", "TEXT"),
        help="may be repeated",
    )
    source_group.add_argument(
        "--table", help="a Parquet table of two columns, key first"
    )
    source_group.add_argument(
        "--text-folder", help="text files, published line by line"
    )

    subparser = add_command("backfill", backfill.backfill_top_words, _run_backfill)
    subparser.add_argument("input", help="a Parquet table of records")
    subparser.add_argument("output", help="a folder")

    subparser = add_command(
        "configured-runs", configured_runs.carry_out_runs, _execute_configured_runs
    )
    subparser.add_argument("input", help="a Parquet table of records")
    subparser.add_argument("requests", help="a Parquet table of requested runs")
    subparser.add_argument("output", help="a new folder")
    subparser.add_argument(
        "--topics",
        help="kafka://SERVERS or a folder that holds each run's output_topic",
    )

    subparser = add_command(
        "audit-published", audit_published_top_words, _audit_published
    )
    subparser.add_argument(
        "topic", help="the topic that the top words were published to"
    )
    subparser.add_argument("input", help="a Parquet table of records")
    subparser.add_argument("output", help="a new folder")

    subparser = add_command("show", _show_messages, _show_messages)
    subparser.add_argument(
        "format", choices=DECODERS, help="the command that published the messages"
    )
    subparser.add_argument("topic")
    subparser.add_argument("--last", type=int, default=20, help="default: %(default)s")

    subparser = add_command("report", _run_report, _run_report)
    subparser.add_argument(
        "plan", choices=sorted(all_plans()), metavar="PLAN", help="one of: %(choices)s"
    )
    subparser.add_argument("data_dir", help="the folder that holds the tables")
    subparser.add_argument(
        "--output",
        help="write the result to this new folder rather than show its first rows",
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring with markup stripped."""
    return re.sub(r":\w+:|`", "", inspect.getdoc(function).splitlines()[0])


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each keyword-only parameter of a job, keeping the CLI in sync with its signature."""
    kwargs_by_type = {
        "bool": {"action": argparse.BooleanOptionalAction},
        "int": {"type": int},
        "float": {"type": float},
        "str": {},
        "DataFrame": {"metavar": "LOCATION"},
    }
    for param in _get_keyword_parameters(job):
        required = param.default is param.empty
        default = None if required else param.default
        help_text = _SETTING_HELP[param.name] + (
            "" if default is None else " (default: %(default)s)"
        )
        type_kwargs = kwargs_by_type[param.annotation.removesuffix(" | None")]
        option = f"--{param.name.replace('_', '-')}"
        subparser.add_argument(
            option, required=required, default=default, help=help_text, **type_kwargs
        )


def _get_job_settings(job: Callable, args: argparse.Namespace) -> dict:
    return {
        param.name: getattr(args, param.name) for param in _get_keyword_parameters(job)
    }


def _add_stream_arguments(
    subparser: argparse.ArgumentParser, stream: StreamCommand
) -> None:
    subparser.add_argument("input", help="where the job reads")
    subparser.add_argument(
        "output",
        help=(
            "a folder"
            if stream.open_output is _resolve_folder
            else "a folder or a Kafka topic"
        ),
    )
    subparser.add_argument(
        "--checkpoint", required=True, help="a shared folder; give it again to resume"
    )
    subparser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all that has arrived is processed",
    )
    subparser.add_argument(
        "--interval-seconds", type=float, default=1, help="least time between batches"
    )
    subparser.set_defaults(
        messages=False,
        replay=False,
        reader_clock=None,
        disorder_seconds=0,
        backlog=False,
        late_path=None,
    )
    if stream.open_input is not _open_record_source:
        return
    subparser.add_argument(
        "--messages", action="store_true", help="input folders hold published messages"
    )
    time_group = subparser.add_mutually_exclusive_group()
    time_group.add_argument(
        "--replay",
        action="store_true",
        help="run through a stored table, in any order, to its end",
    )
    if stream.closes_windows:
        time_group.add_argument(
            "--reader-clock",
            action=argparse.BooleanOptionalAction,
            help="let records arrive when they are read, so windows close on a quiet topic (default for live Kafka)",
        )
        subparser.add_argument(
            "--late-path",
            help="a folder for records that are read after their window has closed",
        )
        subparser.add_argument(
            "--disorder-seconds",
            type=float,
            help="how far out of order records may be read",
        )
        subparser.add_argument(
            "--backlog",
            action="store_true",
            help="a batch spans many windows; implied by --replay",
        )


def _run_stream(
    stream: StreamCommand, spark: SparkSession, args: argparse.Namespace
) -> None:
    use_processing_time = args.reader_clock
    if use_processing_time is None:
        use_stored_times = args.catch_up or args.backlog or args.disorder_seconds
        use_processing_time = (
            stream.closes_windows
            and args.input.startswith(_KAFKA_PREFIX)
            and not use_stored_times
        )

    def read_input(location: str, name: str) -> DataFrame:
        source = stream.open_input(location, args)
        if args.replay:
            if not isinstance(source, ParquetFolder):
                raise ValueError("--replay needs a stored table of records as input")
            source = replay(
                spark,
                source,
                f"{args.checkpoint}/replay-{name}",
                in_order=stream.closes_windows,
            )
        records = source.read_stream(spark)
        return with_processing_time(records) if use_processing_time else records

    settings = _get_job_settings(stream.job, args)
    for name, list_name in (("ignored", IGNORE_LIST), ("watched", WATCH_LIST)):
        if settings.get(name):
            listed_words = ParquetFolder(settings[name], SCHEMAS["listed_words"]).read(
                spark
            )
            settings[name] = get_list_entries(listed_words, list_name)
    if "numbered_records" in settings:
        settings["numbered_records"] = read_input(
            settings["numbered_records"], "numbered"
        )
    run = StreamRun(
        args.checkpoint,
        catch_up=args.catch_up or args.replay,
        interval_seconds=args.interval_seconds,
        disorder_seconds=args.disorder_seconds,
        backlog=args.backlog or args.replay,
        late_path=args.late_path,
        in_order=args.replay or use_processing_time,
    )
    await_all(
        stream.job(
            read_input(args.input, "input"),
            stream.open_output(args.output, args),
            run,
            **settings,
        )
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish (integer key, text) pairs as messages with 8-byte keys."""
    output = _open_topic_from_args(args.output, args)
    if args.text_folder:
        publish.publish_file_lines(
            TextFolder(args.text_folder).read_files(spark), output
        )
    elif args.table:
        publish.publish_pairs(spark, spark.read.parquet(args.table), output)
    else:
        publish.publish_pairs(
            spark, [(int(key), text) for key, text in args.pair], output
        )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    records = ParquetFolder(args.input).read(spark)
    backfill.backfill_top_words(
        records, args.output, **_get_job_settings(backfill.backfill_top_words, args)
    )


def _execute_configured_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = ParquetFolder(args.requests, SCHEMAS["job_params"]).read(spark)
    configured_runs.carry_out_runs(
        ParquetFolder(args.input).read(spark), requests, args.output
    )
    if args.topics:
        configured_runs.publish_run_results(
            spark, args.output, partial(_open_subtopic, args.topics, args)
        )


def _audit_published(spark: SparkSession, args: argparse.Namespace) -> None:
    published = _open_topic_from_args(args.topic, args).read(spark)
    records = ParquetFolder(args.input).read(spark)
    findings = audit_published_top_words(
        published, records, **_get_job_settings(audit_published_top_words, args)
    )
    findings.write.parquet(args.output)


def _show_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest messages of a topic in readable form, newest first."""
    latest = (
        _open_topic_from_args(args.topic, args)
        .read(spark)
        .orderBy(*map(F.desc, RECORD_ORDER))
        .limit(args.last)
    )
    DECODERS[args.format](latest).drop(*latest.columns).show(args.last, truncate=False)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on a folder of stored tables."""
    result = all_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
