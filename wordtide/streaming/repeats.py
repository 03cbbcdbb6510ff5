"""Top words with redelivered records and sender retries deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import window_start
from wordtide.functions.text import concat_raw_text
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.sinks.batches import Batch
from wordtide.sinks.tables import ExpiringTable
from wordtide.sources.topics import Topic
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import ArrivalClock
from wordtide.streaming.open_windows import OpenWindowStore
from wordtide.streaming.run import StreamRun
from wordtide.streaming.top_words import make_top_words_writer
from wordtide.streaming.windows import ArrivalWindows


def publish_top_words_without_repeats(
    records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    repeat_seconds: float = 60,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> StreamingQuery:
    """Publish each window's top words, dropping a record if a duplicate arrived up to ``repeat_seconds`` earlier.

    A dropped duplicate still extends the deduplication interval, so continuous retries count once. Spark's
    ``dropDuplicatesWithinWatermark`` neither extends the interval nor enforces an exact limit, so this job
    maintains a table of the digests seen in the last ``repeat_seconds``.
    """
    repeat_ms = positive_duration_ms(repeat_seconds, "repeat_seconds")
    windows = ArrivalWindows(window_seconds)
    write_top_words = make_top_words_writer(output, windows.window_ms, k)
    clock = ArrivalClock(run, windows.deadline_ms())
    open_windows = OpenWindowStore(run, windows.window_ms, windows.open_ms)
    recent_digests = ExpiringTable(
        f"{run.checkpoint}/recent-messages",
        "digest binary, arrival_ts timestamp",
        windows.deadline_ms() + repeat_ms,
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            advance = clock.advance(batch_df, batch)
            digests = batch_df.select("digest", "arrival_ts")
            expiry_range_ms = advance.deadlines_ms and [
                ms + repeat_ms for ms in advance.deadlines_ms
            ]
            # Records can still arrive for the current window, so digest retention is measured from its start.
            recent_digests.add(
                digests, expiry_range_ms, advance.now_ms - windows.window_ms, batch
            )
            new_chains = _group_duplicate_chains(
                digests, recent_digests.read(batch_df.sparkSession, batch), repeat_ms
            ).filter(~F.col("counted"))
            texts = batch_df.groupBy("digest").agg(
                F.first(concat_raw_text("record_key", "record_value")).alias("line")
            )
            lines = new_chains.join(texts, "digest").select(
                window_start("first_ts", windows.window_ms), "line"
            )
            with cached(lines):
                if closed_counts := open_windows.add(lines, advance, batch):
                    write_top_words(closed_counts, batch)

    return run.for_each_batch(
        records.withColumn("digest", _message_digest()), publish_batch
    )


def _message_digest() -> Column:
    """Hash the event time, key and value into a deduplication key that is independent of partition and offset."""
    parts = [
        F.unix_micros("event_ts").cast("string"),
        F.sha2("record_key", 256),
        F.sha2("record_value", 256),
    ]
    return F.unhex(F.sha2(F.array_join(F.array(*parts), ",", "null"), 256))


def _group_duplicate_chains(
    batch_digests: DataFrame, seen_digests: DataFrame, repeat_ms: int
) -> DataFrame:
    """Sessionize by digest, returning one row per chain of duplicates with gaps of at most ``repeat_ms``.

    A chain is marked ``counted`` if it began in an earlier batch.
    """
    occurrences = (
        batch_digests.withColumn("counted", F.lit(False))
        .unionByName(seen_digests.withColumn("counted", F.lit(True)))
        .withColumns({"first_ts": F.col("arrival_ts"), "last_ts": F.col("arrival_ts")})
    )
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.bool_or("counted").alias("counted"),
    ]
    # Duplicates in the same repeat_ms bucket always belong to one chain. Partial aggregation merges them before
    # the shuffle, which reduces a hot key to one row per bucket ahead of sessionization.
    buckets = occurrences.groupBy("digest", window_start("arrival_ts", repeat_ms)).agg(
        *aggregates
    )
    gap_micros = F.unix_micros("last_ts") - F.unix_micros("first_ts") + 1000 * repeat_ms
    session_gap = F.make_interval(secs=gap_micros.cast("decimal(18, 0)") / 1_000_000)
    return buckets.groupBy("digest", F.session_window("first_ts", session_gap)).agg(
        *aggregates
    )
