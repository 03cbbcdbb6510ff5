"""Jobs that merge each batch into a stored table with one row per word.

The table itself holds the state: each batch writes its partial counts without reading the existing totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import total
from wordtide.operators.words import count_words, record_words, tokenize
from wordtide.sinks.batches import Batch
from wordtide.sinks.messages import decode_word_counts
from wordtide.sinks.tables import KeyedTable
from wordtide.storage import cached
from wordtide.streaming.run import StreamRun


def word_counts_table(path: str) -> KeyedTable:
    return KeyedTable(
        path, "word string, cnt long", keys=["word"], combine=[total("cnt")]
    )


def keep_word_counts(lines: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Maintain running word counts for a stream of lines in :func:`word_counts_table`."""
    table = word_counts_table(path)
    return run.for_each_batch(
        lines.select("line"),
        lambda batch_df, batch: table.merge(count_words(tokenize(batch_df)), batch),
    )


def word_totals_table(path: str) -> KeyedTable:
    return KeyedTable(
        path,
        "word string, cnt long, first_seen_ms long, last_seen_ms long",
        keys=["word"],
        combine=[
            total("cnt"),
            F.min("first_seen_ms").alias("first_seen_ms"),
            F.max("last_seen_ms").alias("last_seen_ms"),
        ],
    )


def keep_word_totals(records: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Maintain each word's count and its first and last arrival times in :func:`word_totals_table`."""
    table = word_totals_table(path)

    def merge_batch(words: DataFrame, batch: Batch) -> None:
        batch_totals = words.groupBy("word").agg(
            F.count("*").alias("cnt"),
            F.min("arrival_ms").alias("first_seen_ms"),
            F.max("arrival_ms").alias("last_seen_ms"),
        )
        table.merge(batch_totals, batch)

    return run.for_each_batch(
        record_words(records, F.unix_millis("arrival_ts").alias("arrival_ms")),
        merge_batch,
    )


def latest_counts_table(path: str) -> KeyedTable:
    return KeyedTable(
        path,
        "word string, cnt long, last_window_start_ms long, times_published long",
        keys=["word"],
        combine=[
            F.max_by("cnt", "last_window_start_ms").alias("cnt"),
            F.max("last_window_start_ms").alias("last_window_start_ms"),
            total("times_published"),
        ],
    )


def keep_latest_top_counts(
    messages: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each word's count for its latest window from a top-words topic into :func:`latest_counts_table`.

    Messages may arrive in any order, and a restarted producer may resend them. Deduplication has no time limit:
    a ledger records every processed (window, word) key, and each batch looks up only its own windows.
    """
    table = latest_counts_table(path)
    dedup_keys = ["window_start_ms", "word"]
    ledger = KeyedTable(
        f"{path}/ledger", "window_start_ms long, word string", dedup_keys
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.dropDuplicates(dedup_keys)) as deduplicated:
            processed = ledger.read(
                batch_df.sparkSession,
                before=batch,
                matching=deduplicated.select(*dedup_keys),
            )
            with cached(
                deduplicated.join(processed, dedup_keys, "left_anti")
            ) as new_counts:
                latest_counts = new_counts.groupBy("word").agg(
                    F.max_by("cnt", "window_start_ms").alias("cnt"),
                    F.max("window_start_ms").alias("last_window_start_ms"),
                    F.count("*").alias("times_published"),
                )
                table.merge(latest_counts, batch)
                ledger.merge(new_counts, batch)

    return run.for_each_batch(
        decode_word_counts(messages).select(*dedup_keys, "cnt"), merge_batch
    )
