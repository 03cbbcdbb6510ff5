"""Word counts over the latest value per key in a changelog topic of upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import total
from wordtide.functions.text import decode_utf8, extract_words
from wordtide.functions.wire import bytes_to_long, has_number_width
from wordtide.sinks.batches import Batch
from wordtide.sinks.tables import KeyedTable
from wordtide.sources.tables import RECORD_ORDER
from wordtide.storage import cached
from wordtide.streaming.landing import quarantine_log
from wordtide.streaming.run import StreamRun


def keep_current_word_counts(
    records: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain word counts over each key's current text in :class:`CurrentValues`. A null value deletes its key."""
    return run.for_each_batch(records, CurrentValues(path).apply)


class CurrentValues:
    """The tables under ``path``: ``values``, ``counts``, and a ``quarantine`` for records without a valid key.

    Counts are updated incrementally: a batch subtracts the words of replaced values and adds those of the new
    ones, so unchanged text is never tokenized again. A deleted key keeps a tombstone row with a null value;
    without it, an older update that arrives out of order would restore the key.
    """

    def __init__(self, path: str):
        self.quarantine = quarantine_log(path)
        self.values = KeyedTable(
            f"{path}/values",
            "key_number long, record_value binary, "
            "position struct<arrival_ts: timestamp, partition_id: long, record_offset: long>",
            keys=["key_number"],
        )
        self.counts = KeyedTable(
            f"{path}/counts",
            "word string, cnt long, key_count long",
            keys=["word"],
            combine=[total("cnt"), total("key_count")],
            deleted=F.col("cnt") == 0,
        )

    def live_values(self, spark: SparkSession) -> DataFrame:
        """Return each key with its decoded text, excluding tombstones."""
        active = self.values.read(spark).filter(F.col("record_value").isNotNull())
        return active.select(
            "key_number", decode_utf8("record_value").alias("value_text")
        )

    def apply(self, records: DataFrame, batch: Batch) -> None:
        has_valid_key = has_number_width("record_key")
        with cached(records), cached(
            _latest_per_key(records.filter(has_valid_key))
        ) as latest:
            self.quarantine.append(records.filter(~has_valid_key), batch)
            existing = self.values.read(
                records.sparkSession, before=batch, matching=latest.select("key_number")
            )
            with cached(_find_upserts(latest, existing)) as upserts:
                self.counts.merge(_compute_count_deltas(upserts), batch)
                self.values.merge(upserts, batch)


def _latest_per_key(records: DataFrame) -> DataFrame:
    position = F.struct(*RECORD_ORDER)
    return records.groupBy(bytes_to_long("record_key").alias("key_number")).agg(
        F.max_by("record_value", position).alias("record_value"),
        F.max(position).alias("position"),
    )


def _find_upserts(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the records that have a new key or are newer than the existing row, each with its ``old_value``."""
    old = existing.withColumnsRenamed(
        {"record_value": "old_value", "position": "old_position"}
    )
    is_newer = F.col("old_position").isNull() | (
        F.col("position") > F.col("old_position")
    )
    return latest.join(old, "key_number", "left").filter(is_newer).drop("old_position")


def _compute_count_deltas(upserts: DataFrame) -> DataFrame:
    """Compute the net change in each word's occurrence count and in the number of keys that contain it."""
    signed_values = upserts.select(
        F.stack(F.lit(2), F.lit(1), "record_value", F.lit(-1), "old_value").alias(
            "sign", "value"
        )
    )
    tokenized = signed_values.select(
        "sign", extract_words(decode_utf8("value")).alias("words")
    )
    # Every occurrence contributes to cnt; each distinct word in a value contributes once to key_count.
    deltas = tokenized.select(
        F.stack(
            F.lit(2),
            "words",
            "sign",
            F.lit(0),
            F.array_distinct("words"),
            F.lit(0),
            "sign",
        ).alias("words", "cnt", "key_count")
    )
    return (
        deltas.select(F.explode("words").alias("word"), "cnt", "key_count")
        .groupBy("word")
        .agg(total("cnt"), total("key_count"))
        .filter((F.col("cnt") != 0) | (F.col("key_count") != 0))
    )
