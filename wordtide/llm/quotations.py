"""Reconstruct conversations from messages that quote each other, such as emails and forum posts.

Each message is parsed into paragraphs, whose quote level is given by their ``>`` markers. Paragraphs are normalised and
hashed, and each quoted paragraph is matched to the latest earlier message that contains it unquoted. A message's parent
is the message it quotes most directly. These links form reply trees, whose messages are numbered in reply order and
rendered as chat turns with the quotes removed.

Everything is implemented as Spark expressions. No step collects a whole conversation, a whole thread or all copies of a
paragraph into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.rows import bind_once
from wordtide.operators.joins import join_spread, prefilter_by_keys
from wordtide.operators.scan import running_max, running_sum, with_running_aggregates
from wordtide.storage import Store, scratch_tables

# Patterns for the prefix of a quoted line, and for a preceding attribution line such as "On Monday, Kim wrote:".
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>[ \t]?"
_ATTRIBUTION_PATTERN = r"(?md)^.* (wrote|writes):[ \t]*\n(?=[ \t\n]*>)"
_BLANK_PATTERN = r"^[ \t\n]*$"

# A turn in the ChatML format.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def link_quotations(
    messages: DataFrame, thread: str = "conv_id", sent: str = "turn"
) -> DataFrame:
    """Return one row per message, with its position in the conversation inferred from its quotes.

    ``messages`` must have ``role``, ``text``, a chronological ordering column named by ``sent``, and a column named by
    ``thread`` that scopes quote matching. The scope may be as broad as a whole mailing list. Other columns are ignored.
    The result has ``thread``, ``sent``, ``role``, and:

    * ``text``, with quotes and attribution lines removed, and ``formatted``, the same text rendered as a chat turn;
    * ``replies_to`` and ``conversation``, the ``sent`` values of the parent and of the conversation's root message;
    * ``depth``, the number of reply links from the root, and ``position``, a 0-based index ordered by depth, then time;
    * ``n_quotes``, the number of quoted paragraphs at any level, and ``n_linked``, the number matched to a source.

    Matching ignores case, line wrapping and spacing between quote markers, but a paragraph must be quoted in full. The
    parent is the source message with the lowest quote level, with ties broken by greatest quoted length, then recency.
    A message with no matched source or a null ``sent`` starts a new conversation, and messages sent at the same time
    are never linked. A null text is treated as empty, a null role is rendered as ``unknown``, and null threads are
    grouped into one thread. Duplicate rows are removed.
    """
    input_df = messages.select(
        F.col(thread).alias("thread"), F.col(sent).alias("sent"), "role", "text"
    )
    message_id = F.unhex(
        F.md5(
            F.to_json(
                F.struct(
                    "thread", F.col("sent").cast("string").alias("sent"), "role", "text"
                )
            )
        )
    )
    parsed_df = input_df.select(
        message_id.alias("id"),
        "thread",
        "sent",
        "role",
        F.inline(F.array(_parse_message(F.col("text")))),
    )
    with scratch_tables(messages.sparkSession, "quotations") as store:
        parsed_df = store(parsed_df.dropDuplicates(["id"]))
        linked_df = parsed_df.join(
            _with_roots(store(_find_parents(parsed_df)), store), "id", "left"
        )
        root = F.coalesce("root", F.struct("sent", "id"))
        linked_df = linked_df.withColumns(
            {"root": root, "depth": F.zeroifnull("depth")}
        )
        linked_df = linked_df.withColumn(
            "n_quotes", F.size(F.filter("passages", lambda passage: passage.level > 0))
        )
        numbered_df = with_running_aggregates(
            linked_df.drop("passages"),
            ["depth", "sent", "id"],
            {"n": running_sum(F.lit(1))},
            within=["root"],
        )
    return numbered_df.select(
        F.col("thread").alias(thread),
        F.col("sent").alias(sent),
        "role",
        "text",
        F.format_string(
            TURN_TEMPLATE, F.coalesce("role", F.lit("unknown")), "text"
        ).alias("formatted"),
        F.col("parent.sent").alias("replies_to"),
        F.col("root.sent").alias("conversation"),
        "depth",
        (F.col("n") - 1).alias("position"),
        F.col("n_quotes").cast("long"),
        F.zeroifnull("n_linked").alias("n_linked"),
    )


def _parse_message(text: Column) -> Column:
    """Parse a message into its unquoted ``text`` and the ``level``, ``hash`` and ``length`` of all its ``passages``."""

    def parse_line(raw_line: Column) -> Column:
        prefix = F.regexp_extract(raw_line, _QUOTE_PREFIX_PATTERN, 0)
        body = F.regexp_replace(raw_line, _QUOTE_PREFIX_PATTERN, "")
        level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
        return F.struct(
            level.alias("level"),
            body.alias("body"),
            body.rlike(_BLANK_PATTERN).alias("is_blank"),
        )

    def build_message(lines: Column) -> Column:
        def mark_passage_start(line: Column, i: Column) -> Column:
            prev_line = F.get(lines, i - 1)
            return F.when(
                (i == 0)
                | (prev_line.level != line.level)
                | (prev_line.is_blank != line.is_blank),
                i,
            )

        def build_passage(start: Column, end: Column) -> Column:
            passage_text = F.array_join(
                F.slice(lines, start + 1, F.coalesce(end, F.size(lines)) - start).body,
                " ",
            )
            normalised_text = F.trim(
                F.regexp_replace(F.lower(passage_text), r"\s+", " ")
            )
            level = F.get(lines, start).level.alias("level")
            return bind_once(
                normalised_text,
                lambda x: F.struct(
                    level, F.xxhash64(x).alias("hash"), F.length(x).alias("length")
                ),
            )

        starts = F.array_compact(F.transform(lines, mark_passage_start))
        passages = bind_once(
            starts,
            lambda offsets: F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), build_passage
            ),
        )
        unquoted_text = F.array_join(
            F.filter(lines, lambda line: line.level == 0).body, "\n"
        )
        cleaned_text = F.btrim(
            F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit(" \t\n")
        )
        return F.struct(
            cleaned_text.alias("text"),
            F.filter(passages, lambda passage: passage.length > 0).alias("passages"),
        )

    preprocessed_text = F.regexp_replace(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n"),
        _ATTRIBUTION_PATTERN,
        "\n",
    )
    return bind_once(
        F.transform(F.split(preprocessed_text, "\n"), parse_line), build_message
    )


def _find_parents(parsed_df: DataFrame) -> DataFrame:
    """Return ``(id, parent, n_linked)`` for each message that quotes a known source message.

    Quotes are matched using a running aggregate that forward-fills the latest source in time order within each hash and
    thread. Each quote therefore matches one message, even if many contain the same paragraph. When times are tied,
    quotes sort before originals, so links only point to earlier messages.
    """
    passages_df = parsed_df.filter(F.col("sent").isNotNull()).select(
        "id", "thread", "sent", F.inline("passages")
    )
    is_original = F.col("level") == 0
    latest_source = running_max(F.when(is_original, F.struct("sent", "id")))
    attributed_df = with_running_aggregates(
        passages_df,
        ["sent", is_original, "id"],
        {"author": latest_source},
        within=["hash", "thread"],
    )
    matched_df = attributed_df.filter(
        ~is_original & F.col("author").isNotNull()
    ).repartition("id")
    candidates_df = matched_df.groupBy("id", "level", "author").agg(
        F.sum("length").alias("length"), F.count("*").alias("passages")
    )
    best_parent = F.max(F.struct(-F.col("level"), "length", "author"))["author"]
    return candidates_df.groupBy("id").agg(
        best_parent.alias("parent"), F.sum("passages").alias("n_linked")
    )


def _with_roots(parents_df: DataFrame, store: Store) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` using pointer jumping.

    Each iteration doubles the distance covered by unresolved replies, so long chains need few iterations and the many
    short chains drop out early.
    """
    pending_df = parents_df.withColumns(
        {"root": F.col("parent"), "depth": F.lit(1).cast("long"), "found": F.lit(False)}
    )
    resolved_df = pending_df.limit(0)
    ancestor_state = F.struct("root", "depth", "found").alias("further")
    pointer_updates = {
        "root": F.coalesce("further.root", "root"),
        "depth": F.col("depth") + F.zeroifnull("further.depth"),
        "found": F.coalesce("further.found", F.lit(True)),
    }
    while not pending_df.isEmpty():
        keyed_df = pending_df.withColumn("via", F.col("root.id"))
        ancestors_df = resolved_df.union(pending_df).select(
            F.col("id").alias("via"), ancestor_state
        )
        joined_df = join_spread(
            keyed_df,
            prefilter_by_keys(ancestors_df, keyed_df.select("via")),
            ["via"],
            "left",
        )
        updated_df = store(
            joined_df.withColumns(pointer_updates).select(pending_df.columns)
        )
        resolved_df = resolved_df.union(updated_df.filter("found"))
        pending_df = updated_df.filter("NOT found")
    return resolved_df.drop("found")
