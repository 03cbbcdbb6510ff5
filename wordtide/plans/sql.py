"""DuckDB SQL fragments used to build the plans' SQL constants."""

from __future__ import annotations

# Regexes for hex-encoded valid UTF-8 (Unicode, table 3-7): a continuation byte, and the first two bytes of
# a three-byte and of a four-byte character.
_CONTINUATION_BYTE = "(?:[89AB].)"
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9A-CEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_CHAR = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}?|.."
)

LONGEST_WORD = (
    "min({'shortness': -length(word), 'word': word}) FILTER (word IS NOT NULL)"
)


def text(blob: str) -> str:
    """Return SQL that decodes a blob as UTF-8, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_VALID_UTF8_CHAR}|{_INVALID_UTF8_SEQUENCE}')"
    sanitized = f"[if(regexp_full_match(piece, '{_VALID_UTF8_CHAR}'), piece, 'EFBFBD') FOR piece IN {sequences}]"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized}, ''))))"


def is_malformed(blob: str) -> str:
    return f"({blob} IS NOT NULL AND try(decode({blob})) IS NULL)"


def words(blob: str) -> str:
    """Return SQL that tokenizes a blob. The cast to text escapes unprintable bytes, which act as delimiters."""
    printable = rf"regexp_replace(coalesce({blob}::VARCHAR, ''), '\\x[0-9A-F][0-9A-F]', ' ', 'g')"
    return f"regexp_extract_all({printable}, '[A-Za-z0-9_]+')"


def start(timestamp: str, duration_ms: int | str) -> str:
    """Return SQL for the start of the epoch-aligned window, in epoch milliseconds."""
    micros = f"epoch_us({timestamp})"
    step = f"(1000::BIGINT * {duration_ms})"
    return f"(({micros} - ({micros} % {step} + {step}) % {step}) // 1000)"


def millis(timestamp: str) -> str:
    return start(timestamp, 1)


def mean(sum_length: str = "sum_length", word_count: str = "word_count") -> str:
    return f"if({word_count} = 0, 'NaN'::DOUBLE, {sum_length}::DOUBLE / {word_count})"


def long_hex(number: str) -> str:
    return f"lpad(hex({number}), 16, '0')"


def double_hex(number: str) -> str:
    return f"hex(({number})::BIT::BLOB)"


def top(
    relation: str,
    partition_by: str = "",
    order_by: str = "cnt DESC, word",
    k: int | str = 5,
) -> str:
    """Return SQL for the top ``k`` rows per group, with their rank as ``rnk``."""
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(SELECT *, row_number() OVER ({partition} ORDER BY {order_by}) AS rnk FROM {relation} QUALIFY rnk <= {k})"


def per_grain(relation: str) -> str:
    """Return SQL that repeats each row for every time ``grain``, with its duration as ``grain_ms``."""
    grains = "unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS grain_ms"
    return f"(SELECT *, {grains} FROM {relation})"


def record_words(records: str = "topic_records", include_key: bool = True) -> str:
    """Return SQL that explodes records into one row per ``word``, keeping all columns."""
    key_words = f"{words('record_key')} || " if include_key else ""
    return (
        f"(SELECT *, unnest({key_words}{words('record_value')}) AS word FROM {records})"
    )


def window_counts(time_col: str = "arrival_ts", source: str = record_words()) -> str:
    return f"(SELECT {start(time_col, 5000)} AS window_start_ms, word, count(*) AS cnt FROM {source} GROUP BY ALL)"


def window_top_k(time_col: str = "arrival_ts", source: str = record_words()) -> str:
    return top(window_counts(time_col, source), "window_start_ms")


MALFORMED_RECORD = f"{is_malformed('record_key')} OR {is_malformed('record_value')}"
WORDS = record_words()
VALUE_WORDS = record_words(include_key=False)
TIMESTAMPED_WORDS = record_words("topic_records WHERE event_ts IS NOT NULL")
OVERDUE_MS = f"({millis('arrival_ts')} - {start('event_ts', 5000)} - 5000)"
ON_TIME_WORDS = record_words(f"topic_records WHERE {OVERDUE_MS} < 0")
MINUTE = start("arrival_ts", 60_000)
WORD_COUNTS = f"(SELECT word, count(*) AS cnt FROM {WORDS} GROUP BY ALL)"
MINUTE_COUNTS = f"(SELECT {MINUTE} AS minute_start_ms, word, count(*) AS cnt FROM {WORDS} GROUP BY ALL)"

ALL_TIME_STATS = f"""(
    SELECT sum(length(word))::BIGINT AS sum_length, count(*) AS word_count, {mean()} AS avg_length,
           ({LONGEST_WORD}).word AS longest_word
    FROM {WORDS} HAVING count(*) > 0)"""

WORD_PAIRS = f"""(
    SELECT arrival_ts, unnest(list[:-2]) AS first_word, unnest(list[2:]) AS second_word
    FROM (SELECT arrival_ts, {words("record_value")} AS list FROM topic_records) WHERE len(list) > 1)"""

FILE_LINES = rf"""(
    SELECT file_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line, len(pieces) AS last_no
    FROM (SELECT file_id, regexp_split_to_array({text("file_bytes")}, '\r\n|\r|\n') AS pieces FROM text_files)
) WHERE line_no < last_no OR line <> ''"""
