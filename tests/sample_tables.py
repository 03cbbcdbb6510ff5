"""Small test datasets covering many edge cases. All text, including the corrupted bytes, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    T0,
    create_arrow_table,
    to_epoch_micros,
    number_key,
    make_record,
)
from wordtide.sources.tables import SCHEMAS

_WORDS = [
    b"a",
    b"b",
    b"c",
    b"A",
    b"ab",
    b"ba",
    b"_",
    b"7",
    b"a_7",
    b"zz",
    b"Zz",
    b"q" * 40,
    b"p" * 40,
    b"north wind",
]
_SEPARATORS = [
    b" ",
    b" ",
    b" ",
    b"-",
    b"'",
    b"\t",
    b"\r\n",
    b"\\x41",
    b"\x00",
    "é".encode(),
    "😀".encode(),
    b"\xff",
]
_TEXTS_WITHOUT_WORDS = [None, b"", b"?!", "你好".encode(), b"\xed\xa0\x80", b"\xf0\x9f"]
_KEYS = [
    None,
    b"",
    b"a",
    b"A",
    b"a ",
    b"a\xff",
    b"a\xfe",
    b"\x80",
    b"busy",
    b"busy",
    b"busy",
    b"busy",
    b"x-1",
]
_NUMBERS = [0, 1, 65, -1, 2**63 - 1, -(2**63), int.from_bytes(b"abcdefgh")]

# Inter-arrival gaps and event-to-arrival delays, in milliseconds, chosen to fall on and around every boundary.
_ARRIVAL_GAPS_MS = [
    0,
    0,
    0.5,
    1,
    250,
    250,
    999.5,
    1000,
    4999,
    5000,
    10_000,
    59_999.5,
    60_000,
    60_000.5,
    60_001,
]
_DELAYS_MS = [
    0,
    0,
    0,
    0.5,
    1,
    4999,
    5000,
    30_000,
    35_000,
    305_000,
    3_605_000,
    -1,
    -5000,
    -60_000,
    -60_000.5,
    -3.2e10,
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    numeric_keys = [
        *map(number_key, [*_NUMBERS, *range(100, 130)]),
        None,
        b"",
        b"short",
        b"nine bytes",
    ]
    return {
        "topic_records": _make_records(rng, 700, _KEYS),
        "numbered_records": _make_records(rng, 200, numeric_keys),
        "outbox_pairs": [
            {
                "pair_key": rng.choice([None, *_NUMBERS]),
                "pair_value": _decode_text(_random_text(rng)),
            }
            for _ in range(80)
        ],
        "text_files": _files(rng),
        "shard_reports": _make_reports(rng),
        "job_params": _make_run_requests(),
        "listed_words": [
            {"word": word, "list_name": name}
            for word, name in [
                *[
                    ("a", "ignore"),
                    ("a", "ignore"),
                    ("b ", "ignore"),
                    (None, "ignore"),
                    ("c", "Ignore"),
                    ("_", None),
                ],
                *[
                    ("a", "watch"),
                    ("a", "watch"),
                    ("", "watch"),
                    ("north wind", "watch"),
                    (None, "watch"),
                ],
            ]
        ],
        "documents": [
            {
                "doc_id": 7 * i - 30,
                "source": rng.choice([None, "s1", "s-2"]),
                "text": _decode_text(_random_text(rng)),
            }
            for i in range(40)
        ],
    }


def make_tables_without_words() -> dict[str, list[dict]]:
    records = [
        make_record(20_000 * i, value, key=b"-" * 8)
        for i, value in enumerate(_TEXTS_WITHOUT_WORDS)
    ]
    return {
        "topic_records": records,
        "numbered_records": records,
        "outbox_pairs": [{"pair_key": 65, "pair_value": "?!"}, {}],
        "text_files": [
            _make_file_row(1, b""),
            _make_file_row(2, b"\xef\xbb\xbf"),
            _make_file_row(3, b"\n"),
        ],
        "shard_reports": [make_report(1, None, 0, 0, 0)],
        "job_params": _make_run_requests(),
        "listed_words": [{"word": "a", "list_name": "watch"}],
        "documents": [{"doc_id": 1, "text": "?!"}, {"doc_id": 2}],
    }


def make_report(
    report_id: int,
    site: str | None,
    minute: float,
    sum_length: int,
    word_count: int,
    sent=0,
) -> dict:
    return {
        "report_id": report_id,
        "shard_id": 1,
        "site": site,
        "period_ts": to_epoch_micros(60_000 * minute),
        "sent_ts": to_epoch_micros(sent),
        "sum_length": sum_length,
        "word_count": word_count,
    }


def _random_text(rng: random.Random) -> bytes | None:
    if rng.random() < 0.15:
        return rng.choice(_TEXTS_WITHOUT_WORDS)
    return b"".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(rng.randint(1, 9))
    )


def _decode_text(text: bytes | None) -> str | None:
    return None if text is None else text.decode(errors="replace")


def _make_records(
    rng: random.Random, count: int, keys: list[bytes | None]
) -> list[dict]:
    """Generate shuffled records starting 40 minutes before midnight, including producer retries and redeliveries."""
    rows, arrival_ms = [], -2_400_000
    offsets = rng.sample(range(400_000), count)
    for offset in offsets:
        arrival_ms += rng.choice(_ARRIVAL_GAPS_MS)
        if rng.random() < 0.2:
            arrival_ms += -arrival_ms % 5000
        event_ms = (
            rng.choice([None, -T0 - 1, -T0 - 0.5])
            if rng.random() < 0.06
            else arrival_ms - rng.choice(_DELAYS_MS)
        )
        row = make_record(
            arrival_ms,
            _random_text(rng),
            rng.choice(keys),
            event_ms,
            rng.choice([0, 0, 1, 2]),
            offset,
        )
        if rows and rng.random() < 0.2:
            original = rng.choice(rows[-2:])
            row |= {
                name: original[name]
                for name in ("record_key", "record_value", "event_ts", "timestamp_type")
            }
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def _make_file_row(file_id: int, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "file_path": "_same/name.txt",
        "modified_ts": to_epoch_micros(0),
        "file_bytes": content,
    }


def _files(rng: random.Random) -> list[dict]:
    contents = [
        b"",
        b"\n",
        b"\r",
        b"\r\n",
        b"\n\r",
        b"a\n\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfa\r\rb",
        b"caf\xe9\n",
    ]
    contents += [
        "a\x0cb\x85c\u2028d\u2028".encode(),
        b"\xe2\x82\n\xf0\x9f\x98",
        "😀a".encode() * 20_000,
    ]
    for _ in range(20):
        lines = [
            (_random_text(rng) or b"") + rng.choice([b"\n", b"\r", b"\r\n", b""])
            for _ in range(rng.randint(1, 6))
        ]
        contents.append(b"".join(lines))
    return [
        _make_file_row(i - 3, content)
        for i, content in enumerate(contents + contents[-2:])
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in range(120):
        site = rng.choice([None, "east", "East", "east ", "east", "idle"])
        word_count = 0 if site == "idle" else rng.choice([0, 3, 2**33])
        minute = rng.randrange(-70, 70, 7) + rng.choice([0, 0, 0.5])
        row = make_report(
            report_id,
            site,
            minute,
            word_count * rng.randint(1, 9),
            word_count,
            sent=rng.randrange(10**7),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_run_requests() -> list[dict]:
    settings = [
        (5, 5, True),
        (5, 2, True),
        (5, 5, False),
        (7, 3, None),
        (2**31 - 1, 2000, True),
        (60, 1, True),
    ]
    settings += [
        (60, 1, True),
        (0, 5, True),
        (5, 0, True),
        (None, 5, False),
        (-5, None, None),
    ]
    return [
        {
            "run_id": run_id - 1,
            "window_seconds": seconds,
            "top_k": k,
            "include_key": include_key,
            "output_topic": None,
        }
        for run_id, (seconds, k, include_key) in enumerate(settings)
    ]
