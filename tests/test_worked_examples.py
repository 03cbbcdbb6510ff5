"""Tests that compare reports on small input tables against hand-computed results."""

from math import nan

import pytest

from tests import sample_tables
from tests.sample_tables import make_report
from tests.support import make_record, to_sorted_tuples
from wordtide.plans.catalog import all_plans

# Words per arrival window: a x4, bb x2, k x2 (one record delivered twice); a, aa (event time in the
# previous window); no words; bb x3, ccc, k.
RECORDS = [
    *[make_record(0, "a bb a", key="k", offset=0)] * 2,
    make_record(5000, "aa a", sent=0, offset=1),
    make_record(10_000, "?!", sent=None, offset=2),
    make_record(60_000, "ccc bb-bb bb", key="k", offset=3),
]
FILES = {1: b"to be\r\n\rto see\n", 2: b"", 3: "é".encode()}
PAIRS = [(65, "x yy"), (65, "x yy"), (None, "x zz"), (1, None)]
WORD_LIST_ROWS = [
    ("a", "ignore"),
    ("a", "ignore"),
    ("bb", "watch"),
    ("k", "IGNORE"),
    ("ccc ", "ignore"),
    (None, "ignore"),
]
REPORTS = [
    make_report(1, None, 0, 10, 1),
    make_report(1, None, 0, 10, 1),
    make_report(2, None, 0, 10, 4),
    make_report(3, "idle", 0, 0, 0),
]

EXPECTED = {
    "trending_words": [
        *[
            (0, "a", 5, 0, 5, 1),
            (0, "aa", 1, 0, 1, 4),
            (0, "bb", 2, 0, 2, 2),
            (0, "k", 2, 0, 2, 3),
        ],
        *[(60_000, "bb", 3, 2, 1, 1), (60_000, "ccc", 1, 0, 1, 2)],
    ],
    "top_word_streaks": [
        ("a", 0, 10_000, 2, 1, 5),
        ("aa", 5000, 10_000, 1, 2, 1),
        ("bb", 0, 5000, 1, 2, 2),
        ("bb", 60_000, 65_000, 1, 1, 3),
        ("ccc", 60_000, 65_000, 1, 2, 1),
        ("k", 0, 5000, 1, 3, 2),
        ("k", 60_000, 65_000, 1, 3, 1),
    ],
    "top_word_pairs": [
        *[(0, "a", "bb", 2, 1), (0, "aa", "a", 1, 3), (0, "bb", "a", 2, 2)],
        *[(60_000, "bb", "bb", 2, 1), (60_000, "ccc", "bb", 1, 2)],
    ],
    "top_words_per_key": [
        *[(None, "a", 1, 1), (None, "aa", 1, 2)],
        *[("k", "a", 4, 2), ("k", "bb", 5, 1), ("k", "ccc", 1, 3)],
    ],
    "key_effect_on_top_words": [
        *[(0, "a", 4, 1, 4, 1), (0, "bb", 2, 2, 2, 2), (0, "k", 2, 3, None, None)],
        *[(5000, "a", 1, 1, 1, 1), (5000, "aa", 1, 2, 1, 2)],
        *[
            (60_000, "bb", 3, 1, 3, 1),
            (60_000, "ccc", 1, 2, 1, 2),
            (60_000, "k", 1, 3, None, None),
        ],
    ],
    "clock_effect_on_top_words": [
        (0, ["a", "bb", "k"], ["a", "bb", "k", "aa"], 3),
        (5000, ["a", "aa"], [], 0),
        (60_000, ["bb", "ccc", "k"], ["bb", "ccc", "k"], 3),
    ],
    "lateness_tradeoff": [
        (0, 1, 2, 1),
        (5, 0, 0, 0),
        (30, 0, 0, 0),
        (300, 0, 0, 0),
        (3600, 0, 0, 0),
    ],
    "running_aggregate": [
        (0, 0, 10, 8, 1.25, 2),
        (0, 1, 13, 10, 1.3, 2),
        (0, 3, 23, 15, 23 / 15, 3),
    ],
    "longest_word_changes": [
        (0, 0, 0, "bb", 2, None),
        (0, 1, 5000, "aa", 2, "bb"),
        (0, 3, 60_000, "ccc", 3, "aa"),
    ],
    "longest_words_ranked": [
        *[(0, "a", 1, 5, 3), (0, "aa", 2, 1, 1), (0, "bb", 2, 2, 2), (0, "k", 1, 2, 4)],
        *[(60_000, "bb", 2, 3, 2), (60_000, "ccc", 3, 1, 1), (60_000, "k", 1, 1, 3)],
    ],
    "word_length_histogram": [(1, 8, 2, 8 / 15), (2, 6, 2, 14 / 15), (3, 1, 1, 1.0)],
    "window_word_stats": [
        (0, 5000, 2, 8, 3, 1.25, "bb"),
        (5000, 10_000, 1, 2, 2, 1.5, "aa"),
        (10_000, 15_000, 1, 0, 0, nan, None),
        (60_000, 65_000, 1, 5, 3, 2.0, "ccc"),
    ],
    "file_word_stats": [
        (1, 3, 4, 2.25, "to", "see"),
        (2, 0, 0, nan, None, None),
        (3, 1, 0, nan, None, None),
    ],
    "vocabulary_ranked": [
        ("a", 5, 1, 5, 5 / 15),
        ("aa", 1, 4, 14, 14 / 15),
        ("bb", 5, 2, 10, 10 / 15),
        ("ccc", 1, 5, 15, 1.0),
        ("k", 3, 3, 13, 13 / 15),
    ],
    "vocabulary_growth": [(0, 4, 4, 4), (60_000, 3, 1, 5)],
    "length_stats_rollup": [
        *[
            ("all", None, 23, 15, 23 / 15),
            ("day", 0, 23, 15, 23 / 15),
            ("hour", 0, 23, 15, 23 / 15),
        ],
        *[("minute", 0, 13, 10, 1.3), ("minute", 60_000, 10, 5, 2.0)],
    ],
    "merge_length_stats": [
        ("all", None, 3, 20, 5, 4.0),
        ("site", None, 2, 20, 5, 4.0),
        ("site", "idle", 1, 0, 0, nan),
    ],
    "publish_text_lines": [
        ("0000000000000001", 3, 11, 6),
        ("0000000000000003", 1, 2, 2),
    ],
    "publish_and_analyze": [
        ("x", 3, 1, 6, 1.5, "yy"),
        ("yy", 2, 2, 6, 1.5, "yy"),
        ("zz", 1, 3, 6, 1.5, "yy"),
    ],
    "top_words_ignoring_listed": [
        *[(0, "bb", 2, 1), (0, "k", 2, 2), (5000, "aa", 1, 1)],
        *[(60_000, "bb", 3, 1), (60_000, "ccc", 1, 2), (60_000, "k", 1, 3)],
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    tables = {
        "topic_records": RECORDS,
        "text_files": [
            {"file_id": file_id, "file_bytes": content}
            for file_id, content in FILES.items()
        ],
        "outbox_pairs": [
            {"pair_key": key, "pair_value": value} for key, value in PAIRS
        ],
        "listed_words": [
            {"word": word, "list_name": list_name} for word, list_name in WORD_LIST_ROWS
        ],
        "shard_reports": REPORTS,
    }
    return sample_tables.write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tiny_dir, name):
    assert repr(to_sorted_tuples(all_plans()[name](spark, tiny_dir))) == repr(
        EXPECTED[name]
    )
