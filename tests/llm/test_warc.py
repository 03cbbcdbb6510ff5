"""Test that WARC archives round-trip losslessly through both the library and a standard gzip reader."""

import gzip
import json
from pathlib import Path

import pytest

from tests.llm.corpus import assert_same_rows, table, with_clashing_columns
from tests.support import to_sorted_tuples
from wordtide.llm import plans, warc

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One body mimics the start of a WARC record, and one URL attempts header injection.
BODY = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 4
PAGES = [
    (5, "http://a.example/", BODY),
    (2, "http://b.example/\r\nContent-Length: 0", BODY),
    (2, "http://b.example/\r\nContent-Length: 0", BODY),
    (None, "http://c.example/", BODY),
    (3, None, None),
    (4, "", ""),
    *[
        (page_id, "http://d.example/", "x" * size)
        for page_id, size in enumerate([99, 99, 100, 100, 3_000_000], start=6)
    ],
]

# Synthetic records as a third-party tool might write them.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\ncontent-length: 4\r\n\r\n\xff\r\n\x00\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:x\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
]


def write_raw_archive(tmp_path, content):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a b%20.warc.gz").write_bytes(content)
    return str(tmp_path / "raw")


@pytest.mark.parametrize("rows", [PAGES, []])
def test_round_trip_of_edge_case_pages_matches_sql(spark, tmp_path, rows):
    pages_df = table(spark, rows, PAGE_SCHEMA)
    with_clashing_columns(pages_df, "digest", "payload").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        plans.warc_round_trip(spark, str(tmp_path)),
        plans.WARC_ROUND_TRIP_SQL,
        pages=pages_df,
    )


def test_plan_matches_sql(spark, typical_dir):
    result_df = plans.warc_round_trip(spark, typical_dir)
    assert_same_rows(
        result_df, plans.WARC_ROUND_TRIP_SQL, pages=Path(typical_dir, "pages.parquet")
    )


def test_each_record_becomes_a_gzip_member_in_the_sidecar_index(spark, tmp_path, out):
    uncompressed = b"".join(EXTERNAL_RECORDS)
    source_dir = write_raw_archive(
        tmp_path, gzip.compress(uncompressed[:30]) + gzip.compress(uncompressed[30:])
    )
    summary_df = warc.normalise_archives(spark, source_dir, out)
    archive = Path(out, "a b%20.warc.gz").read_bytes()
    index = [
        json.loads(line)
        for line in Path(out, f"a b%20.warc.gz{warc.INDEX_SUFFIX}")
        .read_text()
        .splitlines()
    ]
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == EXTERNAL_RECORDS
    assert gzip.decompress(archive) == uncompressed
    assert to_sorted_tuples(summary_df) == [("a b%20.warc.gz", 2, len(archive))]
    record_df = warc.read_records(
        warc.read_index(spark, out).filter("url = 'urn:x'"), out
    )
    assert to_sorted_tuples(record_df, "record_type", "page_id", "payload") == [
        ("resource", None, b"hi")
    ]


def test_truncated_archive_fails_job_without_partial_output(spark, tmp_path, out):
    # The second record is deliberately truncated.
    with pytest.raises(Exception, match="incomplete"):
        warc.normalise_archives(
            spark,
            write_raw_archive(
                tmp_path, gzip.compress(EXTERNAL_RECORDS[0] + EXTERNAL_RECORDS[1][:-5])
            ),
            out,
        )
    assert not list(Path(out).glob("*.warc.gz*"))


def test_rejects_non_empty_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(
            table(spark, PAGES[:1], PAGE_SCHEMA), write_raw_archive(tmp_path, b"")
        )
