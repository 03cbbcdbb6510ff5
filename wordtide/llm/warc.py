"""Write web archives (WARC 1.1, ISO 28500), make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. Normalisation
decompresses the file once, writes each record as a separate gzip member, and stores the member offsets in a sidecar
index. This allows random access to any record and lets a file be split across any number of tasks.

Tasks stream files one record at a time through Arrow's file systems, so a folder must be a ``file:``, ``hdfs:``,
``s3:``, ``s3a:``, ``gs:`` or ``abfs:`` location that all executors can access.
"""

from __future__ import annotations

import gzip
import io
import itertools
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.joins import join_spread
from wordtide.storage import StoredPath, materialize, scratch_tables

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Schema of a sidecar index entry: the location of a record's gzip member, and the record's metadata.
INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"

# Defined by the WARC specification: the record terminator and the identical-payload revisit profile.
_RECORD_END = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps each string output column to the WARC header it is read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_RECORD_FIELDS = pa.schema(
    [*[(name, pa.string()) for name in _HEADER_COLUMNS], ("payload", pa.binary())]
)

_BUFFER_BYTES = 1 << 20

# Input split size. Records that start in the same split of a file are read by the same task.
_SPLIT_BYTES = 1 << 22


class _WarcRecord(NamedTuple):
    headers: dict[str, str]
    head: bytes
    block: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    capture_time: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each ``(page_id, url, html)`` into a new ``folder``, as one level-1 gzip stream per task.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` gets a ``response`` record and the others get ``revisit`` records that refer
    to it. Duplicate rows are all written. A null id is omitted from the record and sorts last during deduplication;
    a null url becomes ``about:blank``. Other columns are ignored, and empty input produces no files.
    """
    target = _create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    pages = pages.withColumn("record_id", _record_id())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if first_record := next(records, None):
            path = (
                f"{target}/part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
            )
            with (
                _open_atomic_write(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                stream.writelines(itertools.chain([first_record], records))
            yield pa.record_batch({"path": [path]})

    with scratch_tables(pages.sparkSession, "warc") as store:
        original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
            "record_id"
        ]
        duplicates = store(
            pages.groupBy("digest", F.octet_length("payload").alias("payload_bytes"))
            .agg(original_id.alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        originals = duplicates.filter(
            F.col("payload_bytes") >= min_revisit_bytes
        ).select("digest", "original")
        joined = join_spread(
            pages, originals, ["digest"], "left", duplicates.select("digest", "copies")
        )
        store(
            joined.select(_serialise_record(capture_time).alias("record")).mapInArrow(
                write_partition, "path string"
            )
        )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` into a new ``folder``, with a gzip member per record and a sidecar index.

    A source file may contain one or more gzip streams with arbitrary boundaries. Record bytes and order are preserved.
    A file with no records produces an empty archive; a truncated or malformed file fails the job. Returns each new
    archive's ``file`` name, ``records`` and ``bytes``.
    """
    source_path = StoredPath(spark, source)
    source, target = source_path.uri(), _create_output_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_file(source, target, name, compression_level)]
                )

    names = [name for name in source_path.names() if name.endswith(ARCHIVE_SUFFIX)]
    files = pa.table(
        {
            "task": pa.array(range(len(names)), pa.int32()),
            "file": pa.array(names, pa.string()),
        }
    )
    partitioned_files = spark.createDataFrame(files).repartitionById(
        max(len(names), 1), "task"
    )
    return materialize(
        partitioned_files.mapInArrow(
            normalise_partition, "file string, records long, bytes long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, returning one row per record."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records listed in ``index``. Filter the index first to read a subset.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to_record``, ``page_id`` and the stored ``payload``.
    For an HTTP message, the payload is the message body.
    """
    source = StoredPath(index.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (name, _), split in itertools.groupby(
            entries, lambda entry: (entry["file"], entry["split"])
        ):
            yield pa.RecordBatch.from_pylist(
                list(_fetch_records(f"{source}/{name}", split)), _RECORD_FIELDS
            )

    locations = index.select(
        "file",
        "offset",
        "length",
        F.floor(F.col("offset") / _SPLIT_BYTES).alias("split"),
    )
    # Derive the partition count from the total record size, since the index is far smaller than the records.
    num_partitions = (index.agg(F.sum("length")).first()[0] or 0) // _SPLIT_BYTES + 1
    sorted_locations = locations.repartition(
        num_partitions, "file", "split"
    ).sortWithinPartitions("file", "offset")
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD_FIELDS)
    return sorted_locations.mapInArrow(read_partition, schema).withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and SHA-256 digest are computed from the stored bytes. A revisit takes them from the response it references,
    and ``refers_to`` is that response's page id; all three are null if the response is not in ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    record_metadata = materialize(
        records.select(
            "page_id",
            "record_type",
            F.when(is_revisit, F.col("refers_to_record"))
            .otherwise(F.col("record_id"))
            .alias("holder_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    metadata_cols = ["page_id", "payload_bytes", "payload_digest"]
    non_revisits = record_metadata.filter(~is_revisit)
    revisits = record_metadata.filter(is_revisit)
    originals = non_revisits.groupBy("holder_id").agg(
        F.min(F.struct(*metadata_cols)).alias("holder")
    )
    resolved = join_spread(
        revisits.select("page_id", "record_type", "holder_id"),
        originals,
        ["holder_id"],
        "left",
    )
    refers_to = F.col("holder.page_id").alias("refers_to")
    resolved = resolved.select(
        "page_id",
        "holder.payload_bytes",
        "holder.payload_digest",
        "record_type",
        refers_to,
    )
    return resolved.unionByName(
        non_revisits.select(*metadata_cols, "record_type"), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so a retried task writes the same records."""
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialise_record(capture_time: str) -> Column:
    """Serialise a page as a complete WARC record, omitting headers with null values."""
    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    http_head = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(capture_time),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_head) + F.octet_length(body)).cast(
            "string"
        ),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_head)
    return F.concat(head.cast("binary"), body, F.lit(_RECORD_END))


def _parse_records(stream: BinaryIO) -> Iterator[_WarcRecord]:
    """Parse records from a decompressed archive. Blocks are delimited by ``Content-Length``, regardless of content."""
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        head = b"".join(lines)
        unfolded = re.sub(
            r"\n[ \t]+", " ", head.decode(errors="replace").replace("\r", "")
        )
        fields = (line.partition(":") for line in unfolded.split("\n"))
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length or not lines[-1]:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is incomplete"
            )
        yield _WarcRecord(headers, head, block)


def _extract_header_columns(
    record: _WarcRecord, names: Iterable[str]
) -> dict[str, str | None]:
    return {name: record.headers.get(_HEADER_COLUMNS[name]) for name in names}


def _normalise_file(
    source: str, target: str, name: str, compression_level: int
) -> dict:
    fs, path = _resolve_filesystem(f"{source}/{name}")
    count = offset = 0
    # Close the sidecar after the archive so that it never references an incomplete archive.
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        _open_atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as sidecar,
        _open_atomic_write(f"{target}/{name}") as archive,
    ):
        for record in _parse_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
            member = gzip.compress(
                record.head + record.block + _RECORD_END, compression_level, mtime=0
            )
            location = {"file": name, "offset": offset, "length": len(member)}
            archive.write(member)
            sidecar.write(
                f"{json.dumps(location | _extract_header_columns(record, ['record_id', 'record_type', 'url']))}\n".encode()
            )
            count, offset = count + 1, offset + len(member)
    return {"file": name, "records": count, "bytes": offset}


def _fetch_records(uri: str, entries: Iterable[dict]) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as archive:
        for entry in entries:
            (record,) = _parse_records(
                io.BytesIO(
                    gzip.decompress(archive.read_at(entry["length"], entry["offset"]))
                )
            )
            is_http = record.headers.get("content-type", "").startswith(
                "application/http"
            )
            payload = (
                record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
            )
            yield _extract_header_columns(record, _HEADER_COLUMNS) | {
                "payload": payload
            }


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    path = StoredPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.uri()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
