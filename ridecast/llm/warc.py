"""Write pages to WARC archives with payload deduplication, and read the archives back.

Each task attempt writes uniquely named files and emits one row per file. Spark commits the rows of one attempt per
task to a manifest. Readers only open files in the manifest, so orphaned files from failed attempts are never read.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import Batches, map_partitions, slice_batches
from ridecast.llm.scratch import resolve_filesystem
from ridecast.llm.warc_records import (
    Record,
    WarcError,
    encode_record,
    labelled_digest,
    read_records,
)
from ridecast.operators.blocks import MAX_PARTITIONS
from ridecast.operators.joins import join_lookup
from ridecast.operators.ordering import number_rows
from ridecast.sources.workspace import exists

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, date string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string, path string, offset bigint"
)

_MANIFEST = "manifest.parquet"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:x-unknown:url"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append ``pages`` (``page_id, url, html``) to the archives in ``folder``, one record per row; return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Null ids rank lowest, and exact duplicates of the response row
    are also written as responses. Null html becomes an empty payload. Spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. A page is never split across records, even if it exceeds
    ``max_file_bytes``, and empty input writes no archive file.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    records = records.withColumn("sha1", F.sha1("payload"))
    records = records.withColumn(
        "record", F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    )

    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "record")).alias("original"),
        F.count("*").alias("pages"),
    )
    joined_df = join_lookup(
        records,
        originals.where("pages > 1").drop("pages"),
        ["sha1"],
        "left",
        array_length=12,
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Batches) -> Iterator[list]:
        rows = (
            page
            for batch in slice_batches(batches, "payload", _BATCH_BYTES)
            for page in batch.to_pylist()
        )
        members = (_encode_page_record(page, date) for page in rows)
        for first in members:
            yield [
                [value]
                for value in _write_archive_file(
                    folder, itertools.chain([first], members), max_file_bytes
                )
            ]

    manifest_path = posixpath.join(folder, _MANIFEST)
    manifest_df = map_partitions(
        joined_df, write_files, "file string, records bigint, bytes bigint"
    )
    manifest_df.write.mode("append").parquet(manifest_path)
    return pages.sparkSession.read.schema(manifest_df.schema).parquet(manifest_path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row per record from the manifest's files, or all ``*.warc.gz`` without a manifest.

    Revisit records have a null ``payload`` but carry the length and digest of the original payload. A truncated or
    malformed file, or a digest mismatch, fails the job with an error that includes the file path and offset.
    """
    manifest_path = posixpath.join(folder, _MANIFEST)
    if exists(spark, manifest_path):
        manifest_df = spark.read.schema("file string").parquet(manifest_path)
        paths = manifest_df.select(
            F.concat(F.lit(posixpath.join(folder, "")), "file").alias("path")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        paths = reader.load(folder).select("path")
    files = number_rows(paths, ["path"])
    num_partitions = min(max(files.total, 1), MAX_PARTITIONS)
    partitioned_df = files.rows.repartitionById(
        num_partitions, (F.col("position") % num_partitions).cast("int")
    )
    return map_partitions(partitioned_df, _read_files, RECORD_SCHEMA)


def _encode_page_record(page: dict, date: str) -> bytes:
    url = page["url"]
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _UNKNOWN_URL if url is None else _UNSAFE_IN_HEADER.sub(_percent_encode, url)
        ),
        "WARC-Payload-Digest": labelled_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["record"] == page["record"]:
        return encode_record(fields, header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["record"]),
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields | revisit_fields, header)


def _record_id(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def _write_archive_file(
    folder: str, members: Iterator[bytes], max_bytes: int
) -> tuple[str, int, int]:
    """Write gzip members to a new file until ``max_bytes`` or end of input; return its name, record count and size."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}.warc.gz"
    num_records = 0
    size = 0
    with filesystem.open_output_stream(
        posixpath.join(path, name), compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for member in members:
            num_records, size = num_records + 1, size + file.write(member)
            if size >= max_bytes:
                break
    return name, num_records, size


def _read_files(batches: Batches) -> Iterator[list]:
    rows, size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file_records(path):
            rows.append((*_record_to_row(record), path, record.offset))
            size += len(record.block)
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield list(zip(*rows))
                rows, size = [], 0
    if rows:
        yield list(zip(*rows))


def _read_file_records(path: str) -> Iterator[Record]:
    filesystem, resolved_path = resolve_filesystem(path)
    with filesystem.open_input_stream(resolved_path, compression=None) as file:
        try:
            yield from read_records(io.BufferedReader(file, _BATCH_BYTES))
        except WarcError as error:
            raise WarcError(f"{path}: {error}") from error


def _record_to_row(record: Record) -> tuple:
    get_field = record.fields.get
    headers, payload = record.message()
    is_revisit = get_field("warc-type") == "revisit"
    url = get_field("warc-target-uri")
    digest = get_field("warc-payload-digest")
    return (
        _parse_int(get_field("page-id")),
        None if url == _UNKNOWN_URL else url,
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-date"),
        None if is_revisit else payload,
        _parse_int(headers.get("content-length")) if is_revisit else len(payload),
        digest and digest.partition(":")[2],
        _parse_int(get_field("refers-to-page-id")),
        get_field("warc-refers-to"),
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
