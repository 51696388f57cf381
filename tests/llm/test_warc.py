"""Test WARC round trips, revisit records and corruption detection. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from ridecast.llm.warc import read_warc, write_warc
from ridecast.llm.warc_records import WarcError, encode_record, read_records
from tests.llm.corpora import collect_by_id, generate_text, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_RECORD = encode_record({"WARC-Type": "resource"}, b"some bytes")


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 7))


def make_corrupted_record(old, new):
    """Return a deliberately corrupted copy of the sample record inside a valid gzip member."""
    return gzip.compress(gzip.decompress(SAMPLE_RECORD).replace(old, new))


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_blocks_are_framed_by_length_not_by_content(stream):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        SAMPLE_RECORD,
        bytes(300_000),
        random.Random(0).randbytes(100_000),
    ]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(stream(b"".join(members))))
    assert [record.block for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(blocks))
    ]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (SAMPLE_RECORD[:-5], "ends inside"),
        (SAMPLE_RECORD[:-6] + bytes(6), "incorrect data check"),
        (
            make_corrupted_record(b"some bytes", b"sane bytes"),
            "block-digest does not match",
        ),
        (make_corrupted_record(b"Length: 10", b"Length: 9"), "Content-Length says"),
        (make_corrupted_record(b"Length: 10", b"Length: 11"), "Content-Length says"),
        (
            make_corrupted_record(b"Length: 10", b"Length: ten"),
            "unusable Content-Length",
        ),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "payload-digest does not match",
        ),
    ],
)
def test_corrupt_record_raises_with_byte_offset(damaged, complaint):
    with pytest.raises(WarcError, match=f"byte {len(SAMPLE_RECORD)}: .*{complaint}"):
        list(read_records(io.BytesIO(SAMPLE_RECORD + damaged)))


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    bodies = [
        *(f"<p>{generate_text(n % 20, 40, 'cc')}\r\n\r\n</p>" for n in range(50)),
        None,
        "",
        "é",
        "é",
        generate_text(0, 200_000),
    ]
    rows = [(n - 3, f"https://example.com/{n}", body) for n, body in enumerate(bodies)]
    manifest = write_warc(
        table(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes,
        max_file_bytes=4000,
    )
    (tmp_path / "left-by-a-lost-attempt.warc.gz").write_bytes(SAMPLE_RECORD[:-5])
    records = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")

    assert manifest.count() > 3
    assert len(records) == sum(row.records for row in manifest.collect()) == len(rows)
    last_id_by_body = {body or "": page_id for page_id, _, body in rows}
    for page_id, url, body in rows:
        record = records[page_id]
        payload = (body or "").encode()
        original_id = last_id_by_body[body or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record["url"], record["payload_bytes"], record["payload_digest"]) == (
            url,
            len(payload),
            digest,
        )
        if page_id == original_id or len(payload) < min_revisit_bytes:
            assert (record["record_type"], record["payload"], record["refers_to"]) == (
                "response",
                payload,
                None,
            )
        else:
            assert (record["record_type"], record["payload"], record["refers_to"]) == (
                "revisit",
                None,
                original_id,
            )
            assert record["refers_to_record"] == records[original_id]["record_id"]


def test_handles_null_and_duplicate_ids_and_escapes_urls(spark, tmp_path):
    rows = [
        (None, None, "x"),
        (1, "a b\r\nWARC-Type: forged", "x"),
        (1, "a b\r\nWARC-Type: forged", "x"),
    ]
    write_warc(table(spark, rows, PAGE_SCHEMA), str(tmp_path))
    records = (
        read_warc(spark, str(tmp_path))
        .select("page_id", "url", "record_type", "refers_to")
        .orderBy("page_id")
    )
    response = (1, "a%20b%0D%0AWARC-Type:%20forged", "response", None)
    assert list(map(tuple, records.collect())) == [
        (None, None, "revisit", 1),
        response,
        response,
    ]


def test_falls_back_to_directory_listing_without_manifest(spark, tmp_path):
    digest = hashlib.sha256(b"note").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n metadata\r\nWARC-Block-Digest: SHA-256:{digest}\r\nContent-Length: 4\r\n\r\n"
    (tmp_path / "other tool.warc.gz").write_bytes(
        gzip.compress(header.encode() + b"note\r\n\r\n") + SAMPLE_RECORD
    )
    records = (
        read_warc(spark, str(tmp_path))
        .orderBy("offset")
        .select("record_type", "payload")
        .collect()
    )
    assert list(map(tuple, records)) == [
        ("metadata", b"note"),
        ("resource", b"some bytes"),
    ]


def test_handles_empty_table(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
