import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from snaptrain.llm.warc import read_archives, write_archives
from snaptrain.llm.warc_format import read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, with_extra_columns
from tests.rows import values

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025-01-01\r\n"
    b"Note: folded\r\n\tline\r\nContent-Length: 9\r\n\r\none\r\n\r\ntw\r\n\r\n"
)


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_warc_records(*frames, limit=1 << 20):
    return list(read_records(io.BytesIO(b"".join(frames)), limit))


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = Random(1)
    html_pages = [f"<html><p>{generate_text(rng, 200)}</p></html>" for _ in range(200)]
    html_pages += [
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        "a" * 500_000,
        generate_text(rng, 600_000),
        *html_pages[:1] * 100,
    ]
    rng.shuffle(html_pages)
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl [1] 100%"
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    write_archives(table(spark, PAGES_SCHEMA, rows), str(archive_dir), NOON)
    return archive_dir, [(html or "").encode() for html in html_pages]


@pytest.mark.parametrize(
    "streaming_bytes", [1 << 30, 0], ids=["fetched whole", "streamed"]
)
def test_pages_round_trip_losslessly(spark, archived, streaming_bytes):
    archive_dir, payloads = archived
    rows = read_archives(
        spark, str(archive_dir), streaming_bytes=streaming_bytes
    ).collect()

    records = sorted(rows, key=lambda record: int(record.page_id))
    for page_id, (record, payload) in enumerate(zip(records, payloads, strict=True)):
        assert (record.url, record.error) == (f"http://example.com/{page_id}", None)
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            _digest(payload),
        )
        original = records[payloads.index(payload)]
        actual = record.record_type, record.refers_to, record.payload
        if original is record:
            assert actual == ("response", None, payload)
        else:
            assert actual == ("revisit", original.page_id, None)
            assert (
                record.headers["warc-refers-to"] == original.headers["warc-record-id"]
            )


def test_standard_zstd_decoder_reads_archives_with_embedded_dictionary(archived):
    archive_dir, payloads = archived
    n_records = 0
    for path in archive_dir.glob("*.warc.zst"):
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            content, read_across_frames=True
        )
        n_records += reader.read().count(b"WARC/1.1\r\n")
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(content[8 + size :]).dict_id
            == dictionary.dict_id()
        )
    assert n_records == len(payloads)


def test_reads_third_party_archives():
    dictionary = zstandard.ZstdCompressionDict(RECORD * 3)
    dictionary_frame = struct.pack("<II", 0x184D2A5D, len(RECORD) * 3) + RECORD * 3
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A51, 2) + b"hi"

    first, second = _read_warc_records(dictionary_frame, frame, extension_frame, frame)
    assert (first.offset, second.offset) == (
        len(dictionary_frame),
        len(dictionary_frame + frame + extension_frame),
    )
    assert (second.headers["note"], second.payload) == ("folded line", b"one\r\n\r\ntw")


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (RECORD.replace(b"Length: 9", b"Length: 8"), "Content-Length"),
        (RECORD.replace(b"Length: 9", b"Length: -9"), "Content-Length"),
        (RECORD[:-4], "Content-Length"),
        (RECORD * 2, "Content-Length"),
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"Note:", b"Note"), "no name"),
        (RECORD.replace(b"Note:", b"WARC-Payload-Digest: sha1:"), "digest"),
        (RECORD + bytes(2 << 20), "more than"),
    ],
    ids=range(9),
)
def test_reader_reports_malformed_record_and_continues(damaged, error):
    invalid_record, valid_record = _read_warc_records(
        zstandard.compress(damaged), zstandard.compress(RECORD)
    )

    assert error in invalid_record.error and invalid_record.payload is None
    assert (valid_record.error, valid_record.payload_bytes) == (None, 9)


def test_detects_corrupt_and_truncated_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (valid_record,) = _read_warc_records(frame)
    for offset in range(1, len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        for corrupt_frame in (flipped, frame[:offset]):
            first, *rest = _read_warc_records(frame, corrupt_frame)
            assert (
                first == valid_record and rest and all(record.error for record in rest)
            )


def test_reader_resynchronizes_after_corrupt_frame():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    # These frames are intentionally corrupt. The zeros make the next frame span two scan chunks.
    corrupt_frames = [bytes(size) for size in range((1 << 16) - 4, (1 << 16) + 2)]
    for offset in range(1, len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        corrupt_frames += [flipped, frame[:offset], frame[offset:]]
    for corrupt_frame in corrupt_frames:
        records = _read_warc_records(frame, corrupt_frame, frame, frame)
        resume_offset = len(frame + corrupt_frame)
        assert [record.offset for record in records] == [
            0,
            len(frame),
            resume_offset,
            resume_offset + len(frame),
        ]
        assert [record.payload_bytes for record in records] == [9, None, 9, 9]


def test_skips_oversized_frames():
    noise = Random(1).randbytes(300_000)
    valid_frame = zstandard.compress(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A51, len(noise)) + noise

    large, small = _read_warc_records(
        extension_frame,
        zstandard.compress(noise + valid_frame + noise),
        valid_frame,
        limit=1000,
    )
    assert "more than 1000" in large.error and small.payload_bytes == 9


@pytest.mark.parametrize(
    "streaming_bytes", [1 << 30, 0], ids=["fetched whole", "streamed"]
)
def test_missing_bytes_corrupt_only_one_record(
    spark, archived, tmp_path, streaming_bytes
):
    content = min(archived[0].glob("*.warc.zst")).read_bytes()
    offsets = [record.offset for record in _read_warc_records(content, limit=1 << 28)]
    (tmp_path / "a.warc.zst").write_bytes(
        content[: offsets[2] + 20] + content[offsets[2] + 50 :]
    )

    records = read_archives(
        spark, str(tmp_path), streaming_bytes=streaming_bytes
    ).collect()
    assert len(records) == len(offsets)
    assert [record.offset for record in records if record.error] == [offsets[2]]


def test_row_edge_cases(spark, tmp_path):
    rows = [
        (2, "http://a/\r\nWARC-Type: é", "same"),
        (1, None, "same"),
        (1, None, "same"),
    ]
    rows += [
        (None, "u", "same"),
        *[(None, "u", "no id")] * 2,
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, rows), "id", "original", "key", "_found"
    )
    write_archives(pages_df, str(tmp_path / "odd"), NOON, min_revisit_bytes=4)
    write_archives(pages_df.limit(0), str(tmp_path / "none"), NOON)

    records_df = read_archives(spark, str(tmp_path / "odd"))
    assert values(records_df, "page_id", "record_type", "refers_to", "url") == [
        *[("1", "response", None, "about:blank")] * 2,
        ("2", "revisit", "1", "http://a/%0D%0AWARC-Type:%20%C3%A9"),
        ("3", "response", None, "u"),
        ("4", "response", None, "u"),
        *[(None, "response", None, "u")] * 2,
        (None, "revisit", "1", "u"),
    ]
    assert values(read_archives(spark, str(tmp_path / "none"))) == []
