"""Write pages to Zstandard-compressed WARC archives and read those archives as a DataFrame."""

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    try_url_decode,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrain.functions.clock import as_utc
from snaptrain.llm.batches import iter_slices
from snaptrain.llm.columns import add_lookup_columns, utf8_of
from snaptrain.llm.warc_format import (
    EMPTY_FRAME,
    compute_digest,
    format_record,
    read_records,
    start_archive,
)
from snaptrain.sources import files

SUFFIX = ".warc.zst"

# The standard WARC revisit profile for identical payloads, and each page's synthetic HTTP header.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"

_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, payload binary,"
    " payload_bytes bigint, payload_digest string, error string"
)
_BATCH_BYTES = 1 << 22
_BATCH_RECORDS = 2000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    min_revisit_bytes: int = 0,
    level: int = 3,
    dictionary_bytes: int = 1 << 15,
) -> None:
    """Write one WARC record per page to the new `folder`, with one archive per partition.

    Pages with identical HTML of at least `min_revisit_bytes` are deduplicated: the page with the
    minimum id is written as a `response`, and the others as `revisit` records that refer to it.
    Null HTML is treated as empty, and a missing URL becomes `about:blank`. Null ids sort last. Rows
    tied on the minimum id, or whose ids are all null, are each written as a response. Other columns
    are ignored, and empty input produces no records.

    Output goes through Spark's own writer, so any file system it supports works and retried tasks
    leave no partial files.
    """
    spark = pages.sparkSession
    date = f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(utf8_of(html_col), utf8_of(url_col), id_col).toDF(
        "html", "url", "id"
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            for chunk in iter_slices(batch["html"]):
                records = [
                    _format_page_record(date, **page)
                    for page in batch[chunk].to_pylist()
                ]
                dictionary_frame = b""
                if compressor is None:
                    dictionary_frame, compressor = start_archive(
                        records, dictionary_bytes, level
                    )
                frames = b"".join(
                    [dictionary_frame, *map(compressor.compress, records)]
                )
                yield pa.record_batch({"frames": [frames]})

    # The text writer copies bytes verbatim but appends a line separator, so use an empty frame.
    frames = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress_partition, "frames binary"
    )
    frames.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", 0
    ).text(folder, compression="none", lineSep=EMPTY_FRAME.decode())
    for name in files.list_folder(spark, folder):
        if name.startswith("part-"):
            files.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def read_archives(
    spark: SparkSession,
    location: str,
    *,
    max_record_bytes: int = 1 << 28,
    streaming_bytes: int = 1 << 26,
) -> DataFrame:
    """Read the `.warc.zst` files at or below `location`, returning one row per record.

    The columns are `archive`, the fields of `Record`, and `record_type`, `url`, `page_id` and
    `refers_to` from the record headers; the last two are string ids added by `write_archives`. A
    record that is corrupt or exceeds `max_record_bytes` produces a row with only `archive`,
    `offset` and `error`, and does not affect later records. An empty file or folder yields no rows.

    Spark loads archives of up to `streaming_bytes` in full. Tasks stream larger ones through
    Arrow's file systems, which must then be able to access `location`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open(path, content) as stream:
                    for record in read_records(stream, max_record_bytes):
                        yield {"archive": path, **record._asdict()}

    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    all_files = reader.load(files.literal(location), "binaryFile")
    is_small = col("length") <= streaming_bytes
    small_files = all_files.where(is_small).select("path", "content")
    archives = small_files.unionByName(
        all_files.where(~is_small).select("path"), allowMissingColumns=True
    )
    records = archives.mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches), schema),
        _RECORD_SCHEMA,
    )

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    return records.withColumns(
        {
            "record_type": get_header("warc-type"),
            "url": get_header("warc-target-uri"),
            "page_id": try_url_decode(get_header("page-id")),
            "refers_to": try_url_decode(get_header("refers-to-page-id")),
        }
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` that a page duplicates, if any. Only hashes are shuffled to find it."""
    content_hash = unhex(sha2("html", 256))
    first_page = F.min(when(isnotnull("id"), struct("id", "url")))
    originals = (
        pages.where(length("html") >= min_bytes)
        .groupBy(content_hash.alias("key"))
        .agg(first_page.alias("first"), count("*").alias("n_pages"))
        .where("n_pages > 1 AND first IS NOT NULL")
        .select("key", "first.*")
    )

    def build_columns(match: Column) -> dict[str, Column]:
        is_revisit = match.isNotNull() & ~match["id"].eqNullSafe(col("id"))
        reference = struct(
            match["id"].cast("string").alias("id"), match["url"].alias("url")
        )
        return {"original": when(is_revisit, reference), "id": col("id").cast("string")}

    return add_lookup_columns(
        pages, content_hash, originals, build_columns
    ).withColumnRenamed("id", "page_id")


def _encode_target_uri(url: bytes) -> str:
    return quote(url, safe=string.punctuation) or _PLACEHOLDER_URL


def _record_id(page_id: str | None, url: bytes, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(url)} {digest} {page_id!r}').urn}>"


def _format_page_record(
    date: str, html: bytes, url: bytes, page_id: str | None, original: dict | None
) -> bytes:
    digest = compute_digest(html)
    http_header = _HTTP_HEADER_TEMPLATE % len(html)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id and quote(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(headers, http_header + html)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": quote(original["id"]),
    }
    return format_record(headers | revisit_headers, http_header)


def _open(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    scheme, _, rest = path.partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    file_system, file_path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(file_path), _BATCH_BYTES)


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += len(record["payload"] or b"")
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
