"""Read and write Zstandard-compressed WARC files. Each file is streamed record by record in one task."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinetally.llm import task_files
from cinetally.llm.frames import broadcast_if_small, clean_text_column
from cinetally.llm.task_files import Batches, create_file, open_file, make_part_names
from cinetally.llm.warc_format import (
    Frame,
    WarcError,
    build_dictionary_frame,
    format_record,
    parse_record,
    read_frames,
    sha1_digest,
)
from cinetally.sources.filesystem import Folder, literal_path
from cinetally.store.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_URN_PREFIX = "urn:cinetally:page:"
# Profile URI that the WARC standard defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

ARCHIVE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return each archive's ``path`` from the folder's manifest, falling back to a recursive listing."""
    if Folder(spark, path).exists(task_files.MANIFEST):
        return task_files.read_manifest(spark, path)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(literal_path(str(path))).select("path")


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archive at each ``path`` into one row per record, with location, header ``fields`` and payload.

    If ``strict``, a corrupt frame or a record with an invalid header, length or digest fails the job.
    Otherwise it yields a row with its location and an ``error``, and reading continues. An empty file
    yields no records. Archives are streamed, so they can be of any size.
    """
    read_fn = partial(_read_archive, strict, max_record_bytes)
    return task_files.read_files(
        archives.select("path"), read_fn, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html`` under ``path``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest ``page_id`` become
    response records and the rest become revisits. Null HTML is written as empty, a missing URL defaults to
    the record id, and a page without an id is always a response. Duplicate rows each get a record.
    """
    text_columns = (clean_text_column(name).alias(name) for name in ("url", "html"))
    pages = pages.select(F.col("page_id").cast("bigint"), *text_columns)
    pages = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    duplicate_payloads = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    originals = broadcast_if_small(
        materialize(duplicate_payloads.drop("last_id"), "repeated-payloads")
    )
    refers_to = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias(
        "refers_to"
    )
    payload = F.col("html").cast("binary")
    records = pages.join(originals, "digest", "left").select(
        "page_id", "url", payload, refers_to
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_archives, date, archive_bytes)
    return task_files.write_files(
        records, path, write_fn, "file string, records bigint, bytes bigint"
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; null for any other id."""
    return F.regexp_extract(record_id, rf"^<{PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _read_archive(strict: bool, max_record_bytes: int, archive: dict) -> Batches:
    rows, buffered_bytes = [], 0
    with open_file(archive["path"]) as stream:
        for frame in read_frames(stream, max_record_bytes):
            row = {
                **archive,
                "offset": frame.offset,
                "frame_bytes": frame.size,
                **_frame_to_row(frame),
            }
            if strict and "error" in row:
                raise WarcError(f"{row['path']} at byte {frame.offset}: {row['error']}")
            rows.append(row)
            buffered_bytes += len(frame.content or row["error"])
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _frame_to_row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except WarcError as error:
        return {"error": str(error)}
    fields = record.fields
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        **record._asdict(),
    }


def _write_archives(
    date: str, archive_bytes: int, folder: str, batches: Batches
) -> Batches:
    records = (
        _format_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_index in count():
        if not (sample := _take_bytes(records, min(TRAINING_BYTES, archive_bytes))):
            return
        dictionary = _train_dictionary(sample)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        file_name = make_part_names(file_index)[1] + ARCHIVE_SUFFIX
        with create_file(f"{folder}/{file_name}") as stream:
            bytes_written = (
                stream.write(build_dictionary_frame(dictionary)) if dictionary else 0
            )
            for records_written, record in enumerate(chain(sample, records), start=1):
                bytes_written += stream.write(compressor.compress(record))
                if bytes_written >= archive_bytes and records_written >= len(sample):
                    break
        yield pa.record_batch(
            {
                "file": [file_name],
                "records": [records_written],
                "bytes": [bytes_written],
            }
        )


def _take_bytes(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    sample = []
    while byte_budget > 0 and (record := next(records, None)):
        sample.append(record)
        byte_budget -= len(record)
    return sample


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None (no dictionary frame) if the sample is too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _format_page_record(
    date: str, page_id: int | None, url: str, html: bytes, refers_to: int | None
) -> bytes:
    digest = sha1_digest(html)
    urn = f"{PAGE_URN_PREFIX}{digest if page_id is None else page_id}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=URI_CHARACTERS) or urn,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER % len(html)
    if refers_to is None:
        return format_record(fields, http_header + html)
    original_record_id = f"<{PAGE_URN_PREFIX}{refers_to}>"
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_record_id,
    }
    return format_record(fields, http_header)
