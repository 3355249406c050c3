"""Tests for WARC reading and writing, using hand-built archives with synthetic corruption."""

import base64
import hashlib
import io
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F

from cinetally.llm import queries, warc
from cinetally.llm.warc_format import WarcError, parse_record, read_frames
from cinetally.sources.tables import read_table
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
HEADER = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n"


def build_warc_record(record_id, block=b"body", extra=b""):
    fields = b"WARC-Record-ID: <urn:test:%d>\r\n%sContent-Length: %d" % (
        record_id,
        extra,
        len(block),
    )
    return HEADER + fields + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_skippable_frame(magic_nibble, content):
    return (
        bytes([0x50 + magic_nibble, 0x2A, 0x4D, 0x18])
        + len(content).to_bytes(4, "little")
        + content
    )


def read_archive_frames(archive, max_bytes=1 << 20):
    return list(read_frames(io.BytesIO(archive), max_bytes))


@pytest.mark.parametrize("compress_dictionary", [False, True])
def test_decompresses_frames_with_leading_dictionary(compress_dictionary):
    records = [
        build_warc_record(n, generate_text(Random(n), 30).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2_048, records)
    records.append(build_warc_record(200, Random(0).randbytes(100_000)))
    compressed_frames = list(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records)
    )
    dictionary_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    archive = build_skippable_frame(0xD, dictionary_bytes) + build_skippable_frame(
        1, b"an extension"
    ).join(compressed_frames)

    decoded_frames = read_archive_frames(archive)

    assert [frame.content for frame in decoded_frames] == records
    assert [
        archive[frame.offset :][: frame.size] for frame in decoded_frames
    ] == compressed_frames
    assert all(
        frame.error for frame in read_archive_frames(b"".join(compressed_frames[:3]))
    )


def test_reading_resumes_after_corrupt_frame():
    valid = zstandard.ZstdCompressor(write_checksum=True).compress(build_warc_record(1))
    bad_checksum = valid[:-1] + bytes([valid[-1] ^ 1])
    oversized = zstandard.compress(build_warc_record(2, bytes(10_000)))
    frames = read_archive_frames(
        valid
        + bad_checksum
        + valid
        + b"junk" * 5_000
        + valid
        + oversized
        + valid
        + valid[:-9],
        5_000,
    )
    assert [frame.content for frame in frames] == [build_warc_record(1), None] * 4
    assert "cut off" in frames[-1].error
    assert (
        "cut off"
        in read_archive_frames(build_skippable_frame(0xD, b"dictionary")[:-1])[0].error
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (build_warc_record(1).replace(b"WARC/1.0", b"WARC/9"), "version"),
        (
            build_warc_record(1).replace(b"WARC-Type: metadata\r\n", b""),
            "warc-type is missing",
        ),
        (
            build_warc_record(1).replace(b"metadata", b"response"),
            "warc-target-uri is missing",
        ),
        (
            build_warc_record(1).replace(b"2024-03-01T", b"yesterday "),
            "warc-date is malformed",
        ),
        (
            build_warc_record(1).replace(b"Length: 4", b"Length: -4"),
            "content-length is malformed",
        ),
        (
            build_warc_record(1).replace(b"Length: 4", b"Length: 3"),
            "Content-Length says",
        ),
        (
            build_warc_record(1).replace(b"Length: 4", b"Length: 99"),
            "Content-Length says",
        ),
        (build_warc_record(1) + build_warc_record(2), "Content-Length says"),
        (build_warc_record(1, extra=b"no colon\r\n"), "not a field"),
        (build_warc_record(1, extra=b"content-length: 4\r\n"), "repeated"),
        (
            build_warc_record(1, extra=b"WARC-Block-Digest: sha1:AAAA\r\n"),
            "warc-block-digest",
        ),
        (
            build_warc_record(1, extra=b"WARC-Payload-Digest: sha256:00\r\n"),
            "warc-payload-digest",
        ),
    ],
)
def test_invalid_records_raise_descriptive_errors(content, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(content)


def test_accepts_folded_header_fields_and_hex_digests():
    digest = hashlib.sha256(b"a\r\n\r\nb").hexdigest().encode()
    fields = b"Note: one\r\n\ttwo\r\nWARC-Block-Digest: sha256:%s\r\n" % digest
    parsed = parse_record(build_warc_record(1, b"a\r\n\r\nb", fields))
    assert (parsed.fields["note"], parsed.payload) == ("one two", b"a\r\n\r\nb")


def test_reads_external_archives_in_strict_and_permissive_modes(spark, tmp_path):
    archive_dir = tmp_path / "a crawl 100%" / "deep"
    archive_dir.mkdir(parents=True)
    (archive_dir / "one.warc.zst").write_bytes(
        b"".join(
            map(
                zstandard.compress,
                [build_warc_record(1), b"junk", build_warc_record(3)],
            )
        )
    )
    (archive_dir / "empty.warc.zst").touch()
    (archive_dir / "notes.txt").write_text("no archive")
    archives_df = warc.list_archives(spark, archive_dir.parent)

    permissive_df = warc.read_archives(archives_df, strict=False).select(
        "record_id", F.isnull("error")
    )
    assert_rows(
        permissive_df, [("<urn:test:1>", True), (None, False), ("<urn:test:3>", True)]
    )
    with pytest.raises(Exception, match="one.warc.zst at byte"):
        warc.read_archives(archives_df).collect()


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(Random(0), 300_000),
        "x",
        "copied",
        "copied",
    ]
    pages = [
        (n, "http://example.org/a b\r\nForged: é" if n else None, text)
        for n, text in enumerate(texts)
    ]
    pages += [pages[-1], (None, "", "copied")]
    pages_df = (
        frame(spark, PAGE_SCHEMA, pages).withColumn("digest", F.lit("own")).coalesce(1)
    )
    manifest_df = warc.write_archives(
        pages_df, tmp_path, min_revisit_bytes=2, archive_bytes=1_000
    )
    (tmp_path / "part-of-a-lost-attempt.warc.zst").write_bytes(b"half a frame")

    records_df = warc.read_archives(warc.list_archives(spark, tmp_path))
    id_columns = (
        warc.parse_page_id(F.col(name))
        for name in ("record_id", "fields.`warc-refers-to`")
    )
    actual_df = records_df.select(
        *id_columns, F.col("payload").cast("string"), "payload_bytes", "fields.forged"
    )

    duplicate_id = len(texts) - 1
    expected = [
        (
            (n, duplicate_id - 1, None, 6, None)
            if n == duplicate_id
            else (n, None, html or "", len((html or "").encode()), None)
        )
        for n, _, html in pages
    ]
    assert_rows(actual_df, expected)
    assert manifest_df.count() > 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_archives(
        warc.write_archives(frame(spark, PAGE_SCHEMA, []), tmp_path)
    ).isEmpty()


def test_archives_with_many_pages_start_with_dictionary_frame(
    spark, sample_tables, tmp_path
):
    warc.write_archives(read_table(spark, sample_tables, "pages"), tmp_path)
    assert {file.read_bytes()[:4] for file in tmp_path.glob("*.warc.zst")} == {
        build_skippable_frame(0xD, b"")[:4]
    }


def test_report_covers_all_pages(spark, sample_tables):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(read_table(spark, sample_tables, "pages").collect()):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_ref = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_ref))
    assert_rows(queries.archived_pages(spark, sample_tables), expected)
