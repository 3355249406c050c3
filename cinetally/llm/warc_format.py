"""WARC records (ISO 28500) and their Zstandard container, following the IIPC specification.

An archive may start with a skippable frame that holds a compression dictionary, which may itself be
compressed. Each record is stored as one frame, and other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, the dictionary frame and skippable frames.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = {struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)}

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
FIELD_PATTERN = r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)"
DATE_PATTERN = (
    r"[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z)?)?)?"
)
LENGTH_PATTERN = r"[0-9]{1,18}"
BLANK_LINE = b"\r\n\r\n"

READ_CHUNK_BYTES = 8 << 10
MAX_DICTIONARY_BYTES = 64 << 20


class WarcError(ValueError):
    """Raised when part of an archive is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with its decompressed content or a decoding error."""

    offset: int
    size: int
    content: bytes | None = None
    error: str | None = None


class Record(NamedTuple):
    """A validated record with lowercase field names. A revisit has no payload but may declare its size."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decode a seekable archive one frame at a time.

    A frame that is corrupt or exceeds ``max_bytes`` is yielded with an error, and reading resumes at the next one.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    end = stream.seek(0, 2)
    while stream.seek(offset) < end:
        try:
            magic = stream.read(4)
            if magic in SKIPPABLE_MAGICS:
                size = int.from_bytes(stream.read(4), "little")
                if offset + 8 + size > end:
                    raise WarcError("the skippable frame is cut off")
                if offset == 0 and magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(
                        _read_dictionary(stream, size)
                    )
                stream.seek(offset + 8 + size)
            else:
                stream.seek(offset)
                content = _decode_frame(stream, decompressor, max_bytes)
                yield Frame(offset, stream.tell() - offset, content)
        except (WarcError, zstandard.ZstdError) as error:
            yield Frame(
                offset, _seek_next_frame(stream, offset + 1) - offset, error=str(error)
            )
        offset = stream.tell()


def _read_dictionary(stream: BinaryIO, size: int) -> zstandard.ZstdCompressionDict:
    if size > MAX_DICTIONARY_BYTES:
        raise WarcError(f"the dictionary exceeds {MAX_DICTIONARY_BYTES} bytes")
    content = stream.read(size)
    if content.startswith(FRAME_MAGIC):
        stream.seek(-size, 1)
        content = _decode_frame(
            stream, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _decode_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position and advance the stream to the end of the frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(READ_CHUNK_BYTES)):
            raise WarcError("the frame is cut off")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise WarcError(f"the frame holds more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), 1)
    return bytes(content)


def _seek_next_frame(stream: BinaryIO, offset: int) -> int:
    while True:
        stream.seek(offset)
        chunk = stream.read(READ_CHUNK_BYTES)
        if FRAME_MAGIC in chunk:
            return stream.seek(offset + chunk.index(FRAME_MAGIC))
        if len(chunk) < READ_CHUNK_BYTES:
            return stream.tell()
        offset += READ_CHUNK_BYTES - len(FRAME_MAGIC)


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its fields, lengths and digests."""
    header, _, rest = content.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    fields = _parse_fields(lines)
    length = int(fields["content-length"])
    if rest[length:] != BLANK_LINE:
        raise WarcError("the record does not end where Content-Length says")
    block = rest[:length]
    _check_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            rf"(?im)^content-length:[ \t]*({LENGTH_PATTERN})\s*$",
            http_header.decode("latin-1"),
        )
        return Record(fields, None, int(length_match[1]) if length_match else None)
    # Skip chunked, truncated or segmented payloads: their digest covers different bytes than those stored here.
    if not re.search(
        rb"(?im)^transfer-encoding:", http_header
    ) and fields.keys().isdisjoint({"warc-truncated", "warc-segment-number"}):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload))


def _parse_fields(lines: list[str]) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := re.fullmatch(FIELD_PATTERN, line)):
            raise WarcError("a header line is not a field")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        if name in fields and name in REQUIRED_FIELDS:
            raise WarcError(f"the field {name} is repeated")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise WarcError(f"the field {name} is missing")
    for name, pattern in (
        ("content-length", LENGTH_PATTERN),
        ("warc-date", DATE_PATTERN),
    ):
        if not re.fullmatch(pattern, fields[name]):
            raise WarcError(f"the field {name} is malformed")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"the field {name} does not match the content")
