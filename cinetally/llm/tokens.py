"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinetally.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concat_ranges,
    iter_slices_by_size,
)
from cinetally.llm.frames import KERNEL_BATCH_BYTES, clean_text_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
CACHED_WORDS = 500_000
WORDS_PER_CALL = 1_024

# Lookup tables that map a byte to 1 if it is in the class. UTF-8 lead bytes C2 and E1-E3 can start whitespace.
ASCII_LETTER_MASK = bytes(byte < 0x80 and chr(byte).isalpha() for byte in range(256))
ASCII_NON_LETTER_MASK = bytes(
    byte < 0x80 and not chr(byte).isalpha() for byte in range(256)
)
VISIBLE_LEAD_BYTE_MASK = bytes(
    0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4 for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and the end-of-document token id.

    The definition is serialized with the tasks, so only the driver needs access to the file.
    """

    definition: str = field(repr=False)
    end_id: int
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Self:
        """Load the tokenizer at ``path``, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        return cls(definition, end_id, _splits_at_words(json.loads(definition)))


class Encoder:
    """Tokenizer wrapper that caches token ids per word, with the same output as encoding whole texts.

    Caching is exact for the standard byte-level pre-tokenizer, which always splits between a letter and a
    following non-letter, and before a space that precedes a visible character. Other tokenizers receive
    whole texts. Special token strings in the input are encoded as plain text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.splits_at_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self.end_id = vocabulary.end_id
        self.id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab_size() - 1, self.end_id)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        id_bytes, word_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes. A full cache retains its oldest entries."""
        cache_limit = CACHED_WORDS if self._by_word else 0
        self._words, self._ids = self._words[:cache_limit], self._ids[:cache_limit]
        # Build the hash table on the input words and probe it with the cache, which keeps the table small.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that no token can span."""
    raw = data.tobytes()
    is_letter, is_non_letter, is_visible = (
        np.frombuffer(raw.translate(mask), bool)
        for mask in (ASCII_LETTER_MASK, ASCII_NON_LETTER_MASK, VISIBLE_LEAD_BYTE_MASK)
    )
    boundaries = is_letter[:-1] & is_non_letter[1:]
    boundaries[:-1] |= (data[1:-1] == ord(" ")) & is_visible[2:]
    return boundaries


def tokenize_documents(
    documents: DataFrame, vocabulary: Vocabulary, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document into the fewest chunks of at most ``max_tokens`` ids, without a shuffle.

    Each document ends with ``end_id``, and only its first ``piece`` can be short. ``start`` is the chunk's
    token offset in the document, and ``ids`` holds ``length`` little-endian uint32 values. Null or empty text
    yields only ``end_id``. Every row is a separate document, even if its ``doc_id`` is null or duplicated.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tokenize_batches(batches, Encoder(vocabulary), max_tokens)

    return select_tokenizer_input(documents).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


def select_tokenizer_input(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), clean_text_column().alias("text")
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition of :func:`select_tokenizer_input` rows. See :func:`tokenize_documents`."""
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["text"], KERNEL_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // max_tokens)
            rows = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = doc_lengths[rows] - max_tokens * (
                chunk_counts[rows] - 1 - chunk_indices
            )
            starts = np.maximum(ends - max_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(ids, np.append(0, offsets[rows] + ends)),
                }
            )
