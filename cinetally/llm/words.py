"""Vectorized word splitting and shingle hashing for batches of texts."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinetally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Lookup tables that map a byte to 1 if it can be part of a word.
NON_WHITESPACE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALNUM_OR_NON_ASCII_MASK = bytes(
    byte > 0x7F or chr(byte).isalnum() for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``ids`` into ``vocabulary``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray
    byte_spans: np.ndarray

    def spans(self, row: int) -> np.ndarray:
        """Return the start and end offsets of each word in one text, in code points."""
        start, end = self.text_offsets[row : row + 2]
        code_point_offsets = lengths_to_offsets(self.data[start:end] & 0xC0 != 0x80)
        return code_point_offsets[
            self.byte_spans[self.offsets[row] : self.offsets[row + 1]] - start
        ]


def split_words(texts: pa.Array, word_byte_mask: bytes) -> Words:
    """Lowercase ASCII letters and split into words: maximal runs of bytes flagged in ``word_byte_mask``."""
    space_terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = get_bytes_and_offsets(space_terminated)
    in_word = np.frombuffer(data.tobytes().translate(word_byte_mask), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_and_separators = to_binary_array(data, np.append(boundaries, len(data))).view(
        pa.string()
    )
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    offsets = np.searchsorted(boundaries, text_offsets) // 2
    ids = words.indices.to_numpy()
    return Words(
        words.dictionary, ids, offsets, data, text_offsets, boundaries.reshape(-1, 2)
    )


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle ``hashes`` of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit fingerprint of each set for equality checks."""
        digests = [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets)
        ]
        return pa.array(digests, pa.binary())


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash shingles of ``shingle_size`` words, splitting on ASCII whitespace and lowercasing ASCII letters.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(texts, NON_WHITESPACE_MASK)
    distinct_words = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad short texts to one full shingle.
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.ids]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )
