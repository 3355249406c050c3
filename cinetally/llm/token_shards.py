"""Binary training shards: token ids packed by best-fit decreasing (Ding et al., 2024).

Each task tokenizes its documents, then packs and writes a few million tokens at a time, so token ids are
never shuffled. A shard consists of two NumPy files:

``<name>.ids.npy``
    One sequence per row, padded with the end token id. A trainer can memory-map it.
``<name>.segments.npz``
    ``cu_seqlens``, the cumulative segment lengths of the flattened matrix, where a row's padding also
    counts as a segment; ``position_resets``, one bit per token, set where position ids restart at 0; and
    each document piece's ``segment``, ``doc_id`` (valid if ``has_id``), ``piece`` and ``start``.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinetally.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from cinetally.llm.task_files import (
    Batches,
    create_file,
    open_file,
    make_part_names,
    read_files,
    write_files,
)
from cinetally.llm.tokens import (
    PIECE_SCHEMA,
    SEQUENCE_TOKENS,
    Encoder,
    Vocabulary,
    tokenize_batches,
    select_tokenizer_input,
)

SHARD_TOKENS = 8_000_000
IDS_SUFFIX = ".ids.npy"
SEGMENTS_SUFFIX = ".segments.npz"


class CapacitySegmentTree:
    """Segment tree indexing open sequences by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, remaining_capacity: int) -> None:
        self._sequences[remaining_capacity].append(sequence_id)
        self._update(remaining_capacity)

    def take_best_fit(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining_capacity = node - self._leaves
        sequence_id = self._sequences[remaining_capacity].pop()
        self._update(remaining_capacity)
        return sequence_id, remaining_capacity

    def _update(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._most[node] = (
            remaining_capacity if self._sequences[remaining_capacity] else 0
        )
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack pieces and return their start offsets in the flattened matrix: ``sequence * capacity + offset``."""
    offsets = np.empty(len(lengths), np.int64)
    tree = CapacitySegmentTree(capacity)
    num_sequences = 0
    for piece_index in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece_index])
        sequence_id, remaining_capacity = tree.take_best_fit(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        offsets[piece_index] = (sequence_id + 1) * capacity - remaining_capacity
        tree.add(sequence_id, remaining_capacity - length)
    return offsets


def write_token_shards(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack all documents into shards of about ``shard_tokens`` tokens under ``path`` and return the manifest.

    A document is split only if it exceeds ``capacity``, and no tokens are dropped. A null or empty text
    encodes to just the end token. Rows with a null or duplicate ``doc_id`` are all packed. Empty input
    produces no shards.
    """
    write_partition = partial(_write_shards, vocabulary, capacity, shard_tokens)
    manifest_schema = "shard string, file string, sequences bigint, tokens bigint"
    return write_files(
        select_tokenizer_input(documents), path, write_partition, manifest_schema
    )


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read shard pieces in the ``tokenize_documents`` schema, plus ``shard``, ``sequence`` and ``offset``."""
    return read_files(
        manifest,
        _read_shard,
        f"{PIECE_SCHEMA}, shard string, sequence bigint, offset bigint",
    )


def position_ids(position_resets: np.ndarray, capacity: int) -> np.ndarray:
    """Compute each token's position within its segment from rows of ``position_resets``."""
    columns = np.arange(capacity)
    return columns - np.maximum.accumulate(
        np.unpackbits(position_resets, 1, capacity) * columns, axis=1
    )


def _write_shards(
    vocabulary: Vocabulary,
    capacity: int,
    shard_tokens: int,
    folder: str,
    batches: Batches,
) -> Batches:
    encoder = Encoder(vocabulary)
    for shard_index, pieces in enumerate(
        _batch_into_shards(tokenize_batches(batches, encoder, capacity), shard_tokens)
    ):
        lengths = pieces["length"].to_numpy()
        offsets = best_fit_decreasing(lengths, capacity)
        matrix = np.full(
            (offsets.max() // capacity + 1, capacity), encoder.end_id, encoder.id_type
        )
        token_ids = np.split(
            get_bytes_and_offsets(pieces["ids"])[0].view(np.uint32), np.cumsum(lengths)
        )
        for offset, piece_token_ids in zip(offsets, token_ids):
            matrix.ravel()[offset : offset + len(piece_token_ids)] = piece_token_ids

        shard_name, file_name = make_part_names(shard_index)
        with create_file(f"{folder}/{file_name}{IDS_SUFFIX}") as stream:
            np.save(stream, matrix)
        with create_file(f"{folder}/{file_name}{SEGMENTS_SUFFIX}") as stream:
            stream.write(_serialise_segments(pieces, offsets, matrix.shape))
        entry = {
            "shard": shard_name,
            "file": file_name,
            "sequences": len(matrix),
            "tokens": lengths.sum(),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _batch_into_shards(
    pieces: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Buffer pieces and yield a batch whenever they reach ``shard_tokens``. The last batch may be smaller."""
    buffer, buffered_tokens = [], 0
    for batch in pieces:
        while batch.num_rows:
            cumulative_tokens = buffered_tokens + np.cumsum(batch["length"].to_numpy())
            split_index = min(
                np.searchsorted(cumulative_tokens, shard_tokens) + 1, batch.num_rows
            )
            buffer.append(batch[:split_index])
            batch = batch[split_index:]
            buffered_tokens = cumulative_tokens[split_index - 1]
            if buffered_tokens >= shard_tokens:
                shard = pa.concat_batches(buffer)
                buffer = []
                buffered_tokens = 0
                yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _serialise_segments(
    pieces: pa.RecordBatch, offsets: np.ndarray, shape: tuple[int, int]
) -> bytes:
    size = shape[0] * shape[1]
    cu_seqlens = np.unique(
        np.concatenate([offsets, offsets + pieces["length"].to_numpy(), [size]])
    )
    resets = np.zeros(size, bool)
    resets[cu_seqlens[:-1]] = True
    archive = io.BytesIO()
    np.savez_compressed(
        archive,
        cu_seqlens=cu_seqlens,
        position_resets=np.packbits(resets.reshape(shape), axis=1),
        segment=np.searchsorted(cu_seqlens, offsets),
        doc_id=pieces["doc_id"].fill_null(0).to_numpy(),
        has_id=pieces["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        piece=pieces["piece"].to_numpy(),
        start=pieces["start"].to_numpy(),
    )
    return archive.getvalue()


def _read_shard(entry: dict) -> Batches:
    with open_file(entry["path"] + IDS_SUFFIX) as stream:
        matrix = np.load(io.BytesIO(stream.read()))
    with open_file(entry["path"] + SEGMENTS_SUFFIX) as stream:
        segments = dict(np.load(stream))
    starts, ends = (
        segments["cu_seqlens"][segments["segment"] + shift] for shift in (0, 1)
    )
    token_ids = np.concatenate(
        [matrix.ravel()[start:end] for start, end in zip(starts, ends)], dtype=np.uint32
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(segments["doc_id"], mask=~segments["has_id"]),
            "piece": segments["piece"],
            "start": segments["start"],
            "length": ends - starts,
            "ids": to_binary_array(token_ids, lengths_to_offsets(ends - starts)),
            "shard": pa.repeat(entry["shard"], len(starts)),
            "sequence": starts // matrix.shape[1],
            "offset": starts % matrix.shape[1],
        }
    )
