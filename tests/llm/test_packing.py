import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinetally.llm import queries, token_shards, tokens
from cinetally.llm.packing import assemble_sequences, pack_pieces, plan_slots
from cinetally.sources.tables import read_table
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

SEQUENCE_LENGTH = 50
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(n), n) for n in range(40)),
    generate_text(Random(0), 3_000),
    " a" * 49,
]
ROWS = list(enumerate(TEXTS))
ROWS += [ROWS[9], (None, "no id")]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary.load()


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def reference_chunks(vocabulary, rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(vocabulary, [text for _, text in rows])
    ):
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence fill levels from naive best-fit-decreasing bin packing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_level = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if best_level:
            fill_levels.remove(best_level)
        fill_levels.append(best_level + length)
    return sorted(fill_levels)


def get_sequence_fill_levels(placements):
    """Return sorted fill levels for ``(sequence, offset, length)`` tuples, asserting no gaps or overlaps."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    return sorted(fill_levels.values())


@pytest.mark.parametrize("file", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, file):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 2_000)
    vocabulary = tokens.Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=7
    )
    rng = Random(1)
    fragments = [
        *"    \n\n\t\r'''.,-1٣é日😀́\x85\xa0 　\x00\x1c",
        "s",
        "ll",
        "The",
        "42",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(vocabulary)
    for batch_size in (1, 2, 500, 2_000, 500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(min(batch_size, 20))))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(vocabulary, texts)


@pytest.mark.parametrize("seed", range(20))
def test_both_packers_match_reference_best_fit(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 64, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(2 * seed + 1)], k=300
    )

    placements = [
        (
            slots.first_sequence + sequence,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), capacity)
        for sequence, slot_index in (
            divmod(n, slots.per_sequence) for n in range(slots.pieces)
        )
    ]
    flat_offsets = token_shards.best_fit_decreasing(np.array(lengths), capacity)

    assert get_sequence_fill_levels(placements) == reference_best_fit(lengths, capacity)
    assert get_sequence_fill_levels(
        zip(*np.divmod(flat_offsets, capacity), lengths)
    ) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = Random(2)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2_049)}
    plan = plan_slots(histogram, 2_048)
    assert len(plan) < 10 * 2_048 and sum(slots.pieces for slots in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError, match="length"):
        plan_slots({length: 1}, 8)


def test_packed_chunks_and_sequences_contain_each_token_once(spark, vocabulary):
    chunks_df = tokens.tokenize_documents(
        make_documents(spark, ROWS, "ids", "length"), vocabulary, SEQUENCE_LENGTH
    )
    conflicting_columns = dict.fromkeys(["rank", "slots", "offset"], F.lit("own"))
    packed_df = pack_pieces(chunks_df.withColumns(conflicting_columns), SEQUENCE_LENGTH)
    rows = packed_df.orderBy("sequence_id", "offset").collect()

    assert_rows(
        [row[:5] for row in rows], reference_chunks(vocabulary, ROWS, SEQUENCE_LENGTH)
    )
    assert {(row.rank, row.slots) for row in rows} == {("own", "own")}
    expected = reference_best_fit([row.length for row in rows], SEQUENCE_LENGTH)
    assert (
        get_sequence_fill_levels(
            (row.sequence_id, row.offset, row.length) for row in rows
        )
        == expected
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(expected))
    )
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        row.ids for row in rows
    )


def test_shards_round_trip_documents_and_record_segment_boundaries(spark, tmp_path):
    vocabulary = tokens.Vocabulary.load(end_id=70_000)
    docs_df = make_documents(spark, ROWS, "shard", "file")
    manifest_df = token_shards.write_token_shards(
        docs_df, tmp_path, vocabulary, SEQUENCE_LENGTH, shard_tokens=4_000
    )

    chunks = token_shards.read_token_shards(manifest_df).collect()

    assert_rows(
        [chunk[:5] for chunk in chunks],
        reference_chunks(vocabulary, ROWS, SEQUENCE_LENGTH),
    )
    assert manifest_df.count() > 2
    for entry in manifest_df.collect():
        matrix = np.load(tmp_path / f"{entry.file}.ids.npy", mmap_mode="r")
        segments = np.load(tmp_path / f"{entry.file}.segments.npz")
        assert (
            matrix.shape == (entry.sequences, SEQUENCE_LENGTH)
            and entry.tokens < 4_000 + SEQUENCE_LENGTH
        )
        positions = token_shards.position_ids(
            segments["position_resets"], SEQUENCE_LENGTH
        )
        assert np.array_equal(
            positions.ravel(), np.hstack([*map(range, np.diff(segments["cu_seqlens"]))])
        )
        for chunk in (chunk for chunk in chunks if chunk.shard == entry.shard):
            chunk_slice = chunk.sequence, slice(
                chunk.offset, chunk.offset + chunk.length
            )
            assert matrix[chunk_slice].tobytes() == chunk.ids
            assert positions[chunk_slice].tolist() == list(range(chunk.length))


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, vocabulary
):
    manifest_df = token_shards.write_token_shards(
        make_documents(spark, []), tmp_path, vocabulary
    )
    assert token_shards.read_token_shards(manifest_df).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        token_shards.write_token_shards(
            make_documents(spark, ROWS), tmp_path, vocabulary
        )


def test_reports_cover_all_documents_with_minimal_padding(
    spark, sample_tables, vocabulary
):
    docs = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(vocabulary, docs, 2_048)
    ]
    for report in (queries.packed_sequences, queries.token_shard_contents):
        rows = report(spark, sample_tables).collect()
        assert_rows([row[:5] for row in rows], expected)
        fill_levels = get_sequence_fill_levels(
            (row[5:-1], row.offset, row.length) for row in rows
        )
        assert max(fill_levels) == 2_048 and np.mean(fill_levels) > 0.99 * 2_048
