"""Detect and remove benchmark contamination in training text.

Each task indexes its documents in shards of a few megabytes, looks up every benchmark n-gram in the shard's
FM-index and merges the occurrences into spans. The corpus is never shuffled, and matches are exact.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cinetally.llm.arrays import concat_ranges
from cinetally.llm.fm_index import FmIndex
from cinetally.llm.frames import (
    clean_text_column,
    text_udf,
    unique_column_name,
    with_updated_text,
)
from cinetally.llm.words import ALNUM_OR_NON_ASCII_MASK, Words, split_words
from cinetally.store.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 32 << 20
# Symbol IDs in a shard's index: the document terminator, followed by the word IDs.
DOCUMENT_END, FIRST_WORD = 1, 2

SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(SPAN_TYPE),
        "remainder": pa.string(),
    }
)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges into ``words``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_rows: np.ndarray
    item_ids: list[str]


def find_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    output_col: str = "hits",
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the struct column ``output_col``, recording where ``text`` matches ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each item yields
    n-grams of ``ngram_size`` words, or one of all its words if it is shorter. The struct holds ``n_words``,
    the matched word count ``n_hit``, the sorted string IDs of the matched ``items``, the merged ``spans`` as
    word and code point offsets, and the ``remainder`` after removing those spans (null if nothing matched).

    Null texts in either input have no words, a null ``item_id`` becomes the empty string, and IDs are
    deduplicated. The benchmark is broadcast in blocks of about ``block_bytes``, with one pass per block.
    """
    items = benchmark.select(
        clean_text_column("item_id").alias("item_id"), clean_text_column().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("item_id") + F.octet_length("text"))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    hits_type = from_arrow_type(HITS_TYPE)
    previous_hits = F.lit(None).cast(hits_type)
    for block in range(num_blocks):
        if block:
            documents = materialize(documents, "benchmark-hits")
            previous_hits = F.col(output_col)
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        # Broadcast a plain dict so that executors can unpickle it without this package installed.
        phrases = documents.sparkSession.sparkContext.broadcast(
            vars(_extract_ngrams(block_items.toArrow(), ngram_size))
        )
        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on the result.
        search_udf = text_udf(
            partial(_search_shard, phrases), hits_type, SHARD_BYTES
        ).asNondeterministic()
        documents = documents.withColumn(
            output_col, search_udf(clean_text_column(), previous_hits)
        )
    return documents


def is_contaminated(hits: Column, percent: int = CONTAMINATED_PERCENT) -> Column:
    """Return whether the matched word count is nonzero and at least ``percent`` of all words."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= percent * hits["n_words"])


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, percent: int = CONTAMINATED_PERCENT
) -> DataFrame:
    """Drop contaminated documents, and remove the matched spans from those below the threshold.

    Rows without a match, including null texts, are unchanged, as are all other columns.
    """
    hits_col = unique_column_name(documents, "hits")
    filtered_docs = find_benchmark_hits(documents, benchmark, hits_col).where(
        ~is_contaminated(F.col(hits_col), percent)
    )
    return with_updated_text(filtered_docs, F.col(hits_col)["remainder"]).drop(hits_col)


def _extract_ngrams(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
    words = split_words(items["text"].combine_chunks(), ALNUM_OR_NON_ASCII_MASK)
    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    rows = np.repeat(np.arange(len(word_counts), dtype=np.int32), ngram_counts)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    lengths = np.minimum(word_counts, ngram_size)[rows]
    return _BenchmarkNgrams(
        words.vocabulary,
        words.ids,
        np.int32(starts),
        np.int32(lengths),
        rows,
        items["item_id"].to_pylist(),
    )


def _search_shard(
    phrases: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    words = split_words(texts, ALNUM_OR_NON_ASCII_MASK)
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    hit_mask, items_by_row = _match_ngrams(
        _BenchmarkNgrams(**phrases.value), words, doc_offsets
    )

    for row, previous_hits in enumerate(earlier.to_pylist()):
        for span in previous_hits["spans"] if previous_hits else ():
            hit_mask[
                doc_offsets[row]
                + span["first_word"] : doc_offsets[row]
                + span["end_word"]
            ] = True
            items_by_row[row].update(previous_hits["items"])

    word_counts = np.diff(words.offsets).tolist()
    hits = [
        {"n_words": count, "n_hit": 0, "items": [], "spans": []}
        for count in word_counts
    ]
    for row, item_ids in items_by_row.items():
        is_hit = hit_mask[doc_offsets[row] : doc_offsets[row + 1]]
        hits[row] |= {
            "items": sorted(item_ids),
            **_merge_spans(texts[row].as_py(), words.spans(row), is_hit),
        }
    return pa.array(hits, HITS_TYPE)


def _match_ngrams(
    phrases: _BenchmarkNgrams, words: Words, doc_offsets: np.ndarray
) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Return a mask of the shard's symbols covered by an n-gram, and the matched item IDs per row."""
    index = FmIndex(np.insert(words.ids + FIRST_WORD, words.offsets[1:], DOCUMENT_END))
    symbols = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-FIRST_WORD)
        .to_numpy()
        + FIRST_WORD
    )
    start, end = index.search(symbols[phrases.words], phrases.starts, phrases.lengths)

    # Deduplicate matches so that an n-gram repeated in the benchmark is located only once.
    found = np.flatnonzero(start < end)
    matches = np.column_stack(
        [start[found], end[found] - start[found], phrases.lengths[found]]
    )
    matches, ngram_match_ids = np.unique(matches, axis=0, return_inverse=True)
    start, occurrences, lengths = matches.T
    positions = index.locate(concat_ranges(start, occurrences))
    match_ids = np.repeat(np.arange(len(matches)), occurrences)

    boundaries = positions, positions + lengths[match_ids]
    start_counts, end_counts = (
        np.bincount(offsets, minlength=doc_offsets[-1]) for offsets in boundaries
    )
    items_by_match = defaultdict(set)
    items_by_row = defaultdict(set)
    for match_id, item_row in zip(
        ngram_match_ids.tolist(), phrases.item_rows[found].tolist()
    ):
        items_by_match[match_id].add(phrases.item_ids[item_row])
    rows = np.searchsorted(doc_offsets, positions, side="right") - 1
    for row, match_id in set(zip(rows.tolist(), match_ids.tolist())):
        items_by_row[row] |= items_by_match[match_id]
    return np.cumsum(start_counts - end_counts) > 0, items_by_row


def _merge_spans(text: str, word_spans: np.ndarray, is_hit: np.ndarray) -> dict:
    """Merge consecutive matched words into spans. ``is_hit`` ends with False for the document terminator."""
    first_words, end_words = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    starts = word_spans[first_words, 0].tolist()
    ends = word_spans[end_words - 1, 1].tolist()
    return {
        "n_hit": int(is_hit.sum()),
        "spans": list(zip(first_words.tolist(), end_words.tolist(), starts, ends)),
        "remainder": "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ),
    }
