import re
from random import Random

import numpy as np
import pytest

from cinetally.llm import decontamination, queries, queries_sql
from cinetally.llm.fm_index import FmIndex
from tests.builders import frame
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_hits(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(len(item), ngram_size)
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (1, 1), (127, 1), (500, 2), (2_000, 5), (500, 10**5)]
)
def test_fm_index_matches_linear_scan(size, alphabet):
    rng = np.random.default_rng(size)
    text = np.resize(rng.integers(1, alphabet + 1, size * 2 // 3 + 1), size)
    symbols = np.concatenate([text, rng.integers(0, 2 * alphabet + 2, 100)])
    starts = rng.integers(0, len(symbols) - 20, 100)
    lengths = rng.integers(1, 20, 100)

    index = FmIndex(text, stride=7)

    text_list = text.tolist()
    for start, length, (low, high) in zip(
        starts, lengths, index.search(symbols, starts, lengths).T
    ):
        pattern = symbols[start : start + length].tolist()
        expected = [n for n in range(size) if text_list[n : n + length] == pattern]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "block_bytes", [10**6, 200], ids=["one pass", "several blocks"]
)
def test_benchmark_hits_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2_000)
    rng = Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice(" _,\n") for _ in range(num_words)
        )

    items = [(n, make_text(rng.randint(3, 12))) for n in range(20)]
    items += [
        items[0],
        (0, "two words"),
        (None, "x"),
        (30, None),
        (31, "?!"),
        (32, "again " * 20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two",
        "words",
        make_text(20_000),
        *(make_text(rng.randrange(60)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "x")]

    actual = decontamination.find_benchmark_hits(
        make_documents(spark, rows, "hits"),
        frame(spark, BENCHMARK_SCHEMA, items),
        "hits",
        4,
        block_bytes,
    )

    expected = [(doc_id, *reference_hits(text, items, 4)) for doc_id, text in rows]
    assert_rows(
        actual.select("doc_id", "hits.n_words", "hits.n_hit", "hits.items"), expected
    )


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    overlap = generate_text(Random(2), 15)
    filler = f"😀 {generate_text(Random(3), 284)}"
    texts = [
        f"{filler} {overlap}",
        f"{filler} «x» ({overlap.upper()}).",
        filler,
        None,
        "",
    ]
    rows = list(enumerate(texts, start=1))
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(1, f"{overlap} and more")])

    cleaned = decontamination.decontaminate(
        make_documents(spark, rows, "hits"), benchmark
    )

    assert get_physical_plan(cleaned).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(cleaned)
    assert_rows(
        cleaned, [(*row, "own") for row in [(2, f"{filler} «x» ()."), *rows[2:]]]
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    empty_benchmark = frame(spark, BENCHMARK_SCHEMA, [])
    assert_rows(
        decontamination.decontaminate(make_documents(spark, rows), empty_benchmark),
        rows,
    )


def test_benchmark_overlap_report_matches_sql(spark, sample_tables):
    report = queries.benchmark_overlap(spark, sample_tables)
    assert_matches_sql(report, queries_sql.BENCHMARK_OVERLAP, sample_tables)
