from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinetally.llm import crowds, frames, minhash, queries, queries_sql, setsketch
from cinetally.llm.near_duplicates import SimilarityRule
from cinetally.llm.words import build_shingle_sets
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_similar_pairs(sets, min_percent):
    pairs = combinations((n for n in sets if sets[n]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]


def make_range_shingles(*ranges):
    """Build a set of one-word shingles for each range."""
    return build_shingle_sets(
        pa.array([" ".join(map(str, values)) for values in ranges]), 1
    )


def make_near_duplicate_texts():
    """Generate a shuffled corpus for deduplication tests.

    Includes exact duplicates, a chain of successive edits, near-threshold variants of an omitted
    source text, and texts that share a passage.
    """
    rng = Random(5)
    source = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        long_text,
        replace_random_words(rng, long_text, 500),
        *chain,
        *[chain[0]] * 30,
    ]
    texts += [replace_random_words(rng, source, rng.randint(1, 3)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 25))}" for _ in range(100)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e f",
        "A  b\nc d e g",
        "c b a",
        "É é",
        "two words",
    ]
    hashed = build_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    actual = [set(hashes) for hashes in np.split(hashed.hashes, hashed.offsets[1:-1])]
    expected = [make_shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("sketcher", [minhash.MinHash(), setsketch.SetSketch()])
@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketch_collision_rate_matches_independent_trials(sketcher, size):
    starts = range(0, 200 * size, 2 * size)
    left, right = (
        sketcher.sketch(
            make_range_shingles(
                *(range(start + shift, start + shift + size) for start in starts)
            )
        )
        for shift in (0, size // 4)
    )
    collision_rates = (left == right).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.6, abs=0.015)
    assert collision_rates.std() == pytest.approx(
        np.sqrt(0.6 * 0.4 / sketcher.size), rel=0.25
    )


@pytest.mark.parametrize("sketcher", [minhash.MinHash(), setsketch.SetSketch()])
def test_sketch_is_independent_of_batching(sketcher):
    ranges = [range(3), range(0), range(100_000), range(1), range(0)]
    unbatched_sketches = np.vstack(
        [sketcher.sketch(make_range_shingles(values)) for values in ranges]
    )
    assert np.array_equal(
        sketcher.sketch(make_range_shingles(*ranges)), unbatched_sketches
    )


def test_merged_sketches_equal_sketch_of_union():
    sketcher = setsketch.SetSketch()
    empty, small, large, union = sketcher.sketch(
        make_range_shingles(range(0), range(90), range(50, 900), range(900))
    )
    assert np.array_equal(sketcher.merge(sketcher.merge(empty, small), large), union)


@pytest.mark.parametrize("base", [1.001, 2.0])
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_pairs(base):
    sketcher = setsketch.SetSketch(base=base)
    ranges = [
        range(1_000),
        range(850),
        range(100, 1_100),
        range(500, 1_500),
        range(5_000),
        range(-9, 0),
    ]
    left = make_range_shingles(*[range(1_000)] * len(ranges))
    right = make_range_shingles(*ranges)
    pairs = (
        sketcher.sketch(left),
        sketcher.sketch(right),
        np.stack([left.sizes, right.sizes]),
    )

    assert sketcher.jaccard(*pairs) == pytest.approx(
        [1, 0.85, 9 / 11, 1 / 3, 0.2, 0], abs=0.07
    )
    assert sketcher.may_reach(*pairs, 0.85).tolist() == [True] * 3 + [False] * 3


@pytest.mark.parametrize(
    ("classes_of", "rule", "broadcast_rows"),
    [
        (setsketch.near_duplicate_classes, SimilarityRule(3, 85), 0),
        (minhash.fingerprint_classes, SimilarityRule(), frames.BROADCAST_ROWS),
    ],
    ids=["setsketch, shuffled", "minhash, broadcast"],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, classes_of, rule, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = list(enumerate(make_near_duplicate_texts(), start=-5))
    sets = {n: make_shingles(text, rule.shingle_words) for n, text in rows}
    labels = reference_components(sets, brute_force_similar_pairs(sets, rule.percent))

    actual = classes_of(
        make_documents(spark, [*rows, rows[0], (None, "x")], "label", "sketch", "kept"),
        rule,
    )

    expected = [
        (n, len(sets[n]), labels[n], labels[n] == n) for n, _ in [*rows, rows[0]]
    ]
    assert_rows(actual, [*expected, (None, 1, None, True)])


def crowd(spark, sets, labels):
    columns = {
        "doc_id": [*sets],
        "label": [*map(labels.get, sets)],
        "shingles": [*map(list, sets.values())],
    }
    return spark.createDataFrame(pa.table(columns))


def test_exact_search_finds_missing_edges_across_tiles(spark):
    rng = Random(6)
    sets = {n: {*rng.sample(range(42), rng.randint(33, 39))} for n in range(1, 90)}
    sets = {n: common | {*range(n * 99, n * 99 + n % 3)} for n, common in sets.items()}
    sets |= {n: set(range(20_000 + 300 * n, 29_000 + 300 * n)) for n in (90, 91, 95)}
    known_edges = [(1, n) for n in range(2, 30)]
    labels = reference_components(sets, known_edges)

    new_edges = crowds.find_cross_cluster_edges(
        crowd(spark, sets, labels), 85, block_shingles=8_000
    ).collect()

    expected = reference_components(
        sets, known_edges + brute_force_similar_pairs(sets, 85)
    )
    assert reference_components(sets, known_edges + new_edges) == expected
    assert 5 < len(set(expected.values())) < len(set(labels.values()))


def test_skips_comparison_of_documents_sharing_only_a_passage(spark, monkeypatch):
    monkeypatch.delattr(crowds, "_tiles")
    sets = {n: {*range(90), *range(100 * n, 100 * n + 10)} for n in range(1, 500)}
    assert crowds.find_cross_cluster_edges(
        crowd(spark, sets, {n: n for n in sets}), 85
    ).isEmpty()


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = generate_text(Random(7), 104).split()
    other_words = generate_text(Random(8), 104).split()
    expected = [
        (1, " ".join(words)),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:83])),
        (5, None),
        (6, None),
    ]
    expected += [(7, "the longer text of this id"), (None, " ".join(words))]
    duplicates = [(2, " ".join(words[:84]).upper()), expected[0], (7, "shorter")]
    docs = make_documents(spark, expected + duplicates, "listed_id", "row", "place")
    assert_rows(
        setsketch.drop_near_duplicates(docs),
        [(*row, "own", "own", "own") for row in expected],
    )


def test_fingerprints_estimate_jaccard_similarity(spark):
    words = generate_text(Random(9), 2_000).split()
    texts = [" ".join(words[start : start + 1_000]) for start in (0, 0, 250, 1_000)]
    rows = minhash.compute_fingerprints(
        make_documents(spark, enumerate([*texts, None, " "]))
    ).collect()
    fingerprints = [row.fingerprint for row in rows]
    first, *others = map(F.lit, fingerprints[:5])
    similarities = spark.range(1).select(
        [minhash.estimate_jaccard(first, other) for other in others]
    )

    assert list(similarities.first()) == [1, pytest.approx(0.6, abs=0.12), 0, 0]
    assert fingerprints[4] == fingerprints[5]
    assert minhash.fingerprint_classes(make_documents(spark, [])).isEmpty()


def test_near_duplicate_report_matches_sql(spark, sample_tables):
    report = queries.close_copy_classes(spark, sample_tables)
    assert_matches_sql(report, queries_sql.CLOSE_COPY_CLASSES, sample_tables)
