"""Near-duplicate document clustering with any locality-sensitive hashing (LSH) sketch.

1. Documents with identical shingle sets are deduplicated, with the lowest id as their representative.
2. Representatives whose sketches match on an entire band share a bucket.
3. Small buckets are compared pairwise. Members of a large bucket are compared only with its most central
   member (the hub), which resolves a group of near duplicates in linear time.
4. Candidate pairs that pass the sketch filter are verified against their full shingle sets.
5. If a large bucket still spans several clusters, :mod:`cinetally.llm.crowds` finds the remaining
   edges exactly. Bucket size therefore affects how edges are found, never whether they are found.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    to_struct_array,
)
from cinetally.llm.crowds import find_cross_cluster_edges
from cinetally.llm.frames import broadcast_if_small, clean_text_column, text_udf
from cinetally.llm.words import ShingleSets, build_shingle_sets
from cinetally.operators.graph import compute_component_labels
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize, materialize_steps

# False negative rate for a pair exactly at the threshold, allowed separately for banding and the sketch filter.
MISS_PROBABILITY = 1e-6
MAX_SMALL_BUCKET_SIZE = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Matches texts whose ``shingle_words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and the similarity is from 1 to 100 percent"
            )

    def band_width(self, sketch_size: int) -> int:
        """Return the largest band width with a false negative rate within ``MISS_PROBABILITY``, or 1 if none."""
        for width in range(sketch_size, 1, -1):
            if (1 - (self.percent / 100) ** width) ** (
                sketch_size // width
            ) <= MISS_PROBABILITY:
                return width
        return 1


class Sketcher(Protocol):
    """Sketches sets as ``size`` 16-bit values whose collision probability approximates the sets' similarity."""

    size: int

    def sketch(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one row of sketch values per set."""

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return False for sketch pairs whose true similarity is almost certainly below ``threshold``."""


def compute_sketch(text: Column, sketcher: Sketcher, rule: SimilarityRule) -> Column:
    """Return a struct of the text's ``n_shingles``, shingle set ``digest`` and binary ``sketch``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, rule.shingle_words)
        sketches = to_binary_array(
            sketcher.sketch(shingle_sets).ravel(),
            sketcher.size * np.arange(len(texts) + 1),
        )
        return to_struct_array(
            n_shingles=shingle_sets.sizes,
            digest=shingle_sets.digests(),
            sketch=sketches,
        )

    return text_udf(sketch_batch, "n_shingles bigint, digest binary, sketch binary")(
        text
    )


def find_duplicate_clusters(
    documents: DataFrame, sketcher: Sketcher, rule: SimilarityRule
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in the connected component, and that document is the one kept. A text
    shorter than a shingle counts as one shingle. Null texts and texts without words never match. Rows with
    a null id never match either; they are kept and have a null component. Rows with the same id share
    a component.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), clean_text_column().alias("text")
    )
    return materialize_steps(
        documents.sparkSession, lambda: _cluster_texts(texts, sketcher, rule), "classes"
    )


def _cluster_texts(
    texts: DataFrame, sketcher: Sketcher, rule: SimilarityRule
) -> DataFrame:
    sketched_df = texts.select(
        "doc_id", compute_sketch(F.col("text"), sketcher, rule).alias("found")
    )
    sketches = materialize(sketched_df.select("doc_id", "found.*"), "sketches")
    eligible_df = sketches.filter((F.col("n_shingles") > 0) & F.isnotnull("doc_id"))
    dedup_aggs = [F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")]
    representatives = materialize(
        eligible_df.groupBy("digest", "n_shingles").agg(*dedup_aggs), "originals"
    )
    exact_matches = eligible_df.join(
        representatives.select("digest", F.col("doc_id").alias("original")), "digest"
    )

    members = materialize(
        _assign_lsh_buckets(representatives, sketcher.size, rule), "buckets"
    )
    hub_pairs = materialize(
        _pair_with_hubs(members.filter(F.col("members") > MAX_SMALL_BUCKET_SIZE)),
        "spokes",
    )
    small_bucket_pairs = _pair_within_buckets(
        members.filter(F.col("members") <= MAX_SMALL_BUCKET_SIZE)
    )
    pairs = small_bucket_pairs.union(hub_pairs.select("hub", "doc_id"))
    candidates = materialize(
        _filter_candidate_pairs(pairs.distinct(), representatives, sketcher, rule),
        "likely-pairs",
    )
    candidate_ids = candidates.select(
        F.explode(F.array("a", "b")).alias("doc_id")
    ).union(hub_pairs.select("doc_id"))
    shingle_sets = materialize(
        _compute_exact_shingles(
            texts, materialize(candidate_ids.distinct(), "involved"), rule
        ),
        "sets",
    )
    labels = compute_component_labels(
        _verify_pairs(candidates, shingle_sets, rule).union(
            exact_matches.select("original", "doc_id")
        )
    )

    unresolved_df = materialize(
        _find_unresolved_documents(_with_cluster_labels(hub_pairs, labels)), "unsettled"
    )
    if not unresolved_df.isEmpty():
        edges = find_cross_cluster_edges(
            shingle_sets.join(broadcast_if_small(unresolved_df), "doc_id"), rule.percent
        )
        if not edges.isEmpty():
            labels = compute_component_labels(labels.union(edges))

    clusters = _with_cluster_labels(sketches, labels).select(
        "doc_id", "n_shingles", F.col("label").alias("component_id")
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _with_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each document's cluster ``label``, defaulting to its own id if it has no edges."""
    joined_df = df.join(labels.toDF("doc_id", "label"), "doc_id", "left")
    return joined_df.withColumn("label", F.coalesce("label", "doc_id"))


def _assign_lsh_buckets(
    representatives: DataFrame, sketch_size: int, rule: SimilarityRule
) -> DataFrame:
    """Assign each document one ``bucket`` per band, keeping only buckets with multiple ``members``."""
    width = rule.band_width(sketch_size)
    bands = representatives.withColumn(
        "band", F.explode(F.lit(list(range(sketch_size // width))))
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", 2 * width * F.col("band") + 1, 2 * width)
    )
    banded_df = bands.select(bucket.alias("bucket"), "doc_id", "n_shingles")
    shared_buckets = (
        banded_df.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return banded_df.join(
        broadcast_if_small(materialize(shared_buckets, "shared-buckets")), "bucket"
    )


def _pair_within_buckets(members: DataFrame) -> DataFrame:
    left, right = (
        members.select("bucket", F.col("doc_id").alias(side)) for side in "ab"
    )
    return left.join(right, "bucket").filter(F.col("a") < F.col("b")).select("a", "b")


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's ``hub``, chosen by most large buckets, then fewest shingles.

    Among near duplicates, this is the document closest to their common source, so it has the most matches.
    """
    centrality = members.groupBy("doc_id").agg(F.count("*").alias("buckets"))
    hub = F.min_by("doc_id", F.struct(-F.col("buckets"), "n_shingles", "doc_id"))
    hubs = members.join(centrality, "doc_id").groupBy("bucket").agg(hub.alias("hub"))
    return skew_join(members.select("bucket", "doc_id"), hubs, "bucket").filter(
        "doc_id != hub"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the values for documents ``a`` and ``b`` as ``left`` and ``right``.

    Hubs are on side ``a``, so it is joined last, when the rows are large enough for Spark to detect the skew.
    """
    return pairs.join(values.toDF("b", "right"), "b").join(
        values.toDF("a", "left"), "a"
    )


def _filter_candidate_pairs(
    pairs: DataFrame,
    representatives: DataFrame,
    sketcher: Sketcher,
    rule: SimilarityRule,
) -> DataFrame:
    @F.arrow_udf("boolean")
    def may_reach_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        sketch_bytes = (
            get_bytes_and_offsets(side.field("sketch"))[0] for side in (left, right)
        )
        sketches = [
            side.view(np.uint16).reshape(-1, sketcher.size) for side in sketch_bytes
        ]
        sizes = np.stack([side.field("n_shingles") for side in (left, right)])
        return pa.array(sketcher.may_reach(*sketches, sizes, rule.percent / 100))

    size_cols = ("left.n_shingles", "right.n_shingles")
    return (
        _join_pair_values(
            pairs, representatives.select("doc_id", F.struct("sketch", "n_shingles"))
        )
        .filter(100 * F.least(*size_cols) >= rule.percent * F.greatest(*size_cols))
        .filter(may_reach_threshold("left", "right"))
        .select("a", "b")
    )


def _compute_exact_shingles(
    texts: DataFrame, doc_ids: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, rule.shingle_words)
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets)

    selected_texts = texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi")
    return selected_texts.select(
        "doc_id", text_udf(shingle_batch, "array<bigint>")("text").alias("shingles")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("left", "right")).cast("bigint")
    total_size = F.size("left").cast("bigint") + F.size("right")
    meets_threshold = (
        100 + rule.percent
    ) * intersection_size >= rule.percent * total_size
    return (
        _join_pair_values(pairs, shingle_sets).filter(meets_threshold).select("a", "b")
    )


def _find_unresolved_documents(hub_pairs: DataFrame) -> DataFrame:
    """Return documents in buckets whose non-hub members, not yet compared pairwise, span multiple clusters."""
    mixed_buckets = (
        hub_pairs.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(hub_pairs, mixed_buckets, "bucket")
        .select("doc_id", "label")
        .distinct()
    )
