"""Near-duplicate removal with SetSketch (Ertl, 2021).

Each shingle is hashed to one exponentially distributed value per register. The register stores the minimum,
quantised to a power of ``base``. Sketches merge by element-wise maximum. Two sets match in a register with
probability close to their Jaccard similarity, so registers support LSH banding like MinHash values.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices
from cinetally.llm.frames import (
    broadcast_if_small,
    clean_text_column,
    unique_column_name,
)
from cinetally.llm.near_duplicates import (
    MISS_PROBABILITY,
    SimilarityRule,
    find_duplicate_clusters,
)
from cinetally.llm.words import ShingleSets
from cinetally.operators.ranking import first_row_per_key
from cinetally.store.scratch import materialize

MAX_REGISTER_VALUE = (1 << 16) - 1
POINT_BATCH_SIZE = 1 << 16
SEARCH_STEPS = 30


@dataclass(frozen=True)
class SetSketch:
    """A sketch of ``size`` 16-bit registers. The paper's ``base`` and ``rate`` support up to 10**18 elements."""

    size: int = 256
    base: float = 1.001
    rate: float = 20.0

    def sketch(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute the registers for each set. An empty set has all-zero registers.

        Each shingle generates ascending points with exponential gaps, each assigned to a random register.
        Sampling stops once a point passes the set's largest register minimum, so most shingles need only one.
        """
        minima = np.full((len(shingle_sets.sizes), self.size), np.inf)
        rows = offsets_to_row_indices(shingle_sets.offsets)
        seeds = shingle_sets.hashes
        last_points = np.zeros(len(shingle_sets.hashes))
        while len(rows):
            steps = np.arange(
                1, min(POINT_BATCH_SIZE // len(rows), self.size) + 2, dtype=np.uint64
            )
            states = seeds + (steps * GOLDEN_GAMMA)[:, None]
            random_bits = mix64(states)
            points = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
            points[0] += last_points
            for previous_point, point in zip(points, points[1:]):
                point += previous_point
            registers = (random_bits & 0xFFFFFF).view(np.int64) * self.size >> 24
            np.minimum.at(
                minima.ravel(), (rows * self.size + registers).ravel(), points.ravel()
            )
            active_indices = np.flatnonzero(points[-1] < minima.max(axis=1)[rows])
            rows = rows[active_indices]
            seeds = states[-1, active_indices]
            last_points = points[-1, active_indices]
        levels = 1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        return np.clip(levels, 0, MAX_REGISTER_VALUE).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def jaccard(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of non-empty sets by maximum likelihood.

        ``sizes`` has two rows, holding the left and right set sizes.
        """
        return self._likeliest(_compare_registers(left, right), sizes)

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Check whether each pair's similarity may reach ``threshold``, by set sizes and a likelihood-ratio test."""
        counts = _compare_registers(left, right)
        estimate = self._likeliest(counts, sizes)
        threshold_loglik, max_loglik = (
            self._log_likelihood(value, counts, sizes)
            for value in (threshold, estimate)
        )
        passes_size_filter = sizes.min(axis=0) / sizes.max(axis=0) >= threshold
        return passes_size_filter & (
            (estimate >= threshold)
            | (threshold_loglik - max_loglik >= math.log(MISS_PROBABILITY))
        )

    def _likeliest(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search, since the log-likelihood is concave."""
        low = np.zeros(counts.shape[1])
        high = sizes.min(axis=0) / sizes.max(axis=0)
        for _ in range(SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self._log_likelihood(
                mid_low, counts, sizes
            ) < self._log_likelihood(mid_high, counts, sizes)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def _log_likelihood(
        self, similarity: ArrayLike, counts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        exclusive_fraction = (sizes - sizes[::-1] * similarity) / sizes.sum(axis=0)
        prob_greater = -np.log1p(
            -exclusive_fraction * (self.base - 1) / self.base
        ) / math.log(self.base)
        probabilities = np.vstack([prob_greater, 1 - prob_greater.sum(axis=0)])
        return (counts * np.log(np.maximum(probabilities, np.finfo(float).tiny))).sum(
            axis=0
        )


def _compare_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the registers where ``left`` is greater than, less than and equal to ``right``."""
    return np.stack(
        [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
    )


def near_duplicate_classes(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    sketch: SetSketch = SetSketch(),
) -> DataFrame:
    """Cluster near duplicates by LSH banding, joint estimation and verification.

    See :func:`find_duplicate_clusters`.
    """
    return find_duplicate_clusters(documents, sketch, rule)


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster, unchanged.

    Rows with no words or a null id are not treated as duplicates and are kept. Among rows that share an id,
    the one with the longest text is kept. Texts are not shuffled as long as few rows are dropped.
    """
    grouped_by_id = (
        near_duplicate_classes(documents, rule)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    id_summary = grouped_by_id.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        id_summary.filter(~F.col("kept") | (F.col("rows") > 1)), "duplicates"
    )

    key_col = unique_column_name(documents, "listed_id")
    join_key = F.col("doc_id").alias(key_col)
    join_condition = F.col("doc_id") == F.col(key_col)
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select(join_key)), join_condition, "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select(join_key)
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    repeated_rows = repeated_rows.select(
        "doc_id", clean_text_column().alias("text"), F.struct("*").alias("row")
    )
    return unique_rows.union(
        first_row_per_key(
            repeated_rows, ["doc_id"], [-F.length("text"), "text"]
        ).select("row.*")
    )
