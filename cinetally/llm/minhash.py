"""MinHash document fingerprints (Broder, 1997), truncated to 16 bits per value (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_indices,
    run_start_mask,
)
from cinetally.llm.frames import clean_text_column
from cinetally.llm.near_duplicates import (
    MISS_PROBABILITY,
    SimilarityRule,
    find_duplicate_clusters,
    compute_sketch,
)
from cinetally.llm.words import ShingleSets

# Sized so that a batch of hashes stays in the CPU cache while all permutations are applied.
HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Computes the minimum shingle hash under each of ``size`` permutations ``a * x + b`` mod 2**64, ``a`` odd.

    The high bits, which determine the minimum, form the universal multiply-shift hash family.
    """

    size: int = 128
    seed: int = 0

    def sketch(self, shingle_sets: ShingleSets) -> np.ndarray:
        coefficients = mix64(
            mix64(np.arange(1, 2 * self.size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            + self.seed
        )
        permutations = list(zip(coefficients[::2] | 1, coefficients[1::2]))
        min_hashes = np.full(
            (self.size, len(shingle_sets.sizes)), np.iinfo(np.uint64).max, np.uint64
        )
        rows = offsets_to_row_indices(shingle_sets.offsets)
        for batch_start in range(0, len(rows), HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + HASH_BATCH_SIZE)
            hashes = shingle_sets.hashes[batch]
            starts = np.flatnonzero(run_start_mask(rows[batch]))
            batch_minima = np.empty((self.size, len(starts)), np.uint64)
            permuted = np.empty_like(hashes)
            for (multiplier, increment), minima in zip(permutations, batch_minima):
                np.multiply(hashes, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, starts, out=minima)
            batch_rows = rows[batch][starts]
            min_hashes[:, batch_rows] = np.minimum(
                min_hashes[:, batch_rows], batch_minima
            )
        return min_hashes.T.astype(np.uint16)

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``, using Hoeffding's bound on the estimation error."""
        margin = math.sqrt(-math.log(MISS_PROBABILITY) / (2 * self.size))
        return (left == right).mean(axis=1) >= threshold - margin


def minhash_fingerprint(
    text: Column, rule: SimilarityRule = SimilarityRule(), minhash: MinHash = MinHash()
) -> Column:
    """Return the binary MinHash signature of a text. All texts without words share the same signature."""
    return compute_sketch(text, minhash, rule)["sketch"]


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching fingerprint values."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(2))
    matches = F.filter(
        positions, lambda pos: F.substring(left, pos, 2) == F.substring(right, pos, 2)
    )
    return 2 * F.size(matches) / F.length(left)


def compute_fingerprints(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``. Null text is treated as empty."""
    return documents.select(
        "doc_id",
        minhash_fingerprint(clean_text_column(), rule, minhash).alias("fingerprint"),
    )


def fingerprint_classes(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Cluster near duplicates with MinHash LSH and exact verification. See :func:`find_duplicate_clusters`."""
    return find_duplicate_clusters(documents, minhash, rule)
