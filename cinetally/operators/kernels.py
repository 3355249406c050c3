"""NumPy kernels that compute movie correlations inside Spark tasks.

Moments use the shifted-data algorithm: a pair's ratings are summed as offsets from the ratings of one
of its common voters (the origin). This keeps the variance numerically stable for large ratings, and
exactly zero for constant ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP_COLUMNS = {
    "left_block": "bigint",
    "right_block": "bigint",
    "chunk": "bigint",
    "left_counts": "array<int>",
    "left_slots": "array<smallint>",
    "left_ratings": "array<double>",
    "right_counts": "array<int>",
    "right_slots": "array<smallint>",
    "right_ratings": "array<double>",
}
STRIP_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STRIP_COLUMNS.items())
BAND_SCHEMA = (
    "left_block bigint, right_block bigint, band bigint, cells binary, moments binary"
)
PAIR_SCHEMA = "left_no bigint, right_no bigint, common_voters bigint, similarity double"
MOMENTS = ("origin_x", "origin_y", "n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
BAND_CELLS = 1 << 16
PRODUCTS_PER_STEP = 1 << 15
# Correlations are rounded to nine decimal places for ranking.
RANKING_SCORE_SCALE = 1e9


class VoteBlock(NamedTuple):
    """Votes for one block of movies, grouped by voter. ``counts`` holds the number of votes per voter."""

    counts: np.ndarray
    slots: np.ndarray
    ratings: np.ndarray

    def of_voters(self, voter_mask: np.ndarray) -> VoteBlock:
        vote_mask = np.repeat(voter_mask, self.counts)
        return VoteBlock(
            self.counts[voter_mask], self.slots[vote_mask], self.ratings[vote_mask]
        )


def pack_strips(
    chunk: int, votes: pa.Table, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack a chunk of voters into one strip per tile, holding the votes of users active in both blocks.

    Both sides list the same voters in the same order, so voter ids are omitted. Diagonal tiles store
    only the right side and use it for both.
    """
    voter_idx = votes["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    block, slot = np.divmod(votes["movie_no"].to_numpy(), block_size)
    rating = votes["rating"].to_numpy().astype(np.float64)
    order = np.lexsort((slot, voter_idx, block))
    order = order[np.bincount(voter_idx)[voter_idx[order]] > 1]
    block_ids, starts = np.unique(block[order], return_index=True)
    blocks = []
    for block_id, rows in zip(block_ids.tolist(), np.split(order, starts[1:])):
        voters, counts = np.unique(voter_idx[rows], return_counts=True)
        vote_block = VoteBlock(
            counts.astype(np.int32), slot[rows].astype(np.int16), rating[rows]
        )
        blocks.append((block_id, voters, vote_block))
    for position, (left_block, left_voters, left) in enumerate(blocks):
        strips = []
        for right_block, right_voters, right in blocks[position:]:
            if left_block == right_block:
                left_mask = np.zeros(len(left_voters), bool)
                right_mask = right.counts > 1
            else:
                left_mask = np.isin(left_voters, right_voters)
                right_mask = np.isin(right_voters, left_voters)
            if right_mask.any():
                arrays = *left.of_voters(left_mask), *right.of_voters(right_mask)
                strips.append((left_block, right_block, chunk, *arrays))
        if strips:
            yield pa.record_batch(list(zip(*strips)), list(STRIP_COLUMNS))


def compute_tile_moments(
    tile: tuple[int, int],
    strips: Iterable[pa.RecordBatch],
    block_size: int,
    min_common: int,
    k: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Aggregate strips into moments for pairs with at least ``min_common`` voters, one row per band.

    If the strips cover all voters, pass ``k`` to prune pairs outside the top ``k`` of both movies.
    """
    moments = np.zeros((len(MOMENTS), block_size * block_size))
    origin_x, origin_y, n = moments[:3]
    for batch in strips:
        for left, right in zip(
            _iter_vote_blocks(batch, "left"), _iter_vote_blocks(batch, "right")
        ):
            for cell, x, y in _iter_co_ratings(
                left, right, tile[0] == tile[1], block_size
            ):
                unseen = np.flatnonzero(n[cell] == 0)
                origin_x[cell[unseen]], origin_y[cell[unseen]] = x[unseen], y[unseen]
                x, y = x - origin_x[cell], y - origin_y[cell]
                for total, term in zip(moments[2:], (1.0, x, y, x * x, y * y, x * y)):
                    np.add.at(total, cell, term)
    if k is not None:
        _prune_to_top_k(
            moments.reshape(len(MOMENTS), block_size, block_size), min_common, k
        )
    for band, start in enumerate(range(0, len(n), BAND_CELLS)):
        if len(
            cells := np.flatnonzero(n[start : start + BAND_CELLS] >= max(min_common, 1))
        ):
            row = (
                *tile,
                band,
                cells.astype("<u2").tobytes(),
                moments[:, start + cells].tobytes(),
            )
            names = ["left_block", "right_block", "band", "cells", "moments"]
            yield pa.record_batch([[value] for value in row], names)


def compute_band_correlations(
    band: tuple[int, int, int],
    partials: Iterable[pa.RecordBatch],
    block_size: int,
    min_common: int,
) -> pa.RecordBatch:
    """Merge a band's partial moments and correlate the pairs with enough voters and nonzero variance."""
    moments = np.zeros((len(MOMENTS), BAND_CELLS))
    for batch in partials:
        for cells, packed_moments in zip(batch["cells"], batch["moments"]):
            cells = np.frombuffer(cells.as_buffer(), "<u2")
            partial_moments = np.frombuffer(packed_moments.as_buffer()).reshape(
                len(MOMENTS), -1
            )
            moments[:, cells] = _merge_moments(moments[:, cells], partial_moments)

    valid_mask, similarity = _compute_pearson(moments, min_common)
    cells = np.flatnonzero(valid_mask)
    left_block, right_block, band_idx = band
    left_slot, right_slot = np.divmod(band_idx * BAND_CELLS + cells, block_size)
    return pa.record_batch(
        {
            "left_no": left_block * block_size + left_slot,
            "right_no": right_block * block_size + right_slot,
            "common_voters": moments[MOMENTS.index("n"), cells].astype(np.int64),
            "similarity": similarity,
        }
    )


def _compute_pearson(
    moments: np.ndarray, min_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the pairs with enough voters and nonzero variance, and their correlations."""
    n, sum_xx, sum_yy = (
        moments[MOMENTS.index(name)] for name in ("n", "sum_xx", "sum_yy")
    )
    valid_mask = (n >= min_common) & (sum_xx > 0) & (sum_yy > 0)
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = moments[2:, valid_mask]
    denominator = np.sqrt(n * sum_xx - sum_x * sum_x) * np.sqrt(
        n * sum_yy - sum_y * sum_y
    )
    return valid_mask, np.clip((n * sum_xy - sum_x * sum_y) / denominator, -1, 1)


def _compute_ranking_scores(moments: np.ndarray, min_common: int) -> np.ndarray:
    """Return each pair's scaled and rounded correlation, or zero if it is invalid or negative."""
    valid_mask, similarity = _compute_pearson(moments, min_common)
    scores = np.zeros(valid_mask.shape, np.int32)
    scores[valid_mask] = np.rint(np.fmax(similarity, 0) * RANKING_SCORE_SCALE)
    return scores


def _prune_to_top_k(tile: np.ndarray, min_common: int, k: int) -> None:
    """Zero, in place, the count of each pair that scores zero or is outside the top ``k`` of both movies.

    Ties are kept for the final ranking to break. The tile is processed in row slices to avoid copying it.
    """
    block_size = tile.shape[1]
    k = min(max(k, 1), block_size)
    row_slices = np.array_split(tile, block_size * block_size // BAND_CELLS + 1, axis=1)
    right_top_k = np.zeros((block_size, k), np.int32)
    for rows in row_slices:
        right_top_k = np.sort(
            np.hstack([right_top_k, _compute_ranking_scores(rows, min_common).T])
        )[:, -k:]
    for rows in row_slices:
        scores = _compute_ranking_scores(rows, min_common)
        thresholds = np.minimum.outer(np.sort(scores)[:, -k], right_top_k[:, 0])
        rows[MOMENTS.index("n")][(scores == 0) | (scores < thresholds)] = 0


def _iter_vote_blocks(strips: pa.RecordBatch, side: str) -> Iterator[VoteBlock]:
    for fields in zip(*(strips[f"{side}_{name}"] for name in VoteBlock._fields)):
        yield VoteBlock(*(field.values.to_numpy() for field in fields))


def _merge_moments(acc: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of voters, using the origins of ``acc`` where it is non-empty."""
    origins = np.where(acc[2] > 0, acc[:2], other[:2])
    (dx, dy), (n, x, y, xx, yy, xy) = other[:2] - origins, other[2:]
    shifted_x, shifted_y = x + n * dx, y + n * dy
    squares = xx + dx * (x + shifted_x), yy + dy * (y + shifted_y)
    shifted = [n, shifted_x, shifted_y, *squares, xy + dx * y + dy * shifted_x]
    return np.vstack([origins, acc[2:] + shifted])


def _iter_co_ratings(
    left: VoteBlock, right: VoteBlock, is_diagonal: bool, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the terms of a strip's sparse product in bounded batches of cell indices and rating pairs."""
    left = right if is_diagonal else left
    stops = np.repeat(np.cumsum(right.counts), left.counts)
    starts = (
        np.arange(1, len(stops) + 1)
        if is_diagonal
        else stops - np.repeat(right.counts, left.counts)
    )
    pair_counts = stops - starts
    # Traverse the tile in row order to keep the accumulators in the CPU cache.
    row_order = np.argsort(left.slots, kind="stable")
    pair_ends = np.cumsum(pair_counts[row_order])
    row_offsets = left.slots.astype(np.intp) * block_size
    x = left.ratings
    columns = right.slots.astype(np.intp)
    y = right.ratings
    split_points = np.searchsorted(
        pair_ends, np.arange(PRODUCTS_PER_STEP, pair_ends[-1], PRODUCTS_PER_STEP)
    )
    for x_idx in np.split(row_order, split_points):
        repeats = pair_counts[x_idx]
        batch_offsets = np.cumsum(repeats) - repeats
        y_idx = np.arange(repeats.sum()) + np.repeat(
            starts[x_idx] - batch_offsets, repeats
        )
        yield np.repeat(row_offsets[x_idx], repeats) + columns[y_idx], np.repeat(
            x[x_idx], repeats
        ), y[y_idx]
