"""Exact similarity join for near-duplicate candidates that are not yet in the same cluster.

Candidate groups (the ``crowd`` column) arise when many documents share a passage or template. A document's
unique shingles bound its overlap with any other, which usually prunes it without a comparison (prefix and
positional filtering: Xiao et al., 2008). The rest are compared in tiles that emit only a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import offsets_to_row_indices
from cinetally.operators.graph import compute_component_labels
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize

# Target shingle count per block. The minimum document weight also bounds the number of documents per block.
BLOCK_SHINGLES = 1 << 18
MIN_DOC_WEIGHT = 1 << 9
SHINGLE_BATCH_SIZE = 1 << 12
TILE_KEY = ["crowd", "left_block", "right_block"]


def find_cross_cluster_edges(
    docs: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return enough label pairs to connect all clusters with documents at least ``percent`` Jaccard-similar.

    ``docs`` has ``doc_id``, cluster ``label`` and ``shingles`` columns, and is scanned several times.
    """
    candidate_edges = materialize(
        _find_candidate_edges(
            materialize(_build_prefix_index(docs, percent), "prefixes"), percent
        ),
        "suspects",
    )
    if candidate_edges.isEmpty():
        return candidate_edges
    candidate_groups = docs.join(
        compute_component_labels(candidate_edges).toDF("doc_id", "crowd"), "doc_id"
    )
    tiles = _tiles(materialize(candidate_groups, "crowds"), block_shingles).groupBy(
        TILE_KEY
    )
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, percent), "a bigint, b bigint"
    )
    return materialize(edges, "crowd-links")


def _has_multiple_clusters() -> Column:
    return (F.min("label") < F.max("label")).alias("mixed")


def _build_prefix_index(docs: DataFrame, percent: int) -> DataFrame:
    """Return each document's shingles that could be the rarest one shared with a match in another cluster.

    ``at_most`` is the overlap upper bound, reached if all the document's more frequent shingles also match.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    postings = docs.select(
        "doc_id", "label", size, F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), _has_multiple_clusters())
        .filter("mixed")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("holders", "shingle")), asc=False
    )["shingle"]
    return (
        skew_join(postings, shared_shingles, "shingle")
        .groupBy("doc_id", "label", "size")
        .agg(by_frequency_desc.alias("shingles"))
        .select(
            "doc_id",
            "label",
            "size",
            F.posexplode("shingles").alias("more_common", "shingle"),
        )
        .withColumn("at_most", F.col("more_common").cast("bigint") + 1)
        .filter(100 * F.col("at_most") >= percent * F.col("size"))
    )


def _find_candidate_edges(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return edges that connect any two documents in different clusters that pass the positional filter."""
    # Two documents can match only if each one's scaled size is within the other's size limit.
    scaled_size = percent * F.col("size")
    size_limit = (100 + percent) * F.col("at_most") - scaled_size
    bounds = prefixes.groupBy("shingle").agg(
        F.min(scaled_size).alias("cheapest"), F.max(size_limit).alias("richest")
    )
    can_match = (size_limit >= F.col("cheapest")) & (scaled_size <= F.col("richest"))
    candidates = skew_join(prefixes, bounds, "shingle").filter(can_match)
    anchor = F.min("doc_id").alias("anchor")
    anchors = (
        candidates.groupBy("shingle")
        .agg(anchor, _has_multiple_clusters())
        .filter("mixed")
    )
    return (
        skew_join(candidates, anchors, "shingle").select("anchor", "doc_id").distinct()
    )


def _tiles(candidate_groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, and replicate each document to its tiles (block pairs).

    The group's largest cluster gets dedicated blocks, numbered last, which are never paired with each other.
    """
    weight = F.sum(F.greatest(F.size("shingles"), F.lit(MIN_DOC_WEIGHT))).alias(
        "weight"
    )
    layouts = (
        candidate_groups.groupBy("crowd", "label")
        .agg(weight)
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("main_label"),
            F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "other_blocks"
            ),
        )
    )
    in_main = F.col("label") == F.col("main_label")
    num_other = F.col("other_blocks")
    num_main = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_main, num_other + F.pmod(doc_hash, num_main)).otherwise(
        F.pmod(doc_hash, num_other)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, num_other).otherwise(num_other + num_main) - 1
    )
    return (
        skew_join(candidate_groups, layouts, "crowd")
        .select(
            "crowd",
            "label",
            "shingles",
            block.alias("block"),
            F.explode(paired_blocks).alias("met"),
        )
        .withColumns(
            {
                "left_block": F.least("block", "met"),
                "right_block": F.greatest("block", "met"),
            }
        )
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compute two blocks' pairwise overlaps as a matrix product, and return a spanning forest of matches."""
    shingles = tile["shingles"].combine_chunks()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side].to_numpy())
        for side in ("left_block", "right_block")
    )
    offsets = shingles.offsets.to_numpy().astype(np.int64)
    _, columns, doc_freq = np.unique(
        shingles.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[columns] > 1
    rows = offsets_to_row_indices(offsets)[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[columns[is_shared]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    batch_ids, columns = np.divmod(columns, SHINGLE_BATCH_SIZE)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(block), SHINGLE_BATCH_SIZE), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)

    sizes = np.diff(offsets)
    size_sums = sizes[left, None] + sizes[right]
    left_matches, right_matches = np.nonzero(
        (100 + percent) * overlaps >= percent * size_sums
    )
    labels, nodes = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = _label_connected_components(
        nodes[left[left_matches]], nodes[right[right_matches]], len(labels)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return pa.table({"a": labels[roots[non_roots]], "b": labels[non_roots]})


def _label_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
