"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored from a hash of the record key and shard id, and the record goes to the highest-scoring
shard. Scores are independent across shards, so adding, removing or reweighting a shard only moves records
into or out of that shard, and only as many as the change in its share requires.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.frames import with_hash_rank

ShardWeights = Mapping[int, float]


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for ``num_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: ShardWeights) -> Column:
    """Return the shard id for ``key``. Keys are distributed across shards in proportion to ``weights``.

    Keys are hashed as strings, so widening their type does not reassign them. All null keys share one shard.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all zero")

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        return F.struct(
            (-weight / F.log((hash_bits + 0.5) / 2.0**52)).alias("score"),
            shard.alias("shard"),
        )

    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame, weights: ShardWeights, key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` within it, replacing any columns with those names.

    Slots are contiguous from 0, in a deterministic pseudorandom order. Rows with the same key get adjacent
    slots in the same shard. No task has to process an entire shard.
    """
    return with_hash_rank(
        records.withColumn("shard", shard_for_key(F.col(key_col), weights)),
        "shard",
        [key_col],
        "slot",
    )


def find_moved_records(
    records: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the records that resharding moves, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    shard_columns = {
        "from_shard": shard_for_key(F.col(key_col), old_weights),
        "to_shard": shard_for_key(F.col(key_col), new_weights),
    }
    return records.withColumns(shard_columns).filter(
        F.col("from_shard") != F.col("to_shard")
    )
