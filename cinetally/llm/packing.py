"""Corpus-wide best-fit sequence packing, planned from a length histogram (after Krell et al., 2021).

Pieces of equal length are interchangeable, so best fit can place them in bulk. The plan's size is bounded
by a function of the capacity alone. Each piece is then assigned a slot by its rank among pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.frames import unique_column_name, with_hash_rank
from cinetally.llm.tokens import SEQUENCE_TOKENS
from cinetally.store.scratch import materialize


class SlotRange(NamedTuple):
    """Slots for ``pieces`` of equal length, with ``per_sequence`` adjacent slots in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, with the same result as placing pieces individually.

    Each length splits at most two ranges of identically filled sequences, and every other step at least halves
    a range's free space. The plan therefore has O(capacity log capacity) entries, regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = []
    # Sequence ranges as (free space per sequence, first sequence, sequence count), least free space first.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_sequences, (count - num_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    num_placed,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Other columns pass through one shuffle,
    and existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get a slot, and empty
    input gives empty output. The result is independent of partitioning, and all pieces may have the same length.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    plan = plan_slots(
        dict(pieces.select("length").groupBy("length").count().collect()), capacity
    )

    rank_col = unique_column_name(pieces, "rank")
    slots_col = unique_column_name(pieces, "slots")
    slot_ranges = pa.array(
        plan, pa.struct(dict.fromkeys(SlotRange._fields, pa.int64()))
    )
    plan_df = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.table({slots_col: slot_ranges}))
    )
    slot_range = SlotRange(*(F.col(slots_col)[name] for name in SlotRange._fields))
    slot_index = F.col(rank_col) - slot_range.first_rank
    placement_cols = {
        "sequence_id": slot_range.first_sequence
        + F.call_function("div", slot_index, slot_range.per_sequence),
        "offset": slot_range.offset
        + slot_index % slot_range.per_sequence * slot_range.length,
    }
    return (
        with_hash_rank(pieces, "length", ["doc_id", "piece"], rank_col)
        .join(
            plan_df,
            (F.col("length") == slot_range.length)
            & slot_index.between(0, slot_range.pieces - 1),
        )
        .select(
            pieces["*"], *(value.alias(name) for name, value in placement_cols.items())
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``doc_ids``, ``lengths`` and concatenated ``ids``, in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
