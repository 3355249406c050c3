import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_records,
    shard_for_key,
)
from cinetally.sources.tables import read_table
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import make_documents

NUM_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(records):
    rows = assign_shards(records, {0: 1, 1: 1, 5: 6, 9: 0}).collect()
    shares = {
        shard: size / NUM_RECORDS
        for shard, size in Counter(row.shard for row in rows).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 1: 1 / 8, 5: 6 / 8}, abs=0.01)
    assert_contiguous_slots(rows)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_weights(5), "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        (equal_weights(4) | {2: 3}, "to_shard", 2, 1 / 2 - 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_rebalancing_only_moves_records_to_or_from_changed_shard(
    records, after, side, shard, share
):
    moved_counts = dict(
        find_moved_records(records, equal_weights(4), after)
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == {shard: pytest.approx(share * NUM_RECORDS, rel=0.05)}


def test_assignments_are_independent_of_partitioning_and_key_type(records, configure):
    expected = assign_shards(records, {0: 1, 1: 9}).collect()
    configure("shuffle.partitions", 3)
    assert_rows(assign_shards(records.repartition(5), {1: 9, 0: 1}), expected)
    string_key_df = records.select(
        "doc_id", shard_for_key(F.col("doc_id").cast("string"), {0: 1, 1: 9})
    )
    assert_rows(string_key_df, [(row.doc_id, row.shard) for row in expected])


def test_assigns_slots_to_null_and_duplicate_keys(spark):
    docs_df = make_documents(
        spark, [(None, "a"), (None, None), (7, "b"), (7, "b")], "shard", "slot", "_lane"
    )
    assignments = assign_shards(docs_df, equal_weights(3)).collect()

    assert (
        len(assignments) == 4
        and len({(row.doc_id, row.shard) for row in assignments}) == 2
    )
    assert {row["_lane"] for row in assignments} == {"own"}
    assert_contiguous_slots(assignments)
    assert assign_shards(docs_df.limit(0), equal_weights(3)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.lit(1), weights)


def test_report_covers_all_documents_without_python_udfs(spark, sample_tables):
    report_df = queries.shard_assignments(spark, sample_tables)
    assert "Python" not in get_physical_plan(
        report_df
    ) and "SinglePartition" not in get_physical_plan(report_df)

    rows = report_df.collect()
    texts_by_id = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_tables, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in texts_by_id.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
