from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinetally.session import task_slots
from cinetally.store import day_table, keyed_table
from cinetally.store.commits import CommitLog, ConcurrentUpdateError
from cinetally.store.day_table import DayTable
from cinetally.store.keyed_table import KeyedTable
from cinetally.store.scratch import (
    materialize,
    materialize_steps,
    remove_scratch,
    get_shared_folder,
)
from cinetally.store.snapshot_table import SnapshotTable
from tests.builders import frame
from tests.compare import assert_rows, get_physical_plan

KEY_VALUE_SCHEMA = "key string, value bigint"


def create_daily_df(spark, *rows):
    return frame(spark, "n bigint, day_label string", rows)


def test_concurrent_commits_all_succeed(spark, tmp_path):
    def commit(writer_id):
        return CommitLog(spark, tmp_path).commit(
            lambda state: state | {str(writer_id): writer_id}
        )

    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(commit, range(21))) == list(range(1, 22))
    assert len(CommitLog(spark, tmp_path).state()) == 21
    assert commit(3) == 21


def test_conflicting_commit_retries_on_latest_state(spark, tmp_path):
    def update_with_conflict(state):
        if not state:
            (tmp_path / "_commits").mkdir()
            (tmp_path / "_commits/000000000001.json").write_text('{"rival": 1}')
        return state | {"own": 2}

    log = CommitLog(spark, tmp_path)
    assert log.commit(update_with_conflict) == 2
    assert log.state() == {"rival": 1, "own": 2}


def test_snapshot_reads_are_isolated_from_later_and_failed_writes(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id bigint")
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.write(spark.range(2), source="first")
    snapshot_df = table.read()

    table.write(spark.range(5, 6))
    failing_df = spark.range(99).selectExpr(
        "if(id < 98, id, raise_error('halt')) AS id"
    )
    with pytest.raises(Exception, match="halt"):
        table.write(failing_df)

    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(SnapshotTable(spark, tmp_path, "id bigint").read(), [(5,)])
    assert table.notes(1) == {"source": "first"}


def test_replace_days_overwrites_only_target_partitions_and_preserves_labels(
    spark, tmp_path
):
    table = DayTable(spark, tmp_path, "n bigint")
    table.replace_days(
        create_daily_df(spark, (1, "007"), (2, "a/b: 5% {x}"), (3, "gone"), (4, "7"))
    )
    unchanged_partition = table.days()["007"]
    table.replace_days(create_daily_df(spark, (5, "7")), days=["7", "gone"])

    assert_rows(table.read(), [(1, "007"), (2, "a/b: 5% {x}"), (5, "7")])
    assert_rows(table.read_matching("0*7"), [(1, "007"), (5, "7")])
    assert_rows(table.read(version=1, days=["gone", "unknown"]), [(3, "gone")])
    assert table.days()["007"] == unchanged_partition
    assert sorted(table.changed_days(1, 2)) == ["7", "gone"]
    superseded = [
        Path(folder).name for folder in table.superseded_folders(keep_from=99)
    ]
    assert superseded == ["day_label=7", "day_label=gone"]
    assert table.superseded_folders(keep_from=1) == []


def test_replace_days_rejects_null_day_label(spark, tmp_path):
    table = DayTable(spark, tmp_path, "n bigint")
    with pytest.raises(ValueError, match="day_label"):
        table.replace_days(create_daily_df(spark, (1, None), (2, "d")))
    assert table.version() == 0


def test_stale_resend_does_not_overwrite_newer_resend(spark, tmp_path):
    table = DayTable(spark, tmp_path, "n bigint")
    table.replace_days(create_daily_df(spark, (5, "d")), resend_ids={"d": 5})
    table.replace_days(create_daily_df(spark, (2, "d")), resend_ids={"d": 2})
    assert_rows(table.read(), [(5, "d")])


def test_append_batch_is_idempotent(spark, tmp_path):
    table = DayTable(spark, tmp_path, "n bigint")
    for stream_id, batch_id in [("a", 0), ("a", 0), ("a", 1), ("b", 0)]:
        table.append_batch(create_daily_df(spark, (batch_id, "d")), stream_id, batch_id)
    assert_rows(table.read(), [(0, "d"), (1, "d"), (0, "d")])


def test_fragmented_partition_is_compacted_when_stream_reaches_next_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_table, "MAX_FOLDERS_PER_DAY", 1)
    table = DayTable(spark, tmp_path, "n bigint")
    rows = list(enumerate(["old", "old", "new", "new"]))
    for batch_id, day in rows:
        table.append_batch(create_daily_df(spark, (batch_id, day)), "stream", batch_id)

    assert {label: len(day.folders) for label, day in table.days().items()} == {
        "old": 1,
        "new": 2,
    }
    assert_rows(table.read(), rows)


@pytest.mark.parametrize(
    "initial_keys", [3, 20_000], ids=["folds all", "keeps the first layer"]
)
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, initial_keys):
    table = KeyedTable(
        spark,
        tmp_path / "it's here",
        KEY_VALUE_SCHEMA,
        ["key"],
        buckets=2,
        max_layers=2,
    )
    expected = {}
    initial_batch = {str(n): n for n in range(initial_keys)}
    batches = [initial_batch, {"0": None, "a": 1}, {}, {"1": 7}, {"0": 9, "a": None}]
    for batch in batches:
        table.upsert(
            frame(spark, KEY_VALUE_SCHEMA, batch.items()),
            delete_where=F.isnull("value"),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows(table.read(), expected.items())

    expected_changes = [row for batch in batches[1:] for row in batch.items()]
    assert_rows(table.changes(1, table.version()), expected_changes)
    assert table.read(1).count() == initial_keys


def test_keyed_table_reopens_from_files_and_reads_without_shuffle(spark, tmp_path):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    original_table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], buckets=3)
    original_table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    for name in {table.name for table in spark.catalog.listTables()} - existing_tables:
        spark.sql(f"DROP TABLE {name}")

    reopened_table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], buckets=5)
    reopened_table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("b", 3)]))

    assert_rows(reopened_table.read(), [("a", 1), ("b", 3)])
    assert "Exchange" not in get_physical_plan(reopened_table.read())


@pytest.mark.parametrize(
    ("max_hashed", "join"), [(10, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_merge_shuffles_only_incoming_rows(
    spark, tmp_path, monkeypatch, max_hashed, join
):
    monkeypatch.setattr(keyed_table, "MAX_HASHED_KEYS_PER_BUCKET", max_hashed)
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], buckets=3)
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))

    def sum_values(joined_df):
        # Spark disables the bucketed scan if it would have to shuffle the table anyway.
        assert "Bucketed: true" in get_physical_plan(
            joined_df
        ) and join in get_physical_plan(joined_df)
        return joined_df.withColumn(
            "value", F.col("value") + F.zeroifnull("stored.value")
        )

    for _ in range(2):
        table.merge(frame(spark, KEY_VALUE_SCHEMA, [("a", 10), ("c", 5)]), sum_values)
    assert_rows(table.read(), [("a", 21), ("b", 2), ("c", 10)])


def test_merge_prunes_buckets_and_skips_scan_for_empty_input(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], buckets=6)
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(str(n), n) for n in range(100)]))
    other_bucket_files = [
        file
        for file in tmp_path.glob("*/part-*")
        if 7 not in pq.read_table(file)["value"].to_pylist()
    ]
    for file in other_bucket_files:
        file.write_text("made unreadable for this test")

    table.merge(frame(spark, KEY_VALUE_SCHEMA, []), lambda df: 1 / 0, note="kept")
    assert table.notes() == {"note": "kept"}
    negated_value = -F.col("stored.value")
    table.merge(
        frame(spark, KEY_VALUE_SCHEMA, [("7", 0)]),
        lambda df: df.withColumn("value", negated_value),
    )

    assert len(other_bucket_files) == 5
    assert_rows(table.changes(1, table.version()), [("7", -7)])


def test_bucket_count_is_derived_from_first_write_and_grows_with_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(keyed_table, "task_slots", lambda _: 1)
    source_df = spark.range(30_000).selectExpr(
        "string(id) AS key", "xxhash64(id) AS value"
    )
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])

    table.upsert(materialize(source_df.limit(6_000), "first"))
    initial_buckets = table.buckets()
    table.upsert(source_df)

    assert 1 < initial_buckets <= table.buckets() / 2
    table.merge(
        frame(spark, KEY_VALUE_SCHEMA, [("7", 0), ("new", 0)]),
        lambda df: df.filter("stored IS NULL"),
    )
    assert_rows(table.read(), [*source_df.collect(), ("new", 0)])
    assert table.read(1).count() == 6_000


def test_read_applies_semi_join_before_merging_layers(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, f"{KEY_VALUE_SCHEMA}, part int", ["key", "part"], buckets=2
    )
    for value in (1, 2):
        rows = [(key, value, part) for key in "ab" for part in (0, value)]
        table.upsert(frame(spark, f"{KEY_VALUE_SCHEMA}, part int", rows))
    matched_df = table.read(matching=frame(spark, "key string", [("a",)]))

    assert get_physical_plan(matched_df).rindex("max_by") < get_physical_plan(
        matched_df
    ).index("LeftSemi")
    assert_rows(matched_df, [("a", 2, 0), ("a", 1, 1), ("a", 2, 2)])


def test_merge_raises_on_concurrent_update(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], buckets=2)

    def simulate_concurrent_upsert(joined_df):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        return joined_df

    with pytest.raises(ConcurrentUpdateError):
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, [("a", 2)]), simulate_concurrent_upsert
        )
    assert_rows(table.read(), [("a", 1)])


def test_scratch_uses_checkpoint_dir_and_cleanup_keeps_unrelated_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_file = checkpoint_dir / "someone else's file"
    unrelated_file.touch()
    scratch_file = Path(
        urlparse(materialize(spark.range(3), "test").inputFiles()[0]).path
    )
    assert scratch_file.is_relative_to(checkpoint_dir)

    remove_scratch(spark)

    assert not scratch_file.exists() and unrelated_file.exists()
    assert materialize(spark.range(3), "test").count() == 3


def test_materialize_steps_removes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        intermediate_df = materialize(spark.range(3), "halfway")
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.groupBy().count()

    assert_rows(materialize_steps(spark, run_steps, "test"), [(3,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_local_mode_uses_temp_dir_without_modifying_spark_context():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(urlparse(get_shared_folder(session)).path).is_dir()


@pytest.fixture
def starting_cluster():
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_requires_checkpoint_dir(starting_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(starting_cluster)


def test_cluster_task_slots_are_not_limited_by_initial_executors(starting_cluster):
    assert task_slots(starting_cluster) == 200
