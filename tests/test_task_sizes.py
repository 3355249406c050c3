"""Check that larger inputs increase task count rather than task size, using a small task size to simulate scale."""

import re
from functools import partial

import pytest

from cinetally import session
from cinetally.jobs.ratings import RatingsJob
from cinetally.models.prediction import split_train_test
from cinetally.operators.audits import compute_feed_quality
from cinetally.operators.votes import get_latest_valid_votes
from cinetally.sources.watch import stream_parquet
from cinetally.streaming.ratings import MovieRatingStream
from tests.builders import LOOKUP_SCHEMA, frame
from tests.compare import assert_rows, get_physical_plan

NUM_TASKS = 24
AVERAGE_RATING_ROWS = [
    (str(movie_id), 1.0 + movie_id % 5, 6) for movie_id in range(1_000)
]


@pytest.fixture
def votes(spark, tmp_path, monkeypatch, configure):
    """Return Parquet-backed votes sized for ``NUM_TASKS`` shuffle partitions, with the session configured for two."""
    spark.range(6_000, numPartitions=1).selectExpr(
        "string(xxhash64(id)) AS user_id",
        "string(id % 1000) AS movie_id",
        "double(1 + id % 5) AS rating",
        "id AS ts",
        "'d1' AS day_label",
    ).write.option("parquet.block.size", 2_048).parquet(str(tmp_path / "input"))
    votes_df = spark.read.parquet(str(tmp_path / "input"))
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        2 * session.estimate_input_bytes(votes_df) // NUM_TASKS,
        raising=False,
    )
    configure("shuffle.partitions", 2)
    configure("adaptive.coalescePartitions.minPartitionSize", "1b")
    return votes_df


def test_train_test_split_bounds_task_size(spark, votes):
    train_df, test_df = split_train_test(get_latest_valid_votes(votes))

    assert len(train_df.inputFiles()) >= NUM_TASKS / 2
    assert (train_df.count(), test_df.count()) == (5_400, 600)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_refresh_bounds_task_size(spark, tmp_path, votes):
    job = RatingsJob(spark, tmp_path / "store")
    job.history.load_votes(votes)
    job.refresh()

    assert len(job.ratings.averages.read().inputFiles()) > 2
    assert_rows(job.ratings.averages.read(), AVERAGE_RATING_ROWS)


def test_loads_during_refresh_bound_task_size_and_preserve_session_config(
    spark, tmp_path, votes
):
    job = RatingsJob(spark, tmp_path / "store")
    original_conf = spark.conf.getAll
    loads = [
        partial(job.history.load_votes, votes.replace("d1", day, "day_label"))
        for day in ("d2", "d3")
    ]
    list(job.publish_during(loads))

    assert all(
        len(job.history.read(days=[day]).inputFiles()) >= NUM_TASKS / 4
        for day in ("d2", "d3")
    )
    assert_rows(job.ratings.averages.read(), AVERAGE_RATING_ROWS)
    assert spark.conf.getAll == original_conf


def test_stream_bounds_task_size_for_large_micro_batch(spark, tmp_path, votes):
    job = MovieRatingStream(
        spark, tmp_path / "store", partial(frame, spark, LOOKUP_SCHEMA, [])
    )
    task_counts = []

    def store_batch_spy(batch_df, batch_id, original=job.store_batch):
        task_counts.append(
            (
                batch_df.rdd.getNumPartitions(),
                session.estimate_shuffle_partitions(batch_df),
            )
        )
        original(batch_df, batch_id)

    job.store_batch = store_batch_spy
    job.catch_up(stream_parquet(spark, tmp_path / "input", votes.schema))

    ((read_tasks, shuffle_tasks),) = task_counts
    assert read_tasks >= NUM_TASKS / 2 and shuffle_tasks >= NUM_TASKS
    assert_rows(job.read().drop("movie_title", "movie_runtime"), AVERAGE_RATING_ROWS)


def test_feed_quality_uses_single_shuffle_with_bounded_partition_size(votes):
    quality_df = compute_feed_quality(votes)

    assert re.findall(
        r"Exchange hashpartitioning\(.*user_id.*, (\d+)\)",
        get_physical_plan(quality_df),
    ) == [str(NUM_TASKS)]
    assert_rows(quality_df, [("d1", 6_000, 0, 0, 0, 0, 0, 0)])


def test_feed_quality_counts_heavily_duplicated_votes(spark):
    vote_exprs = [
        "'u' AS user_id",
        "'m' AS movie_id",
        "3D AS rating",
        "greatest(id, 59999) AS ts",
    ]
    duplicates_df = spark.range(60_002).selectExpr(
        *vote_exprs, "concat('d', id % 2) AS day_label"
    )
    expected = [
        ("d0", 30_001, 0, 0, 29_999, 0, 0, 0),
        ("d1", 30_001, 0, 0, 29_999, 30_000, 0, 0),
    ]
    assert_rows(compute_feed_quality(duplicates_df), expected)
