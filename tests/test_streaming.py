"""Tests for streaming jobs, restarting for each delivery and injecting one failure after a batch write."""

import math
import os
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cinetally.jobs.ratings import RatingsJob
from cinetally.operators.sessions import (
    sessions_from_slots,
    updated_slots,
    aggregate_vote_slots,
)
from cinetally.schemas import DAILY_VOTE_SCHEMA, VOTE_COLUMNS, VOTE_SCHEMA
from cinetally.sources.vote_files import stream_vote_lines
from cinetally.sources.watch import stream_parquet
from cinetally.streaming import activity
from cinetally.streaming.activity import HourlyVoteStream, VotingSessionStream
from cinetally.streaming.actors import ActorBudgetStream
from cinetally.streaming.base import STATE_SETTINGS
from cinetally.streaming.ratings import (
    DayReplacementStream,
    LatestVoteStream,
    MovieRatingStream,
    VoteIngest,
)
from tests import brute_force
from tests.builders import (
    CREDITS_SCHEMA,
    LOOKUP_SCHEMA,
    NOTICE_SCHEMA,
    RESENT_SCHEMA,
    make_arrow_table,
    cast,
    frame,
    write_lines,
)
from tests.compare import assert_rows, get_physical_plan

EARLY_VOTES = [
    ("u", "m", 2.0, 0),
    ("u", "n", 3.0, 3_600),
    ("v", "m", 4.0, 10**12),
    ("w", "m", 1.0, 7),
]
# A duplicate, an updated vote that also merges two sessions, a very late vote and a timestamp tie.
LATE_VOTES = [
    EARLY_VOTES[0],
    ("u", "m", 5.0, 1_800),
    ("v", "m", 1.0, -1),
    ("w", "m", 1.5, 7),
]
INVALID_VOTES = [
    (None, "m", 1.0, 1),
    ("u", "m", math.nan, 10**13),
    ("u", "m", 1.0, None),
]


def run(job_factory, source_df, crash=False):
    """Process all available input with a new job instance and return its output.

    If ``crash`` is set, first run an instance that fails after writing a batch but before checkpointing it.
    """
    if crash:
        failing_job = job_factory()

        def store_and_fail(batch_df, batch_id, original_store=failing_job.store_batch):
            original_store(batch_df, batch_id)
            raise OSError("crash made up for the test")

        failing_job.store_batch = store_and_fail
        with pytest.raises(StreamingQueryException, match="made up"):
            failing_job.catch_up(source_df)
    job = job_factory()
    job.catch_up(source_df)
    return job.read()


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new Parquet file and returns a stream of all such files."""
    file_ids = count()
    (tmp_path / "inbox").mkdir()

    def write_input_file(schema, rows):
        pq.write_table(
            make_arrow_table(schema, rows), tmp_path / f"inbox/{next(file_ids)}.parquet"
        )
        return stream_parquet(spark, tmp_path / "inbox", schema)

    return write_input_file


def test_ingest_writes_votes_to_history_exactly_once(spark, tmp_path):
    job_factory = partial(VoteIngest, spark, tmp_path / "store")
    write_lines(
        tmp_path / "votes/d1/partition1/a.csv", "u,m,2.0,5", "u,m,2.0,5", "junk"
    )
    run(job_factory, stream_vote_lines(spark, tmp_path / "votes"))
    os.utime(
        write_lines(tmp_path / "votes/d1/partition2/a.csv.gz", "v,m,1.0,-1"), (1, 1)
    )
    write_lines(tmp_path / "votes/d2/partition1/a.csv", "u,m,4.0,9")

    file_stats_df = run(
        job_factory,
        stream_vote_lines(spark, tmp_path / "votes", max_files_per_batch=1),
        crash=True,
    )

    assert_rows(
        file_stats_df,
        [("d1", 1, 2, 4.0, 5, 5), ("d1", 2, 1, 1.0, -1, -1), ("d2", 1, 1, 4.0, 9, 9)],
    )
    ratings_job = RatingsJob(spark, tmp_path / "store")
    ratings_job.refresh()
    assert_rows(ratings_job.publish(), [("m", None, None, 2.5, 2)])


@pytest.mark.parametrize(
    ("stream", "columns", "expected"),
    [
        (LatestVoteStream, VOTE_COLUMNS, brute_force.latest),
        (HourlyVoteStream, ["*"], brute_force.hours),
        (VotingSessionStream, ["*"], brute_force.sessions),
    ],
)
def test_stateful_streams_accept_arbitrarily_late_votes(
    spark, tmp_path, deliver, stream, columns, expected
):
    job_factory = partial(stream, spark, tmp_path / "store", buckets=2)
    assert_rows(
        run(job_factory, deliver(VOTE_SCHEMA, EARLY_VOTES + INVALID_VOTES)).select(
            *columns
        ),
        expected(EARLY_VOTES),
    )
    result_df = run(job_factory, deliver(VOTE_SCHEMA, LATE_VOTES), crash=True)
    assert_rows(result_df.select(*columns), expected(EARLY_VOTES + LATE_VOTES))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_batch_recomputes_and_writes_sessions_only_for_affected_users(
    spark, tmp_path, monkeypatch
):
    job = VotingSessionStream(spark, tmp_path, buckets=2)
    sessionized_user_ids = []
    job.store_batch(aggregate_vote_slots(frame(spark, VOTE_SCHEMA, EARLY_VOTES)), 0)

    def sessions_from_slots_spy(slots_df, gap):
        sessionized_user_ids.extend(row.user_id for row in slots_df.collect())
        return sessions_from_slots(slots_df, gap)

    monkeypatch.setattr(activity, "sessions_from_slots", sessions_from_slots_spy)
    job.store_batch(aggregate_vote_slots(frame(spark, VOTE_SCHEMA, LATE_VOTES[1:2])), 1)

    assert sessionized_user_ids == ["u"] * 3
    assert_rows(
        job._sessions.changes(1, 2),
        [("u", 0, 3_600, 3, 10 / 3), ("u", 3_600, None, None, None)],
    )


def test_session_stream_deduplicates_votes_without_state_store(
    spark, tmp_path, deliver
):
    job = VotingSessionStream(spark, tmp_path / "store", buckets=2)
    query = job.start(deliver(VOTE_SCHEMA, EARLY_VOTES * 2))
    query.awaitTermination()

    assert query.lastProgress.stateOperators == []
    assert_rows(job.read(), brute_force.sessions(EARLY_VOTES))
    incoming_df = frame(spark, VOTE_SCHEMA, [EARLY_VOTES[0], ("u", "n", 1.0, 9)])
    assert_rows(job.prepare_batch(incoming_df, 1), [("u", 0, 0, 9, 2, 3.0)])


def test_vote_batch_is_scanned_once_and_not_reread_from_storage(
    spark, tmp_path, deliver, monkeypatch
):
    job = VotingSessionStream(spark, tmp_path / "store", buckets=2)
    existing_counts = []
    batches = []

    def updated_slots_spy(existing_df, incoming_df, gap):
        existing_counts.append(existing_df.count())
        batches.append(incoming_df)
        return updated_slots(existing_df, incoming_df, gap)

    monkeypatch.setattr(activity, "updated_slots", updated_slots_spy)
    for votes in (EARLY_VOTES, LATE_VOTES):
        query = job.start(deliver(VOTE_SCHEMA, votes))
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(votes)

    assert existing_counts == [0, len(EARLY_VOTES)]
    assert not any(batch_df.storageLevel.useDisk for batch_df in batches)


@pytest.mark.parametrize("broadcast_bytes", [-1, "10m"], ids=["shuffled", "broadcast"])
def test_empty_invalid_and_duplicate_input_leaves_sessions_unchanged(
    spark, tmp_path, deliver, configure, broadcast_bytes
):
    configure("autoBroadcastJoinThreshold", broadcast_bytes)
    job_factory = partial(VotingSessionStream, spark, tmp_path / "store", buckets=2)

    assert_rows(
        run(job_factory, deliver(VOTE_SCHEMA, [*INVALID_VOTES, ("u", None, 1.0, 1)])),
        [],
    )
    for votes in (EARLY_VOTES * 2 + LATE_VOTES, [], LATE_VOTES + INVALID_VOTES):
        assert_rows(
            run(job_factory, deliver(VOTE_SCHEMA, votes)),
            brute_force.sessions(EARLY_VOTES + LATE_VOTES),
        )


def test_sessionization_scans_slots_once(spark, tmp_path):
    aggregate_vote_slots(frame(spark, VOTE_SCHEMA, EARLY_VOTES)).write.parquet(
        str(tmp_path / "slots")
    )
    sessions_df = sessions_from_slots(spark.read.parquet(str(tmp_path / "slots")))

    assert get_physical_plan(sessions_df).count("FileScan") == 1
    assert_rows(sessions_df, brute_force.sessions(EARLY_VOTES))


def test_each_batch_is_published_with_current_lookup(spark, tmp_path, deliver):
    def make_job_factory(title):
        read_lookup = partial(frame, spark, LOOKUP_SCHEMA, [("m", title, "90")])
        return partial(
            MovieRatingStream, spark, tmp_path / "store", read_lookup, buckets=2
        )

    first_snapshot_df = run(
        make_job_factory("Old"), deliver(VOTE_SCHEMA, EARLY_VOTES + INVALID_VOTES)
    )
    run(make_job_factory("New"), deliver(VOTE_SCHEMA, LATE_VOTES), crash=True)

    assert_rows(
        first_snapshot_df, [("m", "Old", "90", 7 / 3, 3), ("n", None, None, 3.0, 1)]
    )
    assert_rows(
        spark.table("global_temp.ratings"),
        [("m", "New", "90", 3.5, 3), ("n", None, None, 3.0, 1)],
    )


def test_stream_expires_snapshots_beyond_keep_versions(spark, tmp_path):
    job = MovieRatingStream(
        spark, tmp_path, partial(frame, spark, LOOKUP_SCHEMA, []), 2, keep_versions=1
    )
    for batch_id, batch in enumerate((EARLY_VOTES, LATE_VOTES)):
        job.store_batch(frame(spark, VOTE_SCHEMA, batch), batch_id)

    assert len(list(tmp_path.glob("*/snapshot-*"))) == 3
    assert_rows(
        job.read().drop("movie_title", "movie_runtime"),
        brute_force.averages(EARLY_VOTES + LATE_VOTES),
    )


def test_day_replacement_handles_out_of_order_resend_notices(spark, tmp_path, deliver):
    ratings_job = RatingsJob(spark, tmp_path / "store")
    original_votes = [(day, "m", 1.0, 1, day) for day in ("d1", "d2", "d3")] + [
        (*INVALID_VOTES[0], "d4")
    ]
    ratings_job.history.load_votes(frame(spark, DAILY_VOTE_SCHEMA, original_votes))
    resent_votes = [
        ("u", "m", 2.0, 1, 1),
        ("u", "m", 5.0, 1, 3),
        ("u", "m", 5.0, 1, 3),
        (*INVALID_VOTES[1], 2),
    ]
    job_factory = partial(
        DayReplacementStream,
        ratings_job,
        partial(frame, spark, RESENT_SCHEMA, resent_votes),
    )

    run(job_factory, deliver(NOTICE_SCHEMA, [(3, "d1")]))
    daily_stats_df = run(
        job_factory, deliver(NOTICE_SCHEMA, [(1, "d1"), (2, "d2")]), crash=True
    )

    assert_rows(
        daily_stats_df,
        [
            ("d1", 3, 2, 10.0),
            ("d2", 2, 0, 0.0),
            ("d3", None, 1, 1.0),
            ("d4", None, 0, 0.0),
        ],
    )
    assert_rows(ratings_job.query("true"), [("m", None, None, 3.0, 2)])


def test_credits_for_same_film_are_aggregated_across_batches(spark, tmp_path, deliver):
    films_df = frame(
        spark, "id string, budget string", [(str(n), f"{n}000") for n in range(1, 6)]
    )
    job_factory = partial(
        ActorBudgetStream, spark, tmp_path / "store", films_df, buckets=2
    )
    initial_credits = [
        (str(n), "", cast((1, 1, 1), (2, 1, None), (3, 1, 0))) for n in range(1, 5)
    ]
    initial_credits += [("5", "", cast((1, 3, 2), (2, 7, 2), (3, 1, None)))]
    assert_rows(
        run(job_factory, deliver(CREDITS_SCHEMA, initial_credits)),
        [(1, 3000.0, 5, 2), (3, 3000.0, 5, 0)],
    )

    new_credits = [
        ("5", "", cast((1, 0, 0), (2, 4, None), (3, 1, 1))),
        ("1", "", cast((3, 2, 2))),
    ]
    stats_df = run(job_factory, deliver(CREDITS_SCHEMA, new_credits), crash=True)
    assert_rows(stats_df, [(1, 3000.0, 5, 1), (2, 3000.0, 5, None), (3, 3000.0, 5, 1)])
