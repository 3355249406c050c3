"""Tests for loading, refreshing and publishing ratings, including failure recovery and concurrency."""

import threading
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from cinetally.jobs.history import Redelivery, VoteHistory
from cinetally.jobs.incremental import LatestVotes, RatingCounts
from cinetally.jobs.publishing import RatingsTable
from cinetally.jobs.ratings import RatingsJob, build_lenient_report
from cinetally.schemas import AVERAGES_SCHEMA, DAILY_VOTE_SCHEMA, VOTE_SCHEMA
from cinetally.sources.tables import read_lookup
from tests import brute_force
from tests.builders import LOOKUP_SCHEMA, RESENT_SCHEMA, frame, write_lines
from tests.compare import assert_rows, get_physical_plan


@pytest.fixture(params=[False, True], ids=["full", "incremental"])
def job(spark, tmp_path, request):
    return RatingsJob(spark, tmp_path / "store", incremental=request.param, buckets=2)


def republish(job):
    job.refresh()
    return job.publish().select("movie_id", "avg_movie_rating", "number_of_votes")


def test_run_publishes_across_sessions_and_records_step_timings(spark, job, tmp_path):
    write_lines(tmp_path / "votes/d1/p1/a.csv", "u,1,5.0,10", "v,1,2.0,10", "junk")
    write_lines(tmp_path / "votes/d2/p1/a.csv.gz", "u,1,3.0,11", "u,2,4.0,1")
    lookup_path = write_lines(
        tmp_path / "lookup.csv.gz", "id,runtime,title", '1,97,"One, ""1"""'
    )

    job.run(tmp_path / "votes", lookup_path)

    expected = [("1", 'One, "1"', "97", 2.5, 2), ("2", None, None, 4.0, 1)]
    assert_rows(spark.newSession().sql("SELECT * FROM global_temp.ratings"), expected)
    assert_rows(
        RatingsTable(spark, job.root).query("number_of_votes > 1"), expected[:1]
    )
    assert [step for step, _ in job.stopwatch.steps] == [
        "load",
        "refresh",
        "publish",
        "ratings job",
    ]


def test_loads_accumulate_and_are_visible_only_after_publish(job, tmp_path):
    for day, rating in (("d1", 1.0), ("d2", 2.0), ("d3", 6.0), ("d4", 9.0)):
        write_lines(tmp_path / f"votes/{day}/a.csv", f"{day},m,{rating},1")
    assert republish(job).isEmpty()
    assert job.load(tmp_path / "votes", ".*[12]") == ["d1", "d2"]
    assert_rows(republish(job), [("m", 1.5, 2)])

    job.load(tmp_path / "votes", ".*[23]")
    job.refresh()
    assert_rows(job.ratings.view(), [("m", None, None, 1.5, 2)])
    assert_rows(job.query("true"), [("m", None, None, 1.5, 2)])
    assert_rows(republish(job), [("m", 3.0, 3)])


def test_reloading_day_as_empty_restores_older_votes_without_precision_loss(
    job, tmp_path
):
    write_lines(tmp_path / "votes/d1/a.csv", "u,m,2.0,10", "v,m,0.5,10")
    write_lines(tmp_path / "votes/d2/a.csv", "u,m,1e300,20", "u,only here,3.0,20")
    job.load(tmp_path / "votes")
    assert_rows(republish(job), [("m", 5e299, 2), ("only here", 3.0, 1)])

    write_lines(tmp_path / "votes/d2/a.csv")
    job.load(tmp_path / "votes", "d2")
    assert_rows(republish(job), [("m", 1.25, 2)])


def test_publish_applies_new_lookup_without_recomputing_averages(spark, tmp_path):
    table = RatingsTable(spark, tmp_path / "store")
    table.store(frame(spark, AVERAGES_SCHEMA, [("2", 3.0, 1), ("10", 4.0, 1)]))
    lookup_path = write_lines(
        tmp_path / "lookup.csv", "id,title,runtime", "2,Old,90", "10,Dropped,80"
    )
    table.publish(read_lookup(spark, lookup_path))

    write_lines(
        tmp_path / "lookup.csv", "movie_id,movie_title,movie_runtime", "2,New,91"
    )
    assert_rows(table.view().select("movie_title"), [("Old",), ("Dropped",)])
    table.publish(read_lookup(spark, lookup_path))

    assert_rows(table.view(), [("2", "New", "91", 3.0, 1), ("10", None, None, 4.0, 1)])
    assert_rows(table.publish(), table.published(2))
    (averages_file,) = (tmp_path / "store/averages").glob("*/part-*")
    assert pq.read_table(averages_file)["movie_id"].to_pylist() == ["10", "2"]


def test_cached_snapshot_serves_queries_until_next_publish(spark, tmp_path):
    table = RatingsTable(spark, tmp_path)
    table.store(frame(spark, AVERAGES_SCHEMA, [("1", 3.0, 1)]))
    cached_df = table.publish(cache=True)
    assert "InMemoryTableScan" in get_physical_plan(table.query("true"))

    table.publish()
    assert not cached_df.storageLevel.useMemory


def test_incremental_refresh_matches_full_recompute_after_each_resend(spark, tmp_path):
    rng = Random(3)

    def generate_votes():
        choice = rng.choice
        return [
            (choice("abcd"), choice("xyz"), choice([1.0, 3.3, 5.0]), choice([1, 2, 3]))
            for _ in range(9)
        ]

    votes_by_day = {day: generate_votes() for day in ("d1", "d2", "d3")}
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    job.history.load_votes(
        frame(
            spark,
            DAILY_VOTE_SCHEMA,
            [(*vote, day) for day in votes_by_day for vote in votes_by_day[day]],
        )
    )
    job.refresh()
    resends = [
        ("d2", generate_votes()),
        ("d1", []),
        ("d4", generate_votes()),
        ("d2", generate_votes()),
        ("d3", votes_by_day["d3"]),
    ]
    for resend_id, (day, votes) in enumerate(resends):
        votes_by_day[day] = votes
        resent_df = frame(spark, RESENT_SCHEMA, [(*vote, resend_id) for vote in votes])
        assert job.history.apply_resends([Redelivery(resend_id, day)], resent_df)
        assert not job.history.apply_resends([Redelivery(resend_id, day)], resent_df)
        job.refresh()

        all_votes = [vote for votes in votes_by_day.values() for vote in votes]
        assert_rows(job.ratings.averages.read(), brute_force.averages(all_votes))
        assert_rows(
            job.latest.read()["user_id", "movie_id", "rating", "ts"],
            brute_force.latest(all_votes),
        )


def test_incremental_refresh_skips_unchanged_days_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    job_factory = partial(RatingsJob, spark, tmp_path, incremental=True, buckets=2)
    job = job_factory()
    votes = [("u", "m", 2.0, 1, "d1"), ("u", "m", 5.0, 2, "d2")]
    job.history.load_votes(frame(spark, DAILY_VOTE_SCHEMA, votes))
    job.refresh()
    for file in tmp_path.glob("votes/*/day_label=d1/part-*"):
        file.write_text("made unreadable for this test")
    job.history.apply_resends(
        [Redelivery(1, "d2")], frame(spark, RESENT_SCHEMA, [("v", "m", 3.0, 1, 1)])
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RatingCounts, "follow", lambda *_: 1 / 0)
        job.refresh()

    assert_rows(republish(job_factory()), [("m", 2.5, 2)])


def test_reprocessing_backlog_scans_latest_votes_once(spark, tmp_path, monkeypatch):
    votes_by_day = {
        "d1": [("u", "m", 2.0, 1), ("v", "m", 1.0, 5), ("bystander", "m", 3.0, 1)],
        "d2": [("u", "m", 5.0, 2), ("u", "n", 4.0, 2)],
    }
    backlog = [
        ("d2", []),
        ("d3", [("v", "m", 4.0, 4), ("w", "n", 1.0, 1)] * 2),
        ("d3", [("v", "m", 4.5, 6)]),
    ]
    invalid_rows = [
        (None, "m", 1.0, 9, 0),
        ("u", None, 1.0, 9, 1),
        ("u", "m", None, 9, 2),
    ]
    unlogged_row = ("u", "m", 1.0, 9, 7)
    rows = [
        (*vote, resend_id)
        for resend_id, (_, votes) in enumerate(backlog)
        for vote in votes
    ]
    resent_df = frame(spark, RESENT_SCHEMA, [*rows, *invalid_rows, unlogged_row])
    resends = [Redelivery(resend_id, day) for resend_id, (day, _) in enumerate(backlog)]
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    versions = []
    job.history.load_votes(
        frame(
            spark,
            DAILY_VOTE_SCHEMA,
            [(*v, day) for day in votes_by_day for v in votes_by_day[day]],
        )
    )
    job.refresh()
    latest_vote_files = list(tmp_path.glob("latest/*/part-*"))

    def corrupt_files_and_apply(*args, original_apply=job.history.apply_resends):
        for file in latest_vote_files:
            file.write_text("made unreadable for this test")
        return original_apply(*args)

    monkeypatch.setattr(job.history, "apply_resends", corrupt_files_and_apply)
    for _ in range(2):
        job.reprocess(resends, resent_df)
        versions.append(job.ratings.averages.version())

    assert versions == [4, 4] and len(list(tmp_path.glob("latest/layer=*"))) == 4
    assert [timing.step for timing in job.stopwatch.steps].count("refresh") == 7
    for version, (day, votes) in enumerate(backlog, 2):
        votes_by_day[day] = votes
        assert_rows(
            job.ratings.averages.read(version),
            brute_force.averages(sum(votes_by_day.values(), [])),
        )


@pytest.mark.parametrize("meanwhile", ["load", "later resend", "rewrite"])
def test_reprocessing_backlog_handles_concurrent_writers(
    spark, tmp_path, monkeypatch, meanwhile
):
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    votes = [("u", "m", 2.0, 1, "d1"), ("bystander", "m", 5.0, 9, "d2")]
    job.history.load_votes(frame(spark, DAILY_VOTE_SCHEMA, votes))
    stale_vote = ("bystander", "m", 1.0, 1)
    resent_df = frame(spark, RESENT_SCHEMA, [("u", "m", 3.0, 1, 1), (*stale_vote, 3)])

    def apply_with_concurrent_write(
        resends, resent_votes, original_apply=job.history.apply_resends
    ):
        if resends == [Redelivery(2, "d3")]:
            if meanwhile == "load":
                job.history.load_votes(
                    frame(spark, DAILY_VOTE_SCHEMA, [(*stale_vote, "d4")])
                )
            elif meanwhile == "later resend":
                original_apply([Redelivery(3, "d3")], resent_votes)
            else:
                job.latest.rewrite(3)
        original_apply(resends, resent_votes)
        # A resend that is superseded mid-write is still reported as written.
        return resends

    monkeypatch.setattr(job.history, "apply_resends", apply_with_concurrent_write)
    job.reprocess([Redelivery(1, "d1"), Redelivery(2, "d3")], resent_df)

    assert_rows(job.ratings.averages.read(), [("m", 4.0, 2)])
    assert_rows(
        job.latest.read()["user_id", "rating"], [("u", 3.0), ("bystander", 5.0)]
    )


def test_interrupted_load_resumes_from_failed_day(spark, tmp_path):
    lines = [f"user{n},m,2.0,{n}" for n in range(5_000)]
    for day in ("d1", "d2", "d3"):
        write_lines(tmp_path / f"votes/{day}/a.csv.gz", *lines)
    # Truncate the file so the load fails partway through the second day.
    corrupt_file = tmp_path / "votes/d2/a.csv.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-2_000])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        VoteHistory(spark, tmp_path / "store").resume_load(tmp_path / "votes")

    history = VoteHistory(spark, tmp_path / "store")
    assert_rows(history.read().groupBy("day_label").count(), [("d1", 5_000)])
    write_lines(corrupt_file, *lines)
    assert history.resume_load(tmp_path / "votes") == ["d2", "d3"]
    run_by_day = {"d1": 1, "d2": 2, "d3": 2}
    assert_rows(
        history.summary(),
        [(day, None, run, 5_000, 10_000.0) for day, run in run_by_day.items()],
    )


def test_publish_during_loads_exposes_only_committed_days(spark, job, monkeypatch):
    def create_day_df(label, num_voters):
        return frame(
            spark,
            DAILY_VOTE_SCHEMA,
            [(str(n), label, 3.0, 1, label) for n in range(num_voters)],
        )

    job.history.load_votes(create_day_df("slow", 2))
    slow_history = VoteHistory(spark, f"{job.root}/votes")
    write_done, start_allowed, commit_allowed = (threading.Event() for _ in range(3))

    def write_and_block(df, original_write=slow_history._write):
        folders = original_write(df)
        write_done.set()
        assert commit_allowed.wait(120)
        return folders

    def run_quick_load():
        assert write_done.wait(120) and start_allowed.wait(120)
        job.history.load_votes(create_day_df("quick", 3))

    monkeypatch.setattr(slow_history, "_write", write_and_block)
    published_counts = []
    for ratings_df in job.publish_during(
        [partial(slow_history.load_votes, create_day_df("slow", 5)), run_quick_load]
    ):
        published_counts.append(
            dict(ratings_df.select("movie_id", "number_of_votes").collect())
        )
        (commit_allowed if start_allowed.is_set() else start_allowed).set()

    assert published_counts == [
        {"slow": 2},
        {"slow": 2, "quick": 3},
        {"slow": 5, "quick": 3},
    ]


def test_committed_days_are_refreshed_and_served_while_single_load_is_blocked(
    spark, tmp_path
):
    job = RatingsJob(spark, tmp_path)
    finish_allowed = threading.Event()
    snapshots = job.publish_during(
        [partial(finish_allowed.wait, 120)], interval_seconds=0.01
    )
    for num_voters, day in enumerate(("d1", "d2"), start=1):
        job.history.load_votes(
            frame(spark, DAILY_VOTE_SCHEMA, [(day, "m", 3.0, 1, day)])
        )
        next(snapshots)
        assert_rows(job.query("true"), [("m", None, None, 3.0, num_voters)])
    finish_allowed.set()
    assert list(snapshots)


def test_merging_days_is_idempotent_and_order_independent(spark, tmp_path):
    write_lines(
        tmp_path / "votes/d1/a.csv",
        "a,m,1.0,9",
        "b,m,4.0,10",
        "d,m,1.0,1",
        "c,m,3.0,10",
    )
    write_lines(tmp_path / "votes/d2/a.csv", "d,m,2.0,2", "junk")
    table = LatestVotes(spark, tmp_path / "latest", buckets=2)
    table.merge_votes(
        frame(spark, VOTE_SCHEMA, [(user, "m", 3.0, 10) for user in "abc"])
    )
    for day in ("d2", "d1", "d2"):
        table.merge_files(tmp_path / "votes", day)

    assert_rows(
        table.compared_with(1),
        [
            ("m", "a", 3.0, 10, "unchanged"),
            ("m", "b", 4.0, 10, "updated"),
            ("m", "c", 3.0, 10, "unchanged"),
            ("m", "d", 2.0, 2, "inserted"),
        ],
    )


def test_lenient_report_keeps_malformed_ids_and_registers_temp_view(spark, tmp_path):
    lines = [
        ",1,2.0,1",
        ",1,4.0,2",
        " u,1,3.0,1,extra",
        "u,,5.0,1",
        "u,1,5.0, 1",
        "u,1,NaN,9",
    ]
    write_lines(tmp_path / "d/a.csv", *lines)
    build_lenient_report(
        spark, tmp_path, frame(spark, LOOKUP_SCHEMA, [("1", "One", "90")])
    )
    assert_rows(
        spark.table("ratings_report"),
        [("1", "One", "90", 3.5, 2), (None, None, None, 5.0, 1)],
    )
