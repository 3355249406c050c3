"""Tests for day directory sync, storage cleanup, account erasure and catalogue normalization."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cinetally.jobs import incremental
from cinetally.jobs.catalogue import ITEM_CODES, CatalogueTables
from cinetally.jobs.history import Redelivery
from cinetally.jobs.ratings import RatingsJob
from cinetally.schemas import DAILY_VOTE_SCHEMA
from cinetally.sources import filesystem
from tests.builders import RESENT_SCHEMA, frame, write_lines
from tests.compare import assert_rows


def votes(spark, *rows):
    return frame(spark, DAILY_VOTE_SCHEMA, rows)


def read_distinct_values(directory, column):
    tables = (pq.ParquetFile(file).read() for file in directory.rglob("part-*"))
    return {value for table in tables for value in table[column].to_pylist()}


def test_sync_detects_added_removed_and_rewritten_files(spark, tmp_path):
    def sync():
        return (
            RatingsJob(spark, tmp_path / "store")
            .sync(tmp_path / "votes")
            .drop("stored_votes")
        )

    days = ("grown", "shrunk", "rewritten", "same")
    for day in days:
        write_lines(tmp_path / f"votes/{day}/p1/a.csv", f"{day},m,1.0,1")
    assert_rows(sync(), [(day, "added", 1.0, 4) for day in days])
    job = RatingsJob(spark, tmp_path / "store")
    unchanged_entry = job.history.days()["same"]

    write_lines(tmp_path / "votes/grown/p2/b.csv.gz", "v,m,2.0,1", "w,m,2.0,1", "junk")
    (tmp_path / "votes/shrunk/p1/a.csv").unlink()
    os.utime(
        write_lines(tmp_path / "votes/rewritten/p1/a.csv", "rewritten,m,4.0,1"), (1, 1)
    )
    rating_sums = {"grown": 5.0, "shrunk": 0.0, "rewritten": 4.0}
    assert_rows(
        sync(),
        [
            ("same", "unchanged", 1.0, 5),
            *((day, "replaced", rating_sums[day], 5) for day in rating_sums),
        ],
    )

    versions = job.history.version(), job.ratings.publications.version()
    assert {row.sync_action for row in sync().collect()} == {"unchanged"}
    assert (job.history.version(), job.ratings.publications.version()) == versions
    assert job.history.days()["same"] == unchanged_entry
    sources_df = job.history.sources.read(days=["grown"])
    assert {Path(row.file).name for row in sources_df.collect()} == {
        "a.csv",
        "b.csv.gz",
    }


def test_release_preserves_retained_versions_unpublished_refresh_and_in_progress_loads(
    spark, tmp_path
):
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    for rating in (1.0, 2.0, 3.0, 4.0, 5.0):
        job.history.load_votes(votes(spark, ("u", "m", rating, 1, "d")))
        if rating <= 3:
            job.refresh()
        if rating <= 2:
            job.publish()
    job.history._write(votes(spark, ("u", "m", 9.0, 1, "d")))

    assert job.release(keep_versions=1) == job.release(keep_versions=1) == []

    assert read_distinct_values(tmp_path / "votes", "rating") == {3.0, 5.0, 9.0}
    assert read_distinct_values(tmp_path / "averages", "avg_movie_rating") == {2.0, 3.0}
    assert len(list(tmp_path.glob("publications/snapshot-*"))) == 1
    assert_rows(job.query("true"), [("m", None, None, 2.0, 1)])
    job.refresh()
    assert_rows(job.ratings.averages.read(), [("m", 5.0, 1)])


def test_release_reports_directories_from_previous_run_without_deleting_them(
    spark, tmp_path, monkeypatch
):
    job = RatingsJob(spark, tmp_path)
    job.history.load_votes(votes(spark, ("u", "m", 1.0, 1, "d")))
    monkeypatch.setattr(filesystem, "_made_here", set())
    for rating in (2.0, 3.0):
        job.history.load_votes(votes(spark, ("u", "m", rating, 1, "d")))

    (skipped_dir,) = job.release(keep_versions=1)

    assert read_distinct_values(Path(skipped_dir.removeprefix("file:")), "rating") == {
        1.0
    }
    assert read_distinct_values(tmp_path / "votes", "rating") == {1.0, 3.0}


def test_erase_purges_votes_from_disk_and_blocks_reingestion(spark, tmp_path):
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    job.history.load_votes(
        votes(spark, ("banned", "m", 1.0, 1, "d1"), ("u", "m", 4.0, 1, "d2"))
    )
    redelivered_votes = [
        ("banned", "n", 1.0, 1, 1),
        ("banned", "m", 1.0, 2, 2),
        ("v", "m", 5.0, 1, 2),
    ]
    redelivered_votes = frame(spark, RESENT_SCHEMA, redelivered_votes)
    job.history.apply_resends([Redelivery(1, "d1")], redelivered_votes)
    job.refresh()
    unchanged_entry = job.history.days()["d2"]

    assert (
        RatingsJob(spark, tmp_path).erase(
            frame(spark, "user_id string", [("banned",), (None,)])
        )
        == []
    )

    assert read_distinct_values(tmp_path / "latest", "user_id") == {"u"}
    job.history.apply_resends([Redelivery(2, "d3")], redelivered_votes)
    job.refresh()
    write_dirs = tmp_path.glob("votes/write_id=*")
    assert {
        user
        for write_dir in write_dirs
        for user in read_distinct_values(write_dir, "user_id")
    } == {"u", "v"}
    assert (job.history.days()["d2"], job.history.days()["d1"].resend_id) == (
        unchanged_entry,
        1,
    )
    assert_rows(job.ratings.averages.read(), [("m", 4.5, 2)])


@pytest.mark.parametrize(
    ("pending", "average"), [([], 4.0), ([("u", "m", 2.0, 2, "d2")], 2.0)]
)
def test_erase_diffs_days_only_when_load_is_pending(
    spark, tmp_path, monkeypatch, pending, average
):
    job = RatingsJob(spark, tmp_path, incremental=True, buckets=2)
    diff_calls = []
    banned_rows = [
        ("banned", "m", 1.0, 1, "d1"),
        ("banned", "m", 3.0, 2, "d2"),
        ("banned", "n", 1.0, 1, "d2"),
    ]
    job.history.load_votes(votes(spark, *banned_rows, ("u", "m", 4.0, 1, "d1")))
    job.refresh()
    if pending:
        job.history.load_votes(votes(spark, *banned_rows[1:], *pending))

    def diff_spy(*args, original=incremental.changed_winners):
        diff_calls.append(args)
        return original(*args)

    monkeypatch.setattr(incremental, "changed_winners", diff_spy)
    job.erase(frame(spark, "user_id string", [("banned",)]))

    assert bool(diff_calls) == bool(pending)
    assert read_distinct_values(tmp_path / "latest", "user_id") == {"u"}
    assert_rows(job.ratings.averages.read(), [("m", average, 1)])


def test_malformed_json_list_is_quarantined_without_affecting_other_lists(
    spark, tmp_path
):
    # The malformed list is synthetic test data.
    movie_rows = [
        (
            "1",
            '[{"id": 5, "name": "b"}, {"id": "6"}, 7]',
            "[{cut off",
            None,
            '[{"iso_3166_1": "NZ"}]',
            "[]",
        ),
        ("2", '[{"id": 5, "name": "a"}, {"id": 5}]', None, None, None, None),
    ]
    tables = CatalogueTables(spark, tmp_path)
    tables.load(
        frame(
            spark,
            ", ".join(f"{name} string" for name in ("id", *ITEM_CODES)),
            movie_rows,
        )
    )

    expected = [(movie_id, "genres", "5", "a", 2) for movie_id in "12"]
    expected.append(("1", "production_countries", "NZ", None, 1))
    assert_rows(tables.film_items(), expected)
    assert_rows(tables.quarantine.read(), [("1", "keywords", "[{cut off")])
