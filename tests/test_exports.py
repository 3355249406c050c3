import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinetally.operators.votes import filter_valid_votes
from cinetally.plans import quality, ratings, ratings_sql, storage
from cinetally.sources import layout
from cinetally.sources.json_output import write_json_array
from cinetally.sources.tables import read_table
from tests.builders import frame
from tests.compare import assert_matches_sql, assert_rows


def read_json_array(directory):
    return json.loads(
        "".join(part.read_text("utf-8") for part in sorted(directory.glob("part-*")))
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_json_part_files_concatenate_into_sorted_array(
    spark, configure, tmp_path, size
):
    configure("adaptive.coalescePartitions.enabled", False)
    write_json_array(spark.range(size), [F.desc("id")], tmp_path / "out")
    assert read_json_array(tmp_path / "out") == [
        {"id": n} for n in reversed(range(size))
    ]


def test_json_query_result_contains_matching_rows_and_omits_null_fields(
    spark, tables, tmp_path
):
    result_df = ratings.query_ratings_json(spark, tables, output=tmp_path / "out")

    sql = f"{ratings_sql.WELL_RATED_S_TITLES} AND number_of_votes >= 5"
    assert_matches_sql(result_df.drop("json_text"), sql, tables)
    records = []
    for row in result_df.collect():
        *fields, (_, text) = row.asDict().items()
        records.append(json.loads(text))
        assert list(records[-1].items()) == [
            field for field in fields if field[1] is not None
        ]
    exported = read_json_array(tmp_path / "out")
    assert sorted(exported, key=str) == sorted(records, key=str) != []
    averages = [record["avg_movie_rating"] for record in exported]
    assert averages == sorted(averages, reverse=True)


def test_ratings_round_trip_through_json(spark, tables):
    ratings_df = ratings.join_metadata(spark, tables)
    records = [
        json.loads(row.json_text)
        for row in ratings.result_json(spark, tables).collect()
    ]
    assert_rows(
        [[record.get(name) for name in ratings_df.columns] for record in records],
        ratings_df,
    )


@pytest.mark.parametrize(("options", "files"), [({}, 1), ({"files": 3}, 3)])
def test_compact_export_is_sorted_and_defaults_to_one_file(
    spark, configure, tmp_path, options, files
):
    configure("files.maxRecordsPerFile", 1)
    ids = [None, "01", "1", "10", "10", "2"]
    df = frame(spark, "id string", [(value,) for value in reversed(ids)])
    layout.write_compact(df, ["id"], tmp_path / "out", **options)

    assert len(list((tmp_path / "out").glob("part-*"))) == files
    assert_rows(
        layout.read_with_row_numbers(spark, tmp_path / "out"), enumerate(ids, start=1)
    )


def test_bucket_files_are_sorted_by_movie_and_user(spark, odd_tables, tmp_path):
    votes_df = filter_valid_votes(read_table(spark, odd_tables, "daily_votes"))
    layout.write_bucketed_by_movie(
        votes_df, "sorted_buckets", tmp_path / "out", buckets=4
    )

    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 4
    for file in files:
        keys = [
            (row["movie_id"], row["user_id"]) for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)


def test_bucketing_preserves_votes_and_assigns_one_bucket_per_movie(
    spark, sample_tables
):
    stored_df = storage.cluster_by_key(spark, sample_tables)

    assert_rows(
        stored_df.drop("bucket_no"),
        filter_valid_votes(read_table(spark, sample_tables, "daily_votes")),
    )
    movie_buckets = stored_df.select("movie_id", "bucket_no").distinct().collect()
    assert len(movie_buckets) == len(dict(movie_buckets))
    bucket_sizes = Counter(bucket for _, bucket in movie_buckets)
    assert (
        set(bucket_sizes) <= set(range(200))
        and max(bucket_sizes.values()) <= len(movie_buckets) / 10
    )


def test_preview_returns_five_rows_from_source_table(spark, odd_tables):
    preview_df = quality.preview_rows(spark, odd_tables)
    assert preview_df.count() == 5
    assert preview_df.exceptAll(read_table(spark, odd_tables, "daily_votes")).isEmpty()
