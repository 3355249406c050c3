"""Data quality checks for vote deliveries and the movie lookup, and audits of the jobs that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.side_tables import Quarantine
from cinetally.operators import audits, votes
from cinetally.operators.lookup import diff_lookup_editions, find_lookup_problems
from cinetally.sources.tables import read_table
from cinetally.sources.vote_files import parse_valid_votes
from cinetally.store.scratch import scratch_path

EXAMPLE_USER = "9400117"


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary raw votes without a full table scan."""
    return read_table(spark, data_dir, "daily_votes").limit(rows)


def filter_complete_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw votes that have both a rating and a timestamp."""
    return votes.complete_votes(read_table(spark, data_dir, "daily_votes"))


def drop_malformed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines into votes, keeping their source file and line numbers."""
    return parse_valid_votes(read_table(spark, data_dir, "vote_lines"))


def quarantine_malformed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines by day and return them with their rejection reasons."""
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    quarantine.check_lines(read_table(spark, data_dir, "vote_lines"))
    return quarantine.read().select(
        "day_label", "file_no", "line_no", "line_text", "reason"
    )


def union_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid votes from the typed, CSV and TSV deliveries."""
    typed_votes = votes.filter_valid_votes(read_table(spark, data_dir, "daily_votes"))
    csv_votes = parse_valid_votes(read_table(spark, data_dir, "vote_lines"))
    tsv_votes = parse_valid_votes(read_table(spark, data_dir, "tab_vote_lines"), "\t")
    return votes.union_days(
        typed_votes,
        csv_votes.select(typed_votes.columns),
        tsv_votes.select(typed_votes.columns),
    )


def votes_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per (movie, user) key before and after deduplication."""
    return audits.count_votes_per_key(read_table(spark, data_dir, "daily_votes"))


def most_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five (movie, user) keys with the most raw rows."""
    return audits.top_duplicate_keys(read_table(spark, data_dir, "daily_votes"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage of the single-pass ratings job."""
    lookup = read_table(spark, data_dir, "movie_lookup")
    return audits.stage_row_counts(read_table(spark, data_dir, "daily_votes"), lookup)


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rated movies per delivery and overall."""
    return audits.count_distinct_movies(read_table(spark, data_dir, "daily_votes"))


def user_vote_history(
    spark: SparkSession, data_dir: str, user_id: str = EXAMPLE_USER
) -> DataFrame:
    """Return a user's votes before and after deduplication."""
    return audits.get_user_vote_history(
        read_table(spark, data_dir, "daily_votes"), user_id
    )


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and suspicious rows per delivery."""
    return audits.compute_feed_quality(read_table(spark, data_dir, "daily_votes"))


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated movies whose lookup entry is missing, duplicated or incomplete."""
    voter_counts = votes.count_voters(read_table(spark, data_dir, "daily_votes"))
    return find_lookup_problems(
        voter_counts, read_table(spark, data_dir, "movie_lookup")
    )


def metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movies added, removed or changed in each lookup edition."""
    voter_counts = votes.count_voters(read_table(spark, data_dir, "daily_votes"))
    changes = diff_lookup_editions(
        read_table(spark, data_dir, "movie_lookup"),
        read_table(spark, data_dir, "lookup_editions"),
    )
    return changes.join(voter_counts, "movie_id").select(
        *changes.columns, "number_of_votes"
    )
