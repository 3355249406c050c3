"""Streaming jobs that monitor voting activity. All distinct votes count; redeliveries are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.dates import hour_start
from cinetally.operators.sessions import (
    SESSION_GAP_SECONDS,
    SLOT_SCHEMA,
    sessions_from_slots,
    updated_slots,
)
from cinetally.operators.votes import filter_valid_votes
from cinetally.schemas import VOTE_COLUMNS, VOTE_SCHEMA
from cinetally.store.day_table import DayTable
from cinetally.store.keyed_table import KeyedTable
from cinetally.store.scratch import cached
from cinetally.streaming.base import StreamJob

HOUR_SCHEMA = "movie_id string, hour_start bigint, vote_count bigint, avg_rating double"
SESSION_SCHEMA = "user_id string, start_ts bigint, end_ts bigint, vote_count bigint, avg_rating double"
SESSION_KEY = ["user_id", "start_ts"]


class HourlyVoteStream(StreamJob):
    """Computes vote count and average rating per movie and event-time hour. Late votes update their hour."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, "hours")
        keys = ["movie_id", "hour_start"]
        self._hours = KeyedTable(spark, f"{root}/hours", HOUR_SCHEMA, keys, buckets)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            _deduplicate_votes(source)
            .groupBy("movie_id", hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count("*").alias("vote_count"), F.avg("rating").alias("avg_rating"))
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._hours.read()


class VotingSessionStream(StreamJob):
    """Sessionizes votes per user, including sessions that are still open.

    Spark's session windows require a watermark and keep a user's state in one task. This job instead
    aggregates into fixed time slots of length ``gap``. Slots never need merging or splitting, so a vote
    that is years late updates one row and can still merge two sessions. Sessions are recomputed only for
    the users affected by a batch, and only changed sessions are written.

    Duplicates can arrive at any time, so deduplication needs the full vote history. It is stored in Parquet,
    partitioned by ingestion date, because scanning it is far cheaper than a state store lookup per vote.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: int = SESSION_GAP_SECONDS,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, "sessions")
        self._votes = DayTable(spark, f"{root}/session_votes", VOTE_SCHEMA)
        self._slots = KeyedTable(
            spark, f"{root}/slots", SLOT_SCHEMA, ["user_id", "slot"], buckets
        )
        self._sessions = KeyedTable(
            spark, f"{root}/sessions", SESSION_SCHEMA, SESSION_KEY, buckets
        )
        self._gap = gap

    def transform(self, source: DataFrame) -> DataFrame:
        return filter_valid_votes(source).select(*VOTE_COLUMNS)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is both appended to the history and aggregated, so cache it to avoid rereading the source.
        with cached(batch_df):
            super().process_batch(batch_df, batch_id)

    def prepare_batch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        stream_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        ingestion_date = F.date_format(F.current_date(), "yyyyMMdd")
        # After a crash the history may already contain this batch. Its votes are then deduplicated as usual.
        history_df = self._votes.read()
        self._votes.append_batch(
            batch_df.withColumn("day_label", ingestion_date), stream_id, batch_id
        )
        return updated_slots(history_df, batch_df, self._gap)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._slots.upsert(batch_df)

        processed_version = self._sessions.notes().get("slots_version", 0)
        version = self._slots.version()
        users_df = (
            self._slots.changes(processed_version, version).select("user_id").distinct()
        )
        metrics = F.struct("end_ts", "vote_count", "avg_rating")
        stored_df = self._sessions.read(matching=users_df).select(
            *SESSION_KEY, metrics.alias("stored")
        )
        current_df = sessions_from_slots(
            self._slots.read(version, matching=users_df), self._gap
        )
        changed_df = current_df.join(stored_df, SESSION_KEY, "full").filter(
            ~metrics.eqNullSafe(F.col("stored"))
        )
        self._sessions.upsert(
            changed_df, delete_where=F.isnull("end_ts"), slots_version=version
        )

    def read(self) -> DataFrame:
        return self._sessions.read()


def _deduplicate_votes(votes: DataFrame) -> DataFrame:
    return filter_valid_votes(votes).select(*VOTE_COLUMNS).dropDuplicates()
