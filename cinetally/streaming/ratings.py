"""Streaming jobs that incrementally update the vote history and published ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.jobs.history import VoteHistory, list_redeliveries
from cinetally.jobs.incremental import LatestVotes, RatingCounts
from cinetally.jobs.publishing import RATINGS_VIEW, RatingsTable
from cinetally.jobs.ratings import RatingsJob
from cinetally.operators.votes import get_latest_valid_votes
from cinetally.schemas import VOTE_KEY, VOTE_SCHEMA
from cinetally.sources.vote_files import parse_valid_votes
from cinetally.store.day_table import DayTable
from cinetally.store.keyed_table import KeyedTable
from cinetally.streaming.base import StreamJob


class VoteIngest(StreamJob):
    """Parses a stream of lines and appends valid votes to the history of the ratings job at ``root``.

    Each micro-batch is committed atomically with its batch ID, giving exactly-once writes.
    """

    def __init__(self, spark: SparkSession, root: str, separator: str = ",") -> None:
        super().__init__(spark, root, "ingest")
        self._votes = DayTable(spark, f"{root}/votes", f"{VOTE_SCHEMA}, file_no bigint")
        self._history = VoteHistory(spark, f"{root}/votes")
        self._separator = separator

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_valid_votes(source, self._separator)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._votes.append_batch(self._history.derive(batch), query_id, batch_id)

    def read(self) -> DataFrame:
        """Return summary statistics for the votes ingested from each file."""
        votes_by_file = self._votes.read().groupBy("day_label", "file_no")
        return votes_by_file.agg(
            F.count("*").alias("stored_votes"),
            F.sum("rating").alias("rating_sum"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )


class LatestVoteStream(StreamJob):
    """Upserts each user's latest vote per movie from a stream of votes.

    The latest votes are held in Spark's state store, so processing cost depends only on the batch size.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, "latest_votes")
        self._latest = KeyedTable(
            spark, f"{root}/latest_votes", VOTE_SCHEMA, VOTE_KEY, buckets
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return get_latest_valid_votes(source)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch)

    def read(self) -> DataFrame:
        return self._latest.read().select("movie_id", "user_id", "rating", "ts")


class MovieRatingStream(StreamJob):
    """Publishes ratings after each micro-batch of votes, reloading the lookup with ``read_lookup``.

    An updated vote must retract the previous rating from the mean, but streaming aggregations do not
    emit retractions. Each batch is therefore merged into a persisted table of latest votes instead.
    If ``keep_versions`` is set, the job expires the older rating counts, averages and lookup snapshots
    that it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        read_lookup: Callable[[], DataFrame],
        buckets: int | None = None,
        view: str = RATINGS_VIEW,
        keep_versions: int | None = None,
    ) -> None:
        super().__init__(spark, root, "movie_ratings")
        self.ratings = RatingsTable(spark, root, view)
        self._latest = LatestVotes(spark, f"{root}/streamed_latest", buckets)
        self._tally = RatingCounts(spark, f"{root}/streamed_tally")
        self._read_lookup = read_lookup
        self._keep_versions = keep_versions

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.merge_votes(batch)
        self._tally.follow(self._latest)
        self.ratings.store(self._tally.averages())
        self.ratings.publish(self._read_lookup())
        if self._keep_versions:
            self._tally.release_with(self._latest, self._keep_versions)
            self.ratings.release(self._keep_versions)

    def read(self) -> DataFrame:
        return self.ratings.published()


class DayReplacementStream(StreamJob):
    """Overwrites the day partitions listed in a stream of resend notices, then refreshes and publishes.

    ``read_resent_votes`` is called for each micro-batch, since the votes arrive together with the notice.
    """

    def __init__(
        self, job: RatingsJob, read_resent_votes: Callable[[], DataFrame]
    ) -> None:
        super().__init__(job.spark, job.root, "resends")
        self._job = job
        self._read_resent_votes = read_resent_votes

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._job.history.apply_resends(
            list_redeliveries(batch), self._read_resent_votes()
        )
        self._job.refresh()
        self._job.publish()

    def read(self) -> DataFrame:
        """Return a per-day summary of the active resend and the stored votes."""
        return self._job.history.summary().drop("finished_in_run")
