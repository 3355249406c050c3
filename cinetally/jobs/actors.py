"""The actor ranking job and the credits table it can use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.actors import top_actors
from cinetally.operators.credits import (
    DEFAULT_RULES,
    RankingRules,
    get_eligible_credits,
    upsert_credits,
)
from cinetally.operators.films import get_film_budgets
from cinetally.operators.ranking import first_row_per_key
from cinetally.sources.header_csv import (
    read_credits,
    read_credits_in_order,
    read_header_csv,
)
from cinetally.sources.listing import fingerprint_deliveries, list_files
from cinetally.store.keyed_table import KeyedTable
from cinetally.store.snapshot_table import SnapshotTable

CREDIT_COLUMNS = ("movie_id", "title", "cast_json", "crew_json")
CREDIT_SCHEMA = ", ".join(f"{name} string" for name in CREDIT_COLUMNS)


def top_actors_from_files(
    spark: SparkSession,
    films_path: str,
    credits_path: str,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the films and credits CSVs and return the top actors by mean budget for each gender code."""
    budgets_df = get_film_budgets(read_header_csv(spark, films_path))
    return top_actors(
        get_eligible_credits(read_credits(spark, credits_path), budgets_df, rules),
        rules,
    )


class CreditsTable:
    """A base snapshot of credit records, plus the latest revision of each film changed since the load.

    Merges are incremental: they read only unprocessed files and write only the films in those files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = path
        self._loaded = SnapshotTable(spark, f"{path}/loaded", CREDIT_SCHEMA)

    def load(self, credits_df: DataFrame) -> None:
        """Overwrite the table with ``credits_df``, keeping duplicates."""
        self._loaded.write(credits_df.select(*CREDIT_COLUMNS))

    def merge_files(self, folder: str) -> list[str]:
        """Upsert each film's latest record from the CSV files in ``folder``, replacing its stored records.

        A late-arriving file does not overwrite records from a higher-numbered file. Returns the names of
        the new or modified files or subfolders.
        """
        revisions = self._revisions()
        merged_fingerprints = revisions.notes().get("merged_files", {})
        fingerprints = fingerprint_deliveries(list_files(self.spark, folder))
        pending_files = sorted(
            name
            for name in fingerprints
            if merged_fingerprints.get(name) != fingerprints[name]
        )
        if pending_files:
            incoming_df = read_credits_in_order(
                self.spark, folder, pending_files
            ).filter(F.isnotnull("movie_id"))
            latest_df = first_row_per_key(
                incoming_df, ["movie_id"], [F.desc("arrival")]
            )
            is_stale = (F.col("file_no") < F.col("stored.file_no")).eqNullSafe(True)
            revisions.merge(
                latest_df.select(*CREDIT_COLUMNS, "arrival.file_no"),
                lambda matched: matched.filter(~is_stale),
                merged_files=merged_fingerprints | fingerprints,
            )
        return pending_files

    def read(self) -> DataFrame:
        """Return the current records, marked ``inserted``, ``updated`` or ``unchanged`` since the load."""
        return upsert_credits(
            self._loaded.read(), self._revisions().read().drop("file_no")
        )

    def _revisions(self) -> KeyedTable:
        path = f"{self._path}/revisions-{self._loaded.version()}"
        return KeyedTable(
            self.spark, path, f"{CREDIT_SCHEMA}, file_no bigint", ["movie_id"]
        )
