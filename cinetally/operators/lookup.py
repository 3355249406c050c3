"""Join the lookup table of movie titles and runtimes to average ratings, and validate it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.numbers import parse_decimal

LOOKUP_PREFIX = "movie_"
LOOKUP_COLUMNS = ["movie_id", "movie_title", "movie_runtime"]


def prefix_columns(lookup: DataFrame) -> DataFrame:
    """Add the ``movie_`` prefix to every column name that does not already have it."""
    names = [
        LOOKUP_PREFIX + name.removeprefix(LOOKUP_PREFIX) for name in lookup.columns
    ]
    if "movie_id" not in names:
        raise ValueError(
            f"the lookup has neither id nor movie_id among {lookup.columns}"
        )
    if len(set(names)) < len(names):
        raise ValueError(
            f"the lookup has a column with and without its prefix: {lookup.columns}"
        )
    return lookup.toDF(*names)


def join_lookup(averages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each rated movie with its id, title, runtime, any other lookup columns, and its measures.

    An unlisted movie stays, with nulls, and one that is listed twice appears twice. Spark broadcasts
    the lookup as long as its files are under the broadcast threshold, and shuffles it beyond that.
    """
    lookup = prefix_columns(lookup)
    standard_columns = [name for name in LOOKUP_COLUMNS if name in lookup.columns]
    output_columns = dict.fromkeys(
        [*standard_columns, *lookup.columns, *averages.columns]
    )
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in output_columns]
    return averages.join(lookup, "movie_id", "left").select(quoted_columns)


def list_editions(editions: DataFrame) -> list[int]:
    """Return the edition numbers in a table of full lookup snapshots, oldest first."""
    return sorted(
        row.edition for row in editions.select("edition").distinct().collect()
    )


def get_latest_edition(editions: DataFrame) -> DataFrame:
    """Return the lookup snapshot with the highest ``edition``, dropping that column."""
    latest_edition = editions.select(F.max("edition")).scalar()
    return editions.filter(F.col("edition") == latest_edition).drop("edition")


def find_lookup_problems(voter_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rated movies flagged as ``unlisted``, ``repeated``, ``no_title`` or ``no_runtime``."""
    lookup_stats = (
        prefix_columns(lookup)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_if(F.trim("movie_title") != "").alias("titles"),
            F.count_if(parse_decimal(F.col("movie_runtime")) > 0).alias("runtimes"),
        )
    )
    problem = (
        F.when(F.col("lookup_rows") == 0, "unlisted")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("titles") == 0, "no_title")
        .when(F.col("runtimes") == 0, "no_runtime")
    )
    return (
        voter_counts.join(lookup_stats, "movie_id", "left")
        .fillna({"lookup_rows": 0})
        .select("movie_id", problem.alias("problem"), "lookup_rows", "number_of_votes")
        .filter(F.col("problem").isNotNull())
    )


def diff_lookup_editions(initial_lookup: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the movies ``added``, ``removed`` or ``changed`` in each edition since the previous one.

    Movies are compared by their set of (title, runtime) pairs, so duplicate rows do not count as changes.
    """
    edition_ids = F.lit(list_editions(editions)).cast("array<bigint>")
    later_editions = prefix_columns(editions).withColumnRenamed(
        "movie_edition", "edition"
    )
    df = later_editions.unionByName(
        prefix_columns(initial_lookup), allowMissingColumns=True
    )
    next_id = F.get(
        edition_ids,
        F.coalesce(F.array_position(edition_ids, df.edition), F.lit(0)).cast("int"),
    )
    comparisons = F.array(
        F.struct(F.col("edition"), F.lit(True).alias("is_new")),
        F.struct(next_id.alias("edition"), F.lit(False).alias("is_new")),
    )
    entries = (
        df.select(*LOOKUP_COLUMNS, F.inline(comparisons))
        .filter(F.col("edition").isNotNull())
        .groupBy("edition", *LOOKUP_COLUMNS)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    changes = entries.groupBy("edition", "movie_id").agg(
        change_type.alias("change_type")
    )
    return changes.filter(F.col("change_type").isNotNull())
