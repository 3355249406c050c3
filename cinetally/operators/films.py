"""Transformations for the film catalogue, which has only string columns and may contain duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.dates import parse_date
from cinetally.functions.json_lists import decode_objects, get_object_field
from cinetally.functions.numbers import parse_decimal, parse_integer
from cinetally.schemas import NAMED_FIELDS

NUMERIC_COLUMNS = {
    "budget": parse_integer,
    "revenue": parse_integer,
    "vote_count": parse_integer,
    "runtime": parse_decimal,
    "popularity": parse_decimal,
    "vote_average": parse_decimal,
}
ALL_DECADES = "ALL"
UNKNOWN_DECADE = "unknown"


def coerce_numeric(films: DataFrame) -> DataFrame:
    """Parse the numeric columns. Malformed values become null and are counted in ``bad_fields``."""
    parsed = {name: parse(F.col(name)) for name, parse in NUMERIC_COLUMNS.items()}
    error_flags = [
        (F.col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in parsed.items()
    ]
    return films.withColumns({**parsed, "bad_fields": sum(error_flags)})


def get_film_budgets(films: DataFrame) -> DataFrame:
    """Return one row per film with its maximum integer ``budget``, or null if it has none."""
    budget = F.max(parse_integer(F.col("budget"))).alias("budget")
    return films.groupBy(F.col("id").alias("movie_id")).agg(budget)


def parse_json_names(json_col: Column) -> Column:
    """Extract the non-null names from a JSON list such as ``genres``, or null if the list is invalid."""
    entries = decode_objects(json_col, NAMED_FIELDS)
    return F.array_compact(
        F.transform(entries, lambda entry: get_object_field(entry, "name", "string"))
    )


def explode_genres(films: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id, genre`` pairs."""
    genre = F.explode(parse_json_names(F.col("genres"))).alias("genre")
    return films.select(F.col("id").alias("movie_id"), genre).distinct()


def explode_genre_decades(films: DataFrame) -> DataFrame:
    """Return distinct ``movie_id, genre, decade`` rows, plus an ``ALL`` decade row per movie and genre."""
    year = F.year(parse_date(F.col("release_date")))
    decade = F.coalesce((year - year % 10).cast("string"), F.lit(UNKNOWN_DECADE))
    genre = F.explode(parse_json_names(F.col("genres"))).alias("genre")
    genre_decades = films.select(
        F.col("id").alias("movie_id"), genre, decade.alias("decade")
    )
    return genre_decades.withColumn(
        "decade", F.explode(F.array("decade", F.lit(ALL_DECADES)))
    ).distinct()
