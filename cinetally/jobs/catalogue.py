"""Normalization of the catalogue's JSON array columns into joinable tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.json_lists import decode_objects, get_object_field
from cinetally.store.scratch import materialize
from cinetally.store.snapshot_table import SnapshotTable

# Maps each JSON array column to the name and type of its items' key field.
ITEM_CODES = {
    "genres": ("id", "bigint"),
    "keywords": ("id", "bigint"),
    "production_companies": ("id", "bigint"),
    "production_countries": ("iso_3166_1", "string"),
    "spoken_languages": ("iso_639_1", "string"),
}
ITEM_KEY = ["list_name", "item_code"]
LIST_SCHEMA = "movie_id string, list_name string"
ITEM_SCHEMA = "list_name string, item_code string, item_name string, film_count bigint"


class CatalogueTables:
    """The ``items`` dimension, the film-to-item bridge table ``links``, and a ``quarantine`` for malformed arrays."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.items = SnapshotTable(spark, f"{root}/items", ITEM_SCHEMA)
        self.links = SnapshotTable(
            spark, f"{root}/links", f"{LIST_SCHEMA}, item_code string"
        )
        self.quarantine = SnapshotTable(
            spark, f"{root}/quarantine", f"{LIST_SCHEMA}, text string"
        )

    def load(self, films_df: DataFrame) -> None:
        """Overwrite all three tables, parsing each JSON array once.

        Entries whose code is missing or has the wrong type are skipped. Each item takes its minimum name.
        """
        exploded_lists = F.inline(F.array(*map(_decode_list_column, ITEM_CODES)))
        decoded_df = materialize(
            films_df.select(F.col("id").alias("movie_id"), exploded_lists), "lists"
        )
        links_df = (
            decoded_df.select("movie_id", "list_name", F.inline("entries"))
            .filter(F.isnotnull("item_code"))
            .groupBy("movie_id", *ITEM_KEY)
            .agg(F.min("item_name").alias("item_name"))
        )
        agg_exprs = F.min("item_name").alias("item_name"), F.count("*").alias(
            "film_count"
        )
        self.items.write(links_df.groupBy(ITEM_KEY).agg(*agg_exprs))
        self.links.write(links_df.drop("item_name"), items_version=self.items.version())
        self.quarantine.write(
            decoded_df.filter(F.isnull("entries") & F.isnotnull("text")).drop("entries")
        )

    def film_items(self) -> DataFrame:
        """Join each link to its item's name and film count, using snapshots from the same load."""
        version = self.links.version()
        items_df = self.items.read(self.links.notes(version).get("items_version", 0))
        return (
            self.links.read(version)
            .join(items_df, ITEM_KEY)
            .select("movie_id", *items_df.columns)
        )


def _decode_list_column(column: str) -> Column:
    code_field, code_type = ITEM_CODES[column]

    def to_item(entry: Column) -> Column:
        item_code = get_object_field(entry, code_field, code_type).cast("string")
        item_name = get_object_field(entry, "name", "string")
        return F.struct(item_code.alias("item_code"), item_name.alias("item_name"))

    entries = F.transform(
        decode_objects(F.col(column), {code_field: code_type, "name": "string"}),
        to_item,
    )
    return F.struct(
        F.lit(column).alias("list_name"),
        F.col(column).alias("text"),
        entries.alias("entries"),
    )
