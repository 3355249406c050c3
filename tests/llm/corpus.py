"""Helpers for building small test corpora. All text is synthetic."""

import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two WORDS",
    "12 34 ?!",
    "Ünï cödé 日本語 😀 é\x00\x1f end",
    "again " * 40,
]


def generate_text(
    rng: Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``extra_cols`` to test for name collisions."""
    return (
        frame(spark, DOCUMENT_SCHEMA, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(extra_cols, F.lit("own")))
    )
