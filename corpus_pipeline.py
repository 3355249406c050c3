"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except
the last preserve the input columns, including any extra ones, and return an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinetally.llm.decontamination import decontaminate
from cinetally.llm.frames import configure_small_batches
from cinetally.llm.language import filter_by_language_confidence, train_language_model
from cinetally.llm.packing import pack_pieces
from cinetally.llm.sanitisation import sanitise
from cinetally.llm.setsketch import drop_near_duplicates
from cinetally.llm.tokens import Vocabulary, tokenize_documents
from cinetally.session import get_or_create_session
from cinetally.sources.tables import read_table
from cinetally.store.scratch import materialize_steps, remove_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents and drop texts with an unknown language or no letters."""
    configure_small_batches(spark)
    return filter_by_language_confidence(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster.

    Documents are clustered transitively at 80% Jaccard similarity over five-word shingles.
    """
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching spans from the rest."""
    configure_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII: direct identifiers and the terms that reveal them. No documents are dropped."""
    configure_small_batches(spark)
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2048-token sequence."""
    configure_small_batches(spark)
    return pack_pieces(tokenize_documents(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    with get_or_create_session() as spark:
        try:
            run(spark, args.tables).write.parquet(args.output)
        finally:
            remove_scratch(spark)


if __name__ == "__main__":
    main()
