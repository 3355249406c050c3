"""Predefined queries over a directory of Parquet tables. Each runs one operator and reports on its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import (
    decontamination,
    language,
    minhash,
    sanitisation,
    setsketch,
    sharding,
    token_shards,
    warc,
)
from cinetally.llm.chat import ChatTemplate, format_reply_trees
from cinetally.llm.frames import (
    broadcast_if_small,
    configure_small_batches,
    clean_text_column,
)
from cinetally.llm.identifiers import DIRECT_IDENTIFIERS
from cinetally.llm.near_duplicates import SimilarityRule
from cinetally.llm.packing import pack_pieces
from cinetally.llm.reply_trees import to_reply_chains
from cinetally.llm.tokens import Vocabulary, tokenize_documents
from cinetally.sources.tables import read_table
from cinetally.store.scratch import scratch_path

SHARDS = 16
NEAR_DUPLICATE_RULE = SimilarityRule(shingle_words=3, percent=85)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 equal shards, and its shard after scaling to 17."""
    text_bytes = clean_text_column().cast("binary")
    doc_sizes = _read_texts(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    new_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_weights(SHARDS + 1)
    )
    return sharding.assign_shards(doc_sizes, sharding.equal_weights(SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the ``held_out`` third from training."""
    documents = _read_texts(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back and list the records."""
    archives = warc.write_archives(
        _read_texts(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    fields = F.col("fields")
    return warc.read_archives(archives).select(
        warc.parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        warc.parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def fingerprint_changes(versions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compare each document's ``fingerprint`` with that of its ``edited`` text and with ``next_fingerprint``.

    ``component_id`` identifies the document's near-duplicate cluster in ``clusters``.
    """
    duplicates = broadcast_if_small(
        clusters.filter("NOT kept").select("doc_id", "component_id")
    )
    return (
        versions.withColumn(
            "edited_fingerprint", minhash.minhash_fingerprint(F.col("edited"))
        )
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            minhash.estimate_jaccard(
                F.col("fingerprint"), F.col("edited_fingerprint")
            ).alias("near_edited"),
            minhash.estimate_jaccard(
                F.col("fingerprint"), F.col("next_fingerprint")
            ).alias("near_next"),
        )
        .join(duplicates, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumns(
            {name: F.hex(name) for name in ("fingerprint", "edited_fingerprint")}
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's direct identifiers, plus all spans changed by sanitisation."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("findings.spans", lambda span: span["kind"].isin(*kinds))

    kinds = [entity_type.name for entity_type in DIRECT_IDENTIFIERS]
    documents = _read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return sanitisation.find_personal_data(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings.spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document piece after best-fit packing of the corpus."""
    pieces = tokenize_documents(
        _read_texts(spark, data_dir, "documents"), Vocabulary.load()
    )
    return pack_pieces(_with_checksum(pieces))


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary training shards, then read back and list the pieces."""
    documents = _read_texts(spark, data_dir, "documents")
    manifest = token_shards.write_token_shards(
        documents, scratch_path(spark, "shards"), Vocabulary.load()
    )
    return _with_checksum(token_shards.read_token_shards(manifest))


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def chat_read_back(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text in its loss spans."""
    formatted_df = format_reply_trees(
        to_reply_chains(conversations), template=template
    ).withColumns(
        {
            "turns": template.turns(F.col("formatted")),
            "trained": template.trained_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted_df.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap and matched items, and flag contaminated documents."""
    documents, benchmark = (
        _read_texts(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_hits(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
    )


def close_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    return setsketch.near_duplicate_classes(
        _read_texts(spark, data_dir, "documents"), NEAR_DUPLICATE_RULE
    )


def _read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure_small_batches(spark)
    return read_table(spark, data_dir, table)
