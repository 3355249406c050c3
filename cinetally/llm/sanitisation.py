"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words identify the same person, so corpus statistics are
used to find those words. An entity ``c`` has information content IC(c) = -log p(c) bits, of which a term
``t`` discloses PMI(c; t) = log p(c | t) / p(c). In a text that mentions ``c``, a term that discloses at least
IC(c) / strictness is generalised, or removed if its generalisation also discloses too much.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cinetally.llm.arrays import (
    offsets_to_row_indices,
    run_start_mask,
    iter_slices_by_size,
)
from cinetally.llm.frames import (
    KERNEL_BATCH_BYTES,
    broadcast_if_small,
    clean_text_column,
    text_udf,
    unique_column_name,
    with_updated_text,
)
from cinetally.llm.identifiers import Mention, find_mentions, get_protected_entity_types
from cinetally.llm.words import ALNUM_OR_NON_ASCII_MASK, split_words
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize, materialize_steps

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
FINDINGS_TYPE = pa.struct({"spans": pa.list_(SPAN_TYPE), "sanitised": pa.string()})
CONTENTS_TYPE = pa.struct(
    {"entities": pa.list_(pa.string()), "terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and disclosure thresholds for redaction.

    E-mail addresses, IP addresses, card and phone numbers are always protected, as are any
    ``protected_terms``. A term co-occurs with an entity if both appear in the same text, at any distance.
    To rule out chance, they must co-occur in at least ``min_texts`` distinct texts that together provide
    ``min_evidence_bits``. A term is generalised to its entry in ``taxonomy``, whose keys are lowercase,
    falling back to its first ``stem_chars`` characters followed by an asterisk.
    """

    protected_terms: Collection[str] = ()
    strictness: float = 1.5
    min_texts: int = 3
    min_evidence_bits: float = 16.0
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    stem_chars: int = 3

    def mentions(self, texts: pa.Array) -> list[list[Mention]]:
        return find_mentions(texts, get_protected_entity_types(self.protected_terms))

    def generalise(self, terms: pa.Array) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.stem_chars), "", "*"
        )
        if not self.taxonomy:
            return stems
        taxonomy_indices = pc.index_in(terms, pa.array(list(self.taxonomy)))
        return pc.coalesce(
            pa.array(list(self.taxonomy.values())).take(taxonomy_indices), stems
        )


def find_personal_data(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    output_col: str = "findings",
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with personal data ``spans`` and the ``sanitised`` text.

    Spans use code point offsets and are sorted by start. Their kinds are ``email``, ``ip``, ``card``,
    ``phone`` and ``protected`` for entities, and ``generalised`` and ``removed`` for disclosing terms. Texts
    with no entity mentions, including null and empty ones, get no spans and a null ``sanitised``, and are
    never shuffled. Every row counts towards the probabilities, and identical texts get identical findings.
    """
    has_mentions = text_udf(partial(_has_mentions, policy), "boolean")(
        clean_text_column()
    )
    exposed = materialize(documents.where(has_mentions), "exposed")
    find_terms = partial(_find_disclosing_terms, documents, exposed, policy)
    key_col = unique_column_name(exposed, "_text_key")
    terms_col = unique_column_name(exposed, "_terms")
    revealing = materialize_steps(
        documents.sparkSession, find_terms, "revealing-terms"
    ).toDF(key_col, terms_col)

    redact_udf = text_udf(
        partial(_redact_texts, policy), from_arrow_type(FINDINGS_TYPE)
    )
    redacted = exposed.join(
        revealing, F.xxhash64(clean_text_column()) == F.col(key_col), "left"
    )
    redacted = redacted.withColumn(
        output_col, redact_udf(clean_text_column(), F.col(terms_col))
    ).drop(key_col, terms_col)
    empty_findings = F.struct(F.array(), F.lit(None)).cast(
        from_arrow_type(FINDINGS_TYPE)
    )
    return (
        documents.where(~has_mentions)
        .withColumn(output_col, empty_findings)
        .union(redacted)
    )


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return all rows with personal data masked in ``text``. Other texts and columns are unchanged."""
    findings_col = unique_column_name(documents, "findings")
    return with_updated_text(
        find_personal_data(documents, policy, findings_col),
        F.col(findings_col)["sanitised"],
    ).drop(findings_col)


def _find_disclosing_terms(
    documents: DataFrame, exposed: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return, per text hash, the terms anywhere in that text that disclose one of its entities."""
    extract_udf = text_udf(
        partial(_extract_entities_and_terms, policy), from_arrow_type(CONTENTS_TYPE)
    )
    distinct_texts = exposed.groupBy(clean_text_column().alias("text")).agg(
        F.count("*").alias("copies")
    )
    contents = distinct_texts.select(
        F.xxhash64("text").alias("key"), "copies", extract_udf("text").alias("found")
    )
    contents = materialize(contents.select("key", "copies", "found.*"), "contents")

    entities = materialize(
        _find_frequent_entities(contents, policy), "recurring-entities"
    )
    candidate_texts = contents.join(
        broadcast_if_small(entities.select("key")), "key", "left_semi"
    )
    exploded_terms = candidate_texts.select(
        "key", "copies", F.explode("terms").alias("spelling")
    )
    terms = exploded_terms.withColumn("term", F.xxhash64("spelling"))
    disclosures = materialize(
        _find_disclosure_pairs(documents, entities, terms, policy), "disclosures"
    )
    return _match_disclosures_to_texts(terms, entities, disclosures)


def _match_disclosures_to_texts(
    terms: DataFrame, entities: DataFrame, disclosures: DataFrame
) -> DataFrame:
    """Collect, per text ``key``, the ``terms`` that disclose an entity in the same text.

    Each term is joined only to the entities in its own text, not to every entity it discloses in the corpus.
    """
    disclosures = broadcast_if_small(disclosures)
    return (
        terms.join(disclosures.select("term"), "term", "left_semi")
        .join(entities, "key")
        .join(disclosures, ["entity", "term"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("spelling").alias("terms"))
    )


def _find_frequent_entities(contents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per text ``key`` and ``entity``, with counts, for entities in at least ``min_texts`` texts.

    Entities in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    """
    mentions = contents.select("key", "copies", F.explode("entities").alias("entity"))
    mentions = mentions.withColumn("entity", F.xxhash64("entity"))
    entity_counts = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("entity_texts"),
            F.bit_xor("key").alias("texts_hash"),
        )
        .where(F.col("entity_texts") >= policy.min_texts)
        .groupBy("texts_hash", "with_entity", "entity_texts")
        .agg(F.min("entity").alias("entity"))
    )
    return skew_join(mentions, entity_counts, "entity").select(
        "key", "entity", "with_entity", "entity_texts"
    )


def _find_frequent_terms(
    documents: DataFrame, terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` in at least ``min_texts`` texts of ``terms``, with its counts there and corpus-wide."""
    candidates = (
        terms.groupBy("term")
        .agg(F.sum("copies").alias("term_copies"), F.count("*").alias("term_texts"))
        .where(F.col("term_texts") >= policy.min_texts)
    )
    candidates = broadcast_if_small(materialize(candidates, "candidate-terms"))
    # Aggregate the partial counts first so each candidate is joined once rather than once per slice.
    return (
        documents.select(clean_text_column().alias("text"))
        .mapInArrow(partial(_count_terms, policy), "term string, documents bigint")
        .groupBy(F.xxhash64("term").alias("term"))
        .agg(F.sum("documents").alias("with_term"))
        .join(candidates, "term")
    )


def _find_disclosure_pairs(
    documents: DataFrame, entities: DataFrame, terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``entity`` and ``term`` hash pairs whose pointwise mutual information meets the threshold."""
    information_content = -F.log2(F.col("with_entity") / max(documents.count(), 1))

    def is_disclosing(cooccurrence_count: Column, texts: Column) -> Column:
        pmi = F.log2(cooccurrence_count / F.col("with_term")) + information_content
        return (pmi * policy.strictness >= information_content) & (
            pmi * texts >= policy.min_evidence_bits
        )

    term_counts = broadcast_if_small(
        materialize(_find_frequent_terms(documents, terms, policy), "term-counts")
    )
    # Co-occurrence is bounded by the lower of the two counts, so prune pairs that fail even at that bound.
    may_disclose = is_disclosing(
        F.least("with_entity", "term_copies"), F.least("entity_texts", "term_texts")
    )
    return (
        terms.join(term_counts, "term")
        .join(entities, "key")
        .where(may_disclose)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(is_disclosing(F.col("with_both"), F.col("texts")))
        .select("entity", "term")
    )


def _has_mentions(policy: RedactionPolicy, texts: pa.Array) -> pa.Array:
    return pa.array(map(bool, policy.mentions(texts)), pa.bool_())


def _count_terms(
    policy: RedactionPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch slice. Terms include words and their generalisations."""
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["text"], KERNEL_BATCH_BYTES):
            words = split_words(batch["text"][row_slice], ALNUM_OR_NON_ASCII_MASK)
            generalisations = policy.generalise(words.vocabulary)
            terms = pa.concat_arrays(
                [words.vocabulary, generalisations]
            ).dictionary_encode()
            term_ids = terms.indices.to_numpy().reshape(2, -1).take(words.ids, axis=1)
            row_term_keys = offsets_to_row_indices(words.offsets) << 32 | term_ids
            row_term_keys = np.sort(row_term_keys, axis=None)
            counts = np.bincount(
                row_term_keys[run_start_mask(row_term_keys)] & 0xFFFFFFFF
            )
            yield pa.record_batch({"term": terms.dictionary, "documents": counts})


@dataclass(frozen=True)
class _ParsedText:
    """A text's entity mentions, plus the remaining words with their spans and generalisations."""

    mentions: list[Mention]
    spans: np.ndarray
    words: np.ndarray
    broader: np.ndarray


def _read(policy: RedactionPolicy, texts: pa.Array) -> Iterator[_ParsedText]:
    words = split_words(texts, ALNUM_OR_NON_ASCII_MASK)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    generalisations = policy.generalise(words.vocabulary).to_numpy(zero_copy_only=False)
    for row, mentions in enumerate(policy.mentions(texts)):
        spans = words.spans(row)
        starts, ends = spans.T.copy()
        non_mention_mask = np.ones(len(spans), bool)
        for mention in mentions:
            non_mention_mask[
                ends.searchsorted(mention.start, "right") : starts.searchsorted(
                    mention.end
                )
            ] = False
        word_ids = words.ids[words.offsets[row] : words.offsets[row + 1]][
            non_mention_mask
        ]
        yield _ParsedText(
            mentions,
            spans[non_mention_mask],
            vocabulary[word_ids],
            generalisations[word_ids],
        )


def _extract_entities_and_terms(policy: RedactionPolicy, texts: pa.Array) -> pa.Array:
    contents = []
    for parsed in _read(policy, texts):
        entities = {mention.entity for mention in parsed.mentions}
        contents.append((list(entities), list({*parsed.words, *parsed.broader})))
    return pa.array(contents, CONTENTS_TYPE)


def _redact_texts(
    policy: RedactionPolicy, texts: pa.Array, revealing: pa.Array
) -> pa.Array:
    findings = []
    for original, parsed, terms in zip(
        texts.to_pylist(), _read(policy, texts), revealing.to_pylist()
    ):
        edits = [
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in parsed.mentions
        ]
        terms = set(terms or ())
        for span, word, generalisation in (
            zip(parsed.spans.tolist(), parsed.words, parsed.broader) if terms else ()
        ):
            if word in terms:
                is_safe = generalisation not in terms
                edits.append(
                    ("generalised", *span, generalisation)
                    if is_safe
                    else ("removed", *span, "[REMOVED]")
                )
        edits.sort(key=lambda edit: edit[1])

        parts, cursor = [], 0
        for _, start, end, replacement in edits:
            # A span that overlaps the previous one is merged into that span's replacement.
            if start >= cursor:
                parts += [original[cursor:start], replacement]
            cursor = max(cursor, end)
        findings.append(
            ([edit[:3] for edit in edits], "".join([*parts, original[cursor:]]))
        )
    return pa.array(findings, FINDINGS_TYPE)
