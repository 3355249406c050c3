"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample. Executors then run inference on every byte of every text, and
the per-byte probabilities are mean-pooled for each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm import gru
from cinetally.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from cinetally.llm.frames import clean_text_column, text_udf
from cinetally.llm.spelling import Spelling
from cinetally.operators.ranking import top_k_per_group
from cinetally.store.scratch import materialize

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, probabilities array<double>"
LETTER_PATTERN = r"\p{L}"
# Texts are split into windows processed in parallel, so the number of time steps is independent of text length.
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 512
TRAINING_BATCH_SIZE = 64
EXCERPT_CHARS = 1_024
LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.ByteGru
    spelling: Spelling


def train_language_model(
    labelled_df: DataFrame,
    max_per_language: int = 1_000,
    max_examples: int = 50_000,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Samples one excerpt per text, up to ``max_per_language`` for each language and ``max_examples`` in total.
    Sampling is by text hash, so duplicates, row order and partitioning do not affect the model.
    Languages are weighted equally regardless of frequency. An empty sample gives a model with no languages.
    """
    sample = _sample_excerpts(labelled_df, max_per_language, seed)
    sample = (
        sample.orderBy("place", "lang").limit(max_examples).toArrow().sort_by("lang")
    )

    languages, example_counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    texts = sample["text"].combine_chunks()
    rng = np.random.default_rng(seed)
    network = gru.ByteGru.random(units, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_training_batches(texts, example_counts, rng)
        gru.fit(network, batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False))
    spelling = Spelling.learn(
        map(texts.slice, lengths_to_offsets(example_counts), example_counts)
    )
    return LanguageModel(tuple(languages), network, spelling)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language ``lang_pred``, its ``score`` and all ``probabilities``.

    Probabilities are in ``model.languages`` order, and ties resolve to the first language. The result is
    ``und`` with score 0 if the text has no letters or the model has no languages.
    """
    predict_udf = text_udf(partial(_predict_batch, model), PREDICTION_SCHEMA)
    return predict_udf(text, text.rlike(LETTER_PATTERN))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the fields of :func:`predict_language`. Null text yields ``und``."""
    prediction = predict_language(clean_text_column(), model).alias("found")
    return documents.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.33
) -> DataFrame:
    """Keep rows that pass the spelling check and whose top score reaches ``min_score``, which must be positive.

    Drops null, empty and letterless texts, as well as junk and unknown languages unless their spelling
    closely resembles a known language. The default threshold keeps texts mixing up to three known languages.
    If the model has no languages, every text containing a letter is kept. Rows are returned unchanged.
    """
    if not model.languages:
        return documents.filter(clean_text_column().rlike(LETTER_PATTERN))
    is_known_udf = text_udf(partial(_is_known_language, model, min_score), "boolean")
    return documents.filter(
        is_known_udf(clean_text_column(), clean_text_column().rlike(LETTER_PATTERN))
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per same-language span: ``doc_id``, ``start`` and ``end`` byte offsets, and ``lang``.

    Null and empty texts produce no spans. The result is empty if the model has no languages.
    """
    spans_udf = text_udf(
        partial(_predict_spans, model),
        "array<struct<start: bigint, end: bigint, lang: string>>",
    )
    return documents.filter(F.lit(bool(model.languages))).select(
        "doc_id", F.inline(spans_udf(clean_text_column()))
    )


def _sample_excerpts(
    labelled_df: DataFrame, max_per_language: int, seed: int
) -> DataFrame:
    """Sample ``text`` excerpts from the texts with the lowest hashes in each ``lang``, ranked in ``place``.

    A first pass estimates the distinct texts per language to derive a hash threshold that keeps about twice
    the requested number. Only those rows are shuffled, however many texts the language has.
    """
    texts = labelled_df.select(
        clean_text_column().alias("text"), F.col("lang").cast("string")
    )
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN))
    hashed_df = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1)
    )
    threshold = (
        2.0**63 * (2 * max_per_language + 50) / F.approx_count_distinct("draw")
    ).alias("limit")
    thresholds = materialize(hashed_df.groupBy("lang").agg(threshold), "sample-limits")

    start = (
        F.col("draw") % F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))
    ).cast("int") + 1
    excerpts = (
        hashed_df.join(thresholds, "lang")
        .filter(F.col("draw") < F.col("limit"))
        .select("lang", "draw", F.substring("text", start, EXCERPT_CHARS).alias("text"))
        .distinct()
    )
    return top_k_per_group(excerpts, ["lang"], ["draw"], max_per_language)


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(gru.PAD)
    )


def _iter_training_batches(
    texts: pa.Array, example_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows and labels from language-sorted ``texts``. A quarter are truncated to mimic text endings."""
    data, offsets = get_bytes_and_offsets(texts)
    while True:
        labels = rng.integers(len(example_counts), size=TRAINING_BATCH_SIZE)
        rows = lengths_to_offsets(example_counts)[labels] + rng.integers(
            example_counts[labels]
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1])
        ends = np.minimum(
            starts + rng.integers(1, 4 * WINDOW_BYTES, len(rows)), offsets[rows + 1]
        )
        yield _extract_padded_windows(data, starts, ends), labels


def _scan(
    model: LanguageModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run batched inference over all windows, yielding each batch's row indices and probabilities."""
    data, offsets = get_bytes_and_offsets(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[rows] + WINDOW_BYTES * concat_ranges(0, window_counts)
    for batch_start in range(0, len(rows), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        yield rows[batch], model.network.probabilities(
            _extract_padded_windows(data, starts[batch], offsets[rows[batch] + 1])
        )


def _predict_batch(
    model: LanguageModel, texts: pa.Array, has_letter: pa.Array
) -> pa.StructArray:
    pooled = np.zeros((len(texts), len(model.languages)))
    for rows, probs in _scan(model, texts) if model.languages else ():
        np.add.at(pooled, rows, probs.sum(axis=1).T)
    pooled *= has_letter.to_numpy(zero_copy_only=False)[:, None]
    totals = pooled.sum(axis=1, keepdims=True)
    np.divide(pooled, totals, out=pooled, where=totals > 0)
    # Prepend a zero column for "undetermined", which argmax selects only when all other scores are zero.
    scores = np.pad(pooled, ((0, 0), (1, 0)))
    return to_struct_array(
        lang_pred=pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        ),
        score=scores.max(axis=1),
        probabilities=to_list_array(
            pooled.ravel(), len(model.languages) * np.arange(len(texts) + 1)
        ),
    )


def _is_known_language(
    model: LanguageModel, min_score: float, texts: pa.Array, has_letter: pa.Array
) -> pa.Array:
    predictions = _predict_batch(model, texts, has_letter)
    lang_indices = (
        pc.index_in(predictions.field("lang_pred"), pa.array(model.languages))
        .fill_null(0)
        .to_numpy()
    )
    return pa.array(
        (predictions.field("score").to_numpy() >= min_score)
        & model.spelling.fits(texts, lang_indices)
    )


def _predict_spans(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    _, offsets = get_bytes_and_offsets(texts)
    batch_labels = [
        probs.argmax(axis=0).T[probs.any(axis=0).T] for _, probs in _scan(model, texts)
    ]
    labels = np.concatenate([*batch_labels, [-1]])
    boundaries = np.union1d(np.flatnonzero(run_start_mask(labels)), offsets)
    span_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    langs = pa.array(model.languages).take(labels[boundaries[:-1]])
    spans = to_struct_array(
        start=boundaries[:-1] - text_starts,
        end=boundaries[1:] - text_starts,
        lang=langs,
    )
    return to_list_array(spans, span_offsets)
