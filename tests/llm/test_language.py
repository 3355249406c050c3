import zlib
from random import Random

import numpy as np
import pytest

from cinetally.llm import gru, language, queries
from cinetally.sources.tables import read_table
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, generate_text

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bca", "cab"],
    "down": ["cba", "acb", "bac"],
    "greek": ["αβ", "γδ"],
}


def speech(lang, words=30, seed=0):
    return generate_text(Random(seed), words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (speech(lang, seed=seed), lang) for lang in SYLLABLES for seed in range(1, 20)
    ]
    rows += [
        (None, "up"),
        ("", "silent"),
        ("1 2 3", "digits"),
        ("unlabelled", None),
        rows[0],
    ]
    return language.train_language_model(frame(spark, LABELLED_SCHEMA, rows), steps=100)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *(weights.astype(float) for weights in gru.ByteGru.random(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, gru.PAD, gru.PAD, gru.PAD]])
    labels = np.array([0, 1])

    def compute_loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(windows)
        return -np.log(probabilities[labels, :, [0, 1]][windows != gru.PAD]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_gru_is_bidirectional_and_ignores_padding():
    network = gru.ByteGru.random(4, 2, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    middle_probabilities = network.probabilities(windows)[0, 1]
    assert len(set(middle_probabilities)) == 3
    padded = np.pad(windows, ((0, 0), (0, 5)), constant_values=gru.PAD)
    assert network.probabilities(padded)[0, 1] == pytest.approx(
        middle_probabilities, abs=1e-6
    )


def test_pools_over_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mixed_text = f"{speech('up', 300)} {speech('down', 20_000)}"
    expected = {speech(lang): lang for lang in SYLLABLES} | {mixed_text: "down"}
    expected |= dict.fromkeys([None, "", " \n", "12 + 34 😀"], "und")
    rows = [*enumerate(expected), (0, speech("up")), (None, speech("up"))]
    predictions = language.identify_languages(
        make_documents(spark, rows, "found", "score"), model
    ).collect()

    assert model.languages == ("down", "greek", "up")
    assert_rows(
        [row[:2] for row in predictions],
        [(doc_id, expected[text]) for doc_id, text in rows],
    )
    for row in predictions:
        assert row.score == max(row.probabilities)
        assert sum(row.probabilities) == pytest.approx(float(row.lang_pred != "und"))


def test_spans_cover_full_text_and_detect_language_switch(spark, model):
    up_text = speech("up")
    greek_text = speech("greek")
    docs = make_documents(
        spark,
        [(0, None), (1, f"{up_text} {greek_text}"), (2, ""), (3, greek_text), (4, "")],
    )
    spans = language.detect_language_spans(docs, model).collect()

    labels = {
        n: [s.lang for s in spans if s.doc_id == n for _ in range(s.start, s.end)]
        for n in range(5)
    }
    greek_size = len(greek_text.encode())
    assert [len(labels[n]) for n in range(5)] == [
        0,
        len(up_text) + 1 + greek_size,
        0,
        greek_size,
        0,
    ]
    assert labels[1][: len(up_text)].count("up") > 0.8 * len(up_text)
    assert labels[1][len(up_text) :].count("greek") > 0.8 * greek_size


def test_filter_keeps_identified_rows_unchanged(spark, model):
    valid_rows = [(1, speech("up")), (2, f"{speech('down')} {speech('greek')}")]
    docs = make_documents(spark, [*valid_rows, (3, None), (4, "404")], "score")
    assert_rows(
        language.filter_by_language_confidence(docs, model),
        [(*row, "own") for row in valid_rows],
    )
    assert_rows(
        language.filter_by_language_confidence(docs, model, min_score=0.8),
        [(*valid_rows[0], "own")],
    )


def test_filter_drops_noise_and_unknown_languages(spark, model):
    mixed_text = " ".join(map(speech, SYLLABLES))
    valid_texts = [
        *map(speech, SYLLABLES),
        mixed_text,
        speech("up", 1),
        f"{speech('down', 2)} {'😀 404 ' * 50}",
    ]
    # The noise and the unknown-language text are synthetic.
    noise = generate_text(Random(0), 300)
    invalid_texts = [
        noise,
        generate_text(Random(0), 30, "жщыюя"),
        "aaaa bbbb " * 20,
        f"{speech('up', 5)} {noise}",
    ]
    docs = make_documents(spark, enumerate([*valid_texts, *invalid_texts]))
    assert_rows(
        language.filter_by_language_confidence(docs, model),
        list(enumerate(valid_texts)),
    )


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [
        (speech(lang, seed=seed), lang) for lang in ("up", "down") for seed in range(30)
    ]
    rows.append(("αβ", "rare"))
    first_model, second_model = (
        language.train_language_model(
            frame(spark, LABELLED_SCHEMA, ordered_rows), 5, 7, steps=2
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first_model.languages == ("down", "rare", "up")
    assert all(map(np.array_equal, first_model.network, second_model.network))


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_fewer_than_two_languages_need_no_training(spark, labelled, expected):
    model = language.train_language_model(frame(spark, LABELLED_SCHEMA, labelled))
    assert (
        language.identify_languages(
            make_documents(spark, [(1, "text")]), model
        ).first()[1:3]
        == expected
    )
    assert language.identify_languages(make_documents(spark, []), model).isEmpty()
    assert_rows(
        language.filter_by_language_confidence(
            make_documents(spark, [(1, "text"), (2, "42")]), model
        ),
        [(1, "text")],
    )


def test_accuracy_on_held_out_documents(spark, sample_tables):
    true_labels = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_tables).collect()

    assert_rows(
        [row[:2] for row in rows],
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in true_labels],
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
