"""Tests for PII redaction. All addresses, card and phone numbers and medical details are synthetic."""

import hashlib
import re
from math import log2
from random import Random

import pyarrow as pa
import pytest

from cinetally.llm import queries, sanitisation
from cinetally.llm.identifiers import DIRECT_IDENTIFIERS, find_mentions
from cinetally.llm.sanitisation import RedactionPolicy, find_personal_data, sanitise
from cinetally.sources.tables import read_table
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_identifiers_match_reference_regexes():
    rng = Random(0)
    fragments = [*"@@..-- +(é😀", "a", "b.org", "1", "0255", "256", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5_000)]
    actual = [
        [mention[:3] for mention in row]
        for row in find_mentions(pa.array(texts), DIRECT_IDENTIFIERS)
    ]

    assert actual == list(map(plain_spans, texts))
    assert {kind for row in actual for kind, _, _ in row} == set(REFERENCE_RULES)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} @ {'7' * 10**6} {'0' * 10**4}1.2.3.4"
    assert [
        mention.entity
        for mention in find_mentions(pa.array([text]), DIRECT_IDENTIFIERS)[0]
    ] == ["ip:1.2.3.4"]


@pytest.fixture(scope="module")
def background():
    rng = Random(1)
    return [
        f"the spring report is of {generate_text(rng, 20, 'bcdfg')} town"
        for _ in range(600)
    ]


def sanitised(spark, texts, background, policy=RedactionPolicy()):
    findings_df = find_personal_data(
        make_documents(spark, enumerate([*texts, *background])), policy
    ).orderBy("doc_id")
    findings = [row.findings for row in findings_df.collect()]
    assert all(entry == ([], None) for entry in findings[len(texts) :])
    return findings[: len(texts)]


def test_quasi_identifiers_are_generalised_or_removed(spark, background):
    filler = "the " * 80
    texts = [
        f"Springfield {word} ann@example.org Zyxqué" for word in ("the", "is", "of")
    ]
    texts += [
        f"ANN@example.org {filler}zyxqué",
        "zyxqué in a text without anyone",
        "zyxqué 10.0.0.1",
    ]
    texts += ["hapax beside bob@example.org"] * 5

    findings = sanitised(spark, texts, background)

    assert findings[0].spans == [
        ("generalised", 0, 11),
        ("email", 16, 31),
        ("removed", 32, 38),
    ]
    assert [entry.sanitised for entry in findings[2:]] == [
        "spr* of [EMAIL] [REMOVED]",
        f"[EMAIL] {filler}[REMOVED]",
        None,
        "zyxqué [IP]",
        *["hapax beside [EMAIL]"] * 5,
    ]


def test_quasi_identifiers_are_redacted_at_any_distance_from_entity(spark, background):
    fillers = ["the " * num_words for num_words in (51, 200, 5_000)]
    texts = [f"Zyxqué {filler}ann@example.org" for filler in fillers]
    findings = sanitised(spark, texts, background)
    assert [entry.sanitised for entry in findings] == [
        f"[REMOVED] {filler}[EMAIL]" for filler in fillers
    ]


def test_quasi_identifiers_match_brute_force_reference(spark, background):
    rng, texts = Random(3), []
    for _ in range(70):
        person_ids = rng.sample(range(25), rng.randint(1, 2))
        names = [f"{n:02}q{rng.choice('ab')}" for n in [*person_ids, rng.randrange(25)]]
        addresses = [
            f"p{n}@{host}.example"
            for n in person_ids
            for host in ("home", "work")[: 1 + n % 2]
        ]
        texts += [" ".join([*names, *["the"] * 60, *addresses])] * rng.randint(1, 3)
    corpus = [*texts, *background]
    terms_by_text = {
        text: {*text.split(), *(f"{word[:3]}*" for word in text.split())}
        for text in corpus
    }

    def discloses_entity(term, entity):
        with_term = [text for text in corpus if term in terms_by_text[text]]
        with_both = [text for text in with_term if entity in terms_by_text[text]]
        information_content = -log2(
            sum(entity in terms_by_text[text] for text in texts) / len(corpus)
        )
        pmi = log2(len(with_both) / len(with_term)) + information_content
        support = len(set(with_both))
        return support >= 3 and pmi * 1.5 >= information_content and pmi * support >= 16

    def find_quasi_identifiers(text):
        entities = {word for word in text.split() if word.endswith(".example")}
        return {
            word
            for word in set(text.split()) - entities
            if any(discloses_entity(word, e) for e in entities)
        }

    actual = [
        {text[start:end] for kind, start, end in entry.spans if kind != "email"}
        for text, entry in zip(texts, sanitised(spark, texts, background))
    ]
    assert actual == list(map(find_quasi_identifiers, texts))
    assert any(actual) and not all(actual)


def measure_max_join_rows(df):
    """Execute ``df`` and return the largest output row count of any join in its physical plan."""

    def iter_join_row_counts(node):
        if "Join" in node.nodeName():
            yield node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in [node.plan()] if "QueryStage" in node.nodeName() else children:
            yield from iter_join_row_counts(child)

    df.collect()
    return max(
        iter_join_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_frequent_term_is_joined_once_across_partitions(spark):
    texts_df = spark.range(40, numPartitions=8).selectExpr("'quorn' AS text")
    terms_df = texts_df.selectExpr(
        "xxhash64(text) AS term", "1 AS copies"
    ).localCheckpoint()
    term_counts_df = sanitisation._find_frequent_terms(
        texts_df, terms_df, RedactionPolicy()
    )

    assert measure_max_join_rows(term_counts_df) == 1
    assert_rows(term_counts_df.select("with_term", "term_texts"), [(40, 40)])


def test_term_disclosing_many_entities_does_not_cause_join_fan_out(spark):
    terms_df = frame(
        spark,
        "key bigint, spelling string, term bigint",
        [(key, "quorn", 7) for key in range(90)],
    )
    entities_df = frame(
        spark, "key bigint, entity bigint", [(key, key // 3) for key in range(90)]
    )
    disclosures_df = frame(
        spark, "entity bigint, term bigint", [(entity, 7) for entity in range(20)]
    )
    matched_df = sanitisation._match_disclosures_to_texts(
        terms_df, entities_df, disclosures_df
    )

    assert measure_max_join_rows(matched_df) == 90
    assert_rows(matched_df, [(key, ["quorn"]) for key in range(60)])


@pytest.mark.parametrize(("strictness", "expected"), [(1.3, "Quorn"), (1.5, "town")])
def test_strictness_controls_disclosure_threshold(
    spark, background, strictness, expected
):
    # The entity's information content is log2(616 / 4) = 7.3 bits; the place name discloses all but log2(16 / 4) = 2.
    texts = [f"Quorn {word} Blue Pox" for word in ("the", "is", "of", "report")] + [
        "quorn"
    ] * 12
    policy = RedactionPolicy(
        protected_terms=["blue pox"], strictness=strictness, taxonomy={"quorn": "town"}
    )
    assert (
        sanitised(spark, texts, background, policy)[0].sanitised
        == f"{expected} the [PROTECTED]"
    )


def test_sanitise_preserves_rows_and_only_modifies_texts_with_pii(spark):
    long_text = generate_text(Random(2), 200_000)
    redactions = {"😀 +1 555 010 9999@example.org, 1.2.3.4": "😀 [PHONE], [IP]"}
    redactions[f"{long_text} a@b.cc"] = f"{long_text} [EMAIL]"
    rows = [
        (n or None, text, -1, "own", "own")
        for n, text in enumerate([*redactions, *EDGE_CASE_TEXTS])
    ] * 2
    docs_df = frame(
        spark,
        "doc_id bigint, text string, n_chars bigint, findings string, _terms string",
        rows,
    )

    expected = [
        (
            (n, redactions[text], len(redactions[text]), *rest)
            if text in redactions
            else (n, text, n_chars, *rest)
        )
        for n, text, n_chars, *rest in rows
    ]
    assert_rows(sanitise(docs_df), expected)


def test_report_lists_identifiers_for_every_document(spark, sample_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_tables).collect()
    }
    for doc_id, text in (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    ):
        row, spans = rows_by_id.pop(doc_id), plain_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not rows_by_id
