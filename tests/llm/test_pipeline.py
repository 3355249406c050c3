"""Tests for the corpus pipeline. The texts and email address are synthetic."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from cinetally.llm.tokens import Vocabulary
from cinetally.sources.tables import read_table
from cinetally.store.scratch import materialize
from tests.builders import make_arrow_table
from tests.llm.corpus import replace_random_words, generate_text

TABLE_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hits string"


def write_tables(output_dir, docs, benchmark_rows):
    rows = [
        (n, text, "en" if n % 2 else None, None, text and len(text) or None, "own")
        for n, text in docs
    ]
    pq.write_table(
        make_arrow_table(TABLE_SCHEMA, rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark_rows),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_packed_output_reflects_every_stage(spark, tmp_path):
    rng = Random(0)
    clean_text = generate_text(rng, 200)
    long_text = generate_text(rng, 3_000)
    benchmark_text = generate_text(rng, 20)
    texts = [
        clean_text,
        replace_random_words(rng, clean_text, 2),
        clean_text,
        None,
        "",
        "1 + 2",
        f"see {benchmark_text}",
        f"{long_text} {benchmark_text}",
    ]
    texts += ["write to ann@example.org"]
    tables_dir = write_tables(
        tmp_path, [*enumerate(texts), (0, clean_text)], [(1, benchmark_text)]
    )

    chunks = corpus_pipeline.run(spark, tables_dir).orderBy("doc_id", "piece").collect()

    tokens_by_doc = {chunk.doc_id: [] for chunk in chunks}
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    decode = Tokenizer.from_str(Vocabulary.load().definition).decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()} == {
        0: clean_text,
        7: f"{long_text} ",
        8: "write to [EMAIL]",
    }


def test_stages_preserve_schema_and_accept_empty_input(spark, tmp_path):
    tables_dir = write_tables(tmp_path, [], [])
    docs_df = original_df = read_table(spark, tables_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        docs_df = materialize(stage(spark, docs_df, tables_dir), name)
    assert docs_df.isEmpty()
