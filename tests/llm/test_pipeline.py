"""Test the corpus pipeline on documents with injected defects. All texts, including the toxic ones, are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.queries import PACKING_TOKENIZER
from patientfold.llm.tables import read_corpus_table, store
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import to_multiset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, corpus_dir, texts=(), **other_tables):
    rows = {
        "documents": [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts
        ],
        **other_tables,
    }
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, rows.get(name, []), schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_removes_injected_defects_and_packs_clean_documents(spark, tmp_path):
    rng = random.Random(20)
    vocabulary = generate_words(rng, 300)

    def make_text(n_words=120, separator=" "):
        return separator.join(rng.choices(vocabulary, k=n_words))

    clean = {doc_id: make_text() for doc_id in range(150)}
    bad = {
        doc_id: (
            make_text(separator=" ## ")
            if doc_id % 2
            else f"{make_text(60)} nitwit oaf {make_text(60)} nitwit"
        )
        for doc_id in range(200, 280)
    }
    item, unique_text = make_text(25), make_text(90)
    injected = {
        300: clean[1],
        301: f"{clean[2]} {make_text(3)}",
        302: f"{unique_text} {clean[3]}",
        303: f"{make_text(50)} {item} {make_text(50)}",
    }
    labels = [(doc_id, 1, 0) for doc_id in range(100)] + [
        (doc_id, 1 - doc_id % 2, 1 - doc_id % 2) for doc_id in range(200, 260)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        (clean | bad | injected).items(),
        labels=labels,
        benchmark=[(0, item)],
    )

    corpus_pipeline.main(["--input", corpus_dir, "--output", str(tmp_path / "packed")])

    pieces = spark.read.parquet(str(tmp_path / "packed")).collect()
    decode = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER))).decode
    assert to_multiset(
        (row.doc_id, decode(np.frombuffer(row.token_ids, "<u4")[:-1])) for row in pieces
    ) == to_multiset((clean | {302: unique_text}).items())


def test_stages_preserve_schema_and_handle_edge_case_rows(spark, tmp_path):
    passage = " ".join(generate_words(random.Random(21), 60))
    long_text = " ".join(generate_words(random.Random(22), 40_000))
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (30, passage)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *texts,
            (30, passage),
            (30, "shorter"),
            (0, None),
            (31, f"{passage} {long_text}"),
        ],
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents"),
        "kept",
        "document",
        "contaminated",
        "stays",
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes

    expected = [
        (doc_id, text, None, "web", text and len(text) or None, *["mine"] * 4)
        for doc_id, text in [*texts, (31, long_text)]
    ]
    assert to_multiset(docs) == to_multiset(expected)
    assert corpus_pipeline.pack_sequences(spark, docs, corpus_dir).filter(
        "start = 0"
    ).count() == len(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(spark, tmp_path)
    assert (
        stage(
            spark, read_corpus_table(spark, corpus_dir, "documents"), corpus_dir
        ).collect()
        == []
    ), name
