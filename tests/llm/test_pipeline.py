"""Tests for the corpus pipeline. Toxic examples are synthetic text with insults inserted."""

import random

import pytest

import corpus_pipeline
from coppice.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, random_text

CONFLICTING_COLUMNS = ("kept", "toxic", "row", "n_removed", "component_id")
DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
    + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
)


def write_input_tables(spark, data_dir, rows, labels):
    documents = [
        (doc_id, text, None, source, text and len(text) or None, *CONFLICTING_COLUMNS)
        for doc_id, text, source in rows
    ]
    spark.createDataFrame(documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 120) for doc_id in [*range(200), None]}
    toxic = {
        doc_id: f"{random_text(rng, 60)} you idiot {random_text(rng, 60)}"
        for doc_id in range(200, 240)
    }
    spam = {
        doc_id: random_text(rng, 5 if doc_id % 10 else 100)
        for doc_id in range(300, 400)
    }
    duplicates = {400: clean[0], 401: apply_random_edits(rng, clean[1], 1)}
    unique_text = random_text(rng, 200)
    overlapping = {500: f"{unique_text}:{clean[2][:400]}", 501: clean[3][:400]}
    non_spam_rows = [
        (doc_id, text, f"host{rng.randrange(10)}")
        for doc_id, text in (clean | toxic | duplicates | overlapping).items()
    ]
    rows = [
        *non_spam_rows,
        non_spam_rows[5],
        *((*row, "spam") for row in spam.items()),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(230)]
    pieces = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows, labels), f"{tmp_path}/out"
    ).collect()

    expected_by_stage = [
        clean | toxic | duplicates | overlapping,
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | {500: f"{unique_text}:"},
    ]
    for (stage_name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert stage_df.dtypes == spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
        actual = stage_df.collect()
        assert {row.doc_id: row.text for row in actual} == expected, stage_name
        assert all(
            row.n_chars == len(row.text) and row[5:] == CONFLICTING_COLUMNS
            for row in actual
        )
    assert len(actual) == len(expected) == sum(piece.start == 0 for piece in pieces)
    assert {piece.doc_id for piece in pieces} == expected.keys()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_passage_dedup_preserves_null_and_empty_texts(spark):
    rows = [(1, None, None), (2, "", 0), (3, " ", 7)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    assert (
        sorted(corpus_pipeline.cut_repeated_passages(spark, docs_df, "").collect())
        == rows
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.ngram_jaccard_join, queries_sql.NGRAM_JACCARD_COMPONENTS),
        (queries.block_anchor_dedup, queries_sql.WORDS_LEFT_BY_WINDOW_DEDUP),
    ],
    ids=["components", "words left"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)
