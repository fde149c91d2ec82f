"""Tests for the toxicity classifier chain. The toxic words and surrounding text are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from coppice.llm.toxicity import (
    ChainSettings,
    PresenceMatrix,
    categories_from_keywords,
    fit_category_models,
    train_chain,
)
from coppice.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, random_text

TOXIC_WORDS = {"insult": ["snorf", "blargo", "quäx"], "threat": ["xrrash", "yzzlep"]}
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic boolean"


def make_labelled_documents(rng, doc_ids):
    rows, labels = [], []
    for doc_id in doc_ids:
        category_flags = {
            category: int(rng.random() < 0.12) for category in TOXIC_WORDS
        }
        toxic_words = [
            rng.choice(TOXIC_WORDS[category])
            for category in TOXIC_WORDS
            if category_flags[category]
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(rng, rng.randrange(80)),
                        *toxic_words,
                        random_text(rng, 10),
                    ]
                ),
            )
        )
        labels.append((doc_id, *category_flags.values(), bool(toxic_words)))
    return rows, labels


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = make_labelled_documents(random.Random(0), range(1000, 2500))
    labels += [
        (None, 1, 1, True),
        (900, 1, 1, True),
        (905, None, None, None),
        (905, 0, 0, False),
        (77, 1, 0, True),
    ]
    docs_df = make_documents_df(
        spark, rows + EDGE_CASE_ROWS, clashing=["toxic", "truth", "fold"]
    )
    return train_chain(
        docs_df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        ["insult", "threat", "toxic"],
    )


def test_predicts_each_category_on_unseen_documents(spark, chain):
    rows, labels = make_labelled_documents(random.Random(1), range(500))
    scored = sorted(chain.score(make_documents_df(spark, rows)).collect())
    predictions = [
        (
            row.doc_id,
            row.insult_probability > 0.5,
            row.threat_probability > 0.5,
            row.toxic,
        )
        for row in scored
    ]
    assert predictions == labels
    assert min(map(min, chain.held_out.values())) > 0.98
    assert (chain.links["toxic"].earlier_weights > 1).all()


def test_scores_edge_case_rows_long_texts_and_conflicting_columns(spark, chain):
    long_text = random_text(random.Random(2), 100_000)
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} QUÄX!")],
        clashing=["toxic", "row", "new", "a.b"],
    )
    scored = chain.score(docs_df).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert [
        (row.doc_id, row.row, row.new, row["a.b"]) for row in scored if row.toxic
    ] == [(2, "row", "new", "a.b")]
    assert chain.score(make_documents_df(spark, [])).collect() == []


def test_downstream_models_train_on_out_of_fold_predictions():
    """The only predictive word is confined to the first fold, so an out-of-fold positive implies label leakage."""
    labels = (np.arange(300) < 30).astype(float)
    folds = np.arange(300) // 100
    presence = PresenceMatrix(np.arange(30), np.zeros(30, int))
    models, oof_predictions = fit_category_models(
        presence, 1, np.column_stack([labels, labels]), folds, ChainSettings()
    )
    assert models[0].probabilities(presence, np.zeros((300, 0)))[:30].min() > 0.9
    assert oof_predictions[:30].max() < 0.5
    assert models[1].earlier_weights.tolist() == [0]


def test_empty_training_set_predicts_non_toxic(spark):
    chain = train_chain(
        make_documents_df(spark, []),
        spark.createDataFrame([], LABEL_SCHEMA),
        categories_from_keywords("toxic"),
    )
    assert {
        (row.toxic, row.toxic_probability)
        for row in chain.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    } == {(False, 0)}


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels")
    is_held_out = col("doc_id") % 5 == 0
    chain = train_chain(
        docs_df, labels_df.filter(~is_held_out), categories_from_keywords("toxic")
    )
    test_labels_df = labels_df.filter(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    confusion_matrix = to_multiset(
        chain.score(docs_df.join(test_labels_df, "doc_id"))
        .select("toxic", "truth")
        .collect()
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.9
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.9
