"""Tests for the toxicity classifier, including held-out accuracy. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, table
from tickerchorus.llm import queries, subwords
from tickerchorus.llm.toxicity import score_toxicity, train_classifier

LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES = [
    (n, generate_text(n, 60) + " you quuxwizzle" * (n % 5 == 0)) for n in range(300)
]


def train_example_classifier(spark, partitions=3):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
        (5, 0),
        (999, 1),
    ]
    documents_df = create_documents_df(
        spark, [*EXAMPLES, (None, "x"), EXAMPLES[0], (3, None)]
    ).repartition(partitions)
    conflicting_df = with_conflicting_columns(documents_df, "toxic", "order")
    return train_classifier(
        conflicting_df, table(spark, LABELS_SCHEMA, labels), max_examples=250
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_example_classifier(spark)


def test_held_out_accuracy(spark):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_data_folder("sf0.1")).collect()
    }
    assert set(scores) == {
        doc_id for (doc_id,) in load_fixture_rows("documents", "doc_id", scale="sf0.1")
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in scores.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labelled_rows = [
        (scores[doc_id], toxic)
        for doc_id, toxic in load_fixture_rows(
            "labels", "doc_id", "toxic", scale="sf0.1"
        )
    ]
    assert (
        np.mean(
            [row.predicted for row, toxic in labelled_rows if row.held_out and toxic]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                row.predicted
                for row, toxic in labelled_rows
                if row.held_out and not toxic
            ]
        )
        < 0.01
    )


def test_flags_unseen_misspellings_but_not_edge_case_texts(spark, classifier):
    toxic_texts = [
        f"{generate_text(1000, 30)} {word}"
        for word in ("QUUXWIZZLES!", "quuxwizz1e", "quuuxwizzle")
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *(
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS,
                generate_text(1000, 30),
                generate_text(1, 50_000),
            ]
        ),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), classifier
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        (row.score >= 0.3) == (row.doc_id == 1) for row in scored_rows
    )


def test_score_matches_softmax_of_mean_embedding_logits(classifier):
    texts = pa.array([text.encode() for _, text in EXAMPLES[:10]])
    embeddings = np.zeros((1 << subwords.BUCKET_BITS, classifier.embeddings.shape[1]))
    embeddings[classifier.buckets] = classifier.embeddings
    mean_embeddings = np.array(
        [
            frequencies @ embeddings[buckets]
            for buckets, frequencies in subwords.build_ngram_bags(texts)
        ]
    )
    exp_logits = np.exp(mean_embeddings @ classifier.weights + classifier.bias)
    assert classifier.scorer()(texts).to_numpy() == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


def test_model_is_independent_of_partitioning(spark, classifier):
    assert np.array_equal(
        train_example_classifier(spark, partitions=7).embeddings, classifier.embeddings
    )


def test_training_and_scoring_handle_empty_input(spark):
    untrained_classifier = train_classifier(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_classifier).collect()
        == []
    )
    assert score_toxicity(
        create_documents_df(spark, [(1, "words")]), untrained_classifier
    ).first().score == pytest.approx(0.1)
