"""Tests for the held-out accuracy of the compression-based toxicity classifier. All toxic terms are synthetic."""

import random
import zlib

import pytest

from seriescast.llm import queries
from seriescast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from seriescast.sources.readers import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

INSULTS = ["grumblewort", "Snarg", "flibbet", "kalomiz", "ßlurg", "ox"]


def make_corpus(seed, n_docs):
    """Generate ``(doc_id, text)`` rows in which every sixth document contains toxic terms."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_docs):
        words = random_words(rng, rng.randint(5, 600))
        for _ in range(0 if doc_id % 6 else rng.randint(2, 5)):
            words.insert(
                rng.randint(0, len(words)),
                rng.choice(INSULTS) + rng.choice(["", ",", "!"]),
            )
        rows.append((doc_id, " ".join(words)))
    return rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    edge_case_label_rows = [
        (None, 1),
        (1, None),
        (2, 7),
        (6, 0),
        (12, 1),
        (700, 0),
        (9_999, 1),
    ]
    return [*make_corpus(0, 600), (700, None), (None, "stray")], labels(
        spark, label_rows + edge_case_label_rows
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return ToxicityModel.train(
        with_conflicting_columns(make_documents_df(spark, training[0])), training[1]
    )


def test_classifies_unseen_documents_correctly(spark, model):
    predictions = collect_by_id(
        model.classify(make_documents_df(spark, make_corpus(1, 600)))
    )
    assert {doc_id for doc_id, row in predictions.items() if row["predicted"]} == set(
        range(0, 600, 6)
    )


def test_detects_toxic_terms_case_insensitively_at_end_of_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(2), 400_000))
    predictions = collect_by_id(
        model.classify(
            make_documents_df(
                spark, [(1, long_text), (2, long_text + " SNARG, Flibbet" * 40)]
            )
        )
    )
    assert predictions[1]["score"] < TOXICITY_THRESHOLD <= predictions[2]["score"]


def test_edge_case_and_duplicate_rows_score_below_threshold(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    scored_df = model.classify(docs_df)
    assert scored_df.columns == docs_df.columns
    assert [
        (0 <= row.score < TOXICITY_THRESHOLD, row.predicted)
        for row in scored_df.collect()
    ] == [(True, 0)] * 2 * len(EDGE_CASE_TEXTS)


def test_training_is_independent_of_partitioning(spark, training, model):
    assert (
        ToxicityModel.train(
            make_documents_df(spark, training[0][::-1], partitions=7), training[1]
        )
        == model
    )


def test_stays_accurate_with_capped_training_sample(spark, training):
    capped_model = ToxicityModel.train(
        make_documents_df(spark, training[0]), training[1], max_examples=80, max_words=6
    )
    predictions = collect_by_id(
        capped_model.classify(make_documents_df(spark, make_corpus(1, 600)))
    )
    assert len(capped_model.dictionaries.toxic) <= 6 * 8
    assert (
        sum(
            row["predicted"] == (doc_id % 6 == 0) for doc_id, row in predictions.items()
        )
        >= 590
    )


@pytest.mark.parametrize(
    ("n_docs", "marks"), [(0, [(1, 1)]), (12, []), (12, [(1, 0), (2, 0)])]
)
def test_flags_nothing_without_toxic_training_examples(spark, n_docs, marks):
    docs_df = make_documents_df(spark, make_corpus(3, n_docs))
    scored_df = ToxicityModel.train(docs_df, labels(spark, marks)).classify(docs_df)
    assert [row.predicted for row in scored_df.collect()] == [0] * n_docs


def test_toxicity_scores_query_meets_precision_and_recall_on_held_out_data(
    spark, given_dir
):
    input_dir = given_dir.replace("sf0.01", "sf0.1")
    predictions = collect_by_id(queries.toxicity_scores(spark, input_dir))
    assert len(predictions) == load(spark, input_dir, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_labels = {
        row.doc_id: row.toxic
        for row in load(spark, input_dir, "labels").collect()
        if predictions[row.doc_id]["held_out"]
    }
    flagged_labels = [
        toxic
        for doc_id, toxic in held_out_labels.items()
        if predictions[doc_id]["predicted"]
    ]
    assert sum(flagged_labels) >= 0.9 * max(
        len(flagged_labels), sum(held_out_labels.values())
    )
