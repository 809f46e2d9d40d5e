from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm import jobs, word_vectors
from panelkit.llm.network import fit_network, fit_temperature
from panelkit.llm.quality_model import QualityClassifier
from panelkit.llm.tables import load
from panelkit.llm.word_vectors import DIMENSION, WordVectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, pairwise_auc

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return jobs.quality_scores(spark, data_dir).collect()


def test_words_with_same_context_get_similar_vectors(spark):
    texts = [
        "my cat sleeps",
        "my dog sleeps",
        "a cat eats",
        "a dog eats",
        "ten taxes rise",
    ]
    vectors = WordVectors.fit(
        make_documents(spark, enumerate([*texts, random_text(1, 300)]))
    )
    cat, dog, taxes = vectors.pool(pa.array(["cat", "dog", "taxes"]))[:, :DIMENSION]
    assert cat @ dog > cat @ taxes + 0.5


def test_word_vectors_are_independent_of_partitioning(spark):
    docs = make_documents(spark, [(key, random_text(key % 7, 50)) for key in range(30)])
    single_partition, multi_partition = (
        WordVectors.fit(docs.repartition(n)).contexts for n in (1, 5)
    )
    assert np.array_equal(single_partition, multi_partition)


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = fit_network(inputs[:2000], labels[:2000])
    assert np.mean((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir, scores):
    labels = dict(load(spark, data_dir, "labels").collect())
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    y_true, y_score = np.array([(labels[row.doc_id], row.score) for row in eval_rows]).T
    assert np.mean(y_true == [row.predicted for row in eval_rows]) > 0.95
    assert pairwise_auc(y_score, y_true) > 0.98
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.05)
    assert len(scores) == load(spark, data_dir, "documents").count()


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, data_dir, scores, tmp_path
):
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = load(spark, data_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), scores, tolerance=1e-6)


def test_handles_edge_case_rows_and_labels(spark):
    good = [(key, random_text(key, 80)) for key in range(100, 130)]
    bad = [
        (key, random_text(key, 80).upper().replace(" ", "!! "))
        for key in range(200, 230)
    ]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, random_text(1, 300_000)), good[0]]
    docs = with_clashing_columns(make_documents(spark, good + bad + edge_cases))
    labels = [(key, int(key < 200)) for key, _ in good[:20] + bad[:20]]
    labels += [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (999, 1),
        (4, 0),
        (4, 1),
        labels[0],
    ]
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    scored = classifier.score(docs).collect()
    assert len(scored) == docs.count()
    assert all(0 <= row.score <= bool(words_of(row.text)) for row in scored)
    filtered = classifier.keep_good(docs, 0.3)
    assert filtered.columns == docs.columns
    assert_rows_equal(
        filtered.filter("doc_id >= 100").select("doc_id", "text"), [good[0], *good]
    )


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 0.25)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, score):
    docs = make_documents(spark, [(1, "some words"), (2, "other words here")])
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert [row.score for row in classifier.score(docs).collect()] == pytest.approx(
        [score] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    classifier = QualityClassifier.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert classifier.score(docs).collect() == []


def test_contexts_pooling_and_scores_match_reference_implementation(spark):
    texts = [
        f"{random_text(n % 7, 5)} The END! {random_text(n, n)}{' $$ $$' * (n % 2)}"
        for n in range(1, 41)
    ]
    docs = make_documents(spark, enumerate(texts)).repartition(3)
    model = QualityClassifier.fit(
        docs, spark.createDataFrame(enumerate([0, 1] * 20), LABELS_SCHEMA)
    )

    positions, signs = word_vectors._index_vectors()
    index_vectors, context_sums = np.zeros((2, len(positions), DIMENSION))
    np.put_along_axis(index_vectors, positions, signs, axis=1)
    indices_per_text = [
        word_vectors._lookup_row_indices(pa.array(words_of(text))) for text in texts
    ]
    for rows in chain(*indices_per_text):
        for left, right in pairwise(rows):
            context_sums[left] += index_vectors[right]
            context_sums[right] += index_vectors[left]
    np.testing.assert_array_equal(
        model.vectors.contexts, WordVectors(context_sums).contexts
    )

    vectors = model.vectors.contexts + index_vectors / 2
    network = model.network
    expected = []
    hidden_weights, hidden_bias, output_weights, output_bias = network.weights
    for words, indices in zip(map(words_of, texts), indices_per_text):
        word_mean, shape_mean = (
            sum(vectors[row] for row in rows) / len(words) for rows in indices
        )
        counts = len(set(words)), sum(
            word == next_word for word, next_word in pairwise(words)
        )
        text_stats = (
            np.log(len(words)),
            *(n / len(words) for n in counts),
            np.linalg.norm(word_mean),
        )
        inputs = np.clip(
            (np.r_[word_mean, shape_mean, text_stats] - network.mean) / network.spread,
            -6,
            6,
        )
        activations = [
            max(inputs @ weights + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        expected.append(
            1
            / (
                1
                + np.exp(
                    -(activations @ output_weights + output_bias) / network.temperature
                )
            )
        )
    actual = [row.score for row in sorted(model.score(docs).collect())]
    np.testing.assert_allclose(actual, np.ravel(expected), atol=1e-5)
