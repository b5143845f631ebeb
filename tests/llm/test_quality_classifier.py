"""Tests for the quality classifier's kernel approximation, training, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm import quality_classifier
from tickloom.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
)
from tickloom.llm.queries import quality_scores
from tickloom.llm.tables import read_table


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 8000, seed=1)(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_regression(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.5, 3], [0, 0.5, 1])


def test_distributed_fit_matches_ridge_solution_and_learns_noisy_circle(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_TASK", 500)
    rng = np.random.default_rng(2)
    points = np.zeros((6000, len(quality_classifier.STATISTICS)), np.float32)
    points[:, :2] = rng.uniform(-1, 1, (6000, 2))
    probabilities = np.where(np.hypot(*points.T[:2]) < 0.8, 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    schema = "doc_id bigint, statistics array<float>, label int"
    examples_df = table(
        spark, zip(range(6000), points.tolist(), labels.tolist()), schema
    )
    model = fit_quality_model(
        examples_df.filter("doc_id < 4000"), n_features=64, bandwidth=0.7, ridge=1.0
    )

    features = model.features(pa.array(list(points[:4000])))
    gradient = features.T @ (features @ model.weights - labels[:4000]) + np.append(
        model.weights[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-4
    scores = np.array(
        collect_sorted_values(
            model.score(examples_df.filter("doc_id >= 4000")), "doc_id", "score"
        )
    )[:, 1]
    assert np.abs(scores - probabilities[4000:]).mean() < 0.07


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None, 7], 0.5), ([1], 1.0), ([0, 0, 0], 0.0)]
)
def test_scores_edge_case_texts_with_few_training_examples(spark, labels, score):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(1, 100_000))]),
        (None, "no id"),
        (3, "one"),
    ]
    statistics_df = compute_document_statistics(documents(spark, rows))
    model = fit_quality_model(
        statistics_df.join(
            table(spark, enumerate(labels), "doc_id bigint, label int"), "doc_id"
        )
    )
    assert collect_sorted_values(model.score(statistics_df), "score") == [score] * len(
        rows
    )
    assert (
        collect_rows(model.score(compute_document_statistics(documents(spark, []))))
        == []
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels_df = read_table(spark, sample_tables, "labels")
    scores_df = quality_scores(spark, sample_tables)
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct).alias("accuracy"))
    )
    assert [
        value > 0.9 for value in collect_sorted_values(accuracy_df, "accuracy")
    ] == [True, True]

    flipped_df = labels_df.join(scores_df, "doc_id").withColumn(
        "quality", expr("if(held_out, 1 - quality, quality)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = quality_scores(spark, str(tmp_path))
    assert collect_sorted_values(rescored_df, "score") == pytest.approx(
        collect_sorted_values(scores_df, "score"), abs=1e-6
    )
