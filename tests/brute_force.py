"""Brute-force NumPy reference implementations of the models, for use in tests."""

import math

import numpy as np


def assert_binomial(count, trials, probability):
    """Assert that ``count`` is within five standard deviations of its expected value."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def least_squares(features, labels):
    """Fit ordinary least squares and return the intercept, weights and RMSE."""
    features = np.asarray(features, float).reshape(len(labels), -1)
    labels = np.asarray(labels, float)
    centred = features - features.mean(axis=0)
    weights = np.linalg.lstsq(centred, labels - labels.mean())[0]
    intercept = labels.mean() - features.mean(axis=0) @ weights
    return intercept, weights, rmse(intercept + features @ weights, labels)


def rmse(predictions, labels):
    return math.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2))


def two_means(values, steps=20):
    """Run k-means with k=2 and return the cluster assignments and centroids.

    Initializes by splitting at the mean, then runs ``steps`` iterations.
    """
    values = np.asarray(values, float)
    upper_mask = values > values.mean()
    for _ in range(steps):
        centroids = np.array([values[~upper_mask].mean(), values[upper_mask].mean()])
        upper_mask = abs(values - centroids[1]) < abs(values - centroids[0])
    return upper_mask.astype(int), centroids


def silhouettes(points, clusters):
    """Return each point's silhouette score, using pairwise squared Euclidean distances."""
    clusters = np.asarray(clusters)
    points = np.asarray(points, float).reshape(len(clusters), -1)
    _, cluster_ids, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    scores = []
    for point, cluster_id in zip(points, cluster_ids, strict=True):
        distance_sums = np.bincount(cluster_ids, ((points - point) ** 2).sum(axis=1))
        a = distance_sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster_id).min()
        scores.append(
            0.0 if sizes[cluster_id] == 1 or a == b == 0 else (b - a) / max(a, b)
        )
    return np.array(scores)


def assert_holdout_regression(pdf):
    """Check a pandas DataFrame's train/test split and its predictions against a train-set fit."""
    train = pdf[pdf.split == "train"]
    assert set(pdf.split) == {"train", "test"}
    assert_binomial(len(pdf) - len(train), len(pdf), 0.25)
    intercept, (slope,), _ = least_squares(train.feature, train.label)
    np.testing.assert_allclose(
        pdf.prediction, intercept + slope * pdf.feature, rtol=1e-8
    )


def assert_two_clusters(pdf):
    """Check a pandas DataFrame's ``cluster``, ``centre`` and ``silhouette`` columns."""
    clusters, centroids = two_means(pdf.feature)
    np.testing.assert_array_equal(pdf.cluster, clusters)
    np.testing.assert_allclose(pdf.centre, centroids[clusters], rtol=1e-9)
    np.testing.assert_allclose(
        pdf.silhouette, silhouettes(pdf.feature, clusters).mean()
    )


def assert_forest_evaluation(pdf):
    """Check a pandas DataFrame's split and RMSE, which must beat the mean baseline by 15%."""
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert_binomial(len(test), len(pdf), 0.2)
    assert pdf.prediction.between(train.label.min(), train.label.max()).all()
    np.testing.assert_allclose(pdf.rmse, rmse(test.prediction, test.label))
    assert pdf.rmse.max() <= 0.85 * rmse(train.label.mean(), test.label)
