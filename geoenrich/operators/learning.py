"""Linear regression and k-means clustering on scalar columns."""

import logging
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, float]

_log = logging.getLogger(__name__)


def fit_linear_regression(
    df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Regress `label` on `features` by least squares and return the prediction expression.

    A small ridge penalty keeps the coefficients finite when features are collinear. The
    prediction is 0 if `df` is empty.
    """
    if df.isEmpty():
        return F.lit(0.0)
    feature_vector = array_to_vector(F.array(*features))
    training_df = df.select(feature_vector.alias("features"), label.alias("label"))
    model = GeneralizedLinearRegression(family="gaussian", regParam=1e-3).fit(
        training_df
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (f * weight for f, weight in zip(features, weights)), F.lit(model.intercept)
    )


def k_means(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    *,
    min_gain: float = 0.005,
    max_passes: int = 50
) -> list[Centroid]:
    """Return `k` sorted centroids, or fewer if there are fewer than `k` distinct points.

    Runs Lloyd's algorithm, initialised from quantile buckets of `x` rather than randomly so that
    results are reproducible. Stops when the relative decrease in the sum of squared distances
    falls below `min_gain`, or with a warning after `max_passes` iterations.
    """
    quantiles = points.approxQuantile(
        x, [bucket / k for bucket in range(1, k + 1)], 1e-4
    )
    if not quantiles:
        return []
    bucket = F.size(F.filter(F.lit(quantiles), lambda quantile: quantile < F.col(x)))
    centroids = [(row[1], row[2]) for row in points.groupBy(bucket).avg(x, y).collect()]
    cost = math.inf
    for _ in range(max_passes):
        centroids = _reseed_empty_clusters(points, x, y, centroids, k)
        assigned = points.withColumn("to", nearest_centroid(x, y, centroids))
        clusters = (
            assigned.groupBy("to.zone")
            .agg(F.avg(x), F.avg(y), F.sum("to.squared"))
            .collect()
        )
        centroids = [(row[1], row[2]) for row in clusters]
        previous_cost = cost
        cost = sum(row[3] for row in clusters)
        if cost >= previous_cost * (1 - min_gain):
            break
    else:
        _log.warning(
            "k-means was still improving when it ended after %d passes", max_passes
        )
    return _reseed_empty_clusters(points, x, y, centroids, k)


def nearest_centroid(x: str, y: str, centroids: list[Centroid]) -> Column:
    """Return the nearest centroid as a struct of `squared` distance, `zone` index, `x` and `y`."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        dx = F.col(x) - centroid[0]
        dy = F.col(y) - centroid[1]
        squared_distance = (dx * dx + dy * dy).alias("squared")
        return F.struct(
            squared_distance,
            index.alias("zone"),
            centroid[0].alias("x"),
            centroid[1].alias("y"),
        )

    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    return F.array_min(F.transform(centroid_array, build_candidate))


def _reseed_empty_clusters(
    points: DataFrame, x: str, y: str, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    centroids = sorted(set(centroids))
    while len(centroids) < k:
        squared_distance = nearest_centroid(x, y, centroids)["squared"]
        max_squared_distance, *farthest = points.agg(
            F.max(F.struct(squared_distance, x, y))
        ).first()[0]
        if max_squared_distance < 1e-20:
            break
        centroids = sorted([*centroids, tuple(farthest)])
    return centroids
