"""Cluster entities into peer groups by size and asset turnover."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.models.features import (
    FINANCIAL_INPUTS,
    HAS_FINANCIALS,
    standardise_inputs,
)
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from ratingsnap.workspace import materialize

Point = tuple[float, float]

# Clustering has converged once at most this fraction of points is closer to another cluster's mean.
MAX_MISASSIGNED_FRACTION = 0.01
_MAX_ITERATIONS = 100


def assign_peer_groups(financials: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return each entity's latest valid financials and k-means ``segment``, numbered from 1 by ascending asset size."""
    valid = financials.filter(HAS_FINANCIALS)
    latest = materialize(
        greatest_per_key(valid, ["entity_id"], ["fiscal_year", "sales", "assets"])
    )
    if latest.isEmpty():
        return latest.selectExpr("*", "CAST(NULL AS INT) AS segment")
    size, turnover = standardise_inputs(latest, FINANCIAL_INPUTS)
    points = latest.selectExpr("*", f"{size} AS x", f"{turnover} AS y")
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=k, seed=seed, maxIter=40, tol=0.005, solver="row")
    model = k_means.fit(points.selectExpr("array(x, y) AS features"))
    centroids, segment_ids = _refine_centroids(
        points, [tuple(centroid) for centroid in model.clusterCenters()], k
    )
    segment = f"element_at(array({literal_list(segment_ids)}), {_nearest_centroid_sql(centroids)}) AS segment"
    return points.selectExpr(*latest.columns, segment)


def _refine_centroids(
    points: DataFrame, centroids: Sequence[Point], k: int
) -> tuple[Sequence[Point], list[int]]:
    """Refine the centroids until they converge with no empty clusters, and return them with their segment IDs.

    K-means may stop early or leave a cluster empty. Usually one iteration confirms that it did neither.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = aggregate(
            points,
            [f"{_nearest_centroid_sql(centroids)} AS place"],
            "struct(avg(x), avg(y)) AS mean",
            "nullif(min(struct(x, y)), max(struct(x, y))) AS spare_point",
        ).collect()
        means = [tuple(cluster.mean) for cluster in sorted(clusters)]
        reseed_points = sorted(
            tuple(cluster.spare_point) for cluster in clusters if cluster.spare_point
        )
        if len(means) < k and reseed_points:
            means.append(reseed_points[0])
        elif len(means) == len(centroids):
            misassigned = points.selectExpr(
                f"avg(IF({_nearest_centroid_sql(centroids)} = {_nearest_centroid_sql(means)}, 0, 1))"
            ).first()[0]
            if misassigned <= MAX_MISASSIGNED_FRACTION:
                return centroids, [sorted(means).index(mean) + 1 for mean in means]
        centroids = means
    raise RuntimeError(f"the peer groups did not settle in {_MAX_ITERATIONS} passes")


def _nearest_centroid_sql(centroids: Sequence[Point]) -> str:
    """Return SQL for the 1-based index of the centroid nearest to ``(x, y)``."""
    distances = ", ".join(
        f"pow(x - {literal(x)}, 2) + pow(y - {literal(y)}, 2)" for x, y in centroids
    )
    return f"CAST(array_position(array({distances}), array_min(array({distances}))) AS INT)"
