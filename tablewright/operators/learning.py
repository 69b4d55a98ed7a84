"""Linear regression and k-means clustering, as learned alternatives to hard-coded rules."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.functions.masks import all_of
from tablewright.functions.missing import finite_or_null
from tablewright.functions.names import ColumnOrName, col
from tablewright.operators.columns import require_columns
from tablewright.operators.positions import with_running_total

Point = tuple[float, ...]

_COUNT = "_count"
_TOTAL = "_total"
_FIRST_KEY = "_first_key"
_BEFORE = "_before"


@dataclass(frozen=True)
class LinearModel:
    """A simple linear model. If ``intercept`` is ``None``, it is unfitted and predicts null."""

    intercept: float | None
    slope: float

    def predict(self, x: ColumnOrName) -> Column:
        return finite_or_null(x) * self.slope + F.lit(self.intercept)


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centroids over the feature columns ``names``, indexed from 0 in ascending order."""

    names: Sequence[str]
    centres: Sequence[Point]

    def squared_distances(self) -> Column:
        """Return an array of the row's squared Euclidean distances to each centroid."""
        features = [col(name) for name in self.names]
        deltas = [
            [feature - coord for feature, coord in zip(features, centroid)]
            for centroid in self.centres
        ]
        return F.array(
            *(reduce(operator.add, (delta * delta for delta in row)) for row in deltas)
        )

    def nearest(self) -> Column:
        """Return the index of the nearest centroid, breaking ties by lowest index."""
        if not self.centres:
            return F.lit(None).cast("int")
        distances = self.squared_distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def centre(self, cluster_id: ColumnOrName, feature_col: str) -> Column:
        """Return the ``feature_col`` coordinate of a cluster's centroid."""
        coordinates = [
            centroid[self.names.index(feature_col)] for centroid in self.centres
        ]
        return F.get(F.lit(coordinates).cast("array<double>"), col(cluster_id))


def fit_line(df: DataFrame, x: str, y: str) -> LinearModel:
    """Fit a least-squares line in one aggregation, using rows where both values are finite.

    If ``x`` is constant, the slope is 0 and the intercept is the mean of ``y``.
    """
    require_columns(df, [x, y])
    regr_args = (finite_or_null(y), finite_or_null(x))
    slope, mean_x, mean_y = df.agg(
        F.regr_slope(*regr_args), F.regr_avgx(*regr_args), F.regr_avgy(*regr_args)
    ).first()
    slope = slope or 0.0
    return LinearModel(None if mean_y is None else mean_y - slope * mean_x, slope)


def fit_classes(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_clusters: int,
    key_col: str,
    tolerance: float = 0.1,
) -> ClusterModel:
    """Fit k-means on the rows whose features are all finite. No cluster is empty.

    One scan counts the distinct points, then Lloyd's algorithm runs on those counts until every
    centroid is within ``tolerance`` of its cluster mean. Initial centroids come from equal-sized
    buckets of rows sorted by feature sum, then ``key_col``, so no seed is needed and the final
    inertia is no worse than that split's. Too few distinct points yield fewer clusters.
    """
    require_columns(df, [*feature_cols, key_col])
    features = [finite_or_null(name) for name in feature_cols]
    points = materialize(
        df.where(all_of(feature.isNotNull() for feature in features))
        .groupBy(
            *(feature.alias(name) for feature, name in zip(features, feature_cols))
        )
        .agg(F.count("*").alias(_COUNT), F.min(col(key_col)).alias(_FIRST_KEY))
    )
    centroids = _compute_quantile_centroids(points, feature_cols, n_clusters)
    while centroids:
        model = ClusterModel(feature_cols, sorted(centroids))
        means = _compute_centroids(points, model)
        if len(means) < len(centroids):
            farthest = _find_farthest_point(
                points, ClusterModel(feature_cols, list(means.values()))
            )
            centroids = [*means.values(), *[farthest] * (len(centroids) - len(means))]
        elif all(
            math.dist(model.centres[i], mean) <= tolerance for i, mean in means.items()
        ):
            return model
        else:
            centroids = list(means.values())
    return ClusterModel(feature_cols, [])


def _weighted_mean(feature_cols: Sequence[str], weight: Column) -> Column:
    total_weight = F.sum(weight)
    return F.array(*(F.sum(col(name) * weight) / total_weight for name in feature_cols))


def _compute_quantile_centroids(
    points: DataFrame, feature_cols: Sequence[str], n_clusters: int
) -> list[Point]:
    """Return the means of equal-sized buckets. A boundary point's weight is split between them."""
    n_points, n_rows = points.agg(F.count("*"), F.sum(_COUNT)).first()
    n_buckets = min(n_clusters, n_points)
    if n_buckets < 1:
        return []
    bucket_size, remainder = divmod(n_rows, n_buckets)
    boundaries = [
        F.lit(bucket * bucket_size + min(bucket, remainder))
        for bucket in range(n_buckets + 1)
    ]
    offset, count = F.col(_BEFORE), F.col(_COUNT)
    bucket_weights = [
        F.greatest(F.least(offset + count, stop) - F.greatest(offset, start), F.lit(0))
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    feature_sums_df = points.withColumn(
        _TOTAL, reduce(operator.add, map(col, feature_cols))
    )
    offsets_df = with_running_total(
        feature_sums_df, [_TOTAL, _FIRST_KEY], count, _BEFORE, n_points
    )
    means = offsets_df.agg(
        *(_weighted_mean(feature_cols, weight) for weight in bucket_weights)
    )
    return [tuple(mean) for mean in means.first()]


def _compute_centroids(points: DataFrame, model: ClusterModel) -> dict[int, Point]:
    """Return the mean of each non-empty cluster."""
    means = points.groupBy(model.nearest()).agg(
        _weighted_mean(model.names, F.col(_COUNT))
    )
    return {cluster_id: tuple(mean) for cluster_id, mean in means.collect()}


def _find_farthest_point(points: DataFrame, model: ClusterModel) -> Point:
    distance = F.array_min(model.squared_distances())
    sorted_points = points.orderBy(distance.desc(), _FIRST_KEY)
    return tuple(sorted_points.select(*map(col, model.names)).first())
