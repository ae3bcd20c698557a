"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from shopmart.sources.files import Location
from shopmart.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")
CELLS_PER_STDDEV = 10
MAX_REASSIGNED_FRACTION = 0.01
MAX_REFINEMENTS = 50


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for log-transformed RFM features, and centroids by ascending spend."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, num_segments: int = 5) -> "Segmentation":
        """Fit on the materialized output of `compute_rfm_values`.

        K-means iterates over the weighted cells of a fine grid, which stays small regardless of the
        customer count. One or two passes over the full data then refine the centroids. The result
        has fewer than `num_segments` segments only if there are fewer distinct RFM points.
        """
        model = cls._scaling(rfm_df)
        points = rfm_df.select(*model.coordinates()).toDF(*MEASURES)
        centroids = _fit_grid_centroids(points, num_segments)
        if len(centroids) < num_segments:
            num_segments = points.distinct().limit(num_segments).count()
        return (
            replace(model, centres=_refine_centroids(points, centroids, num_segments))
            if centroids
            else model
        )

    @classmethod
    def load(cls, path: Location) -> "Segmentation":
        return cls(**json.loads(path.read_text()))

    def save(self, path: Location) -> None:
        path.create_text(json.dumps(asdict(self), indent=2))

    def coordinates(self) -> list[Column]:
        scaling = zip(MEASURES, self.means, self.scales)
        return [
            (_log_transform(measure) - mean) * scale for measure, mean, scale in scaling
        ]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a `segment` column with the 1-based index of the nearest centroid."""
        return rfm_df.withColumn(
            "segment", _nearest_centroid(self.coordinates(), self.centres)
        )

    @classmethod
    def _scaling(cls, rfm_df: DataFrame) -> "Segmentation":
        features = [_log_transform(measure) for measure in MEASURES]
        means = [coalesce(avg(feature), lit(0.0)) for feature in features]
        scales = [
            when(F.min(x) < F.max(x), 1 / stddev_pop(x)).otherwise(0.0)
            for x in features
        ]
        return cls(
            *rfm_df.agg(array(*means), array(*scales)).first(), centres=[[0.0] * 3]
        )


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


def _squared_distances(point: list[Column], centroids: list[list[float]]) -> Column:
    return array(
        *[sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids]
    )


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = _squared_distances(point, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _centroid() -> Column:
    return array(*map(avg, MEASURES))


def _fit_grid_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    grid = points.groupBy(*[floor(col(x) * CELLS_PER_STDDEV) for x in MEASURES])
    cells = grid.agg(_centroid().alias("point"), count("*").alias("buyers"))
    cells = materialize(cells.select("point", "buyers"))
    first_cells = cells.take(num_segments + 1)
    if num_segments == 1 or len(first_cells) <= num_segments:
        return [cell.point for cell in first_cells[:num_segments]]
    k_means = KMeans(k=num_segments, weightCol="buyers", maxIter=60, tol=0.01, seed=1)
    fitted = k_means.fit(cells.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in fitted.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until no cluster is empty and almost no points are reassigned.

    Return the centroids sorted by their cluster's mean monetary value.
    """
    point = [col(measure) for measure in MEASURES]
    for _ in range(MAX_REFINEMENTS):
        means = dict(
            points.groupBy(_nearest_centroid(point, centroids))
            .agg(_centroid())
            .collect()
        )
        means = [means[segment] for segment in sorted(means)]
        if len(means) < num_segments:
            min_squared_distance = array_min(_squared_distances(point, means))
            centroids = [
                *means,
                list(points.orderBy(min_squared_distance.desc()).first()),
            ]
            continue
        is_reassigned = _nearest_centroid(point, centroids) != _nearest_centroid(
            point, means
        )
        if (
            points.agg(avg(is_reassigned.cast("int"))).first()[0]
            <= MAX_REASSIGNED_FRACTION
        ):
            monetary_means = [mean[MEASURES.index("monetary")] for mean in means]
            return [centroid for _, centroid in sorted(zip(monetary_means, centroids))]
        centroids = means
    raise RuntimeError(f"The segments did not settle in {MAX_REFINEMENTS} passes")
