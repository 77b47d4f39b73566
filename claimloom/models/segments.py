"""Cluster patients into segments by service mix and volume."""

import itertools
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    log1p,
)

from claimloom.functions.frames import union_all
from claimloom.runtime import collect_metadata, materialize, run_concurrently

USE_COLUMNS = ["inpatient_claims", "outpatient_claims", "other_claims", "fills"]
SEEDS = range(20)
NUM_INITIALIZATIONS = 4
MIN_TASKS = 4
POINTS_PER_TASK = 500_000

type Point = tuple[float, ...]


def count_service_use(
    roster: DataFrame, claims: DataFrame, fills: DataFrame
) -> DataFrame:
    """Count inpatient claims, outpatient claims, other claims and fills for every roster patient."""
    record_type = col("record_id_cd")
    filters = [
        record_type == "I",
        record_type == "O",
        ~record_type.isin("I", "O"),
        record_type.isNull(),
    ]
    services = union_all(
        [claims.select("recipient_id", record_type), fills.select("recipient_id")]
    )
    counts = services.groupBy("recipient_id").agg(
        *(count_if(cond).alias(name) for name, cond in zip(USE_COLUMNS, filters))
    )
    return roster.select("recipient_id").join(counts, "recipient_id", "left").fillna(0)


def _squared_distances(centers: Sequence[Point]) -> Column:
    """Return the squared distances from a row's log-transformed counts to each cluster center."""
    return array(
        *(
            sum((log1p(name) - x) ** 2 for name, x in zip(USE_COLUMNS, center))
            for center in centers
        )
    )


def _nearest_center(centers: Sequence[Point]) -> Column:
    distances = _squared_distances(centers)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_centers(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit weighted k-means on distinct points, taking the best of several seeds and retrying if all leave a cluster empty."""
    num_points = points.count()
    if num_points <= num_segments:
        return [
            tuple(row.features.toArray().tolist())
            for row in collect_metadata(points, "points", num_segments)
        ]
    # Initial centers are sampled per partition, so partition and sort deterministically for reproducible results.
    num_partitions = max(num_points // POINTS_PER_TASK, MIN_TASKS)
    partitioned = points.repartition(num_partitions, *USE_COLUMNS).sortWithinPartitions(
        *USE_COLUMNS
    )

    def fit(seed: int) -> tuple[int, float, list[Point]]:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=300, tol=1e-6
        ).fit(partitioned)
        num_empty = num_segments - sum(size > 0 for size in model.summary.clusterSizes)
        return (
            num_empty,
            model.summary.trainingCost,
            [tuple(center.tolist()) for center in model.clusterCenters()],
        )

    for seeds in itertools.batched(SEEDS, NUM_INITIALIZATIONS):
        empty_segments, _, centers = min(
            run_concurrently(
                points.sparkSession, *(partial(fit, seed) for seed in seeds)
            )
        )
        if not empty_segments:
            break
    return centers


def segment_patients(
    roster: DataFrame, claims: DataFrame, fills: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return every roster patient's service counts and ``segment``, numbered from lowest to highest utilization."""
    patients = materialize(count_service_use(roster, claims, fills))
    features = array_to_vector(array(*map(log1p, USE_COLUMNS)))
    points = patients.groupBy(*USE_COLUMNS).count().withColumn("features", features)
    centers = sorted(
        _fit_centers(materialize(points), num_segments),
        key=lambda center: (sum(center), center),
    )
    return patients.withColumn(
        "segment", _nearest_center(centers) if centers else lit(0)
    )
