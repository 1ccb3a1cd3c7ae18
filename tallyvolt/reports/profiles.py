"""K-means clustering of invoices into tax profiles by their ICMS, PIS and COFINS shares.

MLlib's k-means initializes from a random sample, so its result depends on the partitioning. This
version initializes from equal-frequency buckets of the ICMS share and uses exact sums, so it is
deterministic. Each iteration is a Spark aggregation, and none can fit the data worse than the
initial buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from tallyvolt.layout import COFINS, ICMS, INVOICE_VALUE, KEY, PIS
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.ordered import running_sum, with_running_aggregates
from tallyvolt.storage.workspace import checkpoint_eagerly

NUM_PROFILES = 6
CONVERGENCE_TOLERANCE = 0.0005

_TAXES = {"icms": ICMS, "pis": PIS, "cofins": COFINS}
_SHARE_COLUMNS = [f"{tax}_share" for tax in _TAXES]


def compute_tax_shares(totals: DataFrame) -> DataFrame:
    """Compute the three tax shares, keeping rows with a positive value and all shares in [0, 1]."""
    value = col(INVOICE_VALUE).cast("double")
    shares = totals.filter(value > 0).select(
        KEY,
        *(
            try_divide(coalesce(col(column).cast("double"), lit(0.0)), value).alias(
                share
            )
            for share, column in zip(_SHARE_COLUMNS, _TAXES.values())
        ),
    )
    return shares.filter(
        (least(*_SHARE_COLUMNS) >= 0) & (greatest(*_SHARE_COLUMNS) <= 1)
    )


def cluster_tax_profiles(
    totals: DataFrame, num_clusters: int = NUM_PROFILES
) -> DataFrame:
    """Add the cluster number and centroid to each row of ``compute_tax_shares``."""
    points = checkpoint_eagerly(compute_tax_shares(totals))
    num_rows = points.count()
    centroids = (
        _fit_kmeans(points, num_rows, num_clusters)
        if num_rows
        else np.zeros((1, len(_SHARE_COLUMNS)))
    )
    return points.withColumn("cluster_no", _nearest_centroid(centroids)).withColumns(
        {
            f"centre_{tax}": lit(centroids[:, axis].tolist())[col("cluster_no")]
            for axis, tax in enumerate(_TAXES)
        }
    )


def _fit_kmeans(points: DataFrame, num_rows: int, num_clusters: int) -> np.ndarray:
    centroids = _init_centroids(points, num_rows, num_clusters)
    while True:
        new_centroids = _compute_centroids(points, _nearest_centroid(centroids))
        if _has_converged(new_centroids, centroids, CONVERGENCE_TOLERANCE):
            return centroids
        centroids = new_centroids


def _has_converged(current: np.ndarray, previous: np.ndarray, tolerance: float) -> bool:
    return (
        current.shape == previous.shape
        and np.abs(current - previous).max() <= tolerance
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = [
            f"({share} - {coord!r}D)" for share, coord in zip(_SHARE_COLUMNS, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance_sql, centroids.tolist()))})"
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _compute_centroids(points: DataFrame, label: Column) -> np.ndarray:
    """Collect each group's centroid, ordered by label. ``label`` must have low cardinality."""
    sums = [F.sum(col(share).cast("decimal(28,17)")) for share in _SHARE_COLUMNS]
    rows = sorted(points.groupBy(label).agg(count("*"), *sums).collect())
    return np.array(
        [[float(total / size) for total in totals] for _, size, *totals in rows]
    )


def _init_centroids(points: DataFrame, num_rows: int, num_buckets: int) -> np.ndarray:
    """Return the means of equal-frequency buckets, ordering rows by ICMS share and then key."""
    quantized = points.withColumn("step", (col("icms_share") * 2.0**62).cast("long"))
    key_counts = checkpoint_eagerly(quantized.groupBy("step", KEY).count())
    running_count = running_sum(col("count"))
    share_counts = key_counts.groupBy("step").agg(F.sum("count").alias("count"))
    ranks = skew_lookup_join(
        with_running_aggregates(
            key_counts, col(KEY), {"tied": running_count}, by=["step"]
        ),
        with_running_aggregates(
            share_counts, col("step"), {"lower": running_count}
        ).drop("count"),
        "step",
        keys_like=key_counts,
    ).select("step", KEY, (col("lower") + col("tied")).alias("place"))
    edges = [
        i * (num_rows // num_buckets) + min(i, num_rows % num_buckets)
        for i in range(1, num_buckets)
    ]
    bucket = sum(((col("place") >= edge).cast("int") for edge in edges), lit(0))
    return _compute_centroids(skew_lookup_join(quantized, ranks, ["step", KEY]), bucket)
