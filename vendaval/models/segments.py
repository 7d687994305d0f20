"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.errors import JobError
from vendaval.plans.revenue import compute_revenue_by_customer
from vendaval.session import materialize

_RFM_FEATURES = ("recency_days", "qtd_compras", "total_vendas")
_POINTS_PER_TASK = 250_000
_MAX_FIT_ATTEMPTS = 5


def purchase_profiles(
    customers: DataFrame, sales: DataFrame, report_date: date
) -> DataFrame:
    """Compute RFM features from each known customer's paid, delivered sales up to the report date."""
    paid_sales = sales.where(
        (F.col("valor_venda") > 0) & (F.col("data_venda") <= report_date)
    )
    totals = compute_revenue_by_customer(customers, paid_sales)
    recency = F.datediff(F.lit(report_date), "last_sale")
    return totals.withColumn("recency_days", recency).select(
        "id_cliente", *_RFM_FEATURES
    )


def segment_customers(
    customers: DataFrame, sales: DataFrame, report_date: date, num_segments: int = 4
) -> DataFrame:
    """Return `purchase_profiles` with a ``segment``, numbered from 0 in ascending order of centroid monetary value.

    The features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    profiles = materialize(
        purchase_profiles(customers, sales, report_date), "purchase-profiles"
    )
    log_features = [F.log1p(name) for name in _RFM_FEATURES]
    # Round the statistics so that floating-point summation order does not affect the scaled features.
    count, *stats = profiles.agg(
        F.count("*"),
        *(
            F.struct(F.bround(F.avg(col), 6), F.bround(F.stddev_pop(col), 9))
            for col in log_features
        ),
    ).first()
    if count == 0:
        return profiles.withColumn("segment", F.lit(0))
    scaled = (
        (col - mean) / std if std else F.lit(0.0)
        for col, (mean, std) in zip(log_features, stats, strict=True)
    )
    features = array_to_vector(F.array(*scaled))

    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    weighted = profiles.groupBy(*_RFM_FEATURES).count()
    training = weighted.repartition(
        math.ceil(count / _POINTS_PER_TASK), *_RFM_FEATURES
    ).sortWithinPartitions(*_RFM_FEATURES)
    model = _fit(training.withColumn("features", features), num_segments)

    sort_keys = [centroid[::-1].tolist() for centroid in model.clusterCenters()]
    segment = F.lit([sorted(sort_keys).index(key) for key in sort_keys])[
        F.col("prediction")
    ]
    return model.transform(profiles.withColumn("features", features)).select(
        *profiles.columns, segment.alias("segment")
    )


def _fit(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means to distinct weighted points, retrying in the rare case of an avoidable empty cluster."""
    # The block solver fails when it is initialised with fewer than k centroids.
    kmeans = KMeans(
        k=num_segments, weightCol="count", solver="row", maxIter=40, tol=0.01
    )
    points = points.persist()
    try:
        expected_clusters = min(num_segments, points.count())
        for attempt in range(_MAX_FIT_ATTEMPTS):
            model = kmeans.setSeed(attempt).setInitSteps(2 + 2 * attempt).fit(points)
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                == expected_clusters
            ):
                return model
        raise JobError(
            f"k-means left a segment empty in all {_MAX_FIT_ATTEMPTS} attempts; ask for fewer segments"
        )
    finally:
        points.unpersist()
