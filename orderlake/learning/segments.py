"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import cents_or_zero, money_sum
from orderlake.learning.training import (
    repartition_deterministically,
    with_days_before_cutoff,
)
from orderlake.reports.customers import customer_orders
from orderlake.workspace import materialize

RFM_COLUMNS = ("recency_days", "orders", "spend")


def segment_customers(
    orders_df: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features.

    Segments are numbered from 1 in ascending order of spend.
    """
    rfm_df = (
        customer_orders(with_days_before_cutoff(orders_df, 0))
        .groupBy("customer")
        .agg(
            F.min("age").alias("recency_days"),
            F.count("*").alias("orders"),
            money_sum(cents_or_zero("amount")).alias("spend"),
        )
    )
    customers_df = materialize(rfm_df, "customer-measures")
    n_customers = customers_df.count()
    if not n_customers:
        return customers_df.withColumn("segment", F.lit(1))

    features_df = customers_df.withColumn(
        "features", _standardise_features(customers_df)
    )
    # The block solver fails if there are fewer distinct points than segments.
    k_means = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005, solver="row")
    model = k_means.fit(
        repartition_deterministically(features_df, "customer", n_customers)
    )
    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers_df.columns, segment.alias("segment")
    )


def _standardise_features(customers_df: DataFrame) -> Column:
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = customers_df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    z_scores = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats, strict=True)
    ]
    return array_to_vector(F.array(*z_scores))
