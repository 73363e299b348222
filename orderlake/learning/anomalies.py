"""Anomaly scoring for orders, to catch data errors that no validation rule covers.

Each order is described by a few features, such as its price relative to the product's modal price.
Each feature is discretized into a fixed number of bins whose frequencies come from historical
orders. An order's score is the sum of its feature surprisals: the log ratio of the most frequent
bin's count to that of the order's bin. This is the histogram-based outlier score (HBOS) of
Goldstein and Dengel (2012). Errors are also rare in the training data, so no labels are needed.
"""

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import event_date, is_finite, order_key_date, parse_timestamp
from orderlake.operators.ranking import most_frequent
from orderlake.workspace import materialize

# Bin 0 holds null features. The rest cover -MAX_BIN_OFFSET to MAX_BIN_OFFSET steps from baseline.
MAX_BIN_OFFSET = 24
N_BINS = 2 * MAX_BIN_OFFSET + 2

SurprisalsByFeature = dict[str, list[float]]


@dataclass(frozen=True)
class OrderProfile:
    """Fitted model: modal price and name per product, surprisal per bin, and anomaly threshold."""

    products: DataFrame
    surprises: SurprisalsByFeature
    threshold: float


def fit_order_profile(history: DataFrame, contamination: float = 0.01) -> OrderProfile:
    """Fit an order profile that flags roughly a ``contamination`` fraction of ``history``."""
    products = materialize(_compute_product_modes(history), "product-norms")
    patterns = materialize(
        _with_feature_bins(history, products).groupBy("bins").count(), "trait-patterns"
    )

    histograms = (
        patterns.select(F.posexplode("bins"), "count")
        .groupBy("pos", "col")
        .sum("count")
    )
    counts = defaultdict(Counter)
    for pos, bin_index, n_orders in histograms.collect():
        counts[pos][bin_index] = n_orders
    surprisals = {
        feature: _compute_bin_surprisals(counts[pos])
        for pos, feature in enumerate(_feature_deviations())
    }

    score = F.ceil(sum(_lookup_surprisals(surprisals).values()) * 100) / 100
    threshold = patterns.agg(
        F.percentile(score, 1 - contamination, F.col("count"))
    ).first()[0]
    return OrderProfile(
        products, surprisals, math.inf if threshold is None else threshold
    )


def score_orders(orders: DataFrame, profile: OrderProfile) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``main_cause`` (top-scoring feature, if any)."""
    surprisals = _lookup_surprisals(profile.surprises)
    contributions = [
        F.when(
            value > 0, F.struct(value.alias("surprise"), F.lit(feature).alias("trait"))
        )
        for feature, value in surprisals.items()
    ]
    return (
        _with_feature_bins(orders, profile.products)
        .select(
            *orders.columns,
            sum(surprisals.values()).alias("anomaly_score"),
            F.greatest(*contributions)["trait"].alias("main_cause"),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > profile.threshold)
    )


def _compute_product_modes(history: DataFrame) -> DataFrame:
    """Return the most frequent name and unit price for each product."""
    names, prices = (
        history.groupBy("product_id", column)
        .count()
        .groupBy("product_id")
        .agg(most_frequent(column, "count").alias(mode_column))
        for column, mode_column in (
            ("product_name", "usual_name"),
            ("unit_price", "usual_price"),
        )
    )
    return names.join(prices, "product_id")


def _feature_deviations() -> dict[str, Column]:
    """Return each feature's deviation from its baseline in bin steps, or null where undefined."""
    order_date = event_date("_ordered_at")
    line_amount = F.col("quantity") * F.col("unit_price")
    return {
        "unit_price": _log_ratio(F.try_divide("unit_price", "usual_price"), 1.15),
        "amount": _log_ratio(F.try_divide("amount", line_amount), 1.02),
        "quantity": _log_ratio(F.col("quantity").cast("double"), 2),
        "product_name": F.when(
            F.isnotnull("usual_name"),
            F.equal_null("product_name", "usual_name").cast("int"),
        ),
        "order_hour": F.hour("_ordered_at"),
        "delivery_lag": F.datediff("batch_date", order_date),
        "order_id": F.datediff(
            F.coalesce(order_date, "batch_date"), order_key_date("order_id")
        ),
    }


def _log_ratio(ratio: Column, base: float) -> Column:
    """Return the rounded log of ``ratio`` to ``base``; null for non-finite or non-positive input."""
    return F.when((ratio > 0) & is_finite(ratio), F.rint(F.log(ratio) / math.log(base)))


def _bin_index(steps: Column) -> Column:
    """Map a deviation to its bin index, clamping out-of-range values to the outermost bins."""
    bucket = F.width_bucket(
        steps,
        F.lit(0.5 - MAX_BIN_OFFSET),
        F.lit(MAX_BIN_OFFSET - 0.5),
        2 * MAX_BIN_OFFSET - 1,
    )
    return F.coalesce(bucket + 1, F.lit(0)).cast("int")


def _with_feature_bins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``bins`` array column with one bin index per feature."""
    return (
        orders.withColumn("_ordered_at", parse_timestamp("order_ts", strict=False))
        .join(products, "product_id", "left")
        .withColumn("bins", F.array(*map(_bin_index, _feature_deviations().values())))
    )


def _compute_bin_surprisals(counts: Counter[int]) -> list[float]:
    """Compute each bin's surprisal, using add-one smoothing to keep it finite for unseen bins."""
    max_count = max(counts.values(), default=0)
    return [
        math.log((max_count + 1) / (counts[bin_index] + 1))
        for bin_index in range(N_BINS)
    ]


def _lookup_surprisals(surprisals: SurprisalsByFeature) -> dict[str, Column]:
    """Look up the surprisal of the row's bin per feature. Spark constant-folds each JSON array."""
    return {
        feature: F.from_json(F.lit(json.dumps(values)), "array<double>")[
            F.col("bins")[pos]
        ]
        for pos, (feature, values) in enumerate(surprisals.items())
    }
