"""Repeat purchase propensity model."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.learning.training import with_days_before_cutoff
from orderlake.reports.customers import customer_orders
from orderlake.session import run_concurrently
from orderlake.workspace import materialize


def predict_repeat_purchases(
    orders_df: DataFrame, horizon_days: int = 14, folds: int = 3
) -> DataFrame:
    """Return each customer's reorder probability and actual outcome for the last ``horizon_days``.

    Features use only earlier orders. Customers are hashed into ``folds`` folds, and each fold is
    scored by a logistic regression trained on the others to avoid label leakage.
    """
    is_history = F.col("age") >= 0
    history_df = (
        customer_orders(with_days_before_cutoff(orders_df, horizon_days))
        .groupBy("customer", "age")
        .agg(F.count("*").alias("n"))
        .groupBy("customer")
        .agg(
            F.sum(F.when(is_history, F.col("n"))).alias("orders"),
            F.min(F.when(is_history, F.col("age"))).alias("recency_days"),
            F.bool_or(~is_history).alias("ordered_again"),
            F.count_if(is_history).alias("active_days"),
            F.max("age").alias("tenure_days"),
        )
        .filter(F.col("active_days") > 0)
        .withColumn("fold", F.pmod(F.xxhash64("customer"), F.lit(folds)).cast("int"))
    )
    customers_df = materialize(history_df, "customer-histories")
    fit_jobs = [
        partial(_fit_logistic_regression, customers_df.filter(F.col("fold") != fold))
        for fold in range(folds)
    ]
    probability = F.array(*run_concurrently(orders_df.sparkSession, fit_jobs))[
        F.col("fold")
    ]
    return customers_df.select(
        "customer",
        "orders",
        "recency_days",
        "ordered_again",
        probability.alias("probability"),
    )


def _feature_columns() -> list[Column]:
    """Return features for frequency, tenure, recency and recency scaled by visit rate."""
    visits_per_day = F.col("active_days") / (
        F.col("tenure_days") - F.col("recency_days") + 7
    )
    return [
        F.log("orders"),
        F.log("active_days"),
        F.log1p("tenure_days"),
        F.col("recency_days") / 7,
        F.log1p(visits_per_day * F.col("recency_days")),
    ]


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to a smoothed base rate if the training data contains only one class.
    """
    n_total, n_positive = training.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    features = _feature_columns()
    labeled_df = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labeled_df)
    terms = (
        x * float(weight)
        for x, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
