"""Product price reports derived from orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import round_to_cents
from orderlake.operators.clipping import clip_outliers
from orderlake.operators.ranking import most_frequent

MAX_PLAUSIBLE_PRICE = 1e12
EPSILON = 1e-6


def compute_daily_prices(clean_df: DataFrame) -> DataFrame:
    """Compute the modal ``price`` (lowest on ties) and total ``units`` per product and day."""
    return (
        clean_df.withColumn("price", round_to_cents("unit_price"))
        .filter(F.isnotnull("product_id") & (F.col("price") > 0))
        .groupBy("product_id", "batch_date", "price")
        .agg(F.count("*").alias("n"), F.sum("quantity").alias("units"))
        .groupBy("product_id", "batch_date")
        .agg(most_frequent("price", "n").alias("price"), F.sum("units").alias("units"))
    )


def build_price_periods(clean_df: DataFrame) -> DataFrame:
    """Collapse each product's consecutive sales days at the same price into validity periods."""
    date_window = Window.partitionBy("product_id").orderBy("batch_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = (
        compute_daily_prices(clean_df)
        .withColumns(
            {
                "days_left": F.count("*").over(unbounded_window)
                - F.row_number().over(date_window)
                + 1,
                "unchanged": F.lag("price")
                .over(date_window)
                .eqNullSafe(F.col("price")),
            }
        )
        .filter(~F.col("unchanged"))
    )
    return changes_df.select(
        "product_id",
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(date_window).alias("valid_to"),
        "price",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
            "days_seen"
        ),
    )


def estimate_elasticities(clean_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit an OLS regression of ln(daily units) on ln(price) for each product whose price varied."""
    log_units = F.log("units")
    log_price = F.log("price")
    return (
        compute_daily_prices(clean_df.filter(F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_days"),
            _zero_if_negligible(F.regr_slope(log_units, log_price)).alias("elasticity"),
            _zero_if_negligible(F.regr_intercept(log_units, log_price)).alias(
                "intercept"
            ),
            (F.min("price") < F.max("price")).alias("price_moved"),
        )
        .filter((F.col("n_days") >= min_days) & F.col("price_moved"))
        .drop("price_moved")
    )


def compute_price_bands(
    orders_df: DataFrame, num_stddevs: float = 3.0, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's typical price range by iteratively removing outliers."""
    price = F.col("unit_price")
    valid_df = orders_df.filter(
        F.isnotnull("product_id") & (price > 0) & (price < MAX_PLAUSIBLE_PRICE)
    )
    return clip_outliers(
        valid_df, "product_id", "unit_price", num_stddevs, tolerance
    ).withColumnsRenamed(
        {
            "passes": "rounds",
            "kept": "kept_rows",
            "dropped": "dropped_rows",
            "low": "low_price",
            "mean": "mean_price",
            "high": "high_price",
        }
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
