"""Store reports for the operations dashboard, built from staged sales lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import money_sum, week_start
from orderlake.models.marts import line_totals
from orderlake.operators.ranking import first_rows


def compute_revenue_trend(staged_df: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and same-day-last-week revenue per store."""
    daily_df = (
        staged_df.dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "order_date")
        .agg(money_sum(F.coalesce("line_amount", F.lit(0))).alias("revenue"))
    )
    date_window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    month_window = Window.partitionBy(
        "store_id", F.trunc("order_date", "month")
    ).orderBy("order_date")
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "month_to_date": F.sum("revenue").over(month_window),
            "week_before": F.max("revenue").over(date_window.rangeBetween(-7, -7)),
        }
    )


def rollup_by_month_and_store(staged_df: DataFrame) -> DataFrame:
    """Aggregate by month and store, by each alone and overall, counting an order once per grain.

    A distinct count at four grains would shuffle every line four times. Instead, lines are
    pre-aggregated by order, month and store, and each order's first row is flagged at each grain.
    The cube then runs only on the totals per month and store.
    """
    keys = ["order_month", "store_id"]
    grains = {"month_store": keys, "month": keys[:1], "store": keys[1:], "all": []}

    def is_first_order_row(grain_keys: list[str]) -> Column:
        window = Window.partitionBy("order_id", *grain_keys).orderBy(*keys)
        return F.isnotnull("order_id") & (F.row_number().over(window) == 1)

    order_totals_df = (
        staged_df.withColumn("order_month", F.trunc("order_date", "month"))
        .groupBy("order_id", *keys)
        .agg(*line_totals())
        .withColumn("month_store", F.isnotnull("order_id"))
    )
    # Apply the coarsest window first so that the finer ones reuse its shuffle.
    for grain in ("all", "month", "store"):
        order_totals_df = order_totals_df.withColumn(
            grain, is_first_order_row(grains[grain])
        )
    sum_exprs = [
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    ]
    grain_index = F.grouping_id().cast("int")
    return (
        order_totals_df.groupBy(*keys)
        .agg(*(F.count_if(grain).alias(grain) for grain in grains), *sum_exprs)
        .cube(*keys)
        .agg(
            F.lit(list(grains))[grain_index].alias("grain"),
            F.array(*map(F.sum, grains))[grain_index].alias("orders"),
            *sum_exprs,
        )
        .select("grain", *keys, "orders", "units_sold", "revenue")
    )


def rank_weekly_top_products(
    staged_df: DataFrame, catalog_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue for each store and week."""
    group_keys = ["week_start", "store_id"]
    totals_df = (
        staged_df.dropna(subset=["order_date", "store_id", "product_id", "line_amount"])
        .withColumn("week_start", week_start("order_date"))
        .groupBy(*group_keys, "product_id")
        .agg(*line_totals())
    )
    top_products_df = first_rows(
        totals_df, group_keys, [F.desc("revenue"), "product_id"], n, "product_rank"
    )
    return top_products_df.join(catalog_df, "product_id", "left").select(
        *group_keys,
        "product_rank",
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
    )
