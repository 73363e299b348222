"""Forecast next week's demand per product using a linear trend and one intercept per weekday.

The least-squares fit has a closed form, and its calendar terms are the same for all products. A
single aggregation of eight sums per product therefore fits every model, with no need to zero-fill
days without sales.
"""

from datetime import timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.frames import collect_distinct_dates, create_empty_df

WEEKDAYS = range(7)
NEGLIGIBLE_UNITS = 1e-6


def forecast_demand(orders: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast units per product for the ``horizon`` days after the last observed date.

    A date with no rows for any product is treated as missing, not as zero demand. The result is
    empty until every weekday has been observed, and at least one of them twice.
    """
    dates = collect_distinct_dates(orders)
    offsets = {
        w: [(day - dates[-1]).days for day in dates if day.weekday() == w]
        for w in WEEKDAYS
    }
    if len(dates) <= len(WEEKDAYS) or not all(offsets.values()):
        schema = "product_id string, forecast_date date, forecast_units double"
        return create_empty_df(orders.sparkSession, schema)
    mean_offsets = {w: fmean(offsets[w]) for w in WEEKDAYS}
    sum_squares = sum(
        (offset - mean_offsets[w]) ** 2 for w in WEEKDAYS for offset in offsets[w]
    )

    units = F.col("quantity").cast("long")
    by_weekday = [
        F.sum(F.when(F.weekday("batch_date") == w, units).otherwise(0))
        for w in WEEKDAYS
    ]
    sums = (
        orders.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.array(*by_weekday).alias("units"),
            F.sum(units * F.datediff("batch_date", F.lit(dates[-1]))).alias("moment"),
        )
    )
    fitted = sums.withColumn(
        "slope",
        (sums.moment - sum(sums.units[w] * mean_offsets[w] for w in WEEKDAYS))
        / sum_squares,
    )

    forecasts = []
    for days_ahead in range(1, horizon + 1):
        day = dates[-1] + timedelta(days_ahead)
        w = day.weekday()
        estimate = fitted.units[w] / len(offsets[w]) + fitted.slope * (
            days_ahead - mean_offsets[w]
        )
        forecast_units = F.when(estimate < NEGLIGIBLE_UNITS, 0.0).otherwise(estimate)
        forecasts.append(
            F.struct(
                F.lit(day).alias("forecast_date"),
                forecast_units.alias("forecast_units"),
            )
        )
    return fitted.select("product_id", F.inline(F.array(*forecasts)))
