"""Daily revenue forecasting with a linear trend and a separate intercept per weekday.

With per-weekday intercepts, the least-squares slope is the within-weekday covariance of day and
revenue divided by the within-weekday variance of day. Fitting therefore reduces to an aggregation
that covers all departments at once.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    unix_date,
)

from tallymill.functions.money import exact_sum
from tallymill.functions.times import date_literal
from tallymill.operators.joins import null_safe_join
from tallymill.plans.orders.dimensions import filter_dated_orders
from tallymill.storage import checkpoint_dataframe


def forecast_revenue(orders: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast each department's daily revenue for `horizon_days` days after the latest order overall.

    A department gets a forecast only if it has at least two days of revenue for every weekday.
    """
    return _extrapolate(_aggregate_daily_revenue(orders), horizon_days)


def backtest(orders: DataFrame, cutoff: dt.date, horizon_days: int = 14) -> DataFrame:
    """Fit on orders before `cutoff` and return each department's out-of-sample forecast errors.

    As in training, only days with revenue are included. A positive `mean_error` means over-forecasting.
    """
    daily = checkpoint_dataframe(_aggregate_daily_revenue(orders))
    predicted = _extrapolate(
        daily.filter(col("day") < unix_date(date_literal(cutoff))), horizon_days
    )
    actual = daily.withColumn("forecast_date", date_from_unix_date("day"))
    error = col("forecast_revenue") - col("revenue")
    by_department = null_safe_join(
        predicted, actual, ["department", "forecast_date"]
    ).groupBy("department")
    return by_department.agg(
        count("*").alias("compared_days"),
        avg("revenue").alias("mean_revenue"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
    )


def _aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    return (
        filter_dated_orders(orders.filter(col("amount").isNotNull()))
        .groupBy("department", unix_date("order_date").alias("day"))
        .agg(exact_sum(col("amount")).alias("revenue"))
    )


def _extrapolate(daily: DataFrame, horizon_days: int) -> DataFrame:
    weekday_stats = daily.groupBy(
        "department", pmod("day", lit(7)).alias("weekday")
    ).agg(
        count("*").alias("observations"),
        F.max("day").alias("last_day"),
        avg("day").alias("mean_day"),
        avg("revenue").alias("mean_revenue"),
        regr_sxx("revenue", "day").alias("sxx"),
        regr_sxy("revenue", "day").alias("sxy"),
    )
    weekday_stats = checkpoint_dataframe(weekday_stats)

    window = Window.partitionBy("department")
    fitted = weekday_stats.withColumns(
        {
            "slope": try_divide(F.sum("sxy").over(window), F.sum("sxx").over(window)),
            "training_days": F.sum("observations").over(window),
            "known_weekdays": count_if(col("observations") >= 2).over(window),
            "today": weekday_stats.agg(F.max("last_day")).scalar(),
        }
    ).filter(col("known_weekdays") == 7)
    future = fitted.withColumn(
        "day", explode(sequence(col("today") + 1, col("today") + horizon_days))
    )
    prediction = col("mean_revenue") + col("slope") * (col("day") - col("mean_day"))
    return future.filter(pmod("day", lit(7)) == col("weekday")).select(
        "department",
        date_from_unix_date("day").alias("forecast_date"),
        prediction.alias("forecast_revenue"),
        "training_days",
    )
