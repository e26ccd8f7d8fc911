"""Running totals over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, when

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import month_start


def with_period_trend(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    amount_col: str,
    step_days: int | None = None,
) -> DataFrame:
    """Add `running_total`, `previous_amount` and `change` to data with one row per group and date.

    The previous amount comes from the preceding row or, with `step_days`, from the row exactly that
    many days earlier. Group size is bounded by the number of dates regardless of the source data
    volume, so a plain window is sufficient.
    """
    window = Window.partitionBy(*group_cols).orderBy(date_col)
    previous_amount = lag(amount_col).over(window)
    if step_days is not None:
        previous_amount = when(
            datediff(date_col, lag(date_col).over(window)) == step_days, previous_amount
        )
    trend = df.withColumns(
        {
            "running_total": money_sum(col(amount_col), window),
            "previous_amount": previous_amount,
        }
    )
    return trend.withColumn(
        "change", round_money(col(amount_col) - col("previous_amount"))
    )


def compute_running_history(
    events: DataFrame, key: str, time_col: str, amount_col: str, hot_keys: Sequence
) -> DataFrame:
    """Add `position`, unrounded `running_total` and `previous_time` to each key's events.

    `events` must have one row per key and second. To avoid sorting a hot key in one task, `hot_keys`
    are also partitioned by month. Each month starts with an opening balance row that aggregates the
    earlier months, so window size is bounded by the number of seconds in a month. The choice of
    `hot_keys` does not affect the result.
    """
    is_hot_key = col(key).isin(list(hot_keys))
    bucketed_events = events.select(
        key,
        when(is_hot_key, month_start(col(time_col))).alias("_month"),
        time_col,
        amount_col,
        lit(1).alias("_moments"),
        lit(False).alias("_brought_forward"),
    )
    monthly_totals = (
        bucketed_events.filter(is_hot_key)
        .groupBy(key, "_month")
        .agg(
            F.max(time_col).alias(time_col),
            exact_sum(col(amount_col)).alias(amount_col),
            count("*").alias("_moments"),
        )
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = monthly_totals.select(
        key,
        "_month",
        F.max(time_col).over(preceding_window).alias(time_col),
        exact_sum(col(amount_col), preceding_window).alias(amount_col),
        F.sum("_moments").over(preceding_window).alias("_moments"),
        lit(True).alias("_brought_forward"),
    ).filter(col("_moments").isNotNull())

    month_window = Window.partitionBy(key, "_month").orderBy(time_col)
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = bucketed_events.unionByName(opening_balances).withColumns(
        {
            "position": F.sum("_moments").over(running_window),
            "running_total": exact_sum(col(amount_col), running_window),
            "previous_time": lag(time_col).over(month_window),
        }
    )
    return history.filter(~col("_brought_forward")).drop(
        "_month", "_moments", "_brought_forward"
    )
