"""Predict, at order time, the probability that an order will breach its delivery SLA.

The log-odds of a late delivery are the sum of three effects: department, weekday and month. Orders
are pre-aggregated by those keys, so training scans them once and then iterates on the counts.
A department's effect comes from its late rate, shrunk towards the overall rate if it has few orders.
The calendar effects are fitted by ridge logistic regression with the department effect as an offset.
"""

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    element_at,
    exp,
    floor,
    lit,
    log,
    zeroifnull,
)

from tallymill.functions.times import date_literal, utc_clock_to_timestamp
from tallymill.operators.membership import join_by_key
from tallymill.plans.orders.dimensions import filter_dated_orders
from tallymill.plans.orders.sla import DEFAULT_SERVICE_LEVELS, ServiceLevels, with_sla
from tallymill.storage import checkpoint_dataframe, materialize_table

_WEEKDAYS, _MONTHS = 7, 12
# Pseudo-count that smooths each department's late rate towards the overall rate.
_PRIOR_ORDERS = 3.0
# Ridge penalty, equivalent to a Gaussian prior on calendar effects with standard deviation 0.2 log-odds.
_L2_PENALTY = 25.0
# Convergence tolerance on the largest effect update, and the iteration limit after which training fails.
_SMALL_STEP, _MOST_STEPS = 1e-4, 100


@dataclass(frozen=True)
class LateDeliveryModel:
    """Overall and per-`department` log-odds of late delivery, plus additive weekday and month effects."""

    overall: float
    departments: DataFrame
    weekdays: tuple[float, ...] = (0.0,) * _WEEKDAYS
    months: tuple[float, ...] = (0.0,) * _MONTHS

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `late_probability` to orders with a `department` and an `order_date`."""
        return self._score(orders, dayofweek("order_date"), F.month("order_date"))

    def _score(self, df: DataFrame, weekday: Column, month: Column) -> DataFrame:
        log_odds = (
            coalesce("log_odds", lit(self.overall))
            + element_at(lit(list(self.weekdays)), weekday)
            + element_at(lit(list(self.months)), month)
        )
        joined = join_by_key(df, self.departments, ["department"], "left")
        return joined.select(
            *df.columns, (1 / (1 + exp(-log_odds))).alias("late_probability")
        )


def train(
    orders: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> LateDeliveryModel:
    """Fit the model to the delivered `orders`, raising `ArithmeticError` if it does not converge."""
    calendar_columns = [
        dayofweek("order_date").alias("weekday"),
        F.month("order_date").alias("month"),
    ]
    counts = checkpoint_dataframe(
        with_sla(orders, levels)
        .groupBy("department", *calendar_columns)
        .agg(
            count("delivery_sla_breach").alias("delivered"),
            count_if("delivery_sla_breach").alias("late"),
        )
        .filter(col("delivered") > 0)
    )
    num_late = zeroifnull(F.sum("late"))
    num_delivered = zeroifnull(F.sum("delivered"))
    overall_rate = counts.agg((num_late + 0.5) / (num_delivered + 1)).first()[0]
    late_rate = (num_late + _PRIOR_ORDERS * overall_rate) / (
        num_delivered + _PRIOR_ORDERS
    )
    departments = counts.groupBy("department").agg(
        log(late_rate / (1 - late_rate)).alias("log_odds")
    )
    departments = materialize_table(departments, "department-risk")

    model = LateDeliveryModel(
        float(np.log(overall_rate / (1 - overall_rate))), departments
    )
    effects = np.zeros(_WEEKDAYS + _MONTHS)
    for _ in range(_MOST_STEPS):
        step = _newton_step(model._score(counts, col("weekday"), col("month")), effects)
        effects += step
        weekday_effects, month_effects = (
            tuple(part.tolist()) for part in np.split(effects, [_WEEKDAYS])
        )
        model = LateDeliveryModel(
            model.overall, departments, weekday_effects, month_effects
        )
        if np.abs(step).max() < _SMALL_STEP:
            return model
    raise ArithmeticError(
        f"the calendar effects have not converged after {_MOST_STEPS} steps"
    )


def _newton_step(scored_counts: DataFrame, effects: np.ndarray) -> np.ndarray:
    """Compute a clipped Newton update of the calendar effects from sums over the 84 weekday-month pairs."""
    probability = col("late_probability")
    num_delivered = col("delivered")
    calendar_stats = scored_counts.groupBy("weekday", "month").agg(
        F.sum(col("late") - num_delivered * probability).alias("surplus"),
        F.sum(num_delivered * probability * (1 - probability)).alias("weight"),
    )
    gradient = -_L2_PENALTY * effects
    hessian = _L2_PENALTY * np.eye(len(effects))
    for row in calendar_stats.collect():
        indices = [row.weekday - 1, _WEEKDAYS + row.month - 1]
        gradient[indices] += row.surplus
        hessian[np.ix_(indices, indices)] += row.weight
    return np.linalg.solve(hessian, gradient).clip(-1, 1)


def backtest(
    orders: DataFrame, cutoff: dt.date, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Train on orders placed before `cutoff` and return predictions and actual outcomes for the rest."""
    dated_orders = filter_dated_orders(orders)
    is_before_cutoff = col("order_date") < date_literal(cutoff)
    model = train(dated_orders.filter(is_before_cutoff), levels)
    return model.score(with_sla(dated_orders.filter(~is_before_cutoff), levels)).select(
        "order_id",
        "department",
        utc_clock_to_timestamp(col("order_ts")).alias("order_ts"),
        col("delivery_sla_breach").alias("late"),
        "late_probability",
    )


def compute_calibration(scored: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compare predicted and observed late rates of delivered `backtest` orders in equal-width risk bins."""
    probability = col("late_probability")
    label = col("late").cast("int")
    bin_start = (floor(probability * num_bins) / num_bins).alias("risk_from")
    by_bin = scored.filter(label.isNotNull()).groupBy(bin_start)
    return by_bin.agg(
        count("*").alias("delivered"),
        avg(probability).alias("predicted_rate"),
        avg(label).alias("late_rate"),
        avg((probability - label) ** 2).alias("mean_squared_error"),
    )
