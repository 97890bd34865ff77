"""Top-down forecast of weekly demand per SKU.

Most SKUs have sales too sparse to fit individual trends. The trend is instead fitted to the weekly total across
all SKUs, and the forecast total is allocated by each SKU's share of recent sales.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import date_of
from orderloom.functions.money import coalesce_zero
from orderloom.sources.scratch import materialize

# Weekly exponential decay factor for sale weights; the half-life is about 13 weeks.
_DECAY = 0.95
# Fraction of the total weight winsorized in each tail before averaging the level.
_OUTLIER_FRACTION = 0.1


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(cumulative_weights, quantile * cumulative_weights[-1])
    ]


def _robust_slope(totals: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median of the slopes at lags of 1, 2, 4, ... weeks, which is robust to an outlier week."""
    lags = [1 << power for power in range((len(totals) - 1).bit_length())]
    slopes = np.concatenate(
        [[0.0], *((totals[lag:] - totals[:-lag]) / lag for lag in lags)]
    )
    return _weighted_quantile(
        slopes, np.concatenate([[0.0], *(lag * weights[:-lag] for lag in lags)]), 0.5
    )


def _forecast_totals(history: DataFrame, horizon: int) -> list[float]:
    """Forecast total units for ``horizon`` weeks with a linear trend. Collects one row per week to the driver."""
    units_by_week = dict(history.groupBy("week").agg(F.sum("units")).collect())
    past_weeks = np.arange(min(units_by_week, default=-1), 0)
    totals = np.array([units_by_week.get(week, 0) for week in past_weeks], float)
    weights = _DECAY**-past_weeks
    # Shrink the slope toward zero when the history is short relative to the forecast horizon.
    slope = (
        _robust_slope(totals, weights)
        * len(past_weeks) ** 2
        / (len(past_weeks) ** 2 + horizon**2)
    )
    levels = totals - slope * past_weeks
    clip_bounds = (
        _weighted_quantile(levels, weights, q)
        for q in (_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION)
    )
    level = np.average(levels.clip(*clip_bounds), weights=weights)
    return np.maximum(level + slope * np.arange(horizon), 0.0).tolist()


def forecast(purchases: DataFrame, first_week: date, horizon: int = 8) -> DataFrame:
    """Forecast ``horizon`` weeks of demand, starting at ``first_week``, for every SKU sold before that date.

    Later purchases are only used to populate ``actual_units`` for evaluating the forecast.
    """
    week = F.col("week")
    week_offset = F.floor(
        F.datediff(date_of("created_at"), F.lit(first_week)) / 7
    ).cast("int")
    demand = purchases.groupBy("sku", week_offset.alias("week")).agg(
        F.sum("quantity_ordered").alias("units")
    )
    demand = materialize(demand, "weekly-demand")
    history = demand.filter(week < 0)

    weight = F.sum(F.greatest("units", F.lit(0)) * F.pow(F.lit(_DECAY), -week))
    share = coalesce_zero(F.try_divide("weight", history.agg(weight).scalar()))
    return (
        history.groupBy("sku")
        .agg(weight.alias("weight"))
        .select(
            "sku",
            "weight",
            F.posexplode(F.lit(_forecast_totals(history, horizon))).alias(
                "week", "total"
            ),
        )
        .join(demand, ["sku", "week"], "left")
        .select(
            "sku",
            *alias_columns(
                week_start=F.date_add(F.lit(first_week), week * 7),
                actual_units=coalesce_zero("units"),
                forecast_units=share * F.col("total"),
            ),
        )
    )
