"""Revenue and refund reports over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import date_of, month_label
from orderloom.functions.money import total
from orderloom.operators.frames import union_all
from orderloom.operators.joins import skew_join
from orderloom.systems import ORDER_KEY

_TRAILING_DAYS = 28
_PROMPT_REFUND_DAYS = 30

_QUANTILES = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}
# The maximum relative rank error of an approximate quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def monthly_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers and amounts by period, source and buyer status, labeling subtotals ``all``.

    Orders are pre-aggregated per buyer, so the rollup expands those aggregates rather than every order row.
    """
    amount_sums = [
        total(name).alias(name)
        for name in ("discount_cents", "invoice_cents", "refund_cents", "net_cents")
    ]
    dimensions = {
        "period": month_label("bonus_period"),
        "source": F.col("source"),
        "member_status": F.coalesce("member_status", F.lit("unknown")),
    }
    rolled_up = (
        orders.groupBy("bonus_period", "source", "member_status", "member_id")
        .agg(F.count("*").alias("order_count"), *amount_sums)
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("member_id").alias("buyer_count"),
            *amount_sums,
        )
        .fillna("all", subset=list(dimensions))
    )
    return rolled_up.select("rollup_level", *rolled_up.drop("rollup_level").columns)


def daily_cash(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of invoiced and refunded amounts, with trailing and running totals.

    The windows are unpartitioned, but process at most one row per calendar day regardless of order volume.
    """
    amount_columns = ("invoice_cents", "refund_cents")
    cash_flows = union_all(
        [
            orders.select(date_of("created_at").alias("day"), "invoice_cents"),
            refunds.select(date_of("refunded_at").alias("day"), "refund_cents"),
        ]
    )
    daily_totals = (
        cash_flows.dropna(subset=["day"])
        .groupBy("day")
        .agg(*(total(name).alias(name) for name in amount_columns))
    )
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    has_activity = F.col("calendar_date") == F.col("day")
    date_window = Window.orderBy("calendar_date")
    return (
        daily_totals.withColumn("until", gap_end_date)
        .withColumn("calendar_date", F.explode(F.sequence("day", "until")))
        .select(
            "calendar_date",
            *(
                F.when(has_activity, F.col(name)).otherwise(0).alias(name)
                for name in amount_columns
            ),
        )
        .withColumn("net_cents", F.col("invoice_cents") - F.col("refund_cents"))
        .withColumns(
            {
                "net_28d_cents": F.sum("net_cents").over(
                    date_window.rowsBetween(1 - _TRAILING_DAYS, 0)
                ),
                "running_net_cents": F.sum("net_cents").over(date_window),
            }
        )
    )


def refund_lags(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize the days from order to refund payment, per source and the order's bonus period.

    Percentiles are exact and computed from a histogram with one-day buckets.
    """
    group_keys = ["source", "bonus_period"]
    dated_orders = orders.select(*ORDER_KEY, "bonus_period", "created_at").dropna()
    dated_refunds = refunds.select(*ORDER_KEY, "refunded_at", "refund_cents").dropna(
        subset=["refunded_at"]
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        skew_join(dated_refunds, dated_orders, ORDER_KEY, "inner")
        .groupBy(
            *group_keys,
            F.datediff(date_of("refunded_at"), date_of("created_at")).alias("days"),
        )
        .agg(*alias_columns(refunds=F.count("*"), refund_cents=total("refund_cents")))
        .withColumns(
            {
                "so_far": F.sum("refunds").over(group_window.orderBy("days")),
                "in_all": F.sum("refunds").over(group_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("days"))
        )

    return histogram.groupBy(*group_keys).agg(
        *alias_columns(
            refund_count=total("refunds"),
            within_30_days=total(
                F.when(F.col("days") <= _PROMPT_REFUND_DAYS, F.col("refunds"))
            ),
            refund_cents=total("refund_cents"),
            median_days=percentile(50),
            p90_days=percentile(90),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate invoice quantiles per source and bonus period, using sketches that merge across tasks."""
    approx_quantiles = F.percentile_approx(
        "invoice_cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset=["bonus_period", "invoice_cents"])
        .groupBy("source", "bonus_period")
        .agg(
            F.count("*").alias("order_count"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
