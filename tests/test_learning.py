"""Test that models beat naive baselines on holdout data and handle sparse input."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from orderloom.learning import refund_risk
from orderloom.learning.queries import (
    customer_segments,
    product_recommendations,
    refund_risk_model,
    sku_demand_forecast,
)
from orderloom.learning.recommendations import recommend
from orderloom.plans.views import Views
from tests.support.comparison import connect, values

PURCHASES_SQL = """
    SELECT customer_id, sku, created_at, quantity
    FROM store_orders o JOIN store_order_lines l ON l.order_id = o.id
    WHERE NOT is_deleted AND test IS NOT TRUE AND sku <> ''"""


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "job",
    [
        refund_risk_model,
        customer_segments,
        product_recommendations,
        sku_demand_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_refund_risk_beats_order_value_baseline_and_can_be_reloaded(
    spark, large_sample_dir, tmp_path
):
    scored = (
        refund_risk_model(spark, large_sample_dir, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    gross_sql = "SELECT order_id, sum(price * quantity)::DOUBLE FROM store_order_lines GROUP BY ALL"
    gross = pd.Series(
        dict(connect(large_sample_dir).sql(gross_sql).fetchall())
    ).reindex(scored.index, fill_value=0)
    assert (
        area_under_curve(scored.risk, scored.refunded)
        > area_under_curve(gross, scored.refunded) + 0.05
    )
    assert scored.risk.mean() == pytest.approx(scored.refunded.mean(), abs=0.01)

    views = Views.read(spark, large_sample_dir)
    features = refund_risk.build_checkout_features(
        views.real_order_headers, views.storefront_lines
    )
    rescored = refund_risk.score(
        PipelineModel.load(str(tmp_path / "refund_risk")), features
    )
    risks = dict(values(rescored, "order_id", "risk"))
    assert [risks[order_id] for order_id in scored.index] == pytest.approx(
        list(scored.risk)
    )


def test_refund_risk_is_valid_probability_for_edge_case_orders(spark, awkward_dir):
    risks = values(refund_risk_model(spark, awkward_dir), "risk")
    assert risks and all(0 <= risk <= 1 for risk in risks)


@pytest.mark.parametrize(("refunded_order", "risk"), [(1, 1.0), (2, 0.0)])
def test_single_class_training_set_predicts_base_rate_without_leakage(
    spark, sources, refunded_order, risk
):
    source_dir = sources(
        store_orders=[{"id": 1}, {"id": 2, "created_at": "2024-07-01"}],
        store_refunds=[{"id": 1, "order_id": refunded_order}],
    )
    assert values(refund_risk_model(spark, source_dir), "order_id", "risk") == [
        (2, risk)
    ]


def test_segments_are_compact(spark, large_sample_dir):
    customers = customer_segments(spark, large_sample_dir).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "gross_cents"]].to_numpy(float)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, np.arange(len(points))].sum() <= 0.4 * (points**2).sum()


def test_fewer_customers_than_segments(spark, sources):
    orders = [
        {"id": 1, "customer_id": 7, "created_at": "2024-03-13 23:59"},
        {"id": 2, "customer_id": 8},
        {"id": 3},
    ]
    lines = [
        {"id": 1, "order_id": 1, "price": -5},
        {"id": 2, "order_id": 2, "price": 2, "quantity": 3},
    ]
    customers = customer_segments(
        spark, sources(store_orders=orders, store_order_lines=lines)
    )
    assert values(customers, *customers.columns[:-1]) == [(7, 2, 1, 0), (8, 0, 1, 600)]
    assert set(values(customers, "segment")) <= set(range(5))


def validate_and_count_recommendation_hits(spark, source_dir):
    """Validate each customer's recommendations and count holdout hits for the model and a popularity baseline."""
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for customer, sku, created_at, _ in (
        connect(source_dir)
        .sql(f"{PURCHASES_SQL} AND customer_id IS NOT NULL")
        .fetchall()
    ):
        (train_skus if created_at < datetime(2024, 10, 1) else holdout_skus)[
            customer
        ].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    recommendations = defaultdict(dict)
    for customer, rank, sku in product_recommendations(spark, source_dir).collect():
        recommendations[customer][rank] = sku

    hits = Counter()
    for customer, skus in train_skus.items():
        candidates = [sku for sku in popular_skus if sku not in skus]
        recommended = recommendations.pop(customer, {})
        assert sorted(recommended) == list(range(1, len(candidates[:10]) + 1))
        assert len(set(recommended.values()) & set(candidates)) == len(recommended)
        hits["model"] += not holdout_skus[customer].isdisjoint(recommended.values())
        hits["popularity"] += not holdout_skus[customer].isdisjoint(candidates[:10])
    assert not recommendations
    return hits


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    hits = validate_and_count_recommendation_hits(spark, large_sample_dir)
    assert hits["model"] > 1.2 * hits["popularity"]


def test_recommendations_are_complete_with_few_candidate_skus(spark, awkward_dir):
    assert validate_and_count_recommendation_hits(spark, awkward_dir)


def test_forecast_beats_last_week_baseline(spark, large_sample_dir):
    demand = Counter()
    for _, sku, created_at, quantity in (
        connect(large_sample_dir).sql(PURCHASES_SQL).fetchall()
    ):
        demand[sku, created_at.date() - timedelta(created_at.weekday())] += quantity
    rows = sku_demand_forecast(spark, large_sample_dir).collect()
    assert len(rows) == 8 * len(
        {sku for sku, week in demand if week < date(2024, 9, 2)}
    )
    assert all(row.actual_units == demand[row.sku, row.week_start] for row in rows)
    squared_error = sum((row.forecast_units - row.actual_units) ** 2 for row in rows)
    assert squared_error < 0.7 * sum(
        (demand[row.sku, date(2024, 8, 26)] - row.actual_units) ** 2 for row in rows
    )


@pytest.fixture
def forecast_of(spark, sources):
    """Return a function that forecasts eight weeks of demand for one SKU from its weekly unit sales."""

    def run_forecast(units_by_week):
        orders = [
            {"id": week, "created_at": datetime(2024, 9, 2) + timedelta(weeks=week)}
            for week in units_by_week
        ]
        lines = [
            {"id": week, "order_id": week, "sku": "A", "quantity": units}
            for week, units in units_by_week.items()
        ]
        forecast = sku_demand_forecast(
            spark, sources(store_orders=orders, store_order_lines=lines)
        )
        return [units for _, units in values(forecast, "week_start", "forecast_units")]

    return run_forecast


@pytest.mark.parametrize(
    ("units_by_week", "expected"),
    [
        (
            {week: 900 + 2 * week for week in range(-400, 0)} | {-3: 5000, 1: 9000},
            list(range(900, 916, 2)),
        ),
        ({week: 10 - 5 * week for week in range(-400, 0)}, [10, 5, 0, 0, 0, 0, 0, 0]),
        ({-1: 3}, [3] * 8),
        ({-1: -3}, [0] * 8),
    ],
    ids=["trend with outliers", "decline", "one week", "returns only"],
)
def test_single_sku_forecast(forecast_of, units_by_week, expected):
    assert forecast_of(units_by_week) == pytest.approx(expected, abs=0.06)


def test_sales_older_than_six_months_contribute_with_decaying_weight(forecast_of):
    short_gap, long_gap = (
        forecast_of(dict.fromkeys(range(-gap - 200, -gap), 100))[0] for gap in (27, 500)
    )
    assert 5 < short_gap < 50 and long_gap < 0.01


def test_trend_shrinkage_decreases_with_longer_history(forecast_of):
    forecasts = [
        forecast_of({week: 100 + week for week in range(-span, 0)})
        for span in (4, 8, 9)
    ]
    assert [units[1] - units[0] for units in forecasts] == pytest.approx(
        [16 / 80, 64 / 128, 81 / 145]
    )


def test_recommendations_are_personalized_with_few_customers(spark, sources):
    baskets = [["mascara", "liner"]] * 9 + [["lashes", "glue"]] * 8 + [["lashes"]]
    lines = [
        {"id": 2 * n + i, "order_id": n, "sku": sku}
        for n, skus in enumerate(baskets)
        for i, sku in enumerate(skus)
    ]
    orders = [{"id": n, "customer_id": n} for n in range(len(baskets))]
    source_dir = sources(store_orders=orders, store_order_lines=lines)
    recommended = recommend(
        Views.read(spark, source_dir).sku_purchases, count=1, groups=2
    )
    assert values(recommended.where("customer_id = 17"), "sku") == ["glue"]
