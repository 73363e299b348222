"""Test ML models against a brute-force fit or on held-out days."""

from collections import Counter
from datetime import timedelta
from math import nan
from random import Random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.learning import recommendations
from orderlake.learning.anomalies import fit_order_profile, score_orders
from orderlake.learning.forecast import forecast_demand
from orderlake.learning.repeat_purchase import predict_repeat_purchases
from orderlake.learning.segments import segment_customers
from orderlake.operators import lots
from orderlake.queries import sql_terms as sql
from orderlake.queries.estimates import order_anomaly_scores
from orderlake.queries.products import forecast_product_demand
from orderlake.sources.tables import read_table
from tests.builders import MON, Order, orders
from tests.compare import assert_same_rows, collect_rows

# Customer orders with their ``age`` in days as of the table's latest batch date.
ORDER_AGE_CTES = f"""{sql.CUSTOMER_ORDERS_CTE}, aged AS (
    SELECT *, (SELECT max(batch_date) FROM processed_orders) - batch_date AS age
    FROM customer_orders)"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("offsets", [range(7), [0, 1, 2, 3, 4, 5, 7, 8, 9]])
def test_forecast_is_empty_with_one_week_of_history_or_missing_weekday(spark, offsets):
    history = [Order("a", batch_date=MON + timedelta(offset)) for offset in offsets]
    assert forecast_demand(orders(spark, history)).isEmpty()


def test_segmentation_is_deterministic_regardless_of_partitioning(spark, small_dir):
    orders_df = read_table(spark, small_dir, "processed_orders")
    assert collect_rows(segment_customers(orders_df)) == collect_rows(
        segment_customers(orders_df.repartition(3))
    )


def test_identical_customers_share_segment_and_get_repeat_purchase_probability(spark):
    days = (MON, MON + timedelta(20))
    rows = [Order(n, customer_email=n, batch_date=day) for n in "abc" for day in days]
    assert {
        row.segment for row in segment_customers(orders(spark, rows)).collect()
    } == {1}
    predictions = predict_repeat_purchases(orders(spark, rows)).collect()
    assert [0.5 <= row.probability < 1 for row in predictions] == [True] * 3


@pytest.mark.parametrize("n_customers", [1, 3])
def test_small_input_gets_one_segment_per_customer_ordered_by_spend(spark, n_customers):
    rows = [
        Order("a", amount=10.0**n, customer_email=str(n)) for n in range(n_customers)
    ]
    segments_df = segment_customers(orders(spark, rows)).select("customer", "segment")
    assert collect_rows(segments_df) == [(str(n), n + 1) for n in range(n_customers)]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_customer_label_does_not_leak_into_own_prediction(spark, small_dir):
    orders_df = read_table(spark, small_dir, "processed_orders")
    before = (
        predict_repeat_purchases(orders_df)
        .filter("ordered_again")
        .orderBy("customer")
        .first()
    )
    cutoff = orders_df.agg(F.max("batch_date")).first()[0] - timedelta(14)
    is_own_future_order = F.lower("customer_email").eqNullSafe(before.customer) & (
        orders_df.batch_date > cutoff
    )
    predictions_df = predict_repeat_purchases(orders_df.filter(~is_own_future_order))
    after = predictions_df.filter(predictions_df.customer == before.customer).first()
    assert not after.ordered_again
    assert after.probability == pytest.approx(before.probability, abs=1e-9)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_recommendation_candidates_per_task_are_bounded(
    spark, monkeypatch, broadcast_limit
):
    purchases = [
        Order(
            f"{customer}-{product}",
            product_id=str(product),
            customer_email=str(customer),
        )
        for customer in range(200)
        for product in range(10)
        if product != customer % 10
    ]
    first_rows_spy = Mock(wraps=recommendations.first_rows)
    monkeypatch.setattr(recommendations, "first_rows", first_rows_spy)
    monkeypatch.setattr(recommendations, "BROADCAST_ROW_LIMIT", broadcast_limit)
    # Each customer has nine purchases matching ten rules each, so ten customers reach the row limit.
    monkeypatch.setattr(lots, "MAX_LOT_ROWS", 900)
    result_df = recommendations.recommend_products(orders(spark, purchases))
    assert_same_rows(
        result_df.collect(),
        [(str(customer), 1, str(customer % 10)) for customer in range(200)],
    )
    scored_rows = (
        first_rows_spy.call_args.args[0]
        .select(F.spark_partition_id(), "group")
        .collect()
    )
    customers_per_partition = Counter(
        partition_id for partition_id, _ in set(scored_rows)
    )
    assert (
        customers_per_partition.total() == 200
        and max(customers_per_partition.values()) <= 20
    )


def test_injected_anomalies_are_detected_with_correct_cause(spark):
    rng = Random(3)

    def make_normal_order(number: int) -> Order:
        quantity = rng.choice([1, 1, 2, 3])
        order_ts = f"{MON}T{rng.randint(10, 19)}:00:00"
        return Order(
            f"{MON:%Y%m%d}-{number}",
            order_ts,
            quantity=quantity,
            amount=10.0 * quantity,
        )

    base = make_normal_order(0)._replace(quantity=1, amount=10.0)
    anomalies = {
        base._replace(unit_price=1000.0, amount=1000.0): "unit_price",
        base._replace(amount=13.0): "amount",
        base._replace(amount=nan): "amount",
        base._replace(quantity=500, amount=5000.0): "quantity",
        base._replace(product_name="LAMP"): "product_name",
        base._replace(order_ts=f"{MON}T03:00:00"): "order_hour",
        base._replace(batch_date=MON + timedelta(9)): "delivery_lag",
        base._replace(order_id="00000000-00000"): "order_id",
    }
    profile = fit_order_profile(orders(spark, map(make_normal_order, range(2000))))
    scored_rows = score_orders(
        orders(spark, [*anomalies, *map(make_normal_order, range(200))]), profile
    ).collect()
    detected_causes = [row.is_anomaly and row.main_cause for row in scored_rows]
    assert Counter(filter(None, detected_causes)) == Counter(anomalies.values())
