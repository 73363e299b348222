"""Test reports against hand-calculated results on small inputs, focusing on boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, log, nan

import pytest

from orderlake.queries import customers, feed_quality, landing, marts, products
from orderlake.queries import reconciliation as differences
from tests.builders import MON, THU, TUE, WED, Order, Sale, write_tables
from tests.compare import assert_same_rows

LANDED_AT = datetime(2026, 7, 7, 3)
ONE_MICROSECOND = timedelta(microseconds=1)
CATALOG = [("P1", "Lamp", 10.0)]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that checks a query's result on the given tables; all others are empty."""

    def assert_query_result(query, expected: list[tuple], **tables) -> None:
        assert_same_rows(
            query(spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


def raw(*orders: Order, at: datetime = LANDED_AT) -> list[tuple]:
    return [(*order, at) for order in orders]


def day(offset: int) -> date:
    return MON + timedelta(offset)


def test_schema_inference_selects_narrowest_compatible_type(expect):
    lines = [
        '2147483647,2147483648,1,2026-07-06,5,5,,"a,b"',
        "-1,1,NaN,2026-07-06 08:00,5d, 5",
    ]
    data_types = ["int", "bigint", "double", "timestamp", "string", "string"]
    expected = [(7, n, 2, data_type) for n, data_type in enumerate(data_types, 1)]
    expected += [(7, 7, 0, "empty"), (7, 8, 1, "string")]
    rows = [(n, 7, line) for n, line in enumerate(lines)]
    expect(landing.infer_file_schemas, expected, order_file_lines=rows)


def test_preview_sorts_by_bytes_with_nan_then_null_last(expect):
    leading_orders = [
        Order("B"),
        *(Order("a", unit_price=price) for price in (inf, nan, None)),
    ]
    rows = raw(*leading_orders, *[Order(None)] * 30)
    expected = [(number, *row) for number, row in enumerate(rows[:20], 1)]
    expect(landing.preview_orders, expected, raw_orders=reversed(rows))


def test_volume_baseline_requires_seven_days_and_has_inclusive_bounds(expect):
    counts = [4, 4, 4, 0, 4, 4, 4, 2, 8, 1, 9]
    rows = [
        Order("a", batch_date=day(n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = [
        (day(n), counts[n], None, "missing" if n == 3 else "no_baseline")
        for n in range(7)
    ]
    statuses = enumerate(["normal", "normal", "low", "high"], 7)
    expected += [(day(n), counts[n], 4.0, status) for n, status in statuses]
    expect(feed_quality.daily_volume_anomalies, expected, raw_orders=raw(*rows))


def test_column_profile_distinguishes_null_from_empty_string_and_nan(expect):
    rows = raw(
        Order("a", None, "", "é😀", 1, 0.0, nan, None),
        Order("A", None, None, "é😀", 3, -0.0, nan, None),
    )
    expected = [
        ("order_id", 0, 2, 1, None, None, 1),
        ("order_ts", 2, 0, 0, None, None, None),
        ("product_id", 1, 1, 1, None, None, 0),
        ("product_name", 0, 1, 2, None, None, 2),
        ("quantity", 0, 2, 1, 1.0, 3.0, None),
        ("unit_price", 0, 1, 2, 0.0, 0.0, None),
        ("amount", 0, 1, 2, None, None, None),
        ("customer_email", 2, 0, 0, None, None, None),
    ]
    expect(
        feed_quality.daily_column_profile,
        [(MON, *row) for row in expected],
        raw_orders=rows,
    )


def test_arrival_lag_uses_order_date_without_timezone_conversion(expect):
    timestamps = [
        "2026-07-06T23:59:00-12:00",
        "2026-07-07",
        "2026-07-01",
        "2026-02-30",
        None,
    ]
    expected = [
        (MON, 0, 1, 0.2),
        (MON, -1, 1, 0.2),
        (MON, 5, 1, 0.2),
        (MON, None, 2, 0.4),
    ]
    rows = raw(*(Order("a", ts) for ts in timestamps))
    expect(feed_quality.late_order_profile, expected, raw_orders=rows)


def test_sequence_gaps_start_at_zero_and_ignore_whitespace_padded_ids(expect):
    numbers = ["00002", "000002", "00003", "00004 ", "00007"]
    rows = raw(
        *(Order(f"20260706-{number}") for number in numbers), Order("20260707-00000")
    )
    expected = [("20260706", 0, 1, 2), ("20260706", 4, 6, 3)]
    expect(feed_quality.order_sequence_gaps, expected, raw_orders=rows)


def test_reject_breakdown_counts_row_under_each_failed_rule(expect):
    rows = raw(
        Order(None, amount=0.0),
        Order("a", amount=None),
        Order("b", amount=nan),
        Order(""),
    )
    expected = [
        (MON, "missing order_id", 1, 0, 0.25),
        (MON, "bad amount", 2, 1, 0.5),
        (MON, "bad quantity", 0, 0, 0.0),
        (MON, "invalid email", 0, 0, 0.0),
    ]
    expect(feed_quality.reject_reason_breakdown, expected, raw_orders=rows)


def test_quarantine_recovery_requires_later_valid_record(expect):
    recovered_at = LANDED_AT + timedelta(seconds=2) - ONE_MICROSECOND
    rows = raw(*(Order(order_id, quantity=0) for order_id in "aabc"), Order("b"))
    rows += raw(Order("a"), at=recovered_at)
    expected = [
        ("a", 2, LANDED_AT, recovered_at, "recovered", 1),
        ("b", 1, LANDED_AT, LANDED_AT, "already_accepted", None),
        ("c", 1, LANDED_AT, None, "never_accepted", None),
    ]
    expect(feed_quality.quarantine_recovery, expected, raw_orders=rows)


def test_audit_tolerates_one_cent_amount_difference(expect):
    rows = [
        Order("a", amount=10.01),
        Order("b", product_name="lamp", amount=10.02),
        Order("c", "soon", "p1", unit_price=0.004, amount=inf),
    ]
    expected = [
        (MON, "b", "amount mismatch; name mismatch"),
        (MON, "c", "bad order_ts; bad unit_price; unusable amount; unknown product"),
    ]
    tables = {"processed_orders": rows, "product_catalog": CATALOG}
    expect(feed_quality.extended_rule_audit, expected, **tables)


def test_duplicates_conflict_on_null_vs_value_but_not_nan_vs_nan(expect):
    rows = [
        Order("a"),
        Order("a"),
        Order("a", None, quantity=2),
        Order("a", amount=None),
    ]
    rows += [Order("b", amount=nan)] * 2 + [Order("b", batch_date=TUE)]
    expected = [(MON, "a", 3, 2, "order_ts,quantity")]
    expect(differences.duplicate_conflicts, expected, raw_orders=raw(*rows))


def test_cross_day_repeats_exclude_first_day_from_duplicate_totals(expect):
    rows = [
        Order("a", quantity=9),
        Order("a", quantity=2, amount=1.005, batch_date=TUE),
        Order("a", amount=inf, batch_date=THU),
        Order("b"),
    ]
    expected = [("a", 3, MON, THU, 3, Decimal("1.01"))]
    expect(differences.cross_day_repeats, expected, processed_orders=rows)


def test_suspected_double_orders_use_inclusive_300_second_window(expect):
    rows = [
        Order("a", f"{MON}T08:00:00"),
        Order("b", f"{MON}T08:05:00", customer_email="ADA@example.com"),
        Order("c", f"{MON}T08:10:00.000001"),
        Order("c", f"{MON}T08:10:01", batch_date=TUE),
        Order("d", f"{MON}T08:10:02", quantity=2),
    ]
    expected = [(MON, "b", "ada@example.com", "P1", "a", 300.0)]
    expect(differences.suspected_double_orders, expected, processed_orders=rows)


def test_lake_and_warehouse_are_compared_as_multisets(expect):
    lake_rows = [
        Order("same", unit_price=nan),
        Order("lake"),
        Order("twice"),
        Order("other"),
    ]
    warehouse_rows = [
        Sale("same", unit_price=nan),
        Sale("stored"),
        Sale("other", quantity=2),
        Sale(None),
    ]
    expected = [
        ("lake", 1, 0, "lake_only"),
        ("stored", 0, 1, "warehouse_only"),
        ("twice", 1, 2, "count_differs"),
        ("other", 1, 1, "values_differ"),
    ]
    tables = {
        "processed_orders": lake_rows,
        "warehouse_sales": warehouse_rows + [Sale("twice")] * 2,
    }
    expect(differences.reconcile_lake_warehouse, expected, **tables)


def test_revenue_bridge_reconciles_to_the_cent(expect):
    valid_order = Order("a", quantity=3, unit_price=1.005, amount=3.01)
    rows = raw(
        valid_order,
        valid_order._replace(quantity=4, amount=4.02),
        Order("b", amount=-1.0),
    )
    amounts = map(Decimal, ["6.03", "-1.00", "4.02", "3.01", "0.02", "3.03"])
    expect(differences.revenue_bridge, [(MON, *amounts)], raw_orders=rows)


def test_reloaded_order_restates_all_metrics_except_order_count(expect):
    first_load_ts = Sale("").processed_at
    second_load_ts = datetime(2026, 7, 9, 5)
    rows = [Sale("a", unit_price=None), Sale("b", None)]
    rows += [
        Sale(order_id, processed_at=second_load_ts) for order_id in ("a", "c", None)
    ]
    expected = [
        (MON, "S01", first_load_ts, 1, 1, 1, None),
        (MON, "S01", second_load_ts, 2, 2, 4, 30),
    ]
    expect(differences.mart_restatements, expected, warehouse_sales=rows)


def test_rounding_gap_reports_difference_between_early_and_late_rounding(expect):
    rows = [
        Sale("a", quantity=3, unit_price=1.005),
        Sale("b"),
        Sale("c", unit_price=1e8),
    ]
    expected = [("P1", 2, 1, Decimal("13.03"), Decimal("13.01"), Decimal("0.02"))]
    expect(differences.money_rounding_gap, expected, warehouse_sales=rows)


def test_price_history_breaks_ties_by_lower_price_and_starts_new_period_on_revert(
    expect,
):
    prices = [
        (0, 9.0),
        (0, 8.0),
        (3, 8.0),
        (4, 8.0),
        (4, 9.0),
        (4, 9.0),
        (5, 7.995),
        (6, 0.0),
    ]
    rows = [
        Order(str(n), unit_price=p, batch_date=day(d))
        for n, (d, p) in enumerate(prices)
    ]
    expected = [
        ("P1", MON, day(4), 8, 2),
        ("P1", day(4), day(5), 9, 1),
        ("P1", day(5), None, 8, 1),
    ]
    expect(products.price_history, expected, processed_orders=rows)


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(expect):
    observations = [(1.0, 64), (2.0, 16), (4.0, 4), (8.0, 1), (1.0, 64)]
    rows = [
        Order("a", quantity=units, unit_price=price, batch_date=day(n))
        for n, (price, units) in enumerate(observations)
    ]
    rows += [row._replace(order_id="b", product_id="four days") for row in rows[:4]]
    expect(products.price_elasticity, [("P1", 5, -2.0, log(64))], processed_orders=rows)


def test_revenue_trend_uses_seven_calendar_day_and_month_to_date_windows(expect):
    prices = {date(2026, 6, 29): 1.0, date(2026, 6, 30): 2.0, MON: 4.0, WED: None}
    rows = [
        Sale("a", unit_price=price, order_ts=str(order_date))
        for order_date, price in prices.items()
    ]
    metrics = [(1, 1, 1, None), (2, 3, 3, None), (4, 6, 4, 1), (0, 4, 4, None)]
    expected = [
        ("S01", order_date, *row)
        for order_date, row in zip(prices, metrics, strict=True)
    ]
    expect(marts.store_revenue_trend, expected, warehouse_sales=rows)


def test_rollup_counts_distinct_orders_and_separates_null_groups_from_subtotals(expect):
    july = date(2026, 7, 1)
    rows = [
        Sale("a"),
        Sale("a"),
        Sale("a", None),
        Sale("a", order_ts=None),
        Sale(None, None),
    ]
    expected = [
        ("month_store", july, "S01", 1, 2, 20),
        ("month_store", july, None, 1, 2, 20),
        ("month_store", None, "S01", 1, 1, 10),
        ("month", july, None, 1, 4, 40),
        ("month", None, None, 1, 1, 10),
        ("store", None, "S01", 1, 3, 30),
        ("store", None, None, 1, 2, 20),
        ("all", None, None, 1, 5, 50),
    ]
    expect(marts.sales_rollup, expected, warehouse_sales=rows)


def test_top_products_break_ties_by_id_within_weeks_starting_monday(expect):
    rows = [Sale("a", product_id=f"P{n}", order_ts=str(day(n))) for n in range(1, 8)]
    expected = [
        (MON, "S01", n, f"P{n}", "Lamp" if n == 1 else None, 1, 10) for n in range(1, 6)
    ]
    expected.append((day(7), "S01", 1, "P7", None, 1, 10))
    expect(
        marts.top_products_per_store,
        expected,
        warehouse_sales=rows,
        product_catalog=CATALOG,
    )


def test_favourite_product_ignores_nulls_and_breaks_ties_by_lowest_id(expect):
    rows = [
        Order("a", product_id="P2", customer_email="Ada@example.com"),
        Order("b", amount=nan),
        Order("c", product_id=None, batch_date=WED),
        Order("d", product_id=None),
        Order("e", customer_email=None),
    ]
    expected = [("ada@example.com", 4, 2, MON, WED, 4, 30, "P1")]
    expect(customers.customer_order_summary, expected, processed_orders=rows)


def test_cohort_retention_includes_every_week_through_latest_batch(expect):
    purchases = [("a@x.y", 0), ("b@x.y", 6), ("a@x.y", 14), ("A@x.y", 15), (None, 21)]
    rows = [
        Order("a", customer_email=email, batch_date=day(n)) for email, n in purchases
    ]
    expected = [
        (MON, week, 2, active, active / 2) for week, active in enumerate([2, 0, 1, 0])
    ]
    expect(customers.customer_cohort_retention, expected, processed_orders=rows)


def test_product_pairs_require_two_baskets_and_lift_uses_all_baskets(expect):
    baskets = ["AAB", "ABC", "A", "C"]
    rows = [
        Order(str(position), product_id=product, batch_date=day(n))
        for n, basket in enumerate(baskets)
        for position, product in enumerate(basket)
    ]
    expect(
        customers.products_bought_together,
        [("A", "B", 2, 3, 2, 4 / 3)],
        processed_orders=rows,
    )


def test_email_linking_ignores_orders_with_more_than_three_addresses(expect):
    users_by_order = {"1": "abc", "2": "Cd", "placeholder": "defg", None: "ag"}
    rows = [
        Order(key, customer_email=f"{name}@x.y")
        for key in users_by_order
        for name in users_by_order[key]
    ]
    expected = [(f"{name}@x.y", "a@x.y", 4) for name in "abcd"]
    expected += [(f"{name}@x.y", f"{name}@x.y", 1) for name in "efg"]
    expect(customers.link_customer_emails, expected, raw_orders=raw(*rows))
