"""Test validation rules, deduplication and daily counts. All orders are synthetic."""

from math import inf, nan
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake import Rule, order_rules
from orderlake.operators.validation import accepted_rows, rejected_rows, tag_rejects
from tests.builders import MON, TUE, Order, orders

any_order = st.builds(
    Order,
    order_id=st.sampled_from(["a", "A", "a ", None]),
    order_ts=st.sampled_from(["1", "2", None]),
    product_id=st.just("P1"),
    product_name=st.sampled_from(["Lamp", None]),
    quantity=st.sampled_from([1, 2, 0]),
    unit_price=st.sampled_from([1.0, inf, nan, None]),
    amount=st.sampled_from([1.0, nan, None]),
    customer_email=st.sampled_from(["a@example.com", "nobody", None]),
    batch_date=st.sampled_from([MON, TUE]),
)


def get_reject_reasons(spark, rows: list[Order], rules=None) -> list[str]:
    return [
        row.reject_reason for row in tag_rejects(orders(spark, rows), rules).collect()
    ]


def test_reject_reason_lists_failed_rules_in_order(spark):
    cases = {
        Order(None): "missing order_id",
        Order("a", amount=None): "bad amount",
        Order("a", amount=0.0): "bad amount",
        Order("a", amount=-inf): "bad amount",
        Order("a", quantity=None): "bad quantity",
        Order("a", quantity=0): "bad quantity",
        Order("a", customer_email=""): "invalid email",
        Order("a", customer_email="a@example"): "invalid email",
        Order("a", customer_email="a@example.com "): "invalid email",
        Order("a", customer_email="a@b@example.com"): "invalid email",
        Order("a", customer_email="a@example.com\n\n"): "invalid email",
        Order(None, amount=-1.0, quantity=-2, customer_email="nobody"): (
            "missing order_id; bad amount; bad quantity; invalid email"
        ),
    }
    assert get_reject_reasons(spark, list(cases)) == list(cases.values())


def test_values_not_covered_by_rules_are_accepted(spark):
    rows = [
        Order(""),
        Order("a", amount=nan),
        Order("a", amount=inf),
        Order("a", customer_email=None),
        Order("a", customer_email="a@example.com\n"),
        Order(
            "a", order_ts="soon", product_id=None, product_name=None, unit_price=-1.0
        ),
    ]
    assert set(get_reject_reasons(spark, rows)) == {""}


def test_callers_can_add_rules(spark):
    rules = [*order_rules(), Rule("bulk order", F.col("quantity") > 100)]
    rows = [Order("a", quantity=101, amount=0.0), Order("b", quantity=None)]
    assert get_reject_reasons(spark, rows, rules) == [
        "bad amount; bulk order",
        "bad quantity",
    ]
