"""Test each query that has reference SQL against it, on typical, edge-case and empty inputs."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderlake.queries.index import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, data_fixture): pool.submit(
                compare, name, request.getfixturevalue(data_fixture)
            )
            for name, data_fixture in cases
        }
        pool.shutdown(cancel_futures=True)


def test_only_estimates_samples_file_counts_and_ml_models_lack_reference_sql():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == {
        "approx_amount_quantiles",
        "approx_heavy_customers",
        "approx_rolling_customers",
        "approx_store_orders",
        "customer_segments",
        "forecast_product_demand",
        "order_anomaly_scores",
        "partition_arrivals",
        "product_recommendations",
        "quarantine_review_sample",
        "repeat_purchase_model",
    }
