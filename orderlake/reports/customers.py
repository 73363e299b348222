"""Customer reports. Each pre-aggregates to limit data skew from shared email addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents_or_zero, customer_address, money_sum, week_start
from orderlake.operators.calendar import max_date_subquery
from orderlake.operators.components import connected_components
from orderlake.operators.cooccurrence import count_cooccurrences, rank_items
from orderlake.operators.ranking import most_frequent, first_rows
from orderlake.operators.validation import EMAIL_PATTERN
from orderlake.workspace import materialize


def customer_orders(clean_orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null email and add the ``customer`` key."""
    return clean_orders.filter(F.isnotnull("customer_email")).withColumn(
        "customer", customer_address()
    )


def summarize_customers(clean_orders: DataFrame) -> DataFrame:
    """Return each customer's activity dates, order totals and most frequently ordered product."""
    days = F.col("days")
    return (
        customer_orders(clean_orders)
        .groupBy("customer", "product_id")
        .agg(
            F.count("*").alias("orders"),
            F.collect_set("batch_date").alias("days"),
            F.sum("quantity").alias("units"),
            money_sum(cents_or_zero("amount")).alias("spend"),
        )
        .groupBy("customer")
        .agg(
            F.sum("orders").alias("orders"),
            F.array_size(F.array_distinct(F.flatten(F.collect_set(days))))
            .cast("long")
            .alias("active_days"),
            F.min(F.array_min(days)).alias("first_date"),
            F.max(F.array_max(days)).alias("last_date"),
            F.sum("units").alias("units"),
            money_sum("spend").alias("spend"),
            most_frequent("product_id", "orders").alias("top_product_id"),
        )
    )


def compute_cohort_retention(clean_orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by their first active week."""
    active_weeks = (
        customer_orders(clean_orders)
        .groupBy("customer")
        .agg(F.collect_set(week_start("batch_date")).alias("weeks"))
    )
    activity = (
        active_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks")
        )
        .groupBy("cohort_week", F.col("col").alias("week"))
        .agg(F.count("*").alias("active"))
    )
    # Fill gaps by exploding each active week to include inactive weeks before the next active one.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    span_end = F.coalesce(F.date_sub("next_active", 1), max_date_subquery(clean_orders))
    active_customers = F.when(F.col("idle_weeks") == 0, F.col("active")).otherwise(0)
    return (
        activity.withColumn("cohort_size", F.first("active").over(cohort_window))
        .withColumn("next_active", F.lead("week").over(cohort_window))
        .withColumn("span", F.floor(F.datediff(span_end, "week") / 7))
        .withColumn("idle_weeks", F.explode(F.sequence(F.lit(0), "span")))
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7 + F.col("idle_weeks"))
            .cast("int")
            .alias("weeks_later"),
            "cohort_size",
            active_customers.alias("active_customers"),
            (active_customers / F.col("cohort_size")).alias("retention"),
        )
    )


def find_product_pairs(clean_orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in a basket (customer and batch date), with their lift."""
    basket_key = F.struct("customer", "batch_date")
    basket_items = (
        customer_orders(clean_orders)
        .filter(F.isnotnull("product_id"))
        .select(basket_key.alias("group"), F.col("product_id").alias("item"))
    )
    basket_items = materialize(basket_items.distinct(), "baskets")
    n_baskets = basket_items.select(F.count_distinct("group")).scalar()
    pairs = count_cooccurrences(
        basket_items, rank_items(basket_items), min_baskets
    ).toDF("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
    marginal_count_product = pairs.baskets_a.cast("double") * pairs.baskets_b
    return pairs.withColumn(
        "lift", pairs.baskets.cast("double") * n_baskets / marginal_count_product
    )


def cluster_linked_emails(raw_orders: DataFrame, max_emails: int = 3) -> DataFrame:
    """Group email addresses into connected components linked by shared order IDs.

    An order ID with more than ``max_emails`` addresses is a placeholder and creates no edges.
    """
    order_emails = raw_orders.filter(
        F.col("customer_email").rlike(EMAIL_PATTERN)
    ).select("order_id", customer_address().alias("address"))
    # Collect at most max_emails + 1 addresses per order, which is enough to detect placeholder IDs.
    multi_email_orders = (
        first_rows(
            order_emails.dropna().distinct(),
            ["order_id"],
            ["address"],
            max_emails + 1,
            "rank",
        )
        .groupBy("order_id")
        .agg(F.collect_list("address").alias("addresses"))
        .filter(F.size("addresses").between(2, max_emails))
    )
    min_email = F.array_min("addresses")
    edges = multi_email_orders.select(
        min_email, F.explode(F.array_remove("addresses", min_email))
    )
    components = connected_components(edges).withColumnRenamed("node", "address")
    return (
        order_emails.select("address")
        .distinct()
        .join(components, "address", "left")
        .select(
            "address",
            F.coalesce("least", "address").alias("customer_key"),
            F.coalesce("size", F.lit(1)).alias("n_addresses"),
        )
    )
