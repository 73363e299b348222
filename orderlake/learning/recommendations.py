"""Product recommendations based on association rules mined from co-purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cooccurrence import count_cooccurrences, rank_items
from orderlake.operators.joins import BROADCAST_ROW_LIMIT
from orderlake.operators.lots import target_partition_count
from orderlake.operators.ranking import first_rows
from orderlake.reports.customers import customer_orders
from orderlake.workspace import materialize

MIN_CUSTOMERS = 3
MIN_CONFIDENCE = 0.1
# Smoothing pseudocount that keeps rarely sold products from yielding high-confidence rules.
PRIOR_BUYERS = 20
# Best-sellers co-occur with almost any product, so divide weights by buyer count to this power.
POPULARITY_DAMPING = 0.25
# Sentinel weight that excludes already purchased products. No sum of other weights can offset it.
VETO = -(2**62)


def recommend_products(
    history: DataFrame,
    n: int = 5,
    min_customers: int = MIN_CUSTOMERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the top ``n`` products that each customer has not bought yet.

    Products are ranked by the total weight of their matching rules, then by popularity. For a
    customer who bought ``k`` products, the top ``k + n`` best-sellers include at least ``n`` new
    ones, so the ranking is exact without scoring the full catalog for every customer.

    A rule requires at least ``min_customers`` buyers of both products (support), making up at
    least ``min_confidence`` of the antecedent's smoothed buyer count. Lower thresholds yield more
    but weaker rules.
    """
    purchases = (
        customer_orders(history)
        .filter(F.isnotnull("product_id"))
        .select(F.col("customer").alias("group"), F.col("product_id").alias("item"))
    )
    purchases = materialize(purchases.distinct(), "purchases")
    products = rank_items(purchases)
    rules = materialize(
        _mine_association_rules(purchases, products, min_customers, min_confidence),
        "rules",
    )

    # Each purchase adds one best-seller candidate; a customer's first also adds the top ``n``.
    best_sellers = F.sequence(
        F.when(F.col("last") > n, F.col("last")).otherwise(0), "last"
    )
    candidates = F.when(
        F.col("weight") == VETO, F.array_prepend(best_sellers, F.col("rank"))
    )
    scores = (
        _match_rules(purchases, products, rules)
        .withColumn("last", F.col("nth") + n - 1)
        .select("group", "weight", F.posexplode(candidates.otherwise(F.array("rank"))))
        .groupBy("group", F.col("col").alias("rank"))
        .agg(
            F.sum(F.when(F.col("pos") == 0, F.col("weight")).otherwise(0)).alias(
                "score"
            )
        )
        .filter(F.col("score") >= 0)
    )
    return (
        first_rows(scores, ["group"], [F.desc("score"), "rank"], n, "product_rank")
        .join(products, "rank")
        .select(
            F.col("group").alias("customer"),
            "product_rank",
            F.col("item").alias("product_id"),
        )
    )


def _match_rules(
    purchases: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Number each customer's purchases (``nth``) and join them to rules, partitioned by customer.

    The partition count is based on the join output, which is far larger than the purchases that
    Spark would otherwise use to size the scoring tasks.
    """
    rules_with_buyer_counts = rules.join(products.select("item", "groups"), "item")
    n_rules, n_matches = rules_with_buyer_counts.agg(
        F.count("*"), F.sum("groups")
    ).first()
    n_partitions = target_partition_count(purchases.sparkSession, n_matches or 0)
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("item"))
    numbered_purchases = purchases.repartition(n_partitions, "group").withColumn(
        "nth", row_number
    )
    if n_rules <= BROADCAST_ROW_LIMIT:
        return numbered_purchases.join(F.broadcast(rules), "item")
    return numbered_purchases.join(rules, "item").repartition(n_partitions, "group")


def _mine_association_rules(
    purchases: DataFrame, products: DataFrame, min_customers: int, min_confidence: float
) -> DataFrame:
    """Mine weighted rules from each antecedent ``item`` to its consequent's popularity ``rank``.

    Each item also gets a self-rule with the ``VETO`` weight. Weights are integers, so their sums
    are deterministic.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = F.col("together") / (F.col(f"groups_{antecedent}") + PRIOR_BUYERS)
        weight = confidence / F.col(f"groups_{consequent}") ** POPULARITY_DAMPING
        return F.struct(
            F.col(f"item_{antecedent}").alias("item"),
            F.col(f"item_{consequent}").alias("implied"),
            confidence.alias("confidence"),
            F.floor(weight * 1e9).alias("weight"),
        )

    return (
        count_cooccurrences(purchases, products, min_customers)
        .select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
        .filter(F.col("confidence") >= min_confidence)
        .join(products.withColumnRenamed("item", "implied"), "implied")
        .select("item", "rank", "weight")
        .unionByName(products.select("item", "rank", F.lit(VETO).alias("weight")))
    )
