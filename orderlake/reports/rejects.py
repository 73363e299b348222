"""Data quality reports on rejected and accepted rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    line_amount_exact,
    round_to_cents,
    seconds_between,
    written_date,
)
from orderlake.operators.ranking import sample_groups
from orderlake.operators.validation import (
    REASON_COLUMN,
    Rule,
    Rules,
    is_accepted,
    order_rules,
    rejected_rows,
    tag_rejects,
)
from orderlake.schemas import ORDER_COLUMNS
from orderlake.workspace import materialize


def count_rejects_by_rule(raw_df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Count, per day, the rows that fail each rule and the rows that fail only that rule."""
    rules = order_rules() if rules is None else rules
    rule_metrics = [
        F.struct(
            F.lit(rule.reason).alias("rule_name"),
            F.count_if(rule.violated).alias("failures"),
            F.count_if(F.col(REASON_COLUMN) == rule.reason).alias("sole_failures"),
            (F.count_if(rule.violated) / F.count("*")).alias("failure_rate"),
        )
        for rule in rules
    ]
    daily_df = (
        tag_rejects(raw_df, rules)
        .groupBy("batch_date")
        .agg(F.array(*rule_metrics).alias("rules"))
    )
    return daily_df.select("batch_date", F.inline("rules"))


def find_reject_recoveries(tagged_df: DataFrame) -> DataFrame:
    """Report whether a valid row arrived for each rejected order ID, and the time to recovery."""
    landed_at = F.col("landed_at")
    is_recovered = F.col("first_accepted_at") > F.col("first_rejected_at")
    status = (
        F.when(F.isnull("first_accepted_at"), "never_accepted")
        .when(is_recovered, "recovered")
        .otherwise("already_accepted")
    )
    wait_seconds = seconds_between("first_rejected_at", "first_accepted_at").cast(
        "long"
    )
    return (
        tagged_df.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count_if(~is_accepted()).alias("rejected_rows"),
            F.min(F.when(~is_accepted(), landed_at)).alias("first_rejected_at"),
            F.min(F.when(is_accepted(), landed_at)).alias("first_accepted_at"),
        )
        .filter(F.col("rejected_rows") > 0)
        .withColumns(
            {"status": status, "wait_seconds": F.when(is_recovered, wait_seconds)}
        )
    )


def sample_rejects(
    rejected_df: DataFrame, rows_per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejects per day and reason, with group sizes."""
    keys = ["batch_date", REASON_COLUMN]
    # Rejects are a small fraction of the feed, so materializing is cheaper than recomputing them.
    rejected_df = materialize(rejected_df.select(*keys, *ORDER_COLUMNS), "rejects")
    group_sizes_df = rejected_df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    sample_df = sample_groups(rejected_df, keys, rows_per_group, seed, "pick_no")
    return sample_df.join(group_sizes_df, keys).select(
        *keys, "pick_no", "group_rows", *ORDER_COLUMNS
    )


def audit_rules() -> list[Rule]:
    """Return the non-blocking data quality rules, which require the product's ``catalog_name``."""
    price = round_to_cents("unit_price")
    amount = round_to_cents("amount")
    diff_cents = F.abs(amount - line_amount_exact("quantity", "unit_price")) * 100
    in_catalog = F.isnotnull("catalog_name")
    return [
        Rule("bad order_ts", written_date("order_ts").isNull()),
        Rule("bad unit_price", F.coalesce(price <= 0, F.lit(True))),
        Rule("unusable amount", amount.isNull()),
        Rule("amount mismatch", diff_cents > 1),
        Rule("unknown product", ~in_catalog),
        Rule(
            "name mismatch", in_catalog & ~F.equal_null("product_name", "catalog_name")
        ),
    ]


def audit_orders(clean_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return clean orders that fail any of the :func:`audit_rules`, with their ``issues``."""
    names_df = catalog_df.select(
        "product_id", F.col("product_name").alias("catalog_name")
    )
    flagged_df = rejected_rows(
        tag_rejects(clean_df.join(names_df, "product_id", "left"), audit_rules())
    )
    return flagged_df.select(
        "batch_date", "order_id", F.col(REASON_COLUMN).alias("issues")
    )
