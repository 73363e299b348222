"""Declarative row rules, and the split of rows into accepted and rejected ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "reject_reason"
REASON_SEPARATOR = "; "

# What counts as an email address: something, an at sign, and a domain with a dot in it.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


class Rule(NamedTuple):
    """A row breaks the rule where ``violated`` is true. Null counts as not violated."""

    reason: str
    violated: Column


Rules = Sequence[Rule]


def rule_missing_key(column: str = "order_id") -> Rule:
    return Rule(f"missing {column}", F.isnull(column))


def rule_bad_amount(column: str = "amount") -> Rule:
    """Null or not positive. NaN sorts above all numbers, so it passes."""
    return Rule("bad amount", _is_null_or_non_positive(column))


def rule_bad_quantity(column: str = "quantity") -> Rule:
    return Rule("bad quantity", _is_null_or_non_positive(column))


def rule_invalid_email(column: str = "customer_email") -> Rule:
    """A malformed address. Orders without any address are allowed."""
    return Rule("invalid email", ~F.col(column).rlike(EMAIL_PATTERN))


def order_rules() -> list[Rule]:
    """The rules that every order must pass, in the order in which reasons are listed."""
    return [
        rule_missing_key(),
        rule_bad_amount(),
        rule_bad_quantity(),
        rule_invalid_email(),
    ]


def build_reject_reason(rules: Rules | None = None) -> Column:
    """The reasons of all rules that a row breaks, joined; empty text if it breaks none."""
    rules = order_rules() if rules is None else rules
    return F.concat_ws(
        REASON_SEPARATOR, *(F.when(rule.violated, rule.reason) for rule in rules)
    )


def tag_rejects(rows: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add ``reject_reason``, by default from :func:`order_rules`."""
    return rows.withColumn(REASON_COLUMN, build_reject_reason(rules))


def is_accepted() -> Column:
    """Whether a tagged row breaks no rule."""
    return F.col(REASON_COLUMN) == ""


def accepted_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(is_accepted()).drop(REASON_COLUMN)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(~is_accepted())


def _is_null_or_non_positive(column: str) -> Column:
    return F.coalesce(F.col(column) <= 0, F.lit(True))
