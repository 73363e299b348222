"""OrderLake is a Spark pipeline that turns daily order files into tested sales tables."""

import logging

from orderlake.errors import CheckFailed, OrderLakeError
from orderlake.layout import Layout
from orderlake.operators.validation import Rule, order_rules

__all__ = [
    "CheckFailed",
    "Layout",
    "OrderLakeError",
    "Rule",
    "order_rules",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
