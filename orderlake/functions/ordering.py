"""The canonical sort order that all jobs use to break ties between rows: ascending, nulls last."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy``."""
    return [F.asc_nulls_last(name) for name in columns]


def sort_key(columns: Iterable[str]) -> Column:
    """Build a struct that sorts ascending, nulls last, and exposes each column by name."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def first_row(columns: Iterable[str]) -> Column:
    """Aggregate each group to a struct holding its first row in sort order."""
    return F.min(sort_key(columns))


def hash_first(keys: Sequence[str]) -> list[Column]:
    """Prepend a hash to ``keys`` to speed up sorting without changing the grouping.

    Spark resolves most comparisons using an eight-byte prefix of the first key. Dates and order
    IDs share that prefix across a whole day's rows; their hashes do not.
    """
    return [F.xxhash64(*keys), *map(F.col, keys)]
