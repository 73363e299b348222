"""Builders for small test tables. All names and addresses are fictional."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orderlake.frames import create_local_df
from orderlake.schemas import (
    DAILY_ORDER_SCHEMA,
    RAW_ORDER_SCHEMA,
    SALES_SCHEMA,
    POS_SCHEMA,
    build_schema,
)

MON, TUE, WED, THU = (date(2026, 7, day) for day in (6, 7, 8, 9))

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

TABLE_SCHEMAS = {
    "raw_orders": RAW_ORDER_SCHEMA,
    "processed_orders": DAILY_ORDER_SCHEMA,
    "warehouse_sales": SALES_SCHEMA,
    "order_files": build_schema(
        file_id=LONG,
        batch_date=DateType(),
        file_name=TEXT,
        landed_at=TIME,
        header_line=TEXT,
    ),
    "order_file_lines": build_schema(line_id=LONG, file_id=LONG, line_text=TEXT),
    "store_orders": POS_SCHEMA,
    "product_catalog": build_schema(
        product_id=TEXT, product_name=TEXT, list_price=DOUBLE
    ),
    "run_requests": build_schema(run_id=LONG, run_date=DateType(), started_at=TIME),
}


class Order(NamedTuple):
    """An order row. Defaults to a valid order in Monday's partition."""

    order_id: str | None
    order_ts: str | None = f"{MON}T08:00:00"
    product_id: str | None = "P1"
    product_name: str | None = "Lamp"
    quantity: int | None = 1
    unit_price: float | None = 10.0
    amount: float | None = 10.0
    customer_email: str | None = "ada@example.com"
    batch_date: date = MON


class Sale(NamedTuple):
    """A sales line. Defaults to a Monday sale loaded the next morning."""

    order_id: str | None
    store_id: str | None = "S01"
    product_id: str | None = "P1"
    quantity: int | None = 1
    unit_price: float | None = 10.0
    order_ts: str | None = f"{MON}T08:00:00"
    processed_at: datetime = datetime(2026, 7, 7, 5)


def day_of_orders(day: date, num_valid: int, num_invalid: int = 0) -> list[Order]:
    """Build distinct orders for one day. The last ``num_invalid`` have a null amount."""
    amounts = [10.0] * num_valid + [None] * num_invalid
    return [
        Order(
            f"{day:%Y%m%d}-{index:05d}",
            f"{day}T08:00:00",
            amount=amount,
            batch_date=day,
        )
        for index, amount in enumerate(amounts)
    ]


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def orders(spark: SparkSession, rows: Iterable[Order]) -> DataFrame:
    return table(spark, "processed_orders", rows)


def sales(spark: SparkSession, rows: Iterable[Sale]) -> DataFrame:
    return table(spark, "warehouse_sales", rows)


def write_tables(folder: Path, **tables: Iterable[Sequence[object]]) -> str:
    """Write all tables as Parquet. Any table not passed in is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def get_file_mtimes(root: str) -> dict[Path, int]:
    """Map each file under ``root`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
