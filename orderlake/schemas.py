"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(*column) for column in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


def with_date_fields(schema: StructType, *names: str) -> StructType:
    return extend_schema(schema, **dict.fromkeys(names, DateType()))


PRICE_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(31, 2)

# Columns of the shop's order files, in source order.
ORDER_SCHEMA = build_schema(
    order_id=StringType(),
    order_ts=StringType(),
    product_id=StringType(),
    product_name=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    amount=DoubleType(),
    customer_email=StringType(),
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)

# Orders with their partition date. The raw schema also has the file's arrival time.
DAILY_ORDER_SCHEMA = with_date_fields(ORDER_SCHEMA, "batch_date")
RAW_ORDER_SCHEMA = extend_schema(DAILY_ORDER_SCHEMA, landed_at=TimestampNTZType())

# Warehouse sales: one row per order line.
SALES_SCHEMA = build_schema(
    order_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    order_ts=StringType(),
    processed_at=TimestampNTZType(),
)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)

# Point-of-sale lines, in the legacy schema used by the physical stores.
POS_SCHEMA = build_schema(
    order_id=StringType(),
    store_id=LongType(),
    product_id=LongType(),
    quantity=LongType(),
    unit_price=DoubleType(),
    ordered_at=TimestampNTZType(),
)

# Sales metrics: one row per store and day.
MART_SCHEMA = build_schema(
    order_date=DateType(),
    store_id=StringType(),
    orders=LongType(),
    units_sold=LongType(),
    revenue=TOTAL_TYPE,
)
MART_KEYS = ("order_date", "store_id")
