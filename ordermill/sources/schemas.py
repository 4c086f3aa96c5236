"""Table schemas and key columns."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


ORDERS = _build_schema(
    id=LongType(),
    customer_id=LongType(),
    order_date=DateType(),
    amount=DoubleType(),
    city=StringType(),
)

INCOMING_ORDERS = _build_schema(
    *ORDERS, row_id=LongType(), delivery_no=IntegerType(), arrived_at=TimestampNTZType()
)

FILE_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

GOLD = _build_schema(
    customer_id=LongType(),
    city=StringType(),
    total_orders=LongType(),
    total_spent=DoubleType(),
    avg_order_value=DoubleType(),
    last_order_date=DateType(),
    days_since_last_order=IntegerType(),
    customer_segment=StringType(),
    city_rank=IntegerType(),
    overall_rank=IntegerType(),
)

API_REQUESTS = _build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    endpoint=StringType(),
    city=StringType(),
    page_limit=IntegerType(),
    page_offset=IntegerType(),
    cluster_label=StringType(),
    customer_id=LongType(),
)

QUESTIONS = _build_schema(question_id=LongType(), question=StringType())

SEGMENT_MODELS = _build_schema(
    model_version=LongType(),
    registered_at=TimestampNTZType(),
    feature_means=ArrayType(DoubleType()),
    feature_scales=ArrayType(DoubleType()),
    centres=ArrayType(ArrayType(DoubleType())),
)

ORDER_COLUMNS = tuple(ORDERS.names)

# Deduplication key: orders that match on these columns are the same purchase, regardless of id.
PURCHASE_KEY = ("customer_id", "order_date", "amount")

# Gold has one row per customer and city.
CUSTOMER_KEY = ("customer_id", "city")
