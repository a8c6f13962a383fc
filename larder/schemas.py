"""Declared table schemas of the shop database.

Money is DECIMAL(18,2) per order and DECIMAL(28,2) for sums, so totals do not
depend on how the rows are partitioned.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
])

CUSTOMER_DATA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("total_orders", T.IntegerType()),
    T.StructField("total_revenue", T.DecimalType(28, 2)),
    T.StructField("repeat_customer", T.IntegerType()),
])

TYPED_ORDER_ROWS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])

TYPED_CUSTOMER_ROWS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
])

# The schema the shop database declares (the DDL), as text, per table and column.
DECLARED_COLUMNS = [
    ("customers", "customer_id", "BIGINT"),
    ("customers", "customer_name", "VARCHAR(255)"),
    ("orders", "order_id", "BIGINT"),
    ("orders", "customer_id", "BIGINT"),
    ("orders", "total_amount", "DECIMAL(10,2)"),
    ("orders", "order_date", "DATETIME"),
]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def conform(df, schema: T.StructType):
    """Select and cast the columns of ``schema`` by name, in its order."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
