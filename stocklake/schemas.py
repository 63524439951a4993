"""Schemas of the bronze tables and of the silver and gold outputs."""

from pyspark.sql import types as T

WAREHOUSE_OVERVIEW = T.StructType([
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("update_time", T.TimestampType()),
])

WAREHOUSE_PRODUCT = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("inventory_quantity", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
])

#: Stock rows with the export file each came from.
SHEET_HISTORY = T.StructType([T.StructField("file_name", T.StringType()), *WAREHOUSE_PRODUCT.fields])

STOCK_SNAPSHOTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("inventory_quantity", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

SHEET_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

INSERT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DEMAND_DRAWS = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("demand", T.LongType()),
    T.StructField("drawn_at", T.TimestampType()),
])

BRONZE_TABLES = {
    "warehouse_overview": WAREHOUSE_OVERVIEW,
    "warehouse_product": WAREHOUSE_PRODUCT,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "sheet_exports": SHEET_EXPORTS,
    "insert_requests": INSERT_REQUESTS,
    "demand_draws": DEMAND_DRAWS,
}

#: Rows of current stock by version; load_id names the load that wrote them.
STOCK_VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("sku", T.StringType()),
    T.StructField("inventory_quantity", T.LongType()),
    T.StructField("load_id", T.StringType()),
])

STOCK_VERSION_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("load_id", T.StringType()),
])

WAREHOUSE_PERIODS = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

# Silver monthly stock report: one row per warehouse row x matching stock row.
MONTHLY_STOCK = T.StructType([
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("inventory_quantity", T.LongType()),
    T.StructField("reporting_month", T.TimestampType()),
])

# Silver movement table: one row per reading with its predecessor and flags.
STOCK_MOVEMENTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("inventory_quantity", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
    T.StructField("prev_quantity", T.LongType()),
    T.StructField("prev_update_time", T.TimestampType()),
    T.StructField("out_of_stock_flag", T.BooleanType()),
    T.StructField("product_delta", T.LongType()),
    T.StructField("restock_flag", T.BooleanType()),
])

MOVEMENT_COLUMNS = [f.name for f in STOCK_MOVEMENTS.fields]
MONTHLY_STOCK_COLUMNS = [f.name for f in MONTHLY_STOCK.fields]
