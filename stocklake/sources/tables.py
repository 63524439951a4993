"""Reading the bronze tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklake.schemas import BRONZE_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Bronze tables are read with their declared schema so that a column
    projection or filter applied later is pushed into the Parquet scan.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = BRONZE_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_snapshots")


def warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_overview")


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_product")


def sheet_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_exports")


def insert_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insert_requests")


def demand_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "demand_draws")
