"""Hosted entry point for sheet loads, triggered by any event.

The handler ignores its argument, loads the newest warehouse export and
then the newest passing product export, each replacing its bronze table on
its own (a failure of the second leaves the first in place).  The load
stamp is added only when the parsed sheet has no ``update_time`` column,
as the capture instant truncated to whole seconds, stored as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.plans.pipelines import Layers
from stocklake.session import use_utc
from stocklake.sinks import catalog
from stocklake.schemas import WAREHOUSE_OVERVIEW, WAREHOUSE_PRODUCT
from stocklake.sources import sheets, tables


def stamp_if_missing(df: DataFrame, instant: Column) -> DataFrame:
    """Add update_time (whole seconds) only when the column is absent; null cells stay null."""
    if "update_time" in df.columns:
        return df.withColumn("update_time", F.col("update_time").cast("timestamp"))
    return df.withColumn("update_time", F.date_trunc("second", instant))


def handle(event, spark: SparkSession, exports: DataFrame, layers: Layers) -> list[catalog.LoadReport]:
    """Replace both bronze sheet tables from the newest exports; ``event`` is ignored."""
    del event
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    reports = []
    wh_table = catalog.create_table(spark, f"{layers.bronze}.warehouse_overview", WAREHOUSE_OVERVIEW)
    wh = stamp_if_missing(sheets.newest_warehouse_rows(exports).drop("file_name", "line_number"), F.col("captured_at"))
    reports.append(catalog.load_overwrite(wh.select(*WAREHOUSE_OVERVIEW.fieldNames()), wh_table))

    prod_table = catalog.create_table(spark, f"{layers.bronze}.warehouse_product", WAREHOUSE_PRODUCT)
    passing = sheets.passing_files(exports)
    if passing.isEmpty():
        raise RuntimeError("no product export passes validation; bronze current stock is unchanged")
    newest = sheets.newest_file(sheets.parse_exports(exports), passing)
    rows = stamp_if_missing(
        newest.select("sku", F.col("inventory_quantity").cast("bigint").alias("inventory_quantity"), "captured_at"),
        F.col("captured_at"),
    )
    reports.append(catalog.load_overwrite(rows.select(*WAREHOUSE_PRODUCT.fieldNames()), prod_table))
    return reports


def hosted_sheet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the handler against a fresh bronze namespace and return bronze current stock."""
    layers = Layers.fresh()
    handle({"trigger": "any"}, spark, tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.bronze}.warehouse_product")
