"""The layered pipeline: sheets -> bronze -> silver -> gold.

Bronze tables hold loads as delivered, silver tables hold derived rows,
and gold holds views for reporting.  Namespace names are parameters; every
job creates what it needs if absent and returns a report of what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stocklake.operators.cleaning import checked_readings, merged_readings
from stocklake.operators.warehouse import current_stock_rows, monthly_stock
from stocklake.plans import upserts
from stocklake.schemas import (
    MONTHLY_STOCK_COLUMNS,
    MOVEMENT_COLUMNS,
    SHEET_HISTORY,
    STOCK_SNAPSHOTS,
    WAREHOUSE_OVERVIEW,
    WAREHOUSE_PRODUCT,
)
from stocklake.session import fresh_name, use_utc
from stocklake.sinks import catalog
from stocklake.sources import sheets, tables


@dataclass(frozen=True)
class Layers:
    """Namespace names of the three layers."""

    bronze: str = "bronze_warehouse"
    silver: str = "silver_warehouse"
    gold: str = "gold_warehouse"

    @classmethod
    def fresh(cls) -> "Layers":
        """Namespaces no earlier run has used (one set per run of a report)."""
        return cls(fresh_name("bronze_warehouse"), fresh_name("silver_warehouse"), fresh_name("gold_warehouse"))


MONTHLY_KEYS = ["warehouse_id", "product_id", "reporting_month"]


def publish_monthly_stock(warehouses: DataFrame, stock: DataFrame, layers: Layers) -> catalog.LoadReport:
    """Monthly run: join warehouses to stock, append to silver, publish the gold view.

    A rerun over the same inputs adds no rows: rows whose
    (warehouse_id, product_id, reporting_month) is already stored are skipped.
    """
    spark = warehouses.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.silver)
    catalog.create_namespace(spark, layers.gold)
    silver = f"{layers.silver}.warehouse_product_overview"
    report = catalog.refresh_append(monthly_stock(warehouses, stock), silver, keys=MONTHLY_KEYS)
    catalog.create_view(
        spark, f"{layers.gold}.warehouse_product_overview",
        f"SELECT {', '.join(MONTHLY_STOCK_COLUMNS)} FROM {catalog.quote(silver)}",
    )
    return report


def publish_stock_movements(snapshots: DataFrame, layers: Layers) -> int:
    """Bring the silver movements up to date with new loads and publish the gold view.

    Safe to run every 15 minutes: each run repairs what late and tied readings
    change, and a run without new loads changes nothing.  Returns the number of
    new readings.
    """
    spark = snapshots.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.silver)
    catalog.create_namespace(spark, layers.gold)
    silver = f"{layers.silver}.warehouse_product_overview_task2"
    bookmark = f"{layers.silver}.movement_bookmark"
    if spark.catalog.tableExists(bookmark):
        new = upserts.refresh_movements(snapshots, silver, bookmark)
    else:
        upserts.build_movements(snapshots, silver, bookmark)
        new = spark.table(silver).count()
    catalog.create_view(
        spark, f"{layers.gold}.warehouse_product_task2",
        f"SELECT {', '.join(MOVEMENT_COLUMNS)} FROM {catalog.quote(silver)}",
    )
    return new


def build_current_stock(warehouses: DataFrame, stock: DataFrame, table: str) -> catalog.LoadReport:
    """Create a new four-column current-stock table; fail without change if it exists."""
    return catalog.create_table_as(current_stock_rows(warehouses, stock), table)


def replicate_table(source: DataFrame, table: str) -> catalog.LoadReport:
    """Copy a source table into bronze unchanged; a rerun replaces the copy."""
    return catalog.load_overwrite(source, table)


def read_jdbc_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of a numeric column.

    The ranges cover every row: the first one also takes the rows whose split
    column is null.
    """
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


# Sheet loads -----------------------------------------------------------------------

def load_product_sheet(exports: DataFrame, layers: Layers) -> catalog.LoadReport:
    """Replace bronze current stock with the newest product export that passes validation.

    A file with any non-integer quantity is rejected whole.  When no file
    passes the job fails and the table keeps its old content.
    """
    spark = exports.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    table = catalog.create_table(spark, f"{layers.bronze}.warehouse_product", WAREHOUSE_PRODUCT)
    passing = sheets.passing_files(exports)
    if passing.isEmpty():
        raise RuntimeError("no product export passes validation; bronze current stock is unchanged")
    return catalog.load_overwrite(sheets.stock_rows(sheets.newest_file(sheets.parse_exports(exports), passing)), table)


def load_warehouse_sheet(exports: DataFrame, layers: Layers) -> catalog.LoadReport:
    """Replace the bronze warehouse list with the newest warehouse export.

    Without any warehouse export the job fails and the table keeps its old content.
    """
    spark = exports.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    table = catalog.create_table(spark, f"{layers.bronze}.warehouse_overview", WAREHOUSE_OVERVIEW)
    rows = sheets.newest_warehouse_rows(exports)
    return catalog.load_overwrite(
        rows.select("warehouse_name", "warehouse_id", "country", rows["captured_at"].alias("update_time")), table
    )


def append_sheet_history(exports: DataFrame, layers: Layers) -> catalog.LoadReport:
    """Append every passing product export not appended before to the stock history.

    Each row of the history names its file, so rows and the record of what was
    appended are written as one: a run after a stop, wherever it came, neither
    repeats nor loses a file.  Lines of rejected files go to
    ``rejected_exports`` with the reason.
    """
    spark = exports.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    history = catalog.create_table(spark, f"{layers.bronze}.warehouse_product_task2", SHEET_HISTORY)
    rej_t = f"{layers.bronze}.rejected_exports"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(rej_t)} (file_name STRING, line_number INT, sku STRING, raw_quantity STRING, reason STRING) USING parquet")
    scanned = sheets.parse_exports(exports, "product")
    problems = sheets.quantity_problems(scanned)
    catalog.load_append(problems.join(spark.table(rej_t).select("file_name"), "file_name", "left_anti"), rej_t)
    new = scanned.join(problems.select("file_name"), "file_name", "left_anti").join(
        spark.table(history).select("file_name"), "file_name", "left_anti"
    )
    return catalog.load_append(new.select("file_name", *sheets.stock_columns()), history)


def publish_clean_history(snapshots: DataFrame, warehouses: DataFrame, layers: Layers) -> tuple[catalog.LoadReport, catalog.LoadReport]:
    """Write readings under one spelling of their SKU to silver, and unusable rows with a reason to quarantine.

    The rows that the silver rows stand for and those in quarantine add up to the input.
    """
    spark = snapshots.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.silver)
    checked = checked_readings(snapshots, warehouses)
    return (
        catalog.load_overwrite(merged_readings(checked), f"{layers.silver}.clean_stock_history"),
        catalog.load_overwrite(checked.where("reason is not null").drop("clean_sku"), f"{layers.silver}.unusable_stock_rows"),
    )


def snapshot_history_table(spark: SparkSession, layers: Layers, name: str = "snapshot_history") -> str:
    """Create the four-column bronze history table if absent."""
    catalog.create_namespace(spark, layers.bronze)
    return catalog.create_table(spark, f"{layers.bronze}.{name}", STOCK_SNAPSHOTS)


# Registered reports (read the bronze folder, write to fresh namespaces) -------------

def monthly_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly stock job on empty targets and return the silver table."""
    layers = Layers.fresh()
    publish_monthly_stock(tables.warehouses(spark, tables_dir), tables.current_stock(spark, tables_dir), layers)
    return spark.table(f"{layers.gold}.warehouse_product_overview")


def stock_movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the movement job on an empty target and return the gold view of silver."""
    layers = Layers.fresh()
    publish_stock_movements(tables.snapshots(spark, tables_dir), layers)
    return spark.table(f"{layers.gold}.warehouse_product_task2")


def current_stock_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the legacy current-stock table in a fresh namespace and return it."""
    layers = Layers.fresh()
    catalog.create_namespace(spark, layers.silver)
    table = f"{layers.silver}.current_stock"
    build_current_stock(tables.warehouses(spark, tables_dir), tables.current_stock(spark, tables_dir), table)
    return spark.table(table)


def clean_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole snapshot history into a fresh silver table and return it."""
    layers = Layers.fresh()
    publish_clean_history(tables.snapshots(spark, tables_dir), tables.warehouses(spark, tables_dir), layers)
    return spark.table(f"{layers.silver}.clean_stock_history")


def database_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the operational current-stock table (here read from the folder) into bronze."""
    layers = Layers.fresh()
    catalog.create_namespace(spark, layers.bronze)
    table = f"{layers.bronze}.warehouse_product_replica"
    replicate_table(tables.current_stock(spark, tables_dir), table)
    return spark.table(table)


def sheet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every product export, as trimmed text."""
    use_utc(spark)
    return sheets.parse_exports(tables.sheet_exports(spark, tables_dir), "product")


def quantity_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product export lines whose quantity is not a whole number."""
    return sheets.quantity_problems(sheet_scan(spark, tables_dir))


def product_sheet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest passing product export into a fresh bronze table and return it."""
    layers = Layers.fresh()
    load_product_sheet(tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.bronze}.warehouse_product")


def warehouse_sheet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest warehouse export into a fresh bronze table and return it."""
    layers = Layers.fresh()
    load_warehouse_sheet(tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.bronze}.warehouse_overview")


def sheet_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all passing product exports to a fresh history table and return it."""
    layers = Layers.fresh()
    append_sheet_history(tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.bronze}.warehouse_product_task2").drop("file_name")


def sheet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the monthly stock report as CSV for spreadsheet users and read it back."""
    from stocklake.operators.warehouse import monthly_stock as monthly
    from stocklake.session import fresh_path
    from stocklake.sinks.exports import export_csv, read_export

    use_utc(spark)
    path = fresh_path(spark, "sheet-export")
    export_csv(monthly(tables.warehouses(spark, tables_dir), tables.current_stock(spark, tables_dir)), path)
    return read_export(spark, path)
