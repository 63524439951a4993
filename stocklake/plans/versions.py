"""Sheets that every load replaces, kept version by version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.operators.sequence import with_neighbors
from stocklake.plans.pipelines import Layers
from stocklake.schemas import STOCK_VERSION_LOG, STOCK_VERSIONS, WAREHOUSE_PERIODS
from stocklake.session import use_utc
from stocklake.sinks import catalog
from stocklake.sources import sheets, tables

# Current stock ------------------------------------------------------------------------

def _tables(layers: Layers) -> tuple[str, str, str]:
    return tuple(f"{layers.bronze}.stock_version{end}" for end in ("s", "_log", "_rejects"))


def _complete_versions(spark: SparkSession, rows_table: str, log_table: str, load_id: str) -> None:
    """Log the versions whose rows a load has written, in one file, so they become complete at once."""
    written = spark.table(rows_table).where(F.col("load_id") == load_id).groupBy("version", "file_name", "captured_at").agg(F.count("*").alias("rows_written"))
    written.withColumn("load_id", F.lit(load_id)).coalesce(1).write.insertInto(log_table)


def load_stock_versions(exports: DataFrame, layers: Layers) -> int:
    """Make each product export not loaded before the next version of current stock; returns the latest version.

    Versions follow capture times, ties file names.  Their rows are stored first.  The
    log then names all of them in one file, and readers go by the log: the view
    ``current_stock`` shows the old version or the new one, and a load stopped at any
    point leaves the version before.  The next run starts after the last logged version.

    An export with an invalid quantity is rejected whole, and so is one that turns up
    after a later one was loaded, since it would bring back old stock; both are listed
    with the reason.  An export without data lines makes no version.
    """
    spark, load_id = exports.sparkSession, uuid.uuid4().hex
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    rows_table, log_table, rejects = _tables(layers)
    catalog.create_table(spark, rows_table, STOCK_VERSIONS, partition_by=["load_id"])
    catalog.create_table(spark, log_table, STOCK_VERSION_LOG)
    log = spark.table(log_table)
    catalog.create_view(
        spark, f"{layers.bronze}.current_stock",
        f"SELECT r.sku, r.inventory_quantity, r.captured_at AS update_time FROM {catalog.quote(rows_table)} r "
        f"JOIN (SELECT max(struct(version, load_id)) AS last FROM {catalog.quote(log_table)}) l ON r.version = l.last.version AND r.load_id = l.last.load_id",
    )

    lines = sheets.parse_exports(exports, "product").where("captured_at is not null")
    invalid = sheets.quantity_problems(lines).select("file_name").distinct()
    files = lines.select("captured_at", "file_name").distinct().join(invalid, "file_name", "left_anti").join(log.select("file_name"), "file_name", "left_anti")
    last = log.orderBy(F.desc("version")).select("version", "captured_at", "file_name").first()
    newer = F.struct("captured_at", "file_name") > F.struct(F.lit(last["captured_at"]).cast("timestamp"), F.lit(last["file_name"])) if last else F.lit(True)
    refused = invalid.withColumn("reason", F.lit("a quantity is not a whole number")).union(
        files.where(~newer).select("file_name", F.lit("a later export was loaded before"))
    )
    catalog.refresh_append(refused, rejects, keys=["file_name"])

    in_turn = Window.orderBy("captured_at", "file_name")  # one row a file
    numbered = files.where(newer).select("file_name", (F.row_number().over(in_turn) + F.lit(last["version"] if last else 0)).cast("long").alias("version"))
    rows = lines.join(numbered, "file_name").select(
        "version", "file_name", "captured_at", "sku", F.col("inventory_quantity").cast("long").alias("inventory_quantity"), F.lit(load_id).alias("load_id")
    )
    rows.write.insertInto(rows_table)
    _complete_versions(spark, rows_table, log_table, load_id)
    return spark.table(log_table).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def stock_version(spark: SparkSession, layers: Layers, version: int | None = None) -> DataFrame:
    """The rows of one complete version of current stock, or of all."""
    rows_table, log_table, _ = _tables(layers)
    complete = spark.table(log_table).select("version", "load_id")
    if version is not None:
        complete = complete.where(F.col("version") == version)
    return spark.table(rows_table).join(complete, ["version", "load_id"]).drop("load_id")


def stock_version_changes(spark: SparkSession, layers: Layers) -> DataFrame:
    """Per version, each (sku, inventory_quantity) with more or fewer rows than in the version before.

    Each count is set against the one before by adding it to the next version as well.
    """
    value = ["version", "sku", "inventory_quantity"]
    log = spark.table(_tables(layers)[1]).select("version", "file_name", "captured_at")
    counts = stock_version(spark, layers).groupBy(*value).agg(F.count("*").alias("rows_after")).withColumn("rows_before", F.lit(0).cast("long"))
    before = counts.select((F.col("version") + 1).alias("version"), "sku", "inventory_quantity", F.col("rows_before").alias("rows_after"), F.col("rows_after").alias("rows_before"))
    both = counts.unionByName(before).groupBy(*value).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    # the last version has none after it, so the join with the log drops what was added there
    return both.where("rows_before <> rows_after").join(log, "version").select(
        "version", "file_name", "captured_at", "sku", "inventory_quantity", "rows_before", "rows_after"
    )


def versioned_stock_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all archived product exports in turn into fresh tables and return what each version changed."""
    layers = Layers.fresh()
    load_stock_versions(tables.sheet_exports(spark, tables_dir), layers)
    return stock_version_changes(spark, layers)


# Warehouse list -----------------------------------------------------------------------

def warehouse_periods(exports: DataFrame) -> DataFrame:
    """Which name and country each warehouse had, from when to when, by the archived warehouse exports.

    A period lasts while every export gives the warehouse the same name and country.
    It ends with the first export that doesn't, or that leaves the warehouse out, and
    is open if there is none.  Exports without data lines are skipped.  Of exports
    captured at the same time the greatest file name counts, and of lines with the
    same id the last.
    """
    lines = sheets.parse_exports(exports, "warehouse").where("captured_at is not null")
    files = lines.groupBy("captured_at").agg(F.max("file_name").alias("file_name")).withColumn("sheet", F.lit("warehouse"))
    files = with_neighbors(files, ["sheet"], "captured_at", next=["captured_at"]).select("file_name", "next_captured_at")
    value = F.struct("warehouse_name", "country")
    held = lines.where("warehouse_id is not null").join(files, "file_name").groupBy("warehouse_id", "captured_at", "next_captured_at").agg(F.max_by(value, "line_number").alias("value"))

    in_time = Window.partitionBy("warehouse_id").orderBy("captured_at")
    goes_on = F.lag("next_captured_at").over(in_time).eqNullSafe(F.col("captured_at")) & F.lag("value").over(in_time).eqNullSafe(F.col("value"))
    runs = held.withColumn("begins", (~goes_on).cast("int")).withColumn("run", F.sum("begins").over(in_time))
    return runs.groupBy("warehouse_id", "run", "value").agg(
        F.min("captured_at").alias("valid_from"), F.max_by("next_captured_at", "captured_at").alias("valid_to")
    ).select("warehouse_id", "value.warehouse_name", "value.country", "valid_from", "valid_to")


def load_warehouse_history(exports: DataFrame, layers: Layers) -> int:
    """Bring the table of warehouse periods up to date; returns how many warehouses changed.

    It stands beside the current list, which every load replaces.  Exports may arrive
    in any order.  A run that finds nothing new writes nothing.
    """
    spark = exports.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.bronze)
    table = catalog.create_table(spark, f"{layers.bronze}.warehouse_history", WAREHOUSE_PERIODS)
    found, stored = warehouse_periods(exports).checkpoint(), spark.table(table)
    changed = found.exceptAll(stored).union(stored.exceptAll(found)).select("warehouse_id").distinct().count()
    if changed:
        catalog.load_overwrite(found, table)
    return changed


def warehouse_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history of the warehouse list in a fresh table and return it."""
    layers = Layers.fresh()
    load_warehouse_history(tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.bronze}.warehouse_history")
