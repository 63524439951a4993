"""Scheduled reports rebuilt for past due times, from what was known then or is known now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.functions import product_id, warehouse_part
from stocklake.operators.history import known_readings
from stocklake.plans.pipelines import Layers
from stocklake.schemas import MONTHLY_STOCK_COLUMNS
from stocklake.session import use_utc
from stocklake.sinks import catalog, runs
from stocklake.sources import sheets, tables


# Daily closing stock ------------------------------------------------------------------

def closing_stock(snapshots: DataFrame, first: dt.date, last: dt.date, arrived: Column | None = None) -> DataFrame:
    """Each SKU's latest reading by the end of every day from ``first`` to ``last``, all days in one pass.

    With ``arrived``, the time at which a reading's load came in, a day only counts
    what had arrived by its end; without it, all readings count.  A reading enters the
    result on the first day that may know it and stays until a later one replaces it.
    """
    since = F.greatest(F.to_date("update_time"), F.lit(first))
    if arrived is not None:
        since = F.greatest(since, F.to_date(arrived - F.expr("INTERVAL 1 MICROSECOND")))
    latest = F.struct(F.col("update_time").alias("t"), F.col("inventory_quantity").alias("q"))
    days = known_readings(snapshots).withColumn("day", since).where(F.col("day") <= F.lit(last)).groupBy("sku", "day").agg(F.max(latest).alias("m"))
    by_day = Window.partitionBy("sku").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    held = days.select("sku", "day", until.alias("until"), F.max("m").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("m"))
    return held.select(F.explode(F.sequence("day", "until")).alias("run_date"), "sku", F.col("m.q").alias("inventory_quantity"), F.col("m.t").alias("as_of"))


def run_closing_stock(
    snapshots: DataFrame, table: str, first: dt.date, last: dt.date, arrived: Column | None = None, actual: dt.datetime | None = None
) -> str:
    """Run the daily closing stock of every day from ``first`` to ``last``, due at the end of the day.

    With ``arrived`` each run knows what a run on time would have known.
    """
    use_utc(snapshots.sparkSession)
    due = F.date_add("run_date", 1).cast("timestamp").alias("intended_run_time")
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    midnights = [dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc) for d in days]
    return runs.store_runs(closing_stock(snapshots, first, last, arrived).select("*", due), table, midnights, actual)


def closing_stock_restatements(spark: SparkSession, table: str) -> DataFrame:
    """Closing stocks that the last run of a day gives otherwise than its first, or that the first did not have."""
    value = F.struct("inventory_quantity", "as_of")
    sides = [runs.run_rows(spark, table, first).select("run_date", "sku", "intended_run_time", value.alias("v"), F.lit(first).alias("first")) for first in (True, False)]
    both = sides[0].union(sides[1]).groupBy("run_date", "sku", "intended_run_time").agg(
        F.max(F.when(F.col("first"), F.col("v"))).alias("reported"), F.max(F.when(~F.col("first"), F.col("v"))).alias("restated")
    )
    return both.where("restated is not null and not (reported <=> restated)").select(
        "run_date", "sku", "intended_run_time",
        F.col("reported.inventory_quantity").alias("reported_quantity"), F.col("reported.as_of").alias("reported_as_of"),
        F.col("restated.inventory_quantity").alias("restated_quantity"), F.col("restated.as_of").alias("restated_as_of"),
    )


# Monthly stock report -----------------------------------------------------------------

def exports_by_run(exports: DataFrame) -> DataFrame:
    """(intended_run_time, product_file, warehouse_file): the newest exports before each month's start.

    There is a run for each month from the first capture to the last.  A product
    file with an invalid quantity is never taken; a run without a file has null.
    """
    due = F.date_trunc("month", "captured_at") + F.expr("INTERVAL 1 MONTH")
    stamped = exports.where(F.col("file_name").rlike("/(product|warehouse)/")).select(sheets.capture_time("file_name").alias("captured_at"))
    months = stamped.agg(F.min(due).alias("a"), F.max(due).alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("intended_run_time"))
    newest = [
        sheets.passing_files(exports, kind).groupBy(due.alias("intended_run_time")).agg(F.max(F.struct("captured_at", "file_name")).alias(kind))
        for kind in ("product", "warehouse")
    ]
    upto = Window.orderBy("intended_run_time").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    return months.join(newest[0], "intended_run_time", "left").join(newest[1], "intended_run_time", "left").select(
        "intended_run_time", *[F.max(kind).over(upto)["file_name"].alias(f"{kind}_file") for kind in ("product", "warehouse")]
    )


def backfill_monthly_report(exports: DataFrame, layers: Layers, months: list[dt.datetime] | None = None) -> list[dt.datetime]:
    """Run the monthly stock report as it was due at the start of each month, or of the given ``months``.

    Each run joins the product and warehouse exports that were newest then, even if
    an earlier run used them too, and replaces only its own earlier rows.  Lines of
    rejected product files are listed in silver ``rejected_report_lines``, and the gold
    view ``monthly_report_history`` shows the last run of each month.  Returns the
    months run.
    """
    spark = exports.sparkSession
    use_utc(spark)
    catalog.create_namespace(spark, layers.silver)
    catalog.create_namespace(spark, layers.gold)
    products, warehouses = sheets.parse_exports(exports, "product"), sheets.parse_exports(exports, "warehouse")
    catalog.load_overwrite(sheets.quantity_problems(products), f"{layers.silver}.rejected_report_lines")
    chosen = exports_by_run(exports)
    due = sorted(r[0].astimezone(dt.timezone.utc) for r in chosen.select("intended_run_time").collect())  # one row a month
    if months is not None:
        due = [d for d in due if d in months]
        chosen = chosen.where(F.col("intended_run_time").isin(due))
    stock = products.join(chosen.select("intended_run_time", F.col("product_file").alias("file_name")), "file_name").select(
        "intended_run_time", warehouse_part("sku").alias("warehouse_id"), product_id("sku").alias("product_id"), F.col("inventory_quantity").cast("long").alias("inventory_quantity")
    )
    places = warehouses.join(chosen.select("intended_run_time", F.col("warehouse_file").alias("file_name")), "file_name").select(
        "intended_run_time", "warehouse_name", "warehouse_id", "country", F.date_trunc("month", "captured_at").alias("reporting_month")
    )
    rows = places.join(stock, ["intended_run_time", "warehouse_id"]).select("intended_run_time", *MONTHLY_STOCK_COLUMNS)
    table = f"{layers.silver}.monthly_report_history"
    runs.store_runs(rows, table, due)
    catalog.create_view(spark, f"{layers.gold}.monthly_report_history", runs.last_runs_sql(table, rows.columns))
    return due


def monthly_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the monthly report of every past month in a fresh silver table and return its gold view."""
    layers = Layers.fresh()
    backfill_monthly_report(tables.sheet_exports(spark, tables_dir), layers)
    return spark.table(f"{layers.gold}.monthly_report_history")
