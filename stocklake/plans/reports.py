"""Batch reports over the bronze tables.

Each function takes a session and the folder holding the bronze Parquet
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.operators import demand, history, ledger, movements, stockouts, warehouse
from stocklake.session import use_utc, work_root
from stocklake.sources import tables


def _snap(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.snapshots(spark, tables_dir)


# History of levels -----------------------------------------------------------

def latest_stock_per_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock per SKU rebuilt from the history."""
    return history.latest_stock_per_sku(_snap(spark, tables_dir))


def sku_reading_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading, readings, null readings and active days per SKU."""
    return history.sku_reading_span(_snap(spark, tables_dir))


def stock_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of constant stock per SKU."""
    return history.stock_validity_intervals(_snap(spark, tables_dir))


def daily_closing_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing stock per SKU and day, carried over days without readings."""
    snap = _snap(spark, tables_dir)
    last_day = F.to_date(snap.select(F.max("update_time")).scalar())
    return history.daily_closing_stock(snap, last_day)


def time_weighted_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted mean, min and max stock per SKU and day."""
    return history.time_weighted_stock(_snap(spark, tables_dir))


def period_end_stock(spark: SparkSession, tables_dir: str, period: str = "month") -> DataFrame:
    """Last reading per SKU and month (or week, or day)."""
    return history.period_end_stock(_snap(spark, tables_dir), period)


def reading_gap_report(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 86_400) -> DataFrame:
    """Stretches where a SKU went unread for longer than the maximum gap."""
    return history.reading_gaps(_snap(spark, tables_dir), max_gap_seconds)


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with the number of times each was loaded."""
    return history.snapshot_dedup(_snap(spark, tables_dir))


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after a later reading of the same SKU."""
    return history.late_readings(_snap(spark, tables_dir))


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, SKUs, null, repeated and late rows."""
    return history.load_completeness(_snap(spark, tables_dir))


def busiest_skus_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most-read SKUs with their share of all readings."""
    return history.busiest_skus(_snap(spark, tables_dir), k)


def approx_distinct_skus_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs per warehouse part and month."""
    return history.approx_distinct_skus(_snap(spark, tables_dir))


def sampled_reading_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of readings for manual audits."""
    return history.sample_readings(_snap(spark, tables_dir), fraction, seed)


# Movements ---------------------------------------------------------------------

def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: previous level and time, change, out-of-stock and restock flags."""
    return movements.stock_movements(_snap(spark, tables_dir))


def timed_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements with whole seconds since the previous reading."""
    return movements.timed_movements(_snap(spark, tables_dir))


def negative_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative readings with the level read just before."""
    return movements.negative_stock(_snap(spark, tables_dir))


def stock_change_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes far outside a SKU's usual range, by standard score."""
    return movements.stock_change_outliers(movements.stock_movements(_snap(spark, tables_dir)))


def monthly_movement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse and month: readings, stock-outs, restocks and unit flows."""
    return movements.monthly_movement_summary(movements.stock_movements(_snap(spark, tables_dir)))


# Stock-outs ----------------------------------------------------------------------

def restock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stock-out with its restock time."""
    return stockouts.restock_times(_snap(spark, tables_dir))


def restock_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU: stock-outs and min/mean/max seconds to restock."""
    return stockouts.restock_time_summary(stockouts.restock_times(_snap(spark, tables_dir)))


def restock_time_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restock times per warehouse part and month of stock-out."""
    return stockouts.restock_time_by_warehouse(stockouts.restock_times(_snap(spark, tables_dir)))


def approx_restock_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 seconds to restock per warehouse part."""
    return stockouts.approx_restock_percentiles(stockouts.restock_times(_snap(spark, tables_dir)))


def out_of_stock_seconds_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs begun and seconds out of stock per SKU and month."""
    snap = _snap(spark, tables_dir)
    open_until = snap.select(F.max("update_time")).scalar()
    return stockouts.out_of_stock_seconds_by_month(stockouts.restock_times(snap), open_until)


def top_stockout_skus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per warehouse part, the k SKUs that spent the most time out of stock."""
    return stockouts.top_stockout_skus(out_of_stock_seconds_by_month(spark, tables_dir), k)


def concurrent_stockouts_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse part and day, the most SKUs out of stock at one instant."""
    snap = _snap(spark, tables_dir)
    work_root(spark)
    last_day = F.to_date(snap.select(F.max("update_time")).scalar())
    # The sweep reads the stock-out table several times; materialize it once.
    restocks = stockouts.restock_times(snap).checkpoint()
    return stockouts.concurrent_stockouts_peak(restocks, last_day)


# Warehouse reports ---------------------------------------------------------------

def _wh_stock(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.warehouses(spark, tables_dir), tables.current_stock(spark, tables_dir)


def monthly_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouses joined to current stock, labelled with the reporting month."""
    return warehouse.monthly_stock(*_wh_stock(spark, tables_dir))


def stock_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per reporting month, country and warehouse."""
    return warehouse.stock_by_warehouse(monthly_stock(spark, tables_dir))


def stock_rollup_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per warehouse, per country and overall, with a level marker."""
    return warehouse.stock_rollup_subtotals(monthly_stock(spark, tables_dir))


def month_end_stock_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end stock per warehouse row from the history."""
    return warehouse.month_end_stock_by_warehouse(_snap(spark, tables_dir), tables.warehouses(spark, tables_dir))


def stock_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end stock per country."""
    return warehouse.stock_by_country_month(month_end_stock_by_warehouse(spark, tables_dir))


def month_over_month_stock_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end stock per warehouse next to the previous month's."""
    return warehouse.month_over_month(month_end_stock_by_warehouse(spark, tables_dir))


def country_stock_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each warehouse's share of its country's month-end stock."""
    return warehouse.country_stock_share(month_end_stock_by_warehouse(spark, tables_dir))


def unmatched_sku_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-stock SKUs whose warehouse part matches no warehouse."""
    wh, stock = _wh_stock(spark, tables_dir)
    return warehouse.unmatched_skus(stock, wh)


def duplicate_warehouse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse ids held by more than one row."""
    use_utc(spark)
    return warehouse.duplicate_warehouses(tables.warehouses(spark, tables_dir))


def malformed_sku_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed SKU strings per source table with the first problem found."""
    use_utc(spark)
    return warehouse.malformed_skus(tables.current_stock(spark, tables_dir), tables.snapshots(spark, tables_dir))


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-stock table against the latest history reading per SKU."""
    use_utc(spark)
    return warehouse.stock_reconciliation(tables.current_stock(spark, tables_dir), tables.snapshots(spark, tables_dir))


def consume_or_replenish(spark: SparkSession, tables_dir: str, use: int = 4, refill: int = 10) -> DataFrame:
    """The demo stock rule applied to every current-stock row."""
    use_utc(spark)
    return warehouse.consume_or_replenish_rows(tables.current_stock(spark, tables_dir), use, refill)


def apply_demand(spark: SparkSession, tables_dir: str, top_up: int = 10, excluded=("KEN",)) -> DataFrame:
    """Each demand draw applied to its SKU's current stock."""
    use_utc(spark)
    return warehouse.apply_demand_rows(
        tables.demand_draws(spark, tables_dir), tables.current_stock(spark, tables_dir), top_up, excluded
    )


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time as ISO text to the second, without a zone."""
    from stocklake.functions import format_timestamp as fmt

    return _snap(spark, tables_dir).select("sku", "update_time", fmt("update_time").alias("update_time_text"))


def shift_timestamp(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Each reading's time moved by a fixed number of minutes."""
    from stocklake.functions import shift_timestamp as shift

    return _snap(spark, tables_dir).select("sku", "update_time", shift("update_time", minutes).alias("shifted_time"))


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-stock rows as one JSON object each, the feed for row inserts."""
    from stocklake.functions.records import json_record

    use_utc(spark)
    return tables.current_stock(spark, tables_dir).select(
        json_record("sku", "inventory_quantity", "update_time").alias("json")
    )


# Demand ---------------------------------------------------------------------------

def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU and month, demand that came when there was too little stock."""
    return demand.unmet_demand(tables.demand_draws(spark, tables_dir), _snap(spark, tables_dir))


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU, whether stock covers demand for as long as a restock usually takes."""
    snap = _snap(spark, tables_dir)
    return demand.replenishment_plan(snap, tables.demand_draws(spark, tables_dir), stockouts.restock_times(snap))


def restock_forecast_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected restock time of every SKU that is out of stock at the latest reading."""
    snap = _snap(spark, tables_dir)
    now = snap.agg(F.max("update_time")).first()[0]
    return stockouts.restock_forecast_by_hour(stockouts.restock_times(snap), F.lit(now).cast("timestamp"))


# Units --------------------------------------------------------------------------------

def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU and month: opening stock, units issued, received and lost, and closing stock."""
    return ledger.stock_ledger(_snap(spark, tables_dir), tables.demand_draws(spark, tables_dir))


def stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU, the arrivals of which units are still on hand, and their age."""
    snap = _snap(spark, tables_dir)
    return ledger.stock_age(snap, snap.select(F.max("update_time")).scalar())
