"""Joins of stock to the warehouse list, roll-ups and data-quality reports.

The warehouse list is small (one row per warehouse), but no broadcast is
forced: Spark's size estimate and adaptive execution choose a broadcast
when the list is small and a sort-merge join otherwise, and the skew-join
rule splits a warehouse whose share of stock rows is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklake.functions import apply_demand, clean_text, consume_or_replenish, product_id, warehouse_part
from stocklake.operators.history import period_end_stock
from stocklake.schemas import MONTHLY_STOCK_COLUMNS


def join_stock_to_warehouses(warehouses: DataFrame, stock: DataFrame) -> DataFrame:
    """Inner join on warehouse_id = the SKU's warehouse part, exactly (nulls never match)."""
    s = stock.withColumn("_wpart", warehouse_part("sku"))
    return warehouses.alias("wo").join(s.alias("wp"), F.col("wo.warehouse_id") == F.col("wp._wpart"), "inner")


def monthly_stock(warehouses: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock per warehouse and product, labelled with the warehouse row's month."""
    j = join_stock_to_warehouses(warehouses, stock)
    return j.select(
        F.col("wo.warehouse_name").alias("warehouse_name"),
        F.col("wo.warehouse_id").alias("warehouse_id"),
        F.col("wo.country").alias("country"),
        product_id(F.col("wp.sku")).alias("product_id"),
        F.col("wp.inventory_quantity").alias("inventory_quantity"),
        F.date_trunc("month", F.col("wo.update_time")).alias("reporting_month"),
    ).select(*MONTHLY_STOCK_COLUMNS)


def current_stock_rows(warehouses: DataFrame, stock: DataFrame) -> DataFrame:
    """The four-column current-stock table: warehouse, id, country, quantity."""
    j = join_stock_to_warehouses(warehouses, stock)
    return j.select(
        F.col("wo.warehouse_name").alias("warehouse_name"),
        F.col("wo.warehouse_id").alias("warehouse_id"),
        F.col("wo.country").alias("country"),
        F.col("wp.inventory_quantity").alias("inventory_quantity"),
    )


def stock_by_warehouse(report: DataFrame) -> DataFrame:
    """Total units per reporting month, country and warehouse."""
    return report.groupBy("reporting_month", "country", "warehouse_id", "warehouse_name").agg(
        F.sum("inventory_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("stock_rows"),
    )


def stock_rollup_subtotals(report: DataFrame) -> DataFrame:
    """Per month: totals per (country, warehouse), per country and overall, with a level marker."""
    g = report.rollup("reporting_month", "country", "warehouse_id").agg(
        F.sum("inventory_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("stock_rows"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "warehouse")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 3, "all")
    )
    return g.where(F.col("_gid") < 7).select(
        "reporting_month",
        level.alias("level"),
        "country",
        "warehouse_id",
        F.col("total_quantity").cast("bigint"),
        "stock_rows",
    )


def month_end_stock_by_warehouse(snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each SKU's last reading of the month, summed per warehouse row."""
    ends = period_end_stock(snapshots, "month")
    wh = warehouses.select("warehouse_id", "warehouse_name", "country").distinct()
    j = ends.join(wh, wh["warehouse_id"] == warehouse_part(ends["sku"]), "inner")
    return j.groupBy(
        F.col("period_start").alias("month"), "warehouse_id", "warehouse_name", "country"
    ).agg(
        F.sum("inventory_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("skus"),
    )


def stock_by_country_month(by_warehouse: DataFrame) -> DataFrame:
    return by_warehouse.groupBy("month", "country").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("skus").cast("bigint").alias("skus"),
    )


def month_over_month(by_warehouse: DataFrame) -> DataFrame:
    """Month-end totals next to the same warehouse row's total one calendar month earlier."""
    keys = ["warehouse_id", "warehouse_name", "country"]
    prev = by_warehouse.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.add_months(F.col("month"), 1).cast("timestamp").alias("_p_month"),
        F.col("total_quantity").alias("prev_total"),
    )
    on = by_warehouse["month"] == prev["_p_month"]
    for k in keys:
        on = on & by_warehouse[k].eqNullSafe(prev[f"_p_{k}"])
    j = by_warehouse.join(prev, on, "left")
    return j.select(
        "month", *keys, "total_quantity", "prev_total",
        (F.col("total_quantity") - F.col("prev_total")).alias("change"),
    )


def country_stock_share(by_warehouse: DataFrame) -> DataFrame:
    """Each warehouse's share of its country's month-end stock."""
    w = Window.partitionBy("month", "country")
    country_total = F.sum("total_quantity").over(w)
    share = F.when(
        F.col("total_quantity").isNotNull() & (country_total != 0),
        F.col("total_quantity").cast("double") / country_total,
    )
    return by_warehouse.select(
        "month", "country", "warehouse_id", "warehouse_name", "total_quantity", share.alias("share")
    )


def unmatched_skus(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Current-stock SKUs whose warehouse part matches no warehouse id, and whether cleaning fixes it."""
    ids = warehouses.where(F.col("warehouse_id").isNotNull()).select("warehouse_id").distinct()
    fixed_ids = ids.select(F.upper(clean_text("warehouse_id")).alias("_fixed")).where("_fixed IS NOT NULL").distinct()
    skus = (
        stock.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("stock_rows"))
        .withColumn("warehouse_part", warehouse_part("sku"))
    )
    unmatched = skus.join(ids, skus["warehouse_part"] == ids["warehouse_id"], "left_anti")
    unmatched = unmatched.withColumn("_fixed", F.upper(clean_text("warehouse_part")))
    fixable = unmatched.join(fixed_ids.withColumn("_hit", F.lit(True)), "_fixed", "left")
    return fixable.select(
        "sku", "warehouse_part", "stock_rows", F.coalesce(F.col("_hit"), F.lit(False)).alias("fixable")
    )


def duplicate_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouse ids (trimmed) held by more than one row, with their distinct names."""
    cols = ["warehouse_name", "warehouse_id", "country", "update_time"]
    w = warehouses.withColumn("_id", clean_text("warehouse_id")).where(F.col("_id").isNotNull())
    distinct = w.groupBy("_id", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct.groupBy("_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set(clean_text("warehouse_name"))).alias("names"),
        )
        .where(F.col("rows") > 1)
        .select(F.col("_id").alias("warehouse_id"), "rows", "distinct_rows", "names")
    )


def sku_problem(sku) -> F.Column:
    """The first problem of a SKU string, or null when it is well formed."""
    s = F.col(sku) if isinstance(sku, str) else sku
    parts = F.size(F.split(s, "-", -1))
    wpart = F.substring_index(s, "-", 1)
    ppart = F.substring_index(s, "-", -1)
    return (
        F.when(s.isNull(), "null")
        .when(s.rlike(r"^[\s\u00A0]|[\s\u00A0]$"), "padding")
        .when(parts == 1, "no_hyphen")
        .when(parts > 2, "extra_segment")
        .when((wpart == "") | (ppart == ""), "empty_part")
        .when(wpart.rlike(r"\p{Ll}"), "lower_case")
        .when(~ppart.rlike(r"^[0-9]+$"), "bad_product_id")
    )


def malformed_skus(stock: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per source table, SKU strings not of the form warehouse-part '-' digits."""
    def one(df: DataFrame, source: str) -> DataFrame:
        counted = df.groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))
        return counted.select(F.lit(source).alias("source"), "sku", "rows", sku_problem("sku").alias("problem")).where(
            F.col("problem").isNotNull()
        )

    return one(stock, "warehouse_product").unionByName(one(snapshots, "stock_snapshots"))


def stock_reconciliation(stock: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current stock table against each SKU's latest history reading."""
    cur = (
        stock.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count_distinct(F.struct(F.col("inventory_quantity").alias("q"))).alias("_variants"),
            F.min(F.struct(F.col("inventory_quantity").alias("q"))).alias("_cur"),
        )
        .select(F.col("sku").alias("_c_sku"), "_variants", F.col("_cur.q").alias("_cq"))
    )
    hist = (
        snapshots.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max(F.struct(F.col("update_time").alias("t"), F.col("inventory_quantity").alias("q"))).alias("_m"))
        .select(F.col("sku").alias("_h_sku"), F.col("_m.q").alias("history_quantity"), F.col("_m.t").alias("history_time"))
    )
    j = cur.join(hist, cur["_c_sku"] == hist["_h_sku"], "full_outer")
    in_cur, in_hist = F.col("_c_sku").isNotNull(), F.col("_h_sku").isNotNull()
    conflict = F.col("_variants") > 1
    status = (
        F.when(in_cur & conflict, "conflict")
        .when(~in_hist, "only_current")
        .when(~in_cur, "only_history")
        .when(F.col("_cq").eqNullSafe(F.col("history_quantity")), "match")
        .otherwise("differ")
    )
    return j.select(
        F.coalesce("_c_sku", "_h_sku").alias("sku"),
        F.when(in_cur & ~conflict, F.col("_cq")).alias("current_quantity"),
        "history_quantity",
        "history_time",
        status.alias("status"),
    )


def consume_or_replenish_rows(stock: DataFrame, use: int = 4, refill: int = 10) -> DataFrame:
    return stock.select(
        "sku", "inventory_quantity", consume_or_replenish("inventory_quantity", use, refill).alias("new_quantity")
    )


def apply_demand_rows(draws: DataFrame, stock: DataFrame, top_up: int = 10, excluded=("KEN",)) -> DataFrame:
    """Each draw against every stock row of its SKU (exact match)."""
    d = draws.select("draw_id", F.col("sku").alias("_dsku"), "demand")
    j = d.join(stock.select("sku", "inventory_quantity"), d["_dsku"] == stock["sku"], "inner")
    return j.select(
        "draw_id",
        "sku",
        "inventory_quantity",
        "demand",
        apply_demand("inventory_quantity", "demand", "sku", top_up, excluded).alias("new_quantity"),
    )
