"""Stock-outs: when a SKU ran out, when it was restocked, and reports on that.

A stock-out starts at a zero reading whose previous kept reading is
non-zero or absent; its restock is the first later non-zero reading
(negative counts as non-zero).  Null SKUs and null quantities are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.functions import seconds_between, warehouse_part, whole_seconds_between
from stocklake.operators.sequence import with_neighbors

ORDER = [("inventory_quantity", True)]


def zero_run_edges(snapshots: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Readings where a SKU's stock turns zero or turns non-zero after being zero.

    Columns: sku, update_time, inventory_quantity, load_id (if present),
    is_zero, prev_quantity (the previous kept reading's quantity).
    """
    cols = ["sku", "inventory_quantity", "update_time"]
    if "load_id" in snapshots.columns:
        cols.append("load_id")
    kept = snapshots.where(F.col("sku").isNotNull() & F.col("inventory_quantity").isNotNull()).select(*cols)
    kept = kept.withColumn("is_zero", F.col("inventory_quantity") == 0)
    seq = with_neighbors(
        kept, ["sku"], "update_time", ORDER, prev=["is_zero", "inventory_quantity"],
        rows_per_bucket=rows_per_bucket,
    )
    was_zero = F.coalesce(F.col("prev_is_zero"), F.lit(False))
    change = F.col("is_zero") != was_zero
    return seq.where(change).withColumnRenamed("prev_inventory_quantity", "prev_quantity").drop("prev_is_zero")


def restock_times(snapshots: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """One row per stock-out: sku, out_at, restocked_at, seconds_to_restock."""
    edges = zero_run_edges(snapshots, rows_per_bucket).select("sku", "update_time", "inventory_quantity", "is_zero")
    paired = with_neighbors(
        edges, ["sku"], "update_time", ORDER, next=["update_time"], rows_per_bucket=rows_per_bucket
    )
    return paired.where("is_zero").select(
        "sku",
        F.col("update_time").alias("out_at"),
        F.col("next_update_time").alias("restocked_at"),
        whole_seconds_between("update_time", "next_update_time").alias("seconds_to_restock"),
    )


def restock_time_summary(restocks: DataFrame) -> DataFrame:
    """Per SKU: stock-outs, open ones, and min/mean/max seconds over closed ones."""
    s = F.col("seconds_to_restock")
    return restocks.groupBy("sku").agg(
        F.count(F.lit(1)).alias("stockouts"),
        F.count_if(F.col("restocked_at").isNull()).alias("open_stockouts"),
        F.min(s).alias("min_seconds"),
        F.avg(s).alias("avg_seconds"),
        F.max(s).alias("max_seconds"),
    )


def restock_time_by_warehouse(restocks: DataFrame) -> DataFrame:
    """Per warehouse part and month of stock-out: counts, mean and max seconds, SKUs."""
    s = F.col("seconds_to_restock")
    return restocks.groupBy(
        warehouse_part("sku").alias("warehouse"), F.date_trunc("month", "out_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("stockouts"),
        F.count_if(F.col("restocked_at").isNull()).alias("open_stockouts"),
        F.avg(s).alias("avg_seconds"),
        F.max(s).alias("max_seconds"),
        F.countDistinct("sku").alias("skus_affected"),
    )


def approx_restock_percentiles(restocks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 seconds to restock per warehouse part (mergeable sketch)."""
    closed = restocks.where(F.col("restocked_at").isNotNull())
    pct = F.percentile_approx("seconds_to_restock", [0.5, 0.9, 0.99], accuracy)
    return (
        closed.groupBy(warehouse_part("sku").alias("warehouse"))
        .agg(F.count(F.lit(1)).alias("stockouts"), pct.alias("_p"))
        .select(
            "warehouse",
            "stockouts",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def out_of_stock_seconds_by_month(restocks: DataFrame, open_until: Column) -> DataFrame:
    """Per SKU and UTC month: stock-outs begun and seconds spent out of stock.

    ``open_until`` closes stock-outs that are still open (for example the
    latest reading time in the history, as a scalar column).
    """
    end = F.coalesce(F.col("restocked_at"), open_until)
    months = F.sequence(
        F.date_trunc("month", "out_at"), F.date_trunc("month", end), F.expr("INTERVAL 1 MONTH")
    )
    parts = restocks.select(
        "sku", "out_at", end.alias("_end"), F.explode(months).alias("month")
    )
    month_end = F.col("month") + F.expr("INTERVAL 1 MONTH")
    overlap = seconds_between(
        F.greatest(F.col("out_at"), F.col("month")), F.least(F.col("_end"), month_end)
    )
    started = F.date_trunc("month", "out_at") == F.col("month")
    parts = parts.withColumns({"_sec": overlap, "_started": started})
    return (
        parts.where((F.col("_sec") > 0) | F.col("_started"))
        .groupBy("sku", "month")
        .agg(
            F.count_if("_started").alias("stockouts_started"),
            F.sum(F.greatest(F.col("_sec"), F.lit(0.0))).alias("out_seconds"),
        )
    )


def top_stockout_skus(out_by_month: DataFrame, k: int = 10) -> DataFrame:
    """Per warehouse part, the k SKUs with the most seconds out of stock.

    The ``rank <= k`` filter over a ``row_number`` window lets Spark insert a
    per-partition group limit before the shuffle, so at most k rows per
    warehouse and map task are exchanged.
    """
    totals = out_by_month.groupBy("sku").agg(F.sum("out_seconds").alias("out_seconds"))
    totals = totals.withColumn("warehouse", warehouse_part("sku"))
    w = Window.partitionBy("warehouse").orderBy(F.col("out_seconds").desc(), F.col("sku").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("warehouse", F.col("rank").cast("int"), "sku", "out_seconds")
    )


def concurrent_stockouts_peak(restocks: DataFrame, last_day: Column) -> DataFrame:
    """Per warehouse part and UTC day, the most SKUs out of stock at one instant.

    A SKU is out on [out_at, restocked_at); open stock-outs last until the
    end of ``last_day``.  The sweep runs per (warehouse, day): the level at
    the start of each day comes from a running sum over the small
    per-(warehouse, day) table, and days with no events but a positive
    carried level are filled in from that table too.
    """
    stop = F.coalesce(F.col("restocked_at"), F.date_add(last_day, 1).cast("timestamp"))
    edges = F.array(
        F.struct(F.col("out_at").alias("ts"), F.lit(1).alias("delta")),
        F.struct(stop.alias("ts"), F.lit(-1).alias("delta")),
    )
    events = restocks.select(warehouse_part("sku").alias("warehouse"), F.inline(edges))
    events = events.withColumn("day", F.to_date("ts"))
    per_day = events.groupBy("warehouse", "day").agg(F.sum("delta").alias("_net"))
    dw = Window.partitionBy("warehouse").orderBy("day")
    per_day = per_day.withColumns({
        "_start_level": F.coalesce(
            F.sum("_net").over(dw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
        "_next_day": F.lead("day").over(dw),
    })
    # Each event day gets a zero event at 00:00 so the level at midnight is a candidate.
    midnight = per_day.select("warehouse", "day", F.col("day").cast("timestamp").alias("ts"), F.lit(0).alias("delta"))
    instants = (
        events.select("warehouse", "day", "ts", "delta")
        .unionByName(midnight)
        .groupBy("warehouse", "day", "ts")
        .agg(F.sum("delta").alias("_d"))
    )
    iw = Window.partitionBy("warehouse", "day").orderBy("ts")
    levels = instants.join(per_day.select("warehouse", "day", "_start_level"), ["warehouse", "day"]).withColumn(
        "_level", F.col("_start_level") + F.sum("_d").over(iw.rowsBetween(Window.unboundedPreceding, 0))
    )
    event_days = (
        levels.groupBy("warehouse", "day")
        .agg(F.max(F.struct(F.col("_level"), (-F.unix_micros("ts")).alias("_neg"))).alias("_best"))
        .select(
            "warehouse",
            "day",
            F.col("_best._level").cast("bigint").alias("peak_out"),
            F.timestamp_micros(-F.col("_best._neg")).alias("peak_at"),
        )
    )
    end_level = F.col("_start_level") + F.col("_net")
    gap_days = per_day.where((end_level > 0) & F.col("_next_day").isNotNull() & (F.datediff("_next_day", "day") > 1))
    gap_days = gap_days.select(
        "warehouse",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next_day", 1))).alias("day"),
        end_level.cast("bigint").alias("peak_out"),
    ).withColumn("peak_at", F.col("day").cast("timestamp"))
    return event_days.unionByName(gap_days).where(F.col("peak_out") > 0)


def restock_forecast_by_hour(restocks: DataFrame, now: Column) -> DataFrame:
    """When SKUs that are out of stock now can be expected back, by their warehouse's usual hours.

    The chance of an hour of day is the number of restocks in it over the number of
    clock hours at that hour of day in which a SKU of the warehouse was out.  Open
    stock-outs count up to ``now``.  A SKU still out is restocked in each later hour
    with that hour's chance.  Since the chances repeat every 24 hours, the mean wait is
    the sum of the chances of being out still after 0 to 23 hours, divided by the
    chance of a restock within 24 hours.

    Returns a row for each open stock-out: sku, out_at, past_restocks (of the
    warehouse), expected_hours and expected_restock_at, both null without any.
    """
    hour = lambda at: F.floor(F.unix_seconds(at) / 3600)
    rows = restocks.select("sku", "out_at", "restocked_at", warehouse_part("sku").alias("warehouse"))
    spans = rows.groupBy("warehouse", hour(F.col("out_at")).alias("first"), hour(F.col("restocked_at")).alias("back")).agg(F.count("*").alias("times"))
    spans = spans.withColumn("hours", F.coalesce("back", hour(now)) - F.col("first") + 1)
    at_hour = spans.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    touched = F.floor((F.col("hours") + 23 - F.pmod(F.col("hour") - F.col("first"), F.lit(24))) / 24)
    here = F.col("back").isNotNull() & (F.pmod(F.col("back"), F.lit(24)) == F.col("hour"))
    chances = at_hour.groupBy("warehouse", "hour").agg(F.sum(touched * F.col("times")).alias("out"), F.coalesce(F.sum(F.when(here, F.col("times"))), F.lit(0)).alias("back"))

    ahead = F.pmod(F.col("hour") - hour(now) - 1, F.lit(24))  # hours from the one after now
    stays = F.when(F.col("out") > 0, 1 - F.col("back") / F.col("out")).otherwise(1.0)
    by_warehouse = chances.groupBy("warehouse").agg(F.sum("back").alias("past_restocks"), F.array_sort(F.collect_list(F.struct(ahead.alias("ahead"), stays.alias("stays")))).alias("day"))
    start = F.struct(F.lit(1.0).alias("still"), F.lit(0.0).alias("total"))
    walked = F.aggregate("day", start, lambda a, x: F.struct((a["still"] * x["stays"]).alias("still"), (a["total"] + a["still"]).alias("total")))
    by_warehouse = by_warehouse.withColumn("_w", walked).select(
        "warehouse", "past_restocks", F.when(F.col("past_restocks") > 0, F.col("_w.total") / (1 - F.col("_w.still"))).alias("expected_hours")
    )
    back_at = F.timestamp_seconds(hour(now) * 3600 + F.round(F.col("expected_hours") * 3600).cast("long"))
    return rows.where("restocked_at is null").join(by_warehouse, "warehouse").select(
        "sku", "out_at", "past_restocks", "expected_hours", back_at.alias("expected_restock_at")
    )
