"""Reports over the snapshot history: latest levels, spans, intervals, days.

Aggregations here are per SKU or per (SKU, period) and run as partial
aggregates, so a SKU holding a large share of the readings is combined
map-side before the shuffle.  Ordered per-SKU logic goes through
``with_neighbors``, which splits hot SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.functions import period_start, seconds_between, warehouse_part, whole_seconds_between
from stocklake.operators.sequence import with_neighbors

ORDER = [("inventory_quantity", True)]


def known_readings(snapshots: DataFrame) -> DataFrame:
    """Readings with a SKU and a quantity."""
    return snapshots.where(F.col("sku").isNotNull() & F.col("inventory_quantity").isNotNull())


def _latest(time_col: str = "update_time", qty_col: str = "inventory_quantity") -> Column:
    """Greatest (time, quantity) pair; a null quantity is the lowest at a tie."""
    return F.max(F.struct(F.col(time_col).alias("t"), F.col(qty_col).alias("q")))


def latest_stock_per_sku(snapshots: DataFrame) -> DataFrame:
    """Each SKU's latest reading with a known quantity, and how many it has."""
    return (
        known_readings(snapshots)
        .groupBy("sku")
        .agg(_latest().alias("_m"), F.count(F.lit(1)).alias("readings"))
        .select("sku", F.col("_m.q").alias("inventory_quantity"), F.col("_m.t").alias("update_time"), "readings")
    )


def sku_reading_span(snapshots: DataFrame) -> DataFrame:
    """Per SKU: first and last reading, readings, null readings and active days."""
    return (
        snapshots.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.min("update_time").alias("first_time"),
            F.max("update_time").alias("last_time"),
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("inventory_quantity").isNull()).alias("null_readings"),
            F.countDistinct(F.to_date("update_time")).alias("active_days"),
        )
    )


def period_end_stock(snapshots: DataFrame, period: str = "month") -> DataFrame:
    """The last reading of each SKU in each month, ISO week or day."""
    return (
        snapshots.where(F.col("sku").isNotNull())
        .groupBy("sku", period_start("update_time", period).alias("period_start"))
        .agg(_latest().alias("_m"))
        .select("sku", "period_start", F.col("_m.q").alias("inventory_quantity"), F.col("_m.t").alias("update_time"))
    )


def stock_validity_intervals(snapshots: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Intervals of constant stock per SKU: valid_from, valid_to (null if current)."""
    kept = known_readings(snapshots).select("sku", "inventory_quantity", "update_time")
    seq = with_neighbors(kept, ["sku"], "update_time", ORDER, prev=["inventory_quantity"],
                         rows_per_bucket=rows_per_bucket)
    starts = seq.where(
        F.col("prev_inventory_quantity").isNull()
        | (F.col("prev_inventory_quantity") != F.col("inventory_quantity"))
    ).select("sku", "inventory_quantity", "update_time")
    runs = with_neighbors(starts, ["sku"], "update_time", ORDER, next=["update_time"],
                          rows_per_bucket=rows_per_bucket)
    return runs.select(
        "sku",
        "inventory_quantity",
        F.col("update_time").alias("valid_from"),
        F.col("next_update_time").alias("valid_to"),
        F.col("next_update_time").isNull().alias("is_current"),
    )


def daily_closing_stock(snapshots: DataFrame, last_day: Column) -> DataFrame:
    """Closing stock per SKU and UTC day, carried over days without readings.

    Days run from the SKU's first kept reading to ``last_day``.  The fill is
    done on the per-(SKU, day) table, whose groups hold at most one row per
    calendar day.
    """
    per_day = (
        known_readings(snapshots)
        .groupBy("sku", F.to_date("update_time").alias("day"))
        .agg(_latest().alias("_m"))
        .select("sku", "day", F.col("_m.q").alias("inventory_quantity"))
    )
    w = Window.partitionBy("sku").orderBy("day")
    filled = per_day.withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day))
    return filled.select(
        "sku",
        F.explode(F.sequence(F.col("day"), F.greatest(F.col("_until"), F.col("day")))).alias("_d"),
        "inventory_quantity",
        "day",
    ).select(
        "sku",
        F.col("_d").alias("day"),
        "inventory_quantity",
        (F.col("_d") != F.col("day")).alias("carried"),
    )


def time_weighted_stock(snapshots: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Time-weighted mean, min and max stock per SKU and UTC day.

    A reading holds until the SKU's next later reading; the last one holds
    to the end of its day.  At equal times the largest quantity holds.
    """
    held = (
        known_readings(snapshots)
        .groupBy("sku", "update_time")
        .agg(F.max("inventory_quantity").alias("q"))
    )
    seq = with_neighbors(held, ["sku"], "update_time", next=["update_time"], rows_per_bucket=rows_per_bucket)
    end = F.coalesce(F.col("next_update_time"), F.date_add(F.to_date("update_time"), 1).cast("timestamp"))
    spans = seq.select("sku", "q", F.col("update_time").alias("_from"), end.alias("_to"))
    return levels_by_day(spans).drop("last_quantity")


def levels_by_day(spans: DataFrame) -> DataFrame:
    """Per SKU and UTC day, of quantities ``q`` held from ``_from`` to ``_to``: time held, mean, least, greatest and last."""
    last_day = F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = spans.select(
        "sku", "q", "_from", "_to", F.explode(F.sequence(F.to_date("_from"), F.greatest(last_day, F.to_date("_from")))).alias("day")
    )
    day_start = F.col("day").cast("timestamp")
    secs = seconds_between(
        F.greatest(F.col("_from"), day_start),
        F.least(F.col("_to"), day_start + F.expr("INTERVAL 1 DAY")),
    )
    pieces = pieces.withColumn("_s", secs).where(F.col("_s") > 0)
    return pieces.groupBy("sku", "day").agg(
        F.sum("_s").alias("covered_seconds"),
        (F.sum(F.col("_s") * F.col("q")) / F.sum("_s")).alias("avg_quantity"),
        F.min("q").alias("min_quantity"),
        F.max("q").alias("max_quantity"),
        F.max_by("q", "_from").alias("last_quantity"),
    )


def reading_gaps(snapshots: DataFrame, max_gap_seconds: int = 86_400, rows_per_bucket: int | None = None) -> DataFrame:
    """Consecutive distinct reading times of a SKU more than ``max_gap_seconds`` apart."""
    times = snapshots.where(F.col("sku").isNotNull()).select("sku", "update_time").distinct()
    seq = with_neighbors(times, ["sku"], "update_time", prev=["update_time"], rows_per_bucket=rows_per_bucket)
    gap = F.unix_micros("update_time") - F.unix_micros("prev_update_time")
    return seq.where(gap > F.lit(int(max_gap_seconds * 1_000_000))).select(
        "sku",
        F.col("prev_update_time").alias("gap_start"),
        F.col("update_time").alias("gap_end"),
        whole_seconds_between("prev_update_time", "update_time").alias("gap_seconds"),
    )


def snapshot_dedup(snapshots: DataFrame) -> DataFrame:
    """One row per distinct reading (all four columns, nulls equal) with its copy count."""
    return snapshots.groupBy("sku", "inventory_quantity", "update_time", "load_id").agg(
        F.count(F.lit(1)).alias("copies")
    )


def newest_earlier_times(snapshots: DataFrame) -> DataFrame:
    """Per (SKU, load): the latest reading time among the SKU's earlier loads.

    Built on the per-(SKU, load) aggregate, so each window group holds at
    most one row per load even for the busiest SKU.
    """
    per_load = snapshots.groupBy("sku", "load_id").agg(F.max("update_time").alias("_t"))
    w = Window.partitionBy("sku").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select("sku", "load_id", F.max("_t").over(w).alias("newest_earlier_time"))


def late_readings(snapshots: DataFrame) -> DataFrame:
    """Readings that arrived after a later reading of the same SKU (null SKUs one group)."""
    ref = newest_earlier_times(snapshots).withColumnsRenamed({"sku": "_s", "load_id": "_l"})
    on = snapshots["sku"].eqNullSafe(ref["_s"]) & (snapshots["load_id"] == ref["_l"])
    late = snapshots.join(ref, on, "inner").where(F.col("update_time") < F.col("newest_earlier_time"))
    return late.select(
        "sku",
        "update_time",
        "inventory_quantity",
        "load_id",
        "newest_earlier_time",
        whole_seconds_between("update_time", "newest_earlier_time").alias("lag_seconds"),
    )


def load_completeness(snapshots: DataFrame) -> DataFrame:
    """Per load: rows, SKUs, null, repeated and late rows, time range."""
    distinct_rows = snapshot_dedup(snapshots).groupBy("load_id").agg(F.count(F.lit(1)).alias("_distinct"))
    late = late_readings(snapshots).groupBy("load_id").agg(F.count(F.lit(1)).alias("_late"))
    base = snapshots.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku").alias("skus"),
        F.count_if(F.col("sku").isNull()).alias("null_sku_rows"),
        F.count_if(F.col("inventory_quantity").isNull()).alias("null_quantity_rows"),
        F.min("update_time").alias("min_update_time"),
        F.max("update_time").alias("max_update_time"),
    )
    return (
        base.join(distinct_rows, "load_id", "left")
        .join(late, "load_id", "left")
        .select(
            "load_id",
            "rows",
            "skus",
            "null_sku_rows",
            "null_quantity_rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "min_update_time",
            "max_update_time",
            F.coalesce(F.col("_late"), F.lit(0)).cast("bigint").alias("late_rows"),
        )
    )


def busiest_skus(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the most readings and their share of all rows."""
    total = snapshots.select(F.count(F.lit(1))).scalar()
    counts = snapshots.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("sku").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("sku").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "sku",
        "readings",
        (F.col("readings") / total).alias("share"),
    )


def approx_distinct_skus(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per warehouse part and month: exact readings and a HyperLogLog++ SKU estimate."""
    return (
        snapshots.where(F.col("sku").isNotNull())
        .groupBy(warehouse_part("sku").alias("warehouse"), F.date_trunc("month", "update_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.greatest(F.approx_count_distinct("sku", rsd), F.lit(1)).cast("bigint").alias("approx_skus"),
        )
    )


def sample_readings(snapshots: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``.

    A hash of the row, the number of its copy and the seed decides, so the same
    rows give the same sample however they are partitioned.
    """
    columns = [F.col(c) for c in snapshots.columns]
    copies = snapshots.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
    draw = F.pmod(F.xxhash64(*columns, "_copy", F.lit(seed)), F.lit(1 << 40))
    return each.where(draw < int(fraction * (1 << 40))).select(*columns)
