"""Readings under one spelling of their keys, and the rows that can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklake.functions import clean_text, warehouse_part

#: What ``clean_text`` removes from the ends of a text, and the line ends before which it also does.
_EDGE_CHARACTERS = " \t\n\x0b\f\r\u00a0\ufeff\x85\u2028\u2029"


def clean_key(key: Column | str) -> Column:
    """The key without white space and no-break spaces at its ends, in capitals.

    Only keys that begin or end with such a character go through the patterns of ``clean_text``.
    """
    key = F.col(key) if isinstance(key, str) else key
    clean = (key != "") & (F.btrim(key, F.lit(_EDGE_CHARACTERS)) == key)
    return F.upper(F.when(clean, key).otherwise(clean_text(key)))


def checked_readings(snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every reading with its clean key as ``clean_sku`` and why it can't be used as ``reason``, null if it can.

    A usable SKU is a known warehouse id, one hyphen and a number, with a quantity of 0 or more.
    """
    known = warehouses.select(clean_key("warehouse_id").alias("_warehouse")).where("_warehouse is not null").distinct()
    rows = snapshots.withColumn("clean_sku", clean_key("sku"))
    rows = rows.join(known, warehouse_part("clean_sku") == F.col("_warehouse"), "left")
    parts = F.split("clean_sku", "-")
    # one pattern tells usable rows, so that only the others are taken apart
    usable = F.col("clean_sku").rlike("^[^-]*-[0-9]+$") & F.col("_warehouse").isNotNull() & (F.col("inventory_quantity") >= 0)
    reason = (
        F.when(usable, None)
        .when(F.col("clean_sku").isNull(), "no sku")
        .when(F.size(parts) != 2, "not one hyphen")
        .when(~parts[1].rlike("^[0-9]+$"), "product is not a number")
        .when(F.col("_warehouse").isNull(), "unknown warehouse")
        .when(F.col("inventory_quantity").isNull(), "no quantity")
        .when(F.col("inventory_quantity") < 0, "negative quantity")
    )
    return rows.withColumn("reason", reason).drop("_warehouse")


def merged_readings(checked: DataFrame) -> DataFrame:
    """One row for each clean SKU and time: the largest quantity, and how many usable rows it stands for."""
    quantity, parts = F.col("inventory_quantity"), F.split("sku", "-")
    return checked.where("reason is null").groupBy(F.col("clean_sku").alias("sku"), "update_time").agg(
        F.max(quantity).alias("inventory_quantity"), F.count("*").alias("source_rows"), (F.min(quantity) != F.max(quantity)).alias("conflict")
    ).select("sku", parts[0].alias("warehouse_id"), parts[1].alias("product_id"), "update_time", "inventory_quantity", "source_rows", "conflict")
