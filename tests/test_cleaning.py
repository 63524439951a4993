"""Readings under one spelling of their keys, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from stocklake.functions import clean_text
from stocklake.operators.cleaning import checked_readings, clean_key

READINGS = "sku string, inventory_quantity long, update_time timestamp, load_id long"
PADDING = [" ", "\t", "\n", "\r\n", "\x0b", "\u00a0", "\ufeff", "\x85", "\u2028", " \x85", "\x85 ", "\u2003", "\x00"]


def test_keys_without_padding_are_cleaned_alike(spark):
    keys = [None, "", "a-1", "\u00df-1", *PADDING, *(f"{p}a b-1" for p in PADDING), *(f"a{p}b-1{p}" for p in PADDING)]
    rows = spark.createDataFrame([(k,) for k in keys], "sku string")
    found = rows.select(clean_key("sku").alias("now"), F.upper(clean_text("sku")).alias("wanted")).collect()
    assert [r.now for r in found] == [r.wanted for r in found]


def test_every_reading_has_the_first_reason_against_it(spark):
    wanted = {
        "w1-1": None, " W1-01\u00a0": None, None: "no sku", " ": "no sku", "W1": "not one hyphen", "W1-1-1": "not one hyphen",
        "W1-": "product is not a number", "W1-1a": "product is not a number", "W1-1\n1": "product is not a number", "W1-\u0661": "product is not a number",
        "-1": "unknown warehouse", "W3-1": "unknown warehouse", "W 2-1": None,
    }
    time = dt.datetime(2024, 1, 1)
    rows = [(sku, 0, time, 1) for sku in wanted] + [("W1-1", None, time, 2), ("W1-1", -1, time, 3), ("W3-1", None, time, 4)]
    warehouses = spark.createDataFrame([("W1",), (" w1",), ("w 2 ",), ("",), (None,)], "warehouse_id string")
    checked = checked_readings(spark.createDataFrame(rows, READINGS), warehouses)
    found = {(r.sku, r.load_id): r.reason for r in checked.collect()}
    assert found == {(sku, 1): reason for sku, reason in wanted.items()} | {("W1-1", 2): "no quantity", ("W1-1", 3): "negative quantity", ("W3-1", 4): "unknown warehouse"}
    assert checked.count() == len(rows)


def test_patterns_are_kept_for_padded_keys(spark):
    plan = spark.createDataFrame([("a-1",)], "sku string").select(clean_key("sku"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan.partition("ELSE")[0]
