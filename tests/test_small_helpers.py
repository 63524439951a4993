"""Load stamps, JSON rows and reports without reference SQL, on rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stocklake.functions.records import json_record
from stocklake.operators import history
from stocklake.plans.hosted import stamp_if_missing

READINGS = "sku string, inventory_quantity long, update_time timestamp, load_id long"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_stamp_is_added_only_without_the_column(spark):
    instant = F.lit(dt.datetime(2024, 1, 5, 10, 15, 30, 999_000)).cast("timestamp")
    plain = spark.createDataFrame([("A",)], "sku string")
    assert stamp_if_missing(plain, instant).first().update_time == dt.datetime(2024, 1, 5, 10, 15, 30)
    stamped = spark.createDataFrame([("A", "2024-01-01 00:00:00"), ("B", None)], "sku string, update_time string")
    assert [r.update_time for r in stamp_if_missing(stamped, instant).orderBy("sku").collect()] == [at(1), None]


def test_json_rows_keep_nulls_and_order(spark):
    rows = spark.createDataFrame([('a"b ', None, at(1, 2))], "sku string, inventory_quantity long, update_time timestamp")
    text = rows.select(json_record("sku", "inventory_quantity", "update_time")).first()[0]
    assert json.loads(text) == {"sku": 'a"b ', "inventory_quantity": None, "update_time": "2024-01-01T02:00:00.000000Z"}
    assert list(json.loads(text)) == ["sku", "inventory_quantity", "update_time"]


def test_daily_levels_by_hand(spark):
    readings = [("A", 4, at(1, 12), 1), ("A", 9, at(1, 12), 1), ("A", 3, at(3, 6), 2), ("A", None, at(2), 2), (None, 1, at(1), 1), ("A", 3, at(3, 6), 3)]
    snap = spark.createDataFrame(readings, READINGS)
    found = {r.day.day: tuple(r)[2:] for r in history.time_weighted_stock(snap).collect()}
    assert found == {1: (43_200.0, 9.0, 9, 9), 2: (86_400.0, 9.0, 9, 9), 3: (86_400.0, 4.5, 3, 9)}
    closing = {r.day.day: (r.inventory_quantity, r.carried) for r in history.daily_closing_stock(snap, F.lit(dt.date(2024, 1, 4))).collect()}
    assert closing == {1: (9, False), 2: (9, True), 3: (3, False), 4: (3, True)}


def test_loads_are_counted_by_hand(spark):
    readings = [("A", 1, at(2), 1), ("A", 1, at(2), 1), ("A", None, at(1), 2), (None, 3, at(3), 2)]
    found = {r.load_id: (r.rows, r.skus, r.null_sku_rows, r.null_quantity_rows, r.repeated_rows, r.late_rows) for r in history.load_completeness(spark.createDataFrame(readings, READINGS)).collect()}
    assert found == {1: (2, 1, 0, 0, 1, 0), 2: (2, 1, 1, 1, 0, 1)}
