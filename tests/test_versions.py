"""Versions of current stock, the history of the warehouse list, the stock ledger and the age of stock; written-out rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from stocklake.plans import versions
from stocklake.plans.pipelines import Layers
from stocklake.sources import sheets, tables
from tests.conftest import data_dir

EXPORTS = "file_name string, content string"


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def product(day, *lines, n=0):
    return (f"exports/product/product_202401{day:02d}T000000Z_{n}.csv", "﻿sku,inventory_quantity\r\n" + "\r\n".join(lines))


def warehouse(day, *lines, n=0):
    return (f"exports/warehouse/warehouse_202401{day:02d}T000000Z_{n}.csv", "warehouse_name,warehouse_id,country\n" + "\n".join(lines))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def changes(spark, layers):
    return rows(versions.stock_version_changes(spark, layers).select("version", "sku", "inventory_quantity", "rows_before", "rows_after"))


def test_each_export_makes_a_version(spark):
    layers = Layers.fresh()
    first = [product(1, "A-1,5", "A-1,5", ",7"), product(2, "A-1,5 ", "B-1,many"), product(3, ",,", ""), product(4, "A-1,5", ",7", "a-1,5")]
    assert versions.load_stock_versions(spark.createDataFrame(first, EXPORTS), layers) == 2
    assert changes(spark, layers) == [(1, "A-1", 5, 0, 2), (1, None, 7, 0, 1), (2, "A-1", 5, 2, 1), (2, "a-1", 5, 0, 1)]
    more = [*first, product(2, "C-1,1", n=1), product(4, "A-1,5", n=1)]
    assert versions.load_stock_versions(spark.createDataFrame(more, EXPORTS), layers) == 3
    assert versions.load_stock_versions(spark.createDataFrame(more, EXPORTS), layers) == 3
    assert rows(spark.table(f"{layers.bronze}.current_stock")) == [("A-1", 5, at(4))]
    assert versions.stock_version(spark, layers, 1).count() == 3
    assert [r[1] for r in rows(spark.table(f"{layers.bronze}.stock_version_rejects"))] == ["a quantity is not a whole number", "a later export was loaded before"]
    assert rows(spark.table(f"{layers.bronze}.stock_version_log").select("version", "rows_written")) == [(1, 3), (2, 3), (3, 1)]


def test_a_stopped_load_leaves_the_version_before(spark, monkeypatch):
    layers = Layers.fresh()
    one, two = product(1, "A-1,5"), product(2, "B-1,6")
    versions.load_stock_versions(spark.createDataFrame([one], EXPORTS), layers)
    monkeypatch.setattr(versions, "_complete_versions", lambda *_: 1 / 0)  # the rows are written, the log is not
    with pytest.raises(ZeroDivisionError):
        versions.load_stock_versions(spark.createDataFrame([one, two], EXPORTS), layers)
    monkeypatch.undo()
    assert rows(spark.table(f"{layers.bronze}.current_stock")) == [("A-1", 5, at(1))]
    assert versions.load_stock_versions(spark.createDataFrame([one, two], EXPORTS), layers) == 2
    assert rows(spark.table(f"{layers.bronze}.current_stock")) == [("B-1", 6, at(2))]
    assert changes(spark, layers) == [(1, "A-1", 5, 0, 1), (2, "A-1", 5, 1, 0), (2, "B-1", 6, 0, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_equal_loading_one_by_one(spark, scale):
    exports = tables.sheet_exports(spark, data_dir(scale))
    lines = sheets.parse_exports(exports).collect()
    bad = {r.file_name for r in sheets.quantity_problems(sheets.parse_exports(exports)).collect()}
    files = sorted({(r.captured_at, r.file_name) for r in lines if r.file_name not in bad})
    expected, before = [], Counter()
    for version, (captured, name) in enumerate(files, start=1):
        now = Counter((r.sku, int(r.inventory_quantity)) for r in lines if r.file_name == name)
        expected += [(version, name, captured, *k, before[k], now[k]) for k in now.keys() | before.keys() if now[k] != before[k]]
        before = now
    assert expected and rows(versions.versioned_stock_load(spark, data_dir(scale))) == sorted(expected, key=str)


def test_periods_of_the_warehouse_list(spark):
    layers = Layers.fresh()
    sheets_so_far = [
        warehouse(1, "North,AAA111,peru", "Old,BBB222,", ",,"), warehouse(2, "North , AAA111 ,peru", "First,BBB222,", "Old,BBB222,", "No id,,peru"),
        warehouse(3, ",,", ""), warehouse(4, "North,AAA111,peru"), warehouse(6, "South,AAA111,peru", "Old,BBB222,"), warehouse(6, "Ignored,AAA111,peru", n=-1),
    ]
    expected = [("AAA111", "North", "peru", at(1), at(6)), ("AAA111", "South", "peru", at(6), None), ("BBB222", "Old", None, at(1), at(4)), ("BBB222", "Old", None, at(6), None)]
    late = sheets_so_far.pop(3)
    versions.load_warehouse_history(spark.createDataFrame(sheets_so_far, EXPORTS), layers)
    everything = spark.createDataFrame([late, *sheets_so_far], EXPORTS)
    assert versions.load_warehouse_history(everything, layers) == 1
    assert rows(spark.table(f"{layers.bronze}.warehouse_history")) == sorted(expected, key=str)
    assert versions.load_warehouse_history(everything, layers) == 0
    assert versions.load_warehouse_history(spark.createDataFrame([*sheets_so_far, late, warehouse(7, "South,AAA111,peru")], EXPORTS), layers) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_warehouse_periods_equal_walking_the_exports(spark, scale):
    lines = sheets.parse_exports(tables.sheet_exports(spark, data_dir(scale)), "warehouse").orderBy("line_number").collect()
    newest = {}
    for r in lines:
        newest[r.captured_at] = max(newest.get(r.captured_at, ""), r.file_name)
    open_now, expected = {}, []
    for captured in sorted(newest):
        held = {r.warehouse_id: (r.warehouse_name, r.country) for r in lines if r.file_name == newest[captured] and r.warehouse_id is not None}
        for key, (value, since) in list(open_now.items()):
            if held.get(key) != value:
                expected.append((key, *value, since, captured))
                del open_now[key]
        for key, value in held.items():
            open_now.setdefault(key, (value, captured))
    expected += [(key, *value, since, None) for key, (value, since) in open_now.items()]
    assert expected and rows(versions.warehouse_history(spark, data_dir(scale))) == sorted(expected, key=str)


READINGS = "sku string, inventory_quantity long, update_time timestamp, load_id long"


def snapshots(spark):
    day = [("A-1", 10, at(1)), ("A-1", 4, at(2)), ("A-1", 3, at(2)), ("A-1", 9, at(3)), ("A-1", 9, at(3)), ("A-1", 7, at(3, 5)), ("A-1", 12, at(3, 6)), ("A-1", None, at(9, 1))]
    return spark.createDataFrame([(*r, 1) for r in [*day, ("B-1", -2, at(1)), ("C-1", 5, at(1)), (None, 3, at(9, 2))]], READINGS)
