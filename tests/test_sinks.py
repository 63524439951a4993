"""Catalog writes: rerun-safe appends, create-once, partition overwrite, truncate."""

import datetime as dt

import pytest

from stocklake.plans import pipelines
from stocklake.sinks import catalog
from stocklake.sources import tables
from tests.conftest import data_dir


def test_monthly_report_rerun_adds_nothing(spark):
    folder = data_dir("odd")
    layers = pipelines.Layers.fresh()
    wh, stock = tables.warehouses(spark, folder), tables.current_stock(spark, folder)
    first = pipelines.publish_monthly_stock(wh, stock, layers)
    second = pipelines.publish_monthly_stock(wh, stock, layers)
    assert first.rows_written == first.table_rows > 0
    assert second.rows_written == 0 and second.table_rows == first.table_rows
    gold = spark.table(f"{layers.gold}.warehouse_product_overview")
    assert gold.count() == first.table_rows


def test_create_table_as_fails_when_present(spark):
    folder = data_dir("sf0.001")
    layers = pipelines.Layers.fresh()
    catalog.create_namespace(spark, layers.silver)
    target = f"{layers.silver}.current_stock"
    wh, stock = tables.warehouses(spark, folder), tables.current_stock(spark, folder)
    report = pipelines.build_current_stock(wh, stock, target)
    with pytest.raises(RuntimeError):
        pipelines.build_current_stock(wh, stock, target)
    assert spark.table(target).count() == report.table_rows


def test_truncate_keeps_definition_and_accepts_appends(spark):
    folder = data_dir("sf0.001")
    layers = pipelines.Layers.fresh()
    table = pipelines.snapshot_history_table(spark, layers)
    snap = tables.snapshots(spark, folder)
    catalog.load_append(snap, table)
    catalog.truncate_table(spark, table)
    assert spark.table(table).count() == 0
    assert spark.table(table).dtypes == [("sku", "string"), ("inventory_quantity", "bigint"),
                                         ("update_time", "timestamp"), ("load_id", "bigint")]
    assert catalog.load_append(snap.limit(10), table).table_rows == 10
