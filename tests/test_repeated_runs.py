"""Jobs that run again after new data arrived; all rows are made up for the tests."""

import datetime as dt

import pytest

from stocklake.operators import history
from stocklake.plans import pipelines
from stocklake.plans.pipelines import Layers
from stocklake.sinks import catalog
from stocklake.sinks.exports import export_csv, read_export

SCHEMA = "sku string, inventory_quantity long, update_time timestamp, load_id long"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_export_keeps_cells_as_they_are(spark, tmp_path):
    cells = [(" padded ", 'a "quoted", cell'), ("two\nlines", None), ("no-break ", "x")]
    export_csv(spark.createDataFrame(cells, "a string, b string").repartition(3), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert rows(read_export(spark, str(tmp_path / "out"))) == sorted(cells, key=str)


def test_sample_does_not_depend_on_partitions(spark):
    readings = spark.range(3000).selectExpr("cast(id % 900 as string) sku", "id % 7 q")
    samples = [rows(history.sample_readings(readings.repartition(n), 0.1)) for n in (1, 5)]
    assert samples[0] == samples[1] and 200 < len(samples[0]) < 400


def product_export(hour, *lines):
    return (f"exports/product/product_20240101T{hour:02d}0000Z_0000000.csv", "\n".join(["sku,inventory_quantity", *lines]))


def test_sheet_history_takes_each_file_once_after_a_stop(spark, monkeypatch):
    files = [product_export(1, "A-1,5", "A-1,5"), product_export(2, "A-1,many")]
    layers, append = Layers.fresh(), catalog.load_append

    def stopped(df, table):
        if table.endswith("task2"):
            raise InterruptedError
        return append(df, table)

    monkeypatch.setattr(catalog, "load_append", stopped)
    with pytest.raises(InterruptedError):
        pipelines.append_sheet_history(spark.createDataFrame(files, "file_name string, content string"), layers)
    monkeypatch.undo()
    written = []
    for new in ([], [], [product_export(3, "B-1,7")]):
        files += new
        written.append(pipelines.append_sheet_history(spark.createDataFrame(files, "file_name string, content string"), layers).rows_written)
    assert written == [2, 0, 1]
    assert spark.table(f"{layers.bronze}.rejected_exports").count() == 1


def test_newest_export_counts_even_without_lines(spark):
    files = [product_export(1, "A-1,5"), product_export(2, "A-1,6"), product_export(4, "A-1,many")]
    layers = Layers.fresh()
    for new, expected in (([], [6]), ([product_export(3)], [])):
        files += new
        pipelines.load_product_sheet(spark.createDataFrame(files, "file_name string, content string"), layers)
        assert [r.inventory_quantity for r in spark.table(f"{layers.bronze}.warehouse_product").collect()] == expected
