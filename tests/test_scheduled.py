"""Runs of scheduled reports, safe replacement of tables, and demand against stock; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklake.operators import stockouts
from stocklake.plans import pipelines, reports, scheduled
from stocklake.plans.pipelines import Layers
from stocklake.sinks import catalog, runs
from tests.conftest import data_dir

READINGS = "sku string, inventory_quantity long, update_time timestamp, load_id long"
DRAWS = "draw_id long, sku string, demand long, drawn_at timestamp"


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stopped(column):
    """The column, but the task that computes it fails."""
    return F.when(F.rand() >= 0, F.raise_error(F.lit("stopped"))).otherwise(F.col(column))


def test_a_stopped_replacement_keeps_the_old_content(spark):
    layers = Layers.fresh()
    catalog.create_namespace(spark, layers.bronze)
    table = f"{layers.bronze}.current"
    catalog.load_overwrite(spark.createDataFrame([("a", 1), ("a", 1)], "sku string, q long"), table)
    with pytest.raises(Exception, match="stopped"):
        catalog.load_overwrite(spark.createDataFrame([("b", 2)], "sku string, q long").withColumn("sku", stopped("sku")), table)
    assert rows(spark.table(table)) == [("a", 1), ("a", 1)]
    old = spark.table(table)
    report = catalog.load_overwrite(old.union(old.limit(1)).withColumn("sku", F.upper("sku")), table)  # reads the table it replaces
    assert rows(spark.table(table)) == [("A", 1)] * 3 and (report.rows_written, report.table_rows) == (3, 3)
    assert catalog.load_append(old.limit(1), table).table_rows == 4


def test_the_warehouse_list_survives_a_run_without_exports(spark):
    layers, exports = Layers.fresh(), "file_name string, content string"
    sheet = ("exports/warehouse/warehouse_20240101T010000Z_0.csv", "warehouse_name,warehouse_id,country\nName,AAA111,peru")
    pipelines.load_warehouse_sheet(spark.createDataFrame([sheet], exports), layers)
    with pytest.raises(RuntimeError, match="no warehouse export"):
        pipelines.load_warehouse_sheet(spark.createDataFrame([], exports), layers)
    assert spark.table(f"{layers.bronze}.warehouse_overview").count() == 1


def test_late_readings_restate_closing_stock(spark):
    layers = Layers.fresh()
    catalog.create_namespace(spark, layers.silver)
    # (reading, day on which its load arrives)
    readings = [("A-1", 5, at(1, 9), 1), ("A-1", 4, at(1, 10), 3), ("B-1", 7, at(2), 2), ("B-1", None, at(3), 3), (None, 1, at(1), 1), ("C-1", 2, at(2, 1), 9), ("A-1", 5, at(1, 9), 1)]
    table, snap = f"{layers.silver}.closing", spark.createDataFrame(readings, READINGS)
    arrived = F.timestamp_seconds(F.unix_seconds(F.lit(at(1)).cast("timestamp")) + F.col("load_id") * 86_400)  # load n arrives as day n ends
    days = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    scheduled.run_closing_stock(snap, table, *days, arrived, at(1))
    on_time = rows(runs.run_rows(spark, table).select("run_date", "sku", "inventory_quantity"))
    assert on_time == sorted([(dt.date(2024, 1, d), "A-1", 5 if d < 3 else 4) for d in (1, 2, 3, 4)] + [(dt.date(2024, 1, d), "B-1", 7) for d in (2, 3, 4)], key=str)
    for _ in range(2):
        scheduled.run_closing_stock(snap, table, *days)
        found = rows(scheduled.closing_stock_restatements(spark, table))
        assert found == sorted(
            [(dt.date(2024, 1, d), "A-1", at(d + 1), 5, at(1, 9), 4, at(1, 10)) for d in (1, 2)]
            + [(dt.date(2024, 1, d), "C-1", at(d + 1), None, None, 2, at(2, 1)) for d in (2, 3, 4)], key=str,
        )
    assert rows(runs.run_rows(spark, table, first=True).select("run_date", "sku", "inventory_quantity")) == on_time


def test_monthly_reports_are_rebuilt_from_the_exports_of_their_time(spark):
    def sheet(kind, stamp, *lines):
        header = {"product": "sku,inventory_quantity", "warehouse": "warehouse_name,warehouse_id,country"}[kind]
        return f"exports/{kind}/{kind}_{stamp}Z_0.csv", "\n".join([header, *lines])

    files = [
        sheet("warehouse", "20240110T000000", "One,AAA111,peru"), sheet("product", "20240111T000000", "AAA111-01,5", "AAA111-01,5", "BBB222-01,1"),
        sheet("product", "20240131T235959", "AAA111-01,many"), sheet("product", "20240201T000000", "AAA111-01,6"),
        sheet("warehouse", "20240315T000000", "New,AAA111,peru", "Two,BBB222,chile"),
    ]
    exports, layers, month = spark.createDataFrame(files, "file_name string, content string"), Layers.fresh(), lambda m: dt.datetime(2024, m, 1)
    expected = sorted([
        *[(month(2), "One", "AAA111", "peru", "01", 5, month(1))] * 2, (month(3), "One", "AAA111", "peru", "01", 6, month(1)), (month(4), "New", "AAA111", "peru", "01", 6, month(3)),
    ], key=str)
    due = scheduled.backfill_monthly_report(exports, layers)
    gold = f"{layers.gold}.monthly_report_history"
    assert len(due) == 3 and rows(spark.table(gold)) == expected
    for again in ([due[2]], [due[0], due[1]]):
        assert scheduled.backfill_monthly_report(exports, layers, again) == again
        assert rows(spark.table(gold)) == expected
    assert spark.table(f"{layers.silver}.rejected_report_lines").count() == 1


def test_expected_restock_times_match_hours_taken_one_by_one(spark):
    outs = [("A-1", at(1, 22, 30), at(2, 1, 5)), ("A-2", at(2, 3), at(4, 3, 59)), ("A-1", at(5, 1), at(5, 1, 1)), ("A-9", at(9, 23), None), ("B-1", at(9), None)]
    now = at(10, 7, 20)
    restocks = spark.createDataFrame(outs, "sku string, out_at timestamp, restocked_at timestamp").withColumn("seconds_to_restock", F.lit(1).cast("long"))
    found = {r.sku: r for r in stockouts.restock_forecast_by_hour(restocks, F.lit(now)).collect()}
    out, back = [0] * 24, [0] * 24
    for sku, a, b in outs:
        hour = a.replace(minute=0)
        while sku[0] == "A" and hour <= (b or now):
            out[hour.hour] += 1
            hour += dt.timedelta(hours=1)
        if b:
            back[b.hour] += 1
    still, mean = 1.0, 0.0
    for k in range(1, 20_000):
        chance = back[(now.hour + k) % 24] / max(1, out[(now.hour + k) % 24])
        mean, still = mean + k * still * chance, still * (1 - chance)
    assert found.keys() == {"A-9", "B-1"} and found["A-9"].past_restocks == 3 and found["A-9"].expected_hours == pytest.approx(mean)
    assert abs((found["A-9"].expected_restock_at - at(10, 7)).total_seconds() - mean * 3600) <= 0.5
    assert tuple(found["B-1"])[2:] == (0, None, None)


def test_every_open_stockout_has_a_forecast(spark):
    folder = data_dir("sf0.001")
    found = reports.restock_forecast_by_hour(spark, folder).select("sku", "out_at")
    still_out = reports.restock_times(spark, folder).where("restocked_at is null").select("sku", "out_at")
    assert rows(found) == rows(still_out) and found.count() > 0
