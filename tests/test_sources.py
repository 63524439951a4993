"""CSV export parsing and JSON insert validation on made-up inputs."""

import datetime as dt

from stocklake.sources import requests, sheets

# A made-up product export: BOM, CRLF, padding commas, a blank line, a
# quoted number with a comma, a padded cell, a no-break space and trailing
# comma-only lines.
PRODUCT_CSV = (
    "\ufeffsku,inventory_quantity,note,,,,,,\r\n"
    "QXA-7001\u00a0,7,,,,,,,\r\n"
    ",,,,,,,,\r\n"
    " QXB-7002 , 25 ,\"recount, shelf 4\",,,,,,\r\n"
    "QXC-7003,\"1,234\",,,,,,,\r\n"
    "QXD-7004,,,,,,,,\r\n"
    ",,,,,,,,\r\n,,,,,,,,"
)
WAREHOUSE_CSV = "warehouse_name,warehouse_id,country,,,,,,\ndepot_north\u00a0,QXA\u00a0,norway,,,,,,\n"


def exports(spark):
    return spark.createDataFrame(
        [("exports/product/product_20240127T034513Z_0000000.csv", PRODUCT_CSV),
         ("exports/warehouse/warehouse_overview_20240130T110500Z_0000000.csv", WAREHOUSE_CSV)],
        "file_name string, content string",
    )


def test_parse_product_export(spark):
    rows = sheets.parse_exports(exports(spark), "product").orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [2, 4, 5, 6]
    assert [r.sku for r in rows] == ["QXA-7001", "QXB-7002", "QXC-7003", "QXD-7004"]
    assert [r.inventory_quantity for r in rows] == ["7", "25", "1,234", None]
    assert rows[1].note == "recount, shelf 4"
    assert rows[0].captured_at == dt.datetime(2024, 1, 27, 3, 45, 13)


def test_quantity_quarantine_and_file_verdict(spark):
    scanned = sheets.parse_exports(exports(spark), "product")
    bad = sorted((r.line_number, r.reason) for r in sheets.quantity_problems(scanned).collect())
    assert bad == [(5, "not_integer"), (6, "empty")]
    verdicts = {r.file_passes for r in sheets.with_file_verdict(scanned).collect()}
    assert verdicts == {False}


def test_parse_warehouse_export(spark):
    rows = sheets.parse_exports(exports(spark), "warehouse").collect()
    assert [(r.warehouse_name, r.warehouse_id, r.country) for r in rows] == [
        ("depot_north", "QXA", "norway")]


def test_insert_request_validation(spark):
    # Made-up request bodies covering each accepted and rejected form.
    bodies = [
        '{"sku": "A-1", "inventory_quantity": 5, "update_time": "2024-01-05T10:15:00"}',
        '{"sku": "A-1\\u00a0", "inventory_quantity": null, "update_time": "2024-01-05 10:15:00.5+01:00"}',
        '{"sku": "A-1"}',
        '{"sku": "A-1", "inventory_quantity": "12", "update_time": "2024-01-05T10:15:00"}',
        '{"sku": "A-1", "inventory_quantity": 5, "update_ti',
        '',
        '{"sku": "A-1", "inventory_quantity": 5, "extra": 1}',
        '{"sku": 7, "inventory_quantity": 5}',
        '{"sku": "A-1", "inventory_quantity": 4.5}',
        '{"sku": "A-1", "update_time": "yesterday"}',
    ]
    df = spark.createDataFrame([(i, 1, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                               "request_id bigint, batch_id bigint, received_at timestamp, body string")
    out = {r.request_id: r for r in requests.parse_requests(df).collect()}
    assert [out[i].accepted for i in range(len(bodies))] == [True, True, True] + [False] * 7
    assert out[1].sku == "A-1\u00a0" and out[1].inventory_quantity is None
    assert out[1].update_time == dt.datetime(2024, 1, 5, 9, 15, 0, 500000)
    assert out[3].reason == "bad_quantity" and out[6].reason == "unknown_key" and out[7].reason == "bad_sku"
