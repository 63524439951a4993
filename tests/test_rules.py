"""Column rules and per-reading movements on small hand-built inputs."""

import datetime as dt

from stocklake.functions import clean_text, is_whole_number, product_id, warehouse_part
from stocklake.operators import stockouts
from stocklake.operators.warehouse import apply_demand_rows, sku_problem

T0 = dt.datetime(2024, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Edge cases: first reading, running out, staying out, restock, top-up, nulls,
# negatives, a SKU that starts at zero, and a tie in time.
EDGE_ROWS = [
    ("AAA-001", 3, at(0)), ("AAA-001", 0, at(5)), ("AAA-001", 0, at(10)), ("AAA-001", 8, at(15)),
    ("AAA-001", 8, at(20)), ("AAA-001", 12, at(25)), ("AAA-001", 0, at(30)),
    ("BBB-002", 5, at(0)), ("BBB-002", None, at(5)), ("BBB-002", 9, at(10)),
    ("CCC-003", -2, at(0)), ("CCC-003", 0, at(5)),
    ("DDD-004", 0, at(0)),
    ("EEE-005", 6, at(0)), ("EEE-005", 1, at(0)),
]


def edge_frame(spark):
    return spark.createDataFrame(EDGE_ROWS, "sku string, inventory_quantity bigint, update_time timestamp")


def test_sku_parts(spark):
    df = spark.createDataFrame([("A-1-2",), ("A-",), ("A",), (None,), ("ABC123-00000123",)], "sku string")
    rows = df.select(warehouse_part("sku"), product_id("sku")).collect()
    assert [tuple(r) for r in rows] == [("A", "1"), ("A", ""), ("A", None), (None, None), ("ABC123", "00000123")]


def test_clean_text_and_whole_numbers(spark):
    df = spark.createDataFrame([("  OBR\u00a0",), ("\ufeffsku",), ("\u00a0 ",), ("12",), ("-3",), ("+7",),
                                ("4.5",), ("1,234",), ("99999999999999999999",)], "t string")
    out = df.select(clean_text("t").alias("c"), is_whole_number(clean_text("t")).alias("ok")).collect()
    assert [r.c for r in out[:3]] == ["OBR", "sku", None]
    assert [r.ok for r in out[3:]] == [True, True, True, False, False, False]


def test_apply_demand_floor_and_exclusion(spark):
    draws = spark.createDataFrame([(1, "KEN-1", 5), (2, "OBR-1", 5), (3, "OBR-1", None)],
                                  "draw_id bigint, sku string, demand bigint")
    stock = spark.createDataFrame([("KEN-1", 3), ("OBR-1", 3), ("OBR-1", 3)], "sku string, inventory_quantity bigint")
    out = sorted(tuple(r) for r in apply_demand_rows(draws, stock).select("draw_id", "new_quantity").collect())
    assert out == [(1, 0), (2, 10), (2, 10), (3, None), (3, None)]


def test_restock_times_edge_cases(spark):
    for rows_per_bucket in (0, 2):
        got = sorted(tuple(r) for r in stockouts.restock_times(edge_frame(spark), rows_per_bucket).collect())
        assert got == [
            ("AAA-001", at(5), at(15), 600),
            ("AAA-001", at(30), None, None),
            ("CCC-003", at(5), None, None),
            ("DDD-004", at(0), None, None),
        ]


def test_sku_problems(spark):
    df = spark.createDataFrame([(None,), (" A-1",), ("ABC1230000123",), ("A-1-B",), ("-12",), ("abc-1",),
                                ("ABC-12x",), ("ABC-0012",)], "sku string")
    got = [r[0] for r in df.select(sku_problem("sku")).collect()]
    assert got == ["null", "padding", "no_hyphen", "extra_segment", "empty_part", "lower_case", "bad_product_id", None]
