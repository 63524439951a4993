"""Plans and results that keep large tables cheap, on rows made up for the tests."""

import datetime as dt
import random
from stocklake.operators.sequence import with_neighbors
from stocklake.sources.sheets import parse_exports

READINGS = "sku string, inventory_quantity long, update_time timestamp, load_id long"


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_an_export_do_not_carry_its_text(spark):
    files = spark.createDataFrame([("x/warehouse/w_20240101T000000Z.csv", "warehouse_id,country\r\nA, NL\n\nB,")], "file_name string, content string")
    lines = parse_exports(files, "warehouse")
    assert [(r.line_number, r.warehouse_id, r.country) for r in lines.collect()] == [(2, "A", "NL"), (4, "B", None)]
    assert "content#" not in next(line for line in optimized(lines).splitlines() if "Generate posexplode" in line)


def test_frequent_keys_are_not_brought_together_by_a_join(spark):
    rows = spark.createDataFrame([("a", k) for k in range(40)], "sku string, k long").selectExpr("sku", "k", "timestamp_seconds(k) AS t")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_neighbors(rows, ["sku"], "t", prev=["k"], next=["k"], rows_per_bucket=5)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.k for r in found.where("prev_k = k - 1 OR next_k = k + 1").collect()) == list(range(40))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
