"""The skew-safe neighbour operator equals a plain window, hot keys included."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stocklake.operators.sequence import with_neighbors


def test_bucketed_equals_plain_window(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        sku = "HOT-1" if i % 3 else rng.choice(["A-1", "B-2", None, "C-3"])
        q = rng.choice([None, 0, 1, 2, 5]) if i % 7 else None
        rows.append((sku, q, t0 + dt.timedelta(minutes=rng.randrange(0, 600))))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "sku string, q bigint, t timestamp")
    w = Window.partitionBy("sku").orderBy(F.col("t").asc(), F.col("q").asc_nulls_first())
    expected = df.select("sku", "q", "t", F.lag("q").over(w).alias("prev_q"), F.lag("t").over(w).alias("prev_t"),
                         F.lead("t").over(w).alias("next_t"))
    got = with_neighbors(df, ["sku"], "t", [("q", True)], prev=["q", "t"], next=["t"], rows_per_bucket=100)
    got = got.select("sku", "q", "t", "prev_q", "prev_t", "next_t")
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_shuffles_have_200_partitions_whatever_the_session_has(spark):
    held = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 600)
    try:
        rows = spark.createDataFrame([("a", 1), ("a", 2)], "sku string, k int").withColumn("t", F.timestamp_seconds("k"))
        found = with_neighbors(rows, ["sku"], "t", prev=["k"])
        assert ", 600)" not in found._jdf.queryExecution().toString()
        assert sorted(r.prev_k or 0 for r in found.collect()) == [0, 1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", held)
