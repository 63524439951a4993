"""Sharding by rendezvous hashing, with DataFrame functions alone.

Each record key draws a random score for every shard and goes to the shard
with the best one.  A shard's scores depend on nothing but the key, the
shard's number and its weight, so a new shard takes records only into itself
and the other records stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.session import work_root


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of a key; a null key has a shard as well.

    A shard receives keys in proportion to its weight, which must be above 0.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def cost(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("cost"), F.lit(shard).alias("shard"))

    costs = [cost(i, w) for i, w in enumerate(weights)]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with columns shard and slot in place of any they had.

    Slots number a shard's records from 0 without gaps.  Records are numbered
    within the part of the input that one task read, after the totals of the
    parts before it, so neither a large shard nor a frequent key meets in one
    task.  The result is written to the shared folder first, since the part
    numbers must not change between counting and numbering.
    """
    work_root(records.sparkSession)
    placed = (
        records.withColumn("shard", rendezvous_shard(F.col(key), weights))
        .withColumn("slot", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("slot", 33)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", part.alias("_part")).agg(F.count("*").alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("slot"))
    numbered = placed.withColumn("_part", part).withColumn("_within", within)
    columns = [F.col(c) if c != "slot" else (F.col("_start") + F.col("_within") - 1).alias("slot") for c in placed.columns]
    return numbered.join(starts, ["shard", "_part"]).select(*columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` of Parquet files for each shard."""
    sharded.write.partitionBy("shard").parquet(path)
