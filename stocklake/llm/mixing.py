"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times,
and gives what is left of the target to a sample.  Each document draws a
uniform number u; with p the chance it should have, it ranks by the odds of u
divided by the odds of p, and the smallest ranks are taken until the target is
full.  So the sample's size is fixed while documents keep unequal chances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.session import work_root

WORDS = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets (source, source_size, target) from one row (source, source_size) a source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the total size.  A target stops at ``most`` times its source's
    size, and the others share the excess by weight: so it is the smaller of
    that limit and weight * level, with one level for all.  One task orders the
    rows, which are one per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn % len(weights)])
    rows = rows.withColumn("limit", most * F.col("source_size"))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
    rows = rows.withColumn("level", (F.col("total") - full_before) / weight_left)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    rows = rows.withColumn("level", F.max(fits).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    weight: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: (columns but text, size, source_size, target, copies).

    ``docs`` needs text and source.  ``weight`` names a column of relative
    chances within a source (null or below 0: 0); without one they are equal.
    No document is taken more than ``ceil(most)`` times.  After the ranked
    documents that fit, the one whose length comes closest to the rest of the
    target is added if that brings the source nearer to it.  The choice depends
    on the rows and the seed alone: rows that are equal in every column may
    stand in for each other.  Null texts have size 0 and are taken as chance
    has it.  Names that start with an underscore are used inside.
    """
    work_root(docs.sparkSession)
    kept = [F.col(c) for c in docs.columns if c not in ("text", "size", "source_size", "target", "copies")]
    chance = F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)), F.lit(0.0)) if weight else F.lit(1.0)
    key = F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in ("text", "source", *(["doc_id"] if "doc_id" in docs.columns else []))])
    rows = docs.select(
        *kept, word_count(F.col("text")).alias("size"), chance.alias("_weight"), key.alias("_key"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint()

    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("_weight") * F.col("size")).alias("_weighted"))
    targets = source_targets(by_source.select("source", "source_size"), weights, share, most).join(
        by_source.select(F.col("source").alias("_source"), "_weighted"), F.col("source").eqNullSafe(F.col("_source"))
    ).select("_source", "source_size", "target", "_weighted")
    expected = F.when(F.col("_weighted") > 0, F.least(F.lit(float(most)), F.col("_weight") * F.col("target") / F.col("_weighted"))).otherwise(0.0)
    uniform = (F.shiftrightunsigned("_key", 11).cast("double") + 0.5) / float(1 << 53)
    part = F.col("_expected") - F.col("_whole")
    rank = (uniform / (1 - uniform)) / (part / (1 - part))
    rows = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_expected", expected).withColumn("_whole", F.floor("_expected"))
        .withColumn("_rank", F.when(part > 0, rank))
        .withColumn("_bin", F.floor(F.col("_rank") / (1 + F.col("_rank")) * BINS))
        .drop("_weight", "_weighted", "_expected", "_key")
        .checkpoint()
    )

    # the words before each bin of ranks tell in which bin the target is reached
    bins = rows.groupBy("_source", "_bin").agg(
        F.sum(F.when(F.col("_bin").isNotNull(), F.col("size")).otherwise(0)).alias("_words"),
        F.sum(F.col("_whole") * F.col("size")).alias("_certain"), F.first("target").alias("_target"),
    )
    earlier = Window.partitionBy("_source").orderBy(F.col("_bin").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(
        F.col("_source").alias("_s"), F.col("_bin").alias("_b"), "_words",
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"),
        (F.col("_target") - F.sum("_certain").over(Window.partitionBy("_source"))).alias("_room"),
    ).where("_b is not null")
    rows = rows.join(bins, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")), "left").drop("_s", "_b")
    whole_bin = F.col("_before") + F.col("_words") <= F.col("_room")
    split_bin = ~whole_bin & (F.col("_before") <= F.col("_room"))
    easy = rows.where(F.col("_bin").isNull() | ~split_bin).withColumn("_more", F.coalesce(whole_bin, F.lit(False)).cast("long"))
    through = F.sum("size").over(Window.partitionBy("_source").orderBy("_rank", "_row").rowsBetween(Window.unboundedPreceding, 0))
    hard = rows.where(split_bin).withColumn("_more", (F.col("_before") + through <= F.col("_room")).cast("long"))
    rows = easy.unionByName(hard).checkpoint()

    # one more document a source fills the gap that is left
    gaps = rows.groupBy("_source").agg(
        (F.first("target") - F.sum((F.col("_whole") + F.col("_more")) * F.col("size"))).alias("_gap")
    ).select(F.col("_source").alias("_s"), "_gap")
    free = rows.where("_more = 0 and _rank is not null and size > 0").select("_source", "size", "_rank", "_row")
    last = (
        free.join(gaps, F.col("_source").eqNullSafe(F.col("_s"))).where("abs(_gap - size) < abs(_gap)")
        .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("_gap") - F.col("size")), "_rank", "_row")).alias("_best"))
        .select(F.col("_best._row").alias("_row"), F.lit(1).alias("_last"))
    )
    copies = (F.col("_whole") + F.col("_more") + F.coalesce("_last", F.lit(0))).cast("long")
    names = [c for c in docs.columns if c not in ("text", "size", "source_size", "target", "copies")]
    return rows.join(last, "_row", "left").select(*names, "size", "source_size", "target", copies.alias("copies"))
