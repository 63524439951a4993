"""Previous and next row of each key in time order, safe under key skew.

A plain ``lag``/``lead`` window partitioned by SKU sends every reading of a
SKU to one task.  One SKU may hold a large share of all readings, so that
task would carry a large share of the table.  ``with_neighbors`` instead:

1. counts rows per key (a partial aggregate; only one row per key is
   shuffled) and calls a key *hot* when it has more than
   ``rows_per_bucket`` rows.  There is at most one hot key for that many input
   rows, so their table is broadcast: a join by shuffle would bring all
   rows of a hot key together again;
2. splits each hot key into time buckets of about ``rows_per_bucket`` rows
   (bucket = offset of the time from the key's first time, divided by a
   per-key width); other keys keep a single bucket;
3. runs the window over (key, bucket), so the shuffle is balanced;
4. repairs the first row of each bucket (its predecessor lives in the
   previous non-empty bucket) and the last row (its successor lives in the
   next one) from a table of bucket edges, about one row per
   ``rows_per_bucket`` input rows.

Buckets follow the primary time order, so rows tied in time always share a
bucket and the tiebreak columns order them as in a plain window.

Tasks sort their rows in memory, so the number of shuffle partitions decides how
much a task holds (``split_shuffles``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.session import split_shuffles

ROWS_PER_BUCKET_CONF = "stocklake.skew.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 100_000


def rows_per_bucket_setting(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_BUCKET


def _order_columns(time_col: str, tiebreak: Sequence[tuple[str, bool]]) -> list[Column]:
    cols = [F.col(time_col).asc_nulls_first()]
    for name, nulls_first in tiebreak:
        cols.append(F.col(name).asc_nulls_first() if nulls_first else F.col(name).asc_nulls_last())
    return cols


def _order_struct_fields(time_col: str, tiebreak: Sequence[tuple[str, bool]]) -> list[Column]:
    """Struct fields that compare like the window order (null is lowest in a struct)."""
    fields = [F.col(time_col).alias("_o0")]
    for i, (name, nulls_first) in enumerate(tiebreak, start=1):
        if not nulls_first:
            fields.append(F.col(name).isNull().alias(f"_o{i}n"))
        fields.append(F.col(name).alias(f"_o{i}"))
    return fields


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[tuple[str, bool]] = (),
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``prev`` and ``next_<c>`` for each in ``next``.

    Rows are grouped by ``keys`` (null keys form one group) and ordered by
    ``time_col`` ascending, then by each ``(column, nulls_first)`` tiebreak
    ascending.  The first row of a group gets null ``prev_*`` values and the
    last gets null ``next_*`` values, exactly as ``lag``/``lead`` would.
    ``rows_per_bucket`` of 0 runs one plain window per key.
    """
    keys, prev, nxt = list(keys), list(prev), list(next)
    order = _order_columns(time_col, tiebreak)
    if rows_per_bucket is None:
        rows_per_bucket = rows_per_bucket_setting(df)

    def window_values(frame: DataFrame, partition: list[str]) -> DataFrame:
        w = Window.partitionBy(*partition).orderBy(*order)
        cols = {f"prev_{c}": F.lag(c).over(w) for c in prev}
        cols.update({f"next_{c}": F.lead(c).over(w) for c in nxt})
        if rows_per_bucket:
            cols["_first"] = F.lag(F.lit(True)).over(w).isNull()
            cols["_last"] = F.lead(F.lit(True)).over(w).isNull()
        return frame.withColumns(cols)

    if not rows_per_bucket:
        return window_values(df, keys)

    split_shuffles(df.sparkSession)
    t_us = F.unix_micros(F.col(time_col))
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1"))
        .where(F.col("_n") > rows_per_bucket)
    )
    span = (F.col("_t1") - F.col("_t0") + 1).cast("double")
    hot = stats.select(
        *[F.col(k).alias(f"_h_{k}") for k in keys],
        F.col("_t0").alias("_h_t0"),
        F.greatest(F.lit(1), F.ceil(span * rows_per_bucket / F.col("_n"))).cast("bigint").alias("_h_w"),
    )

    tagged = df.join(F.broadcast(hot), _null_safe_on(df, hot, [(k, f"_h_{k}") for k in keys]), "left")
    bucket = F.when(
        F.col("_h_w").isNotNull(),
        F.coalesce(F.floor((t_us - F.col("_h_t0")) / F.col("_h_w")), F.lit(-1)),
    ).otherwise(F.lit(0)).cast("bigint")
    tagged = tagged.withColumn("_bucket", bucket).withColumn("_hot", F.col("_h_w").isNotNull())
    tagged = tagged.drop(*[f"_h_{k}" for k in keys], "_h_t0", "_h_w")

    # Edges of every hot bucket: its first and last row in window order.
    payload = _order_struct_fields(time_col, tiebreak) + [
        F.col(c).alias(f"_v_{c}") for c in dict.fromkeys(prev + nxt)
    ]
    edge_row = F.struct(*payload)
    edges = (
        tagged.where("_hot")
        .groupBy(*keys, "_bucket")
        .agg(F.min(edge_row).alias("_head"), F.max(edge_row).alias("_tail"))
    )
    kw = Window.partitionBy(*keys).orderBy("_bucket")
    carry_cols = [F.col(k).alias(f"_e_{k}") for k in keys] + [F.col("_bucket").alias("_e_bucket")]
    if prev:
        carry_cols.append(F.lag("_tail").over(kw).alias("_before"))
    if nxt:
        carry_cols.append(F.lead("_head").over(kw).alias("_after"))
    carry = edges.select(*carry_cols)

    windowed = window_values(tagged, keys + ["_bucket"])
    on = _null_safe_on(windowed, carry, [(k, f"_e_{k}") for k in keys] + [("_bucket", "_e_bucket")])
    joined = windowed.join(F.broadcast(carry), on & windowed["_hot"], "left")
    fixes = {}
    for c in prev:
        fixes[f"prev_{c}"] = F.when(
            F.col("_hot") & F.col("_first"), F.col("_before").getField(f"_v_{c}")
        ).otherwise(F.col(f"prev_{c}"))
    for c in nxt:
        fixes[f"next_{c}"] = F.when(
            F.col("_hot") & F.col("_last"), F.col("_after").getField(f"_v_{c}")
        ).otherwise(F.col(f"next_{c}"))
    out = joined.withColumns(fixes)
    drop = [f"_e_{k}" for k in keys] + ["_e_bucket", "_bucket", "_hot", "_first", "_last"]
    drop += [c for c in ("_before", "_after") if c in out.columns]
    return out.drop(*drop)
