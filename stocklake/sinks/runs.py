"""Results of scheduled jobs, kept run by run.

A run is due at one time and happens at another: on time, late, or again after
corrections.  Each run's rows are stored beside those of other runs, and a log
names the runs that are complete.  Readers go by the log, so a run that was
stopped is never seen, and running again replaces nothing but what readers take as
the last result of that due time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklake.sinks import catalog

LOG = T.StructType([
    T.StructField("intended_run_time", T.TimestampType()),
    T.StructField("actual_run_time", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
])


def log_of(table: str) -> str:
    return f"{table}_runs"


def store_runs(rows: DataFrame, table: str, due: list[dt.datetime], actual: dt.datetime | None = None) -> str:
    """Store the rows of the runs that were ``due``, told apart by their column intended_run_time.

    Runs without rows count too.  ``actual`` is when they ran, now by default.
    Returns their run_id.
    """
    spark, run_id = rows.sparkSession, uuid.uuid4().hex
    rows = rows.withColumn("run_id", F.lit(run_id))
    catalog.create_table(spark, table, rows.schema, partition_by=["run_id"])
    catalog.create_table(spark, log_of(table), LOG)
    rows.select(*spark.table(table).columns).write.insertInto(table)
    actual = actual or dt.datetime.now(dt.timezone.utc)
    # one file, so the runs become complete at once
    spark.createDataFrame([(d, actual, run_id) for d in due], LOG).coalesce(1).write.insertInto(log_of(table))
    return run_id


def last_runs_sql(table: str, columns: list[str], first: bool = False) -> str:
    """SQL for the rows of each due time's last complete run, or of its first."""
    pick = "min_by" if first else "max_by"
    chosen = (
        f"SELECT intended_run_time, {pick}(run_id, struct(actual_run_time, run_id)) AS run_id "
        f"FROM {catalog.quote(log_of(table))} GROUP BY intended_run_time"
    )
    named = ", ".join(f"r.`{c}`" for c in columns)
    return f"SELECT {named} FROM {catalog.quote(table)} r JOIN ({chosen}) c ON r.run_id = c.run_id AND r.intended_run_time = c.intended_run_time"


def run_rows(spark: SparkSession, table: str, first: bool = False) -> DataFrame:
    """The rows of each due time's last complete run, or of its first."""
    return spark.sql(last_runs_sql(table, [c for c in spark.table(table).columns if c != "run_id"], first))
