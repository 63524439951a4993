"""Catalog tables for the bronze, silver and gold layers.

Namespaces are catalog databases placed under a given location; tables
are Parquet.  Every writer returns a ``LoadReport`` with the rows the batch
wrote (counted while writing, through ``DataFrame.observe``), the table's
total rows afterwards and its column count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklake.session import work_root

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_number", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("table_rows", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


@dataclass(frozen=True)
class LoadReport:
    table_name: str
    rows_written: int
    table_rows: int
    column_count: int

    def __str__(self) -> str:
        return (f"loaded {self.rows_written} rows into {self.table_name}; "
                f"it now holds {self.table_rows} rows and {self.column_count} columns")


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist; an existing one is kept as it is."""
    loc = location or f"{work_root(spark)}/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{loc}'")
    return name


def create_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: list[str] | None = None) -> str:
    """Create an empty Parquet table if absent; an existing table is left alone."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({cols}) USING parquet{part}")
    return table


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _report(spark: SparkSession, table: str, written: int) -> LoadReport:
    t = spark.table(table)
    return LoadReport(table, int(written), t.count(), len(t.columns))


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _new_folder(spark: SparkSession, table: str) -> str:
    """An unused folder beside the table, for contents that will replace its own."""
    *database, name = table.split(".")
    home = spark.catalog.getDatabase(quote(database[0]) if database else spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{name}.contents/{uuid.uuid4().hex}"


def load_overwrite(df: DataFrame, table: str) -> LoadReport:
    """Replace the table's contents with the batch (creating the table if needed).

    The batch is written to a new folder, and the table is switched to it in one
    step of the catalog.  A run stopped before that leaves the old content, and
    readers never see a part.  ``df`` may read the table itself.  Folders of earlier
    contents stay, so queries that still read them end well; delete them when none does.
    """
    spark = df.sparkSession
    create_table(spark, table, df.schema)
    held = spark.table(table)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} has partitions; replace them one by one with overwrite_partition")
    counted, obs = _observed(df)
    path = _new_folder(spark, table)
    counted.select(*[F.col(quote(f.name)).cast(f.dataType) for f in held.schema]).write.parquet(path)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(quote(table))
    return _report(spark, table, obs.get["rows"])


def load_append(df: DataFrame, table: str) -> LoadReport:
    """Append the batch, keeping duplicates; columns are matched by name."""
    spark = df.sparkSession
    counted, obs = _observed(df)
    if table_exists(spark, table):
        counted.select(*spark.table(table).columns).write.insertInto(table)
    else:
        counted.write.mode("append").format("parquet").saveAsTable(table)
    return _report(spark, table, obs.get["rows"])


def refresh_append(df: DataFrame, table: str, keys: list[str] | None = None) -> LoadReport:
    """One run of a recurring query: append its full result.

    With ``keys``, rows whose key is already stored are skipped (null-safe
    anti join), so a rerun over the same inputs adds nothing and a key that
    was written first is never overwritten.
    """
    spark = df.sparkSession
    if keys and table_exists(spark, table):
        stored = spark.table(table).select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        on = reduce(lambda a, b: a & b, [df[k].eqNullSafe(stored[f"_k_{k}"]) for k in keys])
        df = df.join(stored, on, "left_anti")
    return load_append(df, table)


def create_table_as(df: DataFrame, table: str) -> LoadReport:
    """Write a query result once into a new table; fail, changing nothing, if it exists."""
    spark = df.sparkSession
    if table_exists(spark, table):
        raise RuntimeError(f"table {table} already exists")
    counted, obs = _observed(df)
    counted.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return _report(spark, table, obs.get["rows"])


def overwrite_partition(df: DataFrame, table: str, column: str, value: dt.date | dt.datetime) -> LoadReport:
    """``switch_partition`` with a report on the whole table."""
    return _report(df.sparkSession, table, switch_partition(df, table, column, value))


def switch_partition(df: DataFrame, table: str, column: str, value: dt.date | dt.datetime) -> int:
    """Replace one day's or time's partition of a partitioned table and keep every other one.

    As in ``load_overwrite``, the rows go to a new folder and the partition is switched
    to it in one step, so a stopped run leaves the old content.  Without rows the
    partition is left empty.  Returns the number of rows written.
    """
    spark = df.sparkSession
    fields = [f for f in spark.table(table).schema if f.name != column]
    counted, obs = _observed(df)
    path = _new_folder(spark, table)
    counted.select(*[F.col(quote(f.name)).cast(f.dataType) for f in fields]).write.parquet(path)
    literal = f"TIMESTAMP'{value:%Y-%m-%d %H:%M:%S}'" if isinstance(value, dt.datetime) else f"DATE'{value.isoformat()}'"
    # a new partition starts with its rows; one that exists is not touched by the first statement
    spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS PARTITION ({quote(column)} = {literal}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {quote(table)} PARTITION ({quote(column)} = {literal}) SET LOCATION '{path}'")
    spark.catalog.refreshTable(quote(table))
    return obs.get["rows"]


def create_view(spark: SparkSession, view: str, select_sql: str) -> str:
    """Publish a query as a catalog view; an existing view is kept."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quote(view)} AS {select_sql}")
    return view


def truncate_table(spark: SparkSession, table: str) -> LoadReport:
    """Remove every row and keep the table's name, columns and types."""
    spark.sql(f"TRUNCATE TABLE {quote(table)}")
    return _report(spark, table, 0)


def report_frame(spark: SparkSession, reports: list[tuple[int, LoadReport]]) -> DataFrame:
    """Load reports as a DataFrame: table_name, load_number, rows_written, table_rows, column_count."""
    rows = [(r.table_name, n, r.rows_written, r.table_rows, r.column_count) for n, r in reports]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)
