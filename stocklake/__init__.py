"""stocklake: warehouse inventory analytics on Spark.

Loads stock snapshots from CSV exports, databases and streams into bronze
tables, derives silver tables of monthly stock and per-SKU movements, and
publishes gold views and reports (month-end stock per warehouse and country,
restock times, stock-out statistics).

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs; Python runs on executors only inside Arrow-batched pandas functions
where a stateful stream needs per-key logic.
"""

__version__ = "0.1.0"
