"""CSV exports for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file with a header row, replacing an earlier export at ``path``.

    Cells keep their spaces.  Only the finished rows meet in the one task that
    writes the file; the work before stays parallel.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_export(spark, path: str) -> DataFrame:
    """Read an export back with its header; every column is text, empty fields null."""
    return spark.read.options(header="true", quote='"', escape='"', inferSchema="false", multiLine="true").csv(path)
