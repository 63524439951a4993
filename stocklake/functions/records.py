"""Rows as JSON objects for row-by-row insertion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_record(*columns: str) -> Column:
    """One JSON object per row with exactly the given keys, in order.

    Nulls are written as ``null`` rather than dropped, and timestamps as
    ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT, "timeZone": "UTC"},
    )
