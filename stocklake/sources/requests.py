"""JSON rows sent for row-by-row insertion into the stock history.

A body is accepted when it is one JSON object whose keys are among sku,
inventory_quantity and update_time (a missing key means null), with sku a
string or null, inventory_quantity a JSON integer or null, and update_time
null or ``yyyy-MM-dd[T ]HH:mm:ss`` with optional fraction and offset (no
offset means UTC).  Types are checked on the parsed VARIANT value, so a
quantity written as a string ("12") is rejected rather than converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOWED_KEYS = ["sku", "inventory_quantity", "update_time"]
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add accepted, reason, sku, inventory_quantity and update_time to each request row."""
    v = F.try_parse_json(F.col("body"))
    keys = F.json_object_keys(F.col("body"))
    field = {k: F.try_variant_get(v, f"$.{k}", "variant") for k in ALLOWED_KEYS}
    kind = {k: F.schema_of_variant(field[k]) for k in ALLOWED_KEYS}
    absent_or_null = {k: field[k].isNull() | (kind[k] == "VOID") for k in ALLOWED_KEYS}
    sku_ok = absent_or_null["sku"] | (kind["sku"] == "STRING")
    qty_ok = absent_or_null["inventory_quantity"] | (kind["inventory_quantity"] == "BIGINT")
    time_text = F.try_variant_get(v, "$.update_time", "string")
    time_ok = absent_or_null["update_time"] | (
        (kind["update_time"] == "STRING") & time_text.rlike(TIME_PATTERN) & time_text.try_cast("timestamp").isNotNull()
    )
    is_object = v.isNotNull() & keys.isNotNull()
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ALLOWED_KEYS]))) > 0
    reason = (
        F.when(~is_object, "not_a_json_object")
        .when(unknown, "unknown_key")
        .when(~sku_ok, "bad_sku")
        .when(~qty_ok, "bad_quantity")
        .when(~time_ok, "bad_update_time")
    )
    return requests.select(
        "request_id", "batch_id", "received_at", "body",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.try_variant_get(v, "$.sku", "string").alias("sku"),
        F.try_variant_get(v, "$.inventory_quantity", "bigint").alias("inventory_quantity"),
        time_text.try_cast("timestamp").alias("update_time"),
    )
