"""Column expressions: SKU parsing, text cleaning, time helpers and stock rules.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from stocklake.functions.sku import (
    clean_text,
    is_whole_number,
    product_id,
    warehouse_part,
)
from stocklake.functions.time import (
    day_start,
    format_timestamp,
    month_start,
    period_start,
    seconds_between,
    shift_timestamp,
    whole_seconds_between,
)
