"""SKU and text helpers.

A SKU is meant to read ``<warehouse_id>-<product_id>``; sheets type it by
hand, so the helpers define exactly what happens to the other forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at either end by clean_text: Java regex white space,
# the no-break space U+00A0 and the byte-order mark U+FEFF.
_PAD = r"[\s\u00A0\uFEFF]"
_EDGES = rf"^{_PAD}+|{_PAD}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def warehouse_part(sku: Column | str) -> Column:
    """Text before the first '-', the whole SKU when it has none; null stays null."""
    return F.substring_index(_col(sku), "-", 1)


def product_id(sku: Column | str) -> Column:
    """Text between the first and second '-' (to the end without a second one).

    Null when the SKU has no '-' at all, so ``A-1-2`` gives ``1`` and ``A-``
    gives the empty string.
    """
    s = _col(sku)
    pos = F.instr(s, "-")
    rest = F.substring(s, pos + 1, 1 << 30)
    return F.when(pos > 0, F.substring_index(rest, "-", 1))


def clean_text(c: Column | str) -> Column:
    """Trim white space, U+00A0 and U+FEFF from both ends; empty becomes null."""
    trimmed = F.regexp_replace(_col(c), _EDGES, "")
    return F.when(trimmed != "", trimmed)


def is_whole_number(text: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits that fit a bigint."""
    t = _col(text)
    return F.coalesce(t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("bigint").isNotNull(), F.lit(False))
