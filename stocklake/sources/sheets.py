"""CSV exports of the product and warehouse sheets.

An export arrives as one text per file (a BOM, CRLF or LF line ends, rows
padded with commas, blank lines).  ``parse_exports`` turns every data line
into one row with JVM-side functions only: the text is split into lines with
``posexplode`` (giving line numbers), each line is parsed with ``from_csv``
(RFC 4180 quoting, doubled quotes), and the header line of the same file
names the columns.  Only the first three columns count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.functions.sku import clean_text, is_whole_number

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
CELLS = "c0 STRING, c1 STRING, c2 STRING"
STAMP = r"(\d{8}T\d{6}Z)"

PRODUCT_COLUMNS = ("sku", "inventory_quantity", "note")
WAREHOUSE_COLUMNS = ("warehouse_name", "warehouse_id", "country")


def capture_time(file_name: Column | str) -> Column:
    """The UTC capture instant written in an export's file name as yyyyMMddTHHmmssZ."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_timestamp(F.regexp_extract(c, STAMP, 1), "yyyyMMdd'T'HHmmss'Z'")


def _by_header(header: Column, cells: Column, name: str) -> Column:
    """The trimmed cell of the first of three columns whose trimmed header is ``name``."""
    out = None
    for i in range(3):
        hit = clean_text(header.getField(f"c{i}")) == name
        val = clean_text(cells.getField(f"c{i}"))
        out = F.when(hit, val) if out is None else out.when(hit, val)
    return out


def parse_exports(exports: DataFrame, folder: str = "product") -> DataFrame:
    """One row per non-blank data line of every export whose path has ``/<folder>/``.

    Columns: file_name, line_number (header = 1), captured_at, then the
    named text columns (product: sku, inventory_quantity, note; warehouse:
    warehouse_name, warehouse_id, country).  Cells are trimmed of white
    space, U+00A0 and U+FEFF; an empty cell is null.  Nothing is cast.
    """
    files = exports.where(F.col("file_name").contains(f"/{folder}/"))
    text = F.regexp_replace(F.col("content"), r"^\uFEFF", "")
    lines = F.split(text, r"\r?\n", -1)
    # the header is taken before the lines become rows, so that no row splits or carries the whole text
    split = files.select("file_name", capture_time("file_name").alias("captured_at"), lines.alias("_lines"))
    headed = split.select("*", F.from_csv(F.col("_lines")[0], CELLS, CSV_OPTIONS).alias("_header"))
    exploded = headed.select("file_name", "captured_at", "_header", F.posexplode("_lines").alias("_pos", "_line")).where(F.col("_pos") >= 1)
    cells = F.from_csv(F.col("_line"), CELLS, CSV_OPTIONS)
    parsed = exploded.select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_number"), "captured_at", "_header",
        cells.alias("_cells"),
    )
    if folder == "product":
        named = {
            "sku": _by_header(F.col("_header"), F.col("_cells"), "sku"),
            "inventory_quantity": _by_header(F.col("_header"), F.col("_cells"), "inventory_quantity"),
            "note": F.when(clean_text(F.col("_header.c2")) == "note", clean_text(F.col("_cells.c2"))),
        }
    else:
        named = {c: _by_header(F.col("_header"), F.col("_cells"), c) for c in WAREHOUSE_COLUMNS}
    any_cell = F.coalesce(*[clean_text(F.col(f"_cells.c{i}")) for i in range(3)]).isNotNull()
    return parsed.where(any_cell).select(
        "file_name", "line_number", "captured_at", *[v.alias(k) for k, v in named.items()]
    )


def quantity_problems(scanned: DataFrame) -> DataFrame:
    """Lines whose quantity is not a whole number that fits a bigint."""
    q = F.col("inventory_quantity")
    return scanned.where(~is_whole_number(q)).select(
        "file_name",
        "line_number",
        "sku",
        q.alias("raw_quantity"),
        F.when(q.isNull(), "empty").otherwise("not_integer").alias("reason"),
    )


def with_file_verdict(scanned: DataFrame) -> DataFrame:
    """Add ``file_passes``: no line of the same file has an invalid quantity.

    Files are small (hundreds of lines), so a window per file is cheap.
    """
    bad = ~is_whole_number("inventory_quantity")
    return scanned.withColumn(
        "file_passes", ~F.max(bad).over(Window.partitionBy("file_name"))
    )


def stock_columns() -> list[Column]:
    return [
        F.col("sku"),
        F.col("inventory_quantity").cast("bigint").alias("inventory_quantity"),
        F.col("captured_at").alias("update_time"),
    ]


def stock_rows(scanned: DataFrame) -> DataFrame:
    """Validated lines as bronze stock rows stamped with the file's capture time."""
    return scanned.select(*stock_columns())


def passing_files(exports: DataFrame, folder: str = "product") -> DataFrame:
    """Exports without an invalid quantity (file_name, captured_at), those without data lines included.

    Warehouse exports have no quantities, so all of them pass.
    """
    files = exports.where(F.col("file_name").contains(f"/{folder}/")).select("file_name", capture_time("file_name").alias("captured_at"))
    if folder == "product":
        files = files.join(quantity_problems(parse_exports(exports, folder)).select("file_name"), "file_name", "left_anti")
    return files


def newest_file(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of the latest captured of ``files`` (ties: greatest file name); none if it has no data lines."""
    latest = files.select(F.max(F.struct("captured_at", "file_name")).alias("_m"))
    chosen = latest.select(F.col("_m.file_name").alias("_chosen"))
    return scanned.join(chosen, scanned["file_name"] == chosen["_chosen"], "left_semi")


def newest_warehouse_rows(exports: DataFrame) -> DataFrame:
    """The rows of the newest warehouse export; fails if there is none."""
    files = passing_files(exports, "warehouse")
    if files.isEmpty():
        raise RuntimeError("there is no warehouse export; the warehouse list is unchanged")
    return newest_file(parse_exports(exports, "warehouse"), files)
