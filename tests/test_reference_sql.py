"""Batch reports equal their reference SQL run by DuckDB over the same tables."""

from pathlib import Path

import pytest

from stocklake.plans import pipelines, reports
from tests.compare import diff
from tests.conftest import data_dir

SQL_DIR = Path(__file__).resolve().parents[1] / "stocklake" / "plans" / "sql"
RUNNERS = {p.stem: getattr(reports, p.stem, None) for p in SQL_DIR.glob("*.sql")}
RUNNERS.update({
    "stock_movement_report": reports.stock_movements,
    "monthly_stock_report": reports.monthly_stock,
    "current_stock_build": pipelines.current_stock_build,
    "clean_stock_history": pipelines.clean_stock_history,
})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = RUNNERS[name](spark, folder)
    problem = diff(result, folder, (SQL_DIR / f"{name}.sql").read_text())
    assert problem is None, problem
