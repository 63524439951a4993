import os
import tempfile

import pytest

from stocklake.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the bronze tables at a scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stocklake-tests-")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoint",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
