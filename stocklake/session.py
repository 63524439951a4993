"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or stream state place them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system every executor can reach.  Only a bare local session without
the setting gets a private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stocklake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (days, weeks, months) is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def split_shuffles(spark: SparkSession) -> None:
    """Let shuffles start with 200 partitions, unless the session sets another number.

    Fewer would leave each reading task a large share of a large table.  With
    more, Spark's writing tasks sort all their rows in memory first.  Adaptive
    execution joins small partitions up to its advisory size.
    """
    if spark.conf.get(FIRST_PARTITIONS, None) is None:
        spark.conf.set(FIRST_PARTITIONS, "200")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and state of this session.

    Raises ``ValueError`` on a cluster without ``spark.checkpoint.dir``:
    a folder on one machine would be invisible to the executors.  A purely
    local session gets a private folder instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocklake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the work root."""
    return f"{work_root(spark)}/stocklake/{label}-{uuid.uuid4().hex[:12]}"


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete an action's shuffle files when the action ends.

    For jobs of several steps that each write their result.  Otherwise the files of all
    steps stay on disk until the driver happens to collect its garbage.
    """
    held = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, held)


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier, e.g. for a per-run database."""
    return f"{re.sub(r'[^a-z0-9_]', '_', prefix.lower())}_{uuid.uuid4().hex[:10]}"


_SHIPPED: set[str] = set()

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs whose Python functions run on executors call this first.  The
    package is zipped on the driver and handed to ``addPyFile``, which
    serves it to the executors, once per application.  Rows then go to Python
    in batches of 4 MB, unless the session sets another size, so that long
    texts don't add up in a worker's memory.
    """
    sc = spark.sparkContext
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(os.path.realpath(tempfile.mkdtemp(prefix="stocklake-py-"))) / "stocklake.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in package.rglob("*.py"):
            zf.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
