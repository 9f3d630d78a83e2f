"""Session helpers: a tuned local session for tests and a shared scratch area.

Jobs that must cut lineage or stage intermediate files write under the folder
named by ``spark.checkpoint.dir`` (a folder the cluster shares).  It is read
from the session; ``ensure_checkpoint_dir`` sets one only when none is set,
which is what tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "windrow") -> SparkSession:
    """Return a session with the settings every job here assumes.

    UTC session time zone (all tables hold UTC instants), AQE with partition
    coalescing and skew-join splitting, Arrow for pandas exchange, no web UI.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    The tables hold UTC instants and the jobs define calendar days and
    ``yyyy-MM-dd HH:mm:ss`` texts in UTC; Spark resolves both against the
    session time zone, so every job pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any.

    ``spark.checkpoint.dir`` is a static setting, so it is read from the
    context's configuration; a folder set later with ``setCheckpointDir``
    counts as well.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_CONF, None)
    return value or sc.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only if unset.

    On a cluster the setting is always present and is used as is; the fallback
    exists for single-machine runs such as tests.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    path = tempfile.mkdtemp(prefix="windrow-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def strip_scheme(path: str) -> str:
    """Local file path of a ``file:`` URI (Python-side writers need it)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

