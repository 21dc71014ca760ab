"""Where jobs write and how they cut lineage.

Jobs never invent machine-local folders. Written tables go under the session's
warehouse folder (``spark.sql.warehouse.dir``), or under ``spark.starforge.output.dir``
when that is set; checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``. Both are shared storage on a real cluster.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.starforge.output.dir"
SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
#: What one task reads of a table. Sheets take some 13 bytes a row in Parquet and hundreds in memory.
SCAN_SIZE = "16m"


def output_root(spark: SparkSession) -> str:
    """Base folder for tables the jobs write."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starforge"
    return root.rstrip("/")


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Output folder for one input dataset, so runs over different inputs never collide."""
    source = source_dir.rstrip("/")
    full = source if urlparse(source).scheme else os.path.abspath(source)
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{os.path.basename(source) or 'data'}-{tag}"


def limit_scan_size(spark: SparkSession) -> None:
    """Let tasks read ``SCAN_SIZE`` at most, unless the session names a size itself.

    Spark's 128 MB would be ten million sales in one task, more than it can group or sort in memory.
    """
    if spark.conf.get(SCAN_SIZE_KEY, None) is None:
        spark.conf.set(SCAN_SIZE_KEY, SCAN_SIZE)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the output root.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only when nothing is configured does this pick a folder beside the written tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    if not configured and not sc.master.startswith("local") and urlparse(target).scheme in ("", "file"):
        raise ValueError(f"{target} is a folder of one machine; name a shared one in spark.checkpoint.dir")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
