"""Cut lineage by writing an intermediate result as a Parquet table in the checkpoint folder.

Used where a result must not be recomputed differently (sampled range bounds, random
numbers) and where a long iterative plan would otherwise grow without bound. The folder
is the one the cluster names in ``spark.checkpoint.dir``, so a lost executor costs a
re-read, not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starforge.settings import ensure_checkpoint_dir


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/starforge-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
