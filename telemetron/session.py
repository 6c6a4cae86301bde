"""Where jobs keep their own files.

Jobs write staging data, stream checkpoints and replay spools below the shared
folder the cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their "
            "checkpoints and staging data"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/telemetron/{name}-{uuid.uuid4().hex[:12]}"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def checkpoint_frame(df: DataFrame, name: str = "frame") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where a result feeds more than one branch of a plan that Spark would
    otherwise compute twice. Unlike ``DataFrame.checkpoint()``, which saves the
    data in a second job that recomputes it unless it is cached, this computes
    the frame once. The files are on the shared folder, so they survive the loss
    of an executor, and the plan that reads them has no lineage to replay.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
