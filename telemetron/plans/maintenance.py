"""Table maintenance: the raw archive and whole-table rewrites."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from telemetron.functions.time import utc_date
from telemetron.schemas import ENVELOPE, ENVELOPE_COLUMNS, RECORD_KEY
from telemetron.sinks import hadoop_fs, commit_folder

CURRENT = "_CURRENT"
#: Offsets of a broker partition that one task and file of the archive take at most.
OFFSETS_PER_FILE = 1_000_000
# Batch names are text, also where they look like numbers.
_ARCHIVE = StructType([*ENVELOPE, StructField("day", DateType()), StructField("batch", StringType())])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(_ARCHIVE).parquet(archive)


def land_raw_archive(records: DataFrame, archive: str, batch: str = "0") -> None:
    """Write each distinct record once into ``archive``, by topic, UTC day and batch.

    Landing a batch again replaces its own folders only, so other batches of the same
    day stay. Records that another batch has landed already are left out; copies have
    equal times, so only the days being landed are searched for them.
    """
    spark = records.sparkSession
    rows = records.select(*ENVELOPE_COLUMNS).distinct().withColumn("day", utc_date(F.col("timestamp")))
    fs, path = hadoop_fs(spark, archive)
    if fs.exists(path):
        days = [r[0] for r in records.select(utc_date(F.col("timestamp"))).distinct().collect()]
        landed = read_archive(spark, archive).where(F.col("day").isin(days) & (F.col("batch") != batch))
        rows = rows.join(landed.select(*RECORD_KEY), RECORD_KEY, "left_anti").select(*ENVELOPE_COLUMNS, "day")
    # A busy day goes to as many tasks as its records need.
    part = F.floor(F.col("offset") / OFFSETS_PER_FILE)
    (
        rows.withColumn("batch", F.lit(batch))
        .repartition("topic", "day", "partition", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day", "batch")
        .parquet(archive)
    )


def replace_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and switch to it at once.

    The version is written to a staging folder, renamed into ``root/v=<id>``, and
    only then named in ``root/_CURRENT``. Readers of :func:`read_current` see the
    old contents or the new ones, never a mix. Versions are numbered, so which one is
    current doesn't depend on a file system's clock.
    """
    last = _current_version(spark, root)
    number = int(last.split("-")[0]) + 1 if last else 0
    version = f"{number}-{uuid.uuid4().hex[:12]}"
    staging = f"{root}/_staging/{version}"
    df.write.parquet(staging)
    commit_folder(spark, staging, f"{root}/v={version}")
    fs, marker = hadoop_fs(spark, f"{root}/{CURRENT}-{version}")
    fs.create(marker, True).close()
    return read_current(spark, root)


def _current_version(spark: SparkSession, root: str) -> str | None:
    """The name of the version switched to last: its number and a random part."""
    fs, p = hadoop_fs(spark, f"{root}/{CURRENT}-*")
    versions = [s.getPath().getName().split("-", 1)[1] for s in fs.globStatus(p) or []]
    return max(versions, key=lambda v: (int(v.split("-")[0]), v), default=None)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at ``root`` most recently switched to."""
    return spark.read.parquet(f"{root}/v={_current_version(spark, root)}")
