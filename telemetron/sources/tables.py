"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.schemas import ENVELOPE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str, name: str = "telemetry_records") -> DataFrame:
    """Broker records with the envelope schema.

    Parsing follows the scan's own splits; ``spark.sql.files.maxPartitionBytes`` sets
    their size.
    """
    df = read_table(spark, data_dir, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def stream_records(
    spark: SparkSession, data_dir: str, name: str = "telemetry_records", bytes_per_trigger: int | None = 1 << 30
) -> DataFrame:
    """The files of a table of broker records as a stream with the envelope schema.

    A micro-batch takes whole files of up to ``bytes_per_trigger`` together, one at least.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # A stream's path must be a folder unless it is a pattern; this one fits files and folders.
    df = reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])
