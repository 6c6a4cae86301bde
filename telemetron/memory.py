"""Which broker records have been stored, remembered for good.

Brokers deliver records again at any later time. :class:`OffsetMemory` keeps one
bit for each offset of a broker partition, so a copy is known however late it comes,
at a cost of about one bit per record. Each batch writes its own bitmaps, in folders
by range of offsets; a batch reads the ranges that its records lie in and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.schemas import RECORD_KEY
from telemetron.sinks import hadoop_fs

#: Offsets in one of Spark's bitmaps.
RANGE = 32_768

_SCHEMA = "topic string, partition int, bits binary, range long, batch string"
_KEY = ["topic", "partition", "range"]


def _range() -> Column:
    return F.floor(F.col("offset") / RANGE).cast("long")


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


class OffsetMemory:
    """The offsets stored by batches of one or more jobs, in ``path``.

    Jobs that store into the same target share the path and have names of their own.
    """

    def __init__(self, path: str, job: str = ""):
        self.path = path.rstrip("/")
        self.job = job

    def _batch(self, batch_id: int) -> str:
        return f"{self.job}@{batch_id}"

    def _stored(self, spark: SparkSession, ranges: list[int]) -> DataFrame | None:
        """The bitmaps of all batches in these ranges, found without listing the others."""
        folders = []
        for number in ranges:
            fs, folder = hadoop_fs(spark, f"{self.path}/range={number}")
            if fs.exists(folder):
                folders.append(folder.toString())
        if not folders:
            return None
        return spark.read.schema(_SCHEMA).option("basePath", self.path).parquet(*folders)

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """``records`` without those that another batch has stored.

        What batch ``batch_id`` itself has stored stays, so a batch that is run again
        writes the same rows again.
        """
        # One number for each 32,768 offsets that the records span.
        ranges = [r[0] for r in records.select(_range()).distinct().collect()]
        stored = self._stored(records.sparkSession, ranges)
        if stored is None:
            return records
        others = stored.where(F.col("batch") != self._batch(batch_id))
        seen = others.groupBy(*_KEY).agg(F.bitmap_or_agg("bits").alias("bits"))
        found = records.withColumn("range", _range()).join(seen, _KEY, "left")
        known = F.coalesce(_is_set(F.col("bits"), F.pmod("offset", F.lit(RANGE))), F.lit(False))
        return found.where(~known).select(*records.columns)

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Note that batch ``batch_id`` has stored ``records``; noting it again changes nothing.

        Call it once the records are committed: a stop in between makes the batch
        run again, which loses nothing.
        """
        positions = records.select(*RECORD_KEY).withColumn("range", _range())
        bits = positions.groupBy(*_KEY).agg(F.bitmap_construct_agg(F.pmod("offset", F.lit(RANGE))).alias("bits"))
        (
            bits.withColumn("batch", F.lit(self._batch(batch_id)))
            .repartition("range")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("range", "batch")
            .parquet(self.path)
        )
