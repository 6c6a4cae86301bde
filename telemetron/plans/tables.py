"""Tables that take in each record once, and what reports read from them.

Every load gets records, leaves out those that an earlier load has stored, parses the
rest and adds its rows in a commit of its own. Running a load again replaces its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from telemetron.functions.devices import normalize_device
from telemetron.functions.time import utc_date
from telemetron.memory import OffsetMemory
from telemetron.operators.formats import readings_from_parsed
from telemetron.operators.plc import register_rows_with_time
from telemetron.operators.records import parse_records, records_of
from telemetron.plans.ingest import IngestReport, ingest_batch
from telemetron.plans.maintenance import OFFSETS_PER_FILE, replace_table
from telemetron.schemas import BLE_TOPIC, ENVELOPE, RECORD_KEY
from telemetron.sinks import AppendTable, BucketedTable


def append_new(
    records: DataFrame, rows_of: Callable[[DataFrame], DataFrame], table: AppendTable, memory: OffsetMemory, load: int
) -> None:
    """Append ``rows_of`` the records that no other load has stored to ``table``."""
    fresh = memory.unseen(records, load)
    table.write_batch(records.sparkSession, rows_of(fresh), load)
    memory.remember(fresh, load)


class ReadingTable:
    """Readings of all Bluetooth formats, in folders by UTC day of the record time and by load.

    Reports on some days read those days only, and none parses messages again.
    """

    def __init__(self, path: str):
        self.path = f"{path}/readings"
        self.memory = OffsetMemory(f"{path}/stored")

    def load(self, records: DataFrame, load: int) -> None:
        """Take in the BLE records that no other load has stored; days without new readings stay untouched."""
        fresh = self.memory.unseen(records_of(records, BLE_TOPIC), load)
        readings = readings_from_parsed(parse_records(fresh)).withColumn("day", utc_date(F.col("timestamp")))
        part = F.floor(F.col("offset") / OFFSETS_PER_FILE)
        (
            readings.repartition("day", "partition", part)
            .distinct()
            .withColumn("load", F.lit(load))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "load")
            .parquet(self.path)
        )
        self.memory.remember(fresh, load)

    def read(self, spark: SparkSession) -> DataFrame:
        """All readings with their ``device``, ``day`` and ``load``."""
        columns = readings_from_parsed(parse_records(spark.createDataFrame([], ENVELOPE))).schema.fields
        schema = StructType([*columns, StructField("day", DateType()), StructField("load", IntegerType())])
        return spark.read.schema(schema).parquet(self.path).withColumn("device", normalize_device(F.col("mac")))


def daily_device_figures(readings: DataFrame, since_load: int) -> DataFrame:
    """Readings, mean signal and last time per device and day; ``added`` counts those of ``since_load`` and later loads."""
    return readings.where("device is not null").groupBy("device", "day").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("load") >= since_load).alias("added"),
        F.avg("rssi").alias("mean_rssi"),
        F.max("timestamp").alias("last_timestamp"),
    )


def replay_quarantine(
    spark: SparkSession,
    quarantined: DataFrame,
    targets: dict[str, AppendTable],
    memory: OffsetMemory,
    work: str,
    batch_id: int,
) -> list[IngestReport]:
    """Store what now passes of the ``quarantined`` records, each once; the rest stays set aside.

    ``memory`` knows the records that ingestion or an earlier replay has handled; they are
    left out. Each topic's rows go to its target. What is still rejected becomes the
    new version of the table ``<work>/quarantine``, with its new status; it isn't
    remembered, so the next repair of the parser can try it again.
    """
    fresh = memory.unseen(quarantined, batch_id)
    rejected, reports = [], []
    for topic, target in targets.items():
        aside = AppendTable(f"{work}/rejected/{topic}", job=target.job)
        reports.append(ingest_batch(spark, fresh, topic, target, aside, batch_id))
        rejected.append(aside.read_batch(spark, batch_id))
    statuses = rejected[0]
    for more in rejected[1:]:
        statuses = statuses.unionByName(more)
    replace_table(spark, statuses, f"{work}/quarantine")
    handled = fresh.select(*RECORD_KEY).join(statuses.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    memory.remember(handled, batch_id)
    return reports


def register_table(path: str) -> BucketedTable:
    return BucketedTable(path, ["ip", "register"])


def merge_registers(spark: SparkSession, table: BucketedTable, records: DataFrame, batch_id: int) -> None:
    """Merge the latest value of each register in distinct ``records`` into ``table``; older rows never win."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ip", "register", "bucket").agg(F.max("l").alias("l"), F.sum("updates").alias("updates"))

    partial = register_rows_with_time(records).groupBy("ip", "register").agg(
        F.max(F.struct("timestamp", "partition", "offset", "raw", "num_value")).alias("l"),
        F.count("*").alias("updates"),
    )
    table.upsert(spark, partial, combine, batch_id)


def read_registers(spark: SparkSession, table: BucketedTable) -> DataFrame:
    return table.read(spark).select(
        "ip",
        "register",
        F.col("l.raw").alias("raw"),
        F.col("l.num_value").alias("num_value"),
        F.col("l.timestamp").alias("timestamp"),
        F.col("updates").cast("bigint").alias("updates"),
    )
