"""Rebuilding the target tables after a loss, from every source that still holds their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.operators.dumps import first_dump_envelopes
from telemetron.operators.store import legacy_ble_store_normalize, legacy_plc_store_normalize, rows_without_record
from telemetron.plans.ingest import ingest_batch
from telemetron.schemas import BLE_TOPIC, ENVELOPE_COLUMNS, PLC_TOPIC, RECORD_KEY
from telemetron.session import checkpoint_frame
from telemetron.sinks import AppendTable
from telemetron.sources.dumps import DUMP_ZONE, parse_dump_documents


def surviving_records(
    records: DataFrame, dumps: DataFrame, quarantined: DataFrame, zone: str = DUMP_ZONE
) -> dict[str, DataFrame]:
    """The records of each source that no earlier source holds: ``broker``, then ``dump``, then ``quarantine``.

    Only keys of the broker's records are shuffled to tell what it lacks.
    """
    in_broker = records.select(*RECORD_KEY)
    dumped = first_dump_envelopes(dumps, zone)
    dumped = checkpoint_frame(dumped.join(in_broker, RECORD_KEY, "left_anti").select(*ENVELOPE_COLUMNS), "dumped")
    elsewhere = in_broker.unionByName(dumped.select(*RECORD_KEY))
    aside = quarantined.select(*ENVELOPE_COLUMNS).join(elsewhere, RECORD_KEY, "left_anti").select(*ENVELOPE_COLUMNS)
    return {"broker": records, "dump": dumped, "quarantine": checkpoint_frame(aside, "aside")}


def rebuild_targets(
    spark: SparkSession,
    records: DataFrame,
    dumps: DataFrame,
    quarantined: DataFrame,
    stores: dict[str, str],
    work: str,
    zone: str = DUMP_ZONE,
) -> dict[str, str]:
    """Write a new target table for each topic beside the old one in ``stores``; returns their paths.

    Every record is parsed and judged anew and stored once. Its rows get ids above the
    old table's largest. Old rows keep their ids and are added in the current form unless
    a record gave the same row. A table's batches are named by where their rows come
    from: ``broker``, ``dump``, ``quarantine`` or ``store``.

    Records that are still rejected go to ``<work>/quarantine/<topic>``, dump documents
    that can't be read to ``<work>/bad_documents``. The old tables aren't changed.
    """
    unreadable = parse_dump_documents(dumps, zone).where(~F.col("readable")).select("dump_file", "doc_no")
    unreadable = dumps.join(unreadable.distinct(), ["dump_file", "doc_no"], "left_semi").distinct()
    AppendTable(f"{work}/bad_documents").write_batch(spark, unreadable, 0)
    sources = surviving_records(records, dumps, quarantined, zone)
    rebuilt = {}
    for topic, store in stores.items():
        path = f"{work}/target/{topic}"
        for origin, found in sources.items():
            # The old table below the new one tells which ids are taken.
            target = AppendTable(path, [store], job=origin)
            ingest_batch(spark, found, topic, target, AppendTable(f"{work}/quarantine/{topic}", job=origin), 0)
        rows = spark.read.parquet(path)
        old = spark.read.parquet(store)
        if topic == PLC_TOPIC:
            rows = rows.withColumn("mac", F.lit(None).cast("string"))
            old = legacy_plc_store_normalize(old).withColumn("mac", F.lit(None).cast("string"))
        else:
            old = legacy_ble_store_normalize(old)
        kept = rows_without_record(old, rows)
        lineage = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in RECORD_KEY]
        columns = ["mac", "value", "receivedtime"] if topic == BLE_TOPIC else ["value", "receivedtime"]
        AppendTable(path, job="store").write_batch(spark, kept.select(*lineage, *columns, "mbr_no"), 0)
        rebuilt[topic] = path
    return rebuilt
