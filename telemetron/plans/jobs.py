"""Jobs that store rows, and what they leave in their targets.

Each function runs a storage job against fresh target folders below the
session's checkpoint folder, with the stored tables of the data folder as the
targets' existing rows, and returns what the job wrote. They take the Spark
session and the data folder like the batch queries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.memory import OffsetMemory
from telemetron.operators import formats as fmt
from telemetron.operators import records as rec
from telemetron.operators import store as sto
from telemetron.operators.dumps import first_dump_envelopes
from telemetron.operators.offsets import resume_offsets
from telemetron.plans.ingest import ingest_batch, ingest_restart
from telemetron.plans.maintenance import land_raw_archive, read_archive, replace_table
from telemetron.plans.rebuild import rebuild_targets
from telemetron.plans.tables import (
    ReadingTable,
    append_new,
    daily_device_figures,
    merge_registers,
    read_registers,
    register_table,
    replay_quarantine,
)
from telemetron.schemas import BLE_TOPIC, PLC_TOPIC, RECORD_KEY
from telemetron.session import new_work_dir
from telemetron.sinks import AppendTable
from telemetron.sources.dumps import parse_dump_documents
from telemetron.sources.tables import read_records, read_table

BLE_ROW_COLUMNS = [*RECORD_KEY, "mac", "value", "receivedtime"]
PLC_ROW_COLUMNS = [*RECORD_KEY, "value", "receivedtime"]


def _store_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _targets(spark: SparkSession, data_dir: str, topic: str, name: str):
    work = new_work_dir(spark, name)
    store = "ble_store" if topic == BLE_TOPIC else "plc_store"
    target = AppendTable(f"{work}/target", [_store_path(data_dir, store)])
    quarantine = AppendTable(f"{work}/quarantine")
    return work, target, quarantine


def _ingest(spark: SparkSession, data_dir: str, topic: str, legacy: bool, name: str) -> DataFrame:
    _, target, quarantine = _targets(spark, data_dir, topic, name)
    ingest_batch(spark, read_records(spark, data_dir), topic, target, quarantine, 0, legacy=legacy)
    cols = BLE_ROW_COLUMNS if topic == BLE_TOPIC else PLC_ROW_COLUMNS
    return target.read_batch(spark, 0).select(*cols)


def ble_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all BLE records: target rows with ids, quarantine and status counts."""
    return _ingest(spark, data_dir, BLE_TOPIC, False, "ble-ingest")


def plc_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all PLC records: one row per stored message."""
    return _ingest(spark, data_dir, PLC_TOPIC, False, "plc-ingest")


def ble_ingest_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLE storage in the old text mode with the length-based heartbeat rule."""
    return _ingest(spark, data_dir, BLE_TOPIC, True, "ble-ingest-legacy")


def plc_ingest_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLC storage in the old text mode with the length-based heartbeat rule."""
    return _ingest(spark, data_dir, PLC_TOPIC, True, "plc-ingest-legacy")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the BLE job gives new rows: dense, in lineage order, above ble_store's largest."""
    _, target, quarantine = _targets(spark, data_dir, BLE_TOPIC, "ble-ids")
    ingest_batch(spark, read_records(spark, data_dir), BLE_TOPIC, target, quarantine, 0)
    return target.read_batch(spark, 0).select("mbr_no", *RECORD_KEY, "mac")


def _restart(spark: SparkSession, data_dir: str, topic: str, name: str) -> DataFrame:
    work, target, quarantine = _targets(spark, data_dir, topic, name)
    progress = AppendTable(f"{work}/progress")
    records = read_records(spark, data_dir)
    log = read_table(spark, data_dir, "stream_offsets")
    # The second restart must find nothing left and add no rows.
    for batch_id in (0, 1):
        ingest_restart(spark, records, log, topic, target, quarantine, progress, batch_id)
    cols = BLE_ROW_COLUMNS if topic == BLE_TOPIC else PLC_ROW_COLUMNS
    return spark.read.parquet(target.path).select(*cols)


def ble_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped BLE storage queries from their offset log, twice."""
    return _restart(spark, data_dir, BLE_TOPIC, "ble-restart")


def plc_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped PLC storage queries from their offset log, twice."""
    return _restart(spark, data_dir, PLC_TOPIC, "plc-restart")


def _idempotent(spark: SparkSession, data_dir: str, topic: str, name: str) -> DataFrame:
    _, target, quarantine = _targets(spark, data_dir, topic, name)
    records = read_records(spark, data_dir)
    for batch_id in (1, 2):
        ingest_batch(spark, records, topic, target, quarantine, batch_id, only_new_keys=True)
    content = ["mac", "value", "receivedtime"] if topic == BLE_TOPIC else ["value", "receivedtime"]
    return target.read(spark).select("mbr_no", *content, *RECORD_KEY)


def ble_store_idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append BLE rows on top of ble_store by lineage key, run twice: each row once."""
    return _idempotent(spark, data_dir, BLE_TOPIC, "ble-append")


def plc_store_idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append PLC rows on top of plc_store by lineage key, run twice: each row once."""
    return _idempotent(spark, data_dir, PLC_TOPIC, "plc-append")


def dump_replay_ingest(spark: SparkSession, data_dir: str, zone: str = "+09:00") -> DataFrame:
    """Backfill from dump files: BLE and PLC targets, unreadable documents quarantined."""
    work = new_work_dir(spark, "dump-replay")
    dumps = read_table(spark, data_dir, "record_dumps")
    docs = parse_dump_documents(dumps, zone)
    bad = docs.where(~F.col("readable")).select(
        "dump_file", "doc_no", F.lit("bad_document").alias("status")
    )
    AppendTable(f"{work}/bad_documents").write_batch(spark, bad, 0)
    envelopes = first_dump_envelopes(dumps, zone)
    ble = AppendTable(f"{work}/ble", [_store_path(data_dir, "ble_store")])
    plc = AppendTable(f"{work}/plc", [_store_path(data_dir, "plc_store")])
    ingest_batch(spark, envelopes, BLE_TOPIC, ble, AppendTable(f"{work}/ble_quarantine"), 0)
    ingest_batch(spark, envelopes, PLC_TOPIC, plc, AppendTable(f"{work}/plc_quarantine"), 0)
    return ble.read_batch(spark, 0).select(*BLE_ROW_COLUMNS)


def raw_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every record once in a topic/day partitioned archive, run twice."""
    archive = f"{new_work_dir(spark, 'raw-archive')}/archive"
    records = read_records(spark, data_dir)
    for _ in range(2):
        land_raw_archive(records, archive)
    return read_archive(spark, archive).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "day"
    )


def ble_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated BLE store, written as a new table version in one commit."""
    root = f"{new_work_dir(spark, 'ble-dedup')}/ble_store"
    return replace_table(spark, sto.ble_store_dedup(read_table(spark, data_dir, "ble_store")), root)


def plc_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated PLC store, written as a new table version in one commit."""
    root = f"{new_work_dir(spark, 'plc-dedup')}/plc_store"
    return replace_table(spark, sto.plc_store_dedup(read_table(spark, data_dir, "plc_store")), root)


def _appended(spark: SparkSession, data_dir: str, name: str, rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``rows_of`` all records to a table of their own and read them back."""
    work = new_work_dir(spark, name)
    table = AppendTable(f"{work}/table")
    append_new(read_records(spark, data_dir), rows_of, table, OffsetMemory(f"{work}/stored"), 0)
    return table.read_batch(spark, 0)


def packets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every packet reading to a packets table."""
    return _appended(spark, data_dir, "packets", fmt.packets_ingest)


def datalist_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every listed reading to a datalist table."""
    return _appended(spark, data_dir, "datalist", fmt.datalist_ingest)


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every record that its storage job rejects to a quarantine table, with the reason."""
    return _appended(spark, data_dir, "quarantine", rec.quarantine_sink)


def unified_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings of all Bluetooth formats to one table by UTC day."""
    table = ReadingTable(new_work_dir(spark, "readings"))
    table.load(read_records(spark, data_dir), 0)
    return table.read(spark).select(*fmt.READING_COLUMNS)


def reading_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a reading table up to where the stopped storage queries got, then with the rest; report its days.

    ``added`` counts what came after the first load. The last load finds nothing new.
    """
    table = ReadingTable(new_work_dir(spark, "reading-table"))
    records = read_records(spark, data_dir)
    resume = resume_offsets(read_table(spark, data_dir, "stream_offsets"), BLE_TOPIC)
    before = records.join(resume, ["topic", "partition"]).where("offset < resume_offset").select(*records.columns)
    for number, arrived in enumerate((before, records, records)):
        table.load(arrived, number)
    return daily_device_figures(table.read(spark), since_load=1)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what a repaired parser accepts of the quarantine, on top of the stored tables, run twice."""
    work = new_work_dir(spark, "quarantine-replay")
    memory = OffsetMemory(f"{work}/stored", "replay")
    # Ingestion has handled every record of the broker's table.
    OffsetMemory(memory.path, "ingestion").remember(read_records(spark, data_dir), 0)
    targets = {
        topic: AppendTable(f"{work}/{store}", [_store_path(data_dir, store)])
        for topic, store in ((BLE_TOPIC, "ble_store"), (PLC_TOPIC, "plc_store"))
    }
    quarantined = read_records(spark, data_dir, "record_quarantine")
    for batch_id in (0, 1):
        replay_quarantine(spark, quarantined, targets, memory, work, batch_id)
    ble, plc = (spark.read.parquet(t.path) for t in targets.values())
    return ble.unionByName(plc, allowMissingColumns=True).select(*BLE_ROW_COLUMNS)


def target_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both target tables, rebuilt from broker records, dumps, quarantine and what is left of the old tables.

    Rows from records come without an id here, since theirs are new; the tables hold them.
    """
    targets = rebuild_targets(
        spark,
        read_records(spark, data_dir),
        read_table(spark, data_dir, "record_dumps"),
        read_records(spark, data_dir, "record_quarantine"),
        {topic: _store_path(data_dir, store) for topic, store in ((BLE_TOPIC, "ble_store"), (PLC_TOPIC, "plc_store"))},
        new_work_dir(spark, "target-rebuild"),
    )
    ble, plc = (
        spark.read.parquet(path).withColumn("target", F.lit(name))
        for path, name in ((targets[BLE_TOPIC], "ble_store"), (targets[PLC_TOPIC], "plc_store"))
    )
    rows = ble.unionByName(plc, allowMissingColumns=True).withColumn("origin", F.split("batch", "@")[0])
    mbr_no = F.when(F.col("origin") == "store", F.col("mbr_no")).alias("mbr_no")
    return rows.select("target", "origin", mbr_no, *BLE_ROW_COLUMNS)


def plc_register_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest value of every register into a table by ip and register."""
    table = register_table(f"{new_work_dir(spark, 'registers')}/registers")
    merge_registers(spark, table, read_records(spark, data_dir).dropDuplicates(RECORD_KEY), 0)
    return read_registers(spark, table)


def legacy_ble_store_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored BLE rows in the current form to a table beside the old one."""
    migrated = sto.legacy_ble_store_normalize(read_table(spark, data_dir, "ble_store"))
    return replace_table(spark, migrated, f"{new_work_dir(spark, 'ble-migration')}/ble_store")


def legacy_plc_store_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored PLC rows in the current form to a table beside the old one."""
    migrated = sto.legacy_plc_store_normalize(read_table(spark, data_dir, "plc_store"))
    return replace_table(spark, migrated, f"{new_work_dir(spark, 'plc-migration')}/plc_store")
