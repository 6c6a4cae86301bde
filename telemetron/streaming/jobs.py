"""Streaming jobs over the record stream.

Every job streams the files of ``telemetry_records``, a limited number of bytes in each
micro-batch, on a processing-time trigger until it has caught up, and returns what its
sink holds afterwards. The latest-message table (one row per broker partition) is merged
per micro-batch and written as a new table version in one commit; the device and
register tables are bucketed by key hash and only the buckets a micro-batch
touches are rewritten. :func:`start_storage_query` runs the storage job over
any record stream, such as the Kafka source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions.devices import normalize_device
from telemetron.memory import OffsetMemory
from telemetron.operators.formats import READING_COLUMNS, readings_from_parsed
from telemetron.operators.offsets import pending_records, resume_offsets
from telemetron.operators.records import parse_records
from telemetron.plans.ingest import IngestReport, ingest_batch
from telemetron.plans.maintenance import read_current, replace_table
from telemetron.plans.tables import merge_registers, read_registers, register_table
from telemetron.schemas import BLE_TOPIC, PLC_TOPIC
from telemetron.session import new_work_dir
from telemetron.sinks import AppendTable, BucketedTable, hadoop_fs, path_exists
from telemetron.sources.tables import read_table, stream_records
from telemetron.streaming.runner import DEFAULT_TRIGGER, each_record_once, run_until_caught_up

LATEST_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _current_or_none(spark: SparkSession, root: str) -> DataFrame | None:
    return read_current(spark, root) if path_exists(spark, root) else None


def merge_latest_messages(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Upsert the newest record of each topic partition into the table at ``root``."""
    rows = batch.select(*LATEST_COLUMNS)
    current = _current_or_none(spark, root)
    if current is not None:
        rows = rows.unionByName(current)
    newest = rows.groupBy("topic", "partition").agg(
        F.max_by(F.struct("offset", "timestamp", "key", "value"), "offset").alias("r")
    )
    replace_table(
        spark,
        newest.select("topic", "partition", "r.offset", "r.timestamp", "r.key", "r.value"),
        root,
    )


def _report_line(report: IngestReport) -> str:
    """One micro-batch's counts for one topic as a JSON line."""
    s = report.statuses
    stored_statuses = ("ok",) if report.topic == BLE_TOPIC else ("ok", "data_not_object")
    stored = sum(v for k, v in s.items() if k in stored_statuses)
    heartbeats = s.get("heartbeat", 0)
    pending = sum(s.values())
    return json.dumps({
        "batch_id": report.batch_id, "topic": report.topic, "pending": pending,
        "stored": stored, "heartbeats": heartbeats,
        "rejected": pending - stored - heartbeats, "rows_written": report.rows_written,
    })


METRICS_SCHEMA = (
    "batch_id long, topic string, pending long, stored long, heartbeats long, "
    "rejected long, rows_written long"
)


def write_metrics(spark: SparkSession, root: str, batch_id: int, lines: list[str]) -> None:
    """Write a micro-batch's counts to ``<root>/batch-<id>.json``; a replay overwrites it."""
    fs, path = hadoop_fs(spark, f"{root}/batch-{batch_id}.json")
    out = fs.create(path, True)
    try:
        out.write(("\n".join(lines) + "\n").encode("utf-8"))
    finally:
        out.close()


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).json(root)


def storage_batch_function(
    spark: SparkSession,
    topics: list[str],
    targets: dict[str, AppendTable],
    quarantines: dict[str, AppendTable],
    metrics_root: str,
    latest_root: str | None,
):
    """The ``foreachBatch`` body of a storage query.

    Each micro-batch is stored per topic, its rejects quarantined, its counts
    appended to ``metrics``, and, when ``latest_root`` is given, its newest
    records merged into the latest-message table.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = []
        for topic in topics:
            report = ingest_batch(
                spark, batch, topic, targets[topic], quarantines[topic], batch_id,
                records_unique=True,
            )
            lines.append(_report_line(report))
        write_metrics(spark, metrics_root, batch_id, lines)
        if latest_root is not None:
            merge_latest_messages(spark, batch, latest_root)

    return process


def start_storage_query(
    spark: SparkSession,
    records: DataFrame,
    work: str,
    topics: list[str],
    store_paths: dict[str, list[str]] | None = None,
    trigger: str = DEFAULT_TRIGGER,
    query_name: str | None = None,
    job: str = "",
):
    """Start the storage query for ``topics`` over a record stream and return it.

    ``records`` is any stream with the envelope columns, for example
    :func:`telemetron.sources.broker.kafka_source` with a rate limit. Each topic
    gets a target (on top of its ``store_paths``) and a quarantine table in
    ``work``; metrics and the latest-message table are shared. Progress is kept in
    ``<work>/checkpoint``, which is never deleted, so starting the query again resumes
    it, and the offsets stored so far in ``<work>/stored``. Where other jobs store
    into the same targets, ``job`` names this one.
    """
    store_paths = store_paths or {}
    targets = {t: AppendTable(f"{work}/{t}/target", store_paths.get(t, []), job) for t in topics}
    quarantines = {t: AppendTable(f"{work}/{t}/quarantine", job=job) for t in topics}
    process = storage_batch_function(
        spark, topics, targets, quarantines, f"{work}/metrics", f"{work}/latest"
    )
    writer = (
        records.writeStream.foreachBatch(each_record_once(OffsetMemory(f"{work}/stored", job), process))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(processingTime=trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_storage_stream(
    spark: SparkSession,
    records: DataFrame,
    work: str,
    topic: str,
    store_paths: list[str] = (),
    trigger: str = DEFAULT_TRIGGER,
    job: str = "",
) -> AppendTable:
    """Run the storage query of ``topic`` over a record stream until it has caught up.

    Target, quarantine, metrics, latest-message table, stored offsets and checkpoint
    all live in ``work``. Running it again with the same ``work`` resumes from the
    checkpoint: only records that arrived since are read, and a micro-batch that
    failed half-way is replayed into the same batch folders. Where other jobs store
    into the same target, ``job`` names this one. Returns the target.
    """
    target = AppendTable(f"{work}/target", list(store_paths), job)
    quarantine = AppendTable(f"{work}/quarantine", job=job)
    process = storage_batch_function(
        spark, [topic], {topic: target}, {topic: quarantine}, f"{work}/metrics", f"{work}/latest"
    )
    once = each_record_once(OffsetMemory(f"{work}/stored", job), process)
    # The query subscribes to its own topic only, as it would on the broker.
    run_until_caught_up(spark, records.where(F.col("topic") == topic), once, f"{work}/checkpoint", trigger)
    return target


def _ingest_stream(spark: SparkSession, data_dir: str, topic: str, name: str) -> DataFrame:
    store = "ble_store" if topic == BLE_TOPIC else "plc_store"
    target = run_storage_stream(
        spark, stream_records(spark, data_dir), new_work_dir(spark, name), topic,
        [f"{data_dir.rstrip('/')}/{store}.parquet"],
    )
    cols = ["topic", "partition", "offset", "mac", "value", "receivedtime"]
    if topic == PLC_TOPIC:
        cols.remove("mac")
    return spark.read.parquet(target.path).select(*cols)


def ble_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLE storage as a stream: the target's rows once the stream has caught up."""
    return _ingest_stream(spark, data_dir, BLE_TOPIC, "ble-stream")


def plc_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLC storage as a stream: the target's rows once the stream has caught up."""
    return _ingest_stream(spark, data_dir, PLC_TOPIC, "plc-stream")


def latest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record per topic partition, upserted every micro-batch."""
    work = new_work_dir(spark, "latest-stream")
    root = f"{work}/latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_latest_messages(spark, batch, root)

    run_until_caught_up(spark, stream_records(spark, data_dir), process, f"{work}/checkpoint")
    return read_current(spark, root).select(*LATEST_COLUMNS)


def device_last_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device last-seen table upserted from each micro-batch's readings.

    The table is bucketed by device; a micro-batch rewrites only the buckets of
    the devices it saw. Counts add up and the last reading is a maximum, so the
    result does not depend on how records fall into micro-batches.
    """
    work = new_work_dir(spark, "last-seen-stream")
    table = BucketedTable(f"{work}/devices", ["device"])

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device", "bucket").agg(
            F.sum("readings").alias("readings"), F.max("last").alias("last")
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch.where(F.col("topic") == BLE_TOPIC))
        readings = readings_from_parsed(parsed).where(F.col("mac").isNotNull())
        partial = readings.withColumn("device", normalize_device(F.col("mac"))).groupBy(
            "device"
        ).agg(
            F.count("*").alias("readings"),
            F.max(
                F.struct("timestamp", "partition", "offset", "source", "pos", "rssi", "received_time")
            ).alias("last"),
        )
        table.upsert(spark, partial, combine, batch_id)

    once = each_record_once(OffsetMemory(f"{work}/stored"), process)
    run_until_caught_up(spark, stream_records(spark, data_dir), once, f"{work}/checkpoint")
    return table.read(spark).select(
        "device",
        F.col("readings").cast("bigint").alias("readings"),
        F.col("last.timestamp").alias("last_timestamp"),
        F.col("last.rssi").alias("last_rssi"),
        F.col("last.received_time").alias("last_received_time"),
    )


def plc_register_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per (ip, register) upserted from each micro-batch; older rows never win.

    Bucketed by (ip, register): a micro-batch rewrites only the buckets of the
    registers it carried.
    """
    work = new_work_dir(spark, "registers-stream")
    table = register_table(f"{work}/registers")

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_registers(spark, table, batch, batch_id)

    once = each_record_once(OffsetMemory(f"{work}/stored"), process)
    run_until_caught_up(spark, stream_records(spark, data_dir), once, f"{work}/checkpoint")
    return read_registers(spark, table)


def unified_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-format BLE readings written per micro-batch; a replayed batch rewrites its folder."""
    work = new_work_dir(spark, "readings-stream")
    table = AppendTable(f"{work}/readings")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch.where(F.col("topic") == BLE_TOPIC))
        table.write_batch(spark, readings_from_parsed(parsed).select(*READING_COLUMNS), batch_id)

    once = each_record_once(OffsetMemory(f"{work}/stored"), process)
    run_until_caught_up(spark, stream_records(spark, data_dir), once, f"{work}/checkpoint")
    return spark.read.parquet(table.path).select(*READING_COLUMNS)


def readings_per_minute_stream(
    spark: SparkSession, data_dir: str, delay: str = "10 minutes"
) -> DataFrame:
    """Messages per topic and minute of record time, each window emitted once.

    The watermark trails the largest record time by ``delay``; a window is
    appended when the watermark passes its end, and records older than the
    watermark are dropped as late. Copies are removed within the same watermark,
    so no record counts twice. The table's own files are streamed, all that are there
    in one micro-batch: their order says nothing about time, and smaller batches
    would drop the records of files that come late.
    """
    work = new_work_dir(spark, "per-minute-stream")
    counts = (
        stream_records(spark, data_dir, bytes_per_trigger=None)
        .withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .groupBy("topic", F.window("timestamp", "1 minute"))
        .agg(F.count("*").alias("messages"))
        .select("topic", F.col("window.start").alias("window_start"), "messages")
    )
    out = f"{work}/per_minute"
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(processingTime=DEFAULT_TRIGGER)
        .start(out)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(out)


def backlog_drain(spark: SparkSession, data_dir: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Catch up what the stopped storage queries left, in rate-limited micro-batches.

    Pending records start at each partition's resume offset in the offset log. They
    go through both storage jobs; the result is one row per micro-batch and topic
    with its counts.
    """
    log = read_table(spark, data_dir, "stream_offsets")
    resume = resume_offsets(log, BLE_TOPIC).unionByName(resume_offsets(log, PLC_TOPIC))
    pending = pending_records(stream_records(spark, data_dir, bytes_per_trigger=bytes_per_trigger), resume)
    work = new_work_dir(spark, "backlog")
    query = start_storage_query(spark, pending, work, [BLE_TOPIC, PLC_TOPIC])
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_metrics(spark, f"{work}/metrics")
