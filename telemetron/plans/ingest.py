"""Storage jobs: records in, target rows, quarantine and counts out.

The topic, target and quarantine tables are arguments, so the same job stores
Bluetooth and controller records, from the broker, a replay spool or a dump
backfill. One call stores one batch; streaming jobs call it from
``foreachBatch`` with the micro-batch id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telemetron.memory import OffsetMemory
from telemetron.operators.ids import assign_row_ids
from telemetron.operators.ingest import heartbeat_dropped, row_items
from telemetron.operators.offsets import pending_records, resume_offsets
from telemetron.operators.records import ALL_STATUSES, HEARTBEAT, OK, REJECTED, WITH_DATA, parse_records
from telemetron.session import checkpoint_frame
from telemetron.schemas import BLE_TOPIC, RECORD_KEY
from telemetron.sinks import AppendTable, JdbcTable

def row_order(topic: str) -> list[str]:
    """Order in which a batch's rows receive their ids."""
    return [*RECORD_KEY, "mac"] if topic == BLE_TOPIC else list(RECORD_KEY)


@dataclass
class IngestReport:
    """What became of one batch: records per status and rows written."""

    batch_id: int
    topic: str = ""
    statuses: dict[str, int] = field(default_factory=dict)
    rows_written: int = 0
    start_id: int | None = None
    #: Records with data that the old text mode's length rule dropped.
    dropped_by_length: int = 0


_ITEM = (
    "struct<kind:string,mac:string,value:string,receivedtime:string,status:string,"
    "key:binary,raw:binary>"
)


def _outputs(parsed: DataFrame, topic: str, legacy: bool) -> DataFrame:
    """Everything one batch writes, from a single parse of each record.

    Each record emits an array of items: one ``status`` item (for the counts),
    its target rows, and a ``reject`` item when the topic's job rejects it. The
    items share one struct type and are exploded once.
    """
    def item(kind, mac=None, value=None, time=None, status=None, key=None, raw=None):
        def typed(c, t):
            return F.lit(None).cast(t) if c is None else c
        return F.struct(
            F.lit(kind).alias("kind"),
            typed(mac, "string").alias("mac"),
            typed(value, "string").alias("value"),
            typed(time, "string").alias("receivedtime"),
            typed(status, "string").alias("status"),
            typed(key, "binary").alias("key"),
            typed(raw, "binary").alias("raw"),
        )

    empty = F.array().cast(f"array<{_ITEM}>")
    rows = F.transform(
        row_items(topic, legacy),
        lambda r: item("row", r["mac"], r["value"], r["receivedtime"]),
    )
    reject = F.when(
        F.col("status").isin(*REJECTED[topic]),
        F.array(item("reject", status=F.col("status"), key=F.col("key"), raw=F.col("value"))),
    )
    items = [F.array(item("status", status=F.col("status"))), F.coalesce(rows, empty), F.coalesce(reject, empty)]
    if legacy:
        judged = [OK, HEARTBEAT] if topic == BLE_TOPIC else WITH_DATA
        dropped = F.when(F.col("status").isin(*judged) & heartbeat_dropped("length14"), F.array(item("dropped")))
        items.append(F.coalesce(dropped, empty))
    items = F.concat(*items)
    return parsed.select(*RECORD_KEY, "timestamp", "timestampType", F.inline(items))


def _at_or_after(rows: DataFrame):
    """Filter for stored keys that can collide with ``rows``: per broker partition,
    offsets at or above the batch's smallest.

    Offsets only grow within a partition, so older stored rows cannot hold the
    batch's keys. The bounds are one row per broker partition; as literal
    filters they reach the Parquet scan, which skips old row groups by their
    statistics instead of reading every key ever stored.
    """
    bounds = rows.groupBy("topic", "partition").agg(F.min("offset").alias("lo")).collect()
    cond = F.lit(False)
    for b in bounds:
        cond = cond | (
            (F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"])
            & (F.col("offset") >= b["lo"])
        )
    return cond


def ingest_batch(
    spark: SparkSession,
    records: DataFrame,
    topic: str,
    target: AppendTable | JdbcTable,
    quarantine: AppendTable,
    batch_id: int,
    legacy: bool = False,
    only_new_keys: bool = False,
    records_unique: bool = False,
) -> IngestReport:
    """Store one batch of ``topic`` records in ``target``.

    * rows get ids above the target's largest, dense in lineage order;
    * rejected records go to ``quarantine`` with their status;
    * heartbeats and other statuses are counted in the report;
    * with ``only_new_keys`` rows whose lineage is already in the target are
      skipped, which makes a re-run of the job append nothing;
    * ``records_unique`` says the batch holds no copies (a stream removed them
      already), which saves the shuffle that would remove them here.

    Each record is parsed once: rows, quarantine entries and status items come
    out of one pass, copies are removed once, and the result is staged (on the
    shared checkpoint folder, or in memory for a micro-batch) for the writes
    that follow. Target and quarantine are committed as one folder per batch,
    so a replayed batch replaces its earlier output. Failures propagate.
    """
    parsed = parse_records(records.where(F.col("topic") == topic))
    outputs = _outputs(parsed, topic, legacy)
    if records_unique:
        staged = outputs.persist()
    else:
        staged = checkpoint_frame(outputs.distinct(), "ingest")
    try:
        # Status counts ride along with the quarantine write as an observation.
        seen = Observation(f"statuses-{topic}-{batch_id}")
        observed = staged.observe(
            seen,
            *[
                F.count(F.when((F.col("kind") == "status") & (F.col("status") == s), 1)).alias(s)
                for s in ALL_STATUSES
            ],
            F.count(F.when(F.col("kind") == "dropped", 1)).alias("dropped"),
        )
        quarantine.write_batch(
            spark,
            observed.where(F.col("kind") == "reject").select(
                "key", F.col("raw").alias("value"), "topic", "partition", "offset",
                "timestamp", "timestampType", "status",
            ),
            batch_id,
        )
        counts = dict(seen.get)
        dropped = int(counts.pop("dropped"))
        statuses = {k: int(v) for k, v in counts.items() if v}
        order = row_order(topic)
        rows = staged.where(F.col("kind") == "row").select(*order, "value", "receivedtime")
        if only_new_keys:
            existing = target.read(spark)
            if existing is not None and all(c in existing.columns for c in order):
                rows = rows.join(
                    existing.where(_at_or_after(rows)).select(*order), order, "left_anti"
                )
                # Numbering reads the rows twice; the join runs once.
                rows = checkpoint_frame(rows, "new-rows")
        base = target.id_base(spark, batch_id)
        written = Observation(f"written-{topic}-{batch_id}")
        with_ids = assign_row_ids(rows, base, order).observe(
            written, F.count("*").alias("n"), F.max("mbr_no").alias("last")
        )

        def ids() -> tuple[int, int]:
            return base, written.get["last"] or base

        target.write_batch(spark, with_ids, batch_id, ids)
    finally:
        if records_unique:
            staged.unpersist()
    n = int(written.get["n"])
    return IngestReport(batch_id, topic, statuses, n, base + 1 if n else None, dropped)


def ingest_restart(
    spark: SparkSession,
    records: DataFrame,
    offset_log: DataFrame,
    topic: str,
    target: AppendTable,
    quarantine: AppendTable,
    progress: AppendTable,
    batch_id: int,
    memory: OffsetMemory | None = None,
) -> IngestReport:
    """Resume a stopped storage query from its offset log.

    Partitions resume at the offset of their last committed batch (uncommitted
    batches are redone; partitions without one start from the beginning). After
    the write a committed progress entry is appended, so a second restart finds
    nothing left to store. Where the stopped queries kept a ``memory`` of stored
    offsets, copies of what it holds are left out, and what is stored is added.
    """
    log = offset_log
    done = progress.read(spark)
    if done is not None:
        log = log.unionByName(done.select(*offset_log.columns))
    resume = resume_offsets(log, topic)
    # Where the batch ends is fixed first: records that arrive meanwhile are left to the next one.
    of_topic = records.where(F.col("topic") == topic)
    ends = of_topic.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    ends = checkpoint_frame(ends, "ends")
    todo = pending_records(of_topic, resume).join(ends, "partition").where("offset < next_offset").drop("next_offset")
    if memory is not None:
        todo = memory.unseen(todo, batch_id)
    report = ingest_batch(spark, todo, topic, target, quarantine, batch_id)
    if memory is not None:
        memory.remember(todo, batch_id)
    entries = F.collect_list(F.struct(F.col("partition").cast("string"), "next_offset"))
    next_offsets = ends.agg(F.map_from_entries(entries).alias("m"))
    # The entry outranks every batch already in the log.
    last_batch = log.agg(F.max("batch_id")).first()[0]
    entry = next_offsets.select(
        F.lit(f"{topic}-restart").alias("query_name"),
        F.lit((last_batch or 0) + 1).cast("bigint").alias("batch_id"),
        F.to_json(F.create_map(F.lit(topic), F.col("m"))).alias("offsets"),
        F.lit(True).alias("committed"),
        F.current_timestamp().alias("written_at"),
    )
    progress.write_batch(spark, entry, batch_id)
    return report
