"""The offset log of stopped storage queries: where each one resumes."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSETS_TYPE = "map<string,map<string,bigint>>"


def offset_log_entries(log: DataFrame) -> DataFrame:
    """One row per (query, batch, topic, partition) with the batch's next offset."""
    entries = log.select(
        "query_name",
        "batch_id",
        "committed",
        F.explode(F.from_json("offsets", OFFSETS_TYPE)).alias("topic", "partitions"),
    ).select(
        "query_name",
        "batch_id",
        "committed",
        "topic",
        F.explode("partitions").alias("partition", "next_offset"),
    )
    return entries.withColumn("partition", F.col("partition").cast("int")).distinct()


def resume_offsets(log: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic``: the offset named by its last committed batch.

    Partitions without a committed batch get no row and resume at their start.
    One row per broker partition, so the result is small.
    """
    committed = offset_log_entries(log).where((F.col("topic") == topic) & F.col("committed"))
    return committed.groupBy("topic", "partition").agg(
        F.max_by("next_offset", "batch_id").alias("resume_offset")
    )


def pending_records(records: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or after their partition's resume offset (all of a partition without one)."""
    joined = records.join(resume, ["topic", "partition"], "left")
    return joined.where(
        F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    ).drop("resume_offset")


def source_offsets(log: DataFrame, partitions: dict[str, Sequence[int]]) -> str:
    """Where a broker source starts so that it reads only what the log's queries left.

    ``partitions`` lists the broker partitions of each topic. The text is the source's
    ``startingOffsets`` option; -2, the earliest offset, stands for partitions without a
    committed batch.
    """
    starts = {}
    for topic, numbers in partitions.items():
        resume = {r["partition"]: r["resume_offset"] for r in resume_offsets(log, topic).collect()}
        starts[topic] = {str(n): resume.get(n, -2) for n in numbers}
    return json.dumps(starts)


def resume_point(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per storage query and partition: last committed batch, resume offset, redo and pending."""
    entries = offset_log_entries(log)
    per_partition = entries.groupBy("query_name", "topic", "partition").agg(
        F.max(F.when(F.col("committed"), F.col("batch_id"))).alias("last_committed_batch"),
        F.max_by(
            F.when(F.col("committed"), F.col("next_offset")),
            F.when(F.col("committed"), F.col("batch_id")),
        ).alias("resume_offset"),
    )
    uncommitted = log.where(~F.col("committed")).select("query_name", "batch_id").distinct()
    redo = (
        per_partition.join(uncommitted, "query_name")
        .where(
            F.col("last_committed_batch").isNull()
            | (F.col("batch_id") > F.col("last_committed_batch"))
        )
        .groupBy("query_name", "partition")
        .agg(F.count("*").alias("redo_batches"))
    )
    keys = records.select("topic", "partition", "offset")
    pending = (
        keys.join(per_partition, ["topic", "partition"])
        .where(
            F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
        )
        .select("query_name", "partition", "offset")
        .distinct()
        .groupBy("query_name", "partition")
        .agg(F.count("*").alias("pending_records"))
    )
    return (
        per_partition.join(redo, ["query_name", "partition"], "left")
        .join(pending, ["query_name", "partition"], "left")
        .select(
            "query_name",
            "topic",
            "partition",
            "last_committed_batch",
            "resume_offset",
            F.coalesce("redo_batches", F.lit(0)).cast("bigint").alias("redo_batches"),
            F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names) for resume_point.
RESUME_POINT_SQL = """
WITH log AS (SELECT DISTINCT query_name, batch_id, offsets, committed FROM stream_offsets),
entries AS (
  SELECT DISTINCT l.query_name, l.batch_id, l.committed, t.key AS topic,
         CAST(p.key AS INTEGER) AS "partition", CAST(p.value AS BIGINT) AS next_offset
  FROM log l, json_each(l.offsets) t, json_each(t.value) p
),
per_partition AS (
  SELECT query_name, topic, "partition",
         max(batch_id) FILTER (WHERE committed) AS last_committed_batch,
         arg_max(next_offset, batch_id) FILTER (WHERE committed) AS resume_offset
  FROM entries GROUP BY query_name, topic, "partition"
),
redo AS (
  SELECT p.query_name, p."partition", count(*) AS redo_batches
  FROM per_partition p
  JOIN (SELECT DISTINCT query_name, batch_id FROM log WHERE NOT committed) u
    ON u.query_name = p.query_name
   AND (p.last_committed_batch IS NULL OR u.batch_id > p.last_committed_batch)
  GROUP BY p.query_name, p."partition"
),
pending AS (
  SELECT p.query_name, p."partition", count(DISTINCT r."offset") AS pending_records
  FROM per_partition p
  JOIN telemetry_records r ON r.topic = p.topic AND r."partition" = p."partition"
   AND (p.resume_offset IS NULL OR r."offset" >= p.resume_offset)
  GROUP BY p.query_name, p."partition"
)
SELECT p.query_name, p.topic, p."partition", p.last_committed_batch, p.resume_offset,
       coalesce(d.redo_batches, 0) AS redo_batches, coalesce(n.pending_records, 0) AS pending_records
FROM per_partition p
LEFT JOIN redo d ON d.query_name = p.query_name AND d."partition" = p."partition"
LEFT JOIN pending n ON n.query_name = p.query_name AND n."partition" = p."partition"
"""
