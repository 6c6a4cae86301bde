"""Broker records as a stream.

Backfills stream the files of a stored table instead
(:func:`telemetron.sources.tables.stream_records`). Both yield the seven envelope
columns, so every transform downstream is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from telemetron.schemas import ENVELOPE, ENVELOPE_COLUMNS


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` and yield record envelopes.

    Needs the Kafka connector on the cluster's class path. ``starting_offsets`` only
    counts when a query starts without a checkpoint; to go on from an offset log, pass
    :func:`telemetron.operators.offsets.source_offsets`. The rate limit keeps a
    backlog from turning into one huge micro-batch; ``min_partitions`` splits big
    broker partitions over more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*ENVELOPE_COLUMNS)


def kafka_backlog(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], starting_offsets: str, ending_offsets: str = "latest"
) -> DataFrame:
    """The records between two sets of offsets as a batch; the broker sends no others."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .select(*ENVELOPE_COLUMNS)
    )
