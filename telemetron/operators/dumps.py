"""Inspection dumps: audit before a backfill, and merge with broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.schemas import ENVELOPE_COLUMNS, RECORD_KEY
from telemetron.sources.dumps import DUMP_ZONE, envelope_from_json, parse_dump_documents


def dump_document_audit(dumps: DataFrame, zone: str = DUMP_ZONE) -> DataFrame:
    """Per dump file: documents, unreadable ones, repeats and offset range.

    A repeat is a readable document whose record appeared in a document earlier
    in (file, position) order, in any file. The window runs per record, which
    holds only its few copies.
    """
    docs = parse_dump_documents(dumps, zone)
    w = Window.partitionBy(*RECORD_KEY).orderBy("dump_file", "doc_no")
    readable = docs.where("readable").withColumn("nth", F.row_number().over(w))
    flagged = readable.select("dump_file", "doc_no", "offset", (F.col("nth") > 1).alias("repeat"))
    per_file = docs.groupBy("dump_file").agg(
        F.count("*").alias("documents"),
        F.count(F.when(~F.col("readable"), 1)).alias("unreadable"),
    )
    readable_stats = flagged.groupBy("dump_file").agg(
        F.count(F.when(F.col("repeat"), 1)).alias("repeats"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return per_file.join(readable_stats, "dump_file", "left").select(
        "dump_file",
        "documents",
        "unreadable",
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        "min_offset",
        "max_offset",
    )


def first_dump_envelopes(dumps: DataFrame, zone: str = DUMP_ZONE) -> DataFrame:
    """One envelope per record from the dumps: the earliest (file, position) wins."""
    env = envelope_from_json(dumps, zone)
    w = Window.partitionBy(*RECORD_KEY).orderBy("dump_file", "doc_no")
    return (
        env.withColumn("nth", F.row_number().over(w))
        .where(F.col("nth") == 1)
        .select(*ENVELOPE_COLUMNS)
    )


def dump_stream_merge(records: DataFrame, dumps: DataFrame, zone: str = DUMP_ZONE) -> DataFrame:
    """Broker records and dump-only records as one envelope table with their origin."""
    broker = records.select(*ENVELOPE_COLUMNS).distinct()
    dump_only = first_dump_envelopes(dumps, zone).join(
        records.select(*RECORD_KEY), RECORD_KEY, "left_anti"
    )
    return broker.withColumn("origin", F.lit("broker")).unionByName(
        dump_only.withColumn("origin", F.lit("dump"))
    )
