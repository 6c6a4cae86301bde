"""Inspection dump documents back to broker envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.json import parse_document, variant_json_integer, variant_string
from telemetron.functions.text import strict_unbase64
from telemetron.functions.time import parse_wall_time

# Zone of the wall-clock time written by the inspection tool.
DUMP_ZONE = "+09:00"


def parse_dump_documents(dumps: DataFrame, zone: str = DUMP_ZONE) -> DataFrame:
    """Every dump row with its parsed envelope fields and a ``readable`` flag.

    A document is readable when it is one JSON object with a string ``topic`` and
    integer ``partition`` and ``offset``. Pretty-printed and compact documents
    parse alike.
    """
    doc = parse_document(F.col("document"))
    env = F.try_variant_get(
        doc,
        "$",
        "struct<key:variant,value:variant,topic:variant,partition:variant,"
        "offset:variant,timestamp:variant,timestampType:variant>",
    )
    parsed = dumps.select("dump_file", "doc_no", env.alias("env"))
    partition = variant_json_integer(F.col("env.partition"))
    offset = variant_json_integer(F.col("env.offset"))
    topic = variant_string(F.col("env.topic"))
    value_text = variant_string(F.col("env.value"))
    return parsed.select(
        "dump_file",
        "doc_no",
        strict_unbase64(variant_string(F.col("env.key"))).alias("key"),
        F.encode(value_text, "UTF-8").alias("value"),
        topic.alias("topic"),
        partition.try_cast("int").alias("partition"),
        offset.alias("offset"),
        parse_wall_time(variant_string(F.col("env.timestamp")), zone).alias("timestamp"),
        variant_json_integer(F.col("env.timestampType")).try_cast("int").alias("timestampType"),
        (
            F.col("env").isNotNull()
            & topic.isNotNull()
            & partition.try_cast("int").isNotNull()
            & offset.isNotNull()
        ).alias("readable"),
    )


def envelope_from_json(dumps: DataFrame, zone: str = DUMP_ZONE) -> DataFrame:
    """One envelope per readable dump document, keeping its file and position."""
    return (
        parse_dump_documents(dumps, zone)
        .where("readable")
        .drop("readable")
    )
