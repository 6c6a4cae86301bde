"""Broker records rendered as JSON envelope text, the dump format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.text import base64_text, decode_utf8
from telemetron.functions.time import format_in_zone
from telemetron.schemas import RECORD_KEY

ENVELOPE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def envelope_json(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each record with its envelope as compact JSON text, nulls written explicitly."""
    session_zone = records.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    doc = F.struct(
        base64_text(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        format_in_zone(F.col("timestamp"), zone, ENVELOPE_TIME_FORMAT, session_zone).alias("timestamp"),
        F.col("timestampType"),
    )
    return records.select(
        *RECORD_KEY, F.to_json(doc, {"ignoreNullFields": "false"}).alias("envelope_json")
    )


def envelope_to_json(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """One envelope text per distinct record."""
    return envelope_json(records, zone).distinct()
