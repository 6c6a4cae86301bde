"""Parsing and classifying broker records.

Every job starts here. :func:`parse_records` parses each record's value once
into a variant and derives the columns later stages need; it is a narrow,
per-row projection with no shuffle.

Redelivered copies of a record are identical, so jobs parse first and remove
copies afterwards with ``distinct()`` over the small projection they actually
need. That shuffles derived columns instead of raw payloads and runs as a
hash aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.json import (
    array_items,
    json_kind_of_text,
    legacy_json_text,
    object_map,
    parse_document,
    variant_string,
)
from telemetron.functions.text import decode_utf8
from telemetron.schemas import BLE_TOPIC, PLC_TOPIC, RECORD_KEY

NULL_VALUE = "null_value"
MALFORMED = "malformed"
MISSING_DATA = "missing_data"
DATA_NOT_OBJECT = "data_not_object"
HEARTBEAT = "heartbeat"
OK = "ok"

ALL_STATUSES = [NULL_VALUE, MALFORMED, MISSING_DATA, DATA_NOT_OBJECT, HEARTBEAT, OK]

# Statuses each storage job rejects to quarantine.
REJECTED = {
    BLE_TOPIC: [NULL_VALUE, MALFORMED, MISSING_DATA, DATA_NOT_OBJECT],
    PLC_TOPIC: [NULL_VALUE, MALFORMED, MISSING_DATA],
}
# Statuses each storage job stores.
STORED = {BLE_TOPIC: [OK], PLC_TOPIC: [OK, DATA_NOT_OBJECT]}
# Statuses whose record has a data member.
WITH_DATA = [OK, HEARTBEAT, DATA_NOT_OBJECT]

_ROOT = "struct<data:variant,receivedtime:variant>"


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed columns of each record.

    Added columns:

    * ``text``: the value bytes as UTF-8, invalid sequences replaced by U+FFFD;
    * ``doc``: the whole document as a variant, NULL unless the text is exactly
      one JSON document without repeated member names;
    * ``root_ok``: the document is a JSON object;
    * ``data``: the root's ``data`` member (variant; SQL NULL when absent);
    * ``data_map``: ``data`` as a map when it is an object;
    * ``rt``: the ``receivedtime`` member (variant);
    * ``receivedtime``: that member when it is a string, else NULL;
    * ``status``: the first of null_value, malformed, missing_data,
      data_not_object, heartbeat and ok that applies.
    """
    with_text = records.withColumn("text", decode_utf8(F.col("value")))
    with_doc = with_text.withColumn("doc", parse_document(F.col("text")))
    with_root = with_doc.withColumn("root", F.try_variant_get("doc", "$", _ROOT))
    parts = with_root.select(
        "*",
        F.col("root").isNotNull().alias("root_ok"),
        F.col("root.data").alias("data"),
        F.col("root.receivedtime").alias("rt"),
    ).drop("root")
    parts = parts.withColumn("data_map", object_map(F.col("data")))
    status = (
        F.when(F.col("value").isNull(), NULL_VALUE)
        .when(~F.col("root_ok"), MALFORMED)
        .when(F.col("data").isNull() | F.is_variant_null("data"), MISSING_DATA)
        .when(F.col("data_map").isNull(), DATA_NOT_OBJECT)
        .when(
            (F.size("data_map") == 1) & F.map_contains_key("data_map", "rssi"),
            HEARTBEAT,
        )
        .otherwise(OK)
    )
    derived = parts.select(
        "*",
        variant_string(F.col("rt")).alias("receivedtime"),
        status.alias("status"),
    )
    # Emit the parsed fields through a one-element generator. Filters on them
    # (status, data) then stay above it: without the barrier the optimizer would
    # push such a filter below the projections and copy the whole parse into
    # the filter once per reference.
    kept = [c for c in derived.columns if c not in _PARSED_FIELDS]
    parsed = F.struct(*[F.col(c) for c in _PARSED_FIELDS])
    return derived.select(*kept, F.inline(F.array(parsed)))


_PARSED_FIELDS = ["doc", "root_ok", "data", "rt", "data_map", "receivedtime", "status"]


def records_of(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.where(F.col("topic") == topic)


def classify_status(records: DataFrame) -> DataFrame:
    """One status per distinct record."""
    return parse_records(records).select(*RECORD_KEY, "status").distinct()


def decode_value(records: DataFrame) -> DataFrame:
    """Value bytes as text per distinct record; never fails on bad bytes."""
    return records.select(
        *RECORD_KEY, decode_utf8(F.col("value")).alias("text")
    ).distinct()


def parse_payload(records: DataFrame) -> DataFrame:
    """Data member as open-ended JSON text, its JSON type and the receive time."""
    parsed = parse_records(records).where(~F.col("status").isin(NULL_VALUE, MALFORMED))
    js = F.to_json("data")
    return parsed.select(
        *RECORD_KEY,
        js.alias("data_json"),
        json_kind_of_text(js).alias("data_type"),
        "receivedtime",
    ).distinct()


def legacy_member_text(member: Column) -> Column:
    """Old stored text of a member: legacy JSON, or empty text when absent."""
    return F.coalesce(legacy_json_text(F.to_json(member)), F.lit(""))


def to_json_text(records: DataFrame) -> DataFrame:
    """Controller data and receive time in the current and the old stored forms."""
    parsed = parse_records(records_of(records, PLC_TOPIC)).where(F.col("status").isin(*WITH_DATA))
    js = F.to_json("data")
    return parsed.select(
        *RECORD_KEY,
        js.alias("value_json"),
        legacy_json_text(js).alias("value_legacy"),
        F.col("receivedtime").alias("time_plain"),
        legacy_member_text(F.col("rt")).alias("time_legacy"),
    ).distinct()


def status_counts_per_topic(records: DataFrame) -> DataFrame:
    return classify_status(records).groupBy("topic", "status").agg(F.count("*").alias("records"))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Envelopes the topic's storage job rejects, with the reason in ``status``."""
    rejected = (
        ((F.col("topic") == BLE_TOPIC) & F.col("status").isin(*REJECTED[BLE_TOPIC]))
        | ((F.col("topic") == PLC_TOPIC) & F.col("status").isin(*REJECTED[PLC_TOPIC]))
    )
    return parsed.where(rejected).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "status"
    )


def quarantine_sink(records: DataFrame) -> DataFrame:
    return quarantine_rows(parse_records(records)).distinct()


def stored_flag(topic: Column, status: Column) -> Column:
    """Whether the topic's storage job keeps a record of this status."""
    return ((topic == BLE_TOPIC) & status.isin(*STORED[BLE_TOPIC])) | (
        (topic == PLC_TOPIC) & status.isin(*STORED[PLC_TOPIC])
    )


def rows_written(topic: Column, status: Column, data_map: Column) -> Column:
    """Target rows the storage job writes for one record, without exploding it."""
    ble_rows = F.size(F.filter(F.map_keys(data_map), lambda k: k != "ip"))
    return (
        F.when((topic == BLE_TOPIC) & (status == OK), ble_rows)
        .when(stored_flag(topic, status), F.lit(1))
        .otherwise(F.lit(0))
    )


def packets_array(parsed: DataFrame) -> Column:
    return array_items(parsed["doc"], "$.body.packets")


def datalist_array(parsed: DataFrame) -> Column:
    return array_items(parsed["doc"], "$.datalist")
