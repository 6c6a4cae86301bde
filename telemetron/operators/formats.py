"""Typed readings from every Bluetooth message format.

Gateways send three formats: flat device maps (what the storage job stores),
packet lists and datalists. Each becomes typed reading rows; the union of the
three is the one reading table that device analytics build on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.json import (
    variant_double,
    variant_integral,
    variant_string,
)
from telemetron.functions.time import parse_zulu
from telemetron.operators.ingest import SKIPPED_KEY
from telemetron.operators.records import (
    MALFORMED,
    NULL_VALUE,
    OK,
    datalist_array,
    packets_array,
    parse_records,
    records_of,
)
from telemetron.schemas import BLE_TOPIC, RECORD_KEY

READING_COLUMNS = [
    *RECORD_KEY,
    "source",
    "pos",
    "mac",
    "rssi",
    "payload",
    "device_time",
    "received_time",
]


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def payload_vector(v: Column) -> Column:
    """A JSON array as ``array<double>``; non-number elements become NULL."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.transform(items, lambda e: variant_double(e))


def reading_fields(reading: Column) -> list[Column]:
    """Typed fields of one READING object (mac, msgId, rssi, payload, time)."""
    return [
        variant_string(_member(reading, "mac")).alias("mac"),
        variant_integral(_member(reading, "msgId"), "bigint").alias("msg_id"),
        variant_integral(_member(reading, "rssi"), "int").alias("rssi"),
        payload_vector(_member(reading, "payload")).alias("payload"),
        parse_zulu(variant_string(_member(reading, "time"))).alias("device_time"),
    ]


def _readable(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("status").isin(NULL_VALUE, MALFORMED))


def packets_from_parsed(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per packet element with a non-null ``packet`` member.

    ``carry`` names further columns of ``parsed`` to pass through unchanged.
    """
    with_list = _readable(parsed).select(
        *RECORD_KEY,
        *carry,
        "timestamp",
        F.posexplode(packets_array(parsed)).alias("pos", "element"),
        variant_string(F.try_variant_get("doc", "$.status.code", "variant")).alias("status_code"),
        variant_string(F.try_variant_get("doc", "$.status.message", "variant")).alias(
            "status_message"
        ),
    )
    packet = _member(F.col("element"), "packet")
    with_packet = with_list.select("*", packet.alias("packet")).where(
        F.col("packet").isNotNull() & ~F.is_variant_null("packet")
    )
    data = _member(F.col("packet"), "data")
    return with_packet.select(
        *RECORD_KEY,
        *carry,
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        *reading_fields(data),
        variant_string(_member(F.col("packet"), "received.time")).alias("received_time"),
        variant_string(_member(F.col("packet"), "tag")).alias("tag"),
        "status_code",
        "status_message",
    )


def packets_ingest(records: DataFrame) -> DataFrame:
    out = packets_from_parsed(parse_records(records)).drop("timestamp")
    return out.distinct()


def datalist_from_parsed(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per object element of a root ``datalist`` array; ``carry`` as for packets."""
    with_list = _readable(parsed).select(
        *RECORD_KEY,
        *carry,
        "timestamp",
        F.posexplode(datalist_array(parsed)).alias("pos", "element"),
        variant_string(F.try_variant_get("doc", "$.topic", "variant")).alias("list_topic"),
        variant_string(F.try_variant_get("doc", "$.tag", "variant")).alias("tag"),
    )
    objects = with_list.where(F.schema_of_variant("element").startswith("OBJECT"))
    return objects.select(
        *RECORD_KEY,
        *carry,
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        "list_topic",
        "tag",
        *reading_fields(F.col("element")),
    )


def datalist_ingest(records: DataFrame) -> DataFrame:
    return datalist_from_parsed(parse_records(records)).drop("timestamp").distinct()


def _reading_struct(source: str, pos: Column, mac: Column, reading: Column,
                    device_time: Column, received_time: Column) -> Column:
    return F.struct(
        F.lit(source).alias("source"),
        pos.cast("int").alias("pos"),
        mac.alias("mac"),
        variant_integral(_member(reading, "rssi"), "int").alias("rssi"),
        payload_vector(_member(reading, "payload")).alias("payload"),
        device_time.alias("device_time"),
        received_time.alias("received_time"),
    )


def _flat_items(parsed: DataFrame) -> Column:
    keys = F.filter(F.array_sort(F.map_keys("data_map")), lambda k: k != SKIPPED_KEY)
    items = F.transform(
        keys,
        lambda k, i: _reading_struct(
            "flat", i, k, F.element_at(F.col("data_map"), k),
            F.lit(None).cast("timestamp"), F.col("receivedtime"),
        ),
    )
    return F.when(F.col("status") == OK, items)


def _packet_items(parsed: DataFrame) -> Column:
    indexed = F.transform(
        packets_array(parsed),
        lambda e, i: F.struct(i.alias("i"), _member(e, "packet").alias("packet")),
    )
    present = F.filter(
        indexed, lambda s: s["packet"].isNotNull() & ~F.is_variant_null(s["packet"])
    )
    return F.transform(
        present,
        lambda s: _reading_struct(
            "packets", s["i"],
            variant_string(_member(_member(s["packet"], "data"), "mac")),
            _member(s["packet"], "data"),
            parse_zulu(variant_string(_member(_member(s["packet"], "data"), "time"))),
            variant_string(_member(s["packet"], "received.time")),
        ),
    )


def _datalist_items(parsed: DataFrame) -> Column:
    indexed = F.transform(
        datalist_array(parsed), lambda e, i: F.struct(i.alias("i"), e.alias("e"))
    )
    objects = F.filter(indexed, lambda s: F.schema_of_variant(s["e"]).startswith("OBJECT"))
    return F.transform(
        objects,
        lambda s: _reading_struct(
            "datalist", s["i"], variant_string(_member(s["e"], "mac")), s["e"],
            parse_zulu(variant_string(_member(s["e"], "time"))),
            F.lit(None).cast("string"),
        ),
    )


def readings_from_parsed(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat, packet and datalist readings of each record, with its timestamp.

    ``carry`` names further columns of ``parsed`` to pass through unchanged.

    All three formats are read from one parse of the record: each becomes an
    array of reading structs, the arrays are concatenated and exploded once.
    """
    empty = F.array().cast(
        "array<struct<source:string,pos:int,mac:string,rssi:int,payload:array<double>,"
        "device_time:timestamp,received_time:string>>"
    )
    items = F.concat(
        F.coalesce(_flat_items(parsed), empty),
        F.coalesce(_packet_items(parsed), empty),
        F.coalesce(_datalist_items(parsed), empty),
    )
    readable = parsed.where(~F.col("status").isin(NULL_VALUE, MALFORMED))
    return readable.select(*RECORD_KEY, *carry, "timestamp", F.inline(items))


READING_KEY = [*RECORD_KEY, "source", "pos"]


def unified_readings(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All-format BLE readings with the record timestamp, copies removed.

    ``columns`` narrows the readings to the key and the named fields *before*
    copies are removed, so a job that needs only times and signal strength does
    not shuffle sensor vectors. A reading is identified by (topic, partition,
    offset, source, pos) and copies are identical, so the result is the same.
    """
    parsed = parse_records(records_of(records, BLE_TOPIC))
    readings = readings_from_parsed(parsed)
    if columns is not None:
        readings = readings.select(*READING_KEY, *[c for c in columns if c not in READING_KEY])
    return readings.distinct()


def unified_readings_ingest(records: DataFrame) -> DataFrame:
    return unified_readings(records).select(*READING_COLUMNS)
