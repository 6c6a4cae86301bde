"""Rows the two storage jobs write, in the current and the old text modes.

Bluetooth (BLE) records give one row per key of their ``data`` object except
``ip``; controller (PLC) records give one row holding the whole ``data`` value.
Both are narrow transforms over :func:`parse_records` followed by one
``distinct()`` that removes redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.json import legacy_json_text, variant_double
from telemetron.operators.records import (
    DATA_NOT_OBJECT,
    HEARTBEAT,
    OK,
    WITH_DATA,
    legacy_member_text,
    parse_records,
    records_of,
)
from telemetron.schemas import BLE_TOPIC, PLC_TOPIC, RECORD_KEY

# The key the BLE job leaves out: the gateway's own address.
SKIPPED_KEY = "ip"

HEARTBEAT_MODES = ("rssi_only", "exact", "length14")
# Printed length of the heartbeat {"rssi":-64.0} in the old text form.
LEGACY_HEARTBEAT_LENGTH = 14


def heartbeat_dropped(mode: str) -> Column:
    """Whether a parsed record with a data member is dropped as a heartbeat.

    * ``rssi_only`` (default): data is an object whose only member is ``rssi``;
    * ``exact``: that, and the member is the number -64;
    * ``length14``: the old rule, data printed in legacy text is 14 characters.
    """
    if mode == "rssi_only":
        return F.col("status") == HEARTBEAT
    if mode == "exact":
        return (F.col("status") == HEARTBEAT) & (
            variant_double(F.col("data_map").getItem("rssi")) == -64.0
        )
    if mode == "length14":
        return F.char_length(legacy_json_text(F.to_json("data"))) == LEGACY_HEARTBEAT_LENGTH
    raise ValueError(f"unknown heartbeat mode {mode!r}; use one of {HEARTBEAT_MODES}")


def drop_heartbeats(records: DataFrame, mode: str = "rssi_only") -> DataFrame:
    """Distinct records with a data member that survive the heartbeat rule."""
    parsed = parse_records(records).where(F.col("status").isin(*WITH_DATA))
    return parsed.where(~heartbeat_dropped(mode)).select(*RECORD_KEY).distinct()


def _device_members(parsed: DataFrame, skip: str | None) -> DataFrame:
    """One row per member of ``data_map`` with ``pos``, its rank in code-point order."""
    keys = F.array_sort(F.map_keys("data_map"))
    if skip is not None:
        keys = F.filter(keys, lambda k: k != skip)
    exploded = parsed.select("*", F.posexplode(keys).alias("pos", "mac"))
    return exploded.withColumn("member", F.element_at("data_map", F.col("mac")))


def explode_devices(records: DataFrame) -> DataFrame:
    """Every top-level member of BLE data objects, ``ip`` included."""
    parsed = parse_records(records_of(records, BLE_TOPIC)).where(
        F.col("status").isin(OK, HEARTBEAT)
    )
    return (
        _device_members(parsed, None)
        .select(*RECORD_KEY, F.col("mac").alias("data_key"), F.to_json("member").alias("value_json"))
        .distinct()
    )


def ble_members(parsed: DataFrame) -> DataFrame:
    """Stored BLE members of ``ok`` records with lineage, rank and variant value."""
    return _device_members(parsed.where(F.col("status") == OK), SKIPPED_KEY)


def ble_rows(records: DataFrame) -> DataFrame:
    """Rows of the BLE storage job: one per device key of each ok record."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    return ble_rows_from_parsed(parsed).distinct()


def ble_row_keys(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, mac) of every BLE storage row, without values."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    return ble_members(parsed).select(*RECORD_KEY, "mac").distinct()


ROW_ITEM = "array<struct<mac:string,value:string,receivedtime:string>>"


def row_items(topic: str, legacy: bool = False) -> Column:
    """The target rows of one parsed record, as an array of (mac, value, receivedtime).

    Built inside the record's own row with higher-order functions, so a job can
    emit rows, quarantine entries and counts from a single parse. An empty or
    NULL array means the record stores nothing.
    """
    m = F.col("data_map")
    if topic == BLE_TOPIC:
        keys = F.filter(F.array_sort(F.map_keys(m)), lambda k: k != SKIPPED_KEY)

        def value(k: Column) -> Column:
            js = F.to_json(F.element_at(m, k))
            return legacy_json_text(js) if legacy else js

        if legacy:
            keep = F.col("status").isin(OK, HEARTBEAT) & ~heartbeat_dropped("length14")
            time = legacy_member_text(F.col("rt"))
        else:
            keep = F.col("status") == OK
            time = F.col("receivedtime")
        items = F.transform(
            keys, lambda k: F.struct(k.alias("mac"), value(k).alias("value"), time.alias("receivedtime"))
        )
        return F.when(keep, items)
    if legacy:
        keep = F.col("status").isin(*WITH_DATA) & ~heartbeat_dropped("length14")
        item = F.struct(
            F.lit(None).cast("string").alias("mac"),
            legacy_json_text(F.to_json("data")).alias("value"),
            legacy_member_text(F.col("rt")).alias("receivedtime"),
        )
    else:
        keep = F.col("status").isin(OK, DATA_NOT_OBJECT)
        item = F.struct(
            F.lit(None).cast("string").alias("mac"),
            F.to_json("data").alias("value"),
            F.col("receivedtime").alias("receivedtime"),
        )
    return F.when(keep, F.array(item))


def rows_from_parsed(parsed: DataFrame, topic: str, legacy: bool = False) -> DataFrame:
    """Target rows with lineage (no copies removed), from one parse."""
    rows = parsed.select(*RECORD_KEY, F.inline(row_items(topic, legacy)))
    return rows if topic == BLE_TOPIC else rows.drop("mac")


def ble_rows_from_parsed(parsed: DataFrame) -> DataFrame:
    return rows_from_parsed(parsed, BLE_TOPIC)


def plc_rows(records: DataFrame) -> DataFrame:
    """Rows of the PLC storage job: the whole data value of each stored record."""
    parsed = parse_records(records_of(records, PLC_TOPIC))
    return plc_rows_from_parsed(parsed).distinct()


def plc_rows_from_parsed(parsed: DataFrame) -> DataFrame:
    return rows_from_parsed(parsed, PLC_TOPIC)


def ble_rows_legacy(records: DataFrame) -> DataFrame:
    """BLE rows in the old text mode with the length-based heartbeat rule."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    return ble_rows_legacy_from_parsed(parsed).distinct()


def ble_rows_legacy_from_parsed(parsed: DataFrame) -> DataFrame:
    return rows_from_parsed(parsed, BLE_TOPIC, legacy=True)


def plc_rows_legacy(records: DataFrame) -> DataFrame:
    """PLC rows in the old text mode with the length-based heartbeat rule."""
    parsed = parse_records(records_of(records, PLC_TOPIC))
    return plc_rows_legacy_from_parsed(parsed).distinct()


def plc_rows_legacy_from_parsed(parsed: DataFrame) -> DataFrame:
    return rows_from_parsed(parsed, PLC_TOPIC, legacy=True)
