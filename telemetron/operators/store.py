"""Stored target tables: migration from the old text form, duplicates and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from telemetron.functions.devices import normalize_device
from telemetron.functions.json import json_kind_of_text, json_text_by_doubles, parse_document
from telemetron.functions.text import strip_enclosing_quotes
from telemetron.functions.time import parse_local_iso_utc, utc_date
from telemetron.operators.monitoring import sequence_gaps
from telemetron.schemas import RECORD_KEY


def _normalized_value(df: DataFrame) -> DataFrame:
    doc = parse_document(F.col("value"))
    js = F.to_json(doc)
    return df.select(
        "*",
        F.when(doc.isNotNull(), js).otherwise(F.col("value")).alias("value_new"),
        doc.isNotNull().alias("value_ok"),
        F.when(doc.isNotNull(), json_kind_of_text(js)).alias("data_type"),
    )


def _normalized_time(df: DataFrame) -> DataFrame:
    rt = strip_enclosing_quotes(F.col("receivedtime"))
    return df.withColumn("receivedtime", rt).withColumn(
        "received_at", parse_local_iso_utc(F.col("receivedtime"))
    )


def legacy_ble_store_normalize(store: DataFrame) -> DataFrame:
    """Stored BLE rows in the current form: plain JSON, plain time, device id.

    A narrow per-row projection; row ids are kept.
    """
    v = _normalized_time(_normalized_value(store))
    return v.select(
        "mbr_no",
        "mac",
        normalize_device(F.col("mac")).alias("device"),
        F.col("value_new").alias("value"),
        "value_ok",
        "receivedtime",
        "received_at",
    )


def legacy_plc_store_normalize(store: DataFrame) -> DataFrame:
    """Stored PLC rows in the current form, with the JSON type of the value."""
    v = _normalized_time(_normalized_value(store))
    return v.select(
        "mbr_no",
        F.col("value_new").alias("value"),
        "value_ok",
        "data_type",
        "receivedtime",
        "received_at",
    )


def duplicate_groups(store: DataFrame, content: list[str], table_name: str) -> DataFrame:
    """Groups of two or more rows with identical stored text (NULL equal to NULL)."""
    g = store.groupBy(*content).agg(
        F.count("*").alias("copies"),
        F.min("mbr_no").alias("min_mbr_no"),
        F.max("mbr_no").alias("max_mbr_no"),
    ).where(F.col("copies") >= 2)
    mac = F.col("mac") if "mac" in content else F.lit(None).cast("string")
    return g.select(
        F.lit(table_name).alias("table_name"),
        mac.alias("mac"),
        "value",
        "receivedtime",
        "copies",
        "min_mbr_no",
        "max_mbr_no",
    )


def store_duplicate_groups(ble_store: DataFrame, plc_store: DataFrame) -> DataFrame:
    return duplicate_groups(ble_store, ["mac", "value", "receivedtime"], "ble_store").unionByName(
        duplicate_groups(plc_store, ["value", "receivedtime"], "plc_store")
    )


def dedup_store(store: DataFrame, content: list[str]) -> DataFrame:
    """The first-written row (smallest id) of each group of identical stored text.

    A hash aggregate with map-side combining, so a group holding a large share
    of the table never lands whole on one task.
    """
    return store.groupBy(*content).agg(F.min("mbr_no").alias("mbr_no")).select(
        "mbr_no", *content
    )


def ble_store_dedup(store: DataFrame) -> DataFrame:
    return dedup_store(store, ["mac", "value", "receivedtime"])


def plc_store_dedup(store: DataFrame) -> DataFrame:
    return dedup_store(store, ["value", "receivedtime"])


def store_id_gaps(ble_store: DataFrame, plc_store: DataFrame) -> DataFrame:
    """Runs of row ids missing inside each stored table's id range.

    The database sequence hands out ids without reuse, so gaps mark inserts that
    were rolled back or rows deleted later; comparing them with the ingestion
    history tells the two apart.
    """
    tables = ble_store.select(F.lit("ble_store").alias("table_name"), "mbr_no").unionByName(
        plc_store.select(F.lit("plc_store").alias("table_name"), "mbr_no")
    )
    return sequence_gaps(tables.where(F.col("mbr_no").isNotNull()), ["table_name"], "mbr_no")


def ble_history_union(ble_store: DataFrame, ble_rows: DataFrame) -> DataFrame:
    """Migrated stored rows and newly ingested rows in one reading history."""
    store = legacy_ble_store_normalize(ble_store).select(
        F.lit("store").alias("origin"),
        "mbr_no",
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "mac",
        "device",
        "value",
        "received_at",
    )
    stream = ble_rows.select(
        F.lit("stream").alias("origin"),
        F.lit(None).cast("bigint").alias("mbr_no"),
        *RECORD_KEY,
        "mac",
        normalize_device(F.col("mac")).alias("device"),
        "value",
        parse_local_iso_utc(strip_enclosing_quotes(F.col("receivedtime"))).alias("received_at"),
    )
    return store.unionByName(stream)


def device_daily_history(history: DataFrame) -> DataFrame:
    """Readings per device and UTC day across stored and new rows."""
    h = history.where(F.col("received_at").isNotNull() & F.col("device").isNotNull())
    return h.groupBy("device", utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.col("origin") == "store", 1)).alias("from_store"),
        F.count(F.when(F.col("origin") == "stream", 1)).alias("from_stream"),
    )


def rows_without_record(stored: DataFrame, recorded: DataFrame) -> DataFrame:
    """The migrated ``stored`` rows that neither a record's row nor an earlier stored row repeats.

    ``stored`` has ``mbr_no, mac, value, value_ok, receivedtime``, ``recorded`` has ``mac,
    value, receivedtime``. Rows repeat each other if device, time and value are equal.
    Values compare as parsed JSON with numbers as doubles, since the old text form kept
    no more of them; text that isn't JSON compares as it is. A row without a time can't
    be told from another and stays.
    """
    timed = F.col("receivedtime").isNotNull()
    content = F.when(F.col("value_ok"), json_text_by_doubles(F.col("value"))).otherwise(F.col("value"))
    # Both sides are reduced to one row for each content, so a frequent one fills no task.
    first = stored.where(timed).groupBy("mac", content.alias("content"), "receivedtime").agg(
        F.min(F.struct("mbr_no", "value")).alias("first")
    )
    known = recorded.where(timed).select(
        F.col("mac").alias("its_mac"),
        json_text_by_doubles(F.col("value")).alias("its_content"),
        F.col("receivedtime").alias("its_time"),
    ).distinct()
    same = (
        F.col("mac").eqNullSafe(F.col("its_mac"))
        & F.col("content").eqNullSafe(F.col("its_content"))
        & (F.col("receivedtime") == F.col("its_time"))
    )
    columns = ["mbr_no", "mac", "value", "receivedtime"]
    left = first.join(known, same, "left_anti").select("mac", "receivedtime", "first.*")
    return left.select(*columns).unionByName(stored.where(~timed).select(*columns))


def columns_ok(schema: StructType, required: dict[str, str]) -> bool:
    """Whether ``schema`` has every required column (case-insensitive) of the right kind."""
    fields = {f.name.lower(): f.dataType for f in schema.fields}
    for name, kind in required.items():
        t = fields.get(name.lower())
        if t is None:
            return False
        if kind == "string" and not isinstance(t, StringType):
            return False
        if kind == "integer" and not isinstance(t, IntegralType):
            return False
    return True


def preflight_row(table_name: str, table: DataFrame, required: dict[str, str]) -> DataFrame:
    """Column check, row count and id range of one target table, as one row."""
    ok = columns_ok(table.schema, required)
    id_col = next((f.name for f in table.schema.fields if f.name.lower() == "mbr_no"), None)
    if id_col is None:
        ids = [F.lit(None).cast("bigint").alias("min_mbr_no"), F.lit(None).cast("bigint").alias("max_mbr_no")]
    else:
        ids = [F.min(id_col).cast("bigint").alias("min_mbr_no"), F.max(id_col).cast("bigint").alias("max_mbr_no")]
    return table.agg(F.count("*").alias("row_count"), *ids).select(
        F.lit(table_name).alias("table_name"),
        F.lit(ok).alias("columns_ok"),
        "row_count",
        "min_mbr_no",
        "max_mbr_no",
    )


# Reference SQL (DuckDB, tables as views under their names).

STORE_DUPLICATE_GROUPS_SQL = """
SELECT 'ble_store' AS table_name, mac, value, receivedtime, count(*) AS copies,
       min(mbr_no) AS min_mbr_no, max(mbr_no) AS max_mbr_no
FROM ble_store GROUP BY mac, value, receivedtime HAVING count(*) >= 2
UNION ALL
SELECT 'plc_store', NULL, value, receivedtime, count(*), min(mbr_no), max(mbr_no)
FROM plc_store GROUP BY value, receivedtime HAVING count(*) >= 2
"""

BLE_STORE_DEDUP_SQL = """
SELECT min(mbr_no) AS mbr_no, mac, value, receivedtime
FROM ble_store GROUP BY mac, value, receivedtime
"""

PLC_STORE_DEDUP_SQL = """
SELECT min(mbr_no) AS mbr_no, value, receivedtime
FROM plc_store GROUP BY value, receivedtime
"""

TARGET_PREFLIGHT_SQL = """
SELECT 'ble_store' AS table_name, true AS columns_ok, count(*) AS row_count,
       min(mbr_no) AS min_mbr_no, max(mbr_no) AS max_mbr_no FROM ble_store
UNION ALL
SELECT 'plc_store', true, count(*), min(mbr_no), max(mbr_no) FROM plc_store
"""
