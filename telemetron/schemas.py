"""Fixed schemas at the edges of the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record envelope as a Kafka source yields it.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Lineage of a record: unique per delivered message.
RECORD_KEY = ["topic", "partition", "offset"]

BLE_TOPIC = "sensor-ble"
PLC_TOPIC = "sensor-plc"

# Columns each writer fills in its target table.
BLE_TARGET_COLUMNS = {"mbr_no": "integer", "mac": "string", "value": "string", "receivedtime": "string"}
PLC_TARGET_COLUMNS = {"mbr_no": "integer", "value": "string", "receivedtime": "string"}
