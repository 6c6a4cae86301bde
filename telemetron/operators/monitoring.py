"""Health and monitoring views of the record stream.

Counts per topic, partition, window or producer are algebraic aggregates that
combine map-side. Questions that follow offset order inside a broker partition
(gaps, lateness) run on buckets of ``bucket_offsets`` consecutive offsets: a
bucket never holds more records than its width, and the per-bucket summaries
that stitch buckets together are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.json import (
    array_items,
    variant_json_integer,
    variant_string,
)
from telemetron.functions.text import decode_utf8
from telemetron.functions.time import (
    MICROS_PER_SECOND,
    floor_time,
    parse_local_iso_utc,
    seconds_between,
    utc_date,
)
from telemetron.operators.formats import packets_from_parsed
from telemetron.operators.records import (
    HEARTBEAT,
    MALFORMED,
    NULL_VALUE,
    OK,
    REJECTED,
    parse_records,
    records_of,
    rows_written,
    stored_flag,
)
from telemetron.schemas import BLE_TOPIC, ENVELOPE_COLUMNS, RECORD_KEY

# Offsets per bucket for offset-ordered work; bounds the rows of one window task.
BUCKET_OFFSETS = 1 << 20


def _record_outcomes(records: DataFrame) -> DataFrame:
    """Per distinct record: timestamp, status, stored flag and target rows written."""
    parsed = parse_records(records)
    return parsed.select(
        *RECORD_KEY,
        "timestamp",
        "status",
        stored_flag(F.col("topic"), F.col("status")).alias("stored"),
        rows_written(F.col("topic"), F.col("status"), F.col("data_map")).alias("rows_written"),
    ).distinct()


def _outcome_sums() -> list:
    return [
        F.count("*").alias("records"),
        F.count(F.when(F.col("stored"), 1)).alias("stored"),
        F.count(F.when(F.col("status") == HEARTBEAT, 1)).alias("heartbeats"),
        F.count(F.when(~F.col("stored") & (F.col("status") != HEARTBEAT), 1)).alias("rejected"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
    ]


def flush_metrics(records: DataFrame, interval_seconds: float = 5.0) -> DataFrame:
    """Records, stored, heartbeats, rejected and rows written per topic and window."""
    micros = int(round(interval_seconds * MICROS_PER_SECOND))
    o = _record_outcomes(records).withColumn("window_start", floor_time(F.col("timestamp"), micros))
    return o.groupBy("topic", "window_start").agg(*_outcome_sums())


def rejection_alerts(
    records: DataFrame, window_seconds: float = 300.0, threshold: float = 0.05
) -> DataFrame:
    """Windows where a topic's rejected share exceeds ``threshold``."""
    m = flush_metrics(records, window_seconds)
    return (
        m.withColumn("rejected_share", F.col("rejected") / F.col("records"))
        .where(F.col("rejected_share") > threshold)
        .select("topic", "window_start", "records", "rejected", "rejected_share")
    )


def ingest_reconciliation(records: DataFrame) -> DataFrame:
    """Per topic partition: rows in, copies, outcomes, rows written and offset coverage."""
    parsed = parse_records(records)
    per_record = (
        parsed.select(
            *RECORD_KEY,
            "status",
            rows_written(F.col("topic"), F.col("status"), F.col("data_map")).alias("rows_written"),
        )
        .groupBy(*RECORD_KEY, "status", "rows_written")
        .agg(F.count("*").alias("rows_in"))
        .withColumn("stored", stored_flag(F.col("topic"), F.col("status")))
    )
    agg = per_record.groupBy("topic", "partition").agg(
        F.sum("rows_in").cast("bigint").alias("rows_in"),
        *_outcome_sums(),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return agg.select(
        "topic",
        "partition",
        "rows_in",
        "records",
        (F.col("rows_in") - F.col("records")).alias("copies"),
        "stored",
        "heartbeats",
        "rejected",
        "rows_written",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("stored") + F.col("heartbeats") + F.col("rejected") == F.col("records")).alias(
            "balanced"
        ),
    )


def first_per_interval(records: DataFrame, interval_seconds: float = 0.120) -> DataFrame:
    """The first record of each topic per epoch-aligned window, by (timestamp, partition, offset).

    ``min`` over a struct of fixed-width fields is exact without removing
    copies first, and combines map-side.
    """
    micros = int(round(interval_seconds * MICROS_PER_SECOND))
    w = records.select(
        "topic",
        floor_time(F.col("timestamp"), micros).alias("window_start"),
        F.struct("timestamp", "partition", "offset").alias("r"),
    )
    return w.groupBy("topic", "window_start").agg(F.min("r").alias("r")).select(
        "topic",
        "window_start",
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"),
    )


def latest_message(records: DataFrame) -> DataFrame:
    """The record with the largest offset of each topic partition, unchanged.

    The largest offsets are found from the key columns alone, one row per topic
    partition, and then pick the matching records.
    """
    last = records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    picked = records.join(last, ["topic", "partition", "offset"], "left_semi")
    return picked.select("topic", "partition", "offset", "timestamp", "key", "value").distinct()


def sequence_gaps(
    df: DataFrame, keys: list[str], column: str, bucket_size: int = BUCKET_OFFSETS
) -> DataFrame:
    """Runs of integers missing from ``column`` strictly inside its range, per ``keys``.

    Gaps inside a bucket of ``bucket_size`` consecutive values come from ``lag``
    over the bucket's values; gaps that span buckets come from the per-bucket
    minimum and maximum. A bucket holds at most ``bucket_size`` distinct values,
    which bounds every window task. Repeated values give a difference of zero
    and never count as a gap.
    """
    b = df.select(*keys, column).withColumn("_bucket", F.floor(F.col(column) / bucket_size))
    w = Window.partitionBy(*keys, "_bucket").orderBy(column)
    inner = (
        b.withColumn("_prev", F.lag(column).over(w))
        .where(F.col(column) - F.col("_prev") > 1)
        .select(*keys, (F.col("_prev") + 1).alias("gap_start"),
                (F.col(column) - 1).alias("gap_end"))
    )
    spans = b.groupBy(*keys, "_bucket").agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    w2 = Window.partitionBy(*keys).orderBy("_bucket")
    across = (
        spans.withColumn("_prev_hi", F.lag("_hi").over(w2))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select(*keys, (F.col("_prev_hi") + 1).alias("gap_start"),
                (F.col("_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def offset_gaps(records: DataFrame, bucket_offsets: int = BUCKET_OFFSETS) -> DataFrame:
    """Runs of missing offsets strictly inside each broker partition's offset range."""
    return sequence_gaps(records, ["topic", "partition"], "offset", bucket_offsets)


def late_records(
    records: DataFrame, threshold_seconds: float = 60.0, bucket_offsets: int = BUCKET_OFFSETS
) -> DataFrame:
    """Records more than ``threshold_seconds`` behind the latest time of earlier offsets.

    ``prior_max`` combines the running maximum inside an offset bucket (a range
    frame that excludes the record's own offset and its copies) with the maximum
    of all earlier buckets of the partition, taken from the small bucket table.
    """
    b = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "bucket", F.floor(F.col("offset") / bucket_offsets)
    )
    w = (
        Window.partitionBy("topic", "partition", "bucket")
        .orderBy("offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within = b.withColumn("prior_in_bucket", F.max("timestamp").over(w))
    bucket_max = b.groupBy("topic", "partition", "bucket").agg(F.max("timestamp").alias("bmax"))
    w2 = (
        Window.partitionBy("topic", "partition")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = bucket_max.withColumn("prior_buckets", F.max("bmax").over(w2)).drop("bmax")
    joined = within.join(earlier, ["topic", "partition", "bucket"])
    prior = F.greatest("prior_in_bucket", "prior_buckets")
    lateness = seconds_between(prior, F.col("timestamp"))
    return (
        joined.select("topic", "partition", "offset", "timestamp", prior.alias("prior_max"),
                      lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > threshold_seconds)
        .distinct()
    )


def receive_latency_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Broker time minus gateway receive time per topic and UTC day.

    Exact count and maximum; 50th, 90th and 99th percentiles from a mergeable
    sketch with rank error at most 1/accuracy.
    """
    parsed = parse_records(records).where(F.col("status").isin(OK, HEARTBEAT))
    received = parse_local_iso_utc(F.col("receivedtime"))
    per_record = parsed.select(
        *RECORD_KEY,
        utc_date(F.col("timestamp")).alias("day"),
        seconds_between(F.col("timestamp"), received).alias("latency"),
    ).where(F.col("latency").isNotNull()).distinct()
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return per_record.groupBy("topic", "day").agg(
        F.count("*").alias("records"), q.alias("q"), F.max("latency").alias("max_latency")
    ).select(
        "topic",
        "day",
        "records",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_latency",
    )


def payload_format(parsed: DataFrame):
    """Format of a parsed record: null_value, malformed, packets, datalist, heartbeat, flat, other."""
    return (
        F.when(F.col("status") == NULL_VALUE, NULL_VALUE)
        .when(F.col("status") == MALFORMED, MALFORMED)
        .when(array_items(F.col("doc"), "$.body.packets").isNotNull(), "packets")
        .when(array_items(F.col("doc"), "$.datalist").isNotNull(), "datalist")
        .when(F.col("status") == HEARTBEAT, HEARTBEAT)
        .when(F.col("data").isNotNull(), "flat")
        .otherwise("other")
    )


def payload_format_mix(records: DataFrame) -> DataFrame:
    """Messages and value bytes per topic, UTC day and payload format."""
    parsed = parse_records(records)
    per_record = parsed.select(
        *RECORD_KEY,
        utc_date(F.col("timestamp")).alias("day"),
        payload_format(parsed).alias("format"),
        F.octet_length("value").alias("bytes"),
    ).distinct()
    return per_record.groupBy("topic", "day", "format").agg(
        F.count("*").alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def producer_key_volume(records: DataFrame) -> DataFrame:
    """Messages, bytes and share of the topic's day per producer key.

    The share divides by a per-(topic, day) total computed over the already
    aggregated rows, so the window never sees raw records.
    """
    per_record = records.select(
        *RECORD_KEY,
        decode_utf8(F.col("key")).alias("producer"),
        utc_date(F.col("timestamp")).alias("day"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
    ).distinct()
    agg = per_record.groupBy("topic", "producer", "day").agg(
        F.count("*").alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    )
    # Summed and joined: a window would bring all producers of a day into one task.
    total = agg.groupBy("topic", "day").agg(F.sum("messages").alias("total"))
    shared = agg.join(total, ["topic", "day"])
    return shared.select(*agg.columns, (F.col("messages") / F.col("total")).alias("share"))


def heartbeat_rate_by_gateway(records: DataFrame) -> DataFrame:
    """Share of heartbeat messages per BLE gateway and UTC day."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    per_record = parsed.select(
        *RECORD_KEY,
        decode_utf8(F.col("key")).alias("producer"),
        utc_date(F.col("timestamp")).alias("day"),
        "status",
    ).distinct()
    return per_record.groupBy("producer", "day").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("status") == HEARTBEAT, 1)).alias("heartbeats"),
    ).withColumn("heartbeat_share", F.col("heartbeats") / F.col("messages"))


def gateway_ip_history(records: DataFrame) -> DataFrame:
    """Network address each BLE gateway reported, with first and last time seen."""
    parsed = parse_records(records_of(records, BLE_TOPIC)).where(
        (F.col("status") == OK) & F.col("key").isNotNull()
    )
    per_record = parsed.select(
        *RECORD_KEY,
        "timestamp",
        decode_utf8(F.col("key")).alias("producer"),
        variant_string(F.element_at("data_map", F.lit("ip"))).alias("ip"),
    ).where(F.col("ip").isNotNull()).distinct()
    return per_record.groupBy("producer", "ip").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("messages"),
    )


def packet_status_summary(records: DataFrame) -> DataFrame:
    """Packet-list messages per gateway status, with packet-count mismatches."""
    parsed = parse_records(records).where(~F.col("status").isin(NULL_VALUE, MALFORMED))
    packets = array_items(F.col("doc"), "$.body.packets")
    counts = variant_json_integer(F.try_variant_get("doc", "$.body.counts", "variant"))
    per_record = parsed.where(packets.isNotNull()).select(
        *RECORD_KEY,
        variant_string(F.try_variant_get("doc", "$.status.code", "variant")).alias("status_code"),
        variant_string(F.try_variant_get("doc", "$.status.message", "variant")).alias(
            "status_message"
        ),
        F.size(packets).alias("n"),
        (counts.isNull() | (counts != F.size(packets))).alias("mismatch"),
    ).distinct()
    return per_record.groupBy("status_code", "status_message").agg(
        F.count("*").alias("messages"),
        F.sum("n").cast("bigint").alias("packets"),
        F.count(F.when(F.col("mismatch"), 1)).alias("count_mismatches"),
    )


def quarantine_reason_trend(records: DataFrame) -> DataFrame:
    """Rejected records per topic, reason and UTC day, with their share of the day.

    Shows which fault a fleet develops over time (truncated messages, missing
    data, bad bytes) before it becomes a storage problem.
    """
    parsed = parse_records(records)
    per_record = parsed.select(
        *RECORD_KEY, utc_date(F.col("timestamp")).alias("day"), "status"
    ).distinct()
    per_day = per_record.groupBy("topic", "day", "status").agg(F.count("*").alias("records"))
    total = F.sum("records").over(Window.partitionBy("topic", "day"))
    rejected = F.lit(False)
    for topic, statuses in REJECTED.items():
        rejected = rejected | ((F.col("topic") == topic) & F.col("status").isin(*statuses))
    return (
        per_day.withColumn("share", F.col("records") / total)
        .where(rejected)
        .select("topic", "day", "status", "records", "share")
    )


def packet_receive_delay(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Gateway receive time minus device time of packet readings, per gateway and day.

    Exact count and maximum, approximate median and 90th percentile (rank error
    at most 1/accuracy). Long delays point at gateways that buffer packets.
    """
    parsed = parse_records(records).withColumn("producer", decode_utf8(F.col("key")))
    packets = packets_from_parsed(parsed, carry=("producer",))
    received = parse_local_iso_utc(F.col("received_time"))
    delays = (
        packets.select(
            *RECORD_KEY, "pos", "producer", utc_date(F.col("timestamp")).alias("day"),
            seconds_between(received, F.col("device_time")).alias("delay"),
        )
        .where(F.col("delay").isNotNull())
        .distinct()
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return delays.groupBy("producer", "day").agg(
        F.count("*").alias("readings"), q.alias("q"), F.max("delay").alias("max_delay")
    ).select(
        "producer", "day", "readings",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "max_delay",
    )


def redelivery_dedup(records: DataFrame) -> DataFrame:
    """One row per record with the number of times it was delivered.

    Copies are identical in every column, so grouping by all envelope columns is
    a hash aggregate that keeps them whole and counts them.
    """
    return records.groupBy(*ENVELOPE_COLUMNS).agg(F.count("*").cast("int").alias("copies"))


# Reference SQL (DuckDB, tables as views under their names) for the queries
# above whose result plain SQL states directly. Record times come out as plain
# UTC timestamps, as the queries return them.

REDELIVERY_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType, CAST(count(*) AS INTEGER) AS copies
FROM telemetry_records
GROUP BY key, value, topic, "partition", "offset", "timestamp", timestampType
"""

LATEST_MESSAGE_SQL = """
SELECT DISTINCT t.topic, t."partition", t."offset", timezone('UTC', t."timestamp") AS "timestamp",
       t.key, t.value
FROM telemetry_records t
JOIN (SELECT topic, "partition", max("offset") AS last_offset
      FROM telemetry_records GROUP BY topic, "partition") l
  ON t.topic = l.topic AND t."partition" = l."partition" AND t."offset" = l.last_offset
"""

FIRST_PER_INTERVAL_SQL = """
WITH w AS (
  SELECT topic, "partition", "offset", "timestamp",
         (epoch_us("timestamp") // 120000) * 120000 AS ws
  FROM telemetry_records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, ws
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM w
)
SELECT topic, make_timestamp(ws) AS window_start, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM ranked WHERE rn = 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM telemetry_records),
l AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM o
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATE_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM telemetry_records),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM o
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', prior_max) AS prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60
"""
