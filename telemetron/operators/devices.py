"""Device analytics over the unified reading table.

One device can carry a large share of all readings, so every aggregation here
is algebraic (counts, sums, min/max, sketches) and combines map-side before the
shuffle; no step gathers one device's readings into one task. Session detection
works on fixed time buckets instead of a window over a device's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.devices import mac_kind, normalize_device
from telemetron.functions.text import decode_utf8
from telemetron.functions.time import (
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
    utc_date,
)
from telemetron.operators.formats import (
    READING_KEY,
    datalist_from_parsed,
    packets_from_parsed,
    readings_from_parsed,
    unified_readings,
)
from telemetron.operators.records import parse_records, records_of
from telemetron.operators.runs import value_runs
from telemetron.schemas import BLE_TOPIC, RECORD_KEY
from telemetron.session import checkpoint_frame

HOUR = 3600 * MICROS_PER_SECOND


def device_readings(records: DataFrame, columns: list[str]) -> DataFrame:
    """Readings with a mac and the named fields, plus ``device``.

    ``device`` is the address normalised to upper case with ':', else the key
    as sent. Only the key and ``columns`` are shuffled when copies are removed.
    """
    return (
        unified_readings(records, ["mac", *columns])
        .where(F.col("mac").isNotNull())
        .withColumn("device", normalize_device(F.col("mac")))
    )


def device_last_seen(records: DataFrame) -> DataFrame:
    """Per device: readings, and the last reading's time, rssi and receive time.

    The last reading has the largest (timestamp, partition, offset, source, pos);
    ``max`` over a struct led by those fields picks it in one partial aggregation.
    """
    return last_seen_of(device_readings(records, ["timestamp", "rssi", "received_time"]))


def last_seen_of(readings: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("timestamp", "partition", "offset", "source", "pos", "rssi", "received_time")
    )
    return readings.groupBy("device").agg(
        F.count("*").alias("readings"), latest.alias("last")
    ).select(
        "device",
        "readings",
        F.col("last.timestamp").alias("last_timestamp"),
        F.col("last.rssi").alias("last_rssi"),
        F.col("last.received_time").alias("last_received_time"),
    )


def silent_devices(records: DataFrame, silence_seconds: float = 3600.0) -> DataFrame:
    """Devices whose last reading lies more than ``silence_seconds`` before the data's end."""
    end = records.where(F.col("topic") == BLE_TOPIC).agg(F.max("timestamp")).scalar()
    seen = device_last_seen(records)
    silent = seen.withColumn("silent_seconds", seconds_between(end, F.col("last_timestamp")))
    return silent.where(F.col("silent_seconds") > silence_seconds).select(
        "device", "last_timestamp", "silent_seconds"
    )


def device_hourly_counts(records: DataFrame) -> DataFrame:
    """Readings, messages and rssi summary per device and UTC hour.

    Two algebraic stages: per (device, hour, record) then per (device, hour), so
    counting distinct messages needs no extra expand step.
    """
    r = device_readings(records, ["timestamp", "rssi"]).withColumn(
        "hour", floor_time(F.col("timestamp"), HOUR)
    )
    per_record = r.groupBy("device", "hour", *RECORD_KEY).agg(
        F.count("*").alias("n"),
        F.count("rssi").alias("n_rssi"),
        F.sum("rssi").alias("sum_rssi"),
        F.min("rssi").alias("min_rssi"),
        F.max("rssi").alias("max_rssi"),
    )
    return per_record.groupBy("device", "hour").agg(
        F.sum("n").alias("readings"),
        F.count("*").alias("messages"),
        (F.sum("sum_rssi") / F.sum("n_rssi")).alias("mean_rssi"),
        F.min("min_rssi").alias("min_rssi"),
        F.max("max_rssi").alias("max_rssi"),
    )


def distinct_devices_hourly_approx(records: DataFrame) -> DataFrame:
    """Readings and distinct devices per UTC hour.

    One HyperLogLog sketch per hour counts devices: exact for small numbers, with an
    error of about 1% for large ones, and combined before the shuffle.
    """
    r = device_readings(records, ["timestamp"]).select(
        floor_time(F.col("timestamp"), HOUR).alias("hour"), "device"
    )
    return r.groupBy("hour").agg(
        F.count("*").alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device", 14)).alias("devices"),
    )


def rssi_quantiles_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and range, approximate 5th, 50th and 95th rssi percentiles per device.

    ``percentile_approx`` keeps a mergeable sketch per device with rank error at
    most 1/accuracy, combined map-side like any other aggregate.
    """
    r = device_readings(records, ["rssi"]).where(F.col("rssi").isNotNull())
    q = F.percentile_approx("rssi", [0.05, 0.5, 0.95], accuracy)
    return r.groupBy("device").agg(
        F.count("*").alias("readings"),
        F.min("rssi").alias("min_rssi"),
        F.max("rssi").alias("max_rssi"),
        q.alias("q"),
    ).select(
        "device",
        "readings",
        "min_rssi",
        "max_rssi",
        F.col("q")[0].cast("double").alias("p05"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p95"),
    )


def device_activity_sessions(records: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Activity sessions per device: maximal runs with no silence longer than the gap.

    Readings are first reduced to one row per (device, bucket) of width ``gap``;
    two readings in one bucket are never more than a gap apart, so sessions can
    only break between buckets. Break detection and numbering then run on that
    small bucket table, whose size is bounded by the time span over the gap and
    not by the number of readings, however hot a device is.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    micros = F.unix_micros("timestamp")
    buckets = (
        device_readings(records, ["timestamp"])
        .select("device", micros.alias("t"))
        .withColumn("bucket", F.floor(F.col("t") / gap))
        .groupBy("device", "bucket")
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count("*").alias("n"))
    )
    w = Window.partitionBy("device").orderBy("bucket")
    flagged = buckets.withColumn("prev_last", F.lag("last_t").over(w)).withColumn(
        "starts",
        F.when(
            F.col("prev_last").isNull() | (F.col("first_t") - F.col("prev_last") > gap), 1
        ).otherwise(0),
    )
    numbered = flagged.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("device", "session").agg(
        F.timestamp_micros(F.min("first_t")).alias("session_start"),
        F.timestamp_micros(F.max("last_t")).alias("session_end"),
        F.sum("n").alias("readings"),
    ).select("device", "session_start", "session_end", "readings")


def device_clock_skew(records: DataFrame) -> DataFrame:
    """How far each device's clock runs from the record time, in seconds."""
    r = device_readings(records, ["timestamp", "device_time"]).where(
        F.col("device_time").isNotNull()
    )
    skew = seconds_between(F.col("timestamp"), F.col("device_time"))
    r = r.withColumn("skew", skew)
    return r.groupBy("device").agg(
        F.count("*").alias("readings"),
        F.min("skew").alias("min_skew"),
        F.max("skew").alias("max_skew"),
        F.avg("skew").alias("mean_skew"),
        F.count(F.when(F.abs("skew") > 3600, 1)).alias("over_hour"),
    )


def top_devices_daily(records: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` devices with most readings per UTC day, ties by device text.

    Counts are aggregated first. Ranking is two-level so no task ranks all
    devices of a day: the top ``k`` within each (day, device hash bucket) are the
    only candidates for the day's top ``k``, and those few candidates are ranked
    per day. The result is exact.
    """
    counts = (
        device_readings(records, ["timestamp"])
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("day", "device")
        .agg(F.count("*").alias("readings"))
    )
    order = [F.desc("readings"), F.asc("device")]
    bucket = F.pmod(F.xxhash64("device"), F.lit(spread))
    local = Window.partitionBy("day", bucket).orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    w = Window.partitionBy("day").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "device", "readings")
    )


def mac_key_audit(ble_rows: DataFrame) -> DataFrame:
    """Stored device keys by kind: canonical address, address variant, or other.

    ``ble_rows`` needs only the row key (topic, partition, offset, mac).
    """
    kind = mac_kind(F.col("mac"))
    return ble_rows.groupBy("mac").agg(F.count("*").alias("rows")).select(
        "mac",
        kind.alias("kind"),
        F.when(kind != "other", normalize_device(F.col("mac"))).alias("device"),
        "rows",
    )


def payload_vector_explode(records: DataFrame) -> DataFrame:
    """One row per element of each reading's sensor vector."""
    r = unified_readings(records, ["mac", "payload"]).where(F.col("payload").isNotNull())
    return r.select(
        *RECORD_KEY,
        "source",
        "pos",
        normalize_device(F.col("mac")).alias("device"),
        F.posexplode("payload").alias("idx", "x"),
    ).withColumn("idx", F.col("idx").cast("int"))


def payload_position_stats(records: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and range per device and vector position."""
    v = payload_vector_explode(records).where(
        F.col("device").isNotNull() & F.col("x").isNotNull()
    )
    return v.groupBy("device", "idx").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )


def received_readings(records: DataFrame) -> DataFrame:
    """Readings of known devices and the gateway that sent them: its record's key as text.

    Copies of records are not removed.
    """
    parsed = parse_records(records_of(records, BLE_TOPIC))
    readings = readings_from_parsed(parsed, ("key",)).where(F.col("mac").isNotNull())
    return readings.select("*", normalize_device(F.col("mac")).alias("device"), decode_utf8(F.col("key")).alias("gateway"))


def device_nearest_gateway(records: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Per device and time window: the gateway that received it most strongly, and whether that changed.

    Largest values and distinct gateways don't change with copies of a record, so none are
    removed. What is ordered per device is one row for each window, however
    many readings a window has.
    """
    heard = received_readings(records).where(F.col("rssi").isNotNull() & F.col("gateway").isNotNull())
    start = floor_time(F.col("timestamp"), window_seconds * MICROS_PER_SECOND)
    each = heard.groupBy("device", start.alias("window_start"), "gateway").agg(F.max("rssi").alias("rssi"))
    # The smallest of these is the strongest; on a tie the first gateway by code point.
    best = F.min(F.struct((-F.col("rssi").cast("long")).alias("weakness"), "gateway"))
    nearest = each.groupBy("device", "window_start").agg(best.alias("best"), F.max("rssi").alias("rssi"), F.count("*").alias("gateways"))
    before = F.lag("best.gateway").over(Window.partitionBy("device").orderBy("window_start"))
    return nearest.select(
        "device", "window_start", F.col("best.gateway").alias("gateway"), "rssi", "gateways",
        F.coalesce(before != F.col("best.gateway"), F.lit(False)).alias("moved"),
    )


def sensor_level_shifts(records: DataFrame, factor: float = 3.0) -> DataFrame:
    """Each sensor's mean of a day against all its earlier values, flagged when it lies far outside.

    Only a day's count, mean and squared deviation are ordered in time. They are added up
    as distances from the sensor's first daily mean, so small changes of large values
    aren't rounded away.
    """
    values = unified_readings(records, ["mac", "payload", "timestamp"]).where(F.col("mac").isNotNull())
    values = values.select(
        normalize_device(F.col("mac")).alias("device"), utc_date(F.col("timestamp")).alias("day"), F.posexplode("payload").alias("idx", "x")
    ).where(F.col("x").isNotNull())
    days = values.groupBy("device", "idx", "day").agg(
        F.count("*").alias("n"), F.avg("x").alias("day_mean"), F.var_pop("x").alias("var"), F.max(F.abs("x")).alias("top")
    )
    along = Window.partitionBy("device", "idx").orderBy("day")
    past = along.rowsBetween(Window.unboundedPreceding, -1)
    away = days.withColumn("origin", F.first("day_mean").over(along)).withColumn("away", F.col("day_mean") - F.col("origin"))
    known = away.select(
        "*",
        F.sum("n").over(past).alias("past_n"),
        F.sum(F.col("n") * F.col("away")).over(past).alias("sum"),
        F.sum(F.col("n") * (F.col("var") + F.col("away") * F.col("away"))).over(past).alias("squares"),
        F.max("top").over(along).alias("largest"),
    ).where("past_n >= 2")
    mean = F.col("sum") / F.col("past_n")
    spread = F.sqrt(F.greatest(F.col("squares") - F.col("sum") * mean, F.lit(0.0)) / (F.col("past_n") - 1))
    shifted = F.abs(F.col("away") - mean) > factor * spread + F.col("largest") / 1e9
    return known.select(
        "device", F.col("idx").cast("int").alias("idx"), "day", "n", "day_mean", "past_n",
        (F.col("origin") + mean).alias("past_mean"), shifted.alias("shifted"),
    )


def device_payload_length_changes(records: DataFrame) -> DataFrame:
    """Devices whose sensor vectors change in length from one reading to the next, and when."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    readings = readings_from_parsed(parsed).where(F.col("mac").isNotNull() & F.col("payload").isNotNull())
    lengths = readings.select(
        normalize_device(F.col("mac")).alias("device"), *READING_KEY, "timestamp", F.size("payload").alias("length")
    ).distinct()
    runs = value_runs(lengths, ["device"], ["timestamp", "partition", "offset", "source", "pos"], "length")
    length = F.col("run.length")
    return runs.groupBy("device").agg(
        F.sum("n").alias("readings"),
        F.count_distinct(length).alias("lengths"),
        (F.max("seq") - 1).cast("long").alias("changes"),
        F.min(F.when(F.col("seq") == 2, F.col("since"))).alias("first_change"),
        F.max_by("since", "seq").alias("last_change"),
        F.min_by(length, "seq").alias("first_length"),
        F.max_by(length, "seq").alias("last_length"),
    ).where("changes > 0")


def device_broadcasts(records: DataFrame) -> DataFrame:
    """One row per broadcast of a device, put together from all gateways and formats that reported it."""
    parsed = parse_records(records_of(records, BLE_TOPIC))
    columns = [*RECORD_KEY, "timestamp", "key", "pos", "mac", "msg_id", "device_time", "rssi", "payload"]
    packets = packets_from_parsed(parsed, ("key",)).select(*columns, F.lit("packets").alias("source"))
    listed = datalist_from_parsed(parsed, ("key",)).select(*columns, F.lit("datalist").alias("source"))
    known = F.col("mac").isNotNull() & F.col("msg_id").isNotNull() & F.col("device_time").isNotNull()
    heard = packets.unionByName(listed).where(known).distinct().select(
        "*", normalize_device(F.col("mac")).alias("device"), decode_utf8(F.col("key")).alias("gateway")
    )
    weakness = (-F.col("rssi").cast("long")).alias("weakness")
    best = F.min(F.when(F.col("gateway").isNotNull() & F.col("rssi").isNotNull(), F.struct(weakness, "gateway")))
    shortness = (-F.size("payload")).alias("shortness")
    longest = F.min(F.when(
        F.col("payload").isNotNull(), F.struct(shortness, "timestamp", "partition", "offset", "source", "pos", "payload")
    ))
    return heard.groupBy("device", "msg_id", "device_time").agg(
        F.count("*").alias("receptions"),
        F.count_distinct("gateway").alias("gateways"),
        best["gateway"].alias("best_gateway"),
        F.max("rssi").alias("rssi"),
        F.min("timestamp").alias("first_timestamp"),
        longest["payload"].alias("payload"),
    )


def gateway_outages(records: DataFrame, silence_seconds: int = 3600, lookback_seconds: int = 86_400) -> DataFrame:
    """When each gateway sent nothing for longer than ``silence_seconds``, and which of its devices went unheard.

    Records and readings are first reduced to the first and last of each time bucket of
    that length; a silence can only lie between buckets. Everything ordered or joined
    after that is bounded by the time span, not by the number of records.
    """
    silence, lookback = silence_seconds * MICROS_PER_SECOND, lookback_seconds * MICROS_PER_SECOND
    sent = records_of(records, BLE_TOPIC).select(decode_utf8(F.col("key")).alias("gateway"), F.unix_micros("timestamp").alias("t"))
    bucket = F.floor(F.col("t") / silence).alias("bucket")
    ends = [F.min("t").alias("first"), F.max("t").alias("last")]
    end_of_data = F.broadcast(sent.agg(F.max("t").alias("end")))  # one row
    buckets = sent.where("gateway is not null").groupBy("gateway", bucket).agg(*ends).crossJoin(end_of_data)
    following = F.lead("first").over(Window.partitionBy("gateway").orderBy("bucket"))
    outages = buckets.select("gateway", F.col("last").alias("start"), following.alias("stop"), "end")
    outages = outages.where(F.coalesce("stop", "end") - F.col("start") > silence).drop("end")

    readings = received_readings(records).select("device", "gateway", F.unix_micros("timestamp").alias("t"))
    readings = checkpoint_frame(readings.groupBy("device", "gateway", bucket).agg(*ends), "received")
    # A device received up to ``lookback`` before the start has its reading in the same or the last period.
    period = F.floor(F.col("start") / lookback)
    near = outages.withColumn("period", F.explode(F.array(period, period - 1)))
    received = readings.where("gateway is not null").select(
        "gateway", "device", F.col("last").alias("heard"), F.floor(F.col("last") / lookback).alias("period")
    )
    lost = near.join(received, ["gateway", "period"]).where((F.col("heard") <= F.col("start")) & (F.col("heard") >= F.col("start") - lookback))
    lost = lost.select("device", "gateway", "start", "stop").distinct()

    # The device's next reading after the outage began, whoever received it.
    none = F.lit(None).cast("long")
    heard = readings.select("device", F.explode(F.array("first", "last")).alias("t"), F.lit(None).cast("string").alias("gateway"), none.alias("stop"), F.lit(True).alias("reading"))
    asked = lost.select("device", F.col("start").alias("t"), "gateway", "stop", F.lit(False).alias("reading"))
    later = Window.partitionBy("device").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    next_reading = F.min(F.when(F.col("reading"), F.col("t"))).over(later)
    answered = heard.unionByName(asked).withColumn("next", next_reading).where(~F.col("reading"))
    silent = F.col("next").isNull() | (F.col("stop").isNotNull() & (F.col("next") >= F.col("stop")))
    counts = answered.groupBy("gateway", F.col("t").alias("start")).agg(F.count("*").alias("devices"), F.count_if(silent).alias("unheard"))
    return outages.join(counts, ["gateway", "start"], "left").select(
        "gateway",
        F.timestamp_micros("start").alias("outage_start"),
        F.timestamp_micros("stop").alias("outage_end"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("devices", "unheard")],
    )
