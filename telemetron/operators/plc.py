"""Controller registers as rows and their latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.json import comparable_json_text, object_map, variant_boolean, variant_double, variant_string
from telemetron.functions.text import strip_enclosing_quotes
from telemetron.functions.time import MICROS_PER_SECOND, parse_local_iso_utc
from telemetron.operators.ingest import SKIPPED_KEY
from telemetron.operators.records import OK, parse_records, records_of
from telemetron.operators.runs import HOUR, value_runs
from telemetron.operators.store import legacy_plc_store_normalize
from telemetron.schemas import PLC_TOPIC, RECORD_KEY


def register_rows_with_time(records: DataFrame) -> DataFrame:
    """One row per register of each stored controller object, with the record time.

    Stored PLC values that are JSON objects are exactly the ``ok`` records; the
    member ``ip`` is the controller's address and not a register.
    """
    parsed = parse_records(records_of(records, PLC_TOPIC)).where(F.col("status") == OK)
    return _registers(parsed, [*RECORD_KEY, "timestamp", "receivedtime"])


def _registers(parsed: DataFrame, carry: list[str]) -> DataFrame:
    """One row per member of ``data_map`` except ``ip``, typed, with that address."""
    keys = F.filter(F.map_keys("data_map"), lambda k: k != SKIPPED_KEY)
    exploded = parsed.select(
        *carry,
        variant_string(F.element_at("data_map", F.lit(SKIPPED_KEY))).alias("ip"),
        F.explode(keys).alias("register"),
        "data_map",
    )
    member = F.element_at("data_map", F.col("register"))
    return exploded.select(
        *carry,
        "register",
        F.to_json(member).alias("raw"),
        variant_double(member).alias("num_value"),
        variant_boolean(member).alias("bool_value"),
        "ip",
    )


def plc_register_rows(records: DataFrame) -> DataFrame:
    columns = [*RECORD_KEY, "register", "raw", "num_value", "bool_value", "ip", "receivedtime"]
    return register_rows_with_time(records).select(*columns).distinct()


def latest_registers_of(rows: DataFrame) -> DataFrame:
    """Latest value per (ip, register) by (timestamp, partition, offset), with update count."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "raw", "num_value"))
    return rows.groupBy("ip", "register").agg(
        latest.alias("l"), F.count("*").alias("updates")
    ).select(
        "ip",
        "register",
        F.col("l.raw").alias("raw"),
        F.col("l.num_value").alias("num_value"),
        F.col("l.timestamp").alias("timestamp"),
        "updates",
    )


def plc_register_latest(records: DataFrame) -> DataFrame:
    rows = register_rows_with_time(records).distinct()
    return latest_registers_of(rows)


def register_observations(plc_store: DataFrame, records: DataFrame) -> DataFrame:
    """Every register value with the time it was received, from stored rows and new messages.

    ``order`` sorts observations of equal time: stored rows by their id, then messages
    by partition and offset. ``same`` is the value's text in which equal values are
    written alike. Values without a readable time are left out.
    """
    stored = legacy_plc_store_normalize(plc_store).withColumn("data_map", object_map(F.try_parse_json("value")))
    heartbeat = (F.size("data_map") == 1) & F.map_contains_key("data_map", "rssi")
    stored = stored.where(F.col("value_ok") & F.col("data_map").isNotNull() & ~heartbeat)
    none = F.lit(None).cast("long")
    old = _registers(stored, ["mbr_no", "received_at"]).select(
        "ip", "register", "raw", "received_at", F.array(F.lit(0).cast("long"), "mbr_no", none).alias("order")
    )
    received = parse_local_iso_utc(strip_enclosing_quotes(F.col("receivedtime"))).alias("received_at")
    new = plc_register_rows(records).select(
        "ip", "register", "raw", received, F.array(F.lit(1).cast("long"), F.col("partition").cast("long"), "offset").alias("order")
    )
    return old.unionByName(new).where("received_at is not null").withColumn("same", comparable_json_text(F.col("raw")))


def _value_periods(observations: DataFrame) -> DataFrame:
    return value_runs(observations, ["ip", "register"], ["received_at", "order"], "same")


def register_periods(observations: DataFrame) -> DataFrame:
    """Which value each register held from when to when; neighbouring periods differ in value."""
    return _value_periods(observations).select(
        "ip", "register", F.col("seq").cast("long").alias("seq"), F.col("run.same").alias("raw"),
        F.col("since").alias("valid_from"), F.col("until").alias("valid_to"), F.col("n").alias("observations"),
    )


def register_hourly(observations: DataFrame) -> DataFrame:
    """Time-weighted mean, range and known time of each register's level per UTC hour.

    A level is a number, or 1 and 0 for true and false. It holds until the register's
    next value; other values have no level. Equal values in a row count as one period,
    and a period adds one row to each hour that it reaches into.
    """
    raw = F.col("run.same")
    level = F.when(raw == "true", 1.0).when(raw == "false", 0.0).when(raw.rlike("^-?[0-9]"), raw.try_cast("double"))
    # The last value is known to hold until it was last seen.
    since, until = F.unix_micros("since"), F.unix_micros(F.coalesce("until", "last"))
    held = _value_periods(observations).select("ip", "register", level.alias("level"), since.alias("since"), until.alias("until"))
    held = held.where("level is not null and until > since")
    last = F.floor((F.col("until") - 1) / HOUR)
    held = held.withColumn("hour", F.explode(F.sequence(F.floor(F.col("since") / HOUR), last)))
    inside = F.least("until", (F.col("hour") + 1) * HOUR) - F.greatest("since", F.col("hour") * HOUR)
    held = held.select("ip", "register", "hour", "level", inside.alias("micros"), F.lit(0).cast("long").alias("n"))
    counted = observations.groupBy("ip", "register", F.floor(F.unix_micros("received_at") / HOUR).alias("hour")).agg(F.count("*").alias("n"))
    both = held.unionByName(counted, allowMissingColumns=True)
    return both.groupBy("ip", "register", "hour").agg(
        (F.sum(F.col("level") * F.col("micros")) / F.sum("micros")).alias("mean_level"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        (F.sum("micros") / MICROS_PER_SECOND).alias("known_seconds"),
        F.sum("n").alias("observations"),
    ).where("known_seconds > 0").withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR))
