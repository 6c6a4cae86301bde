"""Batch queries over the tables of one data folder.

Each function takes a Spark session and the folder holding the tables
(``telemetry_records``, ``record_dumps``, ``ble_store``, ``plc_store``,
``stream_offsets``) and returns a DataFrame. Nothing here writes; the jobs that
store rows live in :mod:`telemetron.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.operators import devices as dev
from telemetron.operators import dumps as dmp
from telemetron.operators import envelope as env
from telemetron.operators import formats as fmt
from telemetron.operators import ingest as ing
from telemetron.operators import inventory as inv
from telemetron.operators import monitoring as mon
from telemetron.operators import offsets as off
from telemetron.operators import plc
from telemetron.operators import records as rec
from telemetron.operators import store as sto
from telemetron.schemas import BLE_TARGET_COLUMNS, PLC_TARGET_COLUMNS
from telemetron.sources import dumps as src_dumps
from telemetron.sources.tables import read_records, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


# Record-level views.

def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.classify_status(_records(spark, data_dir))


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.decode_value(_records(spark, data_dir))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.parse_payload(_records(spark, data_dir))


def to_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.to_json_text(_records(spark, data_dir))


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine_sink(_records(spark, data_dir))


def status_counts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.status_counts_per_topic(_records(spark, data_dir))


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.redelivery_dedup(_records(spark, data_dir))


# Heartbeat rules and storage rows.

def drop_heartbeats_rssi_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.drop_heartbeats(_records(spark, data_dir), "rssi_only")


def drop_heartbeats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.drop_heartbeats(_records(spark, data_dir), "exact")


def drop_heartbeats_length14(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.drop_heartbeats(_records(spark, data_dir), "length14")


def explode_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.explode_devices(_records(spark, data_dir))


def ble_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ble_rows(_records(spark, data_dir))


def plc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.plc_rows(_records(spark, data_dir))


# Other message formats.

def packets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fmt.packets_ingest(_records(spark, data_dir))


def datalist_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fmt.datalist_ingest(_records(spark, data_dir))


def unified_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fmt.unified_readings_ingest(_records(spark, data_dir))


# Device analytics.

def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_last_seen(_records(spark, data_dir))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.silent_devices(_records(spark, data_dir))


def device_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_hourly_counts(_records(spark, data_dir))


def distinct_devices_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.distinct_devices_hourly_approx(_records(spark, data_dir))


def rssi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.rssi_quantiles_approx(_records(spark, data_dir))


def device_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_activity_sessions(_records(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_clock_skew(_records(spark, data_dir))


def top_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.top_devices_daily(_records(spark, data_dir))


def mac_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.mac_key_audit(ing.ble_row_keys(_records(spark, data_dir)))


def payload_vector_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.payload_vector_explode(_records(spark, data_dir))


def payload_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.payload_position_stats(_records(spark, data_dir))


def device_nearest_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_nearest_gateway(_records(spark, data_dir))


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.sensor_level_shifts(_records(spark, data_dir))


def device_payload_length_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_payload_length_changes(_records(spark, data_dir))


def device_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_broadcasts(_records(spark, data_dir))


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.gateway_outages(_records(spark, data_dir))


# Monitoring.

def payload_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.payload_schema_inventory(_records(spark, data_dir))


def first_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.first_per_interval(_records(spark, data_dir))


def latest_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latest_message(_records(spark, data_dir))


def flush_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.flush_metrics(_records(spark, data_dir))


def rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rejection_alerts(_records(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.ingest_reconciliation(_records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.offset_gaps(_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.late_records(_records(spark, data_dir))


def receive_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.receive_latency_quantiles(_records(spark, data_dir))


def payload_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.payload_format_mix(_records(spark, data_dir))


def producer_key_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.producer_key_volume(_records(spark, data_dir))


def heartbeat_rate_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.heartbeat_rate_by_gateway(_records(spark, data_dir))


def gateway_ip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.gateway_ip_history(_records(spark, data_dir))


def packet_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.packet_status_summary(_records(spark, data_dir))


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.resume_point(read_table(spark, data_dir, "stream_offsets"), _records(spark, data_dir))


# Controller registers.

def plc_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plc.plc_register_rows(_records(spark, data_dir))


def plc_register_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return plc.plc_register_latest(_records(spark, data_dir))


def _register_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plc.register_observations(read_table(spark, data_dir, "plc_store"), _records(spark, data_dir))


def plc_register_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return plc.register_periods(_register_observations(spark, data_dir))


def plc_register_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return plc.register_hourly(_register_observations(spark, data_dir))


# Stored tables.

def legacy_ble_store_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.legacy_ble_store_normalize(read_table(spark, data_dir, "ble_store"))


def legacy_plc_store_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.legacy_plc_store_normalize(read_table(spark, data_dir, "plc_store"))


def store_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.store_duplicate_groups(
        read_table(spark, data_dir, "ble_store"), read_table(spark, data_dir, "plc_store")
    )


def ble_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.ble_store_dedup(read_table(spark, data_dir, "ble_store"))


def plc_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.plc_store_dedup(read_table(spark, data_dir, "plc_store"))


def ble_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.ble_history_union(
        read_table(spark, data_dir, "ble_store"), ing.ble_rows(_records(spark, data_dir))
    )


def device_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.device_daily_history(ble_history_union(spark, data_dir))


def target_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column check and id range of both targets; a missing target raises."""
    ble = sto.preflight_row("ble_store", read_table(spark, data_dir, "ble_store"), BLE_TARGET_COLUMNS)
    plc_ = sto.preflight_row("plc_store", read_table(spark, data_dir, "plc_store"), PLC_TARGET_COLUMNS)
    return ble.unionByName(plc_)


# Dumps.

def envelope_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return src_dumps.envelope_from_json(read_table(spark, data_dir, "record_dumps"))


def envelope_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return env.envelope_to_json(_records(spark, data_dir))


def dump_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmp.dump_document_audit(read_table(spark, data_dir, "record_dumps"))


def dump_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmp.dump_stream_merge(_records(spark, data_dir), read_table(spark, data_dir, "record_dumps"))


# Further views of the ingestion data.

def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.quarantine_reason_trend(_records(spark, data_dir))


def packet_receive_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.packet_receive_delay(_records(spark, data_dir))


def store_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sto.store_id_gaps(
        read_table(spark, data_dir, "ble_store"), read_table(spark, data_dir, "plc_store")
    )
