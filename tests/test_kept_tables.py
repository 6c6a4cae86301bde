"""Tables that take in each record once: what they hold, and that running again adds nothing."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from telemetron.memory import OffsetMemory
from telemetron.operators import devices, formats, records
from telemetron.operators.offsets import resume_offsets
from telemetron.plans import batch, jobs, tables
from telemetron.session import new_work_dir
from telemetron.sinks import AppendTable
from telemetron.sources.tables import read_records, read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_quarantine_is_replayed_once(spark, folder):
    old, raw = (pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("record_quarantine", "telemetry_records"))
    known = set(zip(raw.topic, raw.partition, raw.offset))
    fresh = {(r.topic, r.partition, r.offset, r.value) for r in old.itertuples() if (r.topic, r.partition, r.offset) not in known}
    expected = bf.ble_rows(fresh) | {(*k[:3], None, *k[3:]) for k in bf.plc_rows(fresh)}
    got = rows(jobs.quarantine_replay(spark, folder))
    assert sorted(((*r[:4], bf.canonical_text(r[4]), r[5]) for r in got), key=repr) == sorted(expected, key=repr)
    assert got


def test_still_rejected_records_can_be_tried_again(spark, odd_dir):
    """After a replay the quarantine holds what is still rejected, with its new status, and can be replayed itself."""
    from telemetron.plans.maintenance import read_current

    work = new_work_dir(spark, "test-quarantine")
    targets = {t: AppendTable(f"{work}/{t}") for t in ("sensor-ble", "sensor-plc")}
    memory = OffsetMemory(f"{work}/stored")
    old = read_records(spark, odd_dir, "record_quarantine")
    tables.replay_quarantine(spark, old, targets, memory, work, 0)
    left = read_current(spark, f"{work}/quarantine")
    assert rows(left) == rows(records.quarantine_sink(old))
    stored = sum(spark.read.parquet(t.path).count() for t in targets.values())
    reports = tables.replay_quarantine(spark, left.drop("status"), targets, memory, work, 1)
    assert [r.rows_written for r in reports] == [0, 0]
    assert sum(r.statuses.get(s, 0) for r in reports for s in records.ALL_STATUSES) == left.count()
    assert rows(read_current(spark, f"{work}/quarantine")) == rows(left)
    assert sum(spark.read.parquet(t.path).count() for t in targets.values()) == stored


def test_reading_table_takes_in_new_records_only(spark, folder):
    table = tables.ReadingTable(new_work_dir(spark, "test-readings"))
    found = read_records(spark, folder)
    resume = {r["partition"]: r["resume_offset"] for r in resume_offsets(read_table(spark, folder, "stream_offsets"), "sensor-ble").collect()}
    days = defaultdict(list)
    raw = pd.read_parquet(os.path.join(folder, "telemetry_records.parquet")).drop_duplicates(["topic", "partition", "offset"])
    for r in bf.readings(raw):
        if r["device"] is not None:
            days[r["device"], pd.Timestamp(r["t"], unit="us").date()].append(r)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.reading_table_refresh(spark, folder).collect()}
    assert got.keys() == days.keys()
    for key, group in days.items():
        signals = [r["rssi"] for r in group if r["rssi"] is not None]
        added = sum(r["order"][2] >= resume.get(r["order"][1], 0) for r in group)
        mean = pytest.approx(sum(signals) / len(signals)) if signals else None
        last = pd.Timestamp(max(r["t"] for r in group), unit="us").to_pydatetime()
        assert got[key] == (len(group), added, mean, last)
    # Reports on the table equal those on the messages and parse none.
    half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 0
    for number, part in enumerate((found.where(half), found, found)):
        table.load(part, number)
    kept = table.read(spark)
    assert rows(kept, formats.READING_COLUMNS) == rows(formats.unified_readings_ingest(found))
    seen = devices.last_seen_of(kept.where("device is not null"))
    assert rows(seen) == rows(devices.device_last_seen(found))
    assert "json" not in seen._jdf.queryExecution().toString().lower()
    one_day = kept.where("day = '2024-03-05'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in one_day


@pytest.mark.parametrize("name", ["packets_ingest", "datalist_ingest", "quarantine_sink", "unified_readings_ingest",
                                  "plc_register_latest", "legacy_ble_store_normalize", "legacy_plc_store_normalize"])
def test_written_tables_equal_their_views(spark, folder, name):
    expected = getattr(batch, name)(spark, folder)
    assert rows(getattr(jobs, name)(spark, folder), expected.columns) == rows(expected)


def test_appending_again_adds_nothing(spark, odd_dir):
    work = new_work_dir(spark, "test-append")
    table, memory, found = AppendTable(f"{work}/t"), OffsetMemory(f"{work}/m"), read_records(spark, odd_dir)
    for load in (0, 0, 1):
        tables.append_new(found, formats.packets_ingest, table, memory, load)
    assert rows(spark.read.parquet(table.path).drop("batch")) == rows(formats.packets_ingest(found))


@pytest.mark.parametrize("ending", ["", "\n"])
def test_a_trailing_line_feed_is_not_valid(spark, ending):
    from telemetron.functions import devices as dev
    from telemetron.functions import text, time

    one = spark.range(1)
    made = [
        time.parse_zulu(F.lit("2024-03-05T10:00:00Z" + ending)),
        time.parse_local_iso_utc(F.lit("2024-03-05T10:00:00.5" + ending)),
        time.parse_wall_time(F.lit("2024-03-05 10:00:00" + ending), "UTC"),
        text.strict_unbase64(F.lit("QUJD" + ending)),
        F.nullif(dev.is_address(F.lit("aa:bb:cc:dd:ee:ff" + ending)), F.lit(False)),
    ]
    assert all((v is None) == bool(ending) for v in one.select(*made).first())
