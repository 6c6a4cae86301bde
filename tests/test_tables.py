"""Jobs over whole small tables against row-by-row Python versions."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from telemetron.operators import devices, formats, ingest, monitoring, records
from telemetron.sources.tables import read_records


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def raw(tables):
    df = pd.read_parquet(os.path.join(tables, "telemetry_records.parquet"))
    return df


def _tuples(raw):
    return [(r.topic, r.partition, r.offset, r.value) for r in raw.itertuples()]


def test_status_of_every_record(spark, tables, raw):
    got = records.classify_status(read_records(spark, tables)).collect()
    keys = [(r["topic"], r["partition"], r["offset"]) for r in got]
    assert len(keys) == len(set(keys)), "one status per record"
    expected = {(t, p, o): bf.classify(v)[0] for t, p, o, v in _tuples(raw)}
    assert {k: r["status"] for k, r in zip(keys, got)} == expected


def test_ble_rows(spark, tables, raw):
    got = ingest.ble_rows(read_records(spark, tables)).collect()
    as_set = {(r["topic"], r["partition"], r["offset"], r["mac"], bf.canonical_text(r["value"]),
               r["receivedtime"]) for r in got}
    assert len(as_set) == len(got)
    assert as_set == bf.ble_rows(_tuples(raw))


def test_plc_rows(spark, tables, raw):
    got = ingest.plc_rows(read_records(spark, tables)).collect()
    as_set = {(r["topic"], r["partition"], r["offset"], bf.canonical_text(r["value"]),
               r["receivedtime"]) for r in got}
    assert len(as_set) == len(got)
    assert as_set == bf.plc_rows(_tuples(raw))


def test_legacy_rows_match_old_writer(spark, tables, raw):
    got = {(r["offset"], r["mac"]): r["value"]
           for r in ingest.ble_rows_legacy(read_records(spark, tables)).collect()}
    expected = {}
    for topic, _, offset, value in _tuples(raw):
        if topic != "sensor-ble":
            continue
        status, doc = bf.classify(value)
        if status not in ("ok", "heartbeat") or len(bf.legacy(doc["data"])) == 14:
            continue
        for k, v in doc["data"].items():
            if k != "ip":
                expected[(offset, k)] = bf.legacy(v)
    # Key order inside objects is free; compare the old text of scalars exactly
    # and of objects by length, which does not depend on order.
    assert got.keys() == expected.keys()
    for k, text in expected.items():
        assert len(got[k]) == len(text), k
        if not text.startswith("{"):
            assert got[k] == text, k


def test_explode_devices_law(spark, tables):
    recs = read_records(spark, tables)
    status = {(r[0], r[1], r[2]): r[3] for r in records.classify_status(recs).collect()}
    exploded = {(r["topic"], r["partition"], r["offset"], r["data_key"], r["value_json"])
                for r in ingest.explode_devices(recs).collect()}
    stored = {(r["topic"], r["partition"], r["offset"], r["mac"], r["value"])
              for r in ingest.ble_rows(recs).collect()}
    assert stored == {e for e in exploded if e[3] != "ip" and status[e[:3]] == "ok"}


def test_reconciliation_balances(spark, tables, raw):
    rows = monitoring.ingest_reconciliation(read_records(spark, tables)).collect()
    counts = Counter(zip(raw.topic, raw.partition))
    for r in rows:
        assert r["balanced"]
        assert r["rows_in"] == counts[(r["topic"], r["partition"])]
        part = raw[(raw.topic == r["topic"]) & (raw.partition == r["partition"])]
        assert r["records"] == part.offset.nunique()
        assert r["missing_offsets"] == part.offset.max() - part.offset.min() + 1 - part.offset.nunique()


def test_offset_gaps_brute_force(spark, tables, raw):
    # Small buckets make gaps cross bucket borders.
    got = {(r["topic"], r["partition"], r["gap_start"], r["gap_end"])
           for r in monitoring.offset_gaps(read_records(spark, tables), bucket_offsets=7).collect()}
    expected = set()
    for (t, p), g in raw.groupby(["topic", "partition"]):
        offs = sorted(set(g.offset))
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                expected.add((t, p, a + 1, b - 1))
    assert got == expected


def test_late_records_brute_force(spark, tables, raw):
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_seconds"]
           for r in monitoring.late_records(read_records(spark, tables), 60.0, bucket_offsets=5).collect()}
    expected = {}
    distinct = raw.drop_duplicates(["topic", "partition", "offset"])
    for (t, p), g in distinct.groupby(["topic", "partition"]):
        g = g.sort_values("offset")
        prior = None
        for o, ts in zip(g.offset, g.timestamp):
            if prior is not None and (prior - ts).total_seconds() > 60:
                expected[(t, p, o)] = (prior - ts).total_seconds()
            prior = ts if prior is None else max(prior, ts)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_latest_message_and_first_per_interval(spark, tables, raw):
    recs = read_records(spark, tables)
    latest = {(r["topic"], r["partition"]): r["offset"] for r in monitoring.latest_message(recs).collect()}
    assert latest == raw.groupby(["topic", "partition"]).offset.max().to_dict()
    hourly = monitoring.first_per_interval(recs, 3600.0).collect()
    raw2 = raw.assign(w=raw.timestamp.dt.floor("h"))
    first = raw2.sort_values(["timestamp", "partition", "offset"]).groupby(["topic", "w"]).first()
    assert len(hourly) == len(first)
    for r in hourly:
        exp = first.loc[(r["topic"], pd.Timestamp(r["window_start"]).tz_localize("UTC"))]
        assert (r["partition"], r["offset"]) == (exp.partition, exp.offset)


def _readings(raw):
    """(device, timestamp, rssi) of every flat, packet and datalist reading."""
    out = []
    seen = set()
    for r in raw.itertuples():
        key = (r.topic, r.partition, r.offset)
        if r.topic != "sensor-ble" or key in seen:
            continue
        seen.add(key)
        status, doc = bf.classify(r.value)
        if doc is None:
            continue
        if status == "ok":
            for k, v in doc["data"].items():
                if k != "ip":
                    rssi = v.get("rssi") if isinstance(v, dict) else None
                    out.append((bf.device(k), r.timestamp, rssi))
        body = doc.get("body")
        packets = body.get("packets") if isinstance(body, dict) else None
        if isinstance(packets, list):
            for e in packets:
                p = e.get("packet") if isinstance(e, dict) else None
                if p is None:
                    continue
                d = p.get("data") if isinstance(p, dict) else None
                mac = d.get("mac") if isinstance(d, dict) else None
                if isinstance(mac, str):
                    out.append((bf.device(mac), r.timestamp, d.get("rssi")))
        items = doc.get("datalist")
        if isinstance(items, list):
            for e in items:
                if isinstance(e, dict) and isinstance(e.get("mac"), str):
                    out.append((bf.device(e["mac"]), r.timestamp, e.get("rssi")))
    return out


def test_device_readings_counts(spark, tables, raw):
    got = {r["device"]: r["readings"] for r in devices.device_last_seen(read_records(spark, tables)).collect()}
    assert got == dict(Counter(d for d, _, _ in _readings(raw)))


def test_sessions_brute_force(spark, tables, raw):
    gap = 600
    got = sorted((r["device"], r["session_start"], r["session_end"], r["readings"])
                 for r in devices.device_activity_sessions(read_records(spark, tables), gap).collect())
    by_device = defaultdict(list)
    for d, ts, _ in _readings(raw):
        by_device[d].append(ts)
    expected = []
    for d, times in by_device.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                expected.append((d, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((d, start, prev, n))
    norm = sorted((d, pd.Timestamp(s).tz_localize("UTC") if pd.Timestamp(s).tzinfo is None else pd.Timestamp(s),
                   pd.Timestamp(e).tz_localize("UTC") if pd.Timestamp(e).tzinfo is None else pd.Timestamp(e), n)
                  for d, s, e, n in got)
    assert norm == sorted(expected)


def test_quantile_sketch_within_rank_bounds(spark, tables, raw):
    got = devices.rssi_quantiles_approx(read_records(spark, tables)).collect()
    values = defaultdict(list)
    for d, _, rssi in _readings(raw):
        if isinstance(rssi, int) and not isinstance(rssi, bool):
            values[d].append(rssi)
    for r in got:
        v = sorted(values[r["device"]])
        assert r["readings"] == len(v)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            lo = v[max(0, int((q - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, int((q + 0.01) * len(v)))]
            assert lo <= r[name] <= hi


def test_unified_readings_keys_unique(spark, tables):
    rows = formats.unified_readings_ingest(read_records(spark, tables)).collect()
    keys = [(r["topic"], r["partition"], r["offset"], r["source"], r["pos"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_top_devices_daily_brute_force(spark, tables, raw):
    got = sorted((r["day"], r["rank"], r["device"], r["readings"]) for r in
                 devices.top_devices_daily(read_records(spark, tables), spread=3).collect())
    per_day = defaultdict(Counter)
    for d, ts, _ in _readings(raw):
        per_day[ts.tz_convert("UTC").date()][d] += 1
    expected = []
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(day, i + 1, d, n) for i, (d, n) in enumerate(ranked)]
    assert got == sorted(expected)
