"""More views against Python versions: windows, latency, text forms and dumps."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from telemetron.operators import devices, dumps, monitoring, records
from telemetron.sources.tables import read_records, read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def raw(tables):
    return pd.read_parquet(os.path.join(tables, "telemetry_records.parquet")).drop_duplicates(
        ["topic", "partition", "offset"]
    )


STORED = {"sensor-ble": {"ok"}, "sensor-plc": {"ok", "data_not_object"}}


def _window(ts, seconds):
    micros = int(ts.value // 1000)
    start = micros - micros % int(seconds * 1_000_000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)


def test_flush_metrics(spark, tables, raw):
    got = {(r["topic"], r["window_start"]): tuple(r)[2:]
           for r in monitoring.flush_metrics(read_records(spark, tables)).collect()}
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        e = exp[(r.topic, _window(r.timestamp, 5))]
        e[0] += 1
        if status in STORED[r.topic]:
            e[1] += 1
            e[4] += (len([k for k in doc["data"] if k != "ip"]) if r.topic == "sensor-ble" else 1)
        elif status == "heartbeat":
            e[2] += 1
        else:
            e[3] += 1
    assert got == {k: tuple(v) for k, v in exp.items()}


def test_receive_latency_within_rank_bounds(spark, tables, raw):
    got = {(r["topic"], r["day"]): r for r in
           monitoring.receive_latency_quantiles(read_records(spark, tables)).collect()}
    lat = defaultdict(list)
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        t = bf.plain_time(doc) if status in ("ok", "heartbeat") else None
        m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\.(\d{1,9})", t or "")
        if not m:
            continue
        rt = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S") + dt.timedelta(
            microseconds=int(m.group(2)[:6].ljust(6, "0")))
        ts = r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime()
        lat[(r.topic, r.timestamp.tz_convert("UTC").date())].append((ts - rt).total_seconds())
    assert got.keys() == lat.keys()
    for k, v in lat.items():
        v.sort()
        row = got[k]
        assert row["records"] == len(v) and row["max_latency"] == pytest.approx(v[-1])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = v[max(0, int((q - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, int((q + 0.01) * len(v)))]
            assert lo - 1e-6 <= row[name] <= hi + 1e-6


def test_payload_and_text_forms(spark, tables, raw):
    recs = read_records(spark, tables)
    payload = {(r["topic"], r["offset"]): r for r in records.parse_payload(recs).collect()}
    texts = {r["offset"]: r for r in records.to_json_text(recs).collect()}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        if status in ("null_value", "malformed"):
            assert (r.topic, r.offset) not in payload
            continue
        got = payload[(r.topic, r.offset)]
        if "data" in doc:
            assert bf.canonical_text(got["data_json"]) == bf.canonical(doc["data"])
            assert got["data_type"] == kinds.get(type(doc["data"]), "number")
        else:
            assert got["data_json"] is None and got["data_type"] is None
        assert got["receivedtime"] == bf.plain_time(doc)
        if r.topic == "sensor-plc" and status in ("ok", "heartbeat", "data_not_object"):
            t = texts[r.offset]
            assert len(t["value_legacy"]) == len(bf.legacy(doc["data"]))
            rt = doc.get("receivedtime", ...)
            assert t["time_legacy"] == ("" if rt is ... else bf.legacy(rt))


def test_dump_audit_and_merge(spark, tables, raw):
    dumps_raw = pd.read_parquet(os.path.join(tables, "record_dumps.parquet"))
    table = read_table(spark, tables, "record_dumps")
    audit = {r["dump_file"]: tuple(r)[1:] for r in dumps.dump_document_audit(table).collect()}
    docs = []
    for d in dumps_raw.sort_values(["dump_file", "doc_no"]).itertuples():
        try:
            doc = bf.parse(d.document)
        except Exception:
            doc = None
        ok = (isinstance(doc, dict) and isinstance(doc.get("topic"), str)
              and type(doc.get("partition")) is int and type(doc.get("offset")) is int)
        docs.append((d.dump_file, ok, (doc["topic"], doc["partition"], doc["offset"]) if ok else None))
    seen = set()
    exp = defaultdict(lambda: [0, 0, 0, None, None])
    for f, ok, key in docs:
        e = exp[f]
        e[0] += 1
        if not ok:
            e[1] += 1
            continue
        e[2] += key in seen
        seen.add(key)
        e[3] = key[2] if e[3] is None else min(e[3], key[2])
        e[4] = key[2] if e[4] is None else max(e[4], key[2])
    assert audit == {k: tuple(v) for k, v in exp.items()}

    merged = dumps.dump_stream_merge(read_records(spark, tables), table).collect()
    keys = [(r["topic"], r["partition"], r["offset"]) for r in merged]
    assert len(keys) == len(set(keys))
    broker = set(zip(raw.topic, raw.partition, raw.offset))
    origin = {(r["topic"], r["partition"], r["offset"]): r["origin"] for r in merged}
    assert set(origin) == broker | seen
    assert all((origin[k] == "broker") == (k in broker) for k in origin)


def test_silent_devices_and_hourly_counts(spark, tables, raw):
    recs = read_records(spark, tables)
    seen = {r["device"]: r["last_timestamp"] for r in devices.device_last_seen(recs).collect()}
    end = raw[raw.topic == "sensor-ble"].timestamp.max().tz_convert("UTC").tz_localize(None).to_pydatetime()
    silent = {r["device"]: r["silent_seconds"] for r in devices.silent_devices(recs).collect()}
    expected = {d: (end - t).total_seconds() for d, t in seen.items() if (end - t).total_seconds() > 3600}
    assert silent.keys() == expected.keys()
    assert all(silent[d] == pytest.approx(v) for d, v in expected.items())

    hourly = devices.device_hourly_counts(recs).collect()
    assert sum(r["readings"] for r in hourly) == sum(
        r["readings"] for r in devices.device_last_seen(recs).collect())
    approx = {r["hour"]: (r["readings"], r["devices"]) for r in
              devices.distinct_devices_hourly_approx(recs).collect()}
    exact = defaultdict(set)
    counts = Counter()
    for r in hourly:
        exact[r["hour"]].add(r["device"])
        counts[r["hour"]] += r["readings"]
    assert {h: (counts[h], len(d)) for h, d in exact.items()} == approx
