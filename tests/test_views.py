"""Formats, dumps, stored-table migration and per-producer views against Python versions."""

import base64
import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from telemetron.operators import envelope, formats, monitoring, offsets, plc, store
from telemetron.sources import dumps
from telemetron.sources.tables import read_records, read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def raw(tables):
    return pd.read_parquet(os.path.join(tables, "telemetry_records.parquet")).drop_duplicates(
        ["topic", "partition", "offset"]
    )


def _docs(raw):
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        yield r, status, doc


def _readable(value):
    """The parsed document of any root type, or None when malformed."""
    if value is None:
        return None
    try:
        return bf.parse(value.decode("utf-8", "replace"))
    except Exception:
        return None


def test_packets_rows(spark, tables, raw):
    got = {(r["topic"], r["partition"], r["offset"], r["pos"]): (r["mac"], r["rssi"], r["status_code"])
           for r in formats.packets_ingest(read_records(spark, tables)).collect()}
    expected = {}
    for r in raw.itertuples():
        doc = _readable(r.value)
        if not isinstance(doc, dict):
            continue
        body = doc.get("body")
        packets = body.get("packets") if isinstance(body, dict) else None
        if not isinstance(packets, list):
            continue
        status = doc.get("status") if isinstance(doc.get("status"), dict) else {}
        code = status.get("code") if isinstance(status.get("code"), str) else None
        for i, e in enumerate(packets):
            p = e.get("packet") if isinstance(e, dict) else None
            if p is None:
                continue
            d = p.get("data") if isinstance(p, dict) else None
            d = d if isinstance(d, dict) else {}
            mac = d.get("mac") if isinstance(d.get("mac"), str) else None
            rssi = d.get("rssi")
            rssi = int(rssi) if isinstance(rssi, (int,)) and not isinstance(rssi, bool) else (
                int(rssi) if hasattr(rssi, "is_integer") and not isinstance(rssi, bool) and rssi == int(rssi) else None)
            expected[(r.topic, r.partition, r.offset, i)] = (mac, rssi, code)
    assert got == expected


def test_datalist_rows(spark, tables, raw):
    got = {(r["topic"], r["partition"], r["offset"], r["pos"]): (r["mac"], r["list_topic"], r["tag"])
           for r in formats.datalist_ingest(read_records(spark, tables)).collect()}
    expected = {}
    for r in raw.itertuples():
        doc = _readable(r.value)
        if not isinstance(doc, dict) or not isinstance(doc.get("datalist"), list):
            continue
        lt = doc.get("topic") if isinstance(doc.get("topic"), str) else None
        tag = doc.get("tag") if isinstance(doc.get("tag"), str) else None
        for i, e in enumerate(doc["datalist"]):
            if isinstance(e, dict):
                mac = e.get("mac") if isinstance(e.get("mac"), str) else None
                expected[(r.topic, r.partition, r.offset, i)] = (mac, lt, tag)
    assert got == expected


def test_envelope_round_trip(spark, tables, raw):
    recs = read_records(spark, tables)
    text = envelope.envelope_to_json(recs).withColumnRenamed("envelope_json", "document")
    docs = text.selectExpr("'f' AS dump_file", "CAST(offset AS INT) AS doc_no", "document", "topic", "partition", "offset")
    back = dumps.envelope_from_json(docs.select("dump_file", "doc_no", "document"), zone="UTC").collect()
    got = {(r["topic"], r["partition"], r["offset"]): (r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"]),
                                                      r["timestamp"], r["timestampType"]) for r in back}
    for r in raw.itertuples():
        if r.value is not None:
            try:
                r.value.decode("utf-8")
            except UnicodeDecodeError:
                continue
        k = (r.topic, r.partition, r.offset)
        ts = r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime()
        assert got[k] == (r.key, r.value, ts, r.timestampType), k


def test_envelope_text_shape(spark, small_dir):
    row = envelope.envelope_to_json(read_records(spark, small_dir)).first()
    doc = json.loads(row["envelope_json"])
    assert set(doc) == {"key", "value", "topic", "partition", "offset", "timestamp", "timestampType"}
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", doc["timestamp"])
    assert doc["key"] is None or base64.b64decode(doc["key"])


def test_dump_parsing(spark, tables):
    raw_dumps = pd.read_parquet(os.path.join(tables, "record_dumps.parquet"))
    got = {(r["dump_file"], r["doc_no"]): r for r in
           dumps.envelope_from_json(read_table(spark, tables, "record_dumps")).collect()}
    readable = 0
    for d in raw_dumps.itertuples():
        doc = _readable(d.document.encode()) if d.document is not None else None
        ok = (isinstance(doc, dict) and isinstance(doc.get("topic"), str)
              and isinstance(doc.get("partition"), int) and not isinstance(doc.get("partition"), bool)
              and isinstance(doc.get("offset"), int) and not isinstance(doc.get("offset"), bool))
        key = (d.dump_file, d.doc_no)
        assert (key in got) == ok, key
        if ok:
            readable += 1
            row = got[key]
            value = doc.get("value")
            assert (bytes(row["value"]) if row["value"] is not None else None) == (
                value.encode() if isinstance(value, str) else None)
            ts = doc.get("timestamp")
            if isinstance(ts, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", ts):
                wall = dt.datetime.strptime(ts[:19], "%Y-%m-%d %H:%M:%S")
                assert row["timestamp"] == wall - dt.timedelta(hours=9)
    assert readable == len(got)


def test_legacy_store_normalize(spark, tables):
    stored = pd.read_parquet(os.path.join(tables, "ble_store.parquet"))
    got = {r["mbr_no"]: r for r in store.legacy_ble_store_normalize(read_table(spark, tables, "ble_store")).collect()}
    assert len(got) == len(stored)
    for s in stored.itertuples():
        r = got[s.mbr_no]
        doc_ok = s.value is not None
        if doc_ok:
            try:
                doc = bf.parse(s.value)
            except Exception:
                doc_ok = False
        assert r["value_ok"] == doc_ok
        if doc_ok:
            assert bf.canonical_text(r["value"]) == bf.canonical(doc)
        else:
            assert r["value"] == s.value
        t = s.receivedtime
        if t is not None and len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1]
        t = None if t == "" else t
        assert r["receivedtime"] == t
        m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\.(\d{1,9})", t or "")
        if m:
            exp = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S") + dt.timedelta(
                microseconds=int(m.group(2)[:6].ljust(6, "0")))
            assert r["received_at"] == exp
        else:
            assert r["received_at"] is None
        assert r["device"] == bf.device(s.mac)


def test_resume_point(spark, tables, raw):
    log = pd.read_parquet(os.path.join(tables, "stream_offsets.parquet")).drop_duplicates(["query_name", "batch_id"])
    got = {(r["query_name"], r["partition"]): r for r in
           offsets.resume_point(read_table(spark, tables, "stream_offsets"), read_records(spark, tables)).collect()}
    entries = defaultdict(list)
    for e in log.itertuples():
        for topic, parts in json.loads(e.offsets).items():
            for p, o in parts.items():
                entries[(e.query_name, int(p))].append((e.batch_id, e.committed, o, topic))
    assert set(got) == set(entries)
    for k, es in entries.items():
        committed = [e for e in es if e[1]]
        last = max(committed)[0] if committed else None
        resume = max(committed)[2] if committed else None
        uncommitted = set(log[(log.query_name == k[0]) & (~log.committed)].batch_id)
        redo = len([b for b in uncommitted if last is None or b > last])
        topic = es[0][3]
        part = raw[(raw.topic == topic) & (raw.partition == k[1])]
        pending = len(part) if resume is None else int((part.offset >= resume).sum())
        r = got[k]
        assert (r["last_committed_batch"], r["resume_offset"], r["redo_batches"], r["pending_records"]) == (
            last, resume, redo, pending), k


def test_producer_views(spark, tables, raw):
    recs = read_records(spark, tables)
    vol = {(r["topic"], r["producer"], r["day"]): (r["messages"], r["bytes"], r["share"])
           for r in monitoring.producer_key_volume(recs).collect()}
    raw2 = raw.assign(producer=raw.key.map(lambda k: None if k is None else k.decode("utf-8", "replace")),
                      day=raw.timestamp.dt.tz_convert("UTC").dt.date,
                      nbytes=raw.value.map(lambda v: 0 if v is None else len(v)))
    totals = Counter(zip(raw2.topic, raw2.day))
    expected = {}
    for (t, p, d), g in raw2.groupby(["topic", "producer", "day"], dropna=False):
        p = None if isinstance(p, float) else p
        expected[(t, p, d)] = (len(g), int(g.nbytes.sum()), len(g) / totals[(t, d)])
    assert vol.keys() == expected.keys()
    for k, v in expected.items():
        assert vol[k][:2] == v[:2] and vol[k][2] == pytest.approx(v[2])

    rate = {(r["producer"], r["day"]): (r["messages"], r["heartbeats"])
            for r in monitoring.heartbeat_rate_by_gateway(recs).collect()}
    exp_rate = defaultdict(lambda: [0, 0])
    for r in raw2[raw2.topic == "sensor-ble"].itertuples():
        e = exp_rate[(r.producer, r.day)]
        e[0] += 1
        e[1] += bf.classify(r.value)[0] == "heartbeat"
    assert rate == {k: tuple(v) for k, v in exp_rate.items()}


def test_format_mix(spark, tables, raw):
    got = {(r["topic"], r["day"], r["format"]): r["messages"]
           for r in monitoring.payload_format_mix(read_records(spark, tables)).collect()}
    expected = Counter()
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        if status in ("null_value", "malformed"):
            fmt = status
        else:
            body = doc.get("body")
            if isinstance(body, dict) and isinstance(body.get("packets"), list):
                fmt = "packets"
            elif isinstance(doc.get("datalist"), list):
                fmt = "datalist"
            elif status == "heartbeat":
                fmt = "heartbeat"
            elif "data" in doc:
                fmt = "flat"
            else:
                fmt = "other"
        expected[(r.topic, r.timestamp.tz_convert("UTC").date(), fmt)] += 1
    assert got == dict(expected)


def test_register_rows(spark, tables, raw):
    got = {(r["offset"], r["register"]): (r["num_value"], r["bool_value"], r["ip"])
           for r in plc.plc_register_rows(read_records(spark, tables)).collect()}
    expected = {}
    for r, status, doc in _docs(raw):
        if r.topic != "sensor-plc" or status != "ok":
            continue
        ip = doc["data"].get("ip") if isinstance(doc["data"].get("ip"), str) else None
        for k, v in doc["data"].items():
            if k == "ip":
                continue
            num = float(v) if not isinstance(v, bool) and isinstance(v, (int, float)) or (
                type(v).__name__ == "Decimal") else None
            boolean = v if isinstance(v, bool) else None
            expected[(r.offset, k)] = (num, boolean, ip)
    assert got == expected


def test_store_id_gaps(spark, tables):
    got = {(r["table_name"], r["gap_start"], r["gap_end"]) for r in
           store.store_id_gaps(read_table(spark, tables, "ble_store"),
                               read_table(spark, tables, "plc_store")).collect()}
    expected = set()
    for name in ("ble_store", "plc_store"):
        ids = sorted(set(pd.read_parquet(os.path.join(tables, f"{name}.parquet")).mbr_no.dropna()))
        for a, b in zip(ids, ids[1:]):
            if b - a > 1:
                expected.add((name, a + 1, b - 1))
    assert got == expected


def test_quarantine_reason_trend(spark, tables, raw):
    got = {(r["topic"], r["day"], r["status"]): (r["records"], r["share"]) for r in
           monitoring.quarantine_reason_trend(read_records(spark, tables)).collect()}
    per_day = Counter()
    rejected = Counter()
    stored_as = {"sensor-ble": {"heartbeat", "ok"}, "sensor-plc": {"heartbeat", "ok", "data_not_object"}}
    for r in raw.itertuples():
        day = r.timestamp.tz_convert("UTC").date()
        per_day[(r.topic, day)] += 1
        status = bf.classify(r.value)[0]
        if status not in stored_as[r.topic]:
            rejected[(r.topic, day, status)] += 1
    assert got.keys() == rejected.keys()
    for k, n in rejected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / per_day[k[:2]])


def test_packet_receive_delay(spark, tables, raw):
    got = {(r["producer"], r["day"]): r for r in
           monitoring.packet_receive_delay(read_records(spark, tables)).collect()}
    delays = defaultdict(list)
    for r in raw.itertuples():
        doc = _readable(r.value)
        body = doc.get("body") if isinstance(doc, dict) else None
        packets = body.get("packets") if isinstance(body, dict) else None
        if not isinstance(packets, list):
            continue
        producer = None if r.key is None else r.key.decode("utf-8", "replace")
        for e in packets:
            p = e.get("packet") if isinstance(e, dict) else None
            if not isinstance(p, dict) or not isinstance(p.get("data"), dict):
                continue
            rt, dtime = p.get("received.time"), p["data"].get("time")
            m1 = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\.(\d{1,9})", rt or "") if isinstance(rt, str) else None
            m2 = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?Z", dtime or "") if isinstance(dtime, str) else None
            if not (m1 and m2):
                continue

            def t(m):
                return dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S") + dt.timedelta(
                    microseconds=int((m.group(2) or "")[:6].ljust(6, "0")))
            delays[(producer, r.timestamp.tz_convert("UTC").date())].append((t(m1) - t(m2)).total_seconds())
    assert got.keys() == delays.keys()
    for k, v in delays.items():
        v.sort()
        row = got[k]
        assert row["readings"] == len(v) and row["max_delay"] == pytest.approx(v[-1])
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            lo = v[max(0, int((q - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, int((q + 0.01) * len(v)))]
            assert lo - 1e-6 <= row[name] <= hi + 1e-6


def test_packet_status_summary(spark, tables, raw):
    got = {(r["status_code"], r["status_message"]): (r["messages"], r["packets"], r["count_mismatches"])
           for r in monitoring.packet_status_summary(read_records(spark, tables)).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in raw.itertuples():
        doc = _readable(r.value)
        body = doc.get("body") if isinstance(doc, dict) else None
        packets = body.get("packets") if isinstance(body, dict) else None
        if not isinstance(packets, list):
            continue
        st = doc.get("status") if isinstance(doc.get("status"), dict) else {}
        code = st.get("code") if isinstance(st.get("code"), str) else None
        msg = st.get("message") if isinstance(st.get("message"), str) else None
        counts = body.get("counts")
        e = expected[(code, msg)]
        e[0] += 1
        e[1] += len(packets)
        e[2] += not (isinstance(counts, int) and not isinstance(counts, bool) and counts == len(packets))
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_key_audit_and_gateway_addresses(spark, tables, raw):
    from telemetron.operators import devices, ingest

    recs = read_records(spark, tables)
    audit = {r["mac"]: (r["kind"], r["device"], r["rows"]) for r in
             devices.mac_key_audit(ingest.ble_row_keys(recs)).collect()}
    rows = Counter()
    ips = defaultdict(list)
    for r, status, doc in _docs(raw):
        if r.topic != "sensor-ble" or status != "ok":
            continue
        for k in doc["data"]:
            if k != "ip":
                rows[k] += 1
        ip = doc["data"].get("ip")
        if isinstance(ip, str) and r.key is not None:
            ips[(r.key.decode("utf-8", "replace"), ip)].append(r.timestamp)
    assert set(audit) == set(rows)
    for mac, n in rows.items():
        canonical = re.fullmatch(r"[0-9A-F]{2}(:[0-9A-F]{2}){5}", mac) is not None
        kind = "canonical" if canonical else ("variant" if bf.device(mac) != mac or re.fullmatch(
            r"(?i)[0-9a-f]{2}(:[0-9a-f]{2}){5}|[0-9a-f]{2}(-[0-9a-f]{2}){5}", mac) else "other")
        assert audit[mac] == (kind, bf.device(mac) if kind != "other" else None, n), mac
    got = {(r["producer"], r["ip"]): r["messages"] for r in monitoring.gateway_ip_history(recs).collect()}
    assert got == {k: len(v) for k, v in ips.items()}
