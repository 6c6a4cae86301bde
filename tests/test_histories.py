"""Histories of devices, gateways and registers against plain loops over all rows."""

import datetime as dt
import json
import os
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from telemetron.functions.json import comparable_json_text
from telemetron.operators import devices, inventory, plc
from telemetron.operators.runs import value_runs
from telemetron.sources.tables import read_records, read_table

HOUR = 3600 * 10**6


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def raw(tables):
    path = os.path.join(tables, "telemetry_records.parquet")
    return pd.read_parquet(path).drop_duplicates(["topic", "partition", "offset"])


@pytest.fixture(scope="module")
def readings(raw):
    return [r for r in bf.readings(raw) if r["device"] is not None]


def time(micros):
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def by(found, *names):
    groups = defaultdict(list)
    for r in found:
        groups[tuple(r[n] for n in names)].append(r)
    return groups


def test_nearest_gateway(spark, tables, readings):
    heard = [r | {"w": r["t"] // (HOUR // 12) * (HOUR // 12)} for r in readings if r["rssi"] is not None and r["gateway"] is not None]
    expected, last = [], {}
    for (device, w), group in sorted(by(heard, "device", "w").items()):
        best = min(group, key=lambda r: (-r["rssi"], r["gateway"]))
        moved = device in last and last[device] != best["gateway"]
        last[device] = best["gateway"]
        expected.append((device, time(w), best["gateway"], best["rssi"], len({r["gateway"] for r in group}), moved))
    assert rows(devices.device_nearest_gateway(read_records(spark, tables))) == sorted(expected, key=repr)
    assert any(r[5] for r in expected)


def test_payload_length_changes(spark, tables, readings):
    expected = []
    for (device,), group in by([r for r in readings if r["payload"] is not None], "device").items():
        group.sort(key=lambda r: r["order"])
        sizes = [len(r["payload"]) for r in group]
        changes = [r["t"] for r, a, b in zip(group[1:], sizes, sizes[1:]) if a != b]
        if changes:
            expected.append((device, len(group), len(set(sizes)), len(changes), time(changes[0]), time(changes[-1]), sizes[0], sizes[-1]))
    got = rows(devices.device_payload_length_changes(read_records(spark, tables)))
    assert got == sorted(expected, key=repr) and got


def test_level_shifts(spark, tables, readings):
    days = defaultdict(lambda: defaultdict(list))
    for r in readings:
        for i, x in enumerate(r["payload"] or []):
            if x is not None:
                days[r["device"], i][time(r["t"]).date()].append(x)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in devices.sensor_level_shifts(read_records(spark, tables)).collect()}
    count = 0
    for (device, i), found in days.items():
        past = []
        for day, values in sorted(found.items()):
            if len(past) >= 2:
                count += 1
                n, mean, past_n, past_mean, shifted = got[device, i, day]
                assert (n, past_n) == (len(values), len(past))
                assert (mean, past_mean) == pytest.approx((statistics.fmean(values), statistics.fmean(past)))
                limit = 3 * statistics.stdev(past) + max(map(abs, past + values)) / 1e9
                distance = abs(statistics.fmean(values) - statistics.fmean(past))
                assert shifted == (distance > limit) or distance == pytest.approx(limit)
            past += values
    assert count == len(got) > 0


def test_level_shifts_of_large_values(spark):
    """Made-up readings near a billion that move by a thousandth: the small spread isn't rounded away."""
    levels = [[1e9 + d / 1000 for d in day] for day in ([0, 1, 2], [1, 2], [0, 1, 1], [40, 41])]
    values = []
    for day, found in enumerate(levels):
        for i, x in enumerate(found):
            value = json.dumps({"data": {"AA:00:00:00:00:01": {"payload": [x], "rssi": -50}}})
            values.append((None, value.encode(), "sensor-ble", 0, 10 * day + i, dt.datetime(2024, 3, 1 + day, 12), 0))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    got = devices.sensor_level_shifts(spark.createDataFrame(values, schema)).orderBy("day").collect()
    for factor, expected in ((3.0, [False] * 3), (0.0, [False] * 3)):
        assert [r["shifted"] for r in devices.sensor_level_shifts(spark.createDataFrame(values, schema), factor).orderBy("day").collect()] == expected
    for r, past in zip(got, ([*levels[0]], levels[0] + levels[1], levels[0] + levels[1] + levels[2])):
        assert r["past_mean"] == pytest.approx(statistics.fmean(past), abs=1e-6)


def test_broadcasts(spark, tables, readings):
    heard = [r for r in readings if r["source"] != "flat" and r["msg_id"] is not None and r["device_time"] is not None]
    expected = []
    for (device, msg_id, sent), group in by(heard, "device", "msg_id", "device_time").items():
        known = [r for r in group if r["gateway"] is not None and r["rssi"] is not None]
        best = min(known, key=lambda r: (-r["rssi"], r["gateway"]))["gateway"] if known else None
        strengths = [r["rssi"] for r in group if r["rssi"] is not None]
        vectors = [r for r in group if r["payload"] is not None]
        longest = min(vectors, key=lambda r: (-len(r["payload"]), r["order"]))["payload"] if vectors else None
        gateways = {r["gateway"] for r in group} - {None}
        expected.append((device, msg_id, time(sent), len(group), len(gateways), best, max(strengths, default=None),
                         time(min(r["t"] for r in group)), longest))
    assert rows(devices.device_broadcasts(read_records(spark, tables))) == sorted(expected, key=repr)


def test_gateway_outages(spark, tables, raw, readings):
    ble = raw[raw.topic == "sensor-ble"]
    end = max(t.value // 1000 for t in ble.timestamp)
    sent = defaultdict(list)
    for r in ble.itertuples():
        if r.key is not None:
            sent[bytes(r.key).decode("utf-8", "replace")].append(r.timestamp.value // 1000)
    expected = []
    for gateway, times in sent.items():
        times.sort()
        for start, stop in zip(times, [*times[1:], None]):
            if (end if stop is None else stop) - start <= HOUR:
                continue
            own = {r["device"] for r in readings if r["gateway"] == gateway and start - 24 * HOUR <= r["t"] <= start}
            heard = {r["device"] for r in readings if start < r["t"] and (stop is None or r["t"] < stop)}
            expected.append((gateway, time(start), time(stop), len(own), len(own - heard)))
    got = rows(devices.gateway_outages(read_records(spark, tables)))
    assert got == sorted(expected, key=repr) and any(r[4] for r in got)


def _walk(value, path):
    if isinstance(value, dict):
        for k, v in value.items():
            name = "{mac}" if bf.device(k) != k or bf.re.fullmatch("[0-9A-F]{2}(:[0-9A-F]{2}){5}", k) else k
            yield from _node(v, f"{path}/{name}")
    elif isinstance(value, list):
        for v in value:
            yield from _node(v, f"{path}[]")


def _node(v, path):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(v), "number")
    yield from _walk(v, path)


def _inventory(records):
    found = defaultdict(lambda: [0, 0, [], []])
    for topic, t, value in records:
        status, doc = bf.classify(value)
        if status in (bf.NULL_VALUE, bf.MALFORMED):
            continue
        for (path, kind), n in Counter(_walk(doc, "")).items():
            e = found[topic, path, kind]
            e[0] += 1
            e[1] += n
            e[2].append(t)
    return sorted(((*k, e[0], e[1], min(e[2]), max(e[2])) for k, e in found.items()), key=repr)


def test_schema_inventory(spark, tables, raw):
    expected = _inventory((r.topic, time(r.timestamp.value // 1000), r.value) for r in raw.itertuples())
    assert rows(inventory.payload_schema_inventory(read_records(spark, tables))) == expected


def test_inventory_of_deep_messages(spark):
    """Made-up messages with members at depth 20, in several branches of a list."""
    deep = 1
    for i in range(20):
        deep = {f"m{i}": deep, "aa-00-00-00-00-0f": None} if i % 3 else [deep, deep, []]
    values = [json.dumps(v).encode() for v in ({"data": deep}, {"data": {"x": [deep, 5]}}, {"a": 1.5, "A": "", " é": True, "o": {}})]
    at = dt.datetime(2024, 3, 1)
    records = [(None, v, "t", 0, i, at, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(records + records[:2], schema)
    assert rows(inventory.payload_schema_inventory(df)) == _inventory(("t", at, v) for v in values)


def _observations(spark, tables, raw):
    """(ip, register) to [(time, order, value)] of stored rows and messages."""
    series = defaultdict(list)

    def add(data, t, order):
        if t is not None:
            ip = data.get("ip") if isinstance(data.get("ip"), str) else None
            for k, v in data.items():
                if k != "ip":
                    series[ip, k].append((t, order, v))

    for r in read_table(spark, tables, "plc_store").collect():
        try:
            data = bf.parse(r["value"])
        except Exception:
            continue
        t = r["receivedtime"]
        t = t[1:-1] if t and len(t) > 1 and t[0] == t[-1] == '"' else t
        if isinstance(data, dict) and list(data) != ["rssi"]:
            add(data, bf.micros(t, bf.LOCAL), (0, r["mbr_no"], 0))
    for r in raw.itertuples():
        status, doc = bf.classify(r.value)
        if r.topic == "sensor-plc" and status == bf.OK:
            add(doc["data"], bf.micros(bf.plain_time(doc), bf.LOCAL), (1, r.partition, r.offset))
    for found in series.values():
        found.sort(key=lambda o: o[:2])
    return series


def test_register_periods_and_hours(spark, tables, raw):
    observed = plc.register_observations(read_table(spark, tables, "plc_store"), read_records(spark, tables))
    periods, hours = [], defaultdict(lambda: [0, 0, [], 0])
    for (ip, register), found in _observations(spark, tables, raw).items():
        runs = []
        for t, _, v in found:
            if not runs or runs[-1][1] != repr(bf.canonical(v)):
                runs.append([t, repr(bf.canonical(v)), 0])
            runs[-1][2] += 1
        ends = [r[0] for r in runs[1:]] + [None]
        periods += [(ip, register, i + 1, r[1], time(r[0]), time(e), r[2]) for i, (r, e) in enumerate(zip(runs, ends))]
        for (t, _, v), (stop, *_) in zip(found, found[1:]):
            if isinstance(v, (int, Decimal)):
                for h in range(t // HOUR, -(-stop // HOUR)):
                    held = min(stop, (h + 1) * HOUR) - max(t, h * HOUR)
                    if held > 0:
                        e = hours[ip, register, h]
                        e[0] += float(v) * held
                        e[1] += held
                        e[2].append(float(v))
        for t, *_ in found:
            if (ip, register, t // HOUR) in hours:
                hours[ip, register, t // HOUR][3] += 1
    got = [(*r[:3], repr(bf.canonical_text(r[3])), *r[4:]) for r in rows(plc.register_periods(observed))]
    assert sorted(got, key=repr) == sorted(periods, key=repr)
    levels = {tuple(r)[:3]: tuple(r)[3:] for r in plc.register_hourly(observed).collect()}
    assert levels.keys() == {(ip, register, time(h * HOUR)) for ip, register, h in hours}
    for (ip, register, h), (total, held, values, n) in hours.items():
        mean, low, high, known, count = levels[ip, register, time(h * HOUR)]
        assert (mean, low, high, known) == pytest.approx((total / held, min(values), max(values), held / 1e6))
        assert count == n


@pytest.mark.parametrize("width", [1, 7, 10**9])
def test_runs_join_across_slices(spark, width):
    """Any width of the slices gives the same runs, also where one spans many of them."""
    values = [None, None, 1, 1, 1, 2, 1, 1, None, 3, 3, 3, 3, 3, 3, 4]
    found = [("a", time(3 * i), i, v) for i, v in enumerate(values)] + [(None, time(5), 0, 1), (None, time(5), 1, 2), (None, time(9000), 2, 2)]
    df = spark.createDataFrame(found, "s string, t timestamp, i int, v int").repartition(5)
    runs = value_runs(df, ["s"], ["t", "i"], "v", width)
    got = [(r["s"], r["seq"], r["run"]["v"], r["since"], r["until"], r["n"]) for r in runs.orderBy("s", "seq").collect()]
    starts = [0, 2, 5, 6, 8, 9, 15]
    ends = [time(3 * i) for i in starts[1:]] + [None]
    sizes = [b - a for a, b in zip(starts, [*starts[1:], 16])]
    expected = [("a", k + 1, values[i], time(3 * i), ends[k], sizes[k]) for k, i in enumerate(starts)]
    assert got == [(None, 1, 1, time(5), time(5), 1), (None, 2, 2, time(5), None, 2), *expected]


def test_equal_json_is_written_alike(spark):
    groups = [["1", "1.0", "10E-1"], ["9007199254740993"], ["9007199254740992", "9.007199254740992E15"], ["0", "-0", "-0.0"],
              ["0.5", "5e-1"], ['{"a":[1.0,"1.0"]}', '{"a":[1,"1.0"]}'], ["null"], ['"null"'], ["true"], ['"é 1.0"']]
    df = spark.createDataFrame([(i, t) for i, g in enumerate(groups) for t in g], "g int, js string")
    found = df.groupBy("g").agg(F.collect_set(comparable_json_text(F.col("js"))).alias("t")).collect()
    texts = [t for r in found for t in r["t"]]
    assert len(texts) == len(set(texts)) == len(groups)
