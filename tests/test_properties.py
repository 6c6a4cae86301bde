"""Random messages against the row-by-row rules, and properties of the plans."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from telemetron.operators import ingest, records
from telemetron.plans import batch
from telemetron.schemas import ENVELOPE
from telemetron.sources.tables import read_records

TS = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

keys = st.sampled_from(["rssi", "ip", "IP", "mac", "A", "D100", "d4:00:00:00:00:01", "é", ""])
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=5),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(keys, inner, max_size=3)),
    max_leaves=6,
)


@st.composite
def message(draw):
    """A message as bytes, made up for the test: mostly well-formed, with
    deliberately truncated, padded, repeated-key and invalid-byte variants."""
    doc = {}
    if draw(st.booleans()):
        doc["data"] = draw(st.one_of(values, st.dictionaries(keys, values, max_size=4)))
    if draw(st.booleans()):
        doc["receivedtime"] = draw(st.one_of(st.text(max_size=8), scalars))
    text = json.dumps(doc if draw(st.integers(0, 9)) else draw(values), ensure_ascii=draw(st.booleans()))
    damage = draw(st.integers(0, 9))
    if damage == 0:
        text = text[: draw(st.integers(0, len(text)))]
    elif damage == 1:
        text = text + draw(st.sampled_from([" ", "x", "]", "}", " {}", ",1", "\n"]))
    elif damage == 2:
        text = text.replace("{", '{"A":1,"A":2,', 1)
    raw = text.encode("utf-8")
    if draw(st.integers(0, 19)) == 0:
        raw = raw + b"\xff"
    return None if draw(st.integers(0, 29)) == 0 else raw


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(message(), min_size=50, max_size=120))
def test_random_messages_follow_the_rules(spark, msgs):
    rows = [(None, None if m is None else bytearray(m), topic, 0, i, TS, 0)
            for i, m in enumerate(msgs) for topic in ("sensor-ble", "sensor-plc")]
    df = spark.createDataFrame(rows, ENVELOPE)
    got = {(r["topic"], r["offset"]): r["status"] for r in records.classify_status(df).collect()}
    assert len(got) == len(rows)
    expected = {(t, o): bf.classify(v and bytes(v))[0] for _, v, t, _, o, _, _ in rows}
    assert got == expected
    tuples = [(t, p, o, v and bytes(v)) for _, v, t, p, o, _, _ in rows]
    ble = {(r["topic"], r["partition"], r["offset"], r["mac"], bf.canonical_text(r["value"]), r["receivedtime"])
           for r in ingest.ble_rows(df).collect()}
    assert ble == bf.ble_rows(tuples)
    plc = {(r["topic"], r["partition"], r["offset"], bf.canonical_text(r["value"]), r["receivedtime"])
           for r in ingest.plc_rows(df).collect()}
    assert plc == bf.plc_rows(tuples)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    recs = read_records(spark, small_dir)
    one = sorted(tuple(r) for r in ingest.ble_rows(recs.coalesce(1)).collect())
    many = sorted(tuple(r) for r in ingest.ble_rows(recs.repartition(13)).collect())
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_runs_per_row(spark, small_dir):
    for name in ["ble_rows", "plc_rows", "unified_readings_ingest", "device_last_seen",
                 "packets_ingest", "legacy_ble_store_normalize", "envelope_to_json", "to_json_text"]:
        plan = _plan(getattr(batch, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_storage_rows_shuffle_once(spark, small_dir):
    """Parsing and exploding are narrow; only removing copies shuffles."""
    plan = _plan(ingest.ble_rows(read_records(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan
