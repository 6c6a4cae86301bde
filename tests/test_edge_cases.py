"""Single messages with known outcomes, in the current and the old text modes."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from bruteforce import canonical, canonical_text
from telemetron.operators import ingest, records
from telemetron.schemas import ENVELOPE

TS = dt.datetime(2024, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)

# Messages made up for the test, broken ones included on purpose.
# (input, whole message?, status, BLE rows {mac: value}, PLC value or None)
CASES = [
    ('{"A":{"rssi":-59,"payload":[162,0.04,0.0]},"B":{"rssi":-70},"ip":"10.0.0.1"}', False, "ok",
     {"A": {"payload": [162, 0.04, 0], "rssi": -59}, "B": {"rssi": -70}},
     {"A": {"rssi": -59, "payload": [162, 0.04, 0.0]}, "B": {"rssi": -70}, "ip": "10.0.0.1"}),
    ('{"rssi":-64}', False, "heartbeat", {}, None),
    ('{"rssi":-59}', False, "heartbeat", {}, None),
    ('{"rssi":-100}', False, "heartbeat", {}, None),
    ('{"D100":123}', False, "ok", {"D100": 123}, {"D100": 123}),
    ('{"ip":"10.0.0.1"}', False, "ok", {}, {"ip": "10.0.0.1"}),
    ("{}", False, "ok", {}, {}),
    ('{"IP":"x","n":null}', False, "ok", {"IP": "x", "n": None}, {"IP": "x", "n": None}),
    ('{"rssi":-59,"mac":"A"}', False, "ok", {"mac": "A", "rssi": -59}, {"mac": "A", "rssi": -59}),
    ('{"data":{"A":1}}', True, "ok", {"A": 1}, {"A": 1}),
    ("[1,2]", False, "data_not_object", {}, [1, 2]),
    ("null", False, "missing_data", {}, None),
    ('{"receivedtime":"T"}', True, "missing_data", {}, None),
    ('{"data":{"rssi":', True, "malformed", {}, None),
    (None, True, "null_value", {}, None),
    ('{"A":1,"A":2}', False, "malformed", {}, None),
    ('{"A":9007199254740993}', False, "ok", {"A": 9007199254740993}, {"A": 9007199254740993}),
    ("[1]", True, "malformed", {}, None),
    ('"txt"', False, "data_not_object", {}, "txt"),
    # Text after the document, in every shape, is not one document.
    ('{"data":{"a":1}} x', True, "malformed", {}, None),
    ('{"data":{"a":1}}]', True, "malformed", {}, None),
    ('{"data":{"a":1}}}', True, "malformed", {}, None),
    ('{"data":{"a":1}} {"b":2}', True, "malformed", {}, None),
    ('{"data":{"a":1}},"z":0}', True, "malformed", {}, None),
    ('{"data":{"a":1}}]}', True, "malformed", {}, None),
    ('  {"data":{"a":1}}\n', True, "ok", {"a": 1}, {"a": 1}),
    ("", True, "malformed", {}, None),
    ('{"data":{"a":{"b":1,"b":2}}}', True, "malformed", {}, None),
    ('{"data":{"RSSI":-64}}', True, "ok", {"RSSI": -64}, {"RSSI": -64}),
]


def _value(text, whole):
    if text is None:
        return None
    body = text if whole else '{"data":' + text + ',"receivedtime":"T"}'
    return bytearray(body.encode("utf-8"))


def _frame(spark, topic):
    rows = [
        (None, _value(text, whole), topic, 0, i, TS, 0)
        for i, (text, whole, *_rest) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_status_of_each_message(spark):
    got = {r["offset"]: r["status"] for r in records.classify_status(_frame(spark, "sensor-ble")).collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}


def test_ble_rows(spark):
    got = {}
    for r in ingest.ble_rows(_frame(spark, "sensor-ble")).collect():
        got.setdefault(r["offset"], {})[r["mac"]] = (canonical_text(r["value"]), r["receivedtime"])
    for i, (text, whole, status, rows, _) in enumerate(CASES):
        expected_time = None if whole else "T"
        expected = {k: (canonical(v), expected_time) for k, v in rows.items()}
        assert got.get(i, {}) == expected, (i, text)


def test_big_integers_stay_exact(spark):
    row = [r for r in ingest.ble_rows(_frame(spark, "sensor-ble")).collect() if r["offset"] == 16][0]
    assert row["value"] == "9007199254740993"


def test_plc_rows(spark):
    got = {r["offset"]: (canonical_text(r["value"]), r["receivedtime"])
           for r in ingest.plc_rows(_frame(spark, "sensor-plc")).collect()}
    expected = {}
    for i, (text, whole, status, _, plc_value) in enumerate(CASES):
        if status in ("ok", "data_not_object"):
            expected[i] = (canonical(plc_value), None if whole else "T")
    assert got == expected


def test_heartbeat_modes(spark):
    frame = _frame(spark, "sensor-ble")
    kept = {m: {r["offset"] for r in ingest.drop_heartbeats(frame, m).collect()}
            for m in ingest.HEARTBEAT_MODES}
    with_data = {i for i, c in enumerate(CASES) if c[2] in ("ok", "heartbeat", "data_not_object")}
    assert kept["rssi_only"] == with_data - {1, 2, 3}
    assert kept["exact"] == with_data - {1}
    # Fourteen characters in the old text: {"rssi":-64.0}, {"rssi":-59.0},
    # {"D100":123.0} and {"RSSI":-64.0}.
    assert kept["length14"] == with_data - {1, 2, 4, 28}


def test_legacy_ble_rows(spark):
    got = {(r["offset"], r["mac"]): (r["value"], r["receivedtime"])
           for r in ingest.ble_rows_legacy(_frame(spark, "sensor-ble")).collect()}
    assert got[(0, "A")] == ('{"payload":[162.0,0.04,0.0],"rssi":-59.0}', '"T"')
    assert got[(3, "rssi")] == ("-100.0", '"T"')
    assert (4, "D100") not in got and (1, "rssi") not in got
    assert got[(9, "A")] == ("1.0", "")
    assert got[(16, "A")] == ("9.007199254740992E15", '"T"')
    assert got[(7, "n")] == ("null", '"T"')


def test_legacy_plc_rows(spark):
    got = {r["offset"]: (r["value"], r["receivedtime"])
           for r in ingest.plc_rows_legacy(_frame(spark, "sensor-plc")).collect()}
    assert got[10] == ("[1.0,2.0]", '"T"')
    assert got[18] == ('"txt"', '"T"')
    assert 4 not in got and 3 in got


def test_invalid_bytes_are_replaced(spark):
    # Made-up bytes for the test: a lone 0xFF inside a string and a cut-off sequence.
    value = bytearray(b'{"data":{"a":"x\xffy"},"receivedtime":"T\xe2\x82"}')
    df = spark.createDataFrame([(None, value, "sensor-ble", 0, 0, TS, 0)], ENVELOPE)
    text = records.decode_value(df).first()["text"]
    assert text.startswith('{"data":{"a":"x�y"}') and "�" in text[-4:]
    row = ingest.ble_rows(df).first()
    assert json.loads(row["value"]) == "x�y"


def test_json_number_forms_compare_by_value(spark):
    df = spark.createDataFrame(
        [(None, bytearray(b'{"data":{"a":{"v":1.50,"w":-0.0,"x":1e2}}}'), "sensor-ble", 0, 0, TS, 0)],
        ENVELOPE,
    )
    value = json.loads(ingest.ble_rows(df).first()["value"], parse_float=Decimal)
    assert value["v"] == Decimal("1.5") and value["x"] == 100 and value["w"] == 0


@pytest.mark.parametrize("text", ['{"data":{"a":1},"receivedtime":5}', '{"data":{"a":1},"receivedtime":null}'])
def test_receive_time_only_from_strings(spark, text):
    df = spark.createDataFrame([(None, bytearray(text.encode()), "sensor-ble", 0, 0, TS, 0)], ENVELOPE)
    assert ingest.ble_rows(df).first()["receivedtime"] is None
