"""Row-by-row Python versions of the record rules, for checking the Spark jobs.

Slow and simple on purpose: each record is parsed with the standard library
and every rule is written out directly.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

NULL_VALUE, MALFORMED, MISSING, NOT_OBJECT, HEARTBEAT, OK = (
    "null_value", "malformed", "missing_data", "data_not_object", "heartbeat", "ok",
)


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def parse(text: str):
    """The document, or raise when it is not exactly one JSON document."""
    return json.loads(
        text, object_pairs_hook=_no_repeats, parse_float=Decimal, parse_int=int,
        parse_constant=_reject_constant,
    )


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def classify(value: bytes | None):
    """(status, document or None) of one record value."""
    if value is None:
        return NULL_VALUE, None
    text = value.decode("utf-8", "replace")
    try:
        doc = parse(text)
    except Exception:
        return MALFORMED, None
    if not isinstance(doc, dict):
        return MALFORMED, None
    data = doc.get("data")
    if data is None:
        return MISSING, doc
    if not isinstance(data, dict):
        return NOT_OBJECT, doc
    if list(data) == ["rssi"]:
        return HEARTBEAT, doc
    return OK, doc


def plain_time(doc):
    t = doc.get("receivedtime") if doc else None
    return t if isinstance(t, str) else None


def canonical(v):
    """A JSON value in a form that compares by value.

    Integers stay exact (also beyond 2^53); numbers written with a fraction or
    an exponent compare as the double they denote, as JSON readers parse them.
    """
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, Decimal)):
        d = Decimal(str(v))
        if d == d.to_integral_value() and abs(d) < 2**53:
            return int(d)
        return float(v)
    if isinstance(v, list):
        return tuple(canonical(x) for x in v)
    return tuple(sorted((k, canonical(x)) for k, x in v.items()))


def canonical_text(js: str):
    return canonical(json.loads(js, parse_float=Decimal))


def java_double(x) -> str:
    """How the JVM prints a double: plain from 1e-3 up to 1e7, else d.dddE<n>."""
    d = float(x)
    sign = "-" if math.copysign(1, d) < 0 else ""
    if d == 0:
        return sign + "0.0"
    shortest = Decimal(repr(abs(d))).normalize()
    if 1e-3 <= abs(d) < 1e7:
        text = format(shortest, "f")
        return sign + (text if "." in text else text + ".0")
    t = shortest.as_tuple()
    digits = "".join(map(str, t.digits))
    exponent = len(digits) - 1 + t.exponent
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def legacy(v) -> str:
    """The old stored text of a JSON value: every number as a JVM double."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, (int, float, Decimal)):
        return java_double(v)
    if isinstance(v, list):
        return "[" + ",".join(legacy(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + legacy(x) for k, x in v.items()) + "}"


def ble_rows(records):
    """Expected BLE storage rows from (topic, partition, offset, value) tuples."""
    out = set()
    for topic, partition, offset, value in records:
        if topic != "sensor-ble":
            continue
        status, doc = classify(value)
        if status != OK:
            continue
        for k, v in doc["data"].items():
            if k != "ip":
                out.add((topic, partition, offset, k, canonical(v), plain_time(doc)))
    return out


def plc_rows(records):
    out = set()
    for topic, partition, offset, value in records:
        if topic != "sensor-plc":
            continue
        status, doc = classify(value)
        if status in (OK, NOT_OBJECT):
            out.add((topic, partition, offset, canonical(doc["data"]), plain_time(doc)))
    return out


def device(mac):
    if mac is None:
        return None
    if re.fullmatch(r"(?i)[0-9a-f]{2}(:[0-9a-f]{2}){5}|[0-9a-f]{2}(-[0-9a-f]{2}){5}", mac):
        return mac.upper().replace("-", ":")
    return mac


def _number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _integer(v, bits):
    if not _number(v) or v != int(v) or not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return None
    return int(v)


def micros(text, ending):
    """Microseconds since 1970 of an ISO time, or None; ``ending`` says what follows the seconds."""
    m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)" + ending, text or "", re.ASCII)
    if not m:
        return None
    try:
        whole = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return (whole - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) + int((m.group(2) or "")[:6].ljust(6, "0"))


LOCAL, ZULU = r"\.(\d{1,9})", r"(?:\.(\d{1,9}))?Z"


def readings(raw):
    """Every reading of the distinct BLE records of a pandas table, as a dict."""
    for r in raw.itertuples():
        status, doc = classify(r.value)
        if r.topic != "sensor-ble" or status in (NULL_VALUE, MALFORMED):
            continue
        found = []
        if status == OK:
            found += [("flat", i, k, doc["data"][k]) for i, k in enumerate(sorted(k for k in doc["data"] if k != "ip"))]
        body = doc.get("body")
        packets = body.get("packets") if isinstance(body, dict) else None
        for i, p in enumerate(packets if isinstance(packets, list) else []):
            p = p.get("packet") if isinstance(p, dict) else None
            if p is not None:
                v = p.get("data") if isinstance(p, dict) else None
                found.append(("packets", i, v.get("mac") if isinstance(v, dict) else None, v))
        listed = doc.get("datalist")
        for i, v in enumerate(listed if isinstance(listed, list) else []):
            if isinstance(v, dict):
                found.append(("datalist", i, v.get("mac"), v))
        for source, pos, mac, v in found:
            v = v if isinstance(v, dict) else {}
            payload = v.get("payload")
            sent = v.get("time") if source != "flat" and isinstance(v.get("time"), str) else None
            yield {
                "order": (r.timestamp.value // 1000, r.partition, r.offset, source, pos),
                "t": r.timestamp.value // 1000,
                "gateway": None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
                "source": source,
                "device": device(mac) if isinstance(mac, str) else None,
                "rssi": _integer(v.get("rssi"), 32),
                "msg_id": _integer(v.get("msgId"), 64),
                "payload": [float(x) if _number(x) else None for x in payload] if isinstance(payload, list) else None,
                "device_time": micros(sent, ZULU),
            }
