"""Queries against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from telemetron.operators import monitoring, offsets, store
from telemetron.plans import batch

TABLES = ["telemetry_records", "record_dumps", "ble_store", "plc_store", "stream_offsets"]

CASES = [
    ("redelivery_dedup", monitoring.REDELIVERY_DEDUP_SQL),
    ("latest_message", monitoring.LATEST_MESSAGE_SQL),
    ("first_per_interval", monitoring.FIRST_PER_INTERVAL_SQL),
    ("offset_gaps", monitoring.OFFSET_GAPS_SQL),
    ("late_records", monitoring.LATE_RECORDS_SQL),
    ("store_duplicate_groups", store.STORE_DUPLICATE_GROUPS_SQL),
    ("ble_store_dedup", store.BLE_STORE_DEDUP_SQL),
    ("plc_store_dedup", store.PLC_STORE_DEDUP_SQL),
    ("target_preflight", store.TARGET_PREFLIGHT_SQL),
    ("resume_point", offsets.RESUME_POINT_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(getattr(batch, name)(spark, tables).collect())
    assert got == expected
