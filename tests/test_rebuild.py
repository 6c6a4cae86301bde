"""Both target tables rebuilt from all that is left, against the same rules row by row."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from telemetron.operators import store
from telemetron.plans import jobs
from telemetron.plans.rebuild import rebuild_targets
from telemetron.session import new_work_dir
from telemetron.sources.dumps import envelope_from_json
from telemetron.sources.tables import read_records, read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def by_doubles(value, parsed=True):
    """A stored value in a form that compares with numbers as doubles; other text as it is."""
    if value is None or not parsed:
        return "text", value

    def key(v):
        if isinstance(v, dict):
            return "object", tuple(sorted((k, key(x)) for k, x in v.items()))
        if isinstance(v, list):
            return "array", tuple(map(key, v))
        return ("number", v) if isinstance(v, float) else (type(v).__name__, v)

    return key(json.loads(value, parse_int=float))


def expected(spark, folder):
    """The rows of records with their origin, and the ids of the stored rows that stay."""
    found = {}
    raw = pd.read_parquet(os.path.join(folder, "telemetry_records.parquet"))
    for r in raw.itertuples():
        found.setdefault((r.topic, r.partition, r.offset), ("broker", r.value))
    for r in sorted(envelope_from_json(read_table(spark, folder, "record_dumps")).collect(), key=lambda r: (r.dump_file, r.doc_no)):
        found.setdefault((r.topic, r.partition, r.offset), ("dump", None if r.value is None else bytes(r.value)))
    for r in pd.read_parquet(os.path.join(folder, "record_quarantine.parquet")).itertuples():
        found.setdefault((r.topic, r.partition, r.offset), ("quarantine", r.value))
    records = {(*k, v) for k, (_, v) in found.items()}
    rows = {
        "ble_store": bf.ble_rows(records),
        "plc_store": {(*k[:3], None, *k[3:]) for k in bf.plc_rows(records)},
    }
    return {t: {(found[r[:3]][0], *r) for r in own} for t, own in rows.items()}


def test_rebuilt_tables(spark, folder):
    got = jobs.target_rebuild(spark, folder).collect()
    want = expected(spark, folder)
    for target, migrate in (("ble_store", store.legacy_ble_store_normalize), ("plc_store", store.legacy_plc_store_normalize)):
        own = [r for r in got if r.target == target]
        new = [r for r in own if r.origin != "store"]
        assert all(r.mbr_no is None for r in new)
        told = [(r.origin, r.topic, r.partition, r.offset, r.mac, bf.canonical_text(r.value), r.receivedtime) for r in new]
        assert sorted(told, key=repr) == sorted(want[target], key=repr)

        seen = {(r.mac, by_doubles(r.value), r.receivedtime) for r in new}
        left = []
        for r in sorted(migrate(read_table(spark, folder, target)).collect(), key=lambda r: r.mbr_no):
            mac = r.mac if target == "ble_store" else None
            key = (mac, by_doubles(r.value, r.value_ok), r.receivedtime)
            if r.receivedtime is None or key not in seen:
                left.append((r.mbr_no, None, None, None, mac, r.value, r.receivedtime))
            seen.add(key)
        assert left
        kept = [(r.mbr_no, r.topic, r.partition, r.offset, r.mac, r.value, r.receivedtime) for r in own if r.origin == "store"]
        assert sorted(kept, key=repr) == sorted(left, key=repr)


def test_ids_and_what_is_set_aside(spark, small_dir):
    work = new_work_dir(spark, "test-rebuild")
    dumps = read_table(spark, small_dir, "record_dumps").limit(20)
    broken = spark.createDataFrame([("made-up", 1, "{")], "dump_file string, doc_no long, document string")
    paths = {"sensor-ble": f"{small_dir}/ble_store.parquet", "sensor-plc": f"{small_dir}/plc_store.parquet"}
    quarantined = read_records(spark, small_dir, "record_quarantine")
    rebuilt = rebuild_targets(spark, read_records(spark, small_dir), dumps.unionByName(broken), quarantined, paths, work)
    for topic, path in rebuilt.items():
        rows = spark.read.parquet(path)
        largest = spark.read.parquet(paths[topic]).agg(F.max("mbr_no")).first()[0]
        new = rows.where("topic is not null")
        assert new.agg(F.min("mbr_no")).first()[0] == largest + 1
        assert rows.where("topic is null").agg(F.max("mbr_no")).first()[0] <= largest
        assert rows.count() == rows.select("mbr_no").distinct().count()
        aside = spark.read.parquet(f"{work}/quarantine/{topic}")
        assert aside.count() == aside.select("topic", "partition", "offset").distinct().count() > 0
    assert ("made-up", 1, "{") in [tuple(r)[:3] for r in spark.read.parquet(f"{work}/bad_documents").select("dump_file", "doc_no", "document").collect()]


def test_stored_rows_that_repeat(spark):
    old = [
        (1, "a", '{"x":1}', True, "t"),
        (2, "a", '{"x":1.0}', True, "t"),
        (3, "a", "9007199254740993", True, "t"),
        (4, None, "-0.0", True, "t"),
        (5, None, None, False, "t"),
        (6, None, None, False, "t"),
        (7, "a", "1", True, None),
        (8, "a", "1", True, None),
        (9, "a", "{1", False, "t"),
        (10, "a", "{1.0", False, "t"),
        (11, "a", '"1"', True, "t"),
        (12, "a", '"1.0"', True, "t"),
    ]
    stored = spark.createDataFrame(old, "mbr_no long, mac string, value string, value_ok boolean, receivedtime string")
    new = [("a", "9007199254740992", "t"), (None, "0", "t"), ("a", "1", None), ("b", '{"x":1}', "t")]
    recorded = spark.createDataFrame(new, "mac string, value string, receivedtime string")
    left = {r.mbr_no for r in store.rows_without_record(stored, recorded).collect()}
    assert left == {1, 5, 7, 8, 9, 10, 11, 12}
    assert store.rows_without_record(stored.limit(0), recorded).count() == 0
