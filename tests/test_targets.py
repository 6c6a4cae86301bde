"""Database targets without a database, restarts at the source, and counts of the old text mode."""

import json

import pytest

from telemetron.operators.ingest import heartbeat_dropped
from telemetron.operators.offsets import source_offsets
from telemetron.operators.records import DATA_NOT_OBJECT, HEARTBEAT, OK, parse_records
from telemetron.plans.ingest import ingest_batch
from telemetron.session import new_work_dir
from telemetron.sinks import AppendTable, JdbcTable
from telemetron.sources.tables import read_records


class Recorder:
    """Stands in for a connection: notes every statement and answers queries from a list."""

    def __init__(self, answers, fail_on=None):
        self.log, self.answers, self.fail_on = [], list(answers), fail_on

    def prepareStatement(self, sql):
        return Statement(self, sql)

    def createStatement(self):
        return Statement(self, None)

    def __getattr__(self, name):
        return lambda *args: self.log.append(" ".join([name, *map(str, args)]))


class Statement:
    def __init__(self, conn, sql):
        self.conn, self.sql, self.values = conn, sql, []

    def setString(self, place, value):
        self.values.append(value)

    def executeUpdate(self, sql=None):
        text = sql or self.sql.replace("?", repr(self.values[0]))
        if self.conn.fail_on and self.conn.fail_on in text:
            raise RuntimeError("made-up failure")
        self.conn.log.append(text)

    def executeQuery(self):
        self.answer = self.conn.answers.pop(0)
        return self

    def next(self):
        return True

    def getLong(self, _):
        return self.answer or 0

    def wasNull(self):
        return self.answer is None


def target(conn, monkeypatch):
    """A target whose rows go nowhere: only the statements of its transaction are of interest."""
    from pyspark.sql import DataFrameWriter

    staged = []
    monkeypatch.setattr(JdbcTable, "_connection", lambda self, spark: conn)
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, properties: staged.append(table))
    return JdbcTable("jdbc:none", "data", {}, job="ble"), staged


def test_rows_ids_and_mark_share_a_transaction(spark, monkeypatch):
    conn = Recorder([0])
    table, staged = target(conn, monkeypatch)
    rows = spark.createDataFrame([(8, "a", "1", None, 5)], "mbr_no long, mac string, value string, receivedtime string, offset long")
    table.write_batch(spark, rows, 3, lambda: (7, 8))
    columns = '"mbr_no", "mac", "value", "receivedtime"'
    assert conn.log == [
        "setAutoCommit False",
        "INSERT INTO data_batches VALUES ('ble@3', 7, 8)",
        f"INSERT INTO data ({columns}) SELECT {columns} FROM {staged[0]}",
        f"DROP TABLE {staged[0]}",
        "commit",
        "close",
    ]


def test_a_stored_batch_is_not_inserted_again(spark, monkeypatch):
    conn = Recorder([1])
    table, staged = target(conn, monkeypatch)
    rows = spark.createDataFrame([], "mbr_no long, mac string, value string, receivedtime string")
    table.write_batch(spark, rows, 3, lambda: (7, 7))
    assert conn.log == ["setAutoCommit False", f"DROP TABLE {staged[0]}", "commit", "close"]


def test_a_failed_insert_is_rolled_back(spark, monkeypatch):
    conn = Recorder([0], fail_on="INSERT INTO data (")
    table, _ = target(conn, monkeypatch)
    rows = spark.createDataFrame([], "mbr_no long, mac string, value string, receivedtime string")
    with pytest.raises(RuntimeError, match="made-up"):
        table.write_batch(spark, rows, 3, lambda: (7, 7))
    assert conn.log[-2:] == ["rollback", "close"] and "commit" not in conn.log


@pytest.mark.parametrize(("answers", "base"), [([40], 40), ([None, 90, 100], 100), ([None, 120, 100], 120), ([None, None, None], 0)])
def test_ids_go_on_after_batch_marks_and_rows(monkeypatch, answers, base):
    table, _ = target(Recorder(answers), monkeypatch)
    assert table.id_base(None, 5) == base


def test_a_job_stores_into_a_database(spark, small_dir, monkeypatch):
    conn = Recorder([None, None, 500, 0])
    table, staged = target(conn, monkeypatch)
    aside = AppendTable(f"{new_work_dir(spark, 'test-database')}/q")
    monkeypatch.setattr(
        "pyspark.sql.DataFrameWriter.jdbc", lambda self, url, name, properties: (staged.append(name), self.format("noop").mode("append").save())
    )
    report = ingest_batch(spark, read_records(spark, small_dir), "sensor-ble", table, aside, 0)
    assert report.start_id == 501 and report.rows_written > 0
    assert f"INSERT INTO data_batches VALUES ('ble@0', 500, {500 + report.rows_written})" in conn.log


def test_a_restart_starts_at_the_source(spark):
    """Made-up log of two queries: partition 2 has no committed batch, partition 3 isn't named at all."""
    log = [
        ("q1", 0, '{"t":{"0":10,"1":5}}', True), ("q1", 1, '{"t":{"0":25,"1":9}}', True), ("q1", 2, '{"t":{"0":40}}', False),
        ("q2", 0, '{"t":{"2":7}}', False), ("q3", 9, '{"other":{"0":1}}', True),
    ]
    df = spark.createDataFrame(log, "query_name string, batch_id long, offsets string, committed boolean")
    assert json.loads(source_offsets(df, {"t": range(4), "other": [0]})) == {"t": {"0": 25, "1": 9, "2": -2, "3": -2}, "other": {"0": 1}}


@pytest.mark.parametrize(("topic", "judged"), [("sensor-ble", [OK, HEARTBEAT]), ("sensor-plc", [OK, HEARTBEAT, DATA_NOT_OBJECT])])
def test_records_dropped_by_length_are_counted(spark, odd_dir, topic, judged):
    work = new_work_dir(spark, "test-length")
    records = read_records(spark, odd_dir).where(f"topic = '{topic}'")
    report = ingest_batch(spark, records, topic, AppendTable(f"{work}/t"), AppendTable(f"{work}/q"), 0, legacy=True)
    parsed = parse_records(records)
    dropped = parsed.where(parsed["status"].isin(*judged) & heartbeat_dropped("length14"))
    assert report.dropped_by_length == dropped.select("partition", "offset").distinct().count() > 0
