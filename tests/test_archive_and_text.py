"""The raw archive over several batches, and the old text form of very long strings."""

import pytest
from pyspark.sql import functions as F

from telemetron.functions.json import legacy_json_text
from telemetron.plans.maintenance import land_raw_archive, read_archive
from telemetron.sources.tables import read_records

KEYS = ["topic", "partition", "offset"]


def test_a_day_landed_in_two_batches_keeps_both(spark, small_dir, tmp_path):
    records, archive = read_records(spark, small_dir), str(tmp_path / "archive")
    half = F.pmod(F.col("offset"), F.lit(2)) == 0
    land_raw_archive(records.where(half), archive)
    land_raw_archive(records.where(~half), archive, "late")
    land_raw_archive(records.where(~half), archive, "late")
    land_raw_archive(records, archive, "00")
    landed = read_archive(spark, archive)
    assert landed.count() == records.select(*KEYS).distinct().count()
    assert landed.select(*KEYS).distinct().count() == landed.count()


@pytest.mark.parametrize("text", ["x" * 100_000, '\\\\"' * 50_000])
def test_long_strings_keep_their_form(spark, text):
    """The strings are made up: one without escapes, one of escapes only."""
    rows = spark.createDataFrame([(f'{{"a":"{text}","b":1}}',)], "js string")
    assert rows.select(legacy_json_text(F.col("js"))).first()[0] == f'{{"a":"{text}","b":1.0}}'
