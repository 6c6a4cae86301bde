"""Exact duplicates against grouping by the texts themselves."""

import pytest

from telemetron.llm.exact import CHUNK, combine, exact_duplicates, fingerprint

TEXTS = ["", None, "a", "a", "b", "same text", "same text ", "same text", "é" * 5000, "é" * 5000, "x" * 70000 + "y",
         "x" * 70000 + "z", "x" * 70000 + "y", "\0", "\0\0"]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), keep == i))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r) for r in df.select("id", "keep_id", "group_size", "kept").collect()), key=str)


def test_fingerprints_compose():
    data = bytes(range(256)) * 50
    for cut in (0, 1, CHUNK, CHUNK + 7, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:])) == fingerprint(data)


@pytest.mark.parametrize("moduli", [None, (3, 5)])
def test_groups_equal_texts(spark, moduli):
    """With tiny primes many different texts share a fingerprint and must still be told apart."""
    rows = [*enumerate(TEXTS), (3, "a"), (4, "other"), (None, "a"), (None, "alone"), *((100 + i, f"t{i % 40}") for i in range(80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as size", "3 as kept")
    weak = {"moduli": moduli, "bases": (2, 2)} if moduli else {}
    assert result(exact_duplicates(docs, **weak)) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
