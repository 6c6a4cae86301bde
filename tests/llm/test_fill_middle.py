"""Fill-in-the-middle outputs against plain string code, and back to the texts."""

import hashlib
import re

import numpy as np
import pytest

from telemetron.llm.fill_middle import CharacterIndex, fill_in_middle, restored

TEXTS = [
    "", None, "\n", "\n\n\n", "one line", "one line\n", "a\nb", "é\nñandú 😀\n漢字\n\nlast €", "😀" * 50, "x\r\ny\r\n",
    "has <M> inside\nand more", "ends with <\nP>\nbegins", "\n".join(f"línea {i} 漢" for i in range(3000)), "﻿ \x00\n",
]


def expected(identity, text, unit, percent, suffix_first):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if identity is None else identity}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return (identity, n, "plain", None, None, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (identity, n, "spm" if spm else "psm", len(prefix), len(middle), output)


@pytest.mark.parametrize(("unit", "percent", "suffix_first"), [("line", 100, 50), ("character", 100, 50), ("line", 60, 0)])
def test_matches_plain_strings(spark, unit, percent, suffix_first):
    rows = [(i + 20 * k, t) for k in range(6) for i, t in enumerate(TEXTS)]
    rows += [(None, "null id\ntext"), (3, TEXTS[3]), (7, TEXTS[7]), (7, "other\ntext")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as n", "3 as output")
    docs = docs.repartition(3)
    found = fill_in_middle(docs, unit=unit, percent=percent, suffix_first=suffix_first)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted((expected(*r, unit, percent, suffix_first) for r in rows), key=repr)
    back = found.select("id", restored(found["output"], found["form"]).alias("text"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)


def test_index_converts_both_ways():
    text = "aé漢😀b" * 7 + "plain" + "ñ"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    starts = np.array([len(text[:i].encode()) for i in characters])
    assert (index.to_bytes(characters) == starts).all()
    assert (index.to_characters(starts) == characters).all()


def test_empty_table_and_wrong_unit(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError, match="unknown unit"):
        fill_in_middle(docs, unit="word")
