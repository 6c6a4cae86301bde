"""Repeated passages against counting every window of the texts."""

import random
from collections import Counter

import pytest

from telemetron.llm.repeats import remove_repeats, repeated_bytes


def plain(texts, length):
    """The bytes that are left of each text, and how many runs went."""
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize(("length", "sizes"), [(200, {}), (40, {"gram": 8}), (40, {"gram": 16, "crowd": 2, "indexed": 500})])
def test_same_as_counting_all_windows(spark, length, sizes):
    rng = random.Random(length + len(sizes))
    words = [f"{rng.choice('abcdéß')}{rng.randrange(4000)}" for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(n) for n in (8, 30, 35, 50, 200)]
    texts = [None, "", "short", "x" * (length - 1), "y" * length, "z" * (length + 1), "ab" * 400, "q" * 3000, "\0" * 500]
    for i in range(120):
        parts = [text(rng.randint(0, 60)) for _ in range(3)]
        if i % 2:
            parts.insert(1, rng.choice(shared))
        if i % 5 == 0:
            parts.append(rng.choice(shared)[: rng.randint(1, 300)])
        texts.append(" ".join(parts))
    edited = text(300)
    for _ in range(25):
        at = rng.randrange(len(edited))
        texts.append(edited[:at] + "#" + edited[at + 1 :])
    texts += [texts[20], texts[20], texts[40]]
    rows = [(i if i % 30 else i // 60, t) for i, t in enumerate(texts)]
    rows[-1] = (40 if 40 % 30 else 0, texts[40])
    rows.append((None, texts[41]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as mark", "3 as spans")
    found = remove_repeats(docs, length, **sizes).collect()
    got = sorted(str((r.id, r.n_bytes, len(r.spans), bytes(r.kept))) for r in found)
    want = sorted(str((i, *p)) for (i, _), p in zip(rows, plain([t for _, t in rows], length)))
    assert got == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_matches_in_periodic_texts_and_copies():
    """Matches of many thousand bytes, measured by distance, cover what all repeated windows cover."""
    rng, length = random.Random(7), 40
    passage = bytes(rng.choices(b"abcdefgh", k=9000))
    texts = [b"0123456789" * 1200 + b"end", passage + b"-" + passage[:6000] + b"+" + passage[6001:], b"789" + b"0123456789" * 900]
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    want = {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(length)}
    got = {(i, k) for i, start, stop in repeated_bytes(texts, length) for k in range(start, stop)}
    assert got == want
