"""Source divergence against exact loops over every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemetron.llm import divergence
from telemetron.llm.divergence import distance, run_starts, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return sorted(out)


def made_up_rows():
    pick = random.Random(3)
    words = [a + b for a in ("Tor", "é", "ña", "漢", "lo", "Ki") for b in ("n", "Ér", "us", "字", "", "zz", "ma")]
    rows = []
    for i in range(400):
        source = f"s{min(pick.randrange(14), pick.randrange(14))}"
        n = pick.randrange(40)
        text = "".join(pick.choice(words[: 10 + i % 30]) + pick.choice(" \n,.1_[\x00") for _ in range(n))
        rows.append(("en" if i % 3 else "fr", source, text))
    rows += [("en", "silent", None), ("en", None, "12 34"), (None, "s1", "tor"), (None, "s2", ""), (None, None, None), ("xx", "one", "tor tor")]
    return rows + rows[:30]


@pytest.mark.parametrize("small", [False, True])
def test_matches_exact_loops(spark, monkeypatch, small):
    """Also with tiny blocks, tiles and counters, so that every one of them is crossed."""
    if small:
        monkeypatch.setattr(divergence, "BLOCK", 7)
        monkeypatch.setattr(divergence, "TILE", 4)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    docs = docs.selectExpr("*", "1 as term", "2 as n", "3 as p").repartition(3)
    found = source_divergence(docs, least=12, top=5)
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 5)


def test_runs_compare_like_whole_columns():
    pick = np.random.default_rng(1)
    columns = [np.repeat(pick.integers(1, 4, 20), pick.integers(1, 9, 20))[:60] for _ in range(2)]
    columns = [np.resize(c, 60) for c in columns]
    runs = [run_starts(np.flatnonzero(c > 1), c[c > 1], 1, 60) for c in columns]
    assert len(runs[0][0]) < 60
    assert distance(*runs, 60) == np.abs(columns[0] - columns[1]).sum()


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
