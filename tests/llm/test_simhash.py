"""SimHash groups against a plain version that compares all pairs."""

import random

import pytest
import xxhash

from telemetron.llm.components import connected_components
from telemetron.llm.simhash import linked_fingerprints, simhash, simhash_components


def plain_print(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    values = [xxhash.xxh64(p.encode(), 42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(nodes, close):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if close(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_of_one_text():
    for text in ["", " \n", "one", "Two Words", "A b\tc\x0bd  e É É", "x y z \x1c w", "ab " * 500]:
        assert simhash(text.encode(), 3) == plain_print(text)


@pytest.mark.parametrize(("distance", "crowd"), [(3, 4096), (3, 5), (2, 7), (0, 4096)])
def test_links_join_all_close_fingerprints(spark, distance, crowd):
    rng = random.Random(distance * 100 + crowd)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
    values = sorted(values)
    want = groups([signed(v) for v in values], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    prints = spark.createDataFrame([(signed(v),) for v in values], "print long")
    found = {r.node: r.component for r in connected_components(linked_fingerprints(prints, distance, crowd)).collect()}
    sets = {}
    for v in want:
        sets.setdefault(found.get(v, v), set()).add(v)
    wanted = {}
    for v, root in want.items():
        wanted.setdefault(root, set()).add(v)
    assert sorted(map(sorted, sets.values())) == sorted(map(sorted, wanted.values()))


def test_documents(spark):
    rng = random.Random(7)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (5, "one"), (None, "alone here"), (None, "one")]
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    for i in range(10, 40):
        words = list(base) if i % 3 else [f"v{rng.randrange(10**6)}" for _ in range(50)]
        words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as print", "3 as component")
    prints = [plain_print(t) for _, t in rows]
    want = groups(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (i, _), p in zip(rows, prints):
        least[want[p]] = min(least.get(want[p], i) or i, i) if i is not None else least.get(want[p])
    expected = sorted(((i, signed(p), least[want[p]]) for (i, _), p in zip(rows, prints)), key=str)
    assert sorted(map(tuple, simhash_components(docs).collect()), key=str) == expected
    assert simhash_components(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 61 + 40
    assert len({r.component for r in found if r.node <= 60}) == 1
    assert len({r.component for r in found}) == 2
