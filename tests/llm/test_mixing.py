"""Mixing: targets against repeated resharing, and what the mix takes."""

import random
from collections import Counter

import pytest

from telemetron.llm.mixing import mix_plan, mixed_documents, source_targets, taken_words


def reshared(sizes, weights, amount, most):
    """Share out by weight, cut at the limit, and share the excess again until none is above."""
    targets, left, open_ones = [0.0] * len(sizes), sum(sizes) * amount, set(range(len(sizes)))
    while open_ones and left > 1e-9:
        total = sum(weights[i] for i in open_ones)
        for i in open_ones:
            targets[i] += left * weights[i] / total
        left = 0.0
        for i in list(open_ones):
            if targets[i] >= most * sizes[i]:
                left += targets[i] - most * sizes[i]
                targets[i] = most * sizes[i]
                open_ones.discard(i)
    return targets


def test_targets(spark):
    rng = random.Random(1)
    for n in (1, 2, 5, 12):
        sizes = [rng.choice([0, 1, 10, 200, 5000]) for _ in range(n)]
        weights = [(3, 1, 2)[i % 3] for i in range(n)]
        rows = [(f"s{i:02d}" if i < n - 1 else None, s, w) for i, (s, w) in enumerate(zip(sizes, weights))]
        got = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int")).collect()
        got = {r.source: r.target for r in got}
        assert [got[r[0]] for r in rows] == pytest.approx(reshared(sizes, weights, 1.5, 2.0))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), "hot" if i % 3 else f"s{i % 7}") for i in range(6000)]
    rows += [(6000, None, "s1"), (6001, "", None), (6002, "a b", None), (6003, " x y\tz\x1c ", "s2"), (None, "null id", "s1"), (5, "w w", "hot")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as row", "3 as drawn_copy")


def test_taken_words_meet_the_targets(docs):
    rows = taken_words(docs).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= max(120, 0.01 * size)
    assert {r.id: r.size for r in rows}[6003] == 2
    assert sorted(map(str, rows)) == sorted(map(str, taken_words(docs).collect()))


def test_one_very_long_document(spark):
    # The long document is 2,000 of its source's 10,000 words; the others can settle any target.
    rows = [(i, "w " * (2000 if i == 0 else 10), "a") for i in range(801)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        for amount in (0.1, 0.5, 0.9, 1.5):
            found = taken_words(docs, seed=seed, amount=amount).groupBy("target").sum("taken").first()
            assert abs(found[1] - found[0]) <= 50


def test_documents_of_the_mix(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").encode().split())
    want = Counter()
    for r in taken_words(docs).collect():
        want[r.id] += r.taken
    assert +words == +want


def test_shards_share_every_source(docs):
    _, draws = mix_plan(docs, shards=8)
    shards = Counter(r.shard for r in draws.collect())
    assert set(shards) == set(range(8)) and max(shards.values()) - min(shards.values()) <= 3
    hot = Counter(r.shard for r in draws.collect() if r.source == "hot")
    assert len(hot) == 8 and max(hot.values()) < 2 * min(hot.values())


def test_empty_table(docs):
    assert taken_words(docs.limit(0)).count() == 0
    assert mixed_documents(docs.limit(0)).count() == 0
