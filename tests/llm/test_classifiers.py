"""Both classifiers on texts they haven't seen, and on odd rows. The insults are made up for the test."""

import random

import numpy as np
import pytest

from telemetron.llm import quality, toxicity
from telemetron.llm.quality import fit, score_quality
from telemetron.llm.toxicity import score_toxicity


def test_lookup_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(6000, 4))
    target = ((values[:, 0] > 0) ^ (values[:, 1] > 0)).astype(float)
    model = fit(values[:4000], target[:4000])
    assert ((model.score(values[4000:]) > 0.5) == target[4000:]).mean() > 0.95


def test_factors_learn_pairs_of_terms():
    """Neither term tells anything alone."""
    rng = np.random.default_rng(0)
    rows, target = [], []
    for _ in range(4000):
        a, b = rng.integers(2, size=2)
        rows.append(np.array(sorted({5: a, 9: b, 20: 1}.items()))[:, 0][[bool(a), bool(b), True]])
        target.append(float(a == b))
    target = np.array(target)
    model = toxicity.fit(rows[:3000], target[:3000], epochs=80)
    right = [(model.score(r) > 0.5) == t for r, t in zip(rows[3000:], target[3000:])]
    assert np.mean(right) > 0.95


def test_a_pair_that_is_harmless_alone_is_learned_among_many_terms():
    rng = np.random.default_rng(0)
    rows, target = [], []
    for _ in range(4000):
        a, b = rng.integers(2, size=2)
        others = 100 + rng.integers(10_000, size=30)
        rows.append(np.unique(np.concatenate((others, [5] * a, [9] * b)).astype(np.int64)))
        target.append(float(a == b))
    target = np.array(target)
    model = toxicity.fit(rows[:3000], target[:3000])
    right = [(model.score(r) > 0.5) == t for r, t in zip(rows[3000:], target[3000:], strict=True)]
    assert np.mean(right) > 0.9


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    model = toxicity.FactorizationMachine(-0.5, np.arange(0, 40, 2))
    model.weights, model.factors = rng.normal(size=20), rng.normal(size=(20, 3)) / 3
    for found in (np.arange(5, 17), np.array([1, 3]), np.empty(0, np.int64)):
        at = [t // 2 for t in found if t % 2 == 0]
        total = -0.5 + sum(model.weights[i] for i in at)
        total += sum(model.factors[i] @ model.factors[j] for i in at for j in at if i < j)
        assert np.isclose(model.score(found), 1 / (1 + np.exp(-total)))


def documents(spark, bad):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(rng.randint(5, 200))]
        label = rng.random() < 0.3
        if label:
            words = bad(words, rng)
        rows.append((i, " ".join(words)))
        labels.append((i, int(label), int(label)))
    rows += [(700, None), (701, ""), (None, "null id"), (5, rows[5][1])]
    labels += [(702, 1, 1), (None, 1, 0), (703, None, None), (5, labels[5][1], labels[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as target", "3 as measures", "4 as its_id")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: q for i, q, _ in labels[:600]}


def insulted(words, rng):
    return words[: len(words) // 2] + [rng.choice(["blorg", "zwackling", "zwacker"])] + words[len(words) // 2 :]


def repeated(words, rng):
    return [words[0]] * len(words)


@pytest.mark.parametrize(("score", "bad"), [(score_quality, repeated), (score_toxicity, insulted)])
def test_held_out_documents(spark, score, bad):
    docs, labels, truth = documents(spark, bad)
    rows = score(docs, labels, lambda i: i % 3 != 1).collect()
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    held_out = [(r.score > 0.5) == truth[r.id] for r in rows if r.id is not None and r.id < 600 and r.id % 3 == 1]
    assert np.mean(held_out) > 0.95
    assert [r.score for r in score(docs, labels.limit(0)).limit(3).collect()] == [0.5] * 3
    assert score(docs.limit(0), labels).count() == 0


def test_measures_of_odd_texts():
    for text in (b"", b" \n", b"x", b"\0", "é".encode()):
        found = quality.measures(text)
        assert len(found) == len(quality.MEASURES) and np.isfinite(found).all()
