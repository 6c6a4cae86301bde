"""Embedding links against comparing all pairs."""

import numpy as np

from telemetron.llm.neighbours import embedding_components


def plain(rows, least=0.98):
    """Direct links and components of all pairs, by place."""
    def fit(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if fit(v) else None for _, v, _ in rows]
    links = [set() for _ in rows]
    for i, a in enumerate(unit):
        for j in range(i):
            b = unit[j]
            if a is not None and b is not None and len(a) == len(b) and rows[i][2] is not None and rows[i][2] == rows[j][2] and a @ b >= least:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in range(len(rows)):
        seen, queue = {i}, [i]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((rows[i][0], len(links[i]), min(ids, default=None), min(ids, default=None) == rows[i][0]))
    return out


def test_links_and_components(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size, noise in [(1, 0)] * 300 + [(2, 0.02)] * 60 + [(5, 0.035)] * 20 + [(150, 0.03)]:
        centre, label = rng.normal(size=24), int(rng.integers(3))
        rows += [((centre + noise * np.sqrt(24) * rng.normal(size=24)).tolist(), label) for _ in range(size)]
    rows = [(i * 7 % 2003, v, k) for i, (v, k) in enumerate(rows)]
    rows += [(3000 + i, rows[400][1], rows[400][2]) for i in range(70)] + [rows[5], (None, rows[6][1], rows[6][2]), (None, [1.0, 2.0], 1)]
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [1e30, 0.0]]
    rows += [(4000 + i, v, 1) for i, v in enumerate(odd)] + [(5000, [1.0, 0.0], None), (5001, [1.0, 0.0], None), (5002, [1.0, 0.0], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as class", "3 as row")
    got = sorted(map(str, map(tuple, embedding_components(vectors).collect())))
    want = sorted(map(str, plain(rows)))
    assert got == want
    assert embedding_components(vectors.limit(0)).count() == 0


def test_pairs_in_a_large_crowded_label(spark):
    rng = np.random.default_rng(5)
    # Vectors with a usual cosine of 0.8, and a close partner for each of the first 1,000.
    own = rng.normal(size=(40_000, 32))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    vectors = np.sqrt(0.2) * own
    vectors[:, 0] = np.sqrt(0.8)
    step = rng.normal(size=(1000, 32))
    step -= (step * vectors[:1000]).sum(1, keepdims=True) * vectors[:1000]
    partners = vectors[:1000] + 0.19 * step / np.linalg.norm(step, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([vectors, partners]))]
    found = embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    joined = found.where("id >= 40000 and component_id = id - 40000").count()
    assert joined >= 990
