"""A toxicity classifier: a factorization machine over hashed terms.

A text's terms are its words and the words' first five letters, hashed. Each term
has a weight and a short vector; the products of two terms' vectors weigh the pair.
So words that are harmless alone can count together, which weights alone can't do.
Such words are found by a first round of learning over all terms; the model then keeps
them beside the terms that tell the labels apart on their own.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.labelled import labelled_sample

#: Bits of a term's hash.
BITS = 22
#: Terms that the model keeps because their documents differ most in label.
TERMS = 2048
#: Terms with the longest vectors, learned over all terms, whose pairs are tested.
PAIRED = 512
#: A pair's labels must differ from each term's own by more than chance does once in ``e ** CERTAIN`` pairs.
CERTAIN = 18
#: Steps of learning over all terms, and how strongly small factors shrink in them.
SWEEP, SHRINK = 300, 30
#: Labelled texts in one step.
BATCH = 256
FACTORS = 6
STEM = 5
#: Steps of learning, however few the texts are.
STEPS = 2000


def terms(text: str) -> np.ndarray:
    """The distinct hashed terms of a whole text, sorted."""
    words = {word.strip(string.punctuation) for word in set(text.lower().split())} - {""}
    hashed = {crc32(word.encode()) for word in words}
    hashed |= {crc32(b"^" + stem.encode()) for stem in {w[:STEM] for w in words if len(w) > STEM}}
    return np.unique(np.fromiter(hashed, np.int64, len(hashed)) >> (32 - BITS))


class FactorizationMachine:
    """Scores sets of terms; ``chosen`` are the sorted terms that have a weight."""

    def __init__(self, start: float, chosen: np.ndarray):
        rng = np.random.default_rng(0)
        self.start, self.chosen = start, chosen
        self.weights = np.zeros(len(chosen))
        self.factors = rng.normal(0, 0.01, (len(chosen), FACTORS))

    def places(self, found: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.isin(self.chosen, found, assume_unique=True))

    def score(self, found: np.ndarray) -> float:
        at = self.places(found)
        v = self.factors[at]
        total = self.start + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2) - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-total)))


def strongest_in_pairs(rows: list[np.ndarray], target: np.ndarray, start: float) -> tuple[np.ndarray, np.ndarray]:
    """Terms whose pairs tell the labels apart, and their vectors, after some learning over all terms seen three times.

    A term that says nothing alone still gets a long vector if its pairs do. Only the
    terms of one batch are held as a table at a time, so all terms can take part. The
    longest vectors also hold noise, so the labels of their pairs are counted.
    """
    known = np.flatnonzero(np.bincount(np.concatenate(rows), minlength=1 << BITS) >= 3)
    rng, batches, seen = np.random.default_rng(2), [], np.zeros(len(known))
    order = rng.permutation(len(rows))
    for i in range(0, len(order), BATCH):
        at = order[i : i + BATCH]
        found = np.concatenate([rows[j] for j in at])
        row = np.repeat(np.arange(len(at)), [len(rows[j]) for j in at])
        often = np.isin(found, known)
        used, place = np.unique(np.searchsorted(known, found[often]), return_inverse=True)
        seen[used] += 1
        batches.append((target[at], used, row[often], place))
    # Columns: a term's weight, then its vector. Rare terms shrink as much in a pass as others.
    values = np.column_stack((np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS)))).astype(np.float32)
    squares = np.full_like(values, 1e-6)
    shrink = (SHRINK / len(rows) * len(batches) / np.maximum(seen, 1)).astype(np.float32)
    for step in range(SWEEP):
        wanted, used, row, place = batches[step % len(batches)]
        held = np.zeros((len(wanted), len(used)), np.float32)
        held[row, place] = 1
        own = values[used]
        sums = held @ own[:, 1:]
        total = start + held @ (own[:, 0] - 0.5 * (own[:, 1:] ** 2).sum(1)) + 0.5 * (sums**2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - wanted) / len(wanted)
        slopes = held.T @ np.column_stack((error, error[:, None] * sums)).astype(np.float32)
        slopes[:, 1:] -= slopes[:, :1] * own[:, 1:]
        slopes += shrink[used, None] * own
        squares[used] += slopes**2
        values[used] = own - 0.05 * slopes / np.sqrt(squares[used])
    best = np.sort(np.argsort(-(values[:, 1:] ** 2).sum(1), kind="stable")[:PAIRED])
    held = np.array([np.isin(known[best], found, assume_unique=True) for found in rows], np.float32)
    together, ones = held.T @ held, held.T @ (held * target[:, None])
    share = (ones.diagonal() / together.diagonal())[:, None]
    apart = np.abs(ones - share * together)
    certain = apart**2 > 2 * CERTAIN * (share * (1 - share) * together + apart / 3)  # Bernstein's bound
    certain &= certain.T
    best = best[certain.any(axis=1)]
    return known[best], values[best, 1:]


def fit(rows: list[np.ndarray], target: np.ndarray, epochs: int = 20, rate: float = 0.02) -> FactorizationMachine:
    """Learn from the terms of labelled texts. Without both labels every score is the share of ones, or a half."""
    share = (target.sum() + 0.5) / (len(target) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(target)) < 2:
        return FactorizationMachine(start, np.empty(0, np.int64))
    ones = np.bincount(np.concatenate([r for r, t in zip(rows, target, strict=True) if t]), minlength=1 << BITS)
    zeros = np.bincount(np.concatenate([r for r, t in zip(rows, target, strict=True) if not t]), minlength=1 << BITS)
    n1, n0 = target.sum(), len(target) - target.sum()
    pooled = (ones + zeros) / len(target)
    gap = np.abs(ones / n1 - zeros / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0) + 1e-12)
    gap[ones + zeros < 3] = 0
    best = np.argsort(-gap, kind="stable")[:TERMS]
    paired, factors = strongest_in_pairs(rows, target, start)
    model = FactorizationMachine(start, np.union1d(best[gap[best] > 0], paired))
    model.factors[np.searchsorted(model.chosen, paired)] = factors
    held = np.zeros((len(rows), len(model.chosen)), bool)
    for row, found in zip(held, rows, strict=True):
        row[model.places(found)] = True

    rng, decay = np.random.default_rng(1), 1 / len(rows)  # fewer texts say less against small weights
    state = [np.zeros_like(x) for x in (model.weights, model.weights, model.factors, model.factors)]
    start_state, step = np.zeros(2), 0
    for _ in range(max(epochs, STEPS // math.ceil(len(rows) / BATCH))):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            at = order[i : i + BATCH]
            x, step = held[at].astype(float), step + 1
            sums = x @ model.factors
            total = model.start + x @ model.weights + 0.5 * (sums**2 - x @ model.factors**2).sum(1)
            error = (1 / (1 + np.exp(-total)) - target[at]) / len(at)
            slope = x.T @ error
            slopes = x.T @ (error[:, None] * sums) - slope[:, None] * model.factors
            for value, grad, first, second in (
                (model.weights, slope + decay * model.weights, state[0], state[1]),
                (model.factors, slopes + decay * model.factors, state[2], state[3]),
            ):
                first += 0.1 * (grad - first)
                second += 0.001 * (grad**2 - second)
                value -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            start_state += (0.1, 0.001) * (np.array([error.sum(), error.sum() ** 2]) - start_state)
            model.start -= rate * start_state[0] / (1 - 0.9**step) / (np.sqrt(start_state[1] / (1 - 0.999**step)) + 1e-8)
    return model


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Callable[[Column], Column] = lambda _: F.lit(True),
    label: str = "toxic",
    sample: int = 12_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, score)`` for every document: how likely its whole text has label 1.

    The model is fitted to ``sample`` labelled documents at most, among those whose
    id column satisfies ``learn``; only the text's terms are inputs. Null and empty
    texts have no terms and get the score of one without signs. Without labels every
    score is a half. Rows that repeat an id are scored one by one; an empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).alias("id"), text)

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.array([terms(t.as_py()).astype(np.int32) for t in batch.column(2)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], names=["id", "target", "terms"])

    chosen = labelled_sample(rows, labels, label, learn, sample, "id", id_col).select("its_id", "target", "text")
    kind = chosen.schema["its_id"].dataType.simpleString()
    known = chosen.mapInArrow(terms_of, f"id {kind}, target int, terms array<int>").toArrow()
    known = known.sort_by("id").combine_chunks()
    model = fit([np.asarray(t.values) for t in known["terms"]], known["target"].to_numpy().astype(float))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(terms(t.as_py())) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "score"])

    return rows.mapInArrow(scores, f"id {rows.schema['id'].dataType.simpleString()}, score double")
