"""A quality classifier: a generalised additive model with pairwise interactions.

Measures of a text's form are cut into bins. Boosting goes round the measures and
adds a shallow tree on one of them at a time, so all trees of a measure add up to
one table of a value for each bin. Pairs of measures that still explain errors
then get two-way tables in the same way. A score is a sum of looked-up values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.labelled import labelled_sample
from telemetron.session import checkpoint_frame

MEASURES = (
    "log_bytes", "log_words", "word_length", "longest_word", "distinct_words", "top_word", "repeated_words",
    "distinct_lines", "words_per_line", "upper", "digits", "white_space", "not_ascii", "exclamations", "stops",
    "commas", "symbols", "sentence_length",
)
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[]^_`{|}~\\", np.uint8)


def measures(text: bytes) -> list[float]:
    """The measures of a whole text; an empty one has zeros throughout."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    size, n = len(text), len(words)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    stops = int(letters[[33, 46, 63]].sum())
    return [
        np.log1p(size),
        np.log1p(n),
        (size - letters[32]) / n,
        max(map(len, counts)),
        # Long texts repeat more words; the power takes that out.
        len(counts) / n**0.8,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
        letters[65:91].sum() / size,
        letters[48:58].sum() / size,
        (letters[9:14].sum() + letters[32]) / size,
        letters[128:].sum() / size,
        letters[33] / n,
        stops / n,
        letters[44] / n,
        letters[SYMBOLS].sum() / size,
        n / (stops + 1),
    ]


@dataclass
class AdditiveModel:
    """Edges of each measure's bins, a table for each measure and one for each pair."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T, strict=True)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of measures."""
        total = np.full(len(values), self.start)
        if self.tables:
            bins = self.bins(values)
            for table, b in zip(self.tables, bins, strict=True):
                total += table[b]
            for i, j, table in self.pairs:
                total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _split(slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what that gains; 0 if nothing."""
    g, h = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_h = slope.sum() - g, weight.sum() - h
    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    gain = np.where((h > 1) & (rest_h > 1), gain, 0)
    best = int(np.argmax(gain)) if len(gain) else 0
    return (best + 1, float(gain[best])) if len(gain) and gain[best] > 1e-9 else (0, 0.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree on one row of bins, as a value for each bin."""
    cut = _split(slope, weight)[0] if depth else 0
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts rows first and then each side's columns, as a table, and what it gains."""
    best, gained = np.zeros_like(slope), 0.0
    cut, _ = _split(slope.sum(1), weight.sum(1))
    for rows in ([slice(0, cut), slice(cut, None)] if cut else [slice(None)]):
        g, h = slope[rows].sum(0), weight[rows].sum(0)
        gained += _split(g, h)[1]
        best[rows] = _tree(g, h, 1)
    return best, gained


def fit(values: np.ndarray, target: np.ndarray, bins: int = 32, rounds: int = 250, pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Boost tables for ``target`` (0 or 1). Without both labels every score is the share of ones, or a half."""
    share = (target.sum() + 0.5) / (len(target) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(target)) < 2:
        return model
    model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned, total = model.bins(values), np.full(len(target), model.start)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return target - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(binned, model.tables, strict=True):
            slope, weight = gradients()
            step = rate * _tree(np.bincount(b, slope, len(table)), np.bincount(b, weight, len(table)), 2)
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = binned[i] * shape[1] + binned[j]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in gradients())

    every = combinations(range(values.shape[1]), 2)
    chosen = sorted(every, key=lambda p: -_pair_tree(*grid(*p))[1])[:pairs]
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for i, j in chosen]
    for _ in range(rounds // 2):
        for i, j, table in model.pairs:
            step = rate * _pair_tree(*grid(i, j))[0]
            table += step
            total += step[binned[i], binned[j]]
    return model


def measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, measures)`` of every whole text; null counts as empty."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text.as_buffer().to_pybytes()) for text in batch.column(1).cast(pa.binary())]
            lists = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "measures"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(rows_of, f"id {rows.schema['id'].dataType.simpleString()}, measures array<double>")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Callable[[Column], Column] = lambda _: F.lit(True),
    label: str = "quality",
    sample: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, score)`` for every document: how likely its whole text has label 1.

    The model is fitted to ``sample`` labelled documents at most, among those whose
    id column satisfies ``learn``; nothing but the text's measures is an input. Null and empty
    texts are scored like any other. Without labels every score is a half. Rows that
    repeat an id are scored one by one; an empty table gives no rows.
    """
    found = checkpoint_frame(measured(docs, id_col, text_col), "measures")
    chosen = labelled_sample(found, labels, label, learn, sample, "id", id_col)
    rows = chosen.select("measures", "target").orderBy("its_id", "measures").toPandas()
    values = np.stack(rows["measures"]) if len(rows) else np.empty((0, len(MEASURES)))
    model = fit(values, rows["target"].to_numpy(float))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], names=["id", "score"])

    return found.mapInArrow(scores, f"id {found.schema['id'].dataType.simpleString()}, score double")
