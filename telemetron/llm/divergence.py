"""How far the sources of a language differ in the terms they use.

Each source's smoothed term frequencies form a column over the language's
vocabulary. The vocabulary is ordered so that terms with equal counts lie together,
and a column is stored as runs of equal frequency. Two columns are compared where
their runs begin: between two such places both are constant, so the difference
there is multiplied by the number of terms.

Frequencies are whole numbers of billionths, so sums are exact in any order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

UNIT = 1_000_000_000
#: Added to every count before frequencies are taken.
SMOOTHING = 5
#: Distinct terms that a task holds while it counts.
HELD_TERMS = 400_000
#: Terms in a block of the vocabulary, and sources whose columns meet in one task.
BLOCK, TILE = 16_384, 128
#: The largest sources of a language; the vocabulary is ordered by their counts.
LEADING = 4

#: Bytes of terms in lower case, blanks for all others. A term is a run of ASCII letters
#: and characters beyond ASCII, whose bytes are 128 or more.
_TERM_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)`` for documents of ``(lang, source, text)``.

    Tasks count on their own and pass counts on when they hold too many terms, so
    a term of a source may come in several rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> pa.RecordBatch:
            keys = [(*group, term) for group, terms in uses.items() for term in terms]
            langs, sources, terms = zip(*keys, strict=True) if keys else ((), (), ())
            totals = [[n for c in counts.values() for n in c.values()] for counts in (uses, documents)]
            uses.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()),
                 *(pa.array(t, pa.int64()) for t in totals)],
                names=["lang", "source", "term", "n", "documents"],
            )

        held = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), texts, strict=True):
                terms = text.as_py().translate(_TERM_BYTES).split()
                counts = uses[lang, source]
                held -= len(counts)
                counts.update(terms)
                held += len(counts)
                # Both counters meet new terms in the same order.
                documents[lang, source].update(dict.fromkeys(terms).keys())
                if held > HELD_TERMS:
                    yield passed_on()
                    held = 0
        yield passed_on()

    counted = docs.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    return counted.withColumn("term", F.col("term").cast("string"))


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency of a term with ``n`` of ``total`` uses among ``terms`` terms, in billionths."""
    above = F.lit(UNIT).cast("decimal(10, 0)") * (n + SMOOTHING).cast("decimal(20, 0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20, 0)")) + 1


def placed_terms(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, term, place)``: the vocabulary of each language, numbered from 0.

    Terms with about equal totals come together, and among them those with equal
    counts in the ``LEADING`` largest sources. Each such range of totals is numbered
    on its own and moved behind the ranges before it.
    """
    largest = Window.partitionBy("lang").orderBy(F.desc("documents"), "source")
    leading = groups.withColumn("lead", F.row_number().over(largest)).where(F.col("lead") <= LEADING)
    counts = [F.max(F.when(F.col("lead") == i + 1, F.col("n"))).alias(f"lead{i}") for i in range(LEADING)]
    terms = cells.join(leading.select("lang", "source", "lead"), ["lang", "source"], "left")
    terms = terms.groupBy("lang", "term").agg(F.sum("n").alias("total"), *counts)
    terms = terms.withColumn("range", F.floor(8 * F.log2("total")).cast("int"))
    before = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = terms.groupBy("lang", "range").agg(F.count("*").alias("terms"))
    ranges = ranges.select("lang", "range", F.coalesce(F.sum("terms").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("lang", "range").orderBy(*[f"lead{i}" for i in range(LEADING)], "total", "term")
    numbered = terms.withColumn("place", F.row_number().over(within) - 1).join(ranges, ["lang", "range"])
    return numbered.select("lang", "term", (F.col("first") + F.col("place")).alias("place"))


def run_starts(at: np.ndarray, values: np.ndarray, rest: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of a column begin and their values; places that aren't in ``at`` hold ``rest``."""
    column = np.full(max(size, 1), rest, np.int64)
    column[at] = values
    starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
    return starts, column[starts]


def distance(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of absolute differences of two columns of ``size`` places, each as ``(starts, values)``."""
    starts = np.union1d(one[0], other[0])
    lengths = np.diff(np.append(starts, size))
    a, b = (values[np.searchsorted(begins, starts, "right") - 1] for begins, values in (one, other))
    return int(np.abs(a - b) @ lengths)


def encoded_columns(cells: DataFrame, places: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(lang, block, size, source, starts, values)``: every source's runs in every block of its vocabulary."""
    last = F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / BLOCK)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    every = sizes.select("lang", "source", "terms", frequency(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))).alias("rest"), blocks)
    size = F.least(F.col("terms") - F.col("block") * BLOCK, F.lit(BLOCK)).alias("size")
    block, at = F.floor(F.col("place") / BLOCK).alias("block"), (F.col("place") % BLOCK).cast("int").alias("at")
    used = cells.join(places, ["lang", "term"]).select("lang", "source", block, F.struct(at, "p").alias("cell"))
    used = used.groupBy("lang", "source", "block").agg(F.collect_list("cell").alias("cells"))
    rows = every.join(used, ["lang", "source", "block"], "left").select(
        "lang", "block", size, "source", "rest",
        *[F.coalesce(F.col(f"cells.{c}"), F.array().cast(f"array<{t}>")).alias(c) for c, t in (("at", "int"), ("p", "long"))],
    )

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = [run_starts(*r) for r in zip(*(frame[c] for c in ("at", "p", "rest", "size")), strict=True)]
            frame["starts"], frame["values"] = [r[0] for r in runs], [r[1] for r in runs]
            yield frame[["lang", "block", "size", "source", "starts", "values"]]

    return rows.mapInPandas(encode, "lang string, block long, size long, source string, starts array<long>, values array<long>")


def pair_distances(columns: DataFrame, sources: int) -> DataFrame:
    """``(lang, one, other, value)`` for each two sources of a language, ``one`` before ``other``.

    Sources are dealt to tiles of about ``TILE``, and each two tiles of a block meet in
    a task of their own, so memory stays bounded for any number of sources.
    """
    tiles = -(-sources // TILE)
    own = F.pmod(F.xxhash64("source"), F.lit(tiles)).cast("int")
    dealt = columns.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    dealt = dealt.withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met")).drop("met")

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        lang, _, low, high = key
        frame = frame.sort_values("source")
        runs = list(zip(frame["starts"], frame["values"], strict=True))
        names, own, size = frame["source"].tolist(), frame["own"].tolist(), int(frame["size"].iloc[0])
        found = [
            (lang, names[i], names[j], distance(runs[i], runs[j], size))
            for i in range(len(runs))
            for j in range(i + 1, len(runs))
            if low == high or own[i] != own[j]
        ]
        return pd.DataFrame(found, columns=["lang", "one", "other", "value"])

    pairs = dealt.groupBy("lang", "block", "low", "high").applyInPandas(compare, "lang string, one string, other string, value long")
    return pairs.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least: int = 30,
    top: int = 50,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the rest of its language.

    Part ``pair`` has the summed difference to every other source of the language,
    part ``term`` the ``top`` terms that the source uses more than the language as a
    whole, with the surplus. Values are billionths; ranks go from 1 for each source
    and part, ties by the item's bytes. Terms are runs of letters in lower case that at
    least ``least`` documents of the language hold; differences count over all of them.

    Null languages, sources and texts are empty ones. A source without a term still
    has its pairs, and all pairs of a language without any such term have the value
    0. Rows count as documents one by one, also where they repeat an id. An empty
    table gives no rows.
    """
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in names.items()])
    groups = checkpoint_frame(rows.groupBy("lang", "source").agg(F.count("*").alias("documents")), "sources")
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by term serves the counts of a source and those of its language.
    cells = term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source")
    cells = cells.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("documents").over(of_term).alias("held_by")
    )
    cells = checkpoint_frame(cells.where(F.col("held_by") >= least).drop("held_by"), "term-counts")
    places = checkpoint_frame(placed_terms(cells, groups), "vocabulary")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = places.groupBy("lang").agg(F.count("*").alias("terms")).join(
        totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang"
    )
    sizes = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sizes = checkpoint_frame(sizes.drop("documents"), "sizes")
    cells = cells.join(sizes, ["lang", "source"]).withColumn("p", frequency(F.col("n"), F.col("total"), F.col("terms")))

    most = sizes.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    pairs = pair_distances(encoded_columns(cells.select("lang", "source", "term", "p"), places, sizes), most)
    sides = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                              F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", sides.alias("side"), "value").select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")
    surplus = F.col("p") - frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), surplus.alias("value")).where("value > 0")
    # Spark cuts each task's rows to the first ranks before they are shuffled.
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
