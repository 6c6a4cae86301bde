"""Near-duplicates by SimHash fingerprints, with candidates from chains of segments.

Two 64-bit fingerprints that differ in at most ``distance`` bits are cut into
``distance + 1`` segments arranged in a ring. Then some segment starts a chain in
which the first segment is equal, the first two differ in one bit at most, the
first three in two at most, and so on: otherwise the differences would add up to
more than ``distance``. Candidates are pairs that satisfy the first two steps of
such a chain, which is an equality on the first segment and on one half of the
second. The longer chain is tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.components import connected_components, local_forest
from telemetron.session import checkpoint_frame

#: Shingles whose bits are counted at once.
BLOCK = 65536
#: Fingerprints of one candidate key that a task compares with each other; more
#: are cut into slots and compared slot by slot in separate tasks.
CROWD = 4096


def simhash(text: bytes, shingle: int) -> int:
    """Bit ``i`` is set if it is set in over half of the shingles' XXH64 values (seed 42).

    Upper-case ASCII letters count as lower case; words end at ASCII white space.
    A text shorter than a shingle is one shingle, a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        values = [digest(line[a:b], 42) for a, b in zip(starts[i : i + BLOCK], stops[i : i + BLOCK], strict=True)]
        bits = np.unpackbits(np.array(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, print)``: the SimHash of every whole text as a signed long; a null text is an empty one."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_buffer().to_pybytes(), shingle) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["id", "print"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of each segment; widths differ by one at most."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _bits(first: int, width: int) -> Column:
    mask = (1 << width) - 1
    return F.shiftrightunsigned("print", first).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _keys(distance: int) -> Column:
    """The candidate keys of a fingerprint: a segment and one half of the segment after it."""
    segments, keys = _segments(distance), []
    for i, (first, width) in enumerate(segments):
        after, length = segments[(i + 1) % len(segments)]
        halves = [(after, length // 2), (after + length // 2, length - length // 2)]
        # With one segment nothing may differ; its equality says it all.
        for j, (start, size) in enumerate(halves if distance else [(0, 0)]):
            number = F.lit(2 * i + j).cast("int").alias("part")
            keys.append(F.struct(number, _bits(first, width).alias("segment"), _bits(start, size).alias("half")))
    return F.array(*keys)


def _chained(differing: np.ndarray, part: np.ndarray, distance: int) -> np.ndarray:
    """Which differences stay within the budget of every chain length from the key's segment on."""
    segments = _segments(distance)
    masks = np.array([((1 << width) - 1) << first for first, width in segments], np.uint64)
    spent = np.zeros(len(differing), np.int64)
    fits = np.ones(len(differing), bool)
    for step in range(len(segments)):
        segment = (part // 2 + step) % len(segments)
        spent += np.bitwise_count(differing & masks[segment])
        fits &= spent <= step
    return fits


def linked_fingerprints(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``print`` whose components are those of all close pairs.

    Within each candidate key every close pair is found, but only links from each
    fingerprint to the smallest one that it reaches there are returned, so a group
    of ``n`` close fingerprints gives fewer than ``n`` rows for each key.
    """
    keyed = prints.select("print", F.explode(_keys(distance)).alias("key")).select("print", "key.*")
    key = ["part", "segment", "half"]
    slots = F.ceil(F.col("n") / F.lit(crowd)).cast("int")
    crowded = keyed.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    crowded = checkpoint_frame(crowded.select(*key, slots.alias("slots")), "crowded")
    keyed = keyed.join(crowded, key, "left").withColumn("slots", F.coalesce("slots", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("slots")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    keyed = keyed.select("print", *key, own.alias("own"), other.alias("other"))
    keyed = keyed.select("print", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    block = [*key, "low", "high"]
    # The hash only serves to tell neighbouring blocks of a sorted partition apart.
    keyed = keyed.withColumn("block", F.xxhash64(*block)).repartition(*block).sortWithinPartitions("block", *block, "print")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            now = [np.concatenate((old, batch.column(i).to_numpy())) for i, old in enumerate(rest)]
            if not len(now[0]):
                continue
            cut = np.searchsorted(now[1], now[1][-1])  # the last block may go on in the next batch
            rest = [x[cut:] for x in now]
            yield _links_of([x[:cut] for x in now], distance)
        yield _links_of(rest, distance)

    return keyed.select("print", "block", F.col("part").cast("long")).mapInArrow(links, "a long, b long").distinct()


def _links_of(columns: list[np.ndarray], distance: int) -> pa.RecordBatch:
    """Compares each fingerprint with the later ones of its block, one place further away at each step."""
    prints, block, part = columns
    values, lefts, rights = prints.view(np.uint64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    left, step, held = np.arange(len(prints)), 0, 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        left = left[block[left] == block[left + step]]
        close = left[_chained(values[left] ^ values[left + step], part[left], distance)]
        lefts.append(close)
        rights.append(close + step)
        held += len(close)
        if held > 1 << 20:  # keep only what says which ones hang together
            root = local_forest(len(prints), np.concatenate(lefts), np.concatenate(rights))
            lefts = [np.flatnonzero(root != np.arange(len(root)))]
            rights = [root[lefts[0]]]
            held = 0
    root = local_forest(len(prints), np.concatenate(lefts), np.concatenate(rights))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[root[moved]]), pa.array(prints[moved])], names=["a", "b"])


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
    crowd: int = CROWD,
) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``distance`` bits.

    Returns one row per input row: ``id, print`` (the fingerprint as a signed
    long) and ``component_id``, the smallest id that can be reached over links.
    Texts are compared whole; null texts count as empty, and texts without words
    share the fingerprint zero. Rows with equal fingerprints are always linked.
    ``component_id`` is null only if all ids of a component are. An empty table
    gives no rows.
    """
    printed = checkpoint_frame(fingerprints(docs, id_col, text_col, shingle), "simhash")
    smallest = checkpoint_frame(printed.groupBy("print").agg(F.min("id").alias("id")), "prints")
    found = connected_components(linked_fingerprints(smallest, distance, crowd))
    joined = smallest.join(found.withColumnRenamed("node", "print"), "print", "left")
    joined = joined.withColumn("component", F.coalesce("component", "print"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    least = checkpoint_frame(least, "components")
    classes = joined.join(least, "component").select(F.col("print").alias("its_print"), "component_id")
    classes = checkpoint_frame(classes, "classes")
    return printed.join(classes, F.col("print") == F.col("its_print")).select("id", "print", "component_id")
