"""Long passages that occur more than once, by run-length indexes over small parts of a corpus.

Every window of ``length`` bytes belongs to the smallest hash of the short byte
strings in it, its anchor. Equal windows have equal anchors, so windows can be
compared anchor by anchor. Neighbouring windows with one anchor form a segment.
Segments with equal content are repeated as a whole. Only where an anchor has
different segments is one copy of each indexed, which keeps the indexed text small
however often a passage occurs.

An index sorts the suffixes of its text and reads the byte before each: the
Burrows-Wheeler transform, in runs. A passage's match with its neighbour in that
order gets one byte shorter with each step along the text, except where a run ends.
So the matches at the ends of runs, followed along the text, cover every byte
that a long match covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

LENGTH = 200
#: Bytes of the strings whose hashes are anchors; a power of two.
GRAM = 32
#: Bytes that are indexed together; segments of one anchor always are.
INDEXED = 1 << 20
#: Different segments of one anchor in one index; of more, parts are compared in pairs.
CROWD = 4096
#: Bytes compared word by word; longer matches are measured by distance.
NEAR = 4096
#: Ends each text in an index; UTF-8 has no such byte.
END = 255


def _padded(data: np.ndarray, gap: int) -> np.ndarray:
    return np.concatenate((data, np.full(gap, END, data.dtype)))


def segments(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(anchor, first window, windows, inside)`` of each segment of a text.

    Only where ``inside`` is true can two windows of the segment be equal. Then the
    text has a period there, and the anchor's string starts both at the start of a
    window and, elsewhere, at the last place where a window holds it.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < gram:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least, size, wide = hashes, 1, length - gram + 1
    strings = hashes
    while size * 2 <= wide:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < wide:
        least = np.minimum(least[: len(least) - (wide - size)], least[wide - size :])
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    at = np.arange(len(least))
    early = np.minimum.reduceat(np.where(strings[: len(least)] == least, at, len(data)), first)
    late = np.maximum.reduceat(np.where(strings[wide - 1 :] == least, at + wide - 1, -1), first)
    inside = (early < len(data)) & (late >= 0) & (early != late)
    return least[first].view(np.int64), first, np.diff(first, append=len(least)), inside


def repeated_bytes(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """``(text, start, stop)``: matches of ``length`` bytes or more that cover all bytes such matches cover."""
    longest = max(map(len, texts), default=0)
    if longest < length:
        return []
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    n = len(data)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    wide = _padded(data, 8)
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | wide[i : n + i]
    order = np.argsort(words)
    ordered = words[order]
    # A suffix's rank is the first place of all that are equal to it so far.
    changes = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    known, bits = 8, n.bit_length()
    several = 64 // bits  # ranks that fit in one key
    rank = np.empty(n + longest * several + 8, np.uint64)
    rank[n:] = 0
    while known <= longest:  # sort what is still equal by several times as many bytes
        first = np.maximum.accumulate(np.where(changes, np.arange(n), 0))
        rank[order] = first + 1
        alone = changes & np.concatenate((changes[1:], [True]))
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        suffix = order[tied]
        keys = rank[suffix]
        for i in range(1, several):
            keys = keys << np.uint64(bits) | rank[suffix + i * known]
        again = np.argsort(keys)
        order[tied], keys = suffix[again], keys[again]
        changes[tied[1:]] |= keys[1:] != keys[:-1]
        known *= several
    before = data[order - 1]
    run_ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == END))
    left, right = order[run_ends], order[run_ends + 1]
    stop = np.searchsorted(ends, np.stack((left, right)))
    room = np.minimum(ends[stop[0]] - left, ends[stop[1]] - right)
    open_ones = np.flatnonzero(room >= length)
    match = np.zeros(len(left), np.int64)
    while len(open_ones):
        a, b = left[open_ones] + match[open_ones], right[open_ones] + match[open_ones]
        differs = words[np.minimum(a, n - 1)] ^ words[np.minimum(b, n - 1)]
        same = differs == 0
        match[open_ones] += np.where(same, 8, 0)
        done = open_ones[~same]
        match[done] += _equal_bytes(differs[~same])
        open_ones = open_ones[same]
        open_ones = open_ones[match[open_ones] < room[open_ones]]
        if len(open_ones) and match[open_ones[0]] >= NEAR:
            match[open_ones] = _far_matches(data, left[open_ones], right[open_ones])
            break
    match = np.minimum(match, room)
    long = match >= length
    base = np.concatenate(([0], ends[:-1] + 1))
    found = []
    for place, text in ((left, stop[0]), (right, stop[1])):
        start = place[long] - base[text[long]]
        found += zip(text[long].tolist(), start.tolist(), (start + match[long]).tolist(), strict=True)
    return found


def _far_matches(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How far the bytes at ``left`` and ``right`` are equal, at least up to the end of a text.

    Long matches lie in few distances from each other: those between copies, and the
    periods of repetitive texts. One look over the bytes settles all pairs of a distance.
    """
    low, apart = np.minimum(left, right), np.abs(left - right)
    order = np.argsort(apart, kind="stable")
    match = np.empty(len(left), np.int64)
    for at in np.split(order, np.flatnonzero(np.diff(apart[order])) + 1):
        distance, start = apart[at[0]], low[at].min()
        differs = np.flatnonzero(data[start : len(data) - distance] != data[start + distance :]) + start
        differs = np.append(differs, len(data) - distance)
        match[at] = differs[np.searchsorted(differs, low[at])] - low[at]
    return match


def _equal_bytes(differs: np.ndarray) -> np.ndarray:
    """How many leading bytes of eight are equal, from the words' exclusive or."""
    return (differs.astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch put together."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD, indexed: int = INDEXED) -> DataFrame:
    """``(id, mark, spans)`` for the rows of ``(id, mark, text)`` with repeated passages; spans may overlap."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).cast(pa.binary())):
                data = text.as_buffer().to_pybytes()
                anchor, first, windows, inside = segments(np.frombuffer(data, np.uint8), length, gram)
                content = [
                    xxhash.xxh3_64_intdigest(data[a : a + n + length - 1])
                    for a, n in zip(first.tolist(), windows.tolist(), strict=True)
                ]
                row = pa.array([i] * len(anchor), pa.int32())
                columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(anchor)]
                columns += [pa.array(np.array(content, np.uint64).view(np.int64))]
                columns += [pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))]
                columns += [pa.array(inside.astype(bool))]
                names = ["id", "mark", "anchor", "content", "first", "windows", "inside"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = f"id {kind}, mark long, anchor long, content long, first int, windows int, inside boolean"
    pieces = docs.mapInArrow(cut, kinds)
    pieces = checkpoint_frame(pieces, "segments")
    place = F.struct("id", "mark", "first", "windows")
    contents = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(place).alias("place"), F.max("inside").alias("inside")
    )
    contents = checkpoint_frame(contents, "contents")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.max("inside").alias("inside"))
    anchors = checkpoint_frame(anchors.where("contents > 1 or inside"), "anchors")

    slots = F.ceil(F.col("contents") / F.lit(crowd)).cast("int")
    own = F.pmod("content", F.col("slots")).cast("int")
    chosen = contents.join(anchors, "anchor").withColumn("slots", slots).withColumn("own", own)
    wanted = F.struct("anchor", "content", "slots", "own", "place.first", "place.windows")
    wanted = chosen.groupBy("place.id", "place.mark").agg(F.collect_list(wanted).alias("wanted"))
    wanted = checkpoint_frame(wanted.select(F.col("id").alias("its_id"), F.col("mark").alias("its_mark"), "wanted"), "wanted")
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))
    texts = docs.join(wanted, same).select(F.encode("text", "utf-8").alias("data"), F.explode("wanted").alias("w")).select("data", "w.*")
    part = F.expr(f"substring(data, first + 1, windows + {length - 1})").alias("part")
    other = F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other")
    texts = texts.select("anchor", "content", "own", part, other)
    block = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    texts = texts.select(block, "anchor", "content", "part").repartition("block").sortWithinPartitions("block")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= indexed and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield found(held)

    def found(held: list[tuple]) -> pa.RecordBatch:
        held = list({row[1:3]: row for row in held}.values())
        spans: dict[int, list] = {}
        for text, start, stop in repeated_bytes([row[3] for row in held], length):
            spans.setdefault(text, []).append((start, stop))
        rows = [(*held[text][1:3], start, stop) for text, own in spans.items() for start, stop in merged(own)]
        names = ["anchor", "content", "start", "stop"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    partly = texts.mapInArrow(index, "anchor long, content long, start int, stop int")
    wholly = contents.where("copies > 1").select(
        "anchor", "content", F.lit(0).alias("start"), (F.col("place.windows") + length - 1).alias("stop")
    )
    spans = checkpoint_frame(partly.union(wholly), "matches")
    spans = spans.select(F.col("anchor").alias("its_anchor"), F.col("content").alias("its_content"), "start", "stop")
    matched = pieces.join(spans, (F.col("anchor") == F.col("its_anchor")) & (F.col("content") == F.col("its_content")))
    span = F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop"))
    return matched.groupBy("id", "mark").agg(F.collect_list(span).alias("spans"))


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    **sizes: int,
) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every row: its text without repeated passages.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it also
    starts anywhere else, in this or another row; ``spans`` are the maximal runs of
    such bytes and ``kept`` the bytes that are left. Null texts are empty. Rows that
    repeat an id and its text repeat each other. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    found = checkpoint_frame(repeated_spans(rows, length, **sizes), "repeats")
    found = found.select(F.col("id").alias("its_id"), F.col("mark").alias("its_mark"), "spans")
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))
    joined = rows.join(found, same, "left").select("id", "text", "spans")
    kind = joined.schema["id"].dataType.simpleString()

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, rest = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                own = merged([(s["start"], s["stop"]) for s in spans.as_py() or []])
                cuts = [0, *(x for span in own for x in span), len(data)]
                sizes.append(len(data))
                runs.append([{"start": a, "stop": b} for a, b in own])
                rest.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, span), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(left, f"id {kind}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
