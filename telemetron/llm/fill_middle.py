"""Fill-in-the-middle documents: a text is cut twice and its parts change places.

A model that reads ``<P>``prefix``<S>``suffix``<M>``middle learns to write what is
missing between two given parts. Cuts are counted in lines or characters, but
texts are stored as UTF-8. :class:`CharacterIndex` converts between characters and
bytes: it lists the multibyte characters only, so text in plain ASCII costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("line", "character")


class CharacterIndex:
    """Where the characters of UTF-8 bytes lie, by exceptions.

    Each character of more than one byte has an entry: its byte, its number as a
    character, and how many bytes more than characters lie up to its end. Between two
    entries bytes and characters advance together.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(excess)))
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte; a byte must be the first of its character."""
        return cuts - self.excess[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character."""
        return cuts + self.excess[np.searchsorted(self.characters, cuts)]


def cut_texts(data: np.ndarray, ends: np.ndarray, picks: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """``(n, cuts, characters)`` for texts that lie one after the other in ``data``.

    ``ends`` holds the byte where each text starts and the last one's end. Two
    numbers of ``picks`` choose the cuts of a text of ``n`` units: each modulo
    ``n + 1``. ``cuts`` are positions in ``data``, the smaller first, and
    ``characters`` the lengths of prefix and middle.
    """
    starts, stops = ends[:-1], ends[1:]
    index = CharacterIndex(data)
    if unit == "line":
        breaks = np.flatnonzero(data == ord("\n"))
        first = np.searchsorted(breaks, starts)
        whole = np.searchsorted(breaks, stops) - first
        last = np.concatenate(([ord("\n")], data))[stops]  # each text's last byte
        n = whole + ((stops > starts) & (last != ord("\n")))
    else:
        n = index.to_characters(stops) - index.to_characters(starts)
    taken = np.sort(picks % (n + 1)[:, None], axis=1)
    if unit == "line":
        after = np.concatenate(([0], breaks + 1))
        # The last line may have no line feed; its end is that of the text.
        inner = after[np.minimum(first[:, None] + taken, len(breaks))]
        cuts = np.where(taken == 0, starts[:, None], np.where(taken > whole[:, None], stops[:, None], inner))
    else:
        cuts = index.to_bytes(index.to_characters(starts)[:, None] + taken)
    return n, cuts, np.diff(index.to_characters(np.column_stack((starts, cuts))), axis=1)


def _numbers(key: Column) -> Column:
    """Four numbers below 2**32 from the SHA-256 of a text."""
    digest = F.sha2(key, 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``n`` counts the text's units: lines with their line feeds, or characters. A
    hash of seed and id decides everything, so a rerun gives the same output:
    ``percent`` of the texts are cut, and of those ``suffix_first`` percent have the
    form ``spm`` (suffix, prefix, middle), the others ``psm``. The rest is ``plain``
    and stays as it is, with null lengths; so do empty texts and texts that hold one
    of the marks themselves, which :func:`restored` couldn't tell apart.

    A null text is an empty one. Rows with a null id are cut as if their id were
    empty, rows with equal ids and texts alike. An empty table gives no rows.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {UNITS}")
    identity = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        _numbers(F.concat(F.lit(f"{seed}:"), identity)).alias("numbers"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text").cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            held = texts.buffers()[2] or pa.py_buffer(b"")
            data = memoryview(held)[int(ends[0]) : int(ends[-1])]
            ends = ends - ends[0]
            numbers = batch.column("numbers").flatten().to_numpy().reshape(-1, 4)
            n, cuts, lengths = cut_texts(np.frombuffer(data, np.uint8), ends, numbers[:, :2], unit)
            forms = np.where(numbers[:, 3] % 100 < suffix_first, "spm", "psm").astype(object)
            forms[(numbers[:, 2] % 100 >= percent) | (ends[1:] == ends[:-1])] = "plain"
            outputs = []
            for i, (start, (a, b), stop) in enumerate(zip(ends.tolist(), cuts.tolist(), ends[1:].tolist(), strict=False)):
                text = bytes(data[start:stop])
                if forms[i] != "plain" and any(m in text for m in marks):
                    forms[i] = "plain"
                if forms[i] == "plain":
                    outputs.append(text)
                    continue
                prefix, middle, suffix = marks[0] + data[start:a], marks[2] + data[a:b], marks[1] + data[b:stop]
                first, second = (suffix, prefix) if forms[i] == "spm" else (prefix, suffix)
                outputs.append(first + second + middle)
            plain = forms == "plain"
            parts = [pa.array(lengths[:, i].astype(np.int64), mask=plain) for i in range(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n.astype(np.int64)), pa.array(forms, pa.string()), *parts,
                 pa.array(outputs, pa.binary())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(arrange, columns).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(output)
    )
