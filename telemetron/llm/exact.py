"""Exact duplicates by polynomial fingerprints that compose over chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

#: Bytes that are hashed at once. A sum of so many products of a byte and a
#: remainder stays below 2**53, so double precision holds it exactly.
CHUNK = 4096
#: Two primes below 2**31 and a base for each: together 62 bits.
MODULI = (2147483647, 2147483629)
BASES = (1103515245, 1442695041)
#: Characters compared at a time when texts with equal fingerprints are checked.
COMPARED = 65536


def combine(left: tuple, right: tuple, moduli: tuple = MODULI, bases: tuple = BASES) -> tuple:
    """The fingerprint of two byte strings put together, from ``(length, *remainders)`` of each."""
    shifted = (
        (a * pow(base, right[0], m) + b) % m
        for a, b, m, base in zip(left[1:], right[1:], moduli, bases, strict=True)
    )
    return (left[0] + right[0], *shifted)


def fingerprint(data: bytes, moduli: tuple = MODULI, bases: tuple = BASES) -> tuple:
    """``(length, *remainders)``: all chunks are hashed at once, then combined by shifting."""
    powers = _powers(moduli, bases)
    padded = np.zeros(-(-max(len(data), 1) // CHUNK) * CHUNK)
    padded[len(padded) - len(data) :] = np.frombuffer(data, np.uint8)  # zeros in front add nothing
    hashes = padded.reshape(-1, CHUNK) @ powers
    whole = [0] * len(moduli)
    for chunk in hashes.tolist():
        for i, m in enumerate(moduli):
            whole[i] = (whole[i] * pow(bases[i], CHUNK, m) + int(chunk[i])) % m
    return (len(data), *whole)


_TABLES: dict[tuple, np.ndarray] = {}


def _powers(moduli: tuple, bases: tuple) -> np.ndarray:
    if (moduli, bases) not in _TABLES:
        rows = [[pow(base, i, m) for m, base in zip(moduli, bases, strict=True)] for i in range(CHUNK)]
        _TABLES[moduli, bases] = np.array(rows[::-1], dtype=float)
    return _TABLES[moduli, bases]


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: dict | None = None,
    moduli: tuple = MODULI,
    bases: tuple = BASES,
) -> DataFrame:
    """Group documents whose whole texts are equal; the largest id of a group stays.

    Returns one row per input row: ``id, keep_id, group_size, kept`` and the
    columns of ``carry`` (name to expression over ``docs``). A null text is an
    empty one. Rows that repeat an id count as rows of their group; all rows with
    the id that stays are ``kept``. A null id stays only where a group has no
    other. An empty table gives no rows.

    Fingerprints alone decide nothing: texts that share one are compared chunk by
    chunk. Each chunk's smallest and largest text are aggregated, so a group of
    any size is checked without bringing it together, and a group with two
    different texts is split by the texts themselves.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Finds a document's own text again where an id is repeated.
    mark = F.xxhash64(text)
    extra = carry or {}
    rows = docs.select(
        F.col(id_col).alias("id"), mark.alias("mark"), *[e.alias(n) for n, e in extra.items()], text.alias("text")
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprint(text.as_buffer(), moduli, bases) for text in batch.column("text").cast(pa.binary())
            ]
            size, *parts = (pa.array([f[i] for f in found], pa.int64()) for i in range(3))
            kept = [batch.column(n) for n in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*kept, size, *parts], names=[*batch.schema.names[:-1], "size", "print1", "print2"]
            )

    key = ["size", "print1", "print2"]
    printed = checkpoint_frame(
        rows.mapInArrow(prints, f"{kinds}, size long, print1 long, print2 long"), "fingerprints"
    )
    groups = checkpoint_frame(printed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1"), "groups")
    members = printed.join(groups.drop("n"), key).select("id", "mark", *key).distinct()
    texts = rows.select("id", "mark", "text").join(
        members.withColumnRenamed("id", "its_id").withColumnRenamed("mark", "its_mark"),
        F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark")),
    )
    chunk = F.expr(f"sequence(0, greatest(length(text) - 1, 0) div {COMPARED})")
    chunks = texts.select(*key, "text", F.explode(chunk).alias("chunk")).select(
        *key, "chunk", F.expr(f"substring(text, chunk * {COMPARED} + 1, {COMPARED})").alias("part")
    )
    unequal = (
        chunks.groupBy(*key, "chunk")
        .agg(F.min("part").alias("least"), F.max("part").alias("most"))
        .where("least <> most")
        .select(*key)
        .distinct()
    )
    unequal = checkpoint_frame(unequal, "collisions")
    variant = F.lit(None).cast("string")
    if unequal.isEmpty():
        printed = printed.withColumn("variant", variant)
    else:
        of_text = texts.drop("its_id", "its_mark").join(unequal, key).select(
            F.col("id").alias("its_id"), F.col("mark").alias("its_mark"), F.col("text").alias("variant")
        )
        same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))
        printed = printed.join(of_text.distinct(), same, "left").drop("its_id", "its_mark")
    # Only groups of several rows are joined back; every other row is its own group.
    key = [*key, "variant"]
    sized = printed.groupBy(*key).agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
    sized = checkpoint_frame(sized.where("group_size > 1"), "groups")
    theirs = sized.select(*[F.col(k).alias(f"its_{k}") for k in key], "group_size", "keep_id")
    match = F.lit(True)
    for k in key:
        match = match & (F.col(k).eqNullSafe(F.col(f"its_{k}")) if k == "variant" else F.col(k) == F.col(f"its_{k}"))
    grouped = F.col("group_size").isNotNull()
    keep = F.when(grouped, F.col("keep_id")).otherwise(F.col("id"))
    return printed.join(theirs, match, "left").select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        *extra,
    )
