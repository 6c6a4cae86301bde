"""Near-duplicate embeddings by sorted projection passes.

A pass hashes each vector to the signs of its products with random vectors and
sorts by those signs, one after the other. Close vectors share long beginnings, so
each vector is compared with a fixed number of followers only. Pairs that one pass
keeps apart meet in another; the pairs of all passes together link vectors to
components. Vectors with one label often point the same way, so signs are taken after
subtracting the label's mean, and each label gets the passes that its size needs. Links never leave a component, so a last step counts each vector's
links within its own, in parts small enough to spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.components import connected_components, local_forest
from telemetron.session import checkpoint_frame

#: Passes of every label; more where ``MISSED`` asks for them.
PASSES = 12
#: Chance that all passes keep apart two vectors that are only just close enough.
MISSED = 0.001
#: No label gets more passes than this for each doubling of its size.
PASSES_PER_DOUBLING = 6
#: Followers that each vector is compared with in each pass.
WINDOW = 24
#: Signs of one pass.
SIGNS = 63
#: Members of a component that one task compares with each other.
TOGETHER = 64


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which all have one length, as rows of length one in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors for each length of vector."""
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, _unit(column.take(pa.array(at)))


def _centred(vectors: DataFrame, passes: int, window: int, least: float) -> DataFrame:
    """Adds ``centre``, the mean unit vector of a row's label, and the label's ``passes`` to ``(class, label, vector)``."""
    kind = vectors.schema["label"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, unit in _by_length(batch.column(1)):
                labels = batch.column(0).take(pa.array(at)).dictionary_encode()
                codes = labels.indices.to_numpy()
                order = np.argsort(codes, kind="stable")
                starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                sums = np.add.reduceat(unit[order], starts)
                ends = pa.array(np.arange(len(sums) + 1, dtype=np.int32) * unit.shape[1])
                sums = pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))
                yield pa.RecordBatch.from_arrays([labels.dictionary, pa.array(np.bincount(codes)), sums], names=["label", "n", "sums"])

    sums = vectors.select("label", "vector").mapInArrow(add_up, f"label {kind}, n long, sums array<double>")
    sums = sums.select("label", "n", F.size("sums").alias("length"), F.posexplode("sums").alias("place", "value"))
    means = sums.groupBy("label", "length", "place").agg(F.sum("n").alias("n"), (F.sum("value") / F.sum("n")).alias("mean"))
    listed = F.array_sort(F.collect_list(F.struct("place", "mean")))["mean"].alias("centre")
    centres = means.groupBy("label", "length").agg(F.max("n").alias("n"), F.sum(F.col("mean") ** 2).alias("shared"), listed)

    # Two vectors at the limit agree in one sign with the chance ``same``; they meet when they agree in
    # as many signs as it takes to split the label into windows.
    cosine = 1 - (1 - least) / F.greatest(1 - F.col("shared"), F.lit(1e-9))
    same = 1 - F.acos(F.greatest(cosine, F.lit(-1.0))) / np.pi
    meet = F.pow(same, F.log2(F.greatest(F.col("n") / window, F.lit(1.0))))
    needed = F.when(meet < 1, F.log(F.lit(MISSED)) / F.log1p(-meet)).otherwise(0)
    needed = F.greatest(F.lit(passes), F.ceil(F.least(needed, PASSES_PER_DOUBLING * F.log2("n")))).cast("int")
    centres = checkpoint_frame(centres.select(F.col("label").alias("its_label"), "length", "centre", needed.alias("passes")), "centres")
    own = (F.col("label") == F.col("its_label")) & (F.size("vector") == F.col("length"))
    return vectors.join(centres, own).select("class", "label", "vector", "centre", "passes")


def _projected(vectors: DataFrame, seed: int) -> DataFrame:
    """Each row of ``(class, label, vector, centre, passes)`` once for each pass, with its signs as a number."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = {}
        powers = 1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            passes = batch.column(4).to_numpy()
            for at, unit in _by_length(batch.column(2)):
                size = unit.shape[1]
                unit -= batch.column(3).take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                for i in range(passes[at].max()):
                    if (i, size) not in random:
                        random[i, size] = np.random.default_rng([seed, i]).normal(size=(size, SIGNS))
                    some = passes[at] > i
                    rows = batch.take(pa.array(at[some]))
                    signs = (unit[some] @ random[i, size] > 0) @ powers
                    number = pa.array(np.full(len(rows), i, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [number, rows.column(1), pa.array(signs), rows.column(0), rows.column(2)],
                        names=["pass", "label", "signs", "class", "vector"],
                    )

    return vectors.mapInArrow(project, f"pass int, label {kinds['label']}, signs long, class long, vector {kinds['vector']}")


def _close_neighbours(vectors: DataFrame, passes: int, window: int, least: float, seed: int) -> DataFrame:
    """Links ``(a, b)`` between classes that some pass brings within a window of each other."""
    order = ["pass", "label", "signs", "class"]
    # The last column spreads vectors with equal signs over several tasks.
    rows = _projected(_centred(vectors, passes, window, least), seed).repartitionByRange(*order).sortWithinPartitions(*order)
    group = F.xxhash64("pass", "label", F.size("vector")).alias("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            if not len(now):
                continue
            now = now.to_batches()[0]
            rest = now.slice(max(0, len(now) - window))
            group, classes = now.column(0).to_numpy(), now.column(1).to_numpy()
            lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for at, unit in _by_length(now.column(2)):
                for step in range(1, min(window, len(at) - 1) + 1):
                    left = np.flatnonzero(group[at[step:]] == group[at[:-step]])
                    left = left[np.einsum("ij,ij->i", unit[left], unit[left + step]) >= least]
                    lefts.append(at[left])
                    rights.append(at[left + step])
            root = local_forest(len(now), np.concatenate(lefts), np.concatenate(rights))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(classes[root[moved]]), pa.array(classes[moved])], names=["a", "b"])

    return rows.select(group, "class", "vector").mapInArrow(compare, "a long, b long")


def _links(members: DataFrame, least: float) -> DataFrame:
    """``(class, links)``: how many vectors of its component each class is linked to, itself included.

    ``members`` has ``component, class, vector, copies``. A component of ``n`` classes
    is cut into about ``sqrt(n)`` slots, which are compared in pairs.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    sizes = checkpoint_frame(sizes, "sizes")
    slots = F.when(F.col("n") <= TOGETHER, 1).otherwise(F.ceil(F.sqrt("n"))).cast("int")
    rows = members.join(sizes, "component").withColumn("slots", slots)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("class"), F.col("slots")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    rows = rows.select(F.xxhash64("component", low, high).alias("block"), "component", (F.col("own") * 2 == low + high).alias("alone"), (F.col("own") == low).alias("left"), "class", "copies", "vector")
    rows = rows.repartition("block").sortWithinPartitions("block")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            if not len(now):
                continue
            now = now.to_batches()[0]
            cut = int(np.searchsorted(now.column(0).to_numpy(), now.column(0)[-1].as_py()))
            rest = now.slice(cut)
            yield counted(now.slice(0, cut))
        if rest is not None:
            yield counted(rest)

    def counted(rows: pa.RecordBatch) -> pa.RecordBatch:
        links = np.zeros(len(rows), np.int64)
        if len(rows):
            block, component = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            alone, left = (rows.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            copies = rows.column(5).to_numpy()
            starts = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(rows)]))
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                unit = _unit(rows.column(6).slice(a, b - a))
                close = (unit @ unit.T >= least) & (component[a:b, None] == component[a:b])
                # Within a slot all pairs count, otherwise only those of different slots.
                close &= (alone[a:b, None] & alone[a:b]) | (left[a:b, None] != left[a:b])
                np.fill_diagonal(close, alone[a:b])
                links[a:b] = close @ copies[a:b]
        return pa.RecordBatch.from_arrays([rows.column(4), pa.array(links)], names=["class", "links"])

    return rows.mapInArrow(count, "class long, links long").groupBy("class").agg(F.sum("links").alias("links"))


def embedding_components(
    vectors: DataFrame,
    least: float = 0.98,
    passes: int = PASSES,
    window: int = WINDOW,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors with equal labels whose cosine is ``least`` or more.

    Returns one row per input row: ``id, n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own). Null labels, and vectors that are null, empty,
    zero or hold null or non-finite components, are linked with nothing, nor are
    vectors of different lengths. Equal vectors are compared once and count as often
    as they occur. A null id is passed over as ``component_id`` where it can be.

    Components may miss links that no pass finds. Each label gets ``passes`` or more, so
    that about one in a thousand links at the limit is missed, fewer of closer ones. Labels
    whose vectors are nearly all that close would need more passes than they get; there
    other links mostly join the two.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    some = F.exists(vector, lambda x: x != 0)
    valid = F.coalesce(finite & some & F.col(label_col).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.when(valid, vector).alias("vector"),
    )
    rows = checkpoint_frame(rows, "vectors")
    valid_rows = rows.where("vector is not null")
    classes = valid_rows.groupBy("label", "vector").agg(F.min("row").alias("class"), F.count("*").alias("copies"))
    classes = checkpoint_frame(classes, "classes")
    found = connected_components(_close_neighbours(classes.select("class", "label", "vector"), passes, window, least, seed))
    found = checkpoint_frame(found, "components")
    members = classes.join(found.withColumnRenamed("node", "class"), "class").select("component", "class", "vector", "copies")
    links = checkpoint_frame(_links(members, least), "links")

    theirs = classes.select(F.col("label").alias("its_label"), F.col("vector").alias("its_vector"), "class", "copies")
    same = (F.col("label") == F.col("its_label")) & (F.col("vector") == F.col("its_vector"))
    placed = rows.join(theirs, same, "left").select("id", "row", "class", "copies")
    placed = placed.join(found.withColumnRenamed("node", "class"), "class", "left").join(links, "class", "left")
    component = F.coalesce("component", "class", "row").alias("component")
    n_links = (F.coalesce("links", "copies", F.lit(1)) - 1).alias("n_links")
    placed = checkpoint_frame(placed.select("id", component, n_links), "placed")
    smallest = placed.groupBy(F.col("component").alias("its_component")).agg(F.min("id").alias("component_id"), F.count("*").alias("n"))
    smallest = checkpoint_frame(smallest.where("n > 1"), "smallest")
    whole = placed.join(smallest, F.col("component") == F.col("its_component"), "left")
    component_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return whole.select("id", "n_links", component_id.alias("component_id"), component_id.eqNullSafe(F.col("id")).alias("kept"))
