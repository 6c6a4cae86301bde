"""Mix sources to target weights by dealing blocks of documents to output shards.

A source's documents fall into blocks by a hash of their ids. The mix draws whole
blocks in a random order, up to the source's target, and deals them to shards by
halving: of the draws that reach a node of the tree, a random half goes left. The
number that each source has in that half follows the multivariate hypergeometric
distribution, so every shard gets a random but exact share of each source's
quota. All steps but the last handle one row per block at most, however many
documents there are, and all random choices are hashes: a rerun gives the same
mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame

#: Blocks of each source; the smallest ones settle how closely a target is met.
BLOCKS = 256
#: Words of a shard that one task shuffles and writes, about.
PIECE = 20_000_000


def word_count(text: Column) -> Column:
    """Words end at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, amount: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``(source, source_size, weight)``, with one row per source.

    Targets share ``amount`` times all sizes by weight. None exceeds ``most`` times
    its source's size; what it can't take goes to the others by their weights.
    Sources fill up in the order of size by weight, so running sums say which do.
    Where all sources fill up, the targets add up to less than asked for.
    """
    room = F.col("source_size") * F.lit(most)
    every = Window.partitionBy()
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(amount) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / weights).withColumn("room", room)
    # The first source that doesn't fill up sets the level for all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("room"), F.struct(F.col("room") / F.col("weight"), "level")))
    levels = levels.withColumn("last", level.over(every)["level"])
    target = F.least(F.col("room"), F.coalesce(F.col("last") * F.col("weight"), F.col("room")))
    return levels.select("source", "source_size", "weight", target.cast("double").alias("target"))


def _placed(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> tuple[Column, Column, Column]:
    """Source, block and size of a document; they depend on its own row only."""
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    return F.col(source_col), block, word_count(F.col(text_col))


def draw_blocks(blocks: DataFrame, targets: DataFrame, most: float, shards: int, seed: int) -> DataFrame:
    """``(source, block, copy, shard)`` for each block drawn, from ``(source, block, size)`` and the targets.

    All of a source's blocks are drawn as often as they fit into its target. For what is
    then left, blocks more than twice as large as usual come first, largest first, and
    the others in random order. One that would exceed the target is passed over, unless
    all blocks after it would leave a larger gap.
    """
    goals = targets.select(F.col("source").alias("its_source"), "target")
    rows = blocks.join(goals, F.col("source").eqNullSafe(F.col("its_source"))).select("source", "block", "size", "target")
    usual = F.avg("size").over(Window.partitionBy("source"))
    large = F.when(F.col("size") > 2 * usual, -F.col("size")).otherwise(F.lit(0)).alias("large")
    place = F.xxhash64("source", "block", F.lit(seed)).alias("place")
    rows = rows.select("source", "target", "size", F.struct(large, place, "block", "size").alias("one"))
    total = F.sum("size").alias("total")
    rows = rows.groupBy("source").agg(F.first("target").alias("target"), total, F.array_sort(F.collect_list("one")).alias("all"))
    rows = rows.where("total > 0").withColumn("rounds", F.least(F.floor(F.col("target") / F.col("total")), F.lit(-int(-most // 1))).cast("int"))
    gap = F.col("target") - F.col("rounds") * F.col("total")

    def draw(state: Column, one: Column) -> Column:
        after = state["after"] - one["size"]
        over = one["size"] - state["gap"]
        drawn = (state["gap"] > 0) & ((over <= 0) | (over < state["gap"] - after))
        return F.struct(
            F.when(drawn, -over).otherwise(state["gap"]).alias("gap"),
            after.alias("after"),
            F.when(drawn, F.concat(state["drawn"], F.array(one["block"]))).otherwise(state["drawn"]).alias("drawn"),
        )

    start = F.struct(gap.cast("double").alias("gap"), F.col("total").alias("after"), F.array().cast("array<int>").alias("drawn"))
    last = F.aggregate("all", start, draw)["drawn"]
    copies = F.transform(F.sequence(F.lit(0), F.col("rounds")), lambda copy: F.struct(copy.alias("copy"), F.when(copy < F.col("rounds"), F.col("all")["block"]).otherwise(last).alias("blocks")))
    node = rows.select("source", F.explode(copies).alias("c")).select("source", F.explode("c.blocks").alias("block"), "c.copy", F.lit(0).alias("shard"))
    for level in range((shards - 1).bit_length()):
        within = Window.partitionBy("shard")
        place = F.row_number().over(within.orderBy(F.xxhash64("source", "block", "copy", F.lit(seed + level + 1)), "source", "block", "copy"))
        right = (place * 2 > F.count("*").over(within)).cast("int")
        node = node.select("source", "block", "copy", (F.col("shard") * 2 + right).alias("shard"))
    return node


def mix_plan(
    docs: DataFrame,
    weights: tuple = (3, 1, 2),
    amount: float = 1.5,
    most: float = 2.0,
    shards: int = 64,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The targets of all sources, and which blocks go to which shard.

    ``weights`` are given to the sources in the order of their names, over and over;
    documents without a source form one of their own, which comes last. A source
    without words gets nothing. ``shards`` is rounded up to a power of two.
    """
    source, block, size = _placed(docs, id_col, text_col, source_col, seed)
    blocks = docs.select(source.alias("source"), block.alias("block"), size.alias("size"))
    blocks = checkpoint_frame(blocks.groupBy("source", "block").agg(F.sum("size").alias("size")), "blocks")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    targets = checkpoint_frame(source_targets(sources, amount, most), "targets")
    return targets, checkpoint_frame(draw_blocks(blocks, targets, most, shards, seed), "draws")


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, **mix) -> DataFrame:
    """What the mix takes of each document: ``id, size, source_size, target, taken, shards``.

    ``target`` and ``source_size`` are those of its source, ``taken`` counts words as
    often as the mix repeats them, and ``shards`` lists the output shard of each time. Rows that share an id are taken alike. An empty
    table gives no rows.
    """
    targets, draws = mix_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **mix)
    source, block, size = _placed(docs, id_col, text_col, source_col, seed)
    times = draws.groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards"))
    times = times.select(F.col("source").alias("drawn_source"), F.col("block").alias("drawn_block"), "shards")
    goals = targets.select(F.col("source").alias("its_source"), "source_size", "target")
    rows = docs.select(F.col(id_col).alias("id"), source.alias("source"), block.alias("block"), size.alias("size"))
    drawn = F.col("source").eqNullSafe(F.col("drawn_source")) & (F.col("block") == F.col("drawn_block"))
    rows = rows.join(times, drawn, "left").join(goals, F.col("source").eqNullSafe(F.col("its_source")))
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    return rows.select("id", "size", "source_size", "target", (F.col("size") * F.size(shards)).alias("taken"), shards.alias("shards"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, **mix) -> DataFrame:
    """The mix itself: the rows of ``docs``, as often as they are drawn, shard by shard in random order.

    Shards too large for one task are written in several pieces.
    """
    targets, draws = mix_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **mix)
    source, block, _ = _placed(docs, id_col, text_col, source_col, seed)
    # Shards get about equal shares; each is cut into as many pieces as its size needs.
    shares = targets.agg(F.sum("target")).first()[0], draws.agg(F.count_distinct("shard")).first()[0]
    pieces = math.ceil((shares[0] or 1) / (shares[1] or 1) / PIECE)
    theirs = draws.select(*[F.col(c).alias(f"drawn_{c}") for c in draws.columns])
    own = docs.select(F.struct("*").alias("row"), source.alias("source"), block.alias("block"), F.col(id_col).alias("id"))
    drawn = own.join(theirs, F.col("source").eqNullSafe(F.col("drawn_source")) & (F.col("block") == F.col("drawn_block")))
    drawn = drawn.withColumn("place", F.xxhash64("id", "drawn_copy", F.lit(seed)))
    piece = F.pmod(F.xxhash64("place"), F.lit(pieces)).alias("piece")
    drawn = drawn.select("row", "drawn_shard", "place", piece)
    return drawn.repartition("drawn_shard", "piece").sortWithinPartitions("drawn_shard", "piece", "place").select("row.*")
