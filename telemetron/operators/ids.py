"""Dense, ordered row ids without a global sort.

A database sequence hands out increasing ids in insert order. The Spark
equivalent here never puts all rows in one task: rows are counted per
(topic, partition, offset bucket), the bucket counts are prefix-summed per
broker partition and then across partitions, and each bucket numbers only its
own rows. A bucket holds at most ``bucket_offsets`` records, so no task grows
with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.operators.monitoring import BUCKET_OFFSETS


def assign_row_ids(
    rows: DataFrame,
    base: Column | int,
    order: list[str],
    bucket_offsets: int = BUCKET_OFFSETS,
    id_column: str = "mbr_no",
) -> DataFrame:
    """Add ``id_column`` = base + n for the n-th row (from 1) in ``order``.

    ``order`` must start with topic, partition and offset and identify rows
    uniquely; ids are then dense and the same whatever the partitioning.
    """
    topic, partition, offset = order[:3]
    b = rows.withColumn("_bucket", F.floor(F.col(offset) / bucket_offsets))
    keys = [topic, partition, "_bucket"]
    counts = b.groupBy(*keys).agg(F.count("*").alias("_n"))
    # Prefix sums in two levels: buckets within each broker partition (in
    # parallel across partitions), then broker partitions in order. The only
    # ordered pass over everything sees one row per broker partition.
    in_partition = Window.partitionBy(topic, partition).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_starts = counts.withColumn(
        "_in_part", F.coalesce(F.sum("_n").over(in_partition), F.lit(0))
    )
    part_counts = counts.groupBy(topic, partition).agg(F.sum("_n").alias("_pn"))
    before = Window.orderBy(topic, partition).rowsBetween(Window.unboundedPreceding, -1)
    part_starts = part_counts.withColumn(
        "_part_start", F.coalesce(F.sum("_pn").over(before), F.lit(0))
    ).drop("_pn")
    starts = bucket_starts.join(part_starts, [topic, partition]).select(
        *keys, (F.col("_part_start") + F.col("_in_part")).alias("_start")
    )
    within = Window.partitionBy(*keys).orderBy(*order[2:])
    numbered = b.withColumn("_rn", F.row_number().over(within)).join(starts, keys)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return numbered.withColumn(
        id_column, (base_col + F.col("_start") + F.col("_rn")).cast("bigint")
    ).drop("_bucket", "_rn", "_start")
