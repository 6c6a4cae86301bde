"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    learn: Callable[[Column], Column],
    most: int,
    id_col: str,
    label_id: str,
) -> DataFrame:
    """The rows of ``docs`` that have one of ``most`` labels at most, with their label as ``target``.

    Labels are taken in the order of a hash of their ids, so a rerun takes the same
    ones. ``learn`` turns the id column into
    a condition: which ids may be learned from. Null ids and labels are left
    out, and an id with several labels counts with the largest.
    """
    known = labels.where(learn(F.col(label_id)) & F.col(label_id).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(label_id).alias("its_id")).agg(F.max(label).cast("int").alias("target"))
    # ``most`` bounds what is sent to all executors.
    known = F.broadcast(known.orderBy(F.xxhash64("its_id"), "its_id").limit(most))
    return docs.join(known, F.col(id_col) == F.col("its_id"))
