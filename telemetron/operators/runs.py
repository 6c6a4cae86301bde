"""Runs of equal values in long series, without sorting a whole series in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.time import MICROS_PER_SECOND

HOUR = 3600 * MICROS_PER_SECOND


def value_runs(rows: DataFrame, series: list[str], order: list[str], value: str, slice_micros: int = HOUR) -> DataFrame:
    """``(*series, seq, run, since, last, until, n)``: the maximal runs of neighbouring rows with equal values.

    ``order`` starts with a timestamp and sorts the rows of a series; null values are
    equal, and so are nulls in ``series``. ``seq`` numbers a series' runs from 1. ``run``
    is the run's first row (the order's columns and ``value``, as a struct), ``since`` its
    time, ``last`` that of the run's last row, ``until`` the time of the next run, NULL for
    the last one, and ``n`` the number of rows.

    Rows are compared within slices of time. What a series hands from slice to slice is
    one row each, so a task's work is bounded by a slice and by the time span, however
    busy a series is.
    """
    time = order[0]
    cut = rows.select(*series, F.floor(F.unix_micros(time) / slice_micros).alias("slice"), F.struct(*order, value).alias("row"))
    within = Window.partitionBy(*series, "slice").orderBy(*[f"row.{c}" for c in order])
    before = F.lag("row").over(within)
    changed = before.isNull() | ~before[value].eqNullSafe(F.col(f"row.{value}"))
    local = cut.withColumn("starts", changed.cast("int"))
    local = local.withColumn("part", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    parts = local.groupBy(*series, "slice", "part").agg(
        F.min("row").alias("run"), F.max(f"row.{time}").alias("last"), F.count("*").alias("n")
    )

    # A slice's first part goes on with the last one of the slice before it if their values are equal.
    slices = parts.groupBy(*series, "slice").agg(
        F.min_by(F.struct(F.col(f"run.{value}").alias("value")), "part").alias("first"),
        F.max_by(F.struct(F.col(f"run.{value}").alias("value")), "part").alias("last"),
        F.max("part").alias("parts"),
    )
    along = Window.partitionBy(*series).orderBy("slice")
    last = F.lag("last").over(along)
    joins = (last.isNotNull() & last["value"].eqNullSafe(F.col("first.value"))).cast("int")
    slices = slices.withColumn("joins", joins)
    earlier = F.coalesce(F.sum(F.col("parts") - F.col("joins")).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = slices.select(*[F.col(c).alias(f"its_{c}") for c in [*series, "slice"]], (earlier - F.col("joins")).alias("shift"))
    same = F.lit(True)
    for c in [*series, "slice"]:
        same = same & F.col(c).eqNullSafe(F.col(f"its_{c}"))
    placed = parts.join(shifts, same).select(*series, (F.col("part") + F.col("shift")).alias("seq"), "run", "last", "n")

    # Each part also tells the run before it where that one ends.
    never = F.lit(None).cast("timestamp")
    own = F.struct("seq", "run", "last", never.alias("until"), "n")
    ends = F.struct(
        (F.col("seq") - 1).alias("seq"), F.lit(None).alias("run"), never.alias("last"),
        F.col(f"run.{time}").alias("until"), F.lit(0).cast("long").alias("n"),
    )
    told = placed.select(*series, F.inline(F.array(own, ends)))
    runs = told.groupBy(*series, "seq").agg(
        F.min("run").alias("run"), F.max("last").alias("last"), F.min("until").alias("until"), F.sum("n").alias("n")
    )
    return runs.where(F.col("run").isNotNull()).select(
        *series, "seq", "run", F.col(f"run.{time}").alias("since"), "last", "until", "n"
    )
