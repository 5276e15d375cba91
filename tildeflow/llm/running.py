"""Running totals and ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts at a time.
SLICE_ROWS = 20_000


def draw(*columns: str | Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each row."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)).cast("double")


def running_total(
    df: DataFrame, value: Column, position: Column, ties: Sequence[str | Column], by: Sequence[str | Column] = ()
) -> DataFrame:
    """``df`` with ``running`` (total of ``value`` up to and with the row) and ``total`` (of its group).

    Rows of each group ``by`` are ordered by ``position``, a number in [0, 1) that is spread over that range, and
    then by ``ties``.  The range is cut into slices; the totals of earlier slices are added to the running total
    within a slice, so no task sees more than a slice, however large a group is.  ``df`` is read three times and
    should be narrow or stored.  Null group keys form one group.
    """
    slices = max(1, df.count() // SLICE_ROWS)
    at = F.floor(position * slices)
    rows = df.withColumns({"value_": value.cast("long"), "position_": position, "slice_": F.struct(*by, at.alias("at"))})
    group = [F.col(f"slice_.`{name}`") for name in rows.schema["slice_"].dataType.names[:-1]]
    earlier = Window.partitionBy(*group).orderBy("slice_.at")
    sums = rows.groupBy("slice_").agg(F.sum("value_").alias("sum_"))
    sums = sums.select(
        "slice_",
        (F.sum("sum_").over(earlier) - F.col("sum_")).alias("before_"),
        F.sum("sum_").over(Window.partitionBy(*group)).alias("total"),
    )
    inside = Window.partitionBy("slice_").orderBy("position_", *ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(sums, "slice_").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("before_") + F.sum("value_").over(inside)).alias("running"), "total"
    )
