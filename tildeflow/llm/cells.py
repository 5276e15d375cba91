"""Rows that each have to meet many others, brought together in cells of bounded size; and vectors as matrices."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tildeflow.llm.staging import stage


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or not-a-number components; null vectors give null or false."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    width = width or int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    if len(starts):
        out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(starts)) - starts] = pc.list_flatten(vectors).to_numpy()
    return out


def _placed(rows: DataFrame, own: str, other: str, unique: Sequence[str]) -> DataFrame:
    """Each row in its own part, once for every part of the other side."""
    return rows.withColumns({
        own: F.pmod(F.xxhash64(*unique), F.col(f"{own}_parts")),
        other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)),
    }).drop("left_parts", "right_parts")


def meet(
    left: DataFrame, right: DataFrame, group: Sequence[str], unique: Sequence[str], rows: tuple[int, int],
    run: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """``run`` on every pair of parts of ``left`` and ``right`` that have the same ``group``.

    Both sides are cut by a hash of ``unique`` into parts of about ``rows`` rows, and each part of one side meets each
    part of the other in a cell of its own, so a group of any size is worked on by many tasks of bounded memory.  Without
    ``group`` all rows form one.  Rows without a partner of their group are left out, and so are null groups.  Both sides
    should be stored.
    """
    if group:
        many = [
            side.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / size).alias(f"{name}_parts"))
            for side, name, size in ((left, "left", rows[0]), (right, "right", rows[1]))
        ]
        # Stored, so that the planner knows how small it is.
        sizes = stage(many[0].join(many[1], list(group)), "cell-sizes")
        left, right = left.join(sizes, list(group)), right.join(sizes, list(group))
    else:
        parts = {f"{name}_parts": F.lit(-(-side.count() // size)).cast("long")
                 for side, name, size in ((left, "left", rows[0]), (right, "right", rows[1]))}
        left, right = (side.filter(parts["left_parts"] * parts["right_parts"] > 0).withColumns(parts) for side in (left, right))
    cell = [*group, "left", "right"]
    sides = [_placed(left, "left", "right", unique), _placed(right, "right", "left", unique)]
    # New names keep Spark from taking the two sides for one where they come from the same table.
    renamed = [F.col(f"`{c}`").alias(c) for c in sides[1].columns]
    second = sides[1].select(*renamed, *[F.col(c).alias(f"{c}_") for c in cell])
    return sides[0].groupBy(*cell).cogroup(second.groupBy(*[f"{c}_" for c in cell])).applyInArrow(run, schema)
