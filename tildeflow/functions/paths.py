"""Archive entry path rules."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _step(part: Column) -> Column:
    # '..' climbs one level, '.' and empty parts stay, anything else descends.
    return F.when(part == "..", F.lit(-1)).when((part == ".") | (part == ""), F.lit(0)).otherwise(F.lit(1))


def _lowest_depth(path: Column) -> Column:
    """The lowest depth reached walking the '/'-separated parts of ``path``."""
    parts = F.split(path, "/")
    walk = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("lowest")),
        lambda acc, part: F.struct(
            (acc["depth"] + _step(part)).alias("depth"),
            F.least(acc["lowest"], acc["depth"] + _step(part)).alias("lowest"),
        ),
    )
    return walk["lowest"]


def unsafe_reason(path: Column) -> Column:
    """Why an archive entry name leaves the archive root, or null when it stays inside.

    'absolute' for a leading '/' or '\\', 'drive' for a drive prefix, 'escapes_root'
    when '..' parts climb above the root.
    """
    return (
        F.when(path.startswith("/") | path.startswith("\\"), F.lit("absolute"))
        .when(path.rlike("^[A-Za-z]:"), F.lit("drive"))
        .when(_lowest_depth(path) < 0, F.lit("escapes_root"))
    )


def is_safe_member_path(path: Column) -> Column:
    """True when an archive entry name stays inside the archive root.

    The name must not start with '/' or '\\', must not carry a drive prefix
    (a letter then ':'), and walking its '/'-separated parts left to right,
    with '..' one level up and '.' or empty parts no change, the depth must
    never fall below zero.
    """
    return unsafe_reason(path).isNull()


def stays_inside(path: str) -> bool:
    """The rule of ``is_safe_member_path`` for one name, for tasks that open archives."""
    steps = (-1 if part == ".." else int(part not in (".", "")) for part in path.split("/"))
    return not re.match(r"[/\\]|[A-Za-z]:", path) and min(itertools.accumulate(steps)) >= 0
