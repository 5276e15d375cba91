"""Shards that all hold the same mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.llm.running import draw, running_total
from tildeflow.llm.staging import stage


def interleaved_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``source``) with ``shard`` and ``slot``, the place in the shard from 0.

    Rows are shuffled and ranked within their source.  Sorting all rows by rank / source size spreads every source
    evenly over the order, and cutting the order into equal runs gives shards with the source shares of the whole
    table and row counts at most one apart.  The same rows and seed give the same shards.  A null source is a
    source; rows without doc_id and repeated rows take places like any others; an empty table gives no rows.
    """
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in ("doc_id", "source", "shard", "slot")]
    rows = rows.select("doc_id", "source", F.struct(*rest, F.lit(0)).alias("rest_"), draw("doc_id", seed=seed).alias("draw_"))
    rows = stage(rows, "shuffled-rows")
    ranked = running_total(rows, F.lit(1), F.col("draw_"), ["doc_id"], ["source"])
    fraction = ((F.col("running") - 0.5) / F.col("total")).alias("fraction_")
    ranked = stage(ranked.select(*rows.columns, fraction), "ranked-rows")
    placed = running_total(ranked, F.lit(1), F.col("fraction_"), ["source", "draw_", "doc_id"])
    shard = F.expr(f"(running - 1) * {shards} div total")
    first = F.expr(f"((running - 1) * {shards} div total * total + {shards} - 1) div {shards}")
    return placed.select(
        "doc_id", "source", *[F.col("rest_")[name].alias(name) for name in rows.schema["rest_"].dataType.names[:-1]],
        shard.cast("int").alias("shard"), (F.col("running") - 1 - first).alias("slot"),
    )
