"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.running import draw, running_total
from tildeflow.llm.staging import stage

MAX_EPOCHS = 3
# Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (1, 2, 3)
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: str) -> F.Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source: (source, source_size, target), from the rows' ``source`` and ``size``.

    The sources share the total by weight.  No target exceeds ``MAX_EPOCHS`` times its source; what is cut off is
    shared among the others by weight.  With sources ordered by the share at which they reach their limit, the
    common share per weight is fixed by the first source that stays below it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    sources = sources.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS)))))
    sources = sources.withColumn("most", F.col("source_size") * MAX_EPOCHS)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(Window.partitionBy()) - full) / rest
    sources = sources.withColumn("share", share)
    below = F.max(F.when(F.col("most") > F.col("share") * F.col("weight"), F.col("share"))).over(Window.partitionBy())
    target = F.coalesce(F.least(F.col("most").cast("double"), below * F.col("weight")), F.col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The doc_id, source and size of ``docs`` with source_size, target, finish and copies, how often the mix takes a row.

    Documents are shuffled within their source.  A copy's virtual finish time is the number of its source's words
    up to and with it, divided by the source's target; a source starts again when it is used up, up to three
    times.  All copies are ordered by finish time and the mix ends where the total size is reached, so every source
    stops within a document or so of its target.  ``finish`` is the time of a row's first copy.  The same rows and
    seed give the same mix.  Null sizes count as 0; null sources form one source; empty input gives no rows.
    """
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    rows = docs.select("doc_id", "source", size, draw("doc_id", seed=seed).alias("draw_"))
    rows = stage(rows, "sized-rows")
    targets = stage(source_targets(rows).select(F.struct("source").alias("source_"), "source_size", "target"), "targets")
    queued = running_total(rows, F.col("size"), F.col("draw_"), ["doc_id", "size"], ["source"]).drop("total")
    finish = F.when(F.col("target") > 0, F.col("running") / F.col("target")).otherwise(0.0)
    queued = queued.withColumn("source_", F.struct("source")).join(targets, "source_").drop("source_", "draw_")
    queued = stage(queued.withColumn("finish", finish), "queued-rows")

    step = F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).otherwise(0.0)
    copies = queued.select("doc_id", "size", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)), lambda epoch: F.col("finish") + epoch * step)).alias("time"))
    # The total is reached at time 1, give or take one document of each source.
    copies = copies.filter("size > 0 and time < 2")
    order = running_total(copies, F.col("size"), F.col("time") / 2, ["doc_id", "size"])
    budget = F.lit(rows.agg(F.sum("size")).first()[0] or 0)
    end = order.filter(F.col("running") <= budget).agg(F.max("time")).first()[0] or 0.0
    taken = F.when(
        F.col("size") > 0,
        F.size(F.filter(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)), lambda e: F.col("finish") + e * step <= end)),
    )
    return queued.drop("running").withColumn("copies", F.coalesce(taken, F.lit(1)))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others) that the mix takes, in the order of the mix.

    A row comes as often as the mix takes it.  Rows without words have no share in a mix by words and stay once.
    """
    key = F.struct("doc_id", "source", word_count("text").alias("size"))
    sized = docs.select(F.struct("*").alias("document_"), key.alias("row_"))
    taken = mix(sized.select("row_.*"), seed).groupBy(F.struct("doc_id", "source", "size").alias("row_")).agg(
        F.max("copies").alias("copies_"), F.min("finish").alias("finish_")
    )
    taken = stage(taken.filter("copies_ > 0"), "taken-rows")
    chosen = sized.join(taken, "row_").withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("copies_"))))
    return chosen.orderBy("copy_", "finish_").select("document_.*")
