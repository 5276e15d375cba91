"""From raw documents to packed training sequences, one stored table after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read again as the next
stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.llm import jobs, mixture, near_dedup, packing, quality, substring_dedup
from tildeflow.llm.staging import held_ids, stage
from tildeflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = quality.fit(docs, read_table(spark, data_dir, jobs.LABELS))
    # Other columns get names of their own meanwhile, as one of them may be called like the score.
    names = {c: c if c in ("doc_id", "text") else f"own{at}" for at, c in enumerate(docs.columns)}
    scored = quality.score_quality(docs.toDF(*names.values()), network).filter(F.col("score") >= jobs.GOOD)
    return scored.select(*[F.col(own).alias(c) for c, own in names.items()])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    copies = near_dedup.near_duplicates(docs, words=5, percent=80).filter(~F.col("kept")).select("doc_id")
    return docs.join(held_ids(copies, "removed-copies"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere; texts that lose all words go."""
    kept = substring_dedup.remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    values = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[values.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of all sources in the proportions of their weights, in the order of the mix."""
    return mixture.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return packing.pack(docs, jobs.vocabulary(), capacity=1024, end_id=2)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", unrepeated_text),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, jobs.DOCUMENTS)
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
