"""Token counts of documents, with a stored cache of counts by content and tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.llm.staging import stage
from tildeflow.llm.tokenizer import encoder

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file: counts of another version are never reused."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.filter(F.col("tokenizer") == version).select("content", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8) and n_tokens, one row per row of ``docs``.

    ``tokenizer`` is a vocabulary file and ``cache`` a folder that Spark can reach; it may not exist yet.  Contents
    that are not cached for this version of the tokenizer are encoded once, however many documents hold them, and
    appended.  A null text counts as an empty one.  Runs that append at the same time may store a count twice,
    which changes no result.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer)
        for batch in batches:
            counts = pa.array([len(ids(text.as_py())) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["content"], counts], ["content", "n_tokens"])

    misses = texts.select("content", "text").dropDuplicates(["content"])
    misses = misses.join(_cached(spark, cache, version).select("content"), "content", "left_anti")
    counted = misses.mapInArrow(encode, "content binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = stage(_cached(spark, cache, version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    return texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(
        counts, "content"
    ).select("doc_id", "n_bytes", "n_tokens")
