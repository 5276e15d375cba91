"""Token sequences written in training order, as shards of fixed-size records.

Texts become one stream of token ids per input partition, cut into sequences of equal length.  A keyed Feistel
network permutes the sequence numbers: it is a bijection on a power of four, and a number that leaves the range is
sent through again until it is back inside (cycle walking).  Every sequence so knows its slot in the training order
without a global shuffle table, and the order can be computed again from the key alone.

Slots are cut into shards.  Each record has the same number of bytes, so slot ``s`` starts at byte
``(s % slots_per_shard) * record_size`` of shard ``s // slots_per_shard`` and reading can resume at any slot.  A record
holds the number of tokens before its filling (16 bits, big-endian), the ids (16 bits each, little-endian) and a line feed.

Shard files are not compressed, so the ids are until they are written: as a stored table and on their way to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tildeflow.llm.staging import DENSE, stage
from tildeflow.llm.tokenizer import encoder
from tildeflow.llm.words import mix, seed

ROUNDS = 6


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each number in a keyed permutation of 0 to ``total`` - 1."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, outside = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right ^ seed(key * ROUNDS + i + 1)) & mask)
        out[outside] = (left << half) | right
        outside = out >= total
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Sequences of ``length`` ids: part, number in the part, n_tokens and ids (little-endian, 16 bits each).

    Each text is followed by ``end_id``; the last sequence of a part is filled up with it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        held = np.empty(0, "<u2")

        def rows(ids: np.ndarray, tokens: list[int]) -> pa.RecordBatch:
            records = ids.reshape(-1, length)
            numbers = np.arange(number, number + len(records))
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(records), pa.int32()), pa.array(numbers, pa.int64()),
                 pa.array(tokens, pa.int32()), pa.array([r.tobytes() for r in records], pa.binary())],
                ["part", "number", "n_tokens", "ids"],
            )

        for batch in batches:
            for start in range(0, len(batch), 500):
                found = [held]
                for text in batch["text"].slice(start, 500):
                    ids = np.append(encode(text.as_py() or ""), end_id)
                    if ids.max() > 0xFFFF:
                        raise ValueError("token ids over 65,535 do not fit into 16 bits")
                    found.append(ids.astype("<u2"))
                joined = np.concatenate(found)
                full = len(joined) // length
                yield rows(joined[: full * length], [length] * full)
                number, held = number + full, joined[full * length :]
        if len(held):
            yield rows(np.concatenate([held, np.full(length - len(held), end_id, "<u2")]), [len(held)])

    return docs.select("text").mapInArrow(cut, "part int, number long, n_tokens int, ids binary")


@F.pandas_udf(BinaryType())
def packed(ids: pd.Series) -> pd.Series:
    """Each value compressed by itself."""
    codec = pa.Codec("zstd", 3)
    return ids.map(lambda record: codec.compress(record, asbytes=True))


def unpacked(ids: str, length: int) -> Column:
    """Ids of ``length`` tokens as they were before ``packed``."""

    @F.pandas_udf("binary")
    def unpack(values: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return values.map(lambda record: codec.decompress(record, 2 * length, asbytes=True))

    return unpack(ids)


def training_order(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 50256, slots_per_shard: int = 16384, key: int = 0
) -> DataFrame:
    """All sequences of ``docs`` in training order: slot, shard, n_tokens and ids, range-partitioned by shard.

    Null and empty texts give their end token alone.  Every token of every row is in exactly one sequence; slots
    run from 0 without gaps.  An empty table gives no rows.
    """
    cut = stage(sequences(docs, tokenizer, length, end_id), "sequences", DENSE)
    parts = cut.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = stage(parts.select("part", before.alias("before")), "sequence-parts")
    total = cut.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    placed = cut.join(parts, "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / slots_per_shard).cast("int"))
    dealt = placed.select("slot", "shard", "n_tokens", packed("ids").alias("ids")).repartitionByRange("shard")
    return dealt.withColumn("ids", unpacked("ids", length)).sortWithinPartitions("shard", "slot")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write one file of records for each shard, in the folder ``shard=N`` of ``path``, which must not exist.

    Spark's own writer commits the files, so a lost executor leaves no partial shard.
    """
    n_tokens = F.unhex(F.lpad(F.hex("n_tokens"), 4, "0"))
    ordered.select("shard", F.concat(n_tokens, "ids").cast("string")).write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str, length: int = 1024, slots_per_shard: int = 16384) -> DataFrame:
    """The records of all shard files under ``path``: slot, shard, n_tokens and ids, as they were written."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    size = 2 * length + 3
    places = F.sequence(F.lit(0), (F.col("length") / size).cast("int") - 1)
    # As an element of an array, the content is fetched once for a file and not copied for each record.
    records = F.transform(F.array("content"), lambda content: F.transform(
        places, lambda at: F.struct(at.alias("at"), F.substring(content, at * size + 1, F.lit(size - 1)).alias("record"))
    ))[0]
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("int")
    found = files.filter("length > 0").select(shard.alias("shard"), F.explode(records).alias("found"))
    return found.select(
        (F.col("shard").cast("long") * slots_per_shard + F.col("found.at")).alias("slot"), "shard",
        F.conv(F.hex(F.substring("found.record", 1, 2)), 16, 10).cast("int").alias("n_tokens"),
        F.substring("found.record", 3, 2 * length).alias("ids"),
    )


def read_slots(file: str, length: int, first: int = 0, count: int | None = None) -> np.ndarray:
    """Ids of ``count`` records of a shard file from record ``first`` on, without reading what is before."""
    record = np.dtype([("n_tokens", ">u2"), ("ids", "<u2", (length,)), ("end", "u1")])
    return np.memmap(file, record, "r")["ids"][first : None if count is None else first + count]
