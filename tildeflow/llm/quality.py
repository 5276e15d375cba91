"""A quality classifier: a small convolutional network over the bytes of whole texts.

A filter spans ``WIDTH`` bytes and has a weight for each byte value at each place, so its response is a sum of
table entries.  Responses are max-pooled over chunks of ``CHUNK`` bytes that overlap by half and cover the whole
text; the pooled values of all chunks are averaged, so long texts are judged like short ones, and combined into
one probability by logistic regression.  Training follows the gradient through the maximum of each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 16
WIDTH = 4
CHUNK = 256
STEP = CHUNK // 2
# Training sample: so many labelled documents at most, chosen by hash, none of them longer than this.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 20_000
PASSES = 12
BATCH = 64


@dataclass
class Network:
    filters: np.ndarray  # place, byte, filter
    weights: np.ndarray
    bias: float

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the padded text, and by chunk and filter the largest response and its place."""
        steps = max(2, -(-max(0, len(text) - WIDTH + 1) // STEP))
        padded = np.zeros(steps * STEP + WIDTH - 1, np.uint8)
        padded[: len(text)] = np.frombuffer(text, np.uint8)
        responses = self.filters[0][padded[: steps * STEP]]
        for place in range(1, WIDTH):
            responses += self.filters[place][padded[place : place + steps * STEP]]
        parts = responses.reshape(steps, STEP, -1)
        at = parts.argmax(axis=1)
        top = np.take_along_axis(parts, at[:, None], axis=1)[:, 0]
        at += np.arange(steps)[:, None] * STEP
        second = top[1:] > top[:-1]
        return padded, np.where(second, top[1:], top[:-1]), np.where(second, at[1:], at[:-1])

    def score(self, text: bytes) -> float:
        """Probability that the text is of good quality."""
        steps = max(2, -(-max(0, len(text) - WIDTH + 1) // STEP))
        tops = np.empty((steps, self.filters.shape[2]), np.float32)
        for start in range(0, steps, 512):  # bounds the memory that a very long text takes
            stop = min(steps, start + 512)
            part = np.zeros((stop - start) * STEP + WIDTH - 1, np.uint8)
            taken = np.frombuffer(text, np.uint8)[start * STEP : start * STEP + len(part)]
            part[: len(taken)] = taken
            size = (stop - start) * STEP
            responses = self.filters[0].take(part[:size], axis=0)
            for place in range(1, WIDTH):
                responses += self.filters[place].take(part[place : place + size], axis=0)
            tops[start:stop] = responses.reshape(stop - start, STEP, -1).max(axis=1)
        features = np.maximum(np.maximum(tops[1:], tops[:-1]), 0).mean(axis=0)
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30))))


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> Network:
    """Fit a network with Adam on the logistic loss; the same sample gives the same network."""
    draw = np.random.default_rng(seed)
    filters = draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    net = Network(filters, draw.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    if not texts:
        return net
    values = [net.filters, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(PASSES):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            slopes = [np.zeros_like(v) for v in values]
            for i in chosen:
                data, top, at = net.pooled(texts[i])
                features = np.maximum(top, 0).mean(axis=0)
                score = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.bias, -30, 30)))
                error = np.float32((score - labels[i]) / len(chosen))
                slopes[1] += error * features
                slopes[2] += error
                back = error * net.weights * (top > 0) / len(top)
                columns = np.broadcast_to(np.arange(FILTERS), at.shape)
                for place in range(WIDTH):
                    np.add.at(slopes[0][place], (data[at + place], columns), back)
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            net.bias = float(values[2][0])
    return net


def held_out(doc_id: str | Column) -> Column:
    """True for every fifth document by checksum of its id: never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on a bounded sample of the labelled documents that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  At most ``SAMPLE_ROWS`` labelled ids are
    chosen by hash, and of their texts those of at most ``SAMPLE_BYTES`` bytes are used.  Null texts and labels are left out; without
    any labelled document the network is untrained.
    """
    known = labels.filter("quality in (0, 1)").filter(~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = docs.filter(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
    # The chosen ids are few at any size, so they go to the texts.
    sample = texts.join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train([t.encode() for t in sample["text"].to_pylist()], sample["quality"].to_pylist())


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([network.score(text.as_py() or b"") for text in batch["bytes_"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score")
    return docs.drop("score").withColumn("bytes_", F.col("text").cast("binary")).mapInArrow(run, f"{rest}, score double")
