"""Corpus queries over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.llm import alignment
from tildeflow.llm import fingerprints as prints
from tildeflow.llm import hard_negatives, mixture, near_dedup, near_vectors, packing, quality, sharding, substring_dedup
from tildeflow.llm import token_counts, token_shards, vector_search
from tildeflow.session import new_work_dir
from tildeflow.sources.tables import read_table

DOCUMENTS, LABELS, EMBEDDINGS = "documents", "labels", "embeddings"
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# A score from which a document counts as of good quality.
GOOD = 0.3
TOKEN_LIMIT = 512
SHARDS = 24


def vocabulary(name: str = VOCABULARY) -> str:
    """A tokenizer file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are linked at a similarity of 0.85 or more."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, DOCUMENTS), words=3, percent=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; held-out documents took no part in training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    network = quality.fit(docs, read_table(spark, data_dir, LABELS))
    return quality.score_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit of 512 tokens.

    ``cache`` is a lasting shared folder of counts, from which later runs take what they do not have to encode again.
    Without one, the run starts a cache of its own.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    counts = token_counts.count_tokens(docs, vocabulary(), cache or new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    mixed = mixture.mix(docs.select("doc_id", "source", mixture.word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of the same document with its last third replaced.

    The replacement is the start of the next document by descending doc_id.  ``near_edited`` and ``near_next``
    compare the document's fingerprint with that of the edited text and of the next document.
    """
    found = prints.with_next(prints.fingerprints(read_table(spark, data_dir, DOCUMENTS)), ["text", "fingerprint"])
    n_chars = F.length("text")
    taken = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - taken), F.substring(F.col("next.text"), F.lit(1), taken))
    found = found.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next.fingerprint", edited.alias("edited"))
    found = found.toDF("doc_id", "n_chars", "fingerprint", "next_fingerprint", "edited")
    found = found.withColumn("edited_fingerprint", prints.fingerprint(F.col("edited")))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        prints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        prints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in a keyed training order, written as shard files and read from them."""
    folder = f"{new_work_dir(spark, 'token-shards')}/files"
    token_shards.write_shards(token_shards.training_order(read_table(spark, data_dir, DOCUMENTS), vocabulary()), folder)
    return token_shards.read_shards(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to a passage of 35 words found elsewhere, and a digest of the others."""
    kept = substring_dedup.remove_repeats(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_k(read_table(spark, data_dir, EMBEDDINGS), F.col("vec_id") % 100 == 0, 10)


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of the same source mixture, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(read_table(spark, data_dir, DOCUMENTS), vocabulary(), capacity=1024, end_id=2)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary go together in each document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    found = alignment.align(docs, vocabulary(), vocabulary(PIECES), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh vector moved to the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, EMBEDDINGS).withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the same label that are linked at a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, EMBEDDINGS), 0.98)
