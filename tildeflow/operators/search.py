"""Search-text vectors for similarity search over enriched products.

Each search text becomes an L2-normalised vector of hashed character
3-gram counts (feature hashing), computed by Spark ML's JVM transformers, so
texts that share spelling fragments land close together and no vocabulary
has to be collected or broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMBEDDING_DIM = 128


def char_trigrams(text: str = "search_vector_text"):
    lowered = F.lower(F.col(text))
    return F.when(
        F.length(lowered) >= 3,
        F.transform(F.sequence(F.lit(1), F.length(lowered) - 2), lambda i: F.substring(lowered, i, 3)),
    ).otherwise(F.array().cast("array<string>"))


def embed(df: DataFrame, text: str = "search_vector_text", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Add ``embedding`` (array<float>, unit length; null where the text is null)."""
    staged = df.withColumn("_terms", F.coalesce(char_trigrams(text), F.array().cast("array<string>")))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=dim).transform(staged)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    vec = F.when(F.col(text).isNotNull(), vector_to_array("_unit", "float32"))
    return unit.withColumn("embedding", vec).drop("_terms", "_tf", "_unit")
