"""Near-identical trade names: exact Jaccard similarity join over character 3-grams.

Candidate pairs come from prefix filtering: grams are ordered by rising
frequency within the release, and a name of n grams keeps its first
n - ceil(t*n) + 1 of them.  Two names with Jaccard index >= t always share a
gram of their prefixes, so joining names on shared prefix grams finds every
qualifying pair (no sampling, no cap), while rare grams keep the join
groups small.  A size filter (t*|a| <= |b| <= |a|/t) prunes further, and
every candidate is verified with its exact similarity.  The threshold is a
fraction, compared in integers, so no pair is lost or gained to rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.functions.text import UNICODE_WHITESPACE

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]+"


def normalized_names(products: DataFrame, min_length: int = 3) -> DataFrame:
    """Distinct upper-cased trade names per release, whitespace runs as one space."""
    name = F.regexp_replace(F.upper("trade_name"), _WS_CLASS, " ")
    return (
        products.filter(F.col("trade_name").isNotNull())
        .select("release_id", name.alias("name"))
        .filter(F.length("name") >= min_length)
        .distinct()
    )


def trigrams(names: DataFrame) -> DataFrame:
    """Each name with its set of character 3-grams and their count."""
    grams = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length("name") - 2), lambda i: F.substring(F.col("name"), i, 3))
    )
    return names.withColumn("grams", grams).withColumn("n", F.size("grams"))


def similar_pairs(names: DataFrame, numerator: int = 4, denominator: int = 5) -> DataFrame:
    """Pairs of names (name_a < name_b) of a release with Jaccard index >= numerator/denominator."""
    sets = trigrams(names)
    tokens = sets.select("release_id", "name", "n", F.explode("grams").alias("gram"))
    freq = tokens.groupBy("release_id", "gram").agg(F.count(F.lit(1)).alias("freq"))
    # Smallest overlap a qualifying partner can have: ceil(t * n), in integers.
    need = F.floor((F.col("n") * numerator + denominator - 1) / denominator)
    order = Window.partitionBy("release_id", "name").orderBy("freq", "gram")
    prefix = (
        tokens.join(freq, ["release_id", "gram"])
        .withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= F.col("n") - need + 1)
        .select("release_id", "gram", "name", "n")
    )
    a = prefix.select("release_id", "gram", F.col("name").alias("name_a"), F.col("n").alias("n_a"))
    b = prefix.select("release_id", "gram", F.col("name").alias("name_b"), F.col("n").alias("n_b"))
    candidates = (
        a.join(b, ["release_id", "gram"])
        .filter(F.col("name_a") < F.col("name_b"))
        .filter(F.col("n_b") * denominator >= F.col("n_a") * numerator)
        .filter(F.col("n_a") * denominator >= F.col("n_b") * numerator)
        .select("release_id", "name_a", "name_b")
        .distinct()
    )
    ga = sets.select("release_id", F.col("name").alias("name_a"), F.col("grams").alias("ga"))
    gb = sets.select("release_id", F.col("name").alias("name_b"), F.col("grams").alias("gb"))
    scored = (
        candidates.join(ga, ["release_id", "name_a"])
        .join(gb, ["release_id", "name_b"])
        .withColumn("inter", F.size(F.array_intersect("ga", "gb")))
        .withColumn("union", F.size(F.array_union("ga", "gb")))
    )
    return scored.filter(F.col("inter") * denominator >= F.col("union") * numerator).select(
        "release_id", "name_a", "name_b", (F.col("inter") / F.col("union")).cast("double").alias("similarity")
    )
