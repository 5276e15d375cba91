"""Profiles of text fields as they arrive, before any conforming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tildeflow.functions.text import UNICODE_WHITESPACE


def field_profile(entries: DataFrame, table_name: str, lineage: Sequence[str]) -> DataFrame:
    """Per release and text field: gaps, distinct values, longest value, and codes made of digits.

    ``zero_led`` counts codes such as ``004627``, which lose their zeros when a reader takes them for numbers.
    Equal values are counted first, so each distinct value is examined once and a very common one is no burden.
    """
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in entries.columns if c not in lineage]
    values = entries.select("release_id", F.inline(F.array(*fields))).groupBy("release_id", "field", "value")
    stripped = F.btrim("value", F.lit(UNICODE_WHITESPACE))
    values = values.agg(F.count(F.lit(1)).alias("n")).withColumn("code", F.when(stripped != "", stripped))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return values.groupBy(F.lit(table_name).alias("table_name"), "release_id", "field").agg(
        F.sum("n").alias("rows"),
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(F.col("value").isNotNull() & F.col("code").isNull()).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.coalesce(F.bool_and(F.col("code").rlike(r"^[0-9]+\z")), F.lit(False)).alias("all_digits"),
        rows_where(F.col("code").rlike(r"^0[0-9]+\z")).alias("zero_led"),
    )
