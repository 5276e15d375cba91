"""Physical plans: skewed keys are split, no Python runs in conforming or joins, filters reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tildeflow.jobs import conformed
from tildeflow.operators import enrich, reports


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_product_key_is_split(spark):
    conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000000",
    }
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        hot = F.col("id") % 10 < 4  # four rows in ten belong to one product key
        products = spark.range(20000).select(
            (F.col("id") % 2).alias("release_id"),
            F.lpad(F.col("id").cast("string"), 6, "0").alias("application_number"),
            F.lpad((F.col("id") % 3 + 1).cast("string"), 3, "0").alias("product_number"),
            *[F.lit("x").alias(c) for c in ("ingredient", "trade_name", "applicant_short", "strength", "te_code")],
            F.lit(None).cast("date").alias("approval_date"),
            F.lit(True).alias("is_rld"),
            F.lit("RX").alias("marketing_status"),
            F.lit("s").alias("source_id"),
            F.lit("u").alias("product_uuid"),
        )
        patents = spark.range(2_000_000).select(
            F.when(hot, F.lit(0)).otherwise(F.col("id") % 2).alias("release_id"),
            F.lpad(F.when(hot, F.lit(0)).otherwise(F.col("id") % 20000).cast("string"), 6, "0").alias("application_number"),
            F.when(hot, F.lit("001")).otherwise(F.lpad((F.col("id") % 3 + 1).cast("string"), 3, "0")).alias("product_number"),
            F.col("id").cast("string").alias("patent_number"),
            F.lit(None).cast("date").alias("patent_expiry_date"),
            F.lit(True).alias("is_drug_substance"),
            F.lit(False).alias("is_drug_product"),
            F.lit(None).cast("string").alias("patent_use_code"),
            F.lit(False).alias("is_delisted"),
            F.lit(None).cast("date").alias("submission_date"),
        )
        exclusivity = products.select(
            "release_id", "application_number", "product_number",
            F.lit("E").alias("exclusivity_code"), F.lit(None).cast("date").alias("exclusivity_end_date"),
        )
        gold = enrich.enrich(products, patents, exclusivity).filter(F.rand(1) < 1e-9)
        plan = _final_plan(gold)
        assert plan.count("SortMergeJoin(skew=true)") == 1, plan
        orphans = reports.orphans(patents, products, ["patent_number"]).filter(F.rand(1) < 1e-9)
        plan = _final_plan(orphans)
        assert plan.count("SortMergeJoin(skew=true)") == 1, plan
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_exclusivities_of_a_hot_key_stay_in_parts(spark):
    """Made-up listings: one product holds 1,000 exclusivities in eight partitions, and two patents."""
    key = [F.lit(1).alias("release_id"), F.lit("1").alias("application_number"), F.lit("1").alias("product_number")]
    products = spark.range(1).select(*key, F.lit("x").alias("name"))
    patents = spark.range(2).select(*key, F.col("id").alias("patent"))
    exclusivity = spark.range(0, 1000, 1, 8).select(*key, F.col("id").alias("code"))
    joined = enrich.join_listings(products, patents, exclusivity)
    assert joined.count() == joined.select("patent", "code").distinct().count() == 2000
    parts = enrich.gathered(exclusivity, ["release_id", "application_number", "product_number"])
    assert [len(r[enrich.GATHERED]) for r in parts.collect()] == [125] * 8


def test_no_python_in_conform_and_enrich(spark):
    folder = data_dir("sf0.01")
    for df in (conformed.silver_products(spark, folder), conformed.gold_view(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.01")
    plan = conformed.silver_patents(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(appl_no), Not(EqualTo(appl_no,))" in plan
    assert "extracted_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
