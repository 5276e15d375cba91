"""Access to the landed tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a landed data folder.
RELEASES = "releases"
RELEASE_ARCHIVES = "release_archives"
RELEASE_FILES = "release_files"
PRODUCT_ENTRIES = "product_entries"
PATENT_ENTRIES = "patent_entries"
EXCLUSIVITY_ENTRIES = "exclusivity_entries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table lazily; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
