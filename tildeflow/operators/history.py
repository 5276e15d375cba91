"""Release-to-release comparisons and incrementally merged histories.

Releases of a registry are ordered by publication time, then release id.
Comparisons pair each release with its predecessor through a small release
table, so products of all releases are compared in one join instead of one
job per release pair.

Histories are stored tables merged one release at a time.  A merge is a
union of the stored rows and the release's rows followed by one aggregation
per key (earliest first, latest last, summed release count).  A log of
merged releases makes merging idempotent: a release already in the log
changes nothing, and because min/max/sum are order-free, merging releases
out of order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tildeflow.plans import storage
from tildeflow.session import checkpoint_root

EXTRACT = "extract"


def ordered_extract_releases(releases: DataFrame) -> DataFrame:
    """Extract releases with their registry, order key and previous extract release."""
    w = Window.partitionBy("registry").orderBy("published_at", "release_id")
    return releases.filter(F.col("delivery") == EXTRACT).select(
        "registry",
        "release_id",
        "published_at",
        F.lag("release_id").over(w).alias("previous_release_id"),
    )


def _pairs(releases: DataFrame) -> DataFrame:
    return ordered_extract_releases(releases).filter(F.col("previous_release_id").isNotNull())


def release_product_diff(releases: DataFrame, products: DataFrame) -> DataFrame:
    """Products added, removed or with a changed status set between consecutive extract releases."""
    pairs = _pairs(releases).select("registry", "release_id", "previous_release_id")
    statuses = products.groupBy("release_id", "application_number", "product_number").agg(
        F.array_sort(F.collect_set("marketing_status")).alias("statuses")
    )
    current = statuses.join(pairs, "release_id").select(
        "registry", "release_id", "previous_release_id", "application_number", "product_number",
        F.col("statuses").alias("cur"),
    )
    previous = statuses.join(
        pairs.withColumnRenamed("release_id", "next_id").withColumnRenamed("previous_release_id", "release_id"),
        "release_id",
    ).select(
        "registry",
        F.col("next_id").alias("release_id"),
        F.col("release_id").alias("previous_release_id"),
        "application_number",
        "product_number",
        F.col("statuses").alias("prev"),
    )
    keys = ["registry", "release_id", "previous_release_id", "application_number", "product_number"]
    both = current.join(previous, keys, "full_outer")
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(F.col("cur") != F.col("prev"), F.lit("status_changed"))
    )
    return both.select(*keys, change.alias("change")).filter(F.col("change").isNotNull())


def product_uuid_lineage(releases: DataFrame, products: DataFrame) -> DataFrame:
    """Old and new identifiers of a product whose status changed between consecutive extract releases."""
    pairs = _pairs(releases).select("registry", "release_id", "previous_release_id")
    ids = products.select(
        "release_id", "application_number", "product_number", "product_uuid", "marketing_status"
    ).distinct()
    key = ["release_id", "application_number", "product_number", "product_uuid"]
    current = ids.join(pairs, "release_id")
    previous = ids.join(
        pairs.withColumnRenamed("release_id", "next_id").withColumnRenamed("previous_release_id", "release_id"),
        "release_id",
    ).select(
        "registry",
        F.col("next_id").alias("release_id"),
        F.col("release_id").alias("previous_release_id"),
        "application_number",
        "product_number",
        "product_uuid",
        "marketing_status",
    )
    new_only = current.join(previous.select(*key), key, "left_anti")
    old_only = previous.join(current.select(*key), key, "left_anti")
    pair_key = ["registry", "release_id", "previous_release_id", "application_number", "product_number"]
    return old_only.select(
        *pair_key, F.col("product_uuid").alias("old_uuid"), F.col("marketing_status").alias("old_status")
    ).join(
        new_only.select(
            *pair_key, F.col("product_uuid").alias("new_uuid"), F.col("marketing_status").alias("new_status")
        ),
        pair_key,
    ).select(*pair_key, "old_uuid", "old_status", "new_uuid", "new_status")


class ReleaseHistory:
    """A stored history keyed by ``key`` and merged one release (or one round of releases) at a time.

    Rows handed to :meth:`merge` carry the key, ``first`` and ``last``
    (structs ordered by publication time then release id, ``last`` possibly
    carrying extra fields) and ``release_count`` (1 per release).  Stored
    versions are immutable folders; each merge writes the next version, which
    also cuts the lineage of the iterative job.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], extra: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.extra = list(extra)
        checkpoint_root(spark)
        log = self.merged_releases()
        # Reopening a stored history continues from its latest version.
        self.version = 0 if log is None else int(log.agg(F.max("version")).first()[0] or 0)

    @property
    def log_path(self) -> str:
        return f"{self.root}/merged_releases"

    def _version_path(self, n: int) -> str:
        return f"{self.root}/history/v{n:06d}"

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(self._version_path(self.version))

    def merged_releases(self) -> DataFrame | None:
        """The log of merged releases (registry, release_id, published_at, version), or None."""
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def merge(self, rows: DataFrame, releases: DataFrame) -> None:
        """Merge the rows of ``releases`` (release_id, registry, published_at) not merged before."""
        log = self.merged_releases()
        fresh = releases.select("registry", "release_id", "published_at").distinct()
        if log is not None:
            fresh = fresh.join(log.select("release_id"), "release_id", "left_anti")
        fresh = fresh.checkpoint(eager=True)
        if fresh.isEmpty():
            return
        new_rows = rows.join(fresh.select("release_id"), "release_id", "left_semi").drop("release_id")
        history = self.current()
        cols = [*self.key, *self.extra, "first", "last", "release_count"]
        union = new_rows.select(*cols) if history is None else history.select(*cols).unionByName(new_rows.select(*cols))
        merged = union.groupBy(*self.key).agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in self.extra],
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("release_count").cast("bigint").alias("release_count"),
        )
        target = self.version + 1
        merged.write.mode("errorifexists").parquet(self._version_path(target))
        storage.append(fresh.withColumn("version", F.lit(target)), self.log_path)
        self.version = target


def history_rows(
    rows: DataFrame, releases: DataFrame, key: Sequence[str], extra: Sequence[str] = (), last_fields=()
) -> DataFrame:
    """One row per release and key, shaped for :class:`ReleaseHistory`.

    ``key`` includes ``registry``, which comes from ``releases``.
    ``last_fields`` are (name, aggregate) pairs computed within the release
    and carried in ``last``, so the stored value is the one of the latest
    release holding the key.
    """
    ordered = rows.join(releases.select("release_id", "registry", "published_at"), "release_id")
    grouped = ordered.groupBy("release_id", "published_at", *key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in extra],
        *[agg.alias(name) for name, agg in last_fields],
    )
    order = [F.col("published_at"), F.col("release_id")]
    return grouped.select(
        "release_id",
        *key,
        *extra,
        F.struct(*order).alias("first"),
        F.struct(*order, *[F.col(name) for name, _ in last_fields]).alias("last"),
        F.lit(1).cast("bigint").alias("release_count"),
    )


def latest_merged(history: ReleaseHistory) -> DataFrame:
    """Each registry's latest merged release."""
    log = history.merged_releases()
    if log is None:
        raise ValueError("the history has no merged release yet")
    return log.groupBy("registry").agg(F.max(F.struct("published_at", "release_id"))["release_id"].alias("latest_id"))


def merge_rounds(history: ReleaseHistory, rows: DataFrame, releases: DataFrame) -> None:
    """Merge releases in publication order, one round per position within the registry.

    Round k merges every registry's k-th extract release at once: registries
    never share keys, so this equals merging release by release, with as many
    passes as the longest registry has releases.  ``rows`` are computed once
    and stored by round, so each round reads only its own.
    """
    w = Window.partitionBy("registry").orderBy("published_at", "release_id")
    ranked = releases.select("registry", "release_id", "published_at", F.row_number().over(w).alias("round"))
    ranked = ranked.checkpoint(eager=True)
    rounds = [r["round"] for r in ranked.select("round").distinct().orderBy("round").collect()]
    placed = rows.join(ranked.select("release_id", "round"), "release_id").hint("rebalance", "round")
    placed = storage.stage(placed, "history-rounds", ["round"])
    for k in rounds:
        history.merge(placed.filter(F.col("round") == k).drop("round"), ranked.filter(F.col("round") == k))
