"""Connected components of products linked through shared patent numbers.

The graph is kept bipartite (product - patent) instead of expanding each
patent into all pairs of its products, so a patent listed for many products
costs one edge per product, not a quadratic number of pairs.

Components come from spreading the smallest label: each round, a node and the
node that names its label take the smallest label among its neighbours, then
every label is replaced by its own label (pointer jumping), so the number of
rounds grows with the logarithm of the component size, not its diameter.
Labels and edges are checkpointed, which cuts the lineage of the loop, lets a
lost executor resume from the last round, and leaves every join between two
plain shuffles that adaptive execution can split on a high-degree node.

Nodes are structs (release_id, kind, name, part) with kind 0 for products and
1 for patents, so within a release every product sorts before every patent
and the smallest node of a component is its smallest product key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tildeflow.session import checkpoint_root

NODE = ["release_id", "application_number", "product_number"]
PRODUCT, PATENT = 0, 1


def patent_edges(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct (release, product, patent number) links of products present in their release."""
    listed = products.select(*NODE).distinct()
    return patents.select(*NODE, "patent_number").distinct().join(listed, NODE, "left_semi")


def _node(release: Column, kind: int, name: Column, part: Column) -> Column:
    # ``part`` keeps two products apart whose joined keys happen to be equal.
    return F.struct(release.alias("release_id"), F.lit(kind).alias("kind"), name.alias("name"), part.alias("part"))


def _product_node() -> Column:
    key = F.concat("application_number", "product_number")
    return _node(F.col("release_id"), PRODUCT, key, F.col("application_number"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge list (a, b); label is the component's smallest node."""
    checkpoint_root(edges.sparkSession)
    edges = _both_ways(edges).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = labels.select("node", F.least("node", "b").alias("label")).checkpoint()
    while True:
        seen = edges.join(labels.withColumnsRenamed({"node": "b", "label": "seen"}), "b")
        seen = seen.groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        offers = labels.join(seen, "node").select(F.explode(F.array("node", "label")).alias("node"), "seen")
        offers = offers.groupBy("node").agg(F.min("seen").alias("seen"))
        hooked = labels.join(offers, "node").select(
            "node", F.least("label", "seen").alias("label"), F.col("label").alias("before")
        ).checkpoint()
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = hooked.join(parents, "label").select("node", F.col("parent").alias("label"), "before").checkpoint()
        labels = jumped.drop("before")
        if jumped.filter("label != before").isEmpty():
            return labels


def shared_patent_groups(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Per release, products linked by shared patents, with group id and size."""
    links = patent_edges(products, patents)
    edges = links.select(
        _product_node().alias("a"),
        _node(F.col("release_id"), PATENT, F.col("patent_number"), F.lit("")).alias("b"),
    )
    labels = components(edges).filter(F.col("node.kind") == PRODUCT)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    keys = links.select(*NODE).distinct().withColumn("node", _product_node())
    return keys.join(labels, "node").join(sizes, "label").select(
        *NODE, F.col("label.name").alias("group_id"), "group_size"
    )
