"""Groups of linked rows, with joins and aggregates only: candidate pairs by shared keys, and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.batches import stored

#: Nodes that share a key are compared pair by pair up to this number.
FEW = 4


def _is_star_forest(links: DataFrame) -> bool:
    """True if every node has one smaller neighbour at most, and none that has one is a neighbour of larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    sums = ends.groupBy("node").agg(F.sum("below").alias("below"), F.sum("above").alias("above"))
    return sums.where("below > 1 OR (below > 0 AND above > 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Links are turned to the smallest neighbour again and again, first from the
    larger side, then from the smaller one, until only stars are left; this
    takes a number of rounds that grows with the logarithm of the table. A node
    with very many links is met by an aggregate or by a join that Spark can
    split. Rows with a null end and links of a node to itself add nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while not _is_star_forest(links):
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links", links, least)
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("link"))
        links = stored(small.select("link.*").where("a <> b").distinct(), "links", large, least)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def linked_by_meetings(meetings: DataFrame, compare: Callable[[DataFrame], DataFrame], near: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Links (a, b) that connect all nodes which share a key and which ``compare`` finds similar.

    ``meetings`` holds (key, node); ``compare`` takes pairs (a, b) and returns
    those that are similar. With ``near``, ``meetings`` also holds a ``mark`` of
    each node, and pairs whose marks don't satisfy it are dropped where they arise.

    Where few nodes meet, all pairs are compared. Where many do, each is
    compared with some hubs first. Nodes that this leaves apart from the others
    are compared with more hubs, and in the end with all of them, but never with
    those that links connect them to already.
    """
    columns = ["node", "mark"] if near else ["node"]

    def met(nodes: DataFrame, others: DataFrame, which: str) -> DataFrame:
        both = nodes.join(others.select("key", *[F.col(c).alias(f"other_{c}") for c in others.columns if c != "key"]), "key").where(which)
        if near:
            both = both.where(near("mark", "other_mark"))
        return both.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))

    sizes = stored(meetings.groupBy("key").count().where("count > 1"), "block-sizes")
    meetings = stored(meetings.join(sizes, "key"), "blocks", sizes)
    few, many = (meetings.where(which).select("key", *columns) for which in (F.col("count") <= FEW, F.col("count") > FEW))
    links, apart = None, many
    for seeds in (4, 16, None):
        hubs = many
        if seeds:
            order = F.xxhash64("node", F.pmod("key", F.lit(seeds)))
            hubs = many.groupBy("key").agg(F.min(F.struct(order, *many.columns[1:])).alias("hub"))
            hubs = stored(hubs.select("key", *[F.col("hub")[c].alias(c) for c in many.columns[1:]]), "hubs")
        if links is None:
            found = compare(met(few, few, "node < other_node").union(met(many, hubs, "node <> other_node")).distinct())
            links = stored(found, "similar", found, hubs)
            many = stored(many, "crowded", meetings)
        else:
            found = compare(met(apart, hubs, "component <> other_component").distinct())
            links = stored(links.union(found), "similar", links, found, hubs, apart)
        if seeds is None or many.isEmpty():
            break
        reached = connected_components(links)
        many = stored(many.select("key", *columns).join(reached, "node", "left").select("key", *columns, F.coalesce("component", "node").alias("component")), "labelled", many)
        main = stored(many.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component"))["component"].alias("main")), "main")
        apart = stored(many.join(main, "key").where("component <> main").select(many.columns), "apart", main)
        if apart.isEmpty():
            break
    return links
