"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node, as rows (node, component): the smallest node it reaches.

    Alternates two steps until the links no longer change. The large-star step ties each
    node's larger neighbours to its smallest neighbour; the small-star step ties its
    smaller neighbours to their smallest. Both are a grouped minimum and a join on the
    node, so a node with very many links is pre-aggregated and its join can be split.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    seen = _summary(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a != b")
            .distinct()
        )
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(
            edges.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct(),
            "links",
        )
        now = _summary(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
