"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and written to the session's shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Large-star and small-star steps take turns: the first hangs every larger
    neighbour of a node on the smallest one, the second the smaller ones. The
    number of links never grows, and each round is written to the session's
    checkpoint folder, so lost executors cost no earlier round. No step gathers
    the neighbours of a node in one place. Links of a node with itself and
    links with a null end are ignored.
    """
    down = settled(_downward(links.select("a", "b")))
    before = None
    while before != (state := _fingerprint(down)):
        before = state
        both = down.union(down.select("b", "a"))
        down = _downward(_hang(both, F.col("b") > F.col("a")))
        down = settled(_downward(_hang(down, F.lit(True))))
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end a to its smaller end b."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, which: Column) -> DataFrame:
    """Link each node a, and its neighbours b that ``which`` selects, to the least node around a."""
    least = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("least", "centre"))
    hung = links.where(which).join(least, F.col("a") == F.col("centre")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select("centre", "least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
