"""Connected components of a table of links, by star operations that halve the distance to each component's smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import stored


def _pulled(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger neighbours, or itself and its smaller ones, to the smallest of them all."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root): the smallest id of the component of every node that has a link.

    ``links`` has two id columns. Work and memory stay in proportion to the links;
    a node with very many links is combined before the shuffle. Each pass is
    written to the shared folder, so a lost executor repeats one pass at most.
    """
    links = stored(spark, links.toDF("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        links = stored(spark, _pulled(_pulled(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
