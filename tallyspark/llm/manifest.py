"""A Merkle manifest: digests by which single rows of a dataset can be checked against one root.

Rows are leaves of one tree per group, and the groups' roots are leaves of a tree
above them. Every node carries the interval of leaf ranks that it covers. Intervals
nest, so a node's ancestors are the nodes whose intervals contain its own, and its
siblings are what its parent's interval holds besides. On each level nodes span the
same number of ranks, so containment is joined by that level's multiples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import stored

FAN_OUT = 16
NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of some columns: each ``-`` if null, else its length in bytes, a colon and its value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within each ``tree``, and the ``size`` of the tree, however large a tree is."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # These ids ascend by one within a task, whose number is in their upper bits.
    placed = stored(spark, ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "ordered")
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("from"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "task", (before - F.col("from")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """Inner nodes, a table for each level from the lowest: (tree, size, low, high, digest, children). A tree ends with its first single node."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels, span = leaves.select("tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest"), [], 1
    while span < most:
        place = F.floor(F.col("low") / F.lit(span * FAN_OUT)).alias("place")
        grouped = nodes.where(F.col("size") > span).groupBy("tree", "size", place).agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        digest = F.sha2(F.array_join("children.digest", ""), 256)
        nodes = stored(spark, grouped.select("tree", "size", F.element_at("children.low", 1).alias("low"), F.element_at("children.high", -1).alias("high"), digest.alias("digest"), "children"), "level")
        levels.append(nodes)
        span *= FAN_OUT
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, top): the digest that is left of each tree."""
    found = leaves.where("size = 1").select("tree", F.col("digest").alias("top"))
    for nodes in levels:
        found = found.unionByName(nodes.where("low = 0 and high = size").select("tree", F.col("digest").alias("top")))
    return found


def _joined_below(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """Attaches to each node the parent whose interval contains its own, as one more step before the parent's."""
    place = F.floor(F.col("low") / F.lit(span))
    above = parents.select(F.col("tree").alias("in"), F.col("low").alias("from"), F.col("high").alias("to"), "children", "steps", place.alias("there"), "above")
    inside = (F.col("tree") == F.col("in")) & (place == F.col("there")) & (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
    joined = nodes.join(above, inside)
    left = F.array_join(F.transform(F.filter("children", lambda c: c["high"] <= F.col("low")), lambda c: c["digest"]), "")
    right = F.array_join(F.transform(F.filter("children", lambda c: c["low"] >= F.col("high")), lambda c: c["digest"]), "")
    return joined.withColumn("steps", F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "steps")).drop("in", "from", "to", "children", "there")


def _proven(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``steps`` up to the top of their tree and on as ``above`` (tree, above, steps) has them."""
    known = None
    for i in reversed(range(len(levels))):
        own = levels[i].select("tree", "size", "low", "high", F.col("children").alias("below"))
        tops = own.where("low = 0 and high = size").join(above, "tree")
        if known is not None:
            tops = tops.unionByName(_joined_below(own, known, FAN_OUT ** (i + 2)))
        known = tops.withColumnRenamed("below", "children")
    placed = leaves.withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1)
    alone = placed.where("size = 1").join(above, "tree")
    return (alone.unionByName(_joined_below(placed.where("size > 1"), known, FAN_OUT)) if known is not None else alone).drop("low", "high", "size", "rank")


def with_proofs(spark: SparkSession, rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all groups) and ``steps``: the sibling digests ``left`` and ``right`` of each node up to the root.

    Leaves stand in the order of ``order_col`` (nulls first), ties in that of their
    digests; groups in the order of their names, null first. Repeated rows are leaves of
    their own. An empty table gives no rows. Rows should be slim, as they are shuffled:
    digests and keys, not texts. Other columns stay; their names must differ from the added ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), tree.alias("tree"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"))
    leaves = stored(spark, _ranked(spark, stored(spark, packed, "leaves"), ["order", "digest"]), "ranked")
    levels = _levels(spark, leaves)
    subroots = stored(spark, _tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest")), "subroots")
    groups = stored(spark, _ranked(spark, subroots, ["group"]), "ranked")
    upper = _levels(spark, groups)
    root = _tops(groups, upper).select("tree", F.struct(F.lit("").alias("subroot"), F.col("top").alias("root")).alias("above"), F.expr(NO_STEPS).alias("steps"))
    above = stored(spark, _proven(groups, upper, root).select(F.col("group").alias("tree"), F.struct(F.col("digest").alias("subroot"), "above.root").alias("above"), "steps"), "groups")
    return _proven(leaves, levels, above).select("row.*", "above.*", "steps")


def folded(digest: str | Column, steps: str | Column = "steps") -> Column:
    """The root that a row's digest leads to by its steps; the row is as it was if this is the dataset's root."""
    return F.aggregate(steps, F.col(digest) if isinstance(digest, str) else digest, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))


def proof_digest(steps: str | Column = "steps") -> Column:
    """SHA-256 of all siblings of a row, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
