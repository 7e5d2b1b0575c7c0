"""Communities of a weighted graph that is stored as a table of links.

The modularity Q of a division adds up, over its communities, L/m - (d/2m)^2: L is the
weight of the links inside, d the sum of its nodes' degrees, m the weight of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.components import connected_components
from tickerlens.operators.steps import Steps

#: Changes that raise Q by less are not worth making; this also ends the search.
LEAST_GAIN = 1e-10


def _best_moves(both: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """(node, degree, source, target, gain) for each node that raises Q most by going to ``target``."""
    sums = nodes.groupBy(F.col("community").alias("target")).agg(F.sum("degree").alias("sum"))
    there = nodes.select(F.col("node").alias("b"), F.col("community").alias("target"))
    near = both.join(there, "b").select(F.col("a").alias("node"), "target", "weight")
    # Each node may also stay, or leave for a new community: its own name with a mark that no other name has.
    none = F.lit(0).cast("long").alias("weight")
    stay = nodes.select("node", F.col("community").alias("target"), none)
    alone = nodes.select("node", F.concat(F.lit("\x00"), "node").alias("target"), none)
    near = near.unionByName(stay).unionByName(alone).groupBy("node", "target").agg(F.sum("weight").alias("weight"))
    options = near.join(nodes, "node").join(sums, "target", "left").withColumn("own", F.col("target") == F.col("community"))
    others = F.coalesce("sum", F.lit(0)) - F.when(F.col("own"), F.col("degree")).otherwise(0)
    value = F.col("weight") / F.lit(float(total)) - F.col("degree") * others.cast("double") / F.lit(2.0 * total * total)
    best = options.withColumn("value", value).groupBy("node", "degree", F.col("community").alias("source")).agg(
        F.max(F.when(F.col("own"), F.col("value"))).alias("now"),
        F.max(F.when(~F.col("own"), F.struct("value", "target"))).alias("best"),
    )
    gain = (F.col("best.value") - F.col("now")).alias("gain")
    return best.select("node", "degree", "source", "best.target", gain).where(F.col("gain") > LEAST_GAIN)


def _moved(steps: Steps, both: DataFrame, nodes: DataFrame, total: int) -> DataFrame | None:
    """``nodes`` after many moves at once that together raise Q, or None if no move does.

    In one step a community either loses nodes or gains some, as its best move has it. A
    node that goes after others counts as if it had no links to them, which bounds its
    gain from below. The best move of all is always made.
    """
    moves = steps.keep(_best_moves(both, nodes, total))
    if moves.isEmpty():
        return None
    leaves = moves.select(F.col("source").alias("side"), F.struct("gain", "node", F.lit(True).alias("loses")).alias("move"))
    joins = moves.select(F.col("target").alias("side"), F.struct("gain", "node", F.lit(False).alias("loses")).alias("move"))
    roles = leaves.unionByName(joins).groupBy("side").agg(F.max("move").getField("loses").alias("loses"))
    losing = roles.where("loses").select(F.col("side").alias("source"))
    gaining = roles.where("NOT loses").select(F.col("side").alias("target"))
    before = [Window.partitionBy(side).orderBy(F.desc("gain"), "node").rowsBetween(Window.unboundedPreceding, -1) for side in ("source", "target")]
    ahead = sum(F.coalesce(F.sum("degree").over(w), F.lit(0)) for w in before)
    open_ = moves.join(losing, "source").join(gaining, "target").withColumn("ahead", ahead.cast("double"))
    least = F.col("gain") - F.col("degree") * F.col("ahead") / F.lit(2.0 * total * total)
    made = open_.where(least > LEAST_GAIN).select("node", "target")
    return steps.keep(nodes.join(made, "node", "left").select("node", "degree", F.coalesce("target", "community").alias("community")))


def _settled(steps: Steps, both: DataFrame, nodes: DataFrame, total: int) -> tuple[DataFrame, bool]:
    """``nodes`` after all moves that raise Q, and whether there were any."""
    changed = False
    while (better := _moved(steps, both, nodes, total)) is not None:
        nodes, changed = better, True
    return nodes, changed


def _between(both: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links ``both`` with the communities ``of_a`` and ``of_b`` of their ends."""
    own = nodes.select(F.col("node").alias("a"), F.col("community").alias("of_a"))
    return both.join(own, "a").join(own.select(F.col("a").alias("b"), F.col("of_a").alias("of_b")), "b")


def _merged(steps: Steps, both: DataFrame, nodes: DataFrame, total: int) -> tuple[DataFrame, bool]:
    """``nodes`` after whole communities have moved together like single nodes, and whether any did."""
    links = _between(both, nodes).where("of_a <> of_b").groupBy(F.col("of_a").alias("a"), F.col("of_b").alias("b")).agg(F.sum("weight").alias("weight"))
    whole = nodes.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")).withColumn("community", F.col("node"))
    whole, changed = _settled(steps, steps.keep(links), steps.keep(whole), total)
    if not changed:
        return nodes, False
    names = whole.select(F.col("node").alias("community"), F.col("community").alias("joined"))
    return steps.keep(nodes.join(names, "community").select("node", "degree", F.col("joined").alias("community"))), True


def _connected(steps: Steps, both: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with each community cut into its connected parts, named by their smallest node. This never lowers Q."""
    roots = connected_components(_between(both, nodes).where("of_a = of_b").select("a", "b"))
    return steps.keep(nodes.join(roots, "node", "left").select("node", "degree", F.coalesce("root", "node").alias("community")))


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for every node of the ``links`` (a, b, weight): a division whose Q no single step raises.

    ``links`` names each pair of different nodes once, with a positive whole weight. A
    community bears the name of its smallest node, and its own links connect it. Neither
    moving a node nor merging two communities raises Q. Equal links give equal communities.
    No links give no rows.
    """
    steps = Steps(links.sparkSession, "communities")
    links = steps.keep(links.select("a", "b", "weight"))
    both = steps.keep(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    total = (both.agg(F.sum("weight")).first()[0] or 0) // 2
    nodes = steps.keep(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("community", F.col("node")))
    changed = total > 0
    while changed:
        nodes, moved = _settled(steps, both, nodes, total)
        nodes, merged = _merged(steps, both, nodes, total)
        changed = moved or merged
        if changed:
            nodes = _connected(steps, both, nodes)
    return nodes.select("node", "community")
