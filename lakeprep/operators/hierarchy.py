"""Walks over a parent-pointer hierarchy (each node names at most one parent).

Walks double their pointers: the number of rounds is the logarithm of the depth.
Their state holds one row per node and is checkpointed every round, so a lost
executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.session import cut_lineage


def _next_pointers(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, nxt): the parent when it names an existing node, else NULL."""
    ids = nodes.select(F.col(id_col).alias("__pid")).distinct()
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("__p"))
    linked = edges.join(ids, edges["__p"] == ids["__pid"], "left")
    # A node listed more than once keeps its smallest valid parent, so every
    # node has exactly one pointer.
    return linked.groupBy("id").agg(F.min("__pid").alias("nxt"))


def _walked(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per node: ``ptr``, where its walk is, after ``dist`` steps, whether it has
    ended (``done``), and ``low``, the smallest node it has passed.

    Each round every node jumps to its pointer's pointer.  A pointer that has
    travelled further than the number of nodes is on a loop and has passed all of it.
    """
    nxt = _next_pointers(nodes, id_col, parent_col)
    n = nodes.select(F.col(id_col)).distinct().count()
    ends = nxt.select(F.col("id").alias("ptr"), F.col("nxt").isNull().alias("done"))
    first = nxt.select("id", F.coalesce("nxt", "id").alias("ptr"), F.when(F.col("nxt").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"), F.col("id").alias("low"))
    state = cut_lineage(first.join(ends, "ptr").select("id", "ptr", "dist", "done", "low"))
    while not state.filter(~F.col("done") & (F.col("dist") <= n)).isEmpty():
        hop = state.select(F.col("id").alias("ptr"), F.struct("ptr", "dist", "done", "low").alias("to"))

        def after(mine: str, moved: Column) -> Column:
            return F.when(F.col("done"), F.col(mine)).otherwise(moved).alias(mine)

        state = cut_lineage(
            state.join(hop, "ptr").select(
                "id", after("ptr", F.col("to.ptr")), after("dist", F.col("dist") + F.col("to.dist")),
                after("done", F.col("to.done")), after("low", F.least("low", "to.low")),
            )
        )
    return state


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per node: ``depth``, the steps until the parent is NULL or names no node,
    and ``top``, the node where the walk stops.  Both are NULL when the walk
    revisits a node (a loop)."""
    return _walked(nodes, id_col, parent_col).select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
    )


def subtree_sums(nodes: DataFrame, id_col: str, parent_col: str, amounts: DataFrame, amount: str) -> DataFrame:
    """Per node: ``total``, the sum of ``amount`` over itself and all nodes below.

    ``amounts`` has one row per node.  The members of a loop are below each other and
    share one total.  After round ``k`` a node has summed all nodes less than ``2^k``
    steps below it and adds those of the nodes that are exactly so far away.
    """
    walked = _walked(nodes, id_col, parent_col)
    looped = walked.filter("not done").select(F.col("ptr").alias("id")).distinct().withColumn("on_loop", F.lit(True))
    # A loop is one node, named after its smallest member, and has no parent.
    named = walked.join(looped, "id", "left").select("id", F.when(F.col("on_loop"), F.col("low")).otherwise(F.col("id")).alias("name"), "on_loop")
    parents = named.select(F.col("id").alias("nxt"), F.col("name").alias("ptr"))
    up = _next_pointers(nodes, id_col, parent_col).join(named, "id").join(parents, "nxt", "left")
    places = up.groupBy("name").agg(F.max(F.when(F.col("on_loop").isNull(), F.col("ptr"))).alias("ptr"))
    own = named.join(amounts.select(F.col(id_col).alias("id"), F.col(amount).alias("own")), "id").groupBy("name").agg(F.sum("own").alias("total"))
    state = cut_lineage(places.join(own, "name"))
    while not state.filter("ptr is not null").isEmpty():
        below = state.filter("ptr is not null").groupBy(F.col("ptr").alias("name")).agg(F.sum("total").alias("more"))
        hop = state.select(F.col("name").alias("ptr"), F.col("ptr").alias("next"))
        summed = state.join(below, "name", "left").join(hop, "ptr", "left")
        state = cut_lineage(summed.select("name", F.col("next").alias("ptr"), (F.col("total") + F.coalesce("more", F.lit(0))).alias("total")))
    return named.join(state, "name").select(F.col("id").alias(id_col), "total")
