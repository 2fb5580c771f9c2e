"""Iterative graph jobs over the technology-commodity network.

The jobs iterate joins and aggregates until nothing changes.  The number of
rounds is bounded by the depth of the network, not by its size; every round works on whole DataFrames, and the state is written with
``checkpoint()`` to the shared checkpoint folder so that lineage stays short
and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # make sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls equal (a missing mode is a mode of its own)."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed["_r_" + k]) for k in keys]
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def reachability(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Least fixed point of "a fuel is reachable when an active producer outputs it".

    ``inputs`` and ``outputs`` hold distinct (technology, mode, fuel) rows.  A
    (technology, mode) is active when all its inputs are reachable (one with
    no inputs always is); a fuel's depth is the smallest, over active
    producers, of 1 + the largest input depth.  Round k finds exactly the
    fuels of depth k, so the loop stops once a round adds nothing.
    Returns (fuel, depth) for reachable fuels.
    """
    key = ["technology", "mode"]
    inputs, outputs = _cut(inputs), _cut(outputs)
    n_in = inputs.groupBy(*key).agg(F.count(F.lit(1)).alias("n_in"))
    producers = _join_null_safe(outputs.select(*key).distinct(), n_in, key, "left")
    producers = _cut(producers.fillna(0, ["n_in"]))
    spark = inputs.sparkSession
    depth = spark.createDataFrame([], "fuel string, depth int")
    found = 0
    while True:
        reached = inputs.join(depth, "fuel").groupBy(*key).agg(
            F.count(F.lit(1)).alias("n_ok"), F.max("depth").alias("d"))
        active = _join_null_safe(producers, reached, key, "left").filter(
            (F.col("n_in") == 0) | (F.col("n_ok") == F.col("n_in"))
        ).select(*key, (F.coalesce(F.col("d"), F.lit(0)) + 1).alias("level"))
        new_depth = _cut(
            _join_null_safe(outputs, active, key).groupBy("fuel").agg(F.min("level").cast("int").alias("depth")))
        n = new_depth.count()
        depth = new_depth
        if n == found:
            break
        found = n
    return depth


def closure(start: DataFrame, links: DataFrame, node: str = "fuel") -> DataFrame:
    """``start`` with every node that can be reached from it over ``links`` (node, next).

    The other columns of ``start`` stay with what is reached from their row, so
    many searches run together.  Each round looks only at what the last one found.
    """
    links = _cut(links)
    known = found = _cut(start.distinct())
    while not found.isEmpty():
        step = found.join(links, node).drop(node).withColumnRenamed("next", node).select(*start.columns).distinct()
        found = _cut(step.join(known, start.columns, "left_anti"))
        known = _cut(known.union(found))
    return known


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected bipartite graph.

    ``links`` holds (technology, fuel) pairs; a technology and a fuel with the
    same text are different nodes.  Two steps alternate until nothing changes:
    every node links its larger neighbours to its smallest one, then its
    smaller ones.  Distances shrink by half, so the rounds grow with the
    logarithm of the network's diameter; in the end each node is linked to the
    smallest of its component.  Returns node_kind, name, component (the
    smallest name) and size.
    """
    def node(kind: str) -> Column:
        return F.struct(F.col(kind).alias("name"), F.lit(kind).alias("kind"))

    ends = links.select(node("technology").alias("x"), node("fuel").alias("y")).distinct()
    now = _cut(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")))
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _cut(large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct())
        if small.exceptAll(now).isEmpty() and now.exceptAll(small).isEmpty():
            break
        now = small
    labels = now.union(now.select("b", "b").distinct())
    sizes = labels.groupBy("b").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "b").select(
        F.col("a.kind").alias("node_kind"), F.col("a.name").alias("name"), F.col("b.name").alias("component"), F.col("size").cast("long"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of nodes that reach each other, for directed ``edges`` (a, b) between comparable values.

    Returns (component, node), where a group is named by its smallest node.
    Nodes that lie on no closed way are left out, or are groups of their own.
    Chains that lead nowhere are cut off first.  Then every node takes the
    smallest name that leads to it; a node that keeps its own name is in a group
    with all that lead back to it under that name.  What is left goes on.
    """
    left, groups = _cut(edges.select("a", "b").distinct()), None
    while True:
        while True:  # every node needs a way in and a way out
            kept = _cut(left.join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi").join(
                left.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
            done = kept.count() == left.count()
            left = kept
            if done:
                break
        if left.isEmpty():
            return groups if groups is not None else left.select(F.col("a").alias("component"), F.col("a").alias("node"))
        names = _cut(left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node")))
        while True:
            lead = left.join(names.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("component").alias("lower"))
            lowered = names.join(lead, "node", "left").withColumn("moved", F.coalesce(F.col("lower") < F.col("component"), F.lit(False)))
            lowered = _cut(lowered.select("node", F.least("component", "lower").alias("component"), "moved"))
            names = lowered.drop("moved")
            if lowered.filter("moved").isEmpty():
                break
        ends = left.join(names.withColumnsRenamed({"node": "a", "component": "from"}), "a").join(
            names.withColumnsRenamed({"node": "b", "component": "to"}), "b").filter(F.col("from") == F.col("to"))
        back = ends.select(F.struct("from", F.col("b").alias("at")).alias("node"), F.struct("from", F.col("a").alias("at")).alias("next"))
        roots = names.filter(F.col("node") == F.col("component")).select(F.struct(F.col("component").alias("from"), F.col("node").alias("at")).alias("node"))
        found = closure(roots, back, "node").select(F.col("node.from").alias("component"), F.col("node.at").alias("node"))
        groups = found if groups is None else groups.union(found)
        for end in ("a", "b"):
            left = left.join(found.select(F.col("node").alias(end)), end, "left_anti")
        left = _cut(left.select("a", "b"))


def gaining_components(edges: DataFrame, least: float = 1e-10) -> DataFrame:
    """Groups of :func:`strong_components` with a closed way whose ``gain`` adds up to more than 0.

    ``edges`` has a, b and gain.  Every node keeps the highest sum with which a
    way leads to it.  In a group of n nodes no way without repeats has n edges,
    so sums that still rise in round n come from a gaining loop.  Returns
    component and nodes (how many).
    """
    groups = strong_components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    inner = edges.join(groups.withColumnRenamed("node", "a"), "a").join(
        groups.withColumnsRenamed({"node": "b", "component": "other"}), "b").filter(F.col("component") == F.col("other"))
    inner = _cut(inner.groupBy("component", "a", "b").agg(F.max("gain").alias("gain")).join(sizes, "component"))
    sums = groups.select("component", "node", F.lit(0.0).alias("sum"))
    gaining, turn = inner.select("component", "nodes").limit(0), 0
    while not inner.isEmpty():
        turn += 1
        led = inner.join(sums.withColumnRenamed("node", "a"), ["component", "a"]).groupBy("component", F.col("b").alias("node")).agg(
            F.max(F.col("sum") + F.col("gain")).alias("led"))
        risen = sums.join(led, ["component", "node"], "left").withColumn("rises", F.coalesce(F.col("led") > F.col("sum") + least, F.lit(False)))
        risen = _cut(risen.select("component", "node", F.when(F.col("rises"), F.col("led")).otherwise(F.col("sum")).alias("sum"), "rises"))
        rising = inner.join(risen.filter("rises").select("component").distinct(), "component", "left_semi")
        gaining = gaining.union(_cut(rising.filter(F.col("nodes") <= turn).select("component", "nodes").distinct()))
        inner, sums = _cut(rising.filter(F.col("nodes") > turn)), risen.drop("rises")
    return gaining
