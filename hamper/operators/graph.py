"""Graph operators expressed as iterated DataFrame joins.

Each iteration is a join plus an aggregation; the loop state is checkpointed
(to the session's checkpoint folder) so the plan and lineage stay short and a
lost executor recomputes at most one step.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hamper.sources.workspace import stored


def star_edges(members: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Link every member of a key group to the group's smallest id (no pairs within a group).

    Rows with a null in any key column are not linked.
    """
    keyed = members.select(F.col(id_col).alias("src"), *key_cols)
    for c in key_cols:
        keyed = keyed.where(F.col(c).isNotNull())
    mins = keyed.groupBy(*key_cols).agg(F.min("src").alias("dst"))
    return keyed.join(mins, key_cols).select("src", "dst").where(F.col("src") != F.col("dst"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component = smallest id reachable through undirected `edges` (src, dst).

    Repeated contraction: every node merges into the neighbour that comes first in an order
    drawn anew each round, then the edges are renamed to the merged nodes. The number of nodes
    falls by a constant factor a round, whatever the shape of the graph, until no edge is left.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stored(both.where(F.col("src") != F.col("dst")).distinct())
    labels = links.select(F.col("src").alias("id"), F.col("src").alias("label")).distinct()
    turn = 0
    while not links.isEmpty():
        turn += 1
        first = links.groupBy("src").agg(F.min(F.struct(F.xxhash64("dst", F.lit(turn)), "dst")).alias("near"))
        own = F.struct(F.xxhash64("src", F.lit(turn)), F.col("src").alias("dst"))
        into = stored(first.select(F.col("src").alias("node"), F.least("near", own)["dst"].alias("into")))
        further = into.select(F.col("node").alias("into"), F.col("into").alias("next"))
        merged = stored(into.join(further, "into").select("node", F.col("next").alias("into")))
        labels = stored(labels.join(merged, F.col("label") == F.col("node"), "left")
                        .select("id", F.coalesce("into", "label").alias("label")))
        links = stored(links.join(merged.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
                 .join(merged.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
                 .where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
                 .distinct())
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    found = labels.join(smallest, "label").select("id", "component")
    return (vertices.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
              checkpoint_every: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph; edges (src, dst, weight). Returns (node, rank).

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w / outweight(u) + D/N), with D the
    rank held by nodes without outgoing edges. Each step is one job: the new ranks
    are cached while the same pass measures D and the largest relative change
    (observed metrics), and every `checkpoint_every` steps the ranks are
    checkpointed so lineage stays short. Stops when the change is below `tol`;
    the total change shrinks by the damping factor each step.
    """
    e = edges.select("src", "dst", F.col("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for i in count(1):
        # One pass over the ranks (so the plan grows linearly between checkpoints): each
        # node emits its contribution along every out-edge plus one row carrying itself.
        base = (1 - damping) / n + damping * dangling / n
        spread = ranks.join(norm, ranks["node"] == norm["src"], "left").select(F.explode(F.array(
            F.struct(F.col("dst").alias("key"), (F.col("rank") * F.col("p")).alias("c"),
                     F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("has_out")),
            F.struct(F.col("node").alias("key"), F.lit(0.0).alias("c"), F.col("rank").alias("old"),
                     F.col("has_out").alias("has_out")))).alias("x")).select("x.*").where(F.col("key").isNotNull())
        stepped = (spread.groupBy(F.col("key").alias("node"))
                   .agg(F.max("has_out").alias("has_out"), F.max("old").alias("old"), F.sum("c").alias("c"))
                   .select("node", "has_out", "old", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank")))
        obs = Observation(f"pagerank_{uuid.uuid4().hex[:8]}")
        stepped = stepped.observe(
            obs, F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("change")).drop("old")
        if i % checkpoint_every == 0:
            new = stepped.checkpoint()
        else:
            new = stepped.persist()
            new.count()
        metrics = obs.get
        if previous is not None:
            previous.unpersist()
        previous = new if i % checkpoint_every else None
        ranks = new
        dangling = metrics["dangling"] or 0.0
        if metrics["change"] is not None and metrics["change"] < tol:
            break
    return ranks.select("node", "rank")
