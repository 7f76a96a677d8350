"""Graph algorithms as iterated DataFrame joins and aggregates.

Neither algorithm materialises all pairs of a group: members of a shared group
are linked to its least member only. Each iteration's result is checkpointed
to the session's checkpoint folder, which keeps both the query plan and the
lineage short; a lost executor then costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an undirected link table;
    ``component`` is the smallest node reachable from it.

    Alternating large-star and small-star steps: each step re-points links at
    the least neighbour, so chains shrink by a factor per round and the rounds
    grow with the logarithm of the longest chain. It stops only when a round
    changes no link. Links with a null end and self-links are ignored.
    """
    from trailmix.session import work_dir

    work_dir(links.sparkSession)
    u, v = F.col("_u"), F.col("_v")
    ends = links.select(F.col(a).alias("_a"), F.col(b).alias("_b")).filter(F.col("_a") != F.col("_b"))
    edges = ends.select(F.greatest("_a", "_b").alias("_u"), F.least("_a", "_b").alias("_v")).distinct().checkpoint()
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(v, u))
        low = both.groupBy("_u").agg(F.least(F.min("_v"), u).alias("_m"))
        large = both.join(low, "_u").filter(v > u).select(v.alias("_u"), F.col("_m").alias("_v")).distinct()
        low = large.groupBy("_u").agg(F.min("_v").alias("_m"))
        small = large.join(low, "_u").filter(v != F.col("_m")).select(v.alias("_u"), F.col("_m").alias("_v"))
        edges = small.union(low.select("_u", "_m")).distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(v.alias("node"), v.alias("component")).distinct()
    return edges.select(u.alias("node"), v.alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of a link table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_u", "_v")), F.bit_xor(F.xxhash64("_v", "_u"))).first())


def connected_components(memberships: DataFrame, node: str, groups: list[str]) -> DataFrame:
    """``node, component``: nodes sharing any group are connected, directly or
    through others; ``component`` is the smallest node id of its component.

    Each group becomes a star around its least member, so a group of any size
    adds one link per member.
    """
    rows = memberships.select(F.col(node).alias("_n"), F.struct(*groups).alias("_g")).distinct()
    least = rows.groupBy("_g").agg(F.min("_n").alias("_hub"))
    found = link_components(rows.join(least, "_g"), "_n", "_hub").withColumnRenamed("node", "_n")
    nodes = rows.select("_n").distinct()
    return nodes.join(found, "_n", "left").select(F.col("_n").alias(node), F.coalesce("component", "_n").alias("component"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
    checkpoint_every: int = 1,
) -> DataFrame:
    """``node, score``: stationary vector of a walk that follows an out-edge in
    proportion to its weight with probability ``damping`` and otherwise jumps
    to a uniformly chosen node; nodes without out-edges always jump uniformly.
    Scores sum to 1. Iterates until no score changes by more than ``tolerance``.
    """
    from trailmix.session import work_dir

    work_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"), F.col(weight).cast("double").alias("_w"))
    nodes = e.select(F.col("_s").alias("_n")).union(e.select(F.col("_d").alias("_n"))).distinct().cache()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("_n").alias("node"), F.lit(None).cast("double").alias("score"))
    out = e.groupBy("_s").agg(F.sum("_w").alias("_tot"))
    probs = e.join(out, "_s").select("_s", "_d", (F.col("_w") / F.col("_tot")).alias("_p")).cache()
    has_out = out.select(F.col("_s").alias("_n"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(has_out, "_n", "left").select("_n", F.coalesce("_has_out", F.lit(False)).alias("_has_out")).cache()
    rank = nodes.select("_n", "_has_out", F.lit(1.0 / n).alias("_r")).cache()
    dangling = 1.0 - (rank.filter("_has_out").count() / n)
    base = (1.0 - damping) / n
    for i in range(max_rounds):
        contrib = probs.join(rank.select(F.col("_n").alias("_s"), "_r"), "_s").groupBy(F.col("_d").alias("_n")).agg(
            F.sum(F.col("_r") * F.col("_p")).alias("_c")
        )
        new = nodes.join(contrib, "_n", "left").select(
            "_n", "_has_out", (F.lit(base) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n))).alias("_r")
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        # One job per round: the largest change and the next round's dangling mass.
        stats = new.join(rank.select("_n", F.col("_r").alias("_old")), "_n").agg(
            F.max(F.abs(F.col("_r") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("_has_out"), F.col("_r")).otherwise(0.0)).alias("dangling"),
        ).first()
        rank.unpersist()
        rank = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] <= tolerance:
            break
    else:
        raise RuntimeError(f"scores still changed by more than {tolerance} after {max_rounds} rounds")
    probs.unpersist()
    return rank.select(F.col("_n").alias("node"), F.col("_r").alias("score"))
