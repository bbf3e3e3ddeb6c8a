"""Connected components of an undirected graph, as DataFrame rounds.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Plain label
propagation needs as many rounds as the graph's diameter; the star steps need
O(log^2 n) rounds on any graph.  Each step is a partial ``min`` aggregate and one
equi-join, never a neighbour list.  A hub vertex (a placeholder device ID shared
by millions of rows) would bring all its edges to one task of that join; hubs are
few, so their minima are broadcast and their edges stay where they are.

Labels are the smallest vertex of each component in the ID type's ordering
(numeric for integers, code-point order for strings).  Each round's edge set is
checkpointed to the reliable checkpoint folder, which cuts the lineage and lets
a lost executor be recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.session import fits_broadcast, materialize

#: Edges of one vertex from which it counts as a hub.
HUB_EDGES = 1_000_000


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the star rounds exceed their limit."""


def _distinct_links(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected edges as (hi, lo), each once.  An edge with one NULL end becomes a
    loop, which only names its vertex."""
    return (edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
            .where(F.col("hi").isNotNull()).distinct())


def _with_minimum(edges: DataFrame, mins: DataFrame, vertex: str, hubs: DataFrame | None) -> DataFrame:
    """``edges`` joined to their vertex's row of ``mins``."""
    if hubs is None:
        return edges.join(mins, vertex)
    hubs = F.broadcast(hubs.select(F.col("node").alias(vertex)))
    of_hubs = F.broadcast(mins.join(hubs, vertex, "left_semi"))
    return edges.join(of_hubs, vertex) \
        .unionByName(edges.join(hubs, vertex, "left_anti").join(mins, vertex))


def _large_star(e: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's closed neighbourhood."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("mv")) \
        .select("u", F.least("u", "mv").alias("m"))
    return (_with_minimum(both.where(F.col("v") > F.col("u")), mins, "u", hubs)
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .distinct())


def _small_star(e: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (_with_minimum(e, mins, "hi", hubs).where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    kept = mins.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(kept).distinct()


def _survey(e: DataFrame, hub_edges: int) -> tuple[int, DataFrame | None]:
    """How many vertices break the star shape, and the hubs, if any.

    An edge's larger end with two smaller neighbours breaks it, and so does a vertex
    that is both a larger and a smaller end.  Neither star step gives a vertex more
    edges to join on than it has here, so one list of hubs serves both."""
    ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")) \
        .unionByName(e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"),
                              F.lit(1).alias("as_lo")))
    per_node = ends.groupBy("node").agg(F.sum("as_hi").alias("h"), F.sum("as_lo").alias("l"))
    is_hub = F.col("h") + F.col("l") >= hub_edges
    unsettled, n_hubs = per_node.agg(
        F.count_if((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") >= 1))), F.count_if(is_hub)).first()
    if not unsettled or not n_hubs:
        return unsettled, None
    hubs = materialize(per_node.where(is_hub).select("node"))
    return unsettled, hubs if fits_broadcast(hubs) else None


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", id_col: str = "id",
                         max_rounds: int = 64, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``(id, component)`` for every vertex, isolated ones and IDs seen only on
    edges included; ``component`` is the smallest ID reachable from ``id``.
    ``edges`` is read once."""
    links = materialize(_distinct_links(edges, src, dst))
    e = links.where(F.col("hi") != F.col("lo"))
    for _ in range(max_rounds + 1):
        unsettled, hubs = _survey(e, hub_edges)
        if not unsettled:
            break
        e = materialize(_small_star(_large_star(e, hubs), hubs))
    else:
        raise ComponentsDidNotConverge(f"no fixed point after {max_rounds} rounds")

    ids = links.select(F.col("hi").alias(id_col)).unionByName(links.select(F.col("lo").alias(id_col)))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(id_col))
    ids = ids.where(F.col(id_col).isNotNull()).distinct()
    # At the fixed point every non-root vertex has exactly one edge, to its root.
    roots = e.select(F.col("hi").alias("id"), F.col("lo").alias("root"))
    return ids.select(F.col(id_col).alias("id")).join(roots, "id", "left") \
        .select("id", F.coalesce("root", "id").alias("component"))
