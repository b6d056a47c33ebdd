"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots themselves.

    ``root`` is the smallest node reachable. Links are rewired towards the
    smallest neighbour, by turns from larger and from smaller nodes, until each
    component is a star around its root; the number of turns grows with the
    logarithm of the longest path. Minima are taken before the shuffle, so a
    node with very many links costs a task no more than its own share of them.
    """
    edges = stored(
        links.where("a <> b").selectExpr("greatest(a, b) as u", "least(a, b) as v").distinct(), "components"
    )
    state = _state(edges)
    while state[0]:
        turned = _towards_least(edges.union(edges.select("v", "u"))).where("v > u").selectExpr("v as u", "m as v")
        edges = stored(turned.distinct(), "components")
        small = _towards_least(edges)
        edges = stored(
            small.where("v <> m").selectExpr("v as u", "m as v").union(small.selectExpr("u", "m as v")).distinct(),
            "components",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.selectExpr("u as node", "v as root")


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
