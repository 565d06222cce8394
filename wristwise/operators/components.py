"""Connected components of graphs given as edge lists."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wristwise.operators.joins import count_up_to, make_lookup_joiner, lookup
from wristwise.operators.tasks import Arrays, apply_per_group
from wristwise.session import Limits, materialize


def spanning_stars(edges: Arrays) -> Arrays:
    """Given (``node``, ``other``) edges, return one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"node": nodes, "other": nodes[roots]}


def find_connected_components(
    edges: DataFrame, keys: Sequence[str], max_task_edges: int | None = None
) -> DataFrame:
    """Return every ``node`` on an edge of each group's graph, with the smallest node in its component as ``root``.

    A graph with more than ``max_task_edges`` edges is first contracted by merging each node into the neighbour with
    the lowest hash (Lacki, Mirrokni and Wlodarczyk, 2018). This takes logarithmically many steps, even on a long
    chain. High-degree nodes and giant components are pre-aggregated and joined by lookup to avoid task skew.
    """
    keys = list(keys)
    max_task_edges = max_task_edges or Limits.of(edges.sparkSession).series_rows
    return _find_component_roots(edges, keys, max_task_edges, depth=0)


def _find_component_roots(
    edges: DataFrame, keys: list[str], max_task_edges: int, depth: int
) -> DataFrame:
    """Find each node's ``root`` by recursive contraction. At ``depth > 0``, it may be any node of the component."""
    endpoints = [col("node"), col("other")]
    undirected = edges.select(
        *keys, greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    edges = materialize(undirected.where(col("node") != col("other")).distinct())
    if count_up_to(edges, max_task_edges) <= max_task_edges:
        return apply_per_group(
            [edges], keys, spanning_stars, "node long, other long"
        ).withColumnRenamed("other", "root")

    min_hash_node = least(
        *(
            struct(xxhash64(endpoint, lit(depth)), endpoint.alias("id"))
            for endpoint in endpoints
        )
    )
    parents = materialize(
        edges.select(
            *keys,
            min_hash_node.alias("lowest"),
            explode(array(*endpoints)).alias("end"),
        )
        .groupBy(*keys, col("end").alias("node"))
        .agg(F.min("lowest")["id"].alias("parent"))
    )
    join_parents = make_lookup_joiner(parents, [*keys, "node"])
    for _ in range(2):
        edges = join_parents(edges).selectExpr(
            *keys, "other AS node", "parent AS other"
        )
    parent_roots = _find_component_roots(
        edges, keys, max_task_edges, depth + 1
    ).withColumnRenamed("node", "parent")
    root = coalesce("root", "parent").alias("root")
    members = lookup(parents, parent_roots, [*keys, "parent"], "left").select(
        *keys, "node", root
    )
    if depth:
        return members
    members = materialize(members.withColumnRenamed("root", "part"))
    roots = members.groupBy(*keys, "part").agg(F.min("node").alias("root"))
    return lookup(members, roots, [*keys, "part"]).select(*keys, "node", "root")
