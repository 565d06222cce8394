"""Exact DBSCAN per group of points, without materializing all neighbour pairs.

A small group is clustered in one task. A large one is partitioned into grid *cells* small enough that all points
in a cell are neighbours (Gan and Tao, "DBSCAN Revisited", 2015). In up to three dimensions a cell has few
neighbours, and ``cell_search`` works on the cells alone. In higher dimensions:

1. All points in a dense cell are core points. Neighbours are counted only for the few points in sparse cells.
2. One representative core point per cell is linked to a subset of the others, merging cells into large *regions*.
3. All core points are linked, but only where two unmerged regions are within the search radius.
4. Clusters are numbered, and border points are assigned to the neighbouring cluster with the lowest id.

This avoids pairwise comparisons between the many points inside a dense region.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    lit,
    when,
)

from wristwise.functions.numbers import TOLERANCE, or_zero
from wristwise.functions.vectors import POINT, axes
from wristwise.operators.cell_search import MAX_CELL_UNITS, NOISE, CellSearch
from wristwise.operators.components import find_connected_components, spanning_stars
from wristwise.operators.groups import Groups
from wristwise.operators.joins import count_up_to, lookup
from wristwise.operators.proximity import TiledSpace
from wristwise.operators.series import POSITION, Series
from wristwise.operators.tasks import Arrays, label_rows
from wristwise.session import Limits, materialize, stage

DENSE_CELL_THRESHOLD = 32
EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class DBSCAN:
    """Density-based clustering of points with ``dimensions`` coordinates.

    ``tile_axes`` only affects performance; choose up to three coordinates that vary independently.
    """

    dimensions: int
    tile_axes: tuple[int, ...]
    radius: float = 0.5
    min_points: int = 5

    def cluster(self, points: Groups) -> Groups:
        """Add ``is_core`` and ``cluster_id``. Clusters are numbered from 0 by smallest core point id; -1 is noise."""
        schema = "is_core boolean, cluster_id int"
        use_cell_search = (
            len(self.tile_axes) == self.dimensions <= 3
            and self.min_points <= MAX_CELL_UNITS
        )
        search_cls = CellSearch if use_cell_search else _GridNeighbourSearch
        return points.map(
            lambda small_df: label_rows(
                [small_df], points.keys, points.row_id, self._solve, schema
            ),
            lambda _: search_cls(self.space, self.min_points, points).labelled_rows(),
        )

    @property
    def space(self) -> TiledSpace:
        return TiledSpace(self.dimensions, self.tile_axes, self.radius)

    def _solve(self, points: np.ndarray, _ids: np.ndarray) -> Arrays:
        adjacency = self.space.near(points, points)
        is_core = adjacency.sum(axis=1) >= self.min_points
        labels = np.full(len(points), NOISE)
        cluster_id = 0
        while (unvisited_core := np.flatnonzero(is_core & (labels == NOISE))).size:
            frontier = unvisited_core[:1]
            while frontier.size:
                reached = adjacency[frontier].any(axis=0) & (labels == NOISE)
                labels[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
            cluster_id += 1
        return {"is_core": is_core, "cluster_id": labels}


class _GridNeighbourSearch:
    """Four-step grid DBSCAN for large groups. Each distinct point is identified by ``node``, its smallest row id."""

    def __init__(self, space: TiledSpace, min_points: int, groups: Groups):
        self.space = space
        self.min_points = min_points
        self.groups = groups
        self.keys = list(groups.keys)
        self.by_node, self.by_region = [*self.keys, "node"], [*self.keys, "region"]
        self.meet = partial(self.space.meet, keys=self.keys, tasks=groups.large_tasks)

    def labelled_rows(self) -> DataFrame:
        points = self._points_in_cells()
        non_core = self._loners(points)
        core = points.join(non_core, self.by_node, "left_anti")
        representatives = core.where(col("node") == col("region"))
        core = stage(self._merged(core, self._likely_links(representatives)))
        core = self._merged(core, self._remaining_links(core))
        return lookup(
            self.groups.large, self._labels(core, non_core), [*self.keys, POINT]
        )

    def _points_in_cells(self) -> DataFrame:
        """Deduplicate points, keeping their row count as ``weight``. Each grid cell starts as its own ``region``."""
        cell_width = (
            self.space.radius / math.sqrt(self.space.dimensions) * (1 - TOLERANCE)
        )
        points = (
            self.groups.large.groupBy(*self.keys, POINT)
            .agg(F.count("*").alias("weight"), F.min(self.groups.row_id).alias("node"))
            .withColumn(
                "cell",
                array(*(floor(x / cell_width) for x in axes(self.space.dimensions))),
            )
        )
        points = materialize(points)
        cells = points.groupBy(*self.keys, "cell").agg(
            (F.sum("weight") >= self.min_points).alias("dense"),
            (F.count("*") >= DENSE_CELL_THRESHOLD).alias("crowded"),
            F.min("node").alias("region"),
        )
        return self.space.shelve(
            lookup(points, cells, [*self.keys, "cell"]).drop("cell"), self.keys
        )

    def _loners(self, points: DataFrame) -> DataFrame:
        """Return the non-core points with their ``neighbours``.

        If there are many candidates, a cheap search over a subset of nearby points eliminates most of them first.
        """
        space, min_points = self.space, self.min_points

        def count_neighbours(visitors: Arrays, hosts: Arrays) -> Arrays:
            """Count neighbours by weight, listing their ids only when the count is below ``min_points``."""
            adjacency = space.near(visitors[POINT], hosts[POINT])
            counts = np.full(len(adjacency), min_points)
            sparse_rows = np.flatnonzero(adjacency.sum(axis=1) < min_points)
            counts[sparse_rows] = adjacency[sparse_rows] @ hosts["weight"]
            neighbour_ids = [
                hosts["node"][row] if count < min_points else []
                for row, count in zip(adjacency, counts)
            ]
            return {
                "node": visitors["node"],
                "reach": counts,
                "neighbours": neighbour_ids,
            }

        def drop_core_points(candidates: DataFrame, approximate: bool) -> DataFrame:
            schema = "node long, reach long, neighbours array<long>"
            partial_counts = self.meet(
                candidates,
                points,
                ["node", "weight"],
                count_neighbours,
                schema,
                glance=approximate,
            )
            aggs = F.sum("reach").alias("reach"), flatten(
                collect_set("neighbours")
            ).alias("neighbours")
            counted = candidates.drop("neighbours").join(
                partial_counts.groupBy(self.by_node).agg(*aggs), self.by_node, "left"
            )
            return materialize(
                counted.where(or_zero("reach") < min_points).drop("reach")
            )

        candidates = points.where(~col("dense"))
        limit = Limits.of(points.sparkSession).model_points
        return drop_core_points(
            (
                drop_core_points(candidates, True)
                if count_up_to(candidates, limit) > limit
                else candidates
            ),
            False,
        )

    def _likely_links(self, representatives: DataFrame) -> DataFrame:
        return self.meet(
            representatives,
            representatives,
            ["region"],
            partial(_find_spanning_edges, self.space),
            EDGE_SCHEMA,
            glance=True,
        )

    def _remaining_links(self, core: DataFrame) -> DataFrame:
        """Find edges from higher to lower region ids. ``crowded`` cells are bucketed by region to skip self-comparison."""
        return self.meet(
            core,
            core,
            ["region"],
            partial(_find_spanning_edges, self.space),
            EDGE_SCHEMA,
            section=when(col("crowded"), col("region")),
            rank="region",
        )

    def _merged(self, core: DataFrame, edges: DataFrame) -> DataFrame:
        roots = find_connected_components(edges, self.keys).withColumnRenamed(
            "node", "region"
        )
        merged = lookup(core, roots, self.by_region, "left")
        return merged.withColumn("region", coalesce("root", "region")).drop("root")

    def _labels(self, core: DataFrame, non_core: DataFrame) -> DataFrame:
        regions = materialize(
            core.groupBy(self.by_region).agg(F.min("node").alias("first_node"))
        )
        numbered_regions = (
            Series.of(regions, self.keys, ["first_node"]).with_position().rows
        )
        core = lookup(core, numbered_regions, self.by_region).withColumn(
            "cluster_id", col(POSITION).cast("int")
        )
        non_core_labels = (
            non_core.select(*self.keys, POINT, explode("neighbours").alias("node"))
            .join(core.select(*self.by_node, "cluster_id"), self.by_node, "left")
            .groupBy(*self.keys, POINT)
            .agg(coalesce(F.min("cluster_id"), lit(NOISE)).alias("cluster_id"))
        )
        core_labels = core.select(*non_core_labels.columns, lit(True).alias("is_core"))
        return core_labels.unionByName(
            non_core_labels.withColumn("is_core", lit(False))
        )


def _find_spanning_edges(
    space: TiledSpace, visitors: Arrays, hosts: Arrays
) -> Arrays | None:
    """Return a reduced edge set that connects the same regions as all neighbour pairs between the two chunks."""
    query_regions = visitors["region"]
    reference_regions = hosts["region"]
    query_idx, reference_idx = np.nonzero(
        space.near(visitors[POINT], hosts[POINT])
        & (query_regions[:, None] != reference_regions)
    )
    return (
        spanning_stars(
            {
                "node": query_regions[query_idx],
                "other": reference_regions[reference_idx],
            }
        )
        if len(reference_idx)
        else None
    )
