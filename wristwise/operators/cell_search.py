"""Exact grid-based DBSCAN for large groups in up to three dimensions.

Grid cells are small enough that all points in a cell are neighbours, so a dense cell forms a single *unit* of core
points. Each point in a sparse cell is its own unit, and a *contact* is an edge between units. The number of units
in a region is bounded regardless of point density, which bounds the size of every task. The full set of points is
aggregated once and used in two lookup joins, but never shuffled.

1. Within each tile, one representative point per unit resolves nearly all contacts and core points.
2. For unresolved pairs whose bounding boxes are within the radius, the boxes are bisected until a pair of
   representatives confirms the contact or the boxes are out of range. Only small boxes that remain unresolved
   are compared point by point.
3. Connected components of core units form the clusters. Border points join the neighbouring cluster with the
   lowest id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wristwise.functions.numbers import TOLERANCE, alias_columns
from wristwise.functions.vectors import POINT, axes
from wristwise.operators.components import find_connected_components, spanning_stars
from wristwise.operators.groups import Groups
from wristwise.operators.joins import make_lookup_joiner, lookup
from wristwise.operators.proximity import TiledSpace
from wristwise.operators.series import POSITION, Series
from wristwise.operators.tasks import Arrays, apply_per_group
from wristwise.session import Limits, materialize, stage

NOISE = -1

# Tile width and maximum distance between neighbours, both in cells.
TILE_CELLS, REACH_CELLS = 6, 2

# A cell has fewer than ``min_points`` units. At this limit, a tile's task receives up to 10,000 units.
MAX_CELL_UNITS = 10

# Two boxes are compared point by point once neither exceeds the leaf size, which is this fraction of
# ``model_points`` but at least ``MIN_LEAF``.
LEAF_SHARE, MIN_LEAF = 1 / 16, 8

BOX_COLUMNS = ("box", "size", "middle")

# ``weight`` is the number of points in unit ``other`` that are near unit ``node``, or null while unresolved.
# In that case ``need`` is the count that would resolve the contact, and the box columns give the boxes to search.
CONTACT_SCHEMA = (
    "node long, other long, weight long, need long, "
    "box_a long, size_a long, middle_a array<double>, box_b long, size_b long, middle_b array<double>"
)


class CellSearch:
    """Runs the three steps of grid-based DBSCAN on large groups. A unit's id, ``node``, is its smallest row id."""

    def __init__(self, space: TiledSpace, min_points: int, groups: Groups):
        self.space = space
        self.min_points = min_points
        self.groups = groups
        self.keys = list(groups.keys)
        self.axes, self.by_pair = axes(space.dimensions), [*self.keys, "node", "other"]

    def labelled_rows(self) -> DataFrame:
        keys = self.keys
        row_id = col(self.groups.row_id)
        is_dense = col("size") >= self.min_points
        cell_width = (
            self.space.radius / math.sqrt(self.space.dimensions) * (1 - TOLERANCE)
        )
        cell_coords = {
            f"cell_{axis}": floor(x / cell_width) for axis, x in enumerate(self.axes)
        }
        points = self.groups.large.withColumns(cell_coords)
        cell_keys = [*keys, *cell_coords]
        aggregations = {"node": F.min(row_id), POINT: min_by(POINT, row_id)}
        cells = materialize(
            points.groupBy(cell_keys).agg(*alias_columns(aggregations | self._extent()))
        )
        members = make_lookup_joiner(
            cells.select(*cell_keys, "node", "size"), cell_keys
        )(points)
        members = members.withColumn(
            "node", when(is_dense, col("node")).otherwise(row_id)
        )

        singleton_extent = {"size": lit(1), "low": col(POINT), "high": col(POINT)}
        units = cells.where(is_dense).union(
            members.where(~is_dense).withColumns(singleton_extent).select(cells.columns)
        )
        contacts = self._contacts(units, list(cell_coords))
        search_results = self._searched(
            contacts.where(isnull("weight")).drop("weight"), members
        )
        resolved_contacts = contacts.dropna(subset="weight").select(
            *self.by_pair, "weight"
        )
        labels = self._labels(
            reduce(DataFrame.unionByName, search_results, resolved_contacts)
        )
        return lookup(members, labels, [*keys, "node"]).drop(
            *cell_coords, "node", "size"
        )

    def _extent(self) -> dict[str, Column]:
        return {
            "size": count("*"),
            "low": array(*map(F.min, self.axes)),
            "high": array(*map(F.max, self.axes)),
        }

    def _contacts(self, units: DataFrame, cell_columns: list[str]) -> DataFrame:
        """Find contacts per tile, replicating each unit to its home tile and every other tile within range."""
        tile_columns = [f"tile_{cell_column}" for cell_column in cell_columns]
        is_home_tile = lit(True)
        for tile_column, cell_column in zip(tile_columns, cell_columns):
            first_tile, home_tile, last_tile = (
                floor((col(cell_column) + direction * REACH_CELLS) / TILE_CELLS)
                for direction in (-1, 0, 1)
            )
            units = units.withColumn(
                tile_column, explode(sequence(first_tile, last_tile))
            )
            is_home_tile = is_home_tile & (col(tile_column) == home_tile)
        find_contacts = partial(_find_tile_contacts, self.space, self.min_points)
        tiled_units = units.withColumn("is_own", is_home_tile).drop(*cell_columns)
        contacts = apply_per_group(
            [tiled_units],
            [*self.keys, *tile_columns],
            find_contacts,
            CONTACT_SCHEMA,
            self.groups.large_tasks,
        )
        return materialize(contacts.drop(*tile_columns))

    def _searched(self, pairs: DataFrame, members: DataFrame) -> list[DataFrame]:
        """Compute the weights of unresolved contacts level by level, restaging only points in unresolved boxes."""
        leaf_size = max(
            int(Limits.of(pairs.sparkSession).model_points * LEAF_SHARE), MIN_LEAF
        )
        is_leaf_pair = greatest("size_a", "size_b") <= leaf_size
        box_keys = [*self.keys, "box"]
        results = []
        boxes = array(
            *(
                struct(*(col(f"{name}_{side}").alias(name) for name in BOX_COLUMNS))
                for side in "ab"
            )
        )
        child_box_id = xxhash64(
            "box", *(x > col("middle")[axis] for axis, x in enumerate(self.axes))
        )
        members = members.select(
            *self.keys, col("node").alias("box"), POINT, lit(1).alias("copies")
        )
        while True:
            members = lookup(
                members, pairs.select(*self.keys, inline(boxes)).distinct(), box_keys
            )
            results.append(
                self._compared(
                    pairs.where(is_leaf_pair), members.where(col("size") <= leaf_size)
                )
            )
            if pairs.where(~is_leaf_pair).coalesce(1).isEmpty():
                return results
            grouped_points = members.groupBy(
                *self.keys, col("box").alias("parent"), child_box_id.alias("box"), POINT
            )
            members = stage(grouped_points.agg(F.sum("copies").alias("copies")))
            confirmed_contacts, pairs = self._halved(
                pairs.where(~is_leaf_pair), members
            )
            results.append(confirmed_contacts)

    def _halved(
        self, pairs: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return contacts confirmed by child box representatives, and in-range child box pairs for the rest."""
        representative = min_by(struct(POINT, "copies"), xxhash64(POINT)).alias(
            "delegate"
        )
        boxes = members.groupBy(*self.keys, "parent", "box").agg(
            representative, *alias_columns(self._extent())
        )
        boxes = materialize(
            boxes.withColumn(
                "middle", zip_with("low", "high", lambda low, high: (low + high) / 2)
            )
        )
        pairs = pairs.select(
            *self.by_pair,
            "need",
            *(col(f"box_{side}").alias(f"parent_{side}") for side in "ab"),
        )
        for side in "ab":
            pairs = pairs.join(
                self._as_side(boxes, side), [*self.keys, f"parent_{side}"]
            )

        def is_within_radius(gap: Callable[[int], Column]) -> Column:
            return (
                sum(gap(axis) * gap(axis) for axis in range(len(self.axes)))
                <= self.space.reach
            )

        def get_box_gap(side: str, other_side: str, axis: int) -> Column:
            return col(f"low_{side}")[axis] - col(f"high_{other_side}")[axis]

        boxes_in_range = is_within_radius(
            lambda axis: greatest(
                get_box_gap("a", "b", axis), get_box_gap("b", "a", axis), lit(0.0)
            )
        )
        representatives_in_range = is_within_radius(
            lambda axis: col("delegate_a")[POINT][axis] - col("delegate_b")[POINT][axis]
        )
        pair_columns = [
            *self.by_pair,
            "need",
            *(f"{name}_{side}" for side in "ab" for name in BOX_COLUMNS),
        ]
        neighbour_count = when(
            representatives_in_range, col("delegate_b.copies")
        ).alias("seen")
        pairs = materialize(
            pairs.where(boxes_in_range).select(*pair_columns, neighbour_count)
        )
        pair_weights = pairs.groupBy(*self.by_pair, "need").agg(
            F.sum("seen").alias("weight")
        )
        confirmed_contacts = materialize(
            pair_weights.where(col("weight") >= col("need")).drop("need")
        )
        return confirmed_contacts, materialize(
            make_lookup_joiner(confirmed_contacts, self.by_pair, "left_anti")(
                pairs.select(pair_columns)
            )
        )

    def _compared(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Compute contact weights between leaf boxes, each packed as a flat array of points and duplicate counts."""
        space = self.space
        row_width = self.space.dimensions + 1
        packed_points = flatten(
            collect_list(array_append(POINT, col("copies").cast("double")))
        )

        @arrow_udf("long")
        def count_neighbours(points_a: pa.Array, points_b: pa.Array) -> pa.Array:
            pairs = (
                (box.values.to_numpy().reshape(-1, row_width) for box in boxes)
                for boxes in zip(points_a, points_b)
            )
            return pa.array(
                [
                    _count_points_in_range(space, a[:, :-1], b[:, :-1], b[:, -1])
                    for a, b in pairs
                ],
                pa.int64(),
            )

        leaves = members.groupBy(*self.keys, "box").agg(packed_points.alias("points"))
        for side in "ab":
            pairs = pairs.join(self._as_side(leaves, side), [*self.keys, f"box_{side}"])
        pair_weights = pairs.select(
            *self.by_pair,
            explode(array(count_neighbours("points_a", "points_b"))).alias("weight"),
        )
        return pair_weights.where(col("weight") > 0)

    def _as_side(self, boxes: DataFrame, side: str) -> DataFrame:
        return boxes.toDF(
            *(name if name in self.keys else f"{name}_{side}" for name in boxes.columns)
        ).hint("merge")

    def _labels(self, contacts: DataFrame) -> DataFrame:
        """Compute each unit's ``is_core`` and ``cluster_id``. The grid bounds the number of contacts per unit."""
        node_keys = [*self.keys, "node"]
        other_keys = [*self.keys, "other"]
        root = col("root")
        is_core = F.sum("weight").over(Window.partitionBy(node_keys)) >= self.min_points
        contacts = materialize(contacts.withColumn("is_core", is_core))
        non_core_units = contacts.where(~col("is_core") & (col("node") == col("other")))
        contacts_to_core = contacts.join(
            non_core_units.select(other_keys).hint("merge"), other_keys, "left_anti"
        )
        roots = find_connected_components(
            contacts_to_core.where("is_core"), self.keys
        ).withColumnRenamed("node", "other")
        contacts_with_roots = contacts_to_core.join(
            roots.hint("merge"), other_keys, "left"
        ).withColumn("root", coalesce(root, "other"))
        units = contacts_with_roots.unionByName(
            non_core_units, allowMissingColumns=True
        ).groupBy(*node_keys, "is_core")
        units = materialize(units.agg(F.min(root).alias("root")))
        cluster_roots = Series.of(
            units.where(col("node") == root).select(*self.keys, root),
            self.keys,
            ["root"],
        )
        labelled_units = lookup(
            units, cluster_roots.with_position().rows, [*self.keys, "root"], "left"
        )
        return labelled_units.select(
            *node_keys,
            "is_core",
            coalesce(POSITION, lit(NOISE)).cast("int").alias("cluster_id"),
        )


def _count_points_in_range(
    space: TiledSpace, a: np.ndarray, b: np.ndarray, counts_b: np.ndarray
) -> int:
    """Count the points of ``b``, including duplicates, that are within the radius of any point of ``a``.

    Most points are pruned first by projecting them onto the line between the two centroids.
    """
    direction = b.mean(axis=0) - a.mean(axis=0)
    projected_a = a @ direction
    projected_b = b @ direction
    max_gap = (space.radius + TOLERANCE) * np.linalg.norm(direction)
    mask_a = projected_b.min() - projected_a <= max_gap
    mask_b = projected_b - projected_a.max() <= max_gap
    return (
        int(space.near(a[mask_a], b[mask_b]).any(axis=0) @ counts_b[mask_b])
        if mask_b.any()
        else 0
    )


def _find_tile_contacts(
    space: TiledSpace, min_points: int, units: Arrays
) -> Arrays | None:
    """Return ``CONTACT_SCHEMA`` rows for the units that a tile owns.

    Core units already known to be connected are linked only to the root of their component.
    """
    if not units["is_own"].any():
        return None
    node = units["node"]
    low = units["low"]
    high = units["high"]
    is_dense = units["size"] >= min_points
    adjacency = space.near(units[POINT], units[POINT])
    is_core = is_dense | (adjacency.sum(axis=1) >= min_points)
    component = np.arange(len(node))
    star_edges = spanning_stars(
        dict(
            zip(
                ("node", "other"),
                np.nonzero(np.triu(adjacency) & is_core[:, None] & is_core),
            )
        )
    )
    component[star_edges["node"]] = star_edges["other"]

    # A point-to-cell contact is emitted by the point, and a cell-to-cell contact by the cell with the smaller node id.
    owned_indices = np.flatnonzero(units["is_own"])
    should_emit = ~is_dense[owned_indices, None] & (
        is_dense | adjacency[owned_indices]
    ) | is_dense & (node[owned_indices, None] < node)
    a, b = np.nonzero(
        should_emit
        & (
            (component[owned_indices, None] != component)
            | ~is_core[owned_indices, None]
        )
    )
    a = owned_indices[a]
    gaps = np.maximum(np.maximum(low[a] - high[b], low[b] - high[a]), 0)
    in_range = ~is_dense[b] | ((gaps * gaps).sum(axis=1) <= space.reach)
    a, b = a[in_range], b[in_range]
    weight = np.ma.append(
        np.full(len(star_edges["node"]), min_points),
        np.ma.array(np.ones_like(b), mask=is_dense[b]),
    )
    endpoints = {
        "a": np.append(star_edges["node"], a),
        "b": np.append(star_edges["other"], b),
    }
    boxes = {"box": node, "size": units["size"], "middle": (low + high) / 2}
    contacts = {
        f"{name}_{side}": values[indices]
        for side, indices in endpoints.items()
        for name, values in boxes.items()
    }
    required_weight = np.where(is_core[endpoints["a"]], 1, min_points)
    return contacts | {
        "node": contacts["box_a"],
        "other": contacts["box_b"],
        "weight": weight,
        "need": required_weight,
    }
