"""Embed each group of points in two dimensions with t-SNE (van der Maaten and Hinton, 2008).

All points of a group contribute to its embedding. They are partitioned into blocks of similar points, and each
pass optimizes every block in its own task. Repulsion is exact within a block and approximated from grid
aggregates for the remaining points; attraction applies to neighbours in any block. Block assignments change
between passes to avoid boundary artifacts. A group that fits in a single block runs all its passes in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from wristwise.functions.vectors import POINT
from wristwise.operators.blocks import BLOCK
from wristwise.operators.groups import Groups
from wristwise.operators.pca import project_onto_components
from wristwise.operators.series import POSITION, Series
from wristwise.operators.tasks import Arrays, hash_to_uniform, apply_per_group, to_numpy
from wristwise.operators.tsne_descent import (
    FarField,
    AttractionEdges,
    compute_affinities,
    run_descent_pass,
    select_distinct_neighbours,
    find_nearest_neighbours,
)
from wristwise.session import partition_count, run_concurrently, stage

# Attraction multiplier for each pass. Early exaggeration clusters neighbours; later passes spread them out.
EXAGGERATION_SCHEDULE = (2,) + (1,) * 11
NEIGHBOURS_PER_PERPLEXITY = 3

# Gradient descent amplifies tiny differences, so inputs are rounded to remove floating-point noise from Spark's sums.
DECIMALS = 6

# Z-order curves over the leading principal components, quantized to 1 / CURVE_STEPS standard deviations.
CURVE_AXES, CURVE_BITS, CURVE_STEPS = 4, 15, 512

# Typical embedding radius and grid width, in units of sqrt(n_points), and grid cells per side for one block.
# The total number of cells grows with the square root of the number of blocks.
MAP_RADIUS, GRID_SPAN, GRID_SIDE = 0.75, 2.5, 32

# Blocks are hash-partitioned. Using more tasks than blocks reduces collisions, where blocks run serially in one task.
TASKS_PER_BLOCK = 2


@dataclass(frozen=True)
class TSNE:
    """Distributed t-SNE, with ``block_points`` limiting the number of points compared pairwise in a task.

    Larger groups use approximate nearest neighbours: a point's candidates are the points that share a block
    with it along any of ``n_curves`` randomly shifted Z-order curves (Liao et al., 2001).
    """

    dimensions: int
    perplexity: float = 30
    block_points: int = 2048
    n_curves: int = 4

    def __post_init__(self) -> None:
        if (
            self.perplexity < 1
            or self.dimensions < 2
            or self.block_points < 2 * (self.n_neighbours + 1)
        ):
            raise ValueError(
                "t-SNE needs two dimensions, a perplexity of 1 or more, and blocks of over six times it."
            )

    @property
    def n_neighbours(self) -> int:
        return math.ceil(NEIGHBOURS_PER_PERPLEXITY * self.perplexity)

    def embed(self, points: Groups) -> DataFrame:
        """Return the keys, id, group size ``n_points`` and coordinates ``x`` and ``y`` of each standardized point.

        Coordinates are null for groups with no more points than the perplexity. Embeddings are initialized from
        the first two principal components and are independent of row order, partitioning and other groups.
        """
        keys = list(points.keys)
        n_axes = min(CURVE_AXES, self.dimensions)
        pca_df = project_onto_components(
            points.with_totals(n_points=count("*")), self.dimensions, n_axes
        ).rows
        axes = array(*(f"pc{i + 1}" for i in range(n_axes)))
        columns = (
            col(points.row_id).alias("id"),
            _round_vector(col(POINT)).alias(POINT),
            _round_vector(axes).alias("axes"),
        )
        df = pca_df.select(*keys, "n_points", *columns)
        df = stage(df.withColumns({"x": self._start(0), "y": self._start(1)}))

        is_large = col("n_points") > self.block_points
        spark = df.sparkSession
        n_small, n_large = df.agg(count_if(~is_large), count_if(is_large)).first()
        count_tasks = partial(
            partition_count, spark, task_rows=self.block_points // TASKS_PER_BLOCK
        )
        small_df = df.where(~is_large & (col("n_points") > self.perplexity))
        coords_df = apply_per_group(
            [small_df],
            keys,
            self._map_whole,
            "id long, x double, y double",
            count_tasks(n_small),
        )
        if n_large:
            large_coords_df = self._map_in_blocks(
                df.where(is_large), keys, count_tasks(n_large)
            )
            coords_df = coords_df.unionByName(large_coords_df.select(coords_df.columns))
        embedded_df = df.select(*keys, "id", "n_points").join(
            coords_df, [*keys, "id"], "left"
        )
        return embedded_df.withColumnRenamed("id", points.row_id)

    def _start(self, axis: int) -> Column:
        """Initialize a coordinate from a principal component, scaled to roughly the final embedding size.

        Deterministic jitter separates identical points.
        """
        scale = MAP_RADIUS * sqrt(col("n_points") / self.dimensions)
        return col("axes")[axis] * scale + hash_to_uniform("id", lit(axis)) / 10

    def _map_whole(self, group: Arrays) -> Arrays:
        order = np.argsort(group["id"])
        neighbours, distances = find_nearest_neighbours(
            group[POINT][order], self.n_neighbours
        )
        endpoints = np.stack(
            [np.repeat(np.arange(len(order)), neighbours.shape[1]), neighbours.ravel()]
        )
        half_affinities = compute_affinities(distances, self.perplexity).ravel() / 2
        edges = AttractionEdges.of(
            endpoints.ravel(), endpoints[::-1].ravel(), np.tile(half_affinities, 2)
        )
        coords = (group["x"] + 1j * group["y"])[order]
        for exaggeration in EXAGGERATION_SCHEDULE:
            coords, _ = run_descent_pass(
                coords, edges, FarField.nobody(), len(coords), exaggeration
            )
        return {"id": group["id"][order], "x": coords.real, "y": coords.imag}

    def _map_in_blocks(self, df: DataFrame, keys: list[str], tasks: int) -> DataFrame:
        n_blocks = ceil(col("n_points") / self.block_points)
        exploded_df = df.withColumn(
            "curve", explode(sequence(lit(0), lit(self.n_curves - 1)))
        )
        curves = Series.of(
            exploded_df.withColumn("code", _z_order()), [*keys, "curve"], ["code", "id"]
        ).with_position()
        blocks_df = stage(
            curves.rows.withColumn(
                BLOCK, floor(col(POSITION) * n_blocks / col("n_points"))
            )
        )
        layouts = [
            blocks_df.where(col("curve") == curve) for curve in range(self.n_curves)
        ]
        knn_df = stage(self._neighbours(blocks_df, keys, tasks))
        edge_dfs = run_concurrently(
            df.sparkSession,
            *(partial(_build_block_edges, knn_df, layout, keys) for layout in layouts),
        )

        state_df = layouts[0].select(
            *keys, "id", "n_points", "x", "y", lit(1.0).alias("closeness")
        )
        result_ddl = "id long, n_points long, x double, y double, closeness double"
        grid_side = ceil(GRID_SIDE * n_blocks**0.25)
        for exaggeration, edges_df in zip(EXAGGERATION_SCHEDULE, cycle(edge_dfs)):
            binned_df = state_df.drop(BLOCK).withColumn(
                "cell", _cell("x", grid_side) * grid_side + _cell("y", grid_side)
            )
            grid_df = _aggregate_grid_cells(binned_df, keys).withColumn(
                BLOCK, explode(sequence(lit(0), n_blocks - 1))
            )
            dfs = [edges_df.join(binned_df, [*keys, "id"]), grid_df]
            state_df = stage(
                apply_per_group(
                    dfs,
                    [*keys, BLOCK],
                    partial(_optimize_block, exaggeration),
                    result_ddl,
                    tasks,
                )
            )
        return state_df

    def _neighbours(
        self, blocks_df: DataFrame, keys: list[str], tasks: int
    ) -> DataFrame:
        """Return one row per point (``owner``) and neighbour (``id``), with half the affinity as ``weight``."""

        def find_candidates(block: Arrays) -> Arrays:
            order = np.argsort(block["id"])
            ids, (neighbours, distances) = block["id"][order], find_nearest_neighbours(
                block[POINT][order], self.n_neighbours
            )
            return {"owner": ids, "distance": distances, "id": ids[neighbours]}

        @arrow_udf("struct<id: array<long>, weight: array<double>>")
        def select_nearest(ids: pa.Array, distances: pa.Array) -> pa.Array:
            ids, distances = select_distinct_neighbours(
                to_numpy(ids), to_numpy(distances), self.n_neighbours
            )
            half_affinities = compute_affinities(distances, self.perplexity) / 2
            return pa.StructArray.from_arrays(
                [list(ids), list(half_affinities)], ["id", "weight"]
            )

        block_keys = [*keys, "curve", BLOCK]
        point_keys = [*keys, "owner"]
        result_ddl = "owner long, distance array<double>, id array<long>"
        candidates_df = apply_per_group(
            [blocks_df.select(*block_keys, "id", POINT)],
            block_keys,
            find_candidates,
            result_ddl,
            tasks,
        )
        grouped = candidates_df.repartition(tasks, *point_keys).groupBy(point_keys)
        grouped = grouped.agg(collect_list(struct("id", "distance")).alias("met"))
        knn_df = grouped.select(
            *point_keys,
            select_nearest(flatten("met.id"), flatten("met.distance")).alias("near"),
        )
        knn_df = knn_df.select(*point_keys, "near.*")
        return knn_df.select(*point_keys, inline(arrays_zip("id", "weight")))


def _build_block_edges(
    neighbours: DataFrame, layout: DataFrame, keys: list[str]
) -> DataFrame:
    """Materialize one row per block and required point ``id``, listing the block's points it attracts as ``owners``."""
    reversed_df = neighbours.selectExpr(*keys, "id AS owner", "owner AS id", "weight")
    # Zero-weight self-loops ensure that each block receives the coordinates of its own points.
    self_loops_df = layout.selectExpr(*keys, "id AS owner", "id", "0D AS weight")
    edges_df = (
        neighbours.union(reversed_df)
        .union(self_loops_df)
        .join(layout.selectExpr(*keys, "id AS owner", BLOCK), [*keys, "owner"])
    )
    adjacency_df = edges_df.groupBy(*keys, BLOCK, "id").agg(
        collect_list(struct("owner", "weight")).alias("drawn")
    )
    return stage(
        adjacency_df.selectExpr(
            *keys, BLOCK, "id", "drawn.owner AS owners", "drawn.weight AS weights"
        )
    )


def _round_vector(vector: Column) -> Column:
    return transform(vector, lambda value: F.round(value, DECIMALS))


def _z_order() -> Column:
    """Compute the Z-order code by interleaving the bits of ``axes``, after a shift that depends on ``curve``."""

    def quantize(value: Column, axis: Column) -> Column:
        shifted = floor(
            value * CURVE_STEPS
            + (3 + 2 * hash_to_uniform("curve", axis)) * 2 ** (CURVE_BITS - 3)
        )
        return _clip_index(shifted, 2**CURVE_BITS)

    def interleave(code: Column, quantized: Column) -> Column:
        bits = (
            getbit(quantized, lit(bit)).cast("long") * 2 ** (bit * CURVE_AXES)
            for bit in range(CURVE_BITS)
        )
        return sum(bits, 2 * code)

    return aggregate(transform("axes", quantize), lit(0).cast("long"), interleave)


def _clip_index(index: Column, size: Column | int) -> Column:
    return least(greatest(index, lit(0)), lit(size - 1))


def _cell(axis: str, grid_side: Column) -> Column:
    return _clip_index(
        floor((col(axis) / (GRID_SPAN * sqrt("n_points")) + 0.5) * grid_side), grid_side
    )


def _aggregate_grid_cells(binned_df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each occupied grid cell. Summing as decimals makes the result independent of row order."""
    x, y = col("x"), col("y")
    terms = {
        "count": lit(1),
        "x": x,
        "y": y,
        "square": x * x + y * y,
        "closeness": col("closeness"),
    }
    sums = (
        F.sum(term.cast("decimal(28,8)")).cast("double").alias(name)
        for name, term in terms.items()
    )
    return binned_df.groupBy(*keys, "n_points", "cell").agg(*sums)


def _optimize_block(exaggeration: float, needed: Arrays, grid: Arrays) -> Arrays:
    owners = np.concatenate(needed["owners"])
    is_local = np.isin(needed["id"], owners)
    order = np.lexsort((needed["id"], ~is_local))
    local_idx = order[: is_local.sum()]
    coords = needed["x"] + 1j * needed["y"]
    neighbours = np.repeat(np.argsort(order), list(map(len, needed["owners"])))
    edges = AttractionEdges.of(
        np.searchsorted(needed["id"][local_idx], owners),
        neighbours,
        np.concatenate(needed["weights"]),
    )

    n_points = needed["n_points"][local_idx]
    repulsion_scale = (
        n_points[0]
        * needed["closeness"][local_idx].sum()
        / math.fsum(grid["closeness"])
    )
    far_field = _build_far_field(grid, needed["cell"][local_idx], coords[local_idx])
    updated, kernel_sums = run_descent_pass(
        coords[order], edges, far_field, repulsion_scale, exaggeration
    )
    return {
        "id": needed["id"][local_idx],
        "n_points": n_points,
        "x": updated.real,
        "y": updated.imag,
        "closeness": kernel_sums,
    }


def _build_far_field(grid: Arrays, cells: np.ndarray, coords: np.ndarray) -> FarField:
    """Build the far field by subtracting the block's own points from the grid aggregates."""
    order = np.argsort(grid["cell"])
    cell_idx = np.searchsorted(grid["cell"][order], cells)
    local_terms = {
        "count": np.ones(len(coords)),
        "x": coords.real,
        "y": coords.imag,
        "square": np.abs(coords) ** 2,
    }
    far_sums = np.array(
        [
            grid[name][order] - np.bincount(cell_idx, terms, len(order))
            for name, terms in local_terms.items()
        ]
    )
    counts, x, y, squares = far_sums[:, far_sums[0] > 0]
    centres = (x + 1j * y) / counts
    return FarField(
        centres, counts, np.maximum(squares / counts - np.abs(centres) ** 2, 0)
    )
