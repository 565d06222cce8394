"""Cogroup nearby points in bounded chunks, without materializing point pairs in Spark.

Space is partitioned into a grid of tiles, and each tile into buckets (the ``shelf`` column) indexed by bounding box.
A query point (``visitor``) is sent only to buckets whose box of reference points (``host``) is within the radius.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wristwise.functions.numbers import TOLERANCE
from wristwise.functions.vectors import POINT, axes
from wristwise.operators.joins import make_lookup_joiner, lookup
from wristwise.operators.tasks import Arrays, apply_per_group, squared_distances
from wristwise.session import Limits, materialize, stage

TILE_WIDTH_RADII = 3
CHUNKS_PER_BATCH = 4

# Size of the sample that a precheck (``glance=True``) takes from each bucket, as a fraction of the chunk size.
PRECHECK_FRACTION = 1 / 8


@dataclass(frozen=True)
class TiledSpace:
    """A grid index along ``tile_axes`` for finding neighbours within ``radius`` in ``dimensions`` dimensions."""

    dimensions: int
    tile_axes: tuple[int, ...]
    radius: float

    @property
    def reach(self) -> float:
        """The maximum squared distance between neighbours, with a tolerance for rounding error."""
        return self.radius**2 + 1e-12

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of points from ``a`` and ``b`` that are within the radius."""
        return np.concatenate(
            [batch <= self.reach for batch in squared_distances(a, b)]
        )

    def shelve(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each point a ``tile`` and a bucket (``shelf``), and stage the result.

        A bucket larger than a few chunks is split along its widest axis, which need not be a tile axis, for as long
        as it is wider than the radius. Its bounding box can then prune query points along every relevant axis.
        """
        chunk_size = Limits.of(points.sparkSession).model_points
        bucket_keys = [*keys, "tile", "shelf"]
        tile = array(
            *(
                floor(col(POINT)[axis] / (TILE_WIDTH_RADII * self.radius))
                for axis in self.tile_axes
            )
        )
        points = stage(points.withColumns({"tile": tile, "shelf": lit(0).cast("long")}))
        extents = (
            struct(
                (F.max(x) - F.min(x)).alias("width"),
                F.min(x).alias("low"),
                lit(axis).alias("axis"),
            )
            for axis, x in enumerate(axes(self.dimensions))
        )
        aggregates = array_max(array(*extents)).alias("side"), ceil(
            count("*") / chunk_size
        ).alias("chunks")
        widest = col("side")
        split_width = greatest(widest["width"] / col("chunks"), lit(self.radius))
        split_index = floor((col(POINT)[widest["axis"]] - widest["low"]) / split_width)
        bucket_id = when(widest.isNull(), col("shelf")).otherwise(
            xxhash64("shelf", split_index)
        )
        is_oversized = (col("chunks") > CHUNKS_PER_BATCH) & (
            widest["width"] > self.radius
        )
        while True:
            oversized = points.groupBy(bucket_keys).agg(*aggregates).where(is_oversized)
            if oversized.isEmpty():
                return points
            points = stage(
                lookup(points, oversized, bucket_keys, "left")
                .withColumn("shelf", bucket_id)
                .drop("side", "chunks")
            )

    def meet(
        self,
        queries: DataFrame,
        references: DataFrame,
        columns: Sequence[str],
        func: Callable[[Arrays, Arrays], Arrays | None],
        fields: str,
        *,
        keys: Sequence[str],
        tasks: int,
        glance: bool = False,
        section: Column | None = None,
        rank: str | None = None,
    ) -> DataFrame:
        """Apply ``func`` to cogrouped chunks of points and ``columns``, covering each nearby query-reference pair once.

        Both inputs must come from ``shelve``. With ``glance``, a query is compared with only a bounded sample of each
        bucket, as a precheck for callers that follow up with an exact pass. A non-null ``section`` overrides the
        reference point's bucket. With ``rank``, a query skips buckets in which no reference point has a smaller
        value in that column.
        """
        chunk_size = Limits.of(references.sparkSession).model_points
        bucket_keys = [*keys, "tile", "shelf"]
        if section is not None:
            references = references.withColumn(
                "shelf",
                when(section.isNull(), col("shelf")).otherwise(xxhash64(section)),
            )
        buckets = references.groupBy(bucket_keys).agg(
            ceil(
                count("*") / (chunk_size * PRECHECK_FRACTION if glance else chunk_size)
            ).alias("host_chunks"),
            F.min(rank or lit(0)).alias("first_rank"),
            array(*map(F.min, axes(self.dimensions))).alias("low"),
            array(*map(F.max, axes(self.dimensions))).alias("high"),
        )
        queries = queries.withColumnRenamed("tile", "home").drop("shelf")
        candidates = lookup(queries, self._seen_from_around(buckets), [*keys, "home"])
        candidates = (
            candidates.where(col(rank) > col("first_rank")) if rank else candidates
        )
        candidates = candidates.where(
            self._distance_to_box() <= self.radius + TOLERANCE
        )
        candidates = materialize(
            candidates.select(*bucket_keys, "host_chunks", POINT, *columns)
        )
        n_query_chunks = ceil(count("*") / chunk_size).alias("visitor_chunks")
        join_chunk_counts = make_lookup_joiner(
            materialize(
                candidates.groupBy(*bucket_keys, "host_chunks").agg(n_query_chunks)
            ),
            bucket_keys,
        )

        def salt_and_replicate(
            df: DataFrame, side: str, other_side: str, n_replicas: Column
        ) -> DataFrame:
            return join_chunk_counts(df.select(*bucket_keys, POINT, *columns)).select(
                *bucket_keys,
                POINT,
                *columns,
                pmod(xxhash64(POINT), col(f"{side}_chunks")).alias(side),
                explode(sequence(lit(0), n_replicas.cast("long") - 1)).alias(
                    other_side
                ),
            )

        query_chunks = salt_and_replicate(
            candidates, "visitor", "host", lit(1) if glance else col("host_chunks")
        )
        reference_chunks = salt_and_replicate(
            references, "host", "visitor", col("visitor_chunks")
        )
        sides = query_chunks, (
            reference_chunks.where(col("host") == 0) if glance else reference_chunks
        )
        result = apply_per_group(
            sides, [*bucket_keys, "visitor", "host"], func, fields, tasks
        )
        return result.drop("tile", "shelf", "visitor", "host")

    def _seen_from_around(self, buckets: DataFrame) -> DataFrame:
        """Replicate each bucket for its own tile and every adjacent tile, adding that tile as the join key ``home``."""
        offsets = lit(json.dumps(list(product((-1, 0, 1), repeat=len(self.tile_axes)))))
        exploded = buckets.withColumn(
            "step", explode(from_json(offsets, "array<array<long>>"))
        )
        return exploded.withColumn(
            "home", zip_with("tile", "step", lambda tile, offset: tile + offset)
        ).drop("step")

    def _distance_to_box(self) -> Column:
        low, high = col("low"), col("high")
        gaps = (
            greatest(low[i] - x, x - high[i], lit(0.0))
            for i, x in enumerate(axes(self.dimensions))
        )
        return sqrt(sum(gap**2 for gap in gaps))
