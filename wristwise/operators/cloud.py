"""Repeated tree aggregation over one large point set, where each pass produces a summary of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wristwise.functions.vectors import POINT
from wristwise.operators.tasks import to_numpy

# Maximum number of summaries merged by a single task or the driver.
FAN_IN = 64

SUMMARY_SCHEMA = "summary array<double>, width int"

SummariseFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PointCloud:
    """Stored points, each with a ``ticket``: a hash of its ids that seeds its random draws deterministically."""

    points: DataFrame
    n_partitions: int

    @classmethod
    def of(cls, stored_df: DataFrame, ids: Sequence[str]) -> PointCloud:
        points = stored_df.select(POINT, xxhash64(*ids).alias("ticket"))
        return cls(points, points.rdd.getNumPartitions())

    def fold(
        self, summarise: SummariseFn, merge: MergeFn = np.add
    ) -> np.ndarray | None:
        """Summarise each batch of points and id hashes as a matrix and merge the results. Return None if empty.

        Runs in one pass without shuffling points. A tree reduction bounds the number of matrices sent to the driver.
        """

        def summarise_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            return (
                [summarise(to_numpy(batch[POINT]), to_numpy(batch["ticket"]))]
                if len(batch)
                else []
            )

        summaries, n_summaries = (
            self.points.mapInArrow(
                partial(_merged, summarise_batch, merge), SUMMARY_SCHEMA
            ),
            self.n_partitions,
        )
        while n_summaries > FAN_IN:
            n_summaries = math.ceil(n_summaries / FAN_IN)
            summaries = summaries.repartition(n_summaries).mapInArrow(
                partial(_merged, _batch_to_matrices, merge), SUMMARY_SCHEMA
            )
        matrices = [
            matrix
            for batch in summaries.toArrow().to_batches()
            for matrix in _batch_to_matrices(batch)
        ]
        return reduce(merge, matrices) if matrices else None


def _batch_to_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        flattened.values.to_numpy().reshape(-1, width.as_py())
        for flattened, width in zip(*batch.columns)
    ]


def _merged(
    read: Callable[[pa.RecordBatch], list[np.ndarray]],
    merge: MergeFn,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (matrix for batch in batches for matrix in read(batch))
    if (first := next(matrices, None)) is not None:
        merged = reduce(merge, matrices, first)
        flattened = pa.ListArray.from_arrays(
            [0, merged.size], merged.ravel().astype(np.float64)
        )
        yield pa.record_batch(
            {"summary": flattened, "width": pa.array([merged.shape[1]], pa.int32())}
        )
