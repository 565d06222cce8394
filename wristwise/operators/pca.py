"""Per-group principal component analysis (PCA) of standardized points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, arrow_udf, avg, col

from wristwise.functions.vectors import POINT, dot
from wristwise.operators.groups import AnyGroups
from wristwise.operators.tasks import to_numpy
from wristwise.session import materialize


def project_onto_components(
    points: AnyGroups, dimensions: int, n_components: int = 2
) -> AnyGroups:
    """Add each point's score on its group's i-th component (``pc<i>``) and the variance ratio (``explained_<i>``).

    The points must have mean 0. Spark aggregates each group's covariance, so only that small matrix is
    decomposed. Each component's sign is chosen so that its loadings have a non-negative sum.
    """
    rows, columns = np.triu_indices(dimensions)

    @arrow_udf("struct<directions: array<array<double>>, shares: array<double>>")
    def decompose(upper_triangles: pa.Array) -> pa.Array:
        covariance = np.zeros((len(upper_triangles), dimensions, dimensions))
        covariance[:, rows, columns] = to_numpy(upper_triangles)
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        variances = variances[:, ::-1].clip(min=0)
        components = eigenvectors.mT[:, ::-1][:, :n_components]
        components = components * np.where(
            components.sum(axis=2, keepdims=True) < 0, -1, 1
        )
        total_variance = variances.sum(axis=1, keepdims=True)
        variance_ratios = variances[:, :n_components] / np.where(
            total_variance > 0, total_variance, 1
        )
        return pa.StructArray.from_arrays(
            [components.tolist(), variance_ratios.tolist()], ["directions", "shares"]
        )

    point = col(POINT)
    upper_triangle = array(
        *(avg(point[int(i)] * point[int(j)]) for i, j in zip(rows, columns))
    )
    bases = materialize(
        points.aggregate(triangle=upper_triangle).select(
            *points.keys, decompose("triangle").alias("_basis")
        )
    )
    basis = col("_basis")
    scores = {
        f"pc{i + 1}": dot(point, basis["directions"][i]) for i in range(n_components)
    }
    variance_ratios = {
        f"explained_{i + 1}": basis["shares"][i] for i in range(n_components)
    }
    return (
        points.with_table(bases)
        .with_columns(**scores, **variance_ratios)
        .drop("_basis")
    )
