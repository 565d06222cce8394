"""Fit batches of piecewise-linear trends from per-segment sufficient statistics computed in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wristwise.operators.tasks import Arrays, to_numpy

FIT_TYPE = "struct<levels: array<double>, slopes: array<double>, noise_std: double>"
CHANGEPOINT_FIELDS = ("hours", "trend_value", "slope_before", "slope_after", "evidence")
MAX_STEPS = 5_000
SERIES_PER_BATCH = 512

# Same-sign slope changes at most this many candidates apart are merged into one changepoint between them.
CHANGEPOINT_WIDTH = 2


def solve_trends(
    stats: pa.Array,
    span: pa.Array,
    scale: pa.Array,
    prior_scale: float,
    max_segments: int,
) -> pa.Array:
    """Fit the trends and return one ``FIT_TYPE`` struct per series."""
    fits = [
        batch.trends()
        for batch in _iter_fit_batches(stats, span, scale, prior_scale, max_segments)
    ]
    lengths = to_numpy(stats.value_lengths())
    offsets = np.concatenate([[0], lengths.cumsum()])
    valid_mask = np.arange(max_segments) < lengths[:, None]
    fields = {name: np.concatenate([fit[name] for fit in fits]) for name in fits[0]}
    arrays = [
        pa.ListArray.from_arrays(offsets, x[valid_mask]) if x.ndim > 1 else x
        for x in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def solve_changepoints(
    stats: pa.Array,
    span: pa.Array,
    scale: pa.Array,
    prior_scale: float,
    max_segments: int,
    min_evidence: float,
) -> pa.Array:
    """Return a list of ``CHANGEPOINT_FIELDS`` structs per series.

    Only changepoints whose slope change is at least ``min_evidence`` standard errors are included.
    """
    batches = _iter_fit_batches(stats, span, scale, prior_scale, max_segments)
    changepoints = [
        batch.bends(series, min_evidence)
        for batch in batches
        for series in range(len(batch.changes))
    ]
    return pa.array(
        changepoints,
        pa.list_(pa.struct(dict.fromkeys(CHANGEPOINT_FIELDS, pa.float64()))),
    )


def _iter_fit_batches(
    stats: pa.Array,
    span: pa.Array,
    scale: pa.Array,
    prior_scale: float,
    max_segments: int,
) -> Iterator[_TrendFitBatch]:
    """Yield fitted batches. Every series is padded to ``max_segments``, so its fit is independent of the others."""
    lengths = to_numpy(stats.value_lengths())
    segments = to_numpy(stats.flatten())
    padded = np.zeros((len(lengths), max_segments, segments.shape[1]))
    padded[np.arange(max_segments) < lengths[:, None]] = segments
    span = to_numpy(span)[:, None]
    scale = to_numpy(scale)[:, None]
    for start in range(0, len(padded), SERIES_PER_BATCH):
        rows = slice(start, start + SERIES_PER_BATCH)
        yield _TrendFitBatch(
            padded[rows], span[rows], scale[rows] + (scale[rows] == 0), prior_scale
        )


class _TrendFitBatch:
    """A batch of trend fits, with time and value normalized to unit scale to match the prior.

    A segment's statistics are its count, start, mean time, mean value, time variance, covariance and value variance.
    Its readings reduce to two weighted equations: one for their mean and one for their slope.
    """

    def __init__(
        self, stats: np.ndarray, span: np.ndarray, scale: np.ndarray, prior_scale: float
    ):
        n, start, mean_t, mean_y, var_t, cov, var_y = np.moveaxis(stats, 2, 0)
        sqrt_n, std_t = np.sqrt(n), np.sqrt(var_t)
        self.start = start
        self.span = span
        self.scale = scale
        self.n_readings = n.sum(axis=1)
        explained = np.divide(cov, std_t, out=np.zeros_like(cov), where=std_t > 0)
        residual_var = var_y - explained**2
        # For an exact linear fit, the difference above is rounding error and must not count as residual variance.
        self.unexplained = (
            n * residual_var * (residual_var > 1e-12 * var_y) / scale**2
        ).sum(axis=1)

        hinge_mask = np.tri(n.shape[1]) * (n > 0)[:, None, :]
        hinges_at_mean = (
            hinge_mask
            * (mean_t[:, :, None] - start[:, None, :])
            * (sqrt_n / span)[:, :, None]
        )
        hinges = np.concatenate(
            [hinges_at_mean, hinge_mask * (sqrt_n * std_t / span)[:, :, None]], axis=1
        )
        target = (
            np.concatenate([sqrt_n * mean_y, sqrt_n * explained], axis=1) / scale
        )[:, :, None]
        line = np.stack(
            [np.concatenate([sqrt_n, np.zeros_like(n)], axis=1), hinges[:, :, 0]],
            axis=2,
        )

        line_pinv = np.linalg.pinv(line)
        self.line, self.fit_line = line, line_pinv
        self.line_of_target = line_pinv @ target
        self.line_of_hinges = line_pinv @ hinges[:, :, 1:]
        self.design, self.off_line = (
            hinges[:, :, 1:] - line @ self.line_of_hinges,
            target - line @ self.line_of_target,
        )
        self.changes = _solve_lasso(
            self.design, self.off_line, self.unexplained, self.n_readings * prior_scale
        )

    def trends(self) -> Arrays:
        line_coefs = (
            self.line_of_target - self.line_of_hinges @ self.changes[:, :, None]
        )[:, :, 0]
        slopes = (
            np.concatenate([line_coefs[:, 1:], self.changes], axis=1).cumsum(axis=1)
            * self.scale
            / self.span
        )
        level_deltas = slopes[:, :-1] * np.diff(self.start, axis=1)
        sse = _squared_error(self.design, self.off_line, self.changes, self.unexplained)
        return {
            "levels": np.concatenate(
                [line_coefs[:, :1] * self.scale, level_deltas], axis=1
            ).cumsum(axis=1),
            "slopes": slopes,
            "noise_std": np.sqrt(sse / self.n_readings) * self.scale[:, 0],
        }

    def bends(self, series: int, min_evidence: float) -> list[tuple]:
        """Select the changepoints of one series by backward elimination.

        Refit the active slope changes without the prior, dropping the weakest until every changepoint is significant.
        Standard errors come from the inverse Gram matrix, so they account for collinearity between neighbouring hinges.
        """
        active = np.flatnonzero(self.changes[series])
        while len(active):
            coefs, _ = self._refit(series, active, active[:0])
            # Adjacent hinges cannot fit a changepoint between them exactly, so exclude that segment from the error.
            coefs, covariance = self._refit(
                series, active, active[1:][(np.diff(active) == 1) & _same_sign(coefs)]
            )
            changepoint_ids = np.append(
                0, (np.diff(active) > CHANGEPOINT_WIDTH) | ~_same_sign(coefs)
            ).cumsum()
            membership = (
                changepoint_ids == np.arange(changepoint_ids[-1] + 1)[:, None]
            ).astype(float)
            evidence = np.abs(membership @ coefs) / np.sqrt(
                np.abs(np.diag(membership @ covariance @ membership.T))
            )
            if (
                len(active) + 2 < self.n_readings[series]
                and evidence.min() >= min_evidence
            ):
                return self._described(series, active, membership * coefs, evidence)
            active = np.delete(active, np.argmin(coefs**2 / np.diag(covariance)))
        return []

    def _refit(
        self, series: int, active: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the OLS slope changes and their covariance for ``active`` hinges, ignoring ``excluded`` segments."""
        dummies = np.eye(self.line.shape[1])[
            :, [*excluded, *(excluded + self.start.shape[1])]
        ]
        design = np.hstack(
            [
                self.design[series][:, active],
                dummies - self.line[series] @ (self.fit_line[series] @ dummies),
            ]
        )
        gram_inv = np.linalg.inv(
            design.T @ design + 1e-13 * np.sum(design**2) * np.eye(design.shape[1])
        )
        coefs = gram_inv @ (design.T @ self.off_line[series])
        sse = (
            np.sum((self.off_line[series] - design @ coefs) ** 2)
            + self.unexplained[series]
        )
        variance = max(
            sse / max(self.n_readings[series] - 2 - design.shape[1], 1), 1e-16
        )
        return (
            coefs[: len(active), 0],
            variance * gram_inv[: len(active), : len(active)],
        )

    def _described(
        self, series: int, active: np.ndarray, coefs: np.ndarray, evidence: np.ndarray
    ) -> list[tuple]:
        """Build a ``CHANGEPOINT_FIELDS`` tuple for each changepoint.

        A changepoint lies where the lines before and after it intersect: the weighted mean time of its slope changes.
        """
        span = self.span[series, 0]
        scale = self.scale[series, 0]
        deltas = coefs.sum(axis=1)
        level, slope = self.line_of_target[series, :, 0] - self.line_of_hinges[series][
            :, active
        ] @ coefs.sum(axis=0)
        hours = coefs @ self.start[series, 1 + active] / deltas
        slopes = np.append(slope, deltas).cumsum() * scale / span
        values = level * scale + (slopes[:-1] * np.diff(hours, prepend=0)).cumsum()
        return list(zip(hours, values, slopes[:-1], slopes[1:], evidence))


def _same_sign(coefs: np.ndarray) -> np.ndarray:
    return coefs[1:] * coefs[:-1] > 0


def _squared_error(
    design: np.ndarray, target: np.ndarray, coefs: np.ndarray, unexplained: np.ndarray
) -> np.ndarray:
    return ((target - design @ coefs[:, :, None]) ** 2).sum(axis=(1, 2)) + unexplained


def _solve_lasso(
    design: np.ndarray,
    target: np.ndarray,
    unexplained: np.ndarray,
    penalty_divisor: np.ndarray,
) -> np.ndarray:
    """Solve a batch of lasso problems with an active-set method.

    The L1 penalty is the squared error divided by ``penalty_divisor``. Each step solves exactly for the active
    coefficients. One that would change sign stops at zero and leaves the active set; otherwise the candidate most
    correlated with the residuals enters it. No step increases the penalised error, so a trend never fits worse
    than the initial straight line.
    """
    gram = design.mT @ design
    xty = (design.mT @ target)[:, :, 0]
    identity = np.eye(gram.shape[1])
    ridge_gram = (
        gram + 1e-13 * np.trace(gram, axis1=1, axis2=2)[:, None, None] * identity
    )
    coefs = np.zeros_like(xty)
    signs = np.zeros_like(xty)

    def compute_penalty(rows: np.ndarray) -> np.ndarray:
        sse = _squared_error(design[rows], target[rows], coefs[rows], unexplained[rows])
        return np.maximum(sse / penalty_divisor[rows], 1e-10)[:, None]

    rows = np.arange(len(gram))
    penalty = compute_penalty(rows)
    for _ in range(MAX_STEPS):
        current, sign = coefs[rows], signs[rows]
        is_active = sign != 0
        proposed = np.zeros_like(current)
        if is_active.any():
            system = np.where(
                is_active[:, :, None] & is_active[:, None, :],
                ridge_gram[rows],
                identity,
            )
            proposed = np.linalg.solve(
                system, ((xty[rows] - penalty * sign) * is_active)[:, :, None]
            )[:, :, 0]
        crosses_zero = proposed * sign < 0
        step_limits = np.divide(
            current, current - proposed, out=np.ones_like(current), where=crosses_zero
        )
        step_size = step_limits.min(axis=1, keepdims=True)
        sign[crosses_zero & (step_limits == step_size)] = 0
        coefs[rows] = (current + step_size * (proposed - current)) * (sign != 0)

        correlation = (
            xty[rows] - (gram[rows] @ coefs[rows, :, None])[:, :, 0]
        ) * ~is_active
        best_candidate = np.abs(correlation).argmax(axis=1)
        is_blocked = crosses_zero.any(axis=1)
        should_add = ~is_blocked & (
            np.abs(correlation).max(axis=1) > penalty[:, 0] * (1 + 1e-6)
        )
        sign[should_add, best_candidate[should_add]] = np.sign(
            correlation[should_add, best_candidate[should_add]]
        )
        signs[rows] = sign
        new_penalty = compute_penalty(rows) if is_active.any() else penalty
        unconverged = (
            is_blocked | should_add | (np.abs(new_penalty / penalty - 1)[:, 0] > 1e-11)
        )
        rows, penalty = rows[unconverged], new_penalty[unconverged]
        if not len(rows):
            return coefs
    raise RuntimeError(f"A trend was still changing after {MAX_STEPS} steps")
