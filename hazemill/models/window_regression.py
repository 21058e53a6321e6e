"""NumPy routines for the sequence model, applied to the sliding windows of one batch.

A linear model maps the full history, hour of day and weekday to a point forecast for each horizon.
Each quantile adds the offset that minimizes its pinball loss on the training windows, which is the
corresponding quantile of the training errors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hazemill.models import least_squares as lsq
from hazemill.plans.features.sequences import STRETCH_HOURS, WEEK_TO_DAY, WindowShape
from hazemill.schema import QUANTILES

# Errors are binned by their arctangent, so a fixed number of bins covers errors of any size.
_ERROR_BINS = 4000

# The history mean, plus one-hot encodings of the hour of day (24) and the weekday (7).
_EXTRA_FEATURE_COUNT = 1 + 24 + 7

# Minimum number of errors needed to estimate the quantiles for a horizon.
_MIN_ERROR_SAMPLES = 50


@dataclass(frozen=True)
class Settings:
    """Window lengths, ridge penalty and outlier clipping threshold.

    Deviations from the history mean are clipped to ``max_departure`` in both features and labels,
    so spikes cannot dominate the fit. Forecasts are not clipped.
    """

    history: int = WEEK_TO_DAY.history
    forecast: int = WEEK_TO_DAY.forecast
    penalty: float = 50.0
    max_departure: float = 1.5

    def __post_init__(self) -> None:
        if not (self.penalty > 0 and self.max_departure > 0):
            raise ValueError("The penalty and the largest departure must be positive")

    @property
    def shape(self) -> WindowShape:
        """The history and forecast window lengths."""
        return WindowShape(self.history, self.forecast)

    def inputs(
        self, histories: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix and the mean used to center each history."""
        observed_counts = np.isfinite(histories).sum(axis=1, keepdims=True)
        mean = np.nansum(histories, axis=1, keepdims=True) / np.maximum(
            observed_counts, 1
        )
        calendar_features = np.eye(24)[origins % 24], np.eye(7)[origins // 24 % 7]
        return (
            np.hstack([self._departures(histories, mean), mean, *calendar_features]),
            mean,
        )

    def products(self, segments: pa.RecordBatch) -> np.ndarray:
        """Sum the cross products of all windows, grouped by their number of targets."""
        sums = np.zeros(self.products_shape())
        for features, mean, targets in self._windows(segments):
            last_horizon = np.isfinite(targets).sum(axis=1) - 1
            labels = self._departures(targets, mean)
            for horizon in np.unique(last_horizon):
                sums[horizon] += lsq.cross_products(
                    features[last_horizon == horizon], labels[last_horizon == horizon]
                )
        return sums

    def products_shape(self) -> tuple[int, int, int]:
        """Return the output shape of ``products``."""
        size = self.history + _EXTRA_FEATURE_COUNT + self.forecast
        return self.forecast, size, size

    def solve(self, cross_products: np.ndarray) -> np.ndarray:
        """Solve for the ridge weights, fitting each horizon on all windows with a target for it."""
        suffix_sums = np.cumsum(cross_products[::-1], axis=0)[::-1]
        solutions = (
            lsq.solve_ridge(sums, self.forecast, self.penalty) for sums in suffix_sums
        )
        return np.column_stack(
            [weights[:, horizon] for horizon, weights in enumerate(solutions)]
        )

    def tallies(self, segments: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
        """Compute a histogram of forecast errors over all windows for each horizon."""
        counts = np.zeros(self.tallies_shape())
        for features, mean, targets in self._windows(segments):
            window, horizon = np.nonzero(np.isfinite(targets))
            scaled_errors = (
                np.arctan((targets - mean - features @ weights)[window, horizon])
                / np.pi
            )
            np.add.at(
                counts,
                (horizon, np.rint((scaled_errors + 0.5) * _ERROR_BINS).astype(int)),
                1,
            )
        return counts

    def tallies_shape(self) -> tuple[int, int]:
        """Return the output shape of ``tallies``."""
        return self.forecast, _ERROR_BINS + 1

    def _departures(self, values: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return np.nan_to_num(values - mean).clip(
            -self.max_departure, self.max_departure
        )

    def _windows(self, segments: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for segment_id, steps in zip(
            segments["stretch"].to_pylist(), segments["steps"]
        ):
            hours, values = (field.to_numpy() for field in steps.values.flatten())
            origins, histories, targets = build_sliding_windows(
                hours, values, segment_id, self.shape
            )
            yield *self.inputs(histories, origins), targets


def build_sliding_windows(
    hours: np.ndarray, values: np.ndarray, segment_id: int, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return origins, histories and targets as in ``sequences.windows_of``, padded with NaN."""
    origins = hours[hours // STRETCH_HOURS == segment_id]
    first = hours[np.searchsorted(hours, origins - shape.history + 1)]
    last = hours[np.searchsorted(hours, origins + shape.forecast, "right") - 1]
    is_valid = (origins - first + 1 >= shape.min_history) & (last > origins)
    origins = origins[is_valid]
    first = first[is_valid, None]
    last = last[is_valid, None]

    grid = np.arange(hours[0] - shape.history + 1, hours[-1] + shape.forecast + 1)
    forward_filled = values[np.searchsorted(hours, grid, "right") - 1]
    starts = origins - hours[0]
    times, windows = (
        sliding_window_view(row, shape.length)[starts] for row in (grid, forward_filled)
    )
    windows = np.where((times >= first) & (times <= last), windows, np.nan)
    return origins, windows[:, : shape.history], windows[:, shape.history :]


def error_quantiles(histograms: np.ndarray) -> list[list[float] | None]:
    """Return the error quantiles for each horizon, or None where there are too few samples."""
    errors = np.tan((np.arange(_ERROR_BINS + 1) / _ERROR_BINS - 0.5) * np.pi)
    levels = np.array(list(QUANTILES.values()))
    return [
        (
            errors[
                np.searchsorted(cumulative_counts, levels * cumulative_counts[-1])
            ].tolist()
            if cumulative_counts[-1] >= _MIN_ERROR_SAMPLES
            else None
        )
        for cumulative_counts in histograms.cumsum(axis=1)
    ]
