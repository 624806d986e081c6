"""Forecast configuration."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from tickerloom.models.grid import DEFAULT_GRID, Grid
from tickerloom.operators.adjust import DEFAULT_WINDOW
from tickerloom.operators.features import VOLUME_DIRECTIONS
from tickerloom.operators.folds import WalkForward
from tickerloom.operators.labels import LABEL_KINDS
from tickerloom.operators.universe import ALL_TYPES, BENCHMARK


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration options for a forecast.

    With the defaults the reported error is optimistic because of data leakage: the volume ratio
    looks ahead, labels are scaled over all folds, and the last training labels overlap the
    validation period. For an out-of-sample estimate, see
    :func:`tickerloom.models.training.cross_validate_leak_free`.

    Attributes:
        window: The forecast horizon, in panel rows.
        label_kind: ``max`` for the best return within the horizon, ``point`` for the final return.
        ticker_type: Forecast only this type of security and the benchmark, or ``all``.
        benchmark: The ticker that is always forecast.
        volume_direction: Whether the volume ratio uses a ``forward`` or ``trailing`` window.
        folds: The walk-forward validation settings.
        grid: The hyperparameter candidates.
        max_bins: The maximum number of bins per feature; ``None`` tries every threshold.
        seed: Makes all sampling deterministic, regardless of row order and partitioning.
        estimator: A replacement for the built-in trees, such as ``xgboost.XGBRegressor``. It is
            called with a candidate's eight parameters and returns an object with ``fit`` and
            ``predict``. These models support forecasting and validation, but cannot be persisted.
    """

    window: int = DEFAULT_WINDOW
    label_kind: str = "max"
    ticker_type: str = ALL_TYPES
    benchmark: str = BENCHMARK
    volume_direction: str = "forward"
    folds: WalkForward = WalkForward()
    grid: Grid = DEFAULT_GRID
    max_bins: int | None = 256
    seed: int = 0
    estimator: Callable[..., Any] | None = None

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError(f"window must be at least 2, not {self.window}")
        if self.label_kind not in LABEL_KINDS:
            raise ValueError(
                f"label kind must be one of {LABEL_KINDS}, not {self.label_kind!r}"
            )
        if self.volume_direction not in VOLUME_DIRECTIONS:
            raise ValueError(
                f"volume direction must be one of {tuple(VOLUME_DIRECTIONS)}"
            )
        if not self.grid:
            raise ValueError("the grid has no candidates")
        if self.seed < 0 or (self.max_bins is not None and self.max_bins < 2):
            raise ValueError("need a seed of 0 or more, and at least 2 bins")


DEFAULT_SETTINGS = ForecastSettings()
