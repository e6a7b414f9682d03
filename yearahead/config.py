"""Configuration for a forecasting run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from yearahead.functions.months import MonthRange, shift_months
from yearahead.functions.past_window import AGGREGATION_NAMES

Aggregation = str | Callable

LABEL_SCOPES = ("stock", "panel")

# Minimum number of training returns required to estimate a per-stock statistic.
MIN_HISTORY_MONTHS = 24


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is shorter than one month."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1 month, got {horizon}")


def validate_label_scope(scope: str) -> None:
    """Raise ``ValueError`` if ``scope`` is not one of ``LABEL_SCOPES``."""
    if scope not in LABEL_SCOPES:
        raise ValueError(
            f"the label scope must be one of {LABEL_SCOPES}, got {scope!r}"
        )


@dataclass(frozen=True)
class FeatureSpec:
    """Rolling features to derive from a stock's monthly returns.

    Attributes:
        windows: Window lengths in months. Each gets a trend, every aggregation, and an
            autocorrelation for every lag that does not exceed it.
        aggregations: Names from ``AGGREGATION_NAMES``, or callables that take a window of returns.
        lags: Autocorrelation lags in months; ``None`` disables autocorrelation features.

    Duplicate entries are removed.
    """

    windows: Sequence[int] = (3, 6, 12)
    aggregations: Sequence[Aggregation] | None = ("mean", "min", "max", "std")
    lags: Sequence[int] | None = (1, 3)

    def __post_init__(self) -> None:
        for field in ("windows", "aggregations", "lags"):
            object.__setattr__(
                self, field, tuple(dict.fromkeys(getattr(self, field) or ()))
            )
        if not self.windows or min(self.windows + self.lags) < 1:
            raise ValueError(
                "features need a window, and windows and lags must be at least 1"
            )
        for aggregation in self.aggregations:
            if not callable(aggregation) and aggregation not in AGGREGATION_NAMES:
                raise ValueError(
                    f"unknown aggregation {aggregation!r}; use {AGGREGATION_NAMES}"
                )
        duplicate_names = [
            name for name, count in Counter(self.names).items() if count > 1
        ]
        if duplicate_names:
            raise ValueError(
                f"different features would share the names {duplicate_names}"
            )

    def lags_within(self, window: int) -> list[int]:
        """Return the autocorrelation lags that do not exceed ``window``."""
        return [lag for lag in self.lags if lag <= window]

    @property
    def names(self) -> list[str]:
        """Feature column names, in model input order."""
        stat_names = [
            "trend",
            *[getattr(agg, "__name__", agg) for agg in self.aggregations],
        ]
        names = ["target_today"]
        for window in self.windows:
            names += [f"{stat_name}_{window}" for stat_name in stat_names]
            names += [
                f"autocorr_{window}_lag_{lag}" for lag in self.lags_within(window)
            ]
        return names

    @property
    def lookback(self) -> int:
        """Number of preceding months needed to compute a row's features."""
        return max(
            window + max(self.lags_within(window), default=1) for window in self.windows
        )


@dataclass(frozen=True)
class TuningSpec:
    """Hyperparameter search settings.

    Attributes:
        budget_seconds: Time budget, measured from the first trial. No new trials start after it.
        max_trials: Maximum number of trials. With no time budget, the search is reproducible.
        parallel_trials: Number of concurrent trials. The first batch finishes regardless of budget.
        gap: Months excluded between each fold's training and validation rows. ``horizon - 1``
            prevents their label windows from overlapping.
    """

    budget_seconds: float | None = 10
    max_trials: int | None = None
    parallel_trials: int = 2
    folds: int = 3
    gap: int = 0

    def __post_init__(self) -> None:
        if self.budget_seconds is None and self.max_trials is None:
            raise ValueError("a search without a time budget needs max_trials")
        counts = (self.max_trials, self.parallel_trials, self.folds)
        if any(count is not None and count < 1 for count in counts) or self.gap < 0:
            raise ValueError("trials and folds must be positive, the gap not negative")


@dataclass(frozen=True)
class RunConfig:
    """Date ranges, label definition and features for a run. All bounds are inclusive.

    Attributes:
        horizon: Number of months after a row whose returns are compounded into its label.
        label_scope: ``"stock"`` labels a row if its own stock has every return in the horizon;
            ``"panel"`` requires this of all stocks, which suits small, complete universes.
        train_end: Defaults to one horizon before ``test_start``, so that no train label
            overlaps a test label.
        test_end: Defaults to one month before ``forecast_date``.
        seed: Random seed for the hyperparameter search and every model fit.
    """

    train_start: date = date(2015, 1, 1)
    test_start: date = date(2023, 1, 1)
    forecast_date: date = date(2024, 1, 1)
    horizon: int = 12
    features: FeatureSpec = FeatureSpec()
    label_scope: str = "stock"
    train_end: date | None = None
    test_end: date | None = None
    tuning: TuningSpec = TuningSpec()
    seed: int = 6

    def __post_init__(self) -> None:
        validate_horizon(self.horizon)
        validate_label_scope(self.label_scope)

    @property
    def data_start(self) -> date:
        """First date to read prices for: ``train_start`` minus the longest feature window."""
        return shift_months(self.train_start, -max(self.features.windows))

    @property
    def train(self) -> MonthRange:
        end = self.train_end or shift_months(self.test_start, -self.horizon)
        return MonthRange.between(self.train_start, end)

    @property
    def test(self) -> MonthRange:
        end = self.test_end or shift_months(self.forecast_date, -1)
        return MonthRange.between(self.test_start, end)


DEFAULTS = RunConfig()
