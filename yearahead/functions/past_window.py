"""SQL expressions for trailing-window return statistics over a dense panel.

Spark recomputes a sliding-frame aggregate for every row. For short windows it is several times
faster to create lag columns once and do plain arithmetic on them in generated code. Null
propagation then makes a statistic null if any return is missing, which rules out partial windows.
"""

from __future__ import annotations

from collections.abc import Sequence

# Longer windows are collected into an array instead, to keep the query plan small.
_MAX_LAGGED_COLUMNS = 36

# At or below this variance, skewness and kurtosis are dominated by floating-point error.
_NEGLIGIBLE_VARIANCE = 1e-14

# Subtract the previous month's return before summing. This avoids catastrophic cancellation and
# gives constant returns a variance of exactly zero.
_SHIFTED_RETURN_SQL = "({r} - _ret_1)"

# Minimum window length for which each aggregation is defined.
_MIN_WINDOW_LENGTHS = {
    "mean": 1,
    "min": 1,
    "max": 1,
    "std": 2,
    "sum": 1,
    "var": 2,
    "median": 1,
    "sem": 2,
    "count": 1,
    "skew": 3,
    "kurt": 4,
    "rank": 1,
}

AGGREGATION_NAMES = tuple(_MIN_WINDOW_LENGTHS)


def _finite_or_null(expr: str) -> str:
    """Wrap ``expr`` so that overflow yields null, relying on infinity times zero being NaN.

    Referencing the expression twice also makes Spark's codegen extract it into its own method.
    Otherwise, many features end up in a single method too large for the JVM to compile.
    """
    return f"nanvl(({expr}) - 0 * ({expr}), NULL)"


class TrailingWindow:
    """A window of the ``length`` returns preceding each row, excluding the current row.

    Its statistics require the columns from :meth:`returns` and :meth:`moments`, added in that order.
    Windows of different lengths reuse the columns they have in common.
    """

    def __init__(self, length: int, partition_keys: Sequence[str]) -> None:
        self.length = length
        self._order = f"PARTITION BY {', '.join(partition_keys)} ORDER BY date"
        self._frame = (
            f"OVER ({self._order} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)"
        )
        self._mean = f"_mean_{length}"
        self._scatter = f"_scatter_{length}"
        self._is_short = length <= _MAX_LAGGED_COLUMNS

    def _lag(self, column: str, months: int) -> str:
        return f"lag({column}, {months}) OVER ({self._order})"

    def _columns(self, lag: int = 0) -> list[str]:
        return [f"_ret_{offset + lag}" for offset in range(1, self.length + 1)]

    @property
    def array(self) -> str:
        """SQL for the array of returns, oldest first. It is null or contains a null if any is missing."""
        if self._is_short:
            return f"array({', '.join(reversed(self._columns()))})"
        return f"_rets_{self.length}"

    def _total(self, term: str, lag: int = 0) -> str:
        """Build SQL summing ``term`` over each return ``{r}``; ``{s}`` is ``lag`` months earlier."""
        if self._is_short:
            pairs = zip(self._columns(), self._columns(lag))
            return f"({' + '.join(term.format(r=r, s=s) for r, s in pairs)})"
        lagged_array = self._lag(self.array, lag) if lag else self.array
        terms = f"zip_with({self.array}, {lagged_array}, (r, s) -> {term.format(r='r', s='s')})"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    def _comoment(self, x: str, y: str, lag: int = 0) -> str:
        """Build SQL for the sum of products of two terms' deviations from their means."""
        sum_xy, sum_x, sum_y = (self._total(term, lag) for term in (f"{x} * {y}", x, y))
        return f"({sum_xy} - {sum_x} * {sum_y} / {self.length})"

    def returns(self, lags: Sequence[int]) -> dict[str, str]:
        """Map column names to SQL for the window's returns and those up to ``lags`` months earlier."""
        max_offset = self.length + max(lags, default=0) if self._is_short else 1
        columns = {
            f"_ret_{offset}": self._lag("ret", offset)
            for offset in range(1, max_offset + 1)
        }
        if not self._is_short:
            non_null_returns = f"collect_list(ret) {self._frame}"
            columns[self.array] = (
                f"IF(size({non_null_returns}) = {self.length}, {non_null_returns}, NULL)"
            )
        return columns

    def moments(self) -> dict[str, str]:
        """Map column names to SQL for the mean and the sum of squared deviations from it."""
        return {
            self._mean: _finite_or_null(
                f"_ret_1 + {self._total(_SHIFTED_RETURN_SQL)} / {self.length}"
            ),
            self._scatter: _finite_or_null(
                self._comoment(_SHIFTED_RETURN_SQL, _SHIFTED_RETURN_SQL)
            ),
        }

    def trend(self) -> str:
        """Build SQL for the current month's return minus the return just before the window."""
        return _finite_or_null(f"ret - {self._lag('ret', self.length + 1)}")

    def autocorrelation(self, lag: int) -> str:
        """Build SQL for correlation with the window ``lag`` months earlier; null if either is constant."""
        shift = f"_ret_{lag + 1}" if self._is_short else self._lag("_ret_1", lag)
        lagged_term = f"({{s}} - {shift})"
        denominator = f"sqrt({self._scatter}) * sqrt({self._comoment(lagged_term, lagged_term, lag)})"
        return _finite_or_null(
            f"try_divide({self._comoment(_SHIFTED_RETURN_SQL, lagged_term, lag)}, {denominator})"
        )

    def statistic(self, name: str) -> str:
        """Build SQL for one of ``AGGREGATION_NAMES``.

        Dispersion, skewness and kurtosis use bias-corrected sample estimators. ``rank`` is the rank
        of the previous month's return within the window. Only ``count`` tolerates gaps: it counts
        non-null returns, and is null only in the first ``length - 1`` rows of a series.
        """
        if self.length < _MIN_WINDOW_LENGTHS[name]:
            return "double(NULL)"
        n, sum_sq_dev = float(self.length), self._scatter
        match name:
            case "mean":
                return self._mean
            case "sum":
                return _finite_or_null(self._total("{r}"))
            case "var":
                return f"{sum_sq_dev} / {n - 1}D"
            case "std":
                return f"sqrt({sum_sq_dev} / {n - 1}D)"
            case "sem":
                return f"sqrt({sum_sq_dev}) / {n - 1}D"
            case "min" | "max":
                return self._if_complete(self._extreme(name))
            case "median":
                low, high = (
                    f"sort_array({self.array})[{int(p // 2)}]" for p in (n - 1, n)
                )
                return self._if_complete(f"({low} + {high}) / 2")
            case "rank":
                return _finite_or_null(
                    f"({self._total('sign(_ret_1 - {r})')} + {n + 1}D) / 2"
                )
            case "skew":
                correction = (n * (n - 1)) ** 0.5 / (n - 2)
                return self._shape(
                    f"{self._standardised(3)} * {correction}D", when_flat=0
                )
            case "kurt":
                excess = f"({n + 1}D * ({self._standardised(4)} - 3) + 6)"
                return self._shape(
                    f"{excess} * {(n - 1) / (n - 2) / (n - 3)}D", when_flat=-3
                )
            case "count":
                has_enough_rows = f"row_number() OVER ({self._order}) >= {self.length}"
                return f"IF({has_enough_rows}, int(count(ret) {self._frame}), NULL)"

    def _if_complete(self, expr: str) -> str:
        """Make a null-skipping expression null for incomplete windows, whose mean is null."""
        return _finite_or_null(f"{expr} + 0 * {self._mean}")

    def _extreme(self, name: str) -> str:
        if self._is_short and self.length > 1:
            return f"{'least' if name == 'min' else 'greatest'}({', '.join(self._columns())})"
        return f"array_{name}({self.array})"

    def _standardised(self, order: int) -> str:
        """Build SQL for a central moment, standardised by the population standard deviation."""
        moment_sum = self._total(" * ".join([f"({{r}} - {self._mean})"] * order))
        denominator = f"pow({self._scatter} / {self.length}, {order / 2}D)"
        return f"try_divide({moment_sum} / {self.length}, {denominator})"

    def _shape(self, expr: str, when_flat: int) -> str:
        """Wrap ``expr`` to yield ``when_flat`` for zero variance and null for negligible variance."""
        variance_guard = (
            f"IF({self._scatter} / {self.length} > {_NEGLIGIBLE_VARIANCE}, 1, NULL)"
        )
        fallback = f"IF({self._scatter} = 0, {when_flat}, NULL)"
        return f"coalesce({_finite_or_null(expr)} * {variance_guard}, {fallback})"
