"""Closing-price regression: close on same-day open, high, low and volume.

The fit is ordinary least squares with an intercept, computed for every
ticker at once from per-ticker co-moments. Spark's ``covar_pop`` merges
centred co-moments with a numerically stable update, so a ticker's
training rows are reduced by a partial aggregate and never gathered into
one task, however many there are. The 4x4 systems are then solved on the
executors, one small pandas batch of tickers at a time, with a
pseudo-inverse of the standardized moments: where the fit is not unique
the fitted values still are.

The model explains the close by same-day prices, so the "forecast" is the
last bar's fitted close carried forward; it claims no predictive skill.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.functions.dates import strict_date
from barlens.functions.prices import is_present
from barlens.schema import BAR_COLUMNS

FEATURES = ["open", "high", "low", "volume"]
LABEL = "close"

# Smallest variance of a direction, relative to the largest, that the first pass
# over the moments resolves, and the share of it below which the second pass
# takes the direction for constant.
FLOOR = 1e-17
CONSTANT = 1e-6


def complete_row(bars: DataFrame, subset: list[str] | None = None) -> F.Column:
    """True when no column (or no column of ``subset``) is null or NaN."""
    types = dict(bars.dtypes)
    ok = F.lit(True)
    for c in subset or [c for c in BAR_COLUMNS if c in bars.columns]:
        ok = ok & (is_present(c) if types[c] in ("double", "float") else F.col(c).isNotNull())
    return ok


def training_rows(bars: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null or NaN in any column (or in ``subset``), with ``date``.

    A missing industry attribute therefore removes a bar from training.
    ``date`` is read strictly as ``yyyy-MM-dd'T'HH:mm:ss``; rows where that
    fails still train but cannot be the last bar.
    """
    return bars.where(complete_row(bars, subset)).withColumn("date", strict_date("time"))


def training_row_counts(bars: DataFrame) -> DataFrame:
    """Per ticker, how many rows the regression can train on (0 listed too)."""
    return bars.groupBy("ticker").agg(F.count_if(complete_row(bars)).alias("training_rows"))


def _moment_columns(names: list[str]) -> list:
    cols = [F.count(F.lit(1)).alias("n")]
    cols += [F.avg(F.col(v).cast("double")).alias(f"m_{v}") for v in names]
    for a, b in combinations_with_replacement(names, 2):
        cols.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{a}_{b}"))
    return cols


def _last_bar() -> F.Column:
    # Latest strict date, ties by largest close; undated rows never win.
    dated = F.when(
        F.col("date").isNotNull(),
        F.struct("date", "close", "open", "high", "low", F.col("volume").cast("double").alias("volume")),
    )
    return F.max(dated).alias("last")


def _matrices(names: list[str]):
    """A function from rows of :func:`_moment_columns` to their means and covariance matrices.

    Like all functions for Python workers here it closes over plain values
    only, so Spark ships it by value and the workers need no copy of this
    package.
    """
    places = list(combinations_with_replacement(range(len(names)), 2))

    def matrices(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        cov = np.zeros((len(pdf), len(names), len(names)))
        for i, j in places:
            cov[:, i, j] = cov[:, j, i] = pdf[f"c_{names[i]}_{names[j]}"].to_numpy(dtype=float)
        return pdf[[f"m_{v}" for v in names]].to_numpy(dtype=float), cov

    return matrices


def _axes(features: list[str], floor: float):
    """A ``mapInPandas`` function giving each ticker's ``center`` and the ``axes`` that make its features uncorrelated."""
    matrices, k = _matrices(features), len(features)

    def axes(batches):
        for pdf in batches:
            means, cov = matrices(pdf)
            found = []
            for one in cov:
                scale = np.sqrt(np.clip(np.diag(one), 0.0, None))
                unit = np.divide(1.0, scale, out=np.zeros(k), where=scale > 0)
                spread, turn = np.linalg.eigh(one * np.outer(unit, unit))
                width = np.sqrt(np.maximum(spread, floor * max(spread.max(), 1.0)))
                found.append(((turn / width).T * unit).ravel().tolist())
            yield pd.DataFrame({"ticker": pdf["ticker"], "center": means.tolist(), "axes": found})

    return axes


def _solver(features: list[str], constant: float):
    """A ``mapInPandas`` function solving each ticker's system in its own axes."""
    k = len(features)
    matrices = _matrices([f"z{i}" for i in range(k)] + ["y"])

    def solve(batches):
        for pdf in batches:
            means, cov = matrices(pdf)
            last = pdf[[f"last_{f}" for f in features]].to_numpy(dtype=float)
            rows = []
            for i, (mean, one) in enumerate(zip(means, cov, strict=True)):
                axes, center = np.array(pdf["axes"].iloc[i]).reshape(k, k), np.array(pdf["center"].iloc[i])
                spread, turn = np.linalg.eigh(one[:k, :k])
                inverse = np.divide(1.0, spread, out=np.zeros(k), where=spread > constant)
                weight = turn @ (inverse * (turn.T @ one[:k, k]))
                level = mean[k] - weight @ mean[:k]
                slope = weight @ axes
                rows.append([level - slope @ center, *slope, level + weight @ (axes @ (last[i] - center))])
            names = ["intercept", *(f"coef_{f}" for f in features), "fitted_last"]
            out = pd.DataFrame(rows, columns=names, index=pdf.index, dtype=float)
            kept = pdf[["last_date", *(f"last_{f}" for f in features)]]
            yield pd.concat([pdf["ticker"], pdf["n"].rename("n_rows"), out, kept], axis=1)

    return solve


SOLUTION_SCHEMA = (
    "ticker string, n_rows bigint, intercept double, coef_open double, coef_high double, "
    "coef_low double, coef_volume double, fitted_last double, last_date date, "
    "last_open double, last_high double, last_low double, last_volume double"
)


def fit_close_models(training: DataFrame, last_bar: bool = True) -> DataFrame:
    """Per ticker: n_rows, intercept, four coefficients, the last bar and its fitted close.

    Moments square the condition number of the features, so nearly collinear
    prices are fitted in two passes: the first finds each ticker's axes, the
    second takes the moments along them, where the system is well conditioned.
    Directions without variance get no weight, so the fitted value is unique.
    Without ``last_bar`` its columns are null, which saves a sort.
    """
    axes = training.groupBy("ticker").agg(*_moment_columns(FEATURES)).mapInPandas(
        _axes(FEATURES, FLOOR), "ticker string, center array<double>, axes array<double>")
    k = len(FEATURES)
    offsets = [F.col(f).cast("double") - F.get("center", F.lit(j)) for j, f in enumerate(FEATURES)]
    along = [reduce(lambda a, b: a + b, [F.get("axes", F.lit(i * k + j)) * offsets[j] for j in range(k)]).alias(f"z{i}") for i in range(k)]
    turned = training.join(axes, "ticker").select("ticker", "date", *FEATURES, LABEL, F.col(LABEL).alias("y"), *along)
    last = [_last_bar()] if last_bar else []
    moments = turned.groupBy("ticker").agg(*_moment_columns([f"z{i}" for i in range(k)] + ["y"]), *last)
    fields = {"date": "date"} | dict.fromkeys(FEATURES, "double")
    shown = [(F.col(f"last.{c}") if last_bar else F.lit(None)).cast(t).alias(f"last_{c}") for c, t in fields.items()]
    return moments.join(axes, "ticker").select("*", *shown).drop("last").mapInPandas(_solver(FEATURES, CONSTANT), SOLUTION_SCHEMA)


def close_model_coefficients(bars: DataFrame) -> DataFrame:
    """Least-squares coefficients of close on same-day open, high, low, volume."""
    return fit_close_models(training_rows(bars), last_bar=False).select(
        "ticker", "n_rows", "intercept", "coef_open", "coef_high", "coef_low", "coef_volume"
    )


def close_forecast(bars: DataFrame, ticker: str | None = None, days: int = 30,
                   subset: list[str] | None = None) -> DataFrame:
    """The last bar's fitted close carried over the next ``days`` calendar days.

    Columns: ticker, date, features ([open, high, low, volume] of the last
    bar), predicted_close. Tickers with no dated training row get no rows.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    scoped = bars if ticker is None else bars.where(F.col("ticker") == F.lit(ticker))
    models = fit_close_models(training_rows(scoped, subset)).where(F.col("last_date").isNotNull())
    steps = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return steps.select(
        "ticker",
        F.date_add(F.col("last_date"), F.col("step")).alias("date"),
        F.array("last_open", "last_high", "last_low", "last_volume").alias("features"),
        F.col("fitted_last").alias("predicted_close"),
    )
