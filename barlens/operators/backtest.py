"""How well the carried-forward close forecast would have done after every year end.

A model of each year end learns from all bars up to it. Instead of fitting it
from all of them again, the bars of every ticker and year are reduced to a
triangular factor of six rows, which stands for them in any least-squares fit.
Factors can be stacked and reduced again: by batch, by year, and then year by
year into those of the growing history. No squares are summed, so nearly equal
prices lose no precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.operators.forecast import FEATURES, LABEL, training_rows

HORIZON = 30  # calendar days that a forecast covers
LEAST_ERROR = 1e-4  # smaller mean errors count as none
SINGULAR = 1e-11  # width of a direction, relative to the widest, that counts as constant

COLUMNS = ["level", *FEATURES, LABEL]


def _reducer(columns: list[str]):
    """A ``mapInPandas`` function that puts a triangular factor in place of each ticker's and year's rows of a batch."""

    def reduce(batches):
        for pdf in batches:
            keys, found = [], []
            for key, rows in pdf.groupby(["ticker", "year"], sort=False):
                values = rows[columns].to_numpy(dtype=float)
                factor = np.linalg.qr(values, mode="r") if len(values) > len(columns) else values
                keys += [key] * len(factor)
                found.append(factor)
            if found:
                yield pd.concat([pd.DataFrame(keys, columns=["ticker", "year"]), pd.DataFrame(np.vstack(found), columns=columns)], axis=1)

    return reduce


def _predictor(columns: list[str], singular: float):
    """An ``applyInPandas`` function from a ticker's factors and last bars by year to the close fitted at each last bar."""

    def predict(factors: pd.DataFrame, years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year").reset_index(drop=True)
        whole, fitted = np.zeros((0, len(columns))), []
        for row in years.itertuples():
            whole = np.vstack([whole, factors.loc[factors["year"] == row.year, columns].to_numpy(dtype=float)])
            if len(whole) > len(columns):
                whole = np.linalg.qr(whole, mode="r")
            known, close = whole[:, :-1], whole[:, -1]
            size = np.linalg.norm(known, axis=0)
            unit = np.divide(1.0, size, out=np.zeros_like(size), where=size > 0)
            left, width, right = np.linalg.svd(known * unit, full_matrices=False)
            inverse = np.divide(1.0, width, out=np.zeros_like(width), where=width > singular * width.max())
            last = np.array([1.0, *(getattr(row, c) for c in columns[1:-1])]) * unit
            fitted.append(float((right @ last * inverse) @ (left.T @ close)))
        return years.assign(n_train=years["n"].cumsum(), predicted_close=fitted)[["ticker", "year", "last_date", "n_train", "last_close", "predicted_close"]]

    return predict


def year_end_forecasts(training: DataFrame) -> DataFrame:
    """``(ticker, year, last_date, n_train, last_close, predicted_close)`` of every ticker and year with a bar.

    ``training`` has the complete bars with ``date`` and ``year``.
    """
    values = training.select("ticker", "year", F.lit(1.0).alias("level"), *(F.col(c).cast("double") for c in [*FEATURES, LABEL]))
    schema = f"ticker string, year int, {', '.join(f'{c} double' for c in COLUMNS)}"
    by_batch = values.mapInPandas(_reducer(COLUMNS), schema)
    factors = by_batch.repartition("ticker", "year").sortWithinPartitions("ticker", "year").mapInPandas(_reducer(COLUMNS), schema)
    last = F.max(F.struct("date", LABEL, "volume", "open", "high", "low")).alias("last")
    years = training.groupBy("ticker", "year").agg(F.count("*").alias("n"), last).select(
        "ticker", "year", "n", F.col("last.date").alias("last_date"), F.col(f"last.{LABEL}").alias("last_close"),
        *(F.col(f"last.{c}").cast("double").alias(c) for c in FEATURES))
    result = "ticker string, year int, last_date date, n_train long, last_close double, predicted_close double"
    return factors.groupBy("ticker").cogroup(years.groupBy("ticker")).applyInPandas(_predictor(COLUMNS, SINGULAR), result)


def backtest_forecast(bars: DataFrame) -> DataFrame:
    """The mean error of each year end's forecast over the following ``HORIZON`` days, and that of repeating the last close.

    Bars with a null or NaN, or without a strictly written day, are left out.
    Year ends without a bar to compare with give no row. All such bars lie in
    the next January, as only the last bar of a year can be so near.
    """
    training = training_rows(bars).where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    later = training.where(F.month("date") == 1).select("ticker", (F.col("year") - 1).alias("year"), "date", "close")
    scored = later.join(year_end_forecasts(training), ["ticker", "year"]).where(F.datediff("date", "last_date") <= HORIZON)
    keys = ["ticker", "year", "last_date", "n_train", "last_close", "predicted_close"]
    errors = [F.avg(F.abs(F.col("close") - F.col(c))).alias(name) for c, name in (("predicted_close", "model_error"), ("last_close", "naive_error"))]
    means = scored.groupBy(*keys).agg(F.count("*").alias("n_scored"), *errors)
    shown = [F.when(F.col(c) < LEAST_ERROR, 0.0).otherwise(F.col(c)).alias(c) for c in ("model_error", "naive_error")]
    return means.select("ticker", "year", "last_date", "n_train", "n_scored", "last_close", "predicted_close", *shown)
