"""Measures over every ticker's closes: chart overlays, risk and the market's breadth.

All of them start from one close per ticker and day, so a ticker's window or
group is bounded by the calendar, however many rows it holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlens.operators.series import daily_close, with_previous_close

BAND_BARS, BAND_WIDTH = 20, 2.0  # bars of the moving average; deviations between it and a band
FAST_BARS, SLOW_BARS = 12, 26  # lengths of the exponential averages
STRENGTH_BARS = 14
YEAR_DAYS = 365


def traded_closes(bars: DataFrame) -> DataFrame:
    """``(ticker, date, close)``: each day's largest finite close above zero; days without one are left out."""
    return daily_close(bars.where((F.col("close") > 0) & (F.col("close") < float("inf"))))


def _overlays(bands: int, width: float, fast: int, slow: int, strength: int):
    """An ``applyInPandas`` function from one ticker's closes to its overlays."""

    def smoothed(values: np.ndarray, weight: float) -> np.ndarray:
        """The first value, then each previous result moved by ``weight`` towards the next value."""
        return pd.Series(values).ewm(alpha=weight, adjust=False).mean().to_numpy()

    def overlay(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.sort_values("date").reset_index(drop=True)
        close = out["close"].to_numpy(dtype=float)
        mean, spread, up, down = np.full((4, len(close)), np.nan)
        if len(close) >= bands:
            last = np.lib.stride_tricks.sliding_window_view(close, bands)
            mean[bands - 1 :], spread[bands - 1 :] = last.mean(axis=1), width * last.std(axis=1)
        if len(close) > strength:
            change = np.diff(close)
            for side, moves in ((up, np.maximum(change, 0)), (down, np.maximum(-change, 0))):
                side[strength:] = smoothed(np.append(moves[:strength].mean(), moves[strength:]), 1 / strength)
        total = up + down
        rsi = np.divide(100 * up, total, out=np.full(len(close), np.nan), where=total > 0)
        return out.assign(sma_20=mean, lower_band=mean - spread, upper_band=mean + spread,
                          ema_12=smoothed(close, 2 / (fast + 1)), ema_26=smoothed(close, 2 / (slow + 1)), rsi_14=rsi)

    return overlay


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving average with bands, two exponential averages and relative strength, for every ticker and day.

    The averages over several bars are null until there are enough of them, and
    the strength also where the close hasn't moved.
    """
    schema = "ticker string, date date, close double, sma_20 double, lower_band double, upper_band double, ema_12 double, ema_26 double, rsi_14 double"
    overlay = _overlays(BAND_BARS, BAND_WIDTH, FAST_BARS, SLOW_BARS, STRENGTH_BARS)
    return traded_closes(bars).groupBy("ticker").applyInPandas(overlay, schema)


def ticker_risk(bars: DataFrame) -> DataFrame:
    """``(ticker, n_returns, volatility, beta, max_drawdown)`` of every ticker with two returns or more.

    ``beta`` compares a ticker's returns with the mean return of all tickers on
    the same days; it is null if that mean never changes. ``max_drawdown`` is
    the deepest fall below an earlier close, as a fraction.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = with_previous_close(traded_closes(bars)).select(
        "ticker", "date", (F.col("close") / F.col("prev_close") - 1).alias("ret"), (1 - F.col("close") / F.max("close").over(so_far)).alias("fall"))
    market = days.groupBy("date").agg(F.avg("ret").alias("market"))
    both = days.join(market, "date").withColumn("market", F.when(F.col("ret").isNotNull(), F.col("market")))
    beta = F.when(F.max("market") > F.min("market"), F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market")))
    found = both.groupBy("ticker").agg(
        F.count("ret").alias("n_returns"), F.stddev_samp("ret").alias("volatility"), beta.alias("beta"), F.max("fall").alias("max_drawdown"))
    return found.where("n_returns >= 2")


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per day, how many tickers traded, rose, fell or stood still, and closed at a yearly high or low.

    A ticker's first day counts as no move. Highs and lows are taken over the
    ``YEAR_DAYS`` days before, for tickers that have closes in and before them.
    """
    number = F.unix_date("date")
    by_day = Window.partitionBy("ticker").orderBy(number)
    year = by_day.rangeBetween(-YEAR_DAYS, -1)
    rows = with_previous_close(traded_closes(bars)).select(
        "date", "close", "prev_close", F.max("close").over(year).alias("high"), F.min("close").over(year).alias("low"),
        (F.min(number).over(by_day) < number - YEAR_DAYS).alias("old"))
    return rows.groupBy("date").agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("close") > F.col("prev_close")).alias("advancers"),
        F.count_if(F.col("close") < F.col("prev_close")).alias("decliners"),
        F.count_if(F.col("close") == F.col("prev_close")).alias("unchanged"),
        F.count_if(F.col("old") & (F.col("close") > F.col("high"))).alias("new_highs"),
        F.count_if(F.col("old") & (F.col("close") < F.col("low"))).alias("new_lows"))
