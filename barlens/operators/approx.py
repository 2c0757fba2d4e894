"""Approximate summaries with stated error bounds, built on Spark's sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.functions.dates import trading_date, year_label
from barlens.functions.prices import is_present

CHART_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_close_quantiles(bars: DataFrame, probabilities: list[float] | None = None,
                           rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of present closes, one row per probability.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    an accuracy of ``1 / rank_error`` (with margin) keeps every answer's
    rank within ``rank_error * n`` of the exact one.
    """
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    probs = probabilities or CHART_PROBABILITIES
    accuracy = int(round(4.0 / rank_error))
    q = bars.where(is_present("close")).agg(
        F.percentile_approx("close", [float(p) for p in probs], accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"), F.col("q").alias("close"))
    return q.select(F.inline(pairs)).select("probability", "close")


def approx_distinct_tickers_by_year(bars: DataFrame) -> DataFrame:
    """Distinct tickers trading in each year.

    Each map task sends a ticker and year once, so the exact count costs less
    than a sketch of useful accuracy.
    """
    dated = bars.select("ticker", year_label(trading_date("time")).alias("year")).where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(F.count_distinct("ticker").alias("tickers"))


def heavy_volume_tickers(bars: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tickers whose traded volume is at least ``phi`` of the market's.

    Per-ticker sums are a partial aggregate whose shuffle carries one row
    per ticker and map task, so the totals are exact at the price of an
    approximation; the market total is a scalar subquery over them.
    """
    totals = bars.where(F.col("volume").isNotNull()).groupBy("ticker").agg(F.sum("volume").alias("total_volume"))
    market = totals.agg(F.sum("total_volume")).scalar()
    return totals.where(F.col("total_volume").cast("double") >= F.lit(phi) * market.cast("double"))
