"""Jobs that describe tickers and the market by their closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.operators import indicators
from barlens.plans.common import DATE_SQL
from barlens.sources.tables import read_bars

_CLOSES_SQL = f"""
WITH c AS (SELECT ticker, {DATE_SQL} AS date, max(close) AS close FROM stock_bars
           WHERE {DATE_SQL} IS NOT NULL AND close > 0 AND isfinite(close) GROUP BY ALL)"""


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The usual chart overlays over every ticker's whole history."""
    return indicators.technical_indicators(read_bars(spark, root))


def ticker_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """How much each ticker's price swings, how closely it follows the market and how deep it once fell."""
    return indicators.ticker_risk(read_bars(spark, root))


TICKER_RISK_REPORT_SQL = _CLOSES_SQL + """,
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret,
             1 - close / max(close) OVER (PARTITION BY ticker ORDER BY date) AS fall FROM c),
m AS (SELECT date, avg(ret) AS market FROM r GROUP BY date),
b AS (SELECT ticker, ret, fall, CASE WHEN ret IS NOT NULL THEN market END AS market FROM r JOIN m USING (date))
SELECT ticker, count(ret) AS n_returns, stddev_samp(ret) AS volatility,
       CASE WHEN max(market) > min(market) THEN covar_pop(ret, market) / var_pop(market) END AS beta, max(fall) AS max_drawdown
FROM b GROUP BY ticker HAVING count(ret) >= 2
"""


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """How many tickers rose, fell, stood still or closed at a yearly high or low on each day."""
    return indicators.market_breadth(read_bars(spark, root))


MARKET_BREADTH_SQL = _CLOSES_SQL + """,
r AS (SELECT date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev, max(close) OVER year AS high, min(close) OVER year AS low,
             min(date) OVER (PARTITION BY ticker) < date - 365 AS old
      FROM c WINDOW year AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT date, count(*) AS n_tickers, count(*) FILTER (WHERE close > prev) AS advancers, count(*) FILTER (WHERE close < prev) AS decliners,
       count(*) FILTER (WHERE close = prev) AS unchanged, count(*) FILTER (WHERE old AND close > high) AS new_highs,
       count(*) FILTER (WHERE old AND close < low) AS new_lows
FROM r GROUP BY date
"""
