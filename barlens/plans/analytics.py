"""Analysis jobs over the bar table: returns, shares, histograms, sketches, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.operators import approx, backtest, forecast, market, series
from barlens.plans.charts import BUCKET_ORDER_SQL, BUCKET_SQL
from barlens.plans.common import DATE_SQL, YEAR_SQL, chart_defaults, default_target, round_sql
from barlens.schema import BAR_SCHEMA
from barlens.session import new_output_dir
from barlens.sources.files import export_csv, export_report, read_csv_export
from barlens.sources.serving import ServingTarget, publish_overwrite, read_serving
from barlens.sources.tables import read_bars, read_industries


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded close-to-close returns over each ticker's whole history."""
    return series.daily_returns(read_bars(spark, root))


DAILY_RETURNS_SQL = f"""
WITH c AS (
  SELECT ticker, {DATE_SQL} AS date, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM stock_bars WHERE {DATE_SQL} IS NOT NULL GROUP BY ALL
),
p AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM c)
SELECT ticker, date, close, prev_close, close / prev_close - 1 AS ret FROM p
WHERE close IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
"""


def latest_complete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's most recent complete bar."""
    return series.latest_complete_bars(read_bars(spark, root))


LATEST_COMPLETE_BARS_SQL = f"""
WITH c AS (
  SELECT ticker, {DATE_SQL} AS date, open, high, low, close, volume FROM stock_bars
  WHERE {DATE_SQL} IS NOT NULL AND volume IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
)
SELECT DISTINCT ON (ticker) ticker, date, open, high, low, close, volume FROM c
ORDER BY ticker, date DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
"""


def training_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, how many bars the close regression can train on."""
    return forecast.training_row_counts(read_bars(spark, root))


# A bar with no null or NaN in any of its sixteen columns.
COMPLETE_ROW_SQL = """(ticker IS NOT NULL AND time IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND organ_name IS NOT NULL AND icb_name2 IS NOT NULL
  AND icb_name3 IS NOT NULL AND icb_name4 IS NOT NULL AND com_type_code IS NOT NULL
  AND icb_code1 IS NOT NULL AND icb_code2 IS NOT NULL AND icb_code3 IS NOT NULL
  AND icb_code4 IS NOT NULL)"""

TRAINING_ROW_COUNTS_SQL = f"""
SELECT ticker, count(*) FILTER (WHERE {COMPLETE_ROW_SQL}) AS training_rows
FROM stock_bars GROUP BY ticker
"""


def price_range_histogram_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Bar counts per close-price bucket within each industry."""
    return market.price_range_histogram_by_industry(read_bars(spark, root))


PRICE_RANGE_HISTOGRAM_BY_INDUSTRY_SQL = f"""
SELECT icb_name2, {BUCKET_SQL} AS price_range, {BUCKET_ORDER_SQL} AS "order", count(*) AS stock_count
FROM stock_bars GROUP BY ALL
"""


def yearly_price_range_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Bar counts per close-price bucket within each calendar year."""
    return market.yearly_price_range_histogram(read_bars(spark, root))


YEARLY_PRICE_RANGE_HISTOGRAM_SQL = f"""
SELECT {YEAR_SQL} AS year, {BUCKET_SQL} AS price_range, {BUCKET_ORDER_SQL} AS "order", count(*) AS stock_count
FROM stock_bars GROUP BY ALL
"""


def industry_year_volume(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded volume per year and industry with the year's market total."""
    return market.industry_year_volume(read_bars(spark, root))


INDUSTRY_YEAR_VOLUME_SQL = f"""
WITH g AS (
  SELECT {YEAR_SQL} AS year, icb_name2, CAST(sum(volume) AS BIGINT) AS industry_volume
  FROM stock_bars GROUP BY ALL
)
SELECT year, icb_name2, industry_volume,
       CAST(sum(industry_volume) OVER (PARTITION BY year) AS BIGINT) AS year_volume
FROM g
"""


def ticker_volume_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's volume and fraction of the market's volume in every year."""
    return market.ticker_volume_share_by_year(read_bars(spark, root))


TICKER_VOLUME_SHARE_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT {YEAR_SQL} AS year, ticker, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM stock_bars GROUP BY ALL
),
t AS (SELECT *, sum(total_volume) OVER (PARTITION BY year) AS year_total FROM g)
SELECT year, ticker, total_volume,
       CASE WHEN year_total <> 0 THEN {round_sql("total_volume / year_total", 4)} END AS percentage
FROM t
"""


def ticker_record_closes(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's highest close ever and the raw time of that bar."""
    return market.ticker_record_closes(read_bars(spark, root))


TICKER_RECORD_CLOSES_SQL = """
WITH b AS (SELECT ticker, close, time FROM stock_bars WHERE close IS NOT NULL AND NOT isnan(close)),
m AS (SELECT ticker, max(close) AS close_price FROM b GROUP BY ticker)
SELECT m.ticker AS stock_ticker, m.close_price, min(b.time) AS timestamp
FROM m JOIN b ON b.ticker = m.ticker AND b.close = m.close_price
GROUP BY m.ticker, m.close_price
"""


def market_volume_total(spark: SparkSession, root: str) -> DataFrame:
    """Total traded volume of the whole market and the number of bars."""
    return market.market_volume(read_bars(spark, root))


MARKET_VOLUME_TOTAL_SQL = """
SELECT CAST(sum(volume) AS BIGINT) AS total_market_volume, count(*) AS bars FROM stock_bars
"""


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate close quantiles (rank error at most 0.1% of the bars)."""
    return approx.approx_close_quantiles(read_bars(spark, root))


def approx_distinct_tickers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers trading in each year."""
    return approx.approx_distinct_tickers_by_year(read_bars(spark, root))


def approx_top_volume_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers holding at least 1% of the market's traded volume."""
    return approx.heavy_volume_tickers(read_bars(spark, root), 0.01)


def close_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker least-squares coefficients of close on open, high, low, volume."""
    return forecast.close_model_coefficients(read_bars(spark, root))


def close_forecast_all_tickers(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The carried-forward close forecast for every ticker at once."""
    return forecast.close_forecast(read_bars(spark, root), None, days)


def forecast_close_prices(spark: SparkSession, root: str, ticker: str | None = None, days: int = 30,
                          target: ServingTarget | None = None, report_path: str | None = None) -> DataFrame:
    """One ticker's carried-forward close forecast, published with a text report.

    Publishes to ``<ticker in lower case>_predicted_prices`` and writes a
    report headed ``Ticker | Date | Predicted_Close``; writes nothing when
    the ticker has no training rows. Without ``ticker`` the busiest one is
    used. Returns the forecast ordered by date.
    """
    bars = read_bars(spark, root)
    if ticker is None:
        ticker, _ = chart_defaults(bars)
    # Used by the emptiness check, the publication and the report.
    result = forecast.close_forecast(bars, ticker, days).orderBy("date").persist()
    try:
        if result.isEmpty():
            return forecast.close_forecast(bars, ticker, days)
        target = default_target(spark, target)
        name = f"{ticker.lower()}_predicted_prices"
        publish_overwrite(result, target, name)
        report = result.select("ticker", F.col("date").cast("string"), F.col("predicted_close").cast("string"))
        # One ticker's report has exactly ``days`` lines, so one file is safe.
        export_report(
            report, report_path or new_output_dir(spark, "forecast_report"), ["Ticker", "Date", "Predicted_Close"],
            single_file=True,
        )
    finally:
        result.unpersist()
    return read_serving(spark, target, name).orderBy("date")


def export_bars_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The bar table as CSV files with a header; returns the files read back."""
    path = path or new_output_dir(spark, "bars_csv")
    export_csv(read_bars(spark, root), path)
    return read_csv_export(spark, path, BAR_SCHEMA)


EXPORT_BARS_CSV_SQL = """
SELECT * FROM stock_bars
"""


def industry_return_index(spark: SparkSession, root: str) -> DataFrame:
    """A daily index of the mean return of each industry's tickers, starting from 100."""
    return series.industry_return_index(read_bars(spark, root), read_industries(spark, root))


INDUSTRY_RETURN_INDEX_SQL = f"""
WITH c AS (SELECT ticker, {DATE_SQL} AS date, max(close) AS close FROM stock_bars
           WHERE {DATE_SQL} IS NOT NULL AND close > 0 AND NOT isnan(close) GROUP BY ALL),
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM c),
d AS (SELECT i.icb_name2, r.date, count(*) AS n_tickers, avg(r.ret) AS ret
      FROM r LEFT JOIN industry_info i ON i.symbol = r.ticker WHERE r.ret IS NOT NULL GROUP BY ALL)
SELECT icb_name2, date, n_tickers, 100 * product(1 + ret) OVER (PARTITION BY icb_name2 ORDER BY date) AS index_level FROM d
"""


def backtest_close_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How far the close forecast of every year end missed the next month, compared with repeating the last close."""
    return backtest.backtest_forecast(read_bars(spark, root))
