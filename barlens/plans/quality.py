"""Data-quality jobs: repeated keys, defect counts, quarantine and dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlens.operators import quality
from barlens.plans.common import DATE_SQL
from barlens.schema import BAR_COLUMNS, BAR_SCHEMA
from barlens.session import new_output_dir, open_writers
from barlens.sources.tables import read_bars

ALL_COLUMNS_SQL = ", ".join(BAR_COLUMNS)


def bar_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every (ticker, date) held more than once, with its distinct-row count."""
    return quality.bar_key_duplicates(read_bars(spark, root))


BAR_KEY_DUPLICATES_SQL = f"""
WITH d AS (
  SELECT {ALL_COLUMNS_SQL}, count(*) AS n FROM stock_bars WHERE {DATE_SQL} IS NOT NULL GROUP BY ALL
)
SELECT ticker, {DATE_SQL} AS date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM d GROUP BY ALL HAVING sum(n) > 1
"""


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker counts of each kind of defective bar."""
    return quality.bar_quality_report(read_bars(spark, root))


BAR_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {ALL_COLUMNS_SQL}, count(*) AS n FROM stock_bars GROUP BY ALL)
SELECT ticker,
  CAST(sum(n) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN {DATE_SQL} IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_time,
  CAST(sum(CASE WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL
            OR isnan(low) OR close IS NULL OR isnan(close) THEN n ELSE 0 END) AS BIGINT) AS missing_price,
  CAST(sum(CASE WHEN volume IS NULL THEN n ELSE 0 END) AS BIGINT) AS missing_volume,
  CAST(sum(CASE WHEN close = 0 THEN n ELSE 0 END) AS BIGINT) AS zero_close,
  CAST(sum(CASE WHEN NOT isnan(high) AND NOT isnan(low) AND high < low THEN n ELSE 0 END) AS BIGINT)
    AS high_below_low,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated,
  CAST(sum(CASE WHEN icb_name2 IS NULL THEN n ELSE 0 END) AS BIGINT) AS no_industry
FROM d GROUP BY ticker
"""


def write_quarantine_split(bars: DataFrame, path: str) -> None:
    """Write the clean table and the quarantine table in one pass over the bars.

    Two tables in two folders of one write job: ``<path>/split=clean`` holds
    the usable rows (with ``date``), ``<path>/split=quarantine`` the others
    with their first defect in ``reason``. Each folder reads as a table on
    its own; one scan and one job serve both.
    """
    tagged = quality.classify_bars(bars).withColumn(
        "split", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    with open_writers(bars.sparkSession, 2):
        tagged.write.mode("overwrite").partitionBy("split").parquet(path)


def _read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """One of the two tables; empty if no row belongs to it."""
    schema = T.StructType([*BAR_SCHEMA.fields, *(T.StructField(n, t) for n, t in (
        ("date", T.DateType()), ("reason", T.StringType()), ("split", T.StringType())))])
    return spark.read.schema(schema).parquet(path).where(F.col("split") == split).drop("split")


def read_clean_bars(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by :func:`write_quarantine_split`."""
    return _read_split(spark, path, "clean").drop("reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows, each with its first defect as ``reason``."""
    return _read_split(spark, path, "quarantine").select(*BAR_COLUMNS, "reason")


def quarantine_bad_bars(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Split the bars into a clean table and a quarantine; returns the quarantine."""
    path = path or new_output_dir(spark, "quarantine")
    write_quarantine_split(read_bars(spark, root), path)
    return read_quarantine(spark, path)


QUARANTINE_BAD_BARS_SQL = f"""
WITH r AS (
  SELECT *, CASE
    WHEN {DATE_SQL} IS NULL THEN 'bad_time'
    WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
      OR close IS NULL OR isnan(close) THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'zero_price'
    WHEN high < low THEN 'high_below_low' END AS reason
  FROM stock_bars
)
SELECT {ALL_COLUMNS_SQL}, reason FROM r WHERE reason IS NOT NULL
"""


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per ticker and trading day."""
    return quality.dedupe_bars(read_bars(spark, root))


DEDUPE_BARS_SQL = f"""
WITH d AS (SELECT *, {DATE_SQL} AS date FROM stock_bars WHERE {DATE_SQL} IS NOT NULL)
SELECT DISTINCT ON (ticker, date) {ALL_COLUMNS_SQL}, date FROM d
ORDER BY ticker, date, volume DESC NULLS LAST,
  CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
  CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
  CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
  CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
  {", ".join(f"{c} DESC NULLS LAST" for c in BAR_COLUMNS)}
"""
