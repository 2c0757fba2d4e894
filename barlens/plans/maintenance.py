"""Maintenance jobs: apply daily increments to the stored bars, compare downloads, find gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.dates import trading_date
from barlens.operators import ingest, maintenance
from barlens.plans.common import DATE_SQL
from barlens.schema import BAR_COLUMNS, BAR_SCHEMA, INCREMENT_COLUMNS, INDUSTRY_ATTRIBUTES
from barlens.session import new_output_dir, shared_dir
from barlens.sources.bar_store import BarStore
from barlens.sources.daily_files import latest_delivery
from barlens.sources.tables import read_bars, read_daily_quotes, read_industries, read_quote_history
from barlens.sources.versioned import VersionedTable


def apply_daily_increments(spark: SparkSession, root: str, store: str | None = None, rejects: str | None = None) -> DataFrame:
    """Bring the bar table up to date from the latest delivery of every increment file.

    ``store`` is the folder of the bar table (see ``sources.bar_store``); an
    empty one is filled from ``stock_bars`` first. A record replaces all bars of
    its ticker and day, or is added, and only the years of such days are written
    again. Records without a day go to ``rejects``. The new table is committed
    at the end; the same files again change nothing. Returns the table.
    """
    industries = read_industries(spark, root)
    ingest.require_unique_industries(industries)
    table = BarStore(spark, store or new_output_dir(spark, "bars"))
    records = latest_delivery(read_daily_quotes(spark, root)).withColumn("date", trading_date("time"))
    undated = records.where(F.col("date").isNull()).select("file_name", *INCREMENT_COLUMNS)
    undated.write.mode("overwrite").parquet(rejects or new_output_dir(spark, "increment_rejects"))
    shared_dir(spark)
    corrections = maintenance.corrected_bars(records, industries).checkpoint()
    if table.folders()[0]:
        bars = table.read([r.year for r in corrections.select("year").distinct().collect()])
    else:
        dated = read_bars(spark, root).withColumn("date", trading_date("time"))
        bars = dated.withColumn("year", F.year("date"))
    table.replace_years(maintenance.with_corrections(bars, corrections))
    return table.read().select(*BAR_COLUMNS, "date")


_SIZE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" if c in ("volume", "time", "icb_name2") else f"CASE WHEN NOT isnan({c}) THEN {c} END DESC NULLS LAST, {c} IS NOT NULL DESC"
    for c in ("volume", "close", "open", "high", "low", "time", "icb_name2"))

APPLY_DAILY_INCREMENTS_SQL = f"""
WITH latest AS (SELECT file_name, max(file_time) AS file_time FROM daily_quotes GROUP BY file_name),
d AS (SELECT q.*, {DATE_SQL} AS date FROM daily_quotes q JOIN latest USING (file_name, file_time)),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_name DESC, {_SIZE_ORDER}) AS rank FROM d WHERE date IS NOT NULL),
c AS (SELECT * FROM r WHERE rank = 1),
b AS (SELECT *, {DATE_SQL} AS date FROM stock_bars)
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ticker = b.ticker AND c.date = b.date)
UNION ALL
SELECT c.ticker, c.time, c.open, c.high, c.low, c.close, c.volume, i.organ_name,
       CASE WHEN i.symbol IS NULL THEN c.icb_name2 ELSE i.icb_name2 END, i.icb_name3, i.icb_name4, i.com_type_code,
       i.icb_code1, i.icb_code2, i.icb_code3, i.icb_code4, c.date
FROM c LEFT JOIN industry_info i ON i.symbol = c.ticker
"""


def reconcile_refetched_history(spark: SparkSession, root: str) -> DataFrame:
    """Every bar that a fresh download adds, withdraws or revises, within the days that were fetched."""
    return maintenance.refetch_differences(read_quote_history(spark, root), read_bars(spark, root))


RECONCILE_REFETCHED_HISTORY_SQL = f"""
WITH f AS (SELECT ticker, {DATE_SQL} AS date, open, high, low, close, volume FROM quote_history WHERE {DATE_SQL} IS NOT NULL),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM f GROUP BY ticker),
s AS (SELECT * FROM (SELECT ticker, {DATE_SQL} AS date, open, high, low, close, volume FROM stock_bars) b
      WHERE EXISTS (SELECT 1 FROM span WHERE span.ticker = b.ticker AND b.date BETWEEN lo AND hi)),
added AS (SELECT * FROM f EXCEPT SELECT * FROM s),
gone AS (SELECT * FROM s EXCEPT SELECT * FROM f),
keys AS (SELECT ticker, date FROM added UNION SELECT ticker, date FROM gone),
fc AS (SELECT ticker, date, max(CASE WHEN NOT isnan(close) THEN close END) AS c FROM f GROUP BY ALL),
sc AS (SELECT ticker, date, max(CASE WHEN NOT isnan(close) THEN close END) AS c FROM s GROUP BY ALL)
SELECT k.ticker, k.date, CASE WHEN sc.ticker IS NULL THEN 'added' WHEN fc.ticker IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       sc.c AS stored_close, fc.c AS fetched_close
FROM keys k LEFT JOIN fc ON fc.ticker = k.ticker AND fc.date = k.date LEFT JOIN sc ON sc.ticker = k.ticker AND sc.date = k.date
"""


def missing_bar_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's runs of market days without a bar: what has to be downloaded again."""
    return maintenance.missing_ranges(read_bars(spark, root))


MISSING_BAR_RANGES_SQL = f"""
WITH b AS (SELECT DISTINCT ticker, {DATE_SQL} AS date FROM stock_bars WHERE {DATE_SQL} IS NOT NULL),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM b GROUP BY ticker),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM b)),
gap AS (SELECT ticker, date, number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM span, days
        WHERE date BETWEEN lo AND hi AND NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = span.ticker AND b.date = days.date))
SELECT ticker, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days FROM gap GROUP BY ticker, run
"""


def restate_bar_industries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the industry attributes of all bars in line with the current lookup; returns the new bar table.

    The table and a report of the bars that change industry are written as the
    parts ``bars`` and ``changes`` of one version of ``store``. Readers see both
    or neither, and the old table stays. A repeated symbol fails the job first.
    """
    bars, industries = read_bars(spark, root), read_industries(spark, root)
    ingest.require_unique_industries(industries)
    table = VersionedTable(spark, store or new_output_dir(spark, "restated_bars"))
    table.write({"bars": maintenance.restated_bars(bars, industries), "changes": maintenance.industry_changes(bars, industries)})
    return table.read("bars", BAR_SCHEMA)


RESTATE_BAR_INDUSTRIES_SQL = f"""
SELECT b.ticker, b.time, b.open, b.high, b.low, b.close, b.volume,
       {", ".join(f"CASE WHEN i.symbol IS NULL THEN b.{c} ELSE i.{c} END AS {c}" for c in INDUSTRY_ATTRIBUTES)}
FROM stock_bars b LEFT JOIN industry_info i ON i.symbol = b.ticker
"""
