"""Rolling-summary jobs over landed daily increment files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from barlens.functions.dates import stamp_label, to_date_value
from barlens.operators.incremental import summary_order, rolling_summary, summary_versions
from barlens.schema import SUMMARY_SCHEMA
from barlens.sources.daily_files import increment_for_day, read_day_file
from barlens.sources.tables import read_daily_quotes
from barlens.sources.versioned import VersionedTable

SUMMARY_PART = "summary"


def run_daily_summary(spark: SparkSession, landing: str, store: str, day: _dt.date | str | None = None,
                      keep: int = 5, unit: str = "rows") -> DataFrame:
    """Apply one day's increment file to the stored summary and publish a new version.

    ``landing`` is the folder (or folder glob) the daily files land in and
    ``store`` the summary's versioned table. The day defaults to yesterday.
    A missing file raises before anything is written (an existing empty
    file is an empty increment); a missing summary counts as empty.
    Returns the new summary in summary order.
    """
    day = to_date_value(day or _dt.date.today() - _dt.timedelta(days=1))
    deliveries = read_day_file(spark, landing, day)
    increment = increment_for_day(deliveries, day)
    table = VersionedTable(spark, store)
    current = table.resolve()
    prior = table.read(SUMMARY_PART, SUMMARY_SCHEMA, current)
    new = rolling_summary(prior, increment, [stamp_label(day)], keep, unit)
    v = table.write({SUMMARY_PART: new}, 0 if current is None else current[0])
    return table.read(SUMMARY_PART, SUMMARY_SCHEMA, v).orderBy(*summary_order())


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The newest published summary (empty before the first run)."""
    return VersionedTable(spark, store).read(SUMMARY_PART, SUMMARY_SCHEMA).orderBy(*summary_order())


def rolling_summary_backfill(spark: SparkSession, root: str, keep: int = 5) -> DataFrame:
    """Every summary version a day-by-day run from an empty start would publish."""
    return summary_versions(read_daily_quotes(spark, root), keep)


ROLLING_SUMMARY_BACKFILL_SQL = """
WITH latest AS (
  SELECT file_name, max(file_time) AS file_time FROM daily_quotes GROUP BY file_name
),
inc AS (
  SELECT q.ticker, q.time, q.open, q.high, q.low, q.close, q.volume, q.icb_name2,
         strftime(try_strptime(regexp_extract(q.file_name, '^data_([0-9_]+)\\.json$', 1), '%Y_%m_%d'),
                  '%Y_%m_%d') AS date
  FROM daily_quotes q JOIN latest l ON q.file_name = l.file_name AND q.file_time = l.file_time
),
days AS (SELECT DISTINCT date AS run_day FROM inc),
ranked AS (
  SELECT d.run_day, inc.*,
         row_number() OVER (PARTITION BY d.run_day
                            ORDER BY inc.date DESC, inc.ticker ASC NULLS LAST, inc.time ASC NULLS LAST) AS pos
  FROM days d JOIN inc ON inc.date <= d.run_day
)
SELECT run_day, ticker, time, open, high, low, close, volume, icb_name2, date FROM ranked WHERE pos <= 5
"""
