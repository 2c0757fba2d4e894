"""Daily increment files: ``data_yyyy_MM_dd.json`` JSON Lines, one per trading day.

Files land in a landing folder, either directly or one folder per delivery.
A file may be delivered again; readers keep every delivery with its name
(``file_name``) and landing time (``file_time``, the file's modification
time), which is also the table form the jobs work on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.dates import daily_file_name, file_stamp, stamp_label
from barlens.schema import INCREMENT_COLUMNS, INCREMENT_SCHEMA
from barlens.sources.files import line_records


def with_file_columns(lines: DataFrame) -> DataFrame:
    """The records of JSON Lines, with ``file_name``, ``file_time`` and ``file_path`` of the file each came from."""
    files = {"file_name": "file_name", "file_time": "file_modification_time", "file_path": "file_path"}
    tagged = lines.select("value", *(F.col(f"_metadata.{c}").alias(name) for name, c in files.items()))
    return line_records(tagged, INCREMENT_SCHEMA, list(files))


def read_daily_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every landed delivery matching ``pattern``, in table form; a malformed line fails the job."""
    return with_file_columns(spark.read.text(pattern))


def read_day_file(spark: SparkSession, landing: str, day: _dt.date) -> DataFrame:
    """All deliveries of one day's file under ``landing`` (a folder or folder glob).

    Raises FileNotFoundError when the day has no file.
    """
    pattern = f"{landing.rstrip('/')}/{daily_file_name(day)}"
    try:
        return read_daily_files(spark, pattern)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no increment file for {day.isoformat()} under {landing}") from e


def _one_delivery(quotes: DataFrame, pick) -> DataFrame:
    """The rows of one delivery of each file; deliveries of the same time differ by ``file_path``, if there is one."""
    mark = [c for c in ("file_time", "file_path") if c in quotes.columns]
    chosen = quotes.groupBy("file_name").agg(pick(F.struct(*mark)).alias("one")).select("file_name", "one.*")
    return quotes.join(chosen, ["file_name", *mark], "left_semi")


def latest_delivery(quotes: DataFrame) -> DataFrame:
    """Keep, for each file name, only the rows of its latest delivery."""
    return _one_delivery(quotes, F.max)


def first_delivery(quotes: DataFrame) -> DataFrame:
    """Keep, for each file name, only the rows of its first delivery."""
    return _one_delivery(quotes, F.min)


def stamped(quotes: DataFrame) -> DataFrame:
    """Record columns plus ``date``, the ``yyyy_MM_dd`` stamp of the file's day."""
    return quotes.select(*INCREMENT_COLUMNS, file_stamp("file_name").alias("date"))


def increment_for_day(quotes: DataFrame, day: _dt.date) -> DataFrame:
    """The latest delivery of ``day``'s file, stamped with the day."""
    one = quotes.where(F.col("file_name") == F.lit(daily_file_name(day)))
    return latest_delivery(one).select(*INCREMENT_COLUMNS, F.lit(stamp_label(day)).alias("date"))
