"""The rolling summary: the newest rows of the daily increments.

A run stamps one day's increment with the day (``yyyy_MM_dd``), drops the
stored rows that carry the same stamp (so rerunning a day changes
nothing), appends the increment and keeps the newest ``keep`` rows
(ordered by stamp descending, then ticker and time ascending, nulls last),
or with ``unit='days'`` every row of the ``keep`` newest stamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlens.schema import SUMMARY_COLUMNS
from barlens.sources.daily_files import latest_delivery, stamped


def summary_order() -> list:
    """Summary order: stamp descending, then ticker and time ascending, nulls last."""
    return [F.col("date").desc(), F.col("ticker").asc_nulls_last(), F.col("time").asc_nulls_last()]


def newest_rows(rows: DataFrame, keep: int = 5, unit: str = "rows") -> DataFrame:
    """The first ``keep`` rows in summary order, or with ``unit='days'`` every row of the ``keep`` newest stamps."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    if unit == "rows":
        return rows.orderBy(*summary_order()).limit(keep)
    if unit == "days":
        newest = rows.select("date").distinct().orderBy(F.col("date").desc()).limit(keep)
        return rows.join(F.broadcast(newest), "date", "left_semi")
    raise ValueError("unit must be 'rows' or 'days'")


def rolling_summary(prior: DataFrame, increment: DataFrame, stamps: list[str], keep: int = 5,
                    unit: str = "rows") -> DataFrame:
    """Merge stamped increments into the prior summary and trim it.

    ``stamps`` are the stamps the increment replaces. ``unit='rows'`` keeps
    the first ``keep`` rows in summary order (a top-k, never a full sort);
    ``unit='days'`` keeps every row of the ``keep`` newest stamps, found as
    a top-k over distinct stamps and applied as a semi join.
    """
    rest = prior.where(~F.col("date").isin(list(stamps))) if stamps else prior
    merged = rest.select(*SUMMARY_COLUMNS).unionByName(increment.select(*SUMMARY_COLUMNS))
    return newest_rows(merged, keep, unit).select(*SUMMARY_COLUMNS)


def summary_versions(quotes: DataFrame, keep: int = 5) -> DataFrame:
    """Every version a day-by-day rolling summary would publish, in one job.

    For each day D that has a file, the version after D holds the first
    ``keep`` rows, in summary order, of the increments stamped up to D
    (the latest delivery of each file). A row of day i with in-day rank k
    sits at position ``k + C(D) - C(i)`` of version D, where C counts
    increment rows up to a day; so only the first ``keep`` rows of each day
    matter, each for at most ``keep`` versions. Returns ``run_day`` (the
    version's stamp) plus the summary columns.
    """
    inc = stamped(latest_delivery(quotes))
    in_day = Window.partitionBy("date").orderBy(F.col("ticker").asc_nulls_last(), F.col("time").asc_nulls_last())
    # row_number() <= keep becomes a per-group limit applied before the shuffle.
    heads = inc.withColumn("k", F.row_number().over(in_day)).where(F.col("k") <= keep)
    # One row per stamped day: bounded by the calendar.
    days = inc.groupBy("date").agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.orderBy("date")
    days = days.select(
        "date",
        F.row_number().over(ordered).alias("i"),
        F.sum("c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    here = heads.join(days, "date")
    spans = here.withColumn("j", F.explode(F.sequence(F.col("i"), F.col("i") + F.lit(keep) - F.col("k"))))
    later = days.select(F.col("i").alias("j"), F.col("date").alias("run_day"), F.col("cum").alias("cum_j"))
    kept = spans.join(later, "j").where(F.col("k") + F.col("cum_j") - F.col("cum") <= keep)
    return kept.select("run_day", *SUMMARY_COLUMNS)
