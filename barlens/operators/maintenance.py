"""Keeping a bar table right: corrections, comparisons with a new download, and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens.functions.dates import trading_date
from barlens.functions.prices import nan_to_null
from barlens.operators.series import with_trading_date
from barlens.schema import BAR_COLUMNS, INDUSTRY_ATTRIBUTES, PRICE_COLUMNS


def _largest_first(column: str, price: bool) -> list[Column]:
    """Descending order with NaN below all numbers and null below NaN."""
    return [nan_to_null(column).desc_nulls_last(), F.col(column).isNotNull().desc()] if price else [F.col(column).desc_nulls_last()]


def newest_corrections(records: DataFrame) -> DataFrame:
    """The one record per ticker and ``date`` that counts: of the newest file, then the one with the largest values."""
    order = [F.col("file_name").desc()]
    for column in ("volume", "close", "open", "high", "low", "time", "icb_name2"):
        order += _largest_first(column, column in PRICE_COLUMNS)
    ranked = records.withColumn("_rank", F.row_number().over(Window.partitionBy("ticker", "date").orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def corrected_bars(records: DataFrame, industries: DataFrame) -> DataFrame:
    """The dated increment records as bars, with their ticker's industry attributes.

    A ticker that the lookup lacks keeps the record's ``icb_name2``.
    """
    attributes = industries.select("symbol", *(F.col(c).alias(f"_{c}") for c in INDUSTRY_ATTRIBUTES))
    joined = newest_corrections(records.where(F.col("date").isNotNull())).join(attributes, F.col("ticker") == F.col("symbol"), "left")
    own = F.when(F.col("symbol").isNull(), F.col("icb_name2"))
    values = [F.when(F.col("symbol").isNotNull(), F.col(f"_{c}")).otherwise(own if c == "icb_name2" else None).alias(c) for c in INDUSTRY_ATTRIBUTES]
    quotes = [c for c in BAR_COLUMNS if c not in INDUSTRY_ATTRIBUTES]
    return joined.select(*quotes, *values, "date", F.year("date").alias("year"))


def with_corrections(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """The bars, with all rows of a corrected ticker and date replaced by the correction; new ones are added.

    Only bars of corrected days are compared with the corrections, so that the
    others aren't shuffled for it.
    """
    keys = corrections.select(F.col("ticker").alias("_ticker"), F.col("date").alias("_date"))
    days = F.broadcast(keys.select("_date").distinct())  # bounded by the calendar
    same_day = F.col("date") == F.col("_date")
    touched = bars.join(days, same_day, "left_semi").join(keys, F.col("ticker").eqNullSafe(F.col("_ticker")) & same_day, "left_anti")
    return bars.join(days, same_day, "left_anti").unionByName(touched).unionByName(corrections)


def refetch_differences(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """``(ticker, date, change, stored_close, fetched_close)`` where a new download differs from the stored bars.

    Each ticker is compared from its first to its last fetched date, by the set
    of different bars of a date. Both sides go through one grouping by value,
    which repeated rows don't enlarge, so they are not joined.
    """
    values = [*PRICE_COLUMNS, "volume"]
    new = fetched.select("ticker", trading_date("time").alias("date"), *values).where(F.col("date").isNotNull())
    spans = new.groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    old = with_trading_date(stored).select("ticker", "date", *values).where(F.col("date").isNotNull())
    old = old.join(spans, "ticker").where(F.col("date").between(F.col("_first"), F.col("_last"))).drop("_first", "_last")
    both = new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))
    bars = both.groupBy("ticker", "date", *values).agg(F.bool_or("new").alias("fetched"), F.bool_or(~F.col("new")).alias("stored"))
    days = bars.groupBy("ticker", "date").agg(
        F.bool_and(F.col("fetched") & F.col("stored")).alias("equal"), F.bool_or("fetched").alias("fetched"), F.bool_or("stored").alias("stored"),
        F.max(F.when(F.col("stored"), nan_to_null("close"))).alias("stored_close"),
        F.max(F.when(F.col("fetched"), nan_to_null("close"))).alias("fetched_close"))
    change = F.when(~F.col("stored"), "added").when(~F.col("fetched"), "withdrawn").otherwise("revised")
    return days.where(~F.col("equal")).select("ticker", "date", change.alias("change"), "stored_close", "fetched_close")


def missing_ranges(bars: DataFrame) -> DataFrame:
    """``(ticker, first_day, last_day, n_days)`` of each run of market days without a bar, inside a ticker's history.

    The market's days are numbered, so a gap shows between two neighbouring
    bars of a ticker and no calendar is built for each of them.
    """
    dates = with_trading_date(bars).where(F.col("date").isNotNull()).select("ticker", "date").distinct()
    order = Window.orderBy("date")  # a row for each market day: bounded by the calendar
    days = dates.select("date").distinct().select(
        "date", F.row_number().over(order).alias("number"), F.lag("date").over(order).alias("before"), F.lead("date").over(order).alias("after"))
    history = Window.partitionBy("ticker").orderBy("date")
    held = dates.join(F.broadcast(days), "date").select(
        "ticker", "before", "number", F.lag("after").over(history).alias("first_day"), F.lag("number").over(history).alias("last_number"))
    n = F.col("number") - F.col("last_number") - 1
    return held.where(n > 0).select("ticker", "first_day", F.col("before").alias("last_day"), n.cast("long").alias("n_days"))


def _with_current_industry(bars: DataFrame, industries: DataFrame, names: list[str]) -> DataFrame:
    """``bars`` with ``new_`` columns: the looked-up ``names``, or the bar's own if the lookup lacks its ticker."""
    current = industries.select(F.col("symbol").alias("ticker"), F.struct(*names).alias("current"))
    own = F.struct(*(F.col(c) for c in names))
    rows = bars.join(current, "ticker", "left").withColumn("current", F.coalesce("current", own))
    return rows.select(*bars.columns, *(F.col(f"current.{c}").alias(f"new_{c}") for c in names))


def restated_bars(bars: DataFrame, industries: DataFrame) -> DataFrame:
    """Every bar with the industry attributes of the current lookup; bars of other tickers stay as they are."""
    rows = _with_current_industry(bars, industries, INDUSTRY_ATTRIBUTES)
    return rows.select(*((F.col(f"new_{c}").alias(c) if c in INDUSTRY_ATTRIBUTES else F.col(c)) for c in bars.columns))


def industry_changes(bars: DataFrame, industries: DataFrame) -> DataFrame:
    """``(ticker, old_icb_name2, new_icb_name2, n_bars, volume)`` of the bars that the current lookup moves to another industry.

    Names are compared as stored; a missing one equals only a missing one.
    """
    rows = _with_current_industry(bars.select("ticker", "icb_name2", "volume"), industries, ["icb_name2"])
    moved = rows.where(~F.col("icb_name2").eqNullSafe(F.col("new_icb_name2")))
    keys = ("ticker", F.col("icb_name2").alias("old_icb_name2"), "new_icb_name2")
    return moved.groupBy(*keys).agg(F.count("*").alias("n_bars"), F.sum("volume").alias("volume"))
