"""Data quality of the raw bar table: repeated keys, defects, quarantine, dedupe.

Row identity compares all sixteen columns with nulls equal and NaN equal to
NaN. Rather than grouping on the sixteen (mostly long text) columns, whose
shuffle would carry every row's full width, identical rows are grouped on
a fingerprint: two independent hashes of the normalized columns (xxHash64
and Murmur3, 96 bits) plus a bit mask of the null columns, which keeps a
null apart from any value. Two different rows of the same ticker collide
with probability about 2^-96. The first aggregate collapses exact repeats
on the map side and shuffles only keys, fingerprints and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlens.functions.dates import trading_date
from barlens.functions.prices import is_present, nan_to_null
from barlens.schema import BAR_COLUMNS, PRICE_COLUMNS

# Quarantine reasons, in the order they are tested.
DEFECTS = ["bad_time", "missing_price", "zero_price", "high_below_low"]


def row_fingerprint(bars: DataFrame, columns: list[str] | None = None) -> list[F.Column]:
    """Columns ``_h1``, ``_h2``, ``_nulls`` identifying a row's values.

    Doubles are normalized first (NaN to one NaN, -0.0 to 0.0) so that
    equal values hash alike; hashes skip nulls, so the null mask records
    where they were.
    """
    cols = columns or [c for c in BAR_COLUMNS if c in bars.columns]
    types = dict(bars.dtypes)
    norm = [
        F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c) + F.lit(0.0)) if types[c] == "double" else F.col(c)
        for c in cols
    ]
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask.bitwiseOR(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return [F.xxhash64(*norm).alias("_h1"), F.hash(*norm).alias("_h2"), mask.alias("_nulls")]


def bar_key_duplicates(bars: DataFrame) -> DataFrame:
    """Every (ticker, date) held by two or more rows: n_rows and n_distinct.

    ``n_distinct = 1`` means the key holds exact repeats only.
    """
    keyed = bars.select("ticker", trading_date("time").alias("date"), *row_fingerprint(bars))
    rows = (
        keyed.where(F.col("date").isNotNull())
        .groupBy("ticker", "date", "_h1", "_h2", "_nulls")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        rows.groupBy("ticker", "date")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def _missing_price() -> F.Column:
    bad = F.lit(False)
    for c in PRICE_COLUMNS:
        bad = bad | ~is_present(c)
    return bad


def _high_below_low() -> F.Column:
    return is_present("high") & is_present("low") & (F.col("high") < F.col("low"))


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per ticker counts of each kind of defective bar; repeats count each time.

    Defects are flags of a row's values, so identical rows share them: the
    first aggregate keeps one set of flags per distinct row with its count.
    """
    flags = {
        "bad_time": trading_date("time").isNull(),
        "missing_price": _missing_price(),
        "missing_volume": F.col("volume").isNull(),
        "zero_close": F.coalesce(F.col("close") == 0, F.lit(False)),
        "high_below_low": _high_below_low(),
        "no_industry": F.col("icb_name2").isNull(),
    }
    tagged = bars.select("ticker", *row_fingerprint(bars), *[c.cast("int").alias(k) for k, c in flags.items()])
    rows = tagged.groupBy("ticker", "_h1", "_h2", "_nulls").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(k).alias(k) for k in flags]
    )
    n = F.col("n")
    return rows.groupBy("ticker").agg(
        F.sum(n).alias("n_rows"),
        *[F.sum(F.col(k) * n).cast("bigint").alias(k) for k in ("bad_time", "missing_price", "missing_volume", "zero_close", "high_below_low")],
        (F.sum(n) - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.col("no_industry") * n).cast("bigint").alias("no_industry"),
    )


def defect(date_col: str = "date") -> F.Column:
    """The first defect of a bar, or null for a usable one."""
    zero = F.lit(False)
    for c in PRICE_COLUMNS:
        zero = zero | (F.col(c) <= 0)
    return (
        F.when(F.col(date_col).isNull(), "bad_time")
        .when(_missing_price(), "missing_price")
        .when(zero, "zero_price")
        .when(_high_below_low(), "high_below_low")
    )


def classify_bars(bars: DataFrame) -> DataFrame:
    """Add ``date`` and ``reason`` (null when usable). A map-only step."""
    return bars.withColumn("date", trading_date("time")).withColumn("reason", defect("date"))


def split_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with ``date``, quarantined rows with ``reason``)."""
    tagged = classify_bars(bars)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("date")
    return clean, quarantine


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date); rows with no date are dropped.

    The kept row has the largest volume, then close, open, high and low,
    with nulls and NaN ranking lowest; the remaining columns break any
    further tie, so the choice is deterministic and the job is idempotent.
    Bars are dealt by key before they are ranked: Spark would otherwise rank,
    and so sort, all rows of an input split at once.
    """
    cols = [c for c in BAR_COLUMNS if c in bars.columns]
    order = [
        F.col("volume").desc_nulls_last(),
        *[nan_to_null(c).desc_nulls_last() for c in ("close", "open", "high", "low")],
        *[F.col(c).desc_nulls_last() for c in cols],
    ]
    dated = bars.withColumn("date", trading_date("time")).where(F.col("date").isNotNull()).repartition("ticker", "date")
    best = dated.withColumn("_rank", F.row_number().over(Window.partitionBy("ticker", "date").orderBy(*order)))
    return best.where(F.col("_rank") == 1).select(*cols, "date")
