"""Data-quality operators on hand-made dirty bars (made up for the tests)."""

import datetime as dt

from barlens.operators import quality
from barlens.schema import BAR_SCHEMA
from tests.conftest import row_set
from tests.golden import golden_bars

NAN = float("nan")


def rows():
    base = ("AAA", "2024-01-02T00:00:00", 1.0, 2.0, 0.5, 1.5, 100, "A", "Banks", None, None, None, None, None, None, None)
    return [
        base,
        base,  # exact repeat
        ("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.6, 200, "A", "Banks", *[None] * 7),  # revised
        ("AAA", "2024-01-03T00:00:00", NAN, 2.0, 0.5, 1.5, None, "A", None, *[None] * 7),
        ("AAA", None, 1.0, 1.0, 1.0, 1.0, 5, "A", "Banks", *[None] * 7),
        ("BBB", "2024-01-02T00:00:00", 0.0, 0.0, 0.0, 0.0, 0, "B", "Retail", *[None] * 7),
        ("BBB", "2024-01-03T00:00:00", 2.0, 1.0, 3.0, 2.0, 10, "B", "Retail", *[None] * 7),
        ("BBB", "2024-01-03T00:00:00", 2.0, 1.0, 3.0, NAN, 10, "B", "Retail", *[None] * 7),
    ]


def test_key_duplicates(spark):
    df = spark.createDataFrame(rows(), BAR_SCHEMA)
    got = sorted((r.ticker, r.date, r.n_rows, r.n_distinct) for r in quality.bar_key_duplicates(df).collect())
    assert got == [("AAA", dt.date(2024, 1, 2), 3, 2), ("BBB", dt.date(2024, 1, 3), 2, 2)]


def test_quality_report(spark):
    df = spark.createDataFrame(rows(), BAR_SCHEMA)
    got = {r.ticker: r.asDict() for r in quality.bar_quality_report(df).collect()}
    assert got["AAA"] == {"ticker": "AAA", "n_rows": 5, "bad_time": 1, "missing_price": 1, "missing_volume": 1,
                          "zero_close": 0, "high_below_low": 0, "repeated": 1, "no_industry": 1}
    assert got["BBB"]["zero_close"] == 1 and got["BBB"]["high_below_low"] == 2 and got["BBB"]["missing_price"] == 1


def test_quarantine_split_covers_every_row(spark):
    df = spark.createDataFrame(rows(), BAR_SCHEMA)
    clean, bad = quality.split_bars(df)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_time", "high_below_low", "missing_price", "missing_price", "zero_price"]
    assert clean.count() + bad.count() == df.count()
    assert clean.count() == 3


def test_dedupe_picks_largest_volume_and_is_idempotent(spark):
    df = spark.createDataFrame(rows(), BAR_SCHEMA)
    once = quality.dedupe_bars(df)
    got = {(r.ticker, r.date): (r.volume, r.close) for r in once.collect()}
    assert got[("AAA", dt.date(2024, 1, 2))] == (200, 1.6)
    assert got[("BBB", dt.date(2024, 1, 3))][0] == 10 and got[("BBB", dt.date(2024, 1, 3))][1] == 2.0
    twice = quality.dedupe_bars(once.drop("date"))
    assert row_set(twice.collect()) == row_set(once.collect())


def test_quarantine_job_writes_both_tables(spark, sf001, tmp_out):
    from barlens.plans.quality import read_clean_bars, read_quarantine, write_quarantine_split
    from barlens.sources.tables import read_bars

    bars = read_bars(spark, sf001)
    write_quarantine_split(bars, tmp_out + "/split")
    clean = read_clean_bars(spark, tmp_out + "/split")
    bad = read_quarantine(spark, tmp_out + "/split")
    assert clean.count() + bad.count() == bars.count()
    assert "date" in clean.columns and "reason" in bad.columns


def test_split_tables_are_written_without_a_sort(spark, tmp_out, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from barlens.plans.quality import write_quarantine_split

    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), write(self, *a, **k))[1])
    write_quarantine_split(golden_bars(spark), tmp_out + "/split")
    assert seen == [2] and spark.conf.get(name) == before


def test_deduping_sorts_no_input_split(spark):
    plan = quality.dedupe_bars(golden_bars(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.rpartition("Exchange")[2]
