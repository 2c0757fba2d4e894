"""The stored bar table under updates, the backtest and the return index. All bars here are made up for the test."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pytest

from barlens.operators import backtest
from barlens.operators.maintenance import with_corrections
from barlens.schema import BAR_SCHEMA, INDUSTRY_SCHEMA, LISTING_SCHEMA

INDUSTRY = ["Company", "Banks", "b3", "b4", "CT", "1", "2", "3", "4"]
QUOTES = "file_name string, file_time timestamp, ticker string, time string, open double, high double, low double, close double, volume long, icb_name2 string"


def bar(ticker, time, close, volume=100):
    return (ticker, time, close, close, close, close, volume, *INDUSTRY)


def write(spark, root, **tables):
    schemas = {"stock_bars": BAR_SCHEMA, "industry_info": INDUSTRY_SCHEMA, "daily_quotes": QUOTES, "symbol_listing": LISTING_SCHEMA}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def quote(day, hour, ticker, time, close, industry="Retail"):
    return (f"data_{day}.json", dt.datetime(2024, 3, 1, hour), ticker, time, close, close, close, close, 7, industry)


def plain_backtest(rows):
    """Year-end fits by the least-squares solver of numpy, one by one."""
    out = {}
    for ticker in {r[0] for r in rows}:
        own = sorted((r[1], r[5], r[6], r[2], r[3], r[4]) for r in rows if r[0] == ticker)
        for year in {r[0].year for r in own}:
            known = [r for r in own if r[0].year <= year]
            last = known[-1]
            scored = [r[1] for r in own if 1 <= (r[0] - last[0]).days <= 30]
            if scored:
                x = np.array([[1.0, r[3], r[4], r[5], r[2]] for r in known])
                scale = np.maximum(np.linalg.norm(x, axis=0), 1e-300)
                weights = np.linalg.lstsq(x / scale, np.array([r[1] for r in known]), rcond=1e-11)[0]
                fitted = (x[-1] / scale) @ weights
                errors = [float(np.mean([abs(c - p) for c in scored])) for p in (fitted, last[1])]
                out[ticker, year] = (last[0], len(known), len(scored), last[1], fitted, *(0.0 if e < 1e-4 else e for e in errors))
    return out


def test_backtest_equals_single_fits(spark):
    rng = np.random.default_rng(4)
    rows = []
    for ticker, start, n in (("AAA", dt.date(2019, 3, 1), 900), ("NEW", dt.date(2020, 12, 29), 40), ("GAP", dt.date(2021, 12, 3), 5), ("FLAT", dt.date(2021, 6, 1), 300)):
        price = 20.0
        for i in range(n):
            price = price if ticker == "FLAT" else round(max(1.0, price + rng.normal() / 3), 2)
            low, high = (price, price) if ticker in ("FLAT", "GAP") else (round(price - rng.random(), 2), round(price + rng.random(), 2))
            close = price if ticker == "FLAT" else round(low + (high - low) * rng.random(), 2)
            day = start + dt.timedelta(days=i * (9 if ticker == "GAP" else 1))
            rows.append((ticker, day, price, high, low, close, 0 if ticker == "FLAT" else int(rng.integers(1, 10**9))))
    rows += rows[300:305]  # repeated rows count each time
    full = [(t, f"{d}T00:00:00", o, h, lo, c, v, *INDUSTRY) for t, d, o, h, lo, c, v in rows]
    full += [("AAA", "2020-01-02", 1.0, 1.0, 1.0, 1.0, 1, *INDUSTRY), ("AAA", "2020-01-02T00:00:00", math.nan, 1.0, 1.0, 1.0, 1, *INDUSTRY)]
    got = {(r.ticker, r.year): tuple(r)[2:] for r in backtest.backtest_forecast(spark.createDataFrame(full, BAR_SCHEMA).repartition(4)).collect()}
    want = plain_backtest(rows)
    assert got.keys() == want.keys() and len(want) == 5
    for key, row in want.items():
        assert got[key][:4] == row[:4]
        assert got[key][4:] == pytest.approx(row[4:], rel=1e-7, abs=1e-7)
    assert backtest.backtest_forecast(spark.createDataFrame([], BAR_SCHEMA)).count() == 0


def test_bars_of_other_days_are_not_shuffled_for_corrections(spark):
    rows = [("A", "2024-01-02"), ("A", "2024-01-03"), ("B", "2024-01-03"), ("B", None)]
    bars = spark.createDataFrame(rows, "ticker string, day string").selectExpr("ticker", "cast(day as date) AS date", "1 AS n")
    new = spark.createDataFrame([("A", "2024-01-03"), ("C", "2024-01-05")], "ticker string, day string").selectExpr("ticker", "cast(day as date) AS date", "2 AS n")
    found = with_corrections(bars, new)
    assert sorted((r.ticker, str(r.date), r.n) for r in found.collect()) == [
        ("A", "2024-01-02", 1), ("A", "2024-01-03", 2), ("B", "2024-01-03", 1), ("B", "None", 1), ("C", "2024-01-05", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
