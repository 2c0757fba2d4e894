"""Chart overlays, long-range candles and restated industries. All bars here are made up for the test."""

import datetime as dt
import random
from statistics import mean, pstdev

import pytest

from barlens.functions.dates import epoch_millis, from_epoch_millis
from barlens.operators import indicators
from barlens.plans import maintenance
from barlens.schema import BAR_SCHEMA, INDUSTRY_SCHEMA
from barlens.sources.versioned import VersionedTable

INDUSTRY = ["Company", "Banks", "b3", "b4", "CT", "1", "2", "3", "4"]


def bar(ticker, time, close, volume=100):
    return (ticker, time, close, close, close, close, volume, *INDUSTRY)


def overlays(closes):
    """The overlays of a list of closes, bar by bar."""
    fast = slow = up = down = None
    for i, close in enumerate(closes):
        last = closes[max(0, i - 19) : i + 1]
        middle, spread = (mean(last), 2 * pstdev(last)) if i >= 19 else (None, 0)
        fast = close if i == 0 else fast + 2 / 13 * (close - fast)
        slow = close if i == 0 else slow + 2 / 27 * (close - slow)
        moves = [b - a for a, b in zip(closes[max(0, i - 14) :], closes[max(0, i - 14) + 1 : i + 1])]
        if i == 14:
            up, down = sum(max(m, 0) for m in moves) / 14, sum(max(-m, 0) for m in moves) / 14
        elif i > 14:
            up, down = (13 * up + max(moves[-1], 0)) / 14, (13 * down + max(-moves[-1], 0)) / 14
        strength = 100 * up / (up + down) if i >= 14 and up + down else None
        yield middle, middle and middle - spread, middle and middle + spread, fast, slow, strength


def test_technical_indicators(spark):
    rng, day = random.Random(4), dt.date(2024, 1, 1)
    closes = {"AAA": [rng.uniform(5, 9) for _ in range(60)], "BBB": [3.0] * 30, "CCC": [1.0, 2.0], "DDD": [rng.uniform(1, 2) for _ in range(15)]}
    rows = [bar(t, (day + dt.timedelta(i)).isoformat(), c) for t, known in closes.items() for i, c in enumerate(known)]
    rows += [rows[3], bar("AAA", None, 5.0), bar("EEE", "2024-01-01", float("nan")), bar("EEE", "2024-01-02", float("inf")), bar("EEE", "2024-01-03", 0.0)]
    found = indicators.technical_indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("ticker", "date").collect()
    wanted = [(t, day + dt.timedelta(i), closes[t][i], *x) for t in sorted(closes) for i, x in enumerate(overlays(closes[t]))]
    assert len(found) == len(wanted)
    for got, want in zip(found, wanted, strict=True):
        assert tuple(got) == pytest.approx(want, abs=1e-9)


def test_timestamps_before_1970(spark):
    days = spark.createDataFrame([(dt.date(1969, 12, 30),), (dt.date(2024, 2, 29),), (None,)], "date date")
    assert all(r.date == r.back for r in days.select("date", from_epoch_millis(epoch_millis("date")).alias("back")).collect())


def test_restated_industries_settle(spark, tmp_out):
    bars = [bar("AAA", "2024-01-02", 1.0), bar("AAA", None, 2.0, None), bar("BBB", "2024-01-02", 3.0), bar("CCC", "2024-01-02", 3.0)]
    lookup = [("AAA", "Company", "Banks ", *INDUSTRY[2:]), ("BBB", None, None, *INDUSTRY[2:])]
    spark.createDataFrame(lookup, INDUSTRY_SCHEMA).write.parquet(f"{tmp_out}/industry_info.parquet")
    spark.createDataFrame(bars, BAR_SCHEMA).write.parquet(f"{tmp_out}/stock_bars.parquet")
    table = maintenance.restate_bar_industries(spark, tmp_out, f"{tmp_out}/store")
    changes = "ticker string, old_icb_name2 string, new_icb_name2 string, n_bars long, volume long"
    assert {tuple(r) for r in VersionedTable(spark, f"{tmp_out}/store").read("changes", changes).collect()} == {("AAA", "Banks", "Banks ", 2, 100), ("BBB", "Banks", None, 1, 100)}
    table.write.parquet(f"{tmp_out}/again/stock_bars.parquet")
    spark.createDataFrame(lookup, INDUSTRY_SCHEMA).write.parquet(f"{tmp_out}/again/industry_info.parquet")
    same = maintenance.restate_bar_industries(spark, f"{tmp_out}/again", f"{tmp_out}/store")
    assert sorted(map(str, same.collect())) == sorted(map(str, table.collect()))
    assert VersionedTable(spark, f"{tmp_out}/store").read("changes", changes).count() == 0
