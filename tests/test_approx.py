"""Approximate summaries against exact answers and their stated error bounds."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlens.functions.dates import trading_date, year_label
from barlens.operators import approx
from barlens.sources.tables import read_bars


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bars(request, spark, data_dir):
    return read_bars(spark, os.path.join(data_dir, request.param))


def test_quantile_ranks_within_bound(bars):
    closes = np.sort(np.array([r[0] for r in bars.select("close").collect() if r[0] is not None and r[0] == r[0]]))
    n = len(closes)
    got = approx.approx_close_quantiles(bars).orderBy("probability").collect()
    assert [r.probability for r in got] == approx.CHART_PROBABILITIES
    assert [r.close for r in got] == sorted(r.close for r in got)
    for r in got:
        lo = np.searchsorted(closes, r.close, side="left") + 1
        hi = np.searchsorted(closes, r.close, side="right")
        target = r.probability * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_distinct_tickers_within_five_percent(bars):
    exact = {
        r[0]: r[1]
        for r in bars.select("ticker", year_label(trading_date("time")).alias("year"))
        .where("year is not null")
        .groupBy("year")
        .agg(F.countDistinct("ticker"))
        .collect()
    }
    got = {r.year: r.tickers for r in approx.approx_distinct_tickers_by_year(bars).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= round(0.05 * n)


def test_heavy_hitters(bars):
    totals = {}
    for r in bars.select("ticker", "volume").where("volume is not null").collect():
        totals[r.ticker] = totals.get(r.ticker, 0) + r.volume
    v = sum(totals.values())
    got = {r.ticker: r.total_volume for r in approx.heavy_volume_tickers(bars, 0.01).collect()}
    for t, tot in totals.items():
        if tot >= 0.01 * v:
            assert t in got
        if tot < 0.009 * v:
            assert t not in got
    for t, est in got.items():
        assert abs(est - totals[t]) <= 0.001 * v
