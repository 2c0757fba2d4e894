"""Close regression: known coefficients, degenerate fits and a brute-force check."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barlens.operators import forecast
from barlens.schema import BAR_SCHEMA
from barlens.sources.tables import read_bars

# close = 0.5 - 0.25 open + 0.75 high + 0.4 low + 0.0001 volume, exactly (made up for the test).
EXACT = [
    ("2024-02-20", 10, 12, 9, 1000, 10.70),
    ("2024-02-21", 11, 14, 10, 3000, 12.55),
    ("2024-02-22", 13, 14, 11, 2000, 12.35),
    ("2024-02-23", 12, 16, 12, 5000, 14.80),
    ("2024-02-26", 15, 18, 13, 1000, 15.55),
    ("2024-02-27", 16, 17, 12, 4000, 14.45),
    ("2024-02-28", 14, 19, 14, 2000, 17.05),
]
ATTRS = ["Org", "Banks", "Banks 3", "Banks 4", "NH", "8000", "8300", "8350", "8355"]


def bars_of(spark, rows, ticker="REG"):
    data = [(ticker, f"{d}T00:00:00", float(o), float(h), float(lo), float(c), int(v), *ATTRS) for d, o, h, lo, v, c in rows]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_recovers_exact_coefficients(spark):
    row = forecast.close_model_coefficients(bars_of(spark, EXACT)).collect()[0]
    got = [row.intercept, row.coef_open, row.coef_high, row.coef_low, row.coef_volume]
    assert row.n_rows == 7
    assert np.allclose(got, [0.5, -0.25, 0.75, 0.4, 0.0001], atol=1e-9)


def test_forecast_carries_last_fitted_close(spark):
    rows = forecast.close_forecast(bars_of(spark, EXACT), "REG", 30).orderBy("date").collect()
    assert len(rows) == 30
    assert rows[0].date == dt.date(2024, 2, 29) and rows[-1].date == dt.date(2024, 3, 29)
    assert all(abs(r.predicted_close - 17.05) < 1e-9 for r in rows)
    assert rows[0].features == [14.0, 19.0, 14.0, 2000.0]


def test_single_bar_predicts_its_close(spark):
    rows = forecast.close_forecast(bars_of(spark, EXACT[:1]), "REG", 3).collect()
    assert [round(r.predicted_close, 9) for r in rows] == [10.70] * 3


def test_flat_bars_give_the_projection(spark):
    flat = [(d, p, p, p, v, p) for (d, _, _, _, v, _), p in zip(EXACT, [10, 11, 13, 12, 15, 16, 14])]
    rows = forecast.close_forecast(bars_of(spark, flat), "REG", 2).collect()
    assert all(abs(r.predicted_close - 14.0) < 1e-7 for r in rows)


def test_missing_industry_means_no_rows(spark):
    data = [("CCC", "2024-01-02T00:00:00", 10.0, 10.0, 10.0, 10.0, 100, *([None] * 9))]
    bars = spark.createDataFrame(data, BAR_SCHEMA)
    assert forecast.close_forecast(bars, "CCC", 30).count() == 0
    assert forecast.training_row_counts(bars).collect()[0].training_rows == 0


def test_days_must_be_positive(spark):
    with pytest.raises(ValueError):
        forecast.close_forecast(bars_of(spark, EXACT), "REG", 0)


def test_matches_least_squares_per_ticker(spark, sf001):
    bars = read_bars(spark, sf001)
    train = forecast.training_rows(bars).toPandas()
    got = {r.ticker: r for r in forecast.fit_close_models(forecast.training_rows(bars)).collect()}
    checked = 0
    for ticker, grp in train.groupby("ticker"):
        x = grp[["open", "high", "low", "volume"]].to_numpy(float)
        y = grp["close"].to_numpy(float)
        a = np.column_stack([np.ones(len(x)), x])
        coef, *_ = np.linalg.lstsq(a, y, rcond=None)
        dated = grp[grp["date"].notna()].sort_values(["date", "close"])
        if dated.empty:
            continue
        last = dated.iloc[-1]
        want = coef @ np.array([1.0, last.open, last.high, last.low, last.volume])
        assert got[ticker].n_rows == len(grp)
        assert abs(got[ticker].fitted_last - want) <= 1e-6 * max(1.0, abs(want))
        xc = x - x.mean(axis=0)
        if len(grp) >= 5 and np.linalg.cond(xc) < 1e8:
            mine = [got[ticker].intercept, got[ticker].coef_open, got[ticker].coef_high,
                    got[ticker].coef_low, got[ticker].coef_volume]
            assert np.allclose(mine, coef, rtol=1e-5, atol=1e-8)
        checked += 1
    assert checked > 5


def test_agrees_with_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = forecast.training_rows(bars_of(spark, EXACT))
    assembled = VectorAssembler(inputCols=forecast.FEATURES, outputCol="features").transform(train)
    model = LinearRegression(labelCol="close").fit(assembled)
    row = forecast.close_model_coefficients(bars_of(spark, EXACT)).collect()[0]
    assert np.allclose(model.coefficients.toArray(), [row.coef_open, row.coef_high, row.coef_low, row.coef_volume], atol=1e-6)
    assert abs(model.intercept - row.intercept) < 1e-6


def test_all_ticker_forecast_matches_brute_force(spark, sf001):
    bars = read_bars(spark, sf001)
    train = forecast.training_rows(bars).toPandas()
    got = forecast.close_forecast(bars, None, 30).toPandas()
    expected_tickers = set()
    for ticker, grp in train.groupby("ticker"):
        dated = grp[grp["date"].notna()].sort_values(["date", "close"])
        if dated.empty:
            continue
        expected_tickers.add(ticker)
        x = grp[["open", "high", "low", "volume"]].to_numpy(float)
        a = np.column_stack([np.ones(len(x)), x])
        coef, *_ = np.linalg.lstsq(a, grp["close"].to_numpy(float), rcond=None)
        last = dated.iloc[-1]
        want = coef @ np.array([1.0, last.open, last.high, last.low, last.volume])
        rows = got[got["ticker"] == ticker].sort_values("date")
        assert list(rows["date"]) == [last.date + dt.timedelta(days=i) for i in range(1, 31)]
        assert all(list(f) == [last.open, last.high, last.low, float(last.volume)] for f in rows["features"])
        assert np.allclose(rows["predicted_close"], want, rtol=1e-6, atol=1e-6)
    assert set(got["ticker"]) == expected_tickers


@pytest.mark.parametrize("noise", [3e-4, 3e-6])
def test_nearly_flat_bars_match_a_direct_least_squares_solution(spark, noise):
    rng = np.random.default_rng(5)
    base = 20 + rng.normal(size=6000)
    prices = np.stack([base + noise * rng.normal(size=6000) for _ in range(3)], axis=1)
    close = prices @ [0.7, 0.2, 0.1] + 1e-7 * rng.normal(size=6000)
    volume = rng.integers(1000, 9000, 6000)
    pdf = pd.DataFrame(prices, columns=["open", "high", "low"]).assign(close=close, volume=volume, ticker="AAA", time="2024-01-02T00:00:00")
    got = forecast.fit_close_models(forecast.training_rows(spark.createDataFrame(pdf))).first()
    x = np.column_stack([prices - prices.mean(0), volume - volume.mean()])
    want = np.linalg.lstsq(x / x.std(0), close - close.mean(), rcond=None)[0] / x.std(0)
    assert np.allclose([got.coef_open, got.coef_high, got.coef_low], want[:3], atol=1e-2 if noise < 1e-5 else 1e-4)
    assert abs(got.fitted_last - (close.mean() + want @ ([got.last_open, got.last_high, got.last_low, got.last_volume] - np.array([*prices.mean(0), volume.mean()])))) < 1e-6
