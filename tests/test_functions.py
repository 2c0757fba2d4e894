"""Column functions against plain-Python versions on generated inputs."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barlens.functions.dates import display_date, epoch_millis, file_day, trading_date
from barlens.functions.prices import bucket_labels, bucket_order, price_bucket, relative_change

EDGES = [0.0, -0.0, 5.0, 5.000001, 4.999999, 10.0, 45.0, 50.0, 50.01, -3.0, float("nan"), float("inf"), float("-inf")]


def py_bucket(x):
    if x is None or math.isnan(x):
        return ">50"
    for i, label in enumerate(bucket_labels()[:-1]):
        if x <= (i + 1) * 5:
            return label
    return ">50"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(EDGES), st.floats(min_value=-100, max_value=100)), min_size=1, max_size=300))
def test_price_bucket(spark, closes):
    df = spark.createDataFrame([(c,) for c in closes], "close double")
    got = df.select(price_bucket("close").alias("b")).select("b", bucket_order("b")).collect()
    assert [r[0] for r in got] == [py_bucket(c) for c in closes]
    assert [r[1] for r in got] == [bucket_labels().index(py_bucket(c)) + 1 for c in closes]


TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?")


def py_date(t):
    if t is None or not TIME_RE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))
times = st.one_of(
    st.none(),
    days.map(lambda d: d.isoformat()),
    days.map(lambda d: d.isoformat() + "T00:00:00"),
    days.map(lambda d: d.isoformat() + " 09:30:00"),
    days.map(lambda d: d.isoformat() + "T00:00:00.000"),
    st.sampled_from(["2024-02-30", "2024-13-01", "2024-1-02", "2024-01-02T", "x", "", " 2024-01-02", "2024-01-02Z"]),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=300))
def test_trading_date_and_labels(spark, values):
    df = spark.createDataFrame([(t,) for t in values], "time string")
    rows = df.select(trading_date("time").alias("d")).select("d", epoch_millis("d"), display_date("d", "dd/MM/yyyy")).collect()
    want = [py_date(t) for t in values]
    assert [r[0] for r in rows] == want
    assert [r[1] for r in rows] == [None if d is None else (d - dt.date(1970, 1, 1)).days * 86_400_000 for d in want]
    assert [r[2] for r in rows] == [None if d is None else d.strftime("%d/%m/%Y") for d in want]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(min_value=-1e4, max_value=1e4), st.floats(min_value=-1e4, max_value=1e4)), min_size=1, max_size=200))
def test_relative_change(spark, pairs):
    df = spark.createDataFrame(pairs, "now double, before double")
    got = [r[0] for r in df.select(relative_change("now", "before", None)).collect()]
    for (now, before), g in zip(pairs, got):
        if before == 0:
            assert g is None or math.isnan(g) or math.isinf(g) or now == 0
        else:
            assert math.isclose(g, (now - before) / before, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=5, deadline=None)
@given(st.lists(days, min_size=1, max_size=50))
def test_file_day(spark, ds):
    names = [f"data_{d.strftime('%Y_%m_%d')}.json" for d in ds] + ["data_2024_02_30.json", "data_2024_01_02.json.bak", "other.json"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert [r[0] for r in df.select(file_day("file_name")).collect()] == ds + [None, None, None]
