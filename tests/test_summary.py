"""Rolling summary: daily runs, reruns, the by-days variant, backfill and the stream."""

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlens.operators.incremental import rolling_summary, summary_versions
from barlens.plans.summary import read_summary, run_daily_summary
from barlens.schema import SUMMARY_SCHEMA
from barlens.sources.daily_files import read_daily_files
from tests.conftest import row_set

DAYS = [dt.date(2024, 1, d) for d in range(1, 8)]


def record(ticker, day, close, volume=100, industry="Banks"):
    """One increment record (made up for the tests)."""
    return {"ticker": ticker, "time": f"{day.isoformat()}T00:00:00", "open": close, "high": close,
            "low": close, "close": close, "volume": volume, "icb_name2": industry}


def land(folder, day, records, landed_at):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"data_{day.strftime('%Y_%m_%d')}.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r, ensure_ascii=False) for r in records) + "\n")
    ts = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))
    return path


def land_week(root):
    for i, day in enumerate(DAYS):
        when = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0))
        land(os.path.join(root, when.strftime("%Y%m%dT%H%M%S")), day, [record("BBB", day, 20 + i), record("AAA", day, 10 + i)], when)


def stamps_and_tickers(df):
    return [(r.date, r.ticker) for r in df.collect()]


def test_daily_runs_keep_five_rows(spark, tmp_out):
    land_week(os.path.join(tmp_out, "landing"))
    store = os.path.join(tmp_out, "store")
    for day in DAYS:
        out = run_daily_summary(spark, os.path.join(tmp_out, "landing", "*"), store, day)
    assert stamps_and_tickers(out) == [
        ("2024_01_07", "AAA"), ("2024_01_07", "BBB"), ("2024_01_06", "AAA"), ("2024_01_06", "BBB"), ("2024_01_05", "AAA"),
    ]
    before = row_set(read_summary(spark, store).collect())
    again = run_daily_summary(spark, os.path.join(tmp_out, "landing", "*"), store, DAYS[-1])
    assert row_set(again.collect()) == before


def test_missing_file_fails_and_keeps_summary(spark, tmp_out):
    land_week(os.path.join(tmp_out, "landing"))
    store = os.path.join(tmp_out, "store")
    run_daily_summary(spark, os.path.join(tmp_out, "landing", "*"), store, DAYS[0])
    before = row_set(read_summary(spark, store).collect())
    with pytest.raises(FileNotFoundError):
        run_daily_summary(spark, os.path.join(tmp_out, "landing", "*"), store, dt.date(2024, 1, 9))
    assert row_set(read_summary(spark, store).collect()) == before


def test_summary_by_days(spark, tmp_out):
    land_week(os.path.join(tmp_out, "landing"))
    store = os.path.join(tmp_out, "store")
    for day in DAYS:
        out = run_daily_summary(spark, os.path.join(tmp_out, "landing", "*"), store, day, unit="days")
    got = out.collect()
    assert len(got) == 10
    assert sorted({r.date for r in got}) == ["2024_01_03", "2024_01_04", "2024_01_05", "2024_01_06", "2024_01_07"]


def test_latest_delivery_wins(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    day = DAYS[0]
    land(os.path.join(landing, "a"), day, [record("AAA", day, 1.0)], dt.datetime(2024, 1, 2, 1))
    land(os.path.join(landing, "b"), day, [record("AAA", day, 2.0)], dt.datetime(2024, 1, 3, 1))
    out = run_daily_summary(spark, os.path.join(landing, "*"), os.path.join(tmp_out, "store"), day)
    assert [r.close for r in out.collect()] == [2.0]


def sequential_versions(spark, quotes, keep=5):
    """Brute force: run the daily summary day by day from an empty start."""
    from barlens.sources.daily_files import increment_for_day

    days = sorted({r[0] for r in quotes.selectExpr("to_date(regexp_extract(file_name, 'data_(.*)\\\\.json', 1), 'yyyy_MM_dd')").collect()})
    prior = spark.createDataFrame([], SUMMARY_SCHEMA)
    out = []
    for day in days:
        inc = increment_for_day(quotes, day)
        prior = spark.createDataFrame(rolling_summary(prior, inc, [day.strftime("%Y_%m_%d")], keep).collect(), SUMMARY_SCHEMA)
        out += [(day.strftime("%Y_%m_%d"), *r) for r in prior.collect()]
    return out


def test_backfill_equals_day_by_day_runs(spark, sf001):
    quotes = spark.read.parquet(f"{sf001}/daily_quotes.parquet")
    got = summary_versions(quotes, 5).collect()
    assert row_set(got) == row_set(sequential_versions(spark, quotes, 5))


def test_backfill_with_few_rows_per_day(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    for i, day in enumerate(DAYS):
        recs = [record("AAA", day, 1.0 + i)] if i % 2 else [record(t, day, 1.0) for t in ("AAA", "BBB", "CCC")]
        when = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1))
        land(os.path.join(landing, str(i)), day, recs, when)
    quotes = read_daily_files(spark, os.path.join(landing, "*", "data_*.json"))
    assert row_set(summary_versions(quotes, 5).collect()) == row_set(sequential_versions(spark, quotes, 5))


def land_three_days(root):
    for i, day in enumerate(DAYS[:3]):
        recs = [record("AAA", day, 10.0 + i, 100), record("BBB", day, 5.0, 0, "Retail"), record("CCC", day, float("nan"), None, None)]
        land(os.path.join(root, "landing", str(i)), day, recs, dt.datetime.combine(day, dt.time(23)))


def test_failed_write_leaves_previous_version(spark, tmp_out):
    from barlens.sources.versioned import VersionedTable

    table = VersionedTable(spark, tmp_out + "/store")
    first = spark.createDataFrame([(1,)], "v int")
    table.write({"p": first})

    def boom(it):
        raise RuntimeError("simulated task failure")

    broken = spark.createDataFrame([(2,)], "v int").mapInPandas(boom, "v int")
    try:
        table.write({"p": broken})
    except Exception:
        pass
    assert [r.v for r in table.read("p", first.schema).collect()] == [1]
    table.write({"p": spark.createDataFrame([(3,)], "v int")})
    assert [r.v for r in table.read("p", first.schema).collect()] == [3]
    assert table.versions() == [1, 2]


def model_summary(prior, increment, stamp, keep, unit):
    """Plain-Python rolling summary over (ticker, time, date) triples."""
    merged = [r for r in prior if r[2] != stamp] + increment
    if unit == "days":
        newest = sorted({r[2] for r in merged}, reverse=True)[:keep]
        return [r for r in merged if r[2] in newest]

    def key(r):
        return (
            tuple(-ord(ch) for ch in r[2]),
            (r[0] is None, r[0] or ""),
            (r[1] is None, r[1] or ""),
        )

    return sorted(merged, key=key)[:keep]


summary_rows = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "CCC", None]), st.sampled_from(["t1", "t2", "t3", None])),
    min_size=0, max_size=8, unique=True,
)


@settings(max_examples=8, deadline=None)
@given(
    prior=st.dictionaries(st.sampled_from(["2024_01_01", "2024_01_02", "2024_01_03"]), summary_rows, max_size=3),
    increment=summary_rows,
    stamp=st.sampled_from(["2024_01_02", "2024_01_04"]),
    keep=st.integers(min_value=1, max_value=6),
    unit=st.sampled_from(["rows", "days"]),
)
def test_rolling_summary_matches_model(spark, prior, increment, stamp, keep, unit):
    def frame(rows):
        full = [(t, tm, 1.0, 1.0, 1.0, 1.0, 1, None, d) for t, tm, d in rows]
        return spark.createDataFrame(full, SUMMARY_SCHEMA)

    prior_rows = [(t, tm, d) for d, rows in prior.items() for t, tm in rows]
    inc_rows = [(t, tm, stamp) for t, tm in increment]
    got = rolling_summary(frame(prior_rows), frame(inc_rows), [stamp], keep, unit)
    got_rows = sorted(((r.ticker, r.time, r.date) for r in got.collect()), key=repr)
    want = sorted(model_summary(prior_rows, inc_rows, stamp, keep, unit), key=repr)
    assert got_rows == want
