"""Operators against plain-Python models on generated dirty bars."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

NAN = float("nan")
closes = st.one_of(st.none(), st.just(NAN), st.just(0.0), st.sampled_from([1.0, 2.0, 2.5, 4.0]))
days = st.integers(min_value=0, max_value=14).map(lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i))
times = st.one_of(st.none(), days.map(lambda d: d.isoformat() + "T00:00:00"), days.map(lambda d: d.isoformat()), st.just("bad"))
bar = st.tuples(st.sampled_from(["AAA", "BBB"]), times, closes)


def frame(spark, rows):
    return spark.createDataFrame(rows, "ticker string, time string, close double")


def model_changes(rows, as_of, days_back):
    lo = as_of - dt.timedelta(days=days_back)
    out = []
    for t in sorted({r[0] for r in rows}):
        per_day = {}
        for tick, time, close in rows:
            if tick != t or time is None or time == "bad":
                continue
            d = dt.date.fromisoformat(time[:10])
            if not lo <= d <= as_of:
                continue
            c = None if close is None or math.isnan(close) else close
            prev = per_day.get(d, "missing")
            per_day[d] = c if prev in ("missing", None) else (prev if c is None else max(prev, c))
        prev_close = None
        for d in sorted(per_day):
            c = per_day[d]
            if c is not None and prev_close is not None and prev_close != 0:
                out.append((t, d, c, round((c - prev_close) / prev_close + 0.0, 2)))
            prev_close = c
    return out


def rank_key(v):
    """Descending rank value where null and NaN rank lowest."""
    return (0, 0.0) if v is None or (isinstance(v, float) and math.isnan(v)) else (1, v)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["2024-01-02", "2024-01-03", None]),
                          st.one_of(st.none(), st.sampled_from([0, 5, 10])), closes, closes), max_size=20))
def test_dedupe_keeps_the_best_row(spark, rows):
    from barlens.operators import quality
    from barlens.schema import BAR_SCHEMA

    full = [("AAA", t, o, 1.0, 1.0, c, v, *[None] * 9) for t, v, c, o in rows]
    got = quality.dedupe_bars(spark.createDataFrame(full, BAR_SCHEMA)).collect()
    for d in {r[0] for r in rows if r[0] is not None}:
        cands = [r for r in full if r[1] == d]
        best = max(cands, key=lambda r: (rank_key(r[6]), rank_key(r[5]), rank_key(r[2])))
        kept = [r for r in got if r.time == d]
        assert len(kept) == 1
        k = kept[0]
        assert (rank_key(k.volume), rank_key(k.close), rank_key(k.open)) == (
            rank_key(best[6]), rank_key(best[5]), rank_key(best[2]))
    assert len(got) == len({r[0] for r in rows if r[0] is not None})
