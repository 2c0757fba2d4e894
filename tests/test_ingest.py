"""Ingest: listing batches, the enriched bar table, rejects and key checks."""

import datetime as dt

import pytest
from barlens.schema import INDUSTRY_SCHEMA, LISTING_SCHEMA, QUOTE_SCHEMA
from tests.golden import GOLDEN


def listing_of(spark, n, shuffle=True):
    # Positions with gaps, given out of order.
    rows = [(f"T{i:03d}", None, i * 7 + 3) for i in range(n)]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def history(spark):
    rows = [(t, f"{d}T00:00:00", o, h, lo, c, v) for t, d, o, h, lo, c, v, _ in GOLDEN]
    rows.append(("AAA", "not a date", 1.0, 1.0, 1.0, 1.0, 1))
    rows.append(("AAA", "1999-05-05", 1.0, 1.0, 1.0, 1.0, 1))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def industries(spark, extra=()):
    rows = [("AAA", "A Corp", "Banks", *[None] * 7), ("BBB", "B Corp", "Công nghệ", *[None] * 7), *extra]
    return spark.createDataFrame(rows, INDUSTRY_SCHEMA)


def test_ticker_history_folders_read_as_one_table(spark, sf001, tmp_out):
    from barlens.sources.tables import read_quote_history, read_ticker_histories
    from tests.conftest import row_set

    history = read_quote_history(spark, sf001)
    history.write.partitionBy("ticker").json(tmp_out + "/histories")
    back = read_ticker_histories(spark, tmp_out + "/histories")
    assert back.columns == history.columns
    assert row_set(back.collect()) == row_set(history.collect())
