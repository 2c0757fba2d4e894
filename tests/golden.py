"""Hand-made bars covering the edge cases of the chart queries (made up for the tests)."""

import datetime as dt

from barlens.schema import BAR_SCHEMA

# ticker, date, open, high, low, close, volume, icb_name2
GOLDEN = [
    ("AAA", "2023-12-29", 4.8, 5.2, 4.7, 5.0, 1000, "Banks"),
    ("AAA", "2024-01-02", 5.0, 8.2, 5.0, 8.0, 2000, "Banks"),
    ("AAA", "2024-01-03", 8.0, 8.1, 6.9, 7.0, 1000, "Banks"),
    ("AAA", "2024-01-05", 7.0, 7.3, 6.8, 7.0, None, "Banks"),
    ("BBB", "2023-12-29", 49.0, 51.0, 48.0, 50.0, 3000, "Công nghệ"),
    ("BBB", "2024-01-02", 50.0, 52.0, 50.0, 50.01, 4000, "Công nghệ"),
    ("BBB", "2024-01-03", 0.0, 0.0, 0.0, 0.0, 0, "Công nghệ"),
    ("BBB", "2024-01-04", 49.0, 50.0, 48.0, 50.0, 2000, "Công nghệ"),
    ("CCC", "2024-01-02", 10.0, 10.0, 10.0, None, 1000, None),
    ("DDD", "2022-06-01", 10.0, 10.0, 10.0, 10.0, 0, "Retail"),
    ("EEE", "2024-01-02", 12.0, 13.0, 11.0, 12.5, None, "Energy"),
]

AS_OF = dt.date(2024, 1, 5)


def golden_rows(industry: bool = True):
    rows = []
    for t, d, o, h, lo, c, v, ind in GOLDEN:
        attrs = [f"{t} Corp", ind, None, None, "CT", None, None, None, None] if industry else [None] * 9
        if not industry:
            attrs[1] = None
        rows.append((t, f"{d}T00:00:00", o, h, lo, c, v, *attrs))
    return rows


def golden_bars(spark, industry: bool = True):
    return spark.createDataFrame(golden_rows(industry), BAR_SCHEMA)
