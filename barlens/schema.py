"""Declared schemas of the bar data.

Every reader passes one of these instead of inferring: inference orders
columns alphabetically and types a price written as ``5`` as a bigint.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Raw vendor bar: what one record of a history or increment file holds.
QUOTE_COLUMNS = ["ticker", "time", "open", "high", "low", "close", "volume"]

# Industry attributes copied onto every bar of a ticker, in table order.
INDUSTRY_ATTRIBUTES = [
    "organ_name",
    "icb_name2",
    "icb_name3",
    "icb_name4",
    "com_type_code",
    "icb_code1",
    "icb_code2",
    "icb_code3",
    "icb_code4",
]

BAR_COLUMNS = QUOTE_COLUMNS + INDUSTRY_ATTRIBUTES

# Columns of a daily increment record and of the rolling summary.
INCREMENT_COLUMNS = QUOTE_COLUMNS + ["icb_name2"]
SUMMARY_COLUMNS = INCREMENT_COLUMNS + ["date"]


def _field(name: str) -> T.StructField:
    if name in PRICE_COLUMNS:
        return T.StructField(name, T.DoubleType(), True)
    if name == "volume":
        return T.StructField(name, T.LongType(), True)
    return T.StructField(name, T.StringType(), True)


QUOTE_SCHEMA = T.StructType([_field(c) for c in QUOTE_COLUMNS])
BAR_SCHEMA = T.StructType([_field(c) for c in BAR_COLUMNS])
INCREMENT_SCHEMA = T.StructType([_field(c) for c in INCREMENT_COLUMNS])
SUMMARY_SCHEMA = T.StructType([_field(c) for c in SUMMARY_COLUMNS])

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("organ_name", T.StringType(), True),
        T.StructField("position", T.LongType(), False),
    ]
)

INDUSTRY_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in INDUSTRY_ATTRIBUTES]
)
