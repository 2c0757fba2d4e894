"""Readers of the stored tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlens.schema import BAR_SCHEMA, INDUSTRY_SCHEMA, LISTING_SCHEMA, QUOTE_SCHEMA
from barlens.sources.files import line_records


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_bars(spark: SparkSession, root: str, name: str = "stock_bars") -> DataFrame:
    """The enriched bar table (sixteen columns, declared schema).

    A table landed in partitions has their ``year``, too.
    """
    return spark.read.schema(BAR_SCHEMA).parquet(_path(root, name))


def read_quote_history(spark: SparkSession, root: str, name: str = "quote_history") -> DataFrame:
    """Raw vendor history tagged with its ticker."""
    return spark.read.schema(QUOTE_SCHEMA).parquet(_path(root, name))


def read_listing(spark: SparkSession, root: str, name: str = "symbol_listing") -> DataFrame:
    """The listed symbols with their listing order."""
    return spark.read.schema(LISTING_SCHEMA).parquet(_path(root, name))


def read_industries(spark: SparkSession, root: str, name: str = "industry_info") -> DataFrame:
    """The industry lookup, one row per symbol."""
    return spark.read.schema(INDUSTRY_SCHEMA).parquet(_path(root, name))


def read_daily_quotes(spark: SparkSession, root: str, name: str = "daily_quotes") -> DataFrame:
    """Increment records in table form: one row per record with its file and landing time."""
    return spark.read.parquet(_path(root, name))


def read_ticker_histories(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker history folders (``<root>/ticker=<T>/...``) of JSON Lines as one tagged table.

    One scan of every folder: ``ticker`` is the text in the folder's name, so
    ``0070`` keeps its zeros. A malformed line fails the job.
    """
    history = T.StructType([f for f in QUOTE_SCHEMA.fields if f.name != "ticker"])
    lines = spark.read.schema("value string, ticker string").option("basePath", root).text(f"{root.rstrip('/')}/ticker=*")
    return line_records(lines, history, ["ticker"])
