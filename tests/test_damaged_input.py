"""Damaged files must fail a job; empty ones must give empty results. All inputs here are made up for the test."""

import os

import pytest

from barlens.plans import quality
from barlens.schema import BAR_SCHEMA
from barlens.sources.daily_files import first_delivery, latest_delivery


def written(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_a_clean_table_has_an_empty_quarantine(spark, tmp_out):
    bars = spark.createDataFrame([("AAA", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5) + (None,) * 9], BAR_SCHEMA)
    quality.write_quarantine_split(bars, f"{tmp_out}/split")
    assert quality.read_quarantine(spark, f"{tmp_out}/split").count() == 0
    assert quality.read_clean_bars(spark, f"{tmp_out}/split").count() == 1


def test_deliveries_of_the_same_time_count_once(spark):
    rows = spark.createDataFrame([("f", 1, "a/f", 7), ("f", 1, "b/f", 7), ("g", 2, "a/g", 8)], "file_name string, file_time int, file_path string, v int")
    assert first_delivery(rows).count() == latest_delivery(rows).count() == 2
