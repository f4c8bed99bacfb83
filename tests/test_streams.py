"""Streams end equal to their batch forms over the recorded tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from hearth.operators.history import device_catalog
from hearth.sources.stores import read_if_written
from tests.test_guards import at


def _arrive(table, folder, part, parts, order):
    """Write the next file of a table that arrives in ``parts`` files, in order of arrival."""
    share = F.ntile(parts).over(Window.orderBy(order))
    table.withColumn("_part", share).where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_a_failed_read_is_an_error(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "nothing"), "a long").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part.parquet").write_text("deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, str(broken), "a long").count()


def arrivals(table, folder, order, parts, by):
    """Write a table as ``parts`` files by time of arrival, which a stream then meets in the given order."""
    for number, part in enumerate(order):
        _arrive(table, folder, part, parts, by)
        for file in (f for f in os.scandir(folder) if f.name.endswith(".parquet") and f.stat().st_mtime > 1e9):
            os.utime(file, (number + 1e6, number + 1e6))  # streams take files by their time
