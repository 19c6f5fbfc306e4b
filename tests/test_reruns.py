"""Reruns and restarts: what a later run publishes replaces what an earlier one left."""

from __future__ import annotations

import datetime as dt

import pytest

from pickpath.jobs.common import out_path
from pickpath.operators.documents import posting_ledger
from pickpath.session import fresh_dir, materialize
from pickpath.tables import files_version

DAY, NEXT = dt.date(2025, 6, 30), dt.date(2025, 7, 1)


def rows(df):
    return sorted(map(str, df.collect()))


def test_folders_of_one_name_stay_apart(spark):
    assert out_path(spark, "/a/today", "t") != out_path(spark, "/b/today/", "t") == out_path(spark, "/b/today", "t")


def test_version_of_files_is_taken_without_reading_rows(spark):
    folder = fresh_dir(spark, "tables [1] 50%")
    none = spark.createDataFrame([], "n int")
    none.write.parquet(f"{folder}/a")
    none.write.parquet(f"{folder}/b")
    a, b = (spark.read.parquet(f"{folder}/{name}".replace("[", "\\[").replace("]", "\\]")) for name in "ab")
    assert files_version(a) == files_version(a, a) != files_version(b)
    assert files_version(a, b) == files_version(b, a) not in (files_version(a), files_version(b))
    before = files_version(a)
    spark.range(3).write.mode("append").parquet(f"{folder}/a")
    assert files_version(spark.read.parquet(f"{folder}/a".replace("[", "\\[").replace("]", "\\]"))) != before
    assert files_version(spark.createDataFrame([(1,)], "n int")) == "empty"
