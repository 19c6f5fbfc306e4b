"""Updates, rule routing and requisition cuts against expected rows written by hand; all rows are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from pickpath.functions.expressions import normalize_key
from pickpath.jobs import worklist_jobs
from pickpath.operators.filters import route_by_rules
from pickpath.operators.updates import update_by_key, update_by_position
from pickpath.rules import DEFAULT_RULES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_update_by_position(spark):
    target = spark.createDataFrame([("A", 3, "x"), ("A", 1, "y"), ("A", 2, "z"), ("B", 1, "w"), (None, 1, "v")],
                                   "plant string, no int, planner string")
    values = spark.createDataFrame([("A", 20, "second"), ("A", 10, "first"), ("B", 1, None), ("B", 2, "surplus"),
                                    (None, 1, "none"), ("C", 1, "nowhere")], "plant string, at int, planner string")
    got = update_by_position(target, values, ["plant"], ["no"], ["at"], ["planner"])
    assert _rows(got.select("plant", "no", "planner", "position")) == sorted([
        ("A", 1, "first", 1), ("A", 2, "second", 2), ("A", 3, "x", 3), ("B", 1, None, 1), (None, 1, "none", 1)], key=str)


def test_update_by_key_applies_one_change_for_each_key(spark):
    target = spark.createDataFrame([("1", "0003"), ("2", "0004"), ("3", None), ("3", "0007"), ("4", "0005"), (None, "0009")],
                                   "order_number string, loc string")
    changes = spark.createDataFrame([("1", "0010", 2), ("1", "0021", 1), ("1", "0021", 1), ("2", "0004", 1), ("3", "0007", 1),
                                     ("9", "0004", 1), (None, "0004", 1)], "order_number string, new_value string, at int")
    updated, report = update_by_key(target, changes, "order_number", "loc", order=["at"])
    assert _rows(updated) == sorted([("1", "0010"), ("2", "0004"), ("3", "0007"), ("3", "0007"), ("4", "0005"), (None, "0009")], key=str)
    assert _rows(report) == sorted([
        ("1", "0003", "0010", "changed"), ("2", "0004", "0004", "unchanged"), ("3", None, "0007", "changed"),
        ("3", "0007", "0007", "unchanged"), ("9", None, "0004", "rejected"), (None, None, "0004", "rejected")], key=str)
    by_value, _ = update_by_key(target, changes, "order_number", "loc")
    assert ("1", "0021") in _rows(by_value)


def test_route_by_rules(spark):
    orders = spark.createDataFrame([(1, "P1", 9, "0003"), (2, "P1", 9, "0004"), (3, "P1", 1, "0003"), (4, "P1", None, "0003"),
                                    (5, " ", 9, "0003"), (6, None, 9, "0003")], "id int, planner string, quantity int, loc string")
    rules = {"quantity": lambda c: c >= 5, "loc": lambda c: c == "0003"}
    got = route_by_rules(orders, ["planner"], rules, lambda r: r["quantity"] & r["loc"])
    assert _rows(got.select("id", "rule_quantity", "rule_loc", "decision")) == [
        (1, True, True, "selected"), (2, True, False, "skipped"), (3, False, True, "skipped"), (4, False, True, "skipped")]


def test_keys_are_trimmed_text(spark):
    got = spark.createDataFrame([(" 0012 ", 12), (None, None)], "t string, n int").select(normalize_key("t"), normalize_key(F.col("n")))
    assert _rows(got) == sorted([("0012", "12"), (None, None)], key=str)


def test_reports_follow_the_run_date(spark, sf_small):
    later = dataclasses.replace(DEFAULT_RULES, as_of=DEFAULT_RULES.as_of + dt.timedelta(days=30))
    usual, moved = (worklist_jobs.due_backlog_by_day(spark, sf_small, r).agg(F.sum("n_lines")).first()[0] for r in (DEFAULT_RULES, later))
    assert moved > usual  # lines without stock are dropped only when due after the day
