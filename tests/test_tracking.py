"""Pegging, line outcomes, changes and stock age on small rows and by the laws that tie them to other results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pickpath.jobs import worklist_jobs
from pickpath.operators.pegging import peg
from pickpath.operators.windows import running
from pickpath.plans.stock_levels import stock_ageing
from pickpath.schemas import MOVEMENT_SCHEMA


def test_running_values_cross_partitions_of_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < .8 else rng.choice("ab"), i, rng.randint(1, 9), rng.choice([None, i])) for i in range(600)]
    found = running(spark.createDataFrame(rows, "g string, i int, q int, v int").repartition(7), ["g"], ["i"],
                    sums={"total": "q"}, lasts={"latest": "v"})
    total, latest, expected = {}, {}, {}
    for g, i, q, v in rows:
        total[g] = total.get(g, 0) + q
        latest[g] = v if v is not None else latest.get(g)
        expected[i] = (total[g], latest[g])
    assert {r["i"]: (r["total"], r["latest"]) for r in found.collect()} == expected


def test_demands_take_from_supplies_in_order(spark):
    demands = spark.createDataFrame([(1, "M", Decimal(4)), (2, "M", Decimal(5)), (3, "M", None), (4, "M", Decimal(3)), (5, "N", Decimal(2)),
                                     (6, "M", Decimal(-1))], "line_no long, material string, quantity decimal(18,3)")
    day = dt.date(2025, 7, 1)
    supply = spark.createDataFrame([("M", Decimal(4), "lot", "1", day), ("M", Decimal(2), "lot", "2", day), ("M", Decimal(0), "lot", "3", day),
                                    ("M", Decimal(4), "order", "4", day), ("unused", Decimal(9), "lot", "5", day)],
                                   "material string, quantity decimal(18,3), source string, source_no string, available_on date")
    found = sorted((r["line_no"], r["source_no"] or "", int(r["pegged"])) for r in peg(demands, supply, ["line_no"], ["source_no"]).collect())
    assert found == [(1, "1", 4), (2, "2", 2), (2, "4", 3), (4, "", 2), (4, "4", 1), (5, "", 2)]


def test_listed_lines_are_those_of_the_daily_run(spark, sf_small):
    outcomes = worklist_jobs.line_outcomes(spark, sf_small).select("source_file", "line_no", "outcome").collect()
    listed = {(f, n) for f, n, outcome in outcomes if outcome == "listed"}
    run = worklist_jobs.daily_worklist_run(spark, sf_small).select("source_file", "line_no").distinct().collect()
    assert listed == {tuple(r) for r in run} != set()
    cleaning = {"name_prefix", "author", "material", "name", "distant_stockout"}
    clean = worklist_jobs.clean_due_list(spark, sf_small).select("source_file", "line_no").collect()
    assert {(f, n) for f, n, outcome in outcomes if outcome not in cleaning} == {tuple(r) for r in clean}


def test_stock_consists_of_the_latest_arrivals(spark):
    stock = spark.createDataFrame([("M", "P", "1", Decimal(7)), ("M", "P", "1", Decimal(3)), ("M", "P", "2", Decimal(5)), ("M", "P", "3", Decimal(-1)),
                                   ("M", "P", "4", None)], "material string, plant string, storage_loc string, quantity decimal(18,3)")
    entered = dt.datetime(2025, 6, 30)

    def arrival(place, day, quantity):
        return ("M", "P", place, "315", Decimal(quantity), None, None, dt.date(2025, 6, day), entered)

    moves = spark.createDataFrame([arrival("1", 20, 6), arrival("1", 20, 6), arrival("1", 10, 9), arrival("1", 5, 9), arrival("1", 25, -4),
                                   arrival("2", 29, 1)], MOVEMENT_SCHEMA)
    found = {(r["storage_loc"], r["age_days"]): int(r["quantity"]) for r in stock_ageing(stock, moves).collect()}
    assert found == {("1", 10): 6, ("1", 20): 4, ("2", 1): 1, ("2", None): 4}
