"""Allocation of stock in rounds against a plain scan in order."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from pickpath.operators import allocation

LOCATIONS = ("0007", "0003", "0005")


def plain_scan(lines, stock):
    left = {m: [s or 0 for s in own] for m, own in stock.items()}
    found = {}
    for number, material, quantity in lines:
        found[number] = (None, None)
        for k, loc in enumerate(LOCATIONS):
            if quantity is not None and left[material][k] >= quantity:
                left[material][k] -= quantity
                found[number] = (loc, left[material][k])
                break
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_rounds_equal_a_scan_in_order(spark, monkeypatch, seed):
    monkeypatch.setattr(allocation, "SCAN_LINES", 20)
    monkeypatch.setattr(allocation, "CHUNK_LINES", 7)
    draw = random.Random(seed)
    # Material m0 has over half of the lines, m1 a negative one, m2 only equal ones, m3 few, m4 a negative stock.
    stock = {"m0": [900, 300, 40], "m1": [50, None, 3], "m2": [30, 31, 0], "m3": [5, 5, 5], "m4": [-3, 20, 0], "m5": [0, 0, 0]}
    lines = []
    for number in range(600):
        material = "m0" if draw.random() < 0.6 else draw.choice(["m1", "m2", "m4", "m5"]) if number % 50 else "m3"
        size = draw.choice([0, 0.001, 1, 2.5, 17, 100, 449.999, 450, 800]) if material != "m2" else 4
        lines.append((number, material, None if draw.random() < 0.03 else Decimal(str(size))))
    lines.append((600, "m1", Decimal(-7)))
    lines.append((601, "m1", Decimal(50)))
    stock = {m: [None if s is None else Decimal(s) for s in own] for m, own in stock.items()}
    table = spark.createDataFrame([(*line, *stock[line[1]]) for line in lines], "line_no long, material string, quantity decimal(18,3), "
                                  + ", ".join(f"loc_{loc} decimal(18,3)" for loc in LOCATIONS)).repartition(4)
    got = allocation.depleting_allocation(table, LOCATIONS, order=("line_no",), ties=(), keep=("line_no", "material", "quantity"))
    assert {r["line_no"]: (r["allocated_loc"], r["remaining_after"]) for r in got.collect()} == plain_scan(lines, stock)


def test_plentiful_stock_takes_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(allocation, "SCAN_LINES", 20)
    monkeypatch.setattr(allocation, "CHUNK_LINES", 50)
    written = []
    materialize = allocation.materialize
    monkeypatch.setattr(allocation, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    stock = {"m": [Decimal(90_000), Decimal(70_000), Decimal(0)]}
    lines = [(number, "m", Decimal(number * 7919 % 997 + 1)) for number in range(400)]
    table = spark.createDataFrame([(*line, *stock["m"]) for line in lines], "line_no long, material string, quantity decimal(18,3), "
                                  + ", ".join(f"loc_{loc} decimal(18,3)" for loc in LOCATIONS))
    got = allocation.depleting_allocation(table, LOCATIONS, order=("line_no",), ties=(), keep=("line_no", "material", "quantity"))
    assert {r["line_no"]: (r["allocated_loc"], r["remaining_after"]) for r in got.collect()} == plain_scan(lines, stock)
    assert len(written) < 30
