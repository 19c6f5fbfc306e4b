"""Demand allocation, backfilled worklists, grids and interface files on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pickpath.jobs import posting_jobs, worklist_jobs
from pickpath.jobs.common import out_path
from pickpath.operators.allocation import allocate_demands
from pickpath.plans import worklists as wl
from pickpath.plans.interface_files import ISSUE_FIELDS, checked_issue_lines, record
from pickpath.rules import DEFAULT_RULES
from pickpath.tables import Inputs


def test_demands_are_served_by_channel_and_date(spark):
    early, late = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    demands = spark.createDataFrame([
        (1, "stairs", "D1", "M", Decimal(2), early), (2, "customer", "D2", "M", Decimal(4), None),
        (3, "customer", "D3", "M", Decimal(4), late), (4, "transfer", "D4", "M", Decimal(5), late),
        (5, "transfer", "D5", "M", None, early), (6, "transfer", "D6", "other", Decimal(0), early),
    ], "line_no long, channel string, document_number string, material string, quantity decimal(18,3), goods_issue_date date")
    lots = spark.createDataFrame([(1, "M", "0007", Decimal(4)), (2, "M", "0007", Decimal(2)), (3, "M", "0005", Decimal(4)),
                                  (4, "M", "0004", Decimal(90))],
                                 "lot_no long, material string, storage_loc string, quantity decimal(18,3)")
    found = {r["line_no"]: (r["allocated_loc"], r["remaining_after"]) for r in allocate_demands(demands, lots).collect()}
    assert found == {4: ("0007", 1), 3: ("0005", 0), 2: (None, None), 1: (None, None), 5: (None, None), 6: ("0007", 0)}


def test_backfill_equals_a_run_on_each_day(spark, sf_small):
    days = [dt.date(2025, 6, 24), dt.date(2025, 6, 30)]
    found = worklist_jobs.worklist_backfill(spark, sf_small, days)
    inputs = Inputs(spark, sf_small)
    for day in days:
        rules = DEFAULT_RULES.with_(as_of=day)
        entered = inputs.movements.where(f"date(entered_at) <= '{day}'")
        expected = wl.combine_channels({"transfer": wl.transfer_worklist(inputs, rules), "stairs": wl.stairs_worklist(inputs, rules),
                                        "customer": wl.customer_worklist(inputs, rules, movements=entered)})
        own = found.where(f"run_date = '{day}'").drop("run_date")
        assert sorted(map(str, own.collect())) == sorted(map(str, expected.select(*own.columns).collect())) != []


def test_issue_lines_are_checked_and_written_as_records(spark):
    lines = spark.createDataFrame([(1, 1, "M", Decimal("2.500"), "0007"), (2, 1, "M", None, "0007"), (3, 2, "M", Decimal(1), "0007"),
                                   (4, 3, "M", Decimal(1), "0007")],
                                  "line_no long, issue_no long, material string, quantity decimal(18,3), storage_loc string")
    documents = spark.createDataFrame([(1, "a\tb ", "1510", "41"), (2, None, "1510", None)],
                                      "issue_no long, header_text string, plant string, cost_center string")
    checked = checked_issue_lines(lines, documents)
    found = {r["line_no"]: (r["refused"], r["text"]) for r in checked.withColumn("text", record(checked, ISSUE_FIELDS)).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: None, 2: "no quantity", 3: "no cost center", 4: "no document"}
    assert found[1][1] == "1\ta b \tM\t2,5\t1510\t0007\ta b \t41"


def test_interface_files_hold_the_returned_lines(spark, sf_small):
    lines = posting_jobs.posting_interface_export(spark, sf_small)
    for kind in ("transfer", "goods_issue", "purchase_order"):
        folder = out_path(spark, sf_small, f"interface_files/run_date=2025-06-30/{kind}")
        written = [r["value"] for r in spark.read.text(folder).collect()]
        assert sorted(written) == sorted(r["record"] for r in lines.where(f"document_type = '{kind}'").collect()) != []
