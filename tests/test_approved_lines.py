"""Jobs on approved lines reconcile and sort only those."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pickpath import session
from pickpath.jobs import posting_jobs
from pickpath.schemas import APPROVAL_SCHEMA, MOVEMENT_SCHEMA, REPORT_DATA_COLUMNS, REPORT_LINE_SCHEMA

LINES = 40
#: Positions that a reviewer approved; the second is twice in the list.
APPROVED = ("000070", "000020", "000020")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One customer document of 40 lines that stock covers (made up for the test), of which two are approved."""
    path = str(tmp_path_factory.mktemp("tables"))

    def report_row(line_no, **cells):
        return ("due_customer_20250630_1.txt", line_no, *[cells.get(c) for c in REPORT_DATA_COLUMNS])

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    write("due_report", [
        report_row(2, partner_or_position="C1", author="A", document_number="0800000001", sales_office="PS01"),
        *[report_row(2 + i, partner_or_position=f"{10 * i:06d}", material="10000001", quantity="2", stock="100", unit="ST",
                     goods_issue_date="30.06.2025") for i in range(1, LINES + 1)]], REPORT_LINE_SCHEMA)
    write("material_master", [("10000001", "1510", "M1", "F")], "material string, plant string, mrp_controller string, procurement_type string")
    write("stock", [(1, "10000001", "1510", "0007", Decimal(100), None, None)],
          "line_no long, material string, plant string, storage_loc string, quantity decimal(18,3), special_stock string, reservation_key string")
    write("movements", [], MOVEMENT_SCHEMA)
    write("material_labels", [(1, "10000001", "kurier")], "line_no long, material string, label string")
    write("replenishment", [], "material string, plant string, max_stock decimal(18,3)")
    write("partners", [("sales_office", "PS01", "Office", None)], "kind string, code string, name string, plant string")
    write("approvals", [("customer", "0800000001", p, "t", "R", dt.datetime(2025, 6, 30)) for p in APPROVED], APPROVAL_SCHEMA)
    write("bins", [("10000001", "0007", "A-01-01", 1, Decimal(50))],
          "material string, storage_loc string, bin string, bin_rank long, available decimal(18,3)")
    return path


CASES = {
    "document_line_positions": [("000020", 1, True, False), ("000070", 2, False, True)],
    "resume_posting_run": [("10000001", leg, 2, 0, 2) for leg in ("313", "315")],
    "posting_balance_check": [("10000001", Decimal(4), Decimal(4), True)],
    "special_shipping_alert": [("customer", True), ("stairs", False), ("transfer", False)],
    "bin_assignment": [("000020", "A-01-01", False), ("000070", "A-01-01", False)],
}
COLUMNS = {
    "document_line_positions": ("doc_position", "position", "is_first", "is_last"),
    "resume_posting_run": ("material", "leg", "planned", "booked", "open_postings"),
    "posting_balance_check": ("material", "out_qty", "in_qty", "balanced"),
    "special_shipping_alert": ("channel", "alert"),
    "bin_assignment": ("doc_position", "bin", "fallback"),
}


@pytest.mark.parametrize("name", CASES)
def test_lines_nobody_approved_are_not_sorted(spark, folder, monkeypatch, name):
    sorted_rows = []
    write = session.materialize

    def counted(df, kind):
        out = write(df, kind)
        if kind == "rank":
            sorted_rows.append(out.count())
        return out

    monkeypatch.setattr(session, "materialize", counted)
    got = getattr(posting_jobs, name)(spark, folder).select(*COLUMNS[name]).collect()
    assert sorted(map(tuple, got)) == CASES[name]
    # Two lines, or two legs of each.
    assert 0 < max(sorted_rows) <= 4
