"""The cleaned due list on report rows made up for the tests."""

from __future__ import annotations

from pickpath.plans.cleaning import clean_due_list, fit_buckets
from pickpath.rules import DEFAULT_RULES
from pickpath.schemas import REPORT_LINE_SCHEMA
from pickpath.session import fresh_dir


def report(spark, rows):
    names = REPORT_LINE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"source_file": "due_customer_1.txt", "line_no": i, **row}.get(n) for n in names)
                                  for i, row in enumerate(rows, 2)], REPORT_LINE_SCHEMA)


def test_headers_stay_whatever_their_other_cells_hold(spark):
    rows = report(spark, [
        {"document_number": "D1", "partner_or_position": "P1", "product_name": "SET", "stock": "0", "goods_issue_date": "1.1.2030"},
        {"partner_or_position": "10", "material": " 5 ", "quantity": "1.234,5", "product_name": "Door"},
        {"partner_or_position": "20", "material": "6", "product_name": "SET of doors"},
        {"partner_or_position": "30", "material": "7", "stock": "0", "goods_issue_date": "1.1.2030"},
        {"document_number": "D2", "author": "BATCHRUN"},
        {"partner_or_position": "10", "material": "8"}])
    got = [(r["line_no"], r["document_number"], r["doc_position"], r["recipient_number"], r["material"], float(r["quantity"]))
           for r in clean_due_list(rows).collect()]
    assert got == [(3, "D1", "10", "P1", "5", 1234.5)]


def test_excluded_lines_are_not_shuffled(spark):
    plan = clean_due_list(report(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    # A plan lists each step above its input.
    assert plan.index("Window") < plan.index("ZRV")


def test_a_report_of_short_files_is_read_once(spark):
    path = fresh_dir(spark, "report")
    # Files without a header at the top, with an empty header field, and with a repeated row.
    made = [("a", 2, None, "1"), ("a", 3, "D1", None), ("a", 4, None, "2"), ("a", 4, None, "2"), ("b", 2, "D2", None), ("b", 3, None, "3"),
            ("b", 7, None, None), ("b", 9, None, "4")]
    report(spark, [{"source_file": f"due_{f}.txt", "line_no": n, "document_number": d, "material": m, "recipient_name": "R" if n == 7 else None}
                   for f, n, d, m in made]).write.parquet(path)
    stored, cut = spark.read.parquet(path), DEFAULT_RULES.with_(report_bucket_lines=4)
    assert fit_buckets(stored, cut) == cut
    once, twice = clean_due_list(stored, fit_buckets(stored)), clean_due_list(stored, cut)
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for df in (once, twice)]
    assert scans == [1, 2]
    found = [sorted((r["source_file"], r["line_no"], str(r["document_number"])) for r in df.collect()) for df in (once, twice)]
    assert found[0] == found[1] == [("due_a.txt", 2, "None"), ("due_a.txt", 4, "D1"), ("due_a.txt", 4, "D1"), ("due_b.txt", 3, "D2"),
                                    ("due_b.txt", 9, "None")]
