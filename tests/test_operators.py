"""Edge cases of the expressions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pickpath.functions.expressions import (
    coerce_number,
    extract_document_number,
    format_decimal_comma,
    parse_grouped_decimal,
    parse_plain_decimal,
    parse_report_date,
    posting_text,
    split_reservation_key,
)
from pickpath.operators.allocation import choose_source_location, depleting_allocation, first_fit_bins
from pickpath.operators.documents import posting_ledger
from pickpath.operators.kanban import resize_kanban
from pickpath.operators.windows import flatten_header_detail, global_rank, number_within, rank_subsets
from pickpath.plans.insights import last_working_days
from pickpath.plans.worklists import locate_sources
from pickpath.tables import Inputs


def _values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_grouped_decimal(spark):
    df = spark.createDataFrame([("1.234,5",), ("12,000",), ("2.5",), ("5-",), ("",), (None,), (" 7 ",)], "t string")
    got = _values(df.select(parse_grouped_decimal("t").alias("v")), "v")
    assert got == [Decimal("1234.5"), Decimal("12"), Decimal("25"), None, None, None, Decimal("7")]


def test_plain_and_whole_numbers(spark):
    df = spark.createDataFrame([("2,5",), ("2.5",), ("1.234,5",), ("3.9",), ("-3.9",), ("1,5",), ("x",), (None,)],
                               "t string")
    plain = _values(df.select(parse_plain_decimal("t").alias("v")), "v")
    whole = _values(df.select(coerce_number("t", whole=True).alias("v")), "v")
    assert plain[:3] == [Decimal("2.5"), Decimal("2.5"), None]
    assert whole == [0, 2, 0, 3, -3, 0, 0, 0]


def test_report_dates(spark):
    df = spark.createDataFrame([("01.02.2025",), ("1.2.2025",), ("31.02.2025",), ("31.06.2025",), ("2025-02-01",)],
                               "t string")
    got = _values(df.select(parse_report_date("t").alias("v")), "v")
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), None, None, None]


def test_document_number_and_texts(spark):
    df = spark.createDataFrame([("doc 4900000001 ok",), ("49000000012",), ("A4900000001",), ("none",)], "m string")
    assert _values(df.select(extract_document_number("m").alias("v")), "v") == ["4900000001", None, None, None]
    df = spark.createDataFrame([("0800000001/ 20", "H 1", None, Decimal("5.000")),
                                ("0800000002", "H 2", "x", Decimal("2.500"))],
                               "k string, h string, s string, q decimal(18,3)")
    row = df.select(split_reservation_key("k", 0).alias("d"), split_reservation_key("k", 1).alias("p"),
                    posting_text("h", "s").alias("t"), format_decimal_comma("q").alias("f")).collect()
    assert [tuple(r) for r in row] == [("0800000001", "20", "H 1 ", "5"), ("0800000002", None, "H 2 x", "2,5")]


def test_source_location_no_split_and_zero_quantity(spark):
    df = spark.createDataFrame([(Decimal(0), None, None, None, None), (Decimal(5), Decimal(4), Decimal(5), None, None),
                                (None, Decimal(9), Decimal(9), Decimal(9), Decimal(9))],
                               "quantity decimal(18,3), loc_0007 decimal(18,3), loc_0003 decimal(18,3), "
                               "loc_0750 decimal(18,3), loc_0005 decimal(18,3)")
    got = _values(choose_source_location(df), "source_loc")
    assert got == [None, "0003", None]


def test_first_fit_bins(spark):
    bins = spark.createDataFrame([("M", "0007", "B1", 1, Decimal(2)), ("M", "0007", "B2", 2, Decimal(8)),
                                  ("M", "0007", "B3", 3, Decimal(9)), ("N", "0003", "X", 1, Decimal(100))],
                                 "material string, storage_loc string, bin string, bin_rank long, "
                                 "available decimal(18,3)")
    lines = spark.createDataFrame([(1, "M", Decimal(5)), (2, "M", Decimal(20)), (3, "M", Decimal(2)),
                                   (4, "N", Decimal(1))],
                                  "id int, material string, quantity decimal(18,3)")
    got = {r.id: (r.bin, r.bin_fallback) for r in first_fit_bins(lines, bins).collect()}
    assert got == {1: ("B2", False), 2: ("B1", True), 3: ("B1", False), 4: (None, None)}


def test_first_fit_bins_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    bin_rows = [("M%d" % m, "0007", f"B{m}-{r}", r, Decimal(rnd.randint(0, 30)))
                for m in range(5) for r in range(1, rnd.randint(1, 6) + 1)]
    line_rows = [(i, "M%d" % rnd.randint(0, 6), Decimal(rnd.randint(0, 35))) for i in range(300)]
    bins = spark.createDataFrame(bin_rows, "material string, storage_loc string, bin string, bin_rank long, "
                                           "available decimal(18,3)")
    lines = spark.createDataFrame(line_rows, "id int, material string, quantity decimal(18,3)")
    got = {r.id: (r.bin, r.bin_fallback) for r in first_fit_bins(lines, bins).collect()}
    for i, m, q in line_rows:
        cands = sorted([b for b in bin_rows if b[0] == m], key=lambda b: b[3])
        if not cands:
            want = (None, None)
        else:
            fit = [b for b in cands if b[4] >= q]
            want = (fit[0][2], False) if fit else (cands[0][2], True)
        assert got[i] == want


def test_kanban_resize(spark):
    changes = spark.createDataFrame([("M", "P", "A", 1, 4), ("N", "P", "A", 2, 3), ("O", "P", "A", 3, 5)],
                                    "material string, plant string, supply_area string, new_count int, "
                                    "previous_count int")
    rows = {(r.material, r.container_idx): (r.stored_count, r.locked, r.deleted)
            for r in resize_kanban(changes).collect()}
    assert rows[("M", 0)] == (2, False, False)
    assert rows[("M", 1)] == (2, True, False)
    assert rows[("M", 2)] == (2, True, True) and rows[("M", 3)] == (2, True, True)
    assert rows[("N", 1)] == (2, False, False) and rows[("N", 2)] == (2, True, True)
    assert rows[("O", 2)] == (3, False, False) and rows[("O", 4)] == (3, True, True)


def test_last_working_days(spark):
    anchors = spark.createDataFrame([(dt.date(2025, 6, 2),), (dt.date(2025, 6, 4),)], "anchor date")
    got = sorted((r.anchor, r.k, r.day) for r in last_working_days(anchors, 3).collect())
    assert got[:3] == [(dt.date(2025, 6, 2), 1, "30.05.2025"), (dt.date(2025, 6, 2), 2, "29.05.2025"),
                       (dt.date(2025, 6, 2), 3, "28.05.2025")]
    assert [g[2] for g in got[3:]] == ["03.06.2025", "02.06.2025", "30.05.2025"]


def test_posting_ledger(spark):
    # Made-up confirmation messages for the test.
    receipts = spark.createDataFrame([
        (1, "313", "0007", "4900000001", "Transfer order 0000012345 created"),
        (2, "313", "0007", None, "Transfer order created"),
        (3, "315", "0004", None, "Material document 4900000003 posted"),
        (4, "313", "0003", None, "Dokument 49000000031 zaksięgowany")],
        "receipt_no long, movement_type string, storage_loc string, material_document string, message string")
    got = sorted(tuple(r) for r in posting_ledger(receipts).collect())
    assert got == [(1, "313", "material_document", "4900000001"), (1, "313", "transfer_order", "0000012345"),
                   (3, "315", "material_document", "4900000003")]


def test_global_rank_matches_pandas(spark):
    pdf = pd.DataFrame({"id": range(2000), "k": [i % 37 for i in range(2000)],
                        "d": [None if i % 11 == 0 else i % 5 for i in range(2000)]})
    rows = [(int(i), int(k), None if d != d else int(d)) for i, k, d in pdf[["id", "k", "d"]].itertuples(index=False)]
    df = spark.createDataFrame(rows, "id long, k long, d long")
    got = global_rank(df, [F.asc_nulls_last("d"), F.col("k")], "rank", keys=["d", "k"]).toPandas()
    pdf["dd"] = pdf["d"].fillna(10**9)
    pdf["want"] = pdf[["dd", "k"]].apply(tuple, axis=1).rank(method="min").astype(int)
    merged = got.merge(pdf, on="id")
    assert (merged["rank"] == merged["want"]).all()


def test_rank_shuffles_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr("pickpath.session.materialize", lambda df, name: written.append(df) or df)
    global_rank(spark.range(100).selectExpr("id", "id % 7 k", "id % 3 d"), [F.desc("d"), F.asc_nulls_last("k")], keys=["d", "k"])
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_number_within_hot_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o long")
    out = number_within(df, ["g"], ["o"], "pos", "n").toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values("o")
        assert list(part["pos"]) == list(range(1, len(part) + 1))
        assert (part["n"] == len(part)).all()


def test_header_carry_across_buckets(spark):
    # Made-up report rows: headers have no material; a null header field overwrites.
    rows = [("f", 2, None, "D1", "A"), ("f", 3, "m1", None, None), ("f", 4, "m2", None, None),
            ("f", 9, None, "D2", None), ("f", 10, "m3", None, None), ("f", 23, "m4", None, None),
            ("g", 3, "m5", None, None), ("g", 5, None, "D3", "B"), ("g", 30, "m6", None, None)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, material string, doc string, author string")
    for bucket in (2, 4, 1000, None):
        out = flatten_header_detail(df, F.col("material").isNull(), ["doc", "author"], bucket_lines=bucket)
        got = {(r.source_file, r.line_no): (r.hdr_doc, r.hdr_author)
               for r in out.where(F.col("material").isNotNull()).collect()}
        assert got == {("f", 3): ("D1", "A"), ("f", 4): ("D1", "A"), ("f", 10): ("D2", None),
                       ("f", 23): ("D2", None), ("g", 3): (None, None), ("g", 30): ("D3", "B")}


def test_depleting_allocation_consumes_stock(spark):
    rows = [("transfer", "f", i, "M", Decimal(q), 0, i, Decimal(10), Decimal(5), Decimal(0), Decimal(0))
            for i, q in enumerate([4, 4, 4, 3, 20, 1])]
    df = spark.createDataFrame(rows, "channel string, source_file string, line_no long, material string, "
                                     "quantity decimal(18,3), _channel_order int, rank long, "
                                     "loc_0007 decimal(18,3), loc_0003 decimal(18,3), loc_0750 decimal(18,3), "
                                     "loc_0005 decimal(18,3)")
    got = sorted((r.line_no, r.allocated_loc, r.remaining_after) for r in depleting_allocation(df).collect())
    assert got == [(0, "0007", Decimal("6.000")), (1, "0007", Decimal("2.000")), (2, "0003", Decimal("1.000")),
                   (3, None, None), (4, None, None), (5, "0007", Decimal("1.000"))]


def test_conform_columns(spark):
    from pickpath.operators.projections import conform_columns
    df = spark.createDataFrame([(1, "a", "x")], "id int, name string, junk string")
    out = conform_columns(df, rename={"label": "name", "copy": "name"}, drop=["junk", "absent"],
                          constants={"flag": "n"}, order=["label", "id", "copy", "flag"])
    assert out.columns == ["label", "id", "copy", "flag"]
    assert tuple(out.first()) == ("a", 1, "a", "n")


def test_drop_empty_columns_keeps_listed(spark):
    from pickpath.operators.projections import drop_empty_columns
    df = spark.createDataFrame([(1, None, None, "v"), (2, None, None, None)],
                               "id int, empty string, sales_office string, some string")
    assert drop_empty_columns(df).columns == ["id", "sales_office", "some"]
    assert drop_empty_columns(df, keep=()).columns == ["id", "some"]


def test_distinct_rows_switches_mark_and_counts(spark):
    from pickpath.operators.projections import distinct_rows
    df = spark.createDataFrame([("1.5", "A"), ("1,5", "A"), ("1.5", "A"), (None, "B"), (None, "B")],
                               "q string, m string")
    got = sorted((tuple(r) for r in distinct_rows(df, ["q", "m"]).collect()), key=str)
    assert got == sorted([("1,5", "A", 2), (None, "B", 2)], key=str)


@pytest.mark.parametrize("returns", [True, False])
def test_depleting_allocation_matches_sequential_brute_force(spark, returns):
    import random
    rng = random.Random(7)
    prio = ["0007", "0003", "0750", "0005"]
    stock = {m: [None if rng.random() < 0.2 else Decimal(rng.randint(0, 40)) for _ in prio]
             for m in ("HOT", "M1", "M2", "M3")}
    rows = []
    for i in range(600):
        material = "HOT" if rng.random() < 0.4 else rng.choice(["M1", "M2", "M3"])
        roll = rng.random()
        qty = None if roll < 0.05 else Decimal(-rng.randint(1, 5) if returns else 0) if roll < 0.1 else \
            Decimal(rng.randint(50, 90)) if roll < 0.2 else Decimal(rng.randint(0, 9)) + Decimal("0.5")
        rows.append(("customer", f"f{i % 3}", i, material, qty, i % 2, rng.randint(1, 50), *stock[material]))
    df = spark.createDataFrame(rows, "channel string, source_file string, line_no long, material string, "
                                     "quantity decimal(18,3), _channel_order int, rank long, "
                                     "loc_0007 decimal(18,3), loc_0003 decimal(18,3), loc_0750 decimal(18,3), "
                                     "loc_0005 decimal(18,3)")
    got = {r.line_no: (r.allocated_loc, r.remaining_after) for r in depleting_allocation(df).collect()}
    want = {}
    remaining = {m: [s if s is not None else Decimal(0) for s in v] for m, v in stock.items()}
    for row in sorted(rows, key=lambda r: (r[3], r[5], r[6], r[1], r[2])):
        qty, left = row[4], remaining[row[3]]
        chosen = None
        if qty is not None:
            for k, loc in enumerate(prio):
                if left[k] >= qty:
                    left[k] -= qty
                    chosen = (loc, left[k])
                    break
        want[row[2]] = chosen or (None, None)
    assert got == want


def test_overlapping_subsets_are_ranked_in_one_pass(spark):
    rows = [(i * 7 % 50 or None, i, i % 3 == 0, i % 4 != 1 if i % 9 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "key int, n int, a boolean, b boolean")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Small batches, so that equal keys go on from one to the next.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = rank_subsets(df, [F.asc_nulls_last("key")], ["key"], {"in_a": F.col("a"), "in_b": F.col("b")}).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)

    def place(row, subset):
        return 1 + sum((r[0] or 99) < (row[0] or 99) for r in rows if r[subset]) if row[subset] else None

    assert sorted(tuple(r)[1:] for r in got) == [(*r[1:], place(r, 2), place(r, 3)) for r in rows]


def test_lines_are_shuffled_once_for_reservations_and_once_by_material(spark, sf_small):
    lines = spark.range(9).selectExpr("cast(id as string) material", "'d' document_number", "cast(id as decimal(18,3)) quantity",
                                      "cast(null as decimal(18,3)) stock", "'p' product_name")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    earlier = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        node = locate_sources(lines, Inputs(spark, sf_small))._jdf.queryExecution().executedPlan()
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    # The way from the result down to the lines, which are the left side of every join.
    steps = []
    while node.children().size():
        node = node.children().apply(0)
        steps.append(node.nodeName())
    assert steps.count("SortMergeJoin") == steps.count("Exchange") == 2
