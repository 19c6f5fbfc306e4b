"""Declared schemas and column orders of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 3)

# The fifteen data columns of a due-list report line, in file order.
REPORT_DATA_COLUMNS = (
    "partner_or_position", "recipient_name", "author", "document_number",
    "sales_office", "material", "quantity", "quantity_2", "unit", "stock",
    "product_name", "goods_issue_date", "creation_date", "weight", "weight_unit",
)

REPORT_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False),
     T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in REPORT_DATA_COLUMNS])

CLEAN_LINE_COLUMNS = (
    "source_file", "line_no", "channel", "document_number", "doc_position",
    "material", "product_name", "quantity", "unit", "stock", "goods_issue_date",
    "recipient_number", "recipient_name", "author", "sales_office", "is_booking_req",
)

# Location stock columns in worklist order.
WORKLIST_LOC_COLUMNS = ("loc_0007", "loc_0003", "loc_0005", "loc_0750",
                        "loc_0021", "loc_0024", "loc_0010")

# The reviewable worklist: its 26 columns in the order the workbook shows them.
WORKLIST_COLUMNS = (
    "material", "product_name", "quantity", "unit", "stock", "loc_0004",
    "goods_issue_date", "doc_position", "header", "header_suffix", "source_loc",
    "is_booking_req", "author", "procurement_type", "loc_0007", "loc_0003",
    "loc_0005", "loc_0750", "loc_0021", "loc_0024", "loc_0010", "sales_office",
    "recipient_number", "mrp_controller", "recipient_name", "document_number",
)

# A worklist as a table: its identity, the 26 worklist columns and the rank.
WORKLIST_TABLE_COLUMNS = (
    "channel", "source_file", "line_no", "document_number", "doc_position",
    "material", "product_name", "quantity", "unit", "stock", "loc_0004",
    "goods_issue_date", "header", "header_suffix", "source_loc",
    "is_booking_req", "author", "procurement_type", "loc_0007", "loc_0003",
    "loc_0005", "loc_0750", "loc_0021", "loc_0024", "loc_0010",
    "sales_office", "recipient_number", "mrp_controller", "recipient_name", "rank",
)

# What postings and documents need of a worklist.
REVIEWED_COLUMNS = (
    "channel", "source_file", "line_no", "document_number", "doc_position", "material", "quantity", "source_loc",
    "header", "header_suffix", "recipient_number", "rank",
)

POSTING_COLUMNS = (
    "channel", "leg", "document_number", "doc_position", "line_in_document",
    "material", "quantity", "plant", "movement_type", "from_loc", "to_loc",
    "document_header", "item_text", "bin", "bin_fallback", "run_order",
)

MOVEMENT_COLUMNS = ("material", "plant", "storage_loc", "movement_type", "quantity",
                    "header_text", "material_name", "posting_date", "entered_at")

MOVEMENT_SCHEMA = T.StructType([
    T.StructField("material", T.StringType()),
    T.StructField("plant", T.StringType()),
    T.StructField("storage_loc", T.StringType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("quantity", QTY),
    T.StructField("header_text", T.StringType()),
    T.StructField("material_name", T.StringType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

RECEIPT_SCHEMA = T.StructType([
    T.StructField("receipt_no", T.LongType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("storage_loc", T.StringType()),
    T.StructField("material_document", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()),
])

APPROVAL_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("document_number", T.StringType()),
    T.StructField("doc_position", T.StringType()),
    T.StructField("is_booking_req", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
])
