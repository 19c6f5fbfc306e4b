"""Flat files for a posting interface: one record a line, fields separated by tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickpath.functions.expressions import format_decimal_comma
from pickpath.jobs.order_jobs import PURCHASE_ORDER_PROPOSAL_SQL
from pickpath.operators.windows import global_rank
from pickpath.plans.postings import POSTING_RUN_SQL

TRANSFER_FIELDS = ("document_number", "movement_type", "document_header", "material", "plant", "from_loc", "to_loc",
                   "quantity", "item_text", "bin")
# The document's text stands both in the header and on the line.
ISSUE_FIELDS = ("issue_no", "header_text", "material", "quantity", "plant", "storage_loc", "header_text", "cost_center")
ORDER_FIELDS = ("order_number", "order_type", "material", "quantity", "unit", "delivery_date", "plant")


def record(df: DataFrame, fields: Sequence[str]) -> Column:
    """The fields of a row as one line: decimal commas, dates as dd.mm.yyyy, null as nothing."""
    def shown(name: str) -> Column:
        kind = df.schema[name].dataType
        text = (format_decimal_comma(name) if isinstance(kind, T.DecimalType)
                else F.date_format(name, "dd.MM.yyyy") if isinstance(kind, T.DateType) else F.col(name).cast("string"))
        return F.coalesce(F.translate(text, "\t\r\n", "   "), F.lit(""))

    return F.concat_ws("\t", *[shown(f) for f in fields])


def interface_lines(df: DataFrame, document_type: str, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """(document_type, line_no, record): the rows of ``df`` as numbered lines in ``order``, which tells all rows apart."""
    return global_rank(df, list(order), "_line", method="row_number").select(
        F.lit(document_type).alias("document_type"), F.col("_line").alias("line_no"), record(df, fields).alias("record"))


def checked_issue_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Goods-issue lines with their document's fields and ``refused``: why a line can't be posted, else null."""
    both = lines.join(documents.withColumn("_found", F.lit(True)), "issue_no", "left")
    return both.withColumn("refused", F.when(F.col("_found").isNull(), "no document")
                           .when(F.col("quantity").isNull(), "no quantity")
                           .when(F.col("cost_center").isNull(), "no cost center")).drop("_found")


def _record_sql(fields: Sequence[str]) -> str:
    shown = {
        "quantity": "replace(regexp_replace(regexp_replace(CAST(quantity AS VARCHAR), '0+$', ''), '[.]$', ''), '.', ',')",
        "delivery_date": "strftime(delivery_date, '%d.%m.%Y')"}
    return " || chr(9) || ".join(
        f"coalesce(regexp_replace(CAST({shown.get(f, f)} AS VARCHAR), '[\\t\\r\\n]', ' ', 'g'), '')" for f in fields)


# Reference SQL (DuckDB) of the three files.
POSTING_INTERFACE_SQL = f"""
SELECT 'transfer' AS document_type, run_order AS line_no, {_record_sql(TRANSFER_FIELDS)} AS record
FROM ({POSTING_RUN_SQL})
UNION ALL
SELECT 'goods_issue', row_number() OVER (ORDER BY issue_no, line_no), {_record_sql(ISSUE_FIELDS)}
FROM issue_lines JOIN issue_documents USING (issue_no) WHERE quantity IS NOT NULL AND cost_center IS NOT NULL
UNION ALL
SELECT 'purchase_order', row_number() OVER (ORDER BY order_number, line_in_order), {_record_sql(ORDER_FIELDS)}
FROM ({PURCHASE_ORDER_PROPOSAL_SQL})
"""
