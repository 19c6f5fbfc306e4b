"""From raw due-list report lines to typed, flattened delivery lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.functions.expressions import (
    normalize_key,
    parse_grouped_decimal,
    parse_report_date,
)
from pickpath.operators.filters import (
    drop_blank_rows,
    drop_distant_stockouts,
    exclude_patterns,
    exclude_prefixes,
    exclude_values,
    is_inhouse_family,
)
from pickpath.operators.projections import conform_columns
from pickpath.operators.windows import flatten_header_detail
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import CLEAN_LINE_COLUMNS, REPORT_DATA_COLUMNS


def channel_of(source_file_col: str = "source_file"):
    """The channel named in a report file: the word after 'due_'."""
    return F.regexp_extract(F.col(source_file_col), r"due_([A-Za-z0-9]+)", 1)


def report_rows(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The headers and lines of the report, typed; blank rows and the caption line are dropped.

    Quantities and stock are parsed from '1.234,5', the goods-issue date from
    'd.m.yyyy'; text that does not parse becomes null and the line stays (see
    ``due_report_quarantine`` for the list of such cells).  A row with no
    material is a document header.  Its cells in the columns of a line mean
    nothing and become null, so no exclusion drops it.
    """
    rows = drop_blank_rows(report, REPORT_DATA_COLUMNS).where(F.col("line_no") != 1)
    cells = {
        "product_name": F.col("product_name"),
        "inhouse_family": is_inhouse_family(rules),
        "quantity": parse_grouped_decimal("quantity"),
        "stock": parse_grouped_decimal("stock"),
        "goods_issue_date": parse_report_date("goods_issue_date"),
    }
    return rows.withColumns({"material": normalize_key("material"), **{
        name: F.when(F.col("material").isNotNull(), cell) for name, cell in cells.items()}})


def fit_buckets(report: DataFrame, rules: Rules = DEFAULT_RULES) -> Rules:
    """``rules`` that cut the files of a stored report only if one of them is longer than a bucket.

    Parquet's statistics answer this for a report of short files, which is then read once instead of twice.
    """
    if rules.report_bucket_lines is None or not report.where(F.col("line_no") >= rules.report_bucket_lines).isEmpty():
        return rules
    return rules.with_(report_bucket_lines=None)


#: The header field behind each column that lines take from their document's header.
HEADER_SOURCES = {"document_number": "document_number", "recipient_number": "partner_or_position",
                  "recipient_name": "recipient_name", "author": "author", "sales_office": "sales_office"}


def lines_with_headers(rows: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = CLEAN_LINE_COLUMNS) -> DataFrame:
    """The lines of ``report_rows``, each with its document header's recipient, name, author, document and office, nulls included.

    Of these only the author and those in ``columns`` are taken along, so that no others are shuffled. ``columns`` may also
    name columns that ``rows`` have besides those of the report.
    """
    taken = {name: source for name, source in HEADER_SOURCES.items() if name == "author" or name in columns}
    flat = flatten_header_detail(rows, F.col("material").isNull(), list(taken.values()),
                                 bucket_lines=rules.report_bucket_lines)
    return conform_columns(
        flat.where(F.col("material").isNotNull()).withColumn("channel", channel_of()),
        rename={"doc_position": "partner_or_position"} | {name: f"hdr_{source}" for name, source in taken.items()},
        constants={"is_booking_req": rules.unapproved_flag},
        order=[c for c in dict.fromkeys((*CLEAN_LINE_COLUMNS, "inhouse_family", *columns)) if c in taken or c not in HEADER_SOURCES])


def typed_lines(report: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = CLEAN_LINE_COLUMNS,
                noted: Mapping[str, Column] | None = None) -> DataFrame:
    """Every delivery line of the report, typed, before any exclusion, or only ``columns`` of them.

    ``noted`` holds further columns, made from a line's own cells before lines are brought together with their headers, so
    that cells which only these need are not shuffled.
    """
    noted = dict(noted or {})
    rows = report_rows(report, rules).withColumns(noted)
    return lines_with_headers(rows, rules, [*columns, *noted]).select(*columns, *noted)


def clean_due_list(report: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = CLEAN_LINE_COLUMNS) -> DataFrame:
    """Typed delivery lines with site exclusions applied, or only ``columns`` of them.

    Besides ``CLEAN_LINE_COLUMNS`` there is ``inhouse_family`` (see ``is_inhouse_family``), for those who don't need the name.

    Exclusions by product name, author and material never drop a null value.
    Lines due after the day following ``as_of`` without stock are dropped.
    What a line's own cells exclude goes before lines are brought together
    with their headers, so it is not shuffled.
    """
    rows = report_rows(report, rules)
    rows = exclude_prefixes(rows, "product_name", rules.excluded_name_prefixes)
    rows = exclude_values(rows, "product_name", rules.excluded_names)
    rows = exclude_patterns(rows, "product_name", rules.excluded_name_patterns)
    rows = exclude_prefixes(rows, "material", rules.excluded_material_prefixes)
    rows = drop_distant_stockouts(rows, rules)
    return exclude_values(lines_with_headers(rows, rules, columns), "author", rules.excluded_authors).select(*columns)


# Reference SQL (DuckDB) of all typed lines of the view due_report, as the step ``typed``.
TYPED_LINES_SQL = r"""
WITH kept AS (
  SELECT *, material IS NULL AS is_header
  FROM due_report
  WHERE line_no <> 1
    AND NOT (partner_or_position IS NULL AND recipient_name IS NULL AND author IS NULL
         AND document_number IS NULL AND sales_office IS NULL AND material IS NULL
         AND quantity IS NULL AND quantity_2 IS NULL AND unit IS NULL AND stock IS NULL
         AND product_name IS NULL AND goods_issue_date IS NULL AND creation_date IS NULL
         AND weight IS NULL AND weight_unit IS NULL)
), filled AS (
  SELECT *, last_value(CASE WHEN is_header THEN {'p': partner_or_position, 'n': recipient_name,
             'a': author, 'd': document_number, 's': sales_office} END IGNORE NULLS)
           OVER (PARTITION BY source_file ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM kept
), typed AS (
  SELECT source_file, line_no,
         regexp_extract(source_file, 'due_([A-Za-z0-9]+)', 1) AS channel,
         h.d AS document_number, partner_or_position AS doc_position,
         trim(material) AS material, product_name,
         CASE WHEN regexp_full_match(replace(replace(trim(quantity), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(replace(replace(trim(quantity), '.', ''), ',', '.') AS DECIMAL(18,3)) END AS quantity,
         unit,
         CASE WHEN regexp_full_match(replace(replace(trim(stock), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(replace(replace(trim(stock), '.', ''), ',', '.') AS DECIMAL(18,3)) END AS stock,
         CASE WHEN regexp_full_match(trim(goods_issue_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(trim(goods_issue_date), '%d.%m.%Y') AS DATE) END AS goods_issue_date,
         h.p AS recipient_number, h.n AS recipient_name, h.a AS author, h.s AS sales_office,
         'n' AS is_booking_req
  FROM filled WHERE NOT is_header
)
"""

# Reference SQL (DuckDB) of the cleaned due list.
CLEAN_DUE_LIST_SQL = TYPED_LINES_SQL + r"""
SELECT * FROM typed
WHERE NOT coalesce(
        starts_with(product_name, 'ZRV') OR starts_with(product_name, 'ZAR')
        OR starts_with(product_name, 'EFL') OR starts_with(product_name, 'ED_')
        OR starts_with(product_name, 'POS') OR starts_with(product_name, 'SET')
        OR starts_with(product_name, 'PALETTE') OR starts_with(product_name, 'AAS')
        OR starts_with(product_name, 'Ständer') OR starts_with(product_name, 'Behang Screen')
        OR starts_with(product_name, 'Koszty transportu') OR starts_with(product_name, 'ZESTAW.DOSZCZ')
        OR product_name = 'Artikel'
        OR regexp_matches(product_name, '(?i)(Ausstellarm.*kpl|Eckumlenkung.*kpl|Gasfeder.*kpl|FSU.*kpl|FSO.*kpl|Kapot.*kpl)'),
        false)
  AND NOT coalesce(author IN ('AUTOJOB', 'BATCHRUN'), false)
  AND NOT coalesce(starts_with(material, '99'), false)
  AND NOT coalesce(goods_issue_date > DATE '2025-07-01' AND stock = 0, false)
"""


def with_clean_lines(body: str) -> str:
    """Reference SQL that can use the cleaned due list as the view ``clean``."""
    return "WITH clean AS (" + CLEAN_DUE_LIST_SQL + ")\n" + body
