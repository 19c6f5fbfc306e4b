"""Column expressions: parsing, formatting and key handling of report values."""

from pickpath.functions.expressions import (
    coerce_number,
    document_from_header,
    extract_document_number,
    format_decimal_comma,
    normalize_key,
    parse_grouped_decimal,
    parse_plain_decimal,
    parse_report_date,
    posting_text,
    split_reservation_key,
)

__all__ = [
    "coerce_number", "document_from_header", "extract_document_number",
    "format_decimal_comma", "normalize_key", "parse_grouped_decimal",
    "parse_plain_decimal", "parse_report_date", "posting_text",
    "split_reservation_key",
]
