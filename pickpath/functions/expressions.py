"""Native column expressions for the text forms ERP reports use.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickpath.schemas import QTY

# A decimal number with '.' as the only mark, optionally led by a minus.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# A report date: one or two digit day and month, four digit year.
REPORT_DATE_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
# A document number: ten digits touching no other digit or letter.
DOCUMENT_NUMBER_PATTERN = r"(?<![0-9A-Za-z])[0-9]{10}(?![0-9A-Za-z])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_or_null(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(QTY))


def parse_grouped_decimal(c) -> Column:
    """'1.234,5' to 1234.5: dots group thousands, the comma is the decimal mark.

    Trimmed first; anything that is not then a plain decimal is null, so
    '5-' and '' are null and '2.5' reads as 25.
    """
    text = F.translate(F.trim(_col(c)), ".", "")
    return _decimal_or_null(F.translate(text, ",", "."))


def parse_plain_decimal(c) -> Column:
    """Either mark is the decimal mark: '2,5' and '2.5' are 2.5; '1.234,5' is null."""
    return _decimal_or_null(F.translate(F.trim(_col(c)), ",", "."))


def coerce_number(c, whole: bool = False) -> Column:
    """A decimal with '.' as the mark, bad input null.

    With ``whole`` the result is a count: truncated toward zero, and 0 when
    the text is not a number ('3.9' 3, '-3.9' -3, '1,5' 0, null 0).
    """
    text = F.trim(_col(c).cast("string"))
    value = _decimal_or_null(text)
    if not whole:
        return value
    return F.coalesce(value.cast("long"), F.lit(0).cast("long"))


def normalize_key(c) -> Column:
    """An identifier as trimmed text; leading zeros are kept."""
    return F.trim(_col(c).cast("string"))


def parse_report_date(c) -> Column:
    """'dd.mm.yyyy' (unpadded day and month allowed) to a date; impossible dates are null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(REPORT_DATE_TEXT), F.try_to_date(text, "d.M.yyyy"))


def split_reservation_key(c, part: int) -> Column:
    """Part of a 'document/position' key: 0 the document as written, 1 the trimmed position."""
    pieces = F.split(_col(c), "/")
    value = F.get(pieces, part)
    return F.trim(value) if part > 0 else value


def reservation_document(c) -> Column:
    """The trimmed document before the first '/' of a reservation key."""
    return F.trim(F.substring_index(_col(c), "/", 1))


def document_from_header(c) -> Column:
    """The text before the first space of a posting header: the sales document."""
    return F.substring_index(_col(c), " ", 1)


def posting_text(header, suffix) -> Column:
    """Header, a space and the suffix; an empty suffix leaves the trailing space."""
    return F.concat(_col(header), F.lit(" "), F.coalesce(_col(suffix), F.lit("")))


def format_decimal_comma(c) -> Column:
    """A number as text with a decimal comma and no trailing zeros: 5 and 2,5."""
    text = _col(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.translate(trimmed, ".", ",")


def extract_document_number(c) -> Column:
    """The first standalone 10-digit number in a message, or null."""
    found = F.regexp_extract(_col(c), DOCUMENT_NUMBER_PATTERN, 0)
    return F.when(found != "", found)


def null_safe_not(predicate: Column) -> Column:
    """Negate a filter so that rows whose predicate is null are kept."""
    return ~F.coalesce(predicate, F.lit(False))


def starts_with_any(c, prefixes) -> Column:
    """True when the text starts with one of the literal prefixes (case-sensitive)."""
    col = _col(c)
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | col.startswith(prefix)
    return cond
