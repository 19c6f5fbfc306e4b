"""Column-shaping operators: conforming a table to a layout, dropping empty
columns, and whole-row distinct over chosen columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, rename: Mapping[str, str] | None = None,
                    drop: Sequence[str] = (), constants: Mapping[str, object] | None = None,
                    order: Sequence[str] | None = None) -> DataFrame:
    """Bring a table into a target layout in one projection.

    ``rename`` maps a new name to the source column (or expression) it
    copies; a source may be copied under several names.  ``drop`` removes
    columns when present (absent names are ignored).  ``constants`` adds
    literal columns.  ``order`` selects the result columns in that order;
    without it the kept columns come first, then the renamed ones, then the
    constants.
    """
    rename = dict(rename or {})
    constants = dict(constants or {})
    exprs: dict[str, Column] = {}
    dropped = set(drop) | set(rename) | set(constants)
    for c in df.columns:
        if c not in dropped:
            exprs[c] = F.col(c)
    for new, source in rename.items():
        exprs[new] = (F.col(source) if isinstance(source, str) else source).alias(new)
    for name, value in constants.items():
        exprs[name] = F.lit(value).alias(name)
    names = list(order) if order is not None else list(exprs)
    missing = [n for n in names if n not in exprs]
    if missing:
        raise ValueError(f"columns not produced: {missing}")
    return df.select(*[exprs[n].alias(n) for n in names])


def empty_column_names(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Names of the columns that are null on every row.

    One aggregate with a count per column; the result is a single row, the
    only thing that reaches the driver.
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return []
    counts = df.agg(*[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if counts[f"_n{i}"] == 0]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ("sales_office",),
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the columns that are null throughout, except those in ``keep``.

    ``columns`` limits the candidates (default: every column).  The column
    set depends on the data, so this runs one aggregate before returning.
    """
    empty = [c for c in empty_column_names(df, columns) if c not in set(keep)]
    return df.drop(*empty)


def distinct_rows(df: DataFrame, columns: Sequence[str], mark_from: str = ".", mark_to: str = ",",
                  count_name: str = "n_rows") -> DataFrame:
    """Distinct rows of ``columns`` as text, with the decimal mark switched, and their count.

    Every chosen cell is cast to text and ``mark_from`` is replaced by
    ``mark_to``; the distinct rows each carry the total number of distinct
    rows.  The distinct is one shuffle with partial aggregation; the count
    is a scalar subquery over it.
    """
    cells = df.select(*[F.translate(F.col(c).cast("string"), mark_from, mark_to).alias(c)
                        for c in columns]).distinct()
    # A scalar subquery: computed once and handed to every task as a value, no join.
    total = cells.select(F.count(F.lit(1))).scalar()
    return cells.withColumn(count_name, total)


__all__ = ["conform_columns", "distinct_rows", "drop_empty_columns", "empty_column_names"]
