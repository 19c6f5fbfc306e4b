"""Row filters.  Every exclusion keeps rows whose predicate is null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.functions.expressions import null_safe_not, starts_with_any
from pickpath.rules import DEFAULT_RULES, Rules


def drop_blank_rows(df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose ``columns`` are all null, and rows missing a required column."""
    any_value = F.lit(False)
    for c in columns:
        any_value = any_value | F.col(c).isNotNull()
    out = df.where(any_value)
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def exclude_prefixes(df: DataFrame, col: str, prefixes: Sequence[str]) -> DataFrame:
    """Drop rows whose text starts with one of the literal prefixes."""
    if not prefixes:
        return df
    return df.where(null_safe_not(starts_with_any(col, prefixes)))


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows equal to one of ``values``; nulls stay."""
    if not values:
        return df
    return df.where(null_safe_not(F.col(col).isin(list(values))))


def exclude_patterns(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Drop rows matching any unanchored, case-insensitive pattern; nulls stay."""
    if not patterns:
        return df
    return df.where(null_safe_not(matches_any(col, patterns)))


def matches_any(col: str, patterns: Sequence[str]) -> Column:
    """True when one of the unanchored patterns occurs in the text, in any case."""
    if not patterns:
        return F.lit(False)
    return F.col(col).rlike("(?iu)(" + "|".join(f"(?:{p})" for p in patterns) + ")")


def is_distant_stockout(rules: Rules = DEFAULT_RULES) -> Column:
    """True for lines due after the day following ``as_of`` that have no stock."""
    return (F.col("goods_issue_date") > F.lit(rules.stockout_cutoff)) & (F.col("stock") == 0)


def drop_distant_stockouts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop lines due after the day following ``as_of`` that have no stock."""
    return df.where(null_safe_not(is_distant_stockout(rules)))


def is_inhouse_family(rules: Rules = DEFAULT_RULES) -> Column:
    """True for products of the families that are built at the line when made in-house."""
    return starts_with_any("product_name", rules.inhouse_family_prefixes)


def drop_inhouse_families(df: DataFrame, rules: Rules = DEFAULT_RULES, family: Column | None = None) -> DataFrame:
    """Drop in-house lines of the families that are built at the line, not staged.

    ``family`` may hold what ``is_inhouse_family`` gave at an earlier step.
    """
    pred = (F.col("procurement_type") == rules.inhouse_type) & (is_inhouse_family(rules) if family is None else family)
    return df.where(null_safe_not(pred))


def is_fully_staged() -> Column:
    """True for lines whose whole, non-zero stock already sits at the staging location."""
    return (F.col("stock") != 0) & (F.col("stock") == F.col("loc_0004"))


def drop_fully_staged(df: DataFrame) -> DataFrame:
    """Drop lines whose whole, non-zero stock already sits at the staging location."""
    return df.where(null_safe_not(is_fully_staged()))


def drop_inhouse_stockouts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop in-house lines with no stock; production will supply them."""
    pred = (F.col("stock") == 0) & (F.col("procurement_type") == rules.inhouse_type)
    return df.where(null_safe_not(pred))


def approved_flag_is(col: str, flag: str) -> Column:
    """True only for the exact flag text; 'T', ' t' or 'tak' do not count."""
    return F.coalesce(F.col(col) == F.lit(flag), F.lit(False))


def filter_by_status(orders: DataFrame, status: str, exclude: bool = False,
                     col: str = "statuses") -> DataFrame:
    """Keep orders carrying ``status``, or with ``exclude`` those that do not.

    A null or empty status list carries nothing.
    """
    has = F.coalesce(F.array_contains(F.col(col), F.lit(status)), F.lit(False))
    return orders.where(~has if exclude else has)


def route_by_rules(df: DataFrame, factors: Sequence[str],
                   rules: Mapping[str, Callable[[Column], Column]],
                   decide: Callable[[Mapping[str, Column]], Column],
                   label: str = "decision") -> DataFrame:
    """Label rows 'selected' or 'skipped' by per-column rules.

    Rows with a null or blank required factor are discarded first.  Each rule
    maps its column to a boolean column; ``decide`` combines the named rule
    results into the final boolean.  The rule results are kept as
    ``rule_<column>`` columns.
    """
    out = df
    for f in factors:
        out = out.where(F.col(f).isNotNull() & (F.trim(F.col(f).cast("string")) != ""))
    results = {}
    for column, rule in rules.items():
        name = f"rule_{column}"
        out = out.withColumn(name, F.coalesce(rule(F.col(column)), F.lit(False)))
        results[column] = F.col(name)
    chosen = F.coalesce(decide(results), F.lit(False))
    return out.withColumn(label, F.when(chosen, "selected").otherwise("skipped"))
