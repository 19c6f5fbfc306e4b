"""Updates of target tables: by position and by key, with an outcome per change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.operators.windows import number_within


def update_by_position(target: DataFrame, values: DataFrame, by: Sequence[str],
                       target_order: Sequence[str], value_order: Sequence[str],
                       columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of the i-th target row of each group with the i-th new value.

    Rows beyond the number of new values keep their values; surplus values
    are ignored.  Both sides are numbered per group without a single-task
    window.
    """
    t = number_within(target, list(by), list(target_order), "_i")
    v = number_within(values, list(by), list(value_order), "_i").select(
        *[F.col(b).alias(f"_v_{b}") for b in by], F.col("_i").alias("_v_i"),
        *[F.col(c).alias(f"_new_{c}") for c in columns])
    cond = [t[b].eqNullSafe(v[f"_v_{b}"]) for b in by] + [t["_i"] == v["_v_i"]]
    out = t.join(v, cond, "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_v_i").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.drop("_v_i", *[f"_v_{b}" for b in by], *[f"_new_{c}" for c in columns]).withColumnRenamed(
        "_i", "position")


def update_by_key(target: DataFrame, changes: DataFrame, on: str, column: str,
                  new_col: str = "new_value", order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Apply one new value per key and report each change's outcome.

    Of several changes of a key the one with the highest values in ``order`` applies, then the one with
    the greatest new value; the others are not reported.

    Returns the updated target and a report with ``old`` and ``new`` values
    and ``outcome``: 'changed', 'unchanged' when the value already equals the
    new one, or 'rejected' when no target row has the key.
    """
    last = F.max(F.struct(*order, F.col(new_col).alias("_c_new")))["_c_new"]
    c = changes.groupBy(F.col(on).alias("_c_key")).agg(last.alias("_c_new"))
    joined = target.join(c, target[on] == c["_c_key"], "left")
    updated = joined.withColumn(column, F.when(F.col("_c_key").isNotNull(), F.col("_c_new"))
                                .otherwise(F.col(column))).drop("_c_key", "_c_new")
    t = target.select(F.col(on).alias("_t_key"), F.col(column).alias("_old"))
    report = c.join(t, c["_c_key"] == t["_t_key"], "left")
    outcome = (F.when(F.col("_t_key").isNull(), "rejected")
                .when(F.col("_old").eqNullSafe(F.col("_c_new")), "unchanged")
                .otherwise("changed"))
    report = report.select(F.col("_c_key").alias(on), F.col("_old").alias("old_value"),
                           F.col("_c_new").alias("new_value"), outcome.alias("outcome"))
    return updated, report
