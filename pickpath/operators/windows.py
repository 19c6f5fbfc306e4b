"""Order-dependent operators that stay parallel when one group is huge.

Report files, documents and worklists are ordered; a plain window over a file
or a document would put the whole group into one task.  These operators
split the order into bounded pieces and carry what they need across pieces
through small summary tables instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(int(value), 1)
    except ValueError:
        return 200


def global_rank(df: DataFrame, order: Sequence, name: str = "rank",
                ties: Sequence = (), method: str = "rank",
                keys: Sequence[str] | None = None) -> DataFrame:
    """Add a 1-based rank over the whole table without a single-task window.

    Rows are range-partitioned on ``order`` (equal keys share a partition)
    and sorted inside each partition; each row's partition and position in
    it are recorded as columns while the sorted partitions are written once
    as Parquet to the shared checkpoint folder.  A row's number is its
    position plus the row counts of all earlier partitions; the offsets
    table has one row per partition, so its broadcast is bounded by the
    partition count.  Because partition and position are stored data, a
    lost executor or a re-read cannot change them.  ``method`` is ``"rank"``
    (ties share the number of their first row) or ``"row_number"`` (ties
    broken by ``ties``, then arbitrarily).  For ``"rank"`` with sort orders
    given as columns, ``keys`` names the columns whose equality makes a tie.
    """
    from pickpath.session import materialize

    order_cols = _cols(order)
    sort_cols = [*order_cols, *_cols(ties)]
    # Columns of no type cannot be stored; they are null, so they are re-added after.
    void = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NullType)]
    part = F.spark_partition_id()
    sorted_parts = (df.drop(*void)
                      .repartitionByRange(_shuffle_partitions(df), *order_cols)
                      .sortWithinPartitions(*sort_cols)
                      .withColumn("_part", part)
                      .withColumn("_pos", F.monotonically_increasing_id()
                                  - F.shiftleft(part.cast("long"), 33)))
    if method == "rank":
        tie_keys = list(keys) if keys is not None else [o for o in order if isinstance(o, str)]
        if len(tie_keys) != len(order):
            raise ValueError("rank over column expressions needs the tie keys by name")
        # Equal keys sit in one partition already, so this shuffles nothing.
        sorted_parts = sorted_parts.withColumn("_pos", F.min("_pos").over(Window.partitionBy(*tie_keys)))
    positioned = materialize(sorted_parts, "rank")
    for c in void:
        positioned = positioned.withColumn(c, F.lit(None))
    positioned = positioned.select(*df.columns, "_part", "_pos")
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = (positioned.join(F.broadcast(offsets), "_part")
                     .withColumn(name, (F.col("_pos") + F.col("_offset") + 1).cast("long")))
    return out.drop("_part", "_pos", "_offset")


def rank_subsets(df: DataFrame, order: Sequence, keys: Sequence[str], subsets: Mapping[str, Column]) -> DataFrame:
    """Rank the rows of several overlapping subsets of a table in one pass.

    ``subsets`` maps new columns to the conditions of the subsets.  Each column holds the row's 1-based rank in ``order``
    among the rows of its subset, and null outside it; rows with equal ``keys``, the columns of ``order``, share a rank.
    As in ``global_rank``, rows are range-partitioned, sorted and written once; here each partition counts the rows of
    every subset before a row, and the counts of earlier partitions are added afterwards.
    """
    from pickpath.session import materialize

    inside, before = [f"_in_{n}" for n in subsets], [f"_before_{n}" for n in subsets]
    part = F.spark_partition_id()
    sorted_parts = (df.withColumns({i: F.coalesce(c, F.lit(False)).cast("long") for i, c in zip(inside, subsets.values())})
                      .repartitionByRange(_shuffle_partitions(df), *order).sortWithinPartitions(*order)
                      .withColumn("_part", part)
                      .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
                      .withColumn("_first", F.min("_pos").over(Window.partitionBy(*keys)))
                      .sortWithinPartitions("_pos"))
    schema = T.StructType([*sorted_parts.schema, *[T.StructField(b, T.LongType()) for b in before]])

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        # Rows of each subset so far, and those before the equal rows that the last batch ended with.
        total = open_ties = np.zeros(len(inside), "int64")
        for batch in batches:
            if not batch.num_rows:
                continue
            members = np.column_stack([batch.column(i).to_numpy() for i in inside])
            earlier = total + np.cumsum(members, axis=0) - members
            first = batch.column("_first").to_numpy() - batch.column("_pos")[0].as_py()
            counts = np.where(first[:, None] < 0, open_ties, earlier[np.maximum(first, 0)])
            total, open_ties = total + members.sum(axis=0), counts[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in counts.T]], names=[*batch.schema.names, *before])

    counted = materialize(sorted_parts.mapInArrow(count, schema), "rank")
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("_part").agg(*[F.sum(i).alias(i) for i in inside]).select(
        "_part", *[F.coalesce(F.sum(i).over(upto), F.lit(0)).alias(f"_offset{i}") for i in inside])
    return counted.join(F.broadcast(offsets), "_part").select(*df.columns, *[
        F.when(F.col(i) == 1, F.col(b) + F.col(f"_offset{i}") + 1).alias(n) for n, i, b in zip(subsets, inside, before)])


def number_within(df: DataFrame, group: Sequence[str], order: Sequence,
                  name: str, count_name: str | None = None,
                  ties: Sequence = ()) -> DataFrame:
    """Number the rows of each group 1..n in ``order``; a hot group stays split.

    The numbering is a global row number over ``group + order`` minus the
    number of the group's first row, which a partial aggregate finds.  With
    ``count_name`` the group size is added as well.  Group keys match null
    to null.
    """
    ranked = global_rank(df, [*group, *order], "_g", ties=ties, method="row_number")
    firsts = ranked.groupBy(*group).agg(
        F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("_n"))
    firsts = firsts.select(*[F.col(g).alias(f"_k_{g}") for g in group], "_g0", "_n")
    cond = [ranked[g].eqNullSafe(firsts[f"_k_{g}"]) for g in group]
    out = ranked.join(firsts, cond, "inner").withColumn(
        name, (F.col("_g") - F.col("_g0") + 1).cast("long"))
    if count_name:
        out = out.withColumn(count_name, F.col("_n").cast("long"))
    return out.drop("_g", "_g0", "_n", *[f"_k_{g}" for g in group])


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: Mapping[str, str] | None = None,
            lasts: Mapping[str, str] | None = None) -> DataFrame:
    """Running sums and latest values within each group, up to and including each row; a hot group stays split.

    ``sums`` and ``lasts`` map new columns to the columns they run over; a latest value skips nulls. ``order`` names columns
    that tell the rows of a group apart. Rows are range-partitioned by group and order and written once with their
    partition. The functions run within a partition, and a summary with one row for each group and partition carries on
    what came before.
    """
    from pickpath.session import materialize

    sums, lasts = dict(sums or {}), dict(lasts or {})
    split = materialize(df.repartitionByRange(_shuffle_partitions(df), *group, *order)
                          .withColumn("_part", F.spark_partition_id()), "running")
    upto = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*[f"_k_{g}" for g in group]).orderBy("_k_part").rowsBetween(Window.unboundedPreceding, -1)
    summary = split.groupBy(*[F.col(g).alias(f"_k_{g}") for g in group], F.col("_part").alias("_k_part")).agg(
        *[F.sum(c).alias(f"_b_{n}") for n, c in sums.items()],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_b_{n}") for n, c in lasts.items()])
    summary = summary.withColumns({f"_b_{n}": F.sum(f"_b_{n}").over(earlier) for n in sums}
                                  | {f"_b_{n}": F.last(f"_b_{n}", ignorenulls=True).over(earlier) for n in lasts})
    rows = split.withColumns({n: F.sum(c).over(upto) for n, c in sums.items()}
                             | {n: F.last(c, ignorenulls=True).over(upto) for n, c in lasts.items()})
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in group] + [F.col("_part") == F.col("_k_part")]
    out = rows.join(summary, same).withColumns(
        {n: F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_b_{n}"), F.lit(0)) for n in sums}
        | {n: F.coalesce(F.col(n), F.col(f"_b_{n}")) for n in lasts})
    return out.select(*df.columns, *sums, *lasts)


def flatten_header_detail(report: DataFrame, is_header: Column, carry: Sequence[str],
                          file_col: str = "source_file", order_col: str = "line_no",
                          bucket_lines: int | None = 1 << 20,
                          prefix: str = "hdr_") -> DataFrame:
    """Give every row the fields of the nearest header row at or above it.

    A header's fields travel as one struct, so a null header field overwrites
    the value of the previous header.  Each file is cut into buckets of
    ``bucket_lines`` consecutive lines: the fill runs inside a bucket, and the
    last header of all earlier buckets comes from a summary with one row per
    bucket, joined back on (file, bucket) so the line rows keep the
    partitioning of the fill.  That summary reads the report a second time;
    with ``bucket_lines`` None, for reports of short files only, files stay
    whole and there is none.  The result has one ``<prefix><field>`` column
    per carried field, null for rows above the file's first header.
    """
    header = F.struct(*[F.col(c).alias(c) for c in carry])
    if bucket_lines is None:
        upto_row = Window.partitionBy(file_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        filled = F.last(F.when(F.coalesce(is_header, F.lit(False)), header), ignorenulls=True).over(upto_row)
        whole = report.withColumn("_filled", filled)
        return whole.withColumns({prefix + c: F.col("_filled")[c] for c in carry}).drop("_filled")
    rows = (report.withColumn("_is_header", F.coalesce(is_header, F.lit(False)))
                  .withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_lines)))
                  .withColumn("_hdr", F.when(F.col("_is_header"), header)))
    upto_row = (Window.partitionBy(file_col, "_bucket").orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_inside", F.last("_hdr", ignorenulls=True).over(upto_row))
    per_bucket = rows.groupBy(file_col, "_bucket").agg(
        F.max_by("_hdr", F.when(F.col("_is_header"), F.col(order_col))).alias("_last"))
    earlier = (Window.partitionBy(file_col).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(
        F.col(file_col).alias("_cf"), F.col("_bucket").alias("_cb"),
        F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    joined = rows.join(carried, (rows[file_col] == carried["_cf"])
                       & (rows["_bucket"] == carried["_cb"]), "left")
    out = joined.withColumn("_filled", F.coalesce(F.col("_inside"), F.col("_before")))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_filled")[c])
    return out.drop("_is_header", "_bucket", "_hdr", "_inside", "_cf", "_cb",
                    "_before", "_filled")


def fill_down(lines: DataFrame, by: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Fill null cells of ``columns`` with the value of each group's first line.

    The first line is the one with the smallest ``order``; its values come
    from a partial aggregate, so a large group is not held by one task.
    """
    firsts = lines.groupBy(*by).agg(*[
        F.min_by(F.col(c), F.col(order)).alias(f"_first_{c}") for c in columns])
    firsts = firsts.select(*[F.col(b).alias(f"_k_{b}") for b in by],
                           *[f"_first_{c}" for c in columns])
    cond = [lines[b].eqNullSafe(firsts[f"_k_{b}"]) for b in by]
    out = lines.join(firsts, cond, "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_first_{c}")))
    return out.drop(*[f"_first_{c}" for c in columns], *[f"_k_{b}" for b in by])


def assign_chunks(df: DataFrame, size: int, order: Sequence, ties: Sequence = (),
                  position: str = "position", chunk: str = "chunk") -> DataFrame:
    """Consecutive chunks of ``size`` rows in ``order``; the last may be short."""
    ranked = global_rank(df, order, position, ties=ties, method="row_number")
    return ranked.withColumn(chunk, F.floor((F.col(position) - 1) / F.lit(size)).cast("long"))
