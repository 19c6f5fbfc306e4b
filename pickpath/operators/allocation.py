"""Choosing where stock comes from: location priority, bins and depletion."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickpath.operators.documents import channel_order
from pickpath.operators.windows import number_within
from pickpath.rules import DEFAULT_RULES
from pickpath.session import materialize


def choose_source_location(df: DataFrame, priority: Sequence[str] = DEFAULT_RULES.source_priority,
                           quantity: str = "quantity", name: str = "source_loc") -> DataFrame:
    """The first location in ``priority`` whose stock covers the whole line, else null.

    Lines are not split and stock is not depleted, so several lines may claim
    the same units (see ``double_claimed_stock`` and ``depleting_allocation``).
    """
    choice = F.lit(None).cast("string")
    for loc in reversed(priority):
        choice = F.when(F.col(f"loc_{loc}") >= F.col(quantity), F.lit(loc)).otherwise(choice)
    return df.withColumn(name, choice)


def bin_intervals(bins: DataFrame, location: str) -> DataFrame:
    """Per material, the quantity ranges each bin answers in a first-fit search.

    Scanning bins by rank, a bin can be the first to cover a quantity only if
    it holds more than every bin before it.  Those record bins split the
    quantities into half-open ranges ``(lo, hi]``; a last range above the
    largest bin falls back to the first bin.  Each material has at most
    (bins + 1) ranges, so a line meets exactly one range in an equi-join on
    material plus a range test, without pairing lines with every bin.
    """
    b = (bins.where(F.col("storage_loc") == location)
             .select("material", "bin", "bin_rank", "available").distinct())
    by_rank = Window.partitionBy("material").orderBy("bin_rank", "bin")
    b = b.withColumn("_prev_max", F.max("available").over(
        by_rank.rowsBetween(Window.unboundedPreceding, -1)))
    records = b.where(F.col("_prev_max").isNull() | (F.col("available") > F.col("_prev_max")))
    records = records.select(
        "material", "bin",
        F.col("_prev_max").alias("lo"), F.col("available").alias("hi"),
        F.lit(False).alias("fallback"))
    first = b.groupBy("material").agg(
        F.min_by("bin", F.struct("bin_rank", "bin")).alias("bin"),
        F.max("available").alias("lo"))
    fallback = first.select("material", "bin", "lo", F.lit(None).cast(b.schema["available"].dataType).alias("hi"),
                            F.lit(True).alias("fallback"))
    return records.unionByName(fallback)


def first_fit_bins(lines: DataFrame, bins: DataFrame, location: str = DEFAULT_RULES.bin_managed_location,
                   quantity: str = "quantity", applies=None,
                   bin_name: str = "bin", flag_name: str = "bin_fallback") -> DataFrame:
    """Pick the first bin by rank whose stock covers the line, else the first bin, flagged.

    Only rows where ``applies`` holds (default: all) get a bin; no bins for the
    material gives null bin and null flag.  Bins are not depleted; each line
    is decided on its own.
    """
    ranges = bin_intervals(bins, location).select(
        F.col("material").alias("_b_material"), F.col("bin").alias("_b_bin"),
        F.col("lo").alias("_b_lo"), F.col("hi").alias("_b_hi"), F.col("fallback").alias("_b_fb"))
    q = lines[quantity]
    in_range = ((ranges["_b_lo"].isNull() | (q > ranges["_b_lo"]))
                & (ranges["_b_hi"].isNull() | (q <= ranges["_b_hi"])))
    fallback_for_null = q.isNull() & ranges["_b_fb"]
    cond = (lines["material"] == ranges["_b_material"]) & (
        (q.isNotNull() & in_range) | fallback_for_null)
    if applies is not None:
        cond = cond & applies
    out = lines.join(ranges, cond, "left")
    return (out.withColumn(bin_name, F.col("_b_bin"))
               .withColumn(flag_name, F.col("_b_fb"))
               .drop("_b_material", "_b_bin", "_b_lo", "_b_hi", "_b_fb"))


#: Lines of a material that one task scans, and lines to a chunk when a larger material is allocated in rounds.
SCAN_LINES = 1_000_000
CHUNK_LINES = 100_000
DEPLETION_FIELDS = T.StructType([
    T.StructField("allocated_loc", T.StringType()),
    T.StructField("remaining_after", T.DecimalType(18, 3)),
])


def scan_in_order(rows: DataFrame, group: Sequence[str], order: Sequence[str], stocks: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Allocate the lines of each group one after the other; the running stock is the only state.

    ``stocks`` maps locations, best first, to the columns that hold what a group starts with there (null as 0).
    """
    columns = list(dict.fromkeys([*keep, *group, *order, "quantity", *stocks.values()]))
    prepared = rows.select(*columns).repartition(*group).sortWithinPartitions(*group, *order)
    out_schema = T.StructType([prepared.schema[c] for c in keep] + list(DEPLETION_FIELDS))
    group, keep_list, prio, stock_cols = list(group), list(keep), list(stocks), list(stocks.values())

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        current, remaining = object(), None
        rest_type = pa.decimal128(18, 3)
        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in group])
            quantities = batch.column("quantity").to_pylist()
            held = [batch.column(c).to_pylist() for c in stock_cols]
            locs, rests = [], []
            for i, (key, qty) in enumerate(zip(keys, quantities)):
                if key != current:
                    current = key
                    remaining = [s[i] if s[i] is not None else 0 for s in held]
                chosen, rest = None, None
                if qty is not None:
                    for k, loc in enumerate(prio):
                        if remaining[k] >= qty:
                            remaining[k] = remaining[k] - qty
                            chosen, rest = loc, remaining[k]
                            break
                locs.append(chosen)
                rests.append(rest)
            arrays = [batch.column(c) for c in keep_list]
            arrays += [pa.array(locs, pa.string()), pa.array(rests, rest_type)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep_list, "allocated_loc", "remaining_after"])

    return prepared.mapInArrow(scan, out_schema)


def allocate_in_rounds(lines: DataFrame, priority: Sequence[str]) -> DataFrame:
    """The served ones of ``lines`` (material, place, quantity, loc_*), as (material, place, allocated_loc, remaining_after).

    ``place`` is a line's number within its material; quantities are 0 or more. The result is that of a scan in order, but no
    task holds a whole material. One location is settled after the other, as lines that it can't serve go on to the next in order.

    Lines are cut into chunks, which are scanned side by side once it is known what each of them starts with. While the lines
    that fit what is left add up to no more than that, all of them are served, so sums of chunks tell the next starts. The first
    chunk that asks for more is scanned to see what it leaves, and the next round goes on from there. That is less than any line
    it refused, so few later lines fit and there are few rounds; there are never more than chunks.
    """
    waiting = materialize(lines.select("material", "place", "quantity", F.floor(F.col("place") / CHUNK_LINES).alias("chunk")), "open-lines")
    stock = materialize(lines.groupBy("material").agg(*[F.max(f"loc_{loc}").alias(f"loc_{loc}") for loc in priority]), "location-stock")
    earlier = Window.partitionBy("material").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    served = []
    for loc in priority:
        starts = []
        left = stock.select("material", F.coalesce(f"loc_{loc}", F.lit(0)).alias("left"), F.lit(0).alias("first"))
        while not left.isEmpty():
            # Few materials have that many lines, so these tables are small.
            fitting = waiting.join(F.broadcast(left), "material").where("chunk >= first and quantity <= left")
            chunks = fitting.groupBy("material", "left", "chunk").agg(F.sum("quantity").alias("total")).withColumn(
                "start", F.col("left") - F.coalesce(F.sum("total").over(earlier), F.lit(0)))
            starts.append(materialize(chunks.where("start >= 0").select(
                "material", "chunk", F.col("start").cast("decimal(18,3)").alias("start"), (F.col("total") > F.col("start")).alias("short")), "chunk-starts"))
            short = waiting.join(F.broadcast(starts[-1].where("short")), ["material", "chunk"]).where("quantity <= start")
            left = materialize(scan_in_order(short, ["material", "chunk"], ["place"], {loc: "start"}, ["material", "chunk"])
                               .groupBy("material", (F.col("chunk") + 1).alias("first")).agg(F.min("remaining_after").alias("left")), "left")
        # Nothing fits in a chunk without a start.
        known = waiting.join(F.broadcast(reduce(DataFrame.unionByName, starts)), ["material", "chunk"], "left").withColumn(
            "start", F.coalesce("start", F.lit(-1)))
        scanned = materialize(scan_in_order(known, ["material", "chunk"], ["place"], {loc: "start"}, waiting.columns), "scanned-lines")
        served.append(scanned.where("allocated_loc is not null").select("material", "place", "allocated_loc", "remaining_after"))
        waiting = scanned.where("allocated_loc is null").select(*waiting.columns)
    return reduce(DataFrame.unionByName, served)


def depleting_allocation(lines: DataFrame, priority: Sequence[str] = DEFAULT_RULES.source_priority,
                         order: Sequence[str] = ("_channel_order", "rank"),
                         ties: Sequence[str] = ("source_file", "line_no"),
                         keep: Sequence[str] = ("channel", "source_file", "line_no", "material", "quantity"),
                         ) -> DataFrame:
    """Allocate lines in order while consuming stock, so no unit is promised twice.

    Each material starts from its ``loc_*`` stock of the priority locations
    (null as 0).  A line takes the first location whose remaining stock
    covers it in full and that quantity is subtracted there; otherwise it
    gets null and consumes nothing.  The decision of a line depends on every
    earlier line of its material, so a material is one ordered scan: rows
    are hash-partitioned by material, sorted, and streamed through Arrow
    batches with the running stock as the only state.  Memory per task stays
    at one batch however many lines a material has.  Materials of more than
    ``SCAN_LINES`` lines are allocated in rounds instead, which spread over
    the cluster (``allocate_in_rounds``); those with negative lines are always scanned.

    Lines that can't be allocated skip the scan, so its length follows the
    stock and not the number of lines (lines of quantity zero aside).  Those are:

    - lines without a quantity, and those larger than any stock the material
      can ever hold at one location;
    - of a material without negative lines, all lines of one quantity q after
      the first ``stock / q + 1``: one of these failed, and stock never rises again.
    """
    loc_cols = [f"loc_{loc}" for loc in priority]
    cols = list(dict.fromkeys([*keep, *order, *ties, *loc_cols]))
    numbered = number_within(lines.select(*cols), ["material", "quantity"], list(order), "_nth", ties=list(ties))
    held = [F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)) for c in loc_cols]
    bounds = materialize(numbered.groupBy(F.col("material").alias("_b_material")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.greatest(*held)).alias("_largest"), F.max(sum(held[1:], held[0])).alias("_stock"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).alias("_returned")), "material-bounds")
    bounded = numbered.join(bounds, numbered["material"].eqNullSafe(bounds["_b_material"]), "left")
    possible = F.coalesce((F.col("quantity") <= F.col("_largest") + F.col("_returned")) & (
        (F.col("quantity") <= 0) | (F.col("_returned") > 0)
        | ((F.col("_nth") - 1) * F.col("quantity") <= F.col("_stock"))), F.lit(False))
    settled = bounded.where(~possible).select(
        *keep, F.lit(None).cast("string").alias("allocated_loc"),
        F.lit(None).cast(DEPLETION_FIELDS["remaining_after"].dataType).alias("remaining_after"))
    large = F.col("_b_material").isNotNull() & (F.col("_lines") > SCAN_LINES) & (F.col("_returned") == 0)
    if not bounds.where(large).isEmpty():
        placed = materialize(number_within(bounded.where(possible & large).select(*cols), ["material"], list(order), "place", ties=list(ties)),
                             "large-materials")
        served = allocate_in_rounds(placed.select("material", "place", "quantity", *loc_cols), priority)
        settled = settled.unionByName(placed.join(served, ["material", "place"], "left").select(*keep, "allocated_loc", "remaining_after"))
    scanned = scan_in_order(bounded.where(possible & ~large), ["material"], [*order, *ties],
                            {loc: f"loc_{loc}" for loc in priority}, keep)
    return scanned.unionByName(settled)


def allocate_demands(demands: DataFrame, lots: DataFrame,
                     priority: Sequence[str] = DEFAULT_RULES.source_priority) -> DataFrame:
    """Serve open demands from the summed lots of each location, consuming stock.

    Transfer lines come first, then customer and stairs lines; within a channel by goods-issue date (none last),
    document and line.  Adds allocated_loc and remaining_after (see ``depleting_allocation``).
    """
    stock = lots.groupBy(F.col("material").alias("_material")).agg(*[
        F.sum(F.when(F.col("storage_loc") == loc, F.col("quantity"))).alias(f"loc_{loc}") for loc in priority])
    lines = (demands.join(stock, F.col("material") == F.col("_material"), "left")
             .withColumns({"_channel_order": channel_order(), "_undated": F.col("goods_issue_date").isNull()}))
    return depleting_allocation(
        lines, priority, order=("_channel_order", "_undated", "goods_issue_date", "document_number", "line_no"), ties=(),
        keep=("line_no", "channel", "material", "quantity"))
