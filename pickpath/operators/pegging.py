"""Pegging: which supply will cover which demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.operators.documents import channel_order
from pickpath.operators.filters import filter_by_status
from pickpath.operators.windows import running
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import QTY

TOTAL = "decimal(28,3)"
SUPPLY_ORDER = ("place", "start_date", "lot_no", "order_number")


def supplies(lots: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stock lots of the priority locations, then production orders that aren't completed, as one list of supplies.

    Stock is there today. An order brings its quantity on its start date, one that is late today at the earliest.
    """
    place = F.array_position(F.array(*[F.lit(loc) for loc in rules.source_priority]), F.col("storage_loc"))
    none, today = F.lit(None), F.lit(rules.as_of)
    held = lots.where(F.col("storage_loc").isin(*rules.source_priority)).select(
        "material", "quantity", F.lit("lot").alias("source"), F.col("lot_no").cast("string").alias("source_no"),
        today.alias("available_on"), place.alias("place"), none.cast("date").alias("start_date"), "lot_no",
        none.cast("string").alias("order_number"))
    made = filter_by_status(orders, "TECO", exclude=True).select(
        "material", "quantity", F.lit("order").alias("source"), F.col("order_number").alias("source_no"),
        F.greatest("start_date", today).alias("available_on"), F.lit(len(rules.source_priority) + 1).cast("long").alias("place"),
        "start_date", none.cast("long").alias("lot_no"), "order_number")
    return held.unionByName(made)


def peg(demands: DataFrame, supply: DataFrame, demand_order: Sequence[str],
        supply_order: Sequence[str] = SUPPLY_ORDER) -> DataFrame:
    """One row per demand and supply that it takes from, and one for what no supply covers (source 'none').

    Laid end to end in their orders, a material's demands and supplies are two rulers of quantities. A demand takes from a
    supply what both cover on them. Every such piece begins where a demand or a supply begins, so the starts of both are
    sorted together and each finds the latest demand and supply: the work grows with demands plus supplies, not with
    their pairs, and a hot material is spread over many tasks. Rows without a quantity above 0 take no part.
    """
    needed = running(demands.where("quantity > 0"), ["material"], demand_order, sums={"end": "quantity"})
    offered = running(supply.where("quantity > 0"), ["material"], supply_order, sums={"end": "quantity"})
    source = F.struct("source", "source_no", "available_on", F.col("end").cast(TOTAL).alias("end"))
    begin = (F.col("end") - F.col("quantity")).cast(TOTAL).alias("begin")
    no_source, no_demand = F.lit(None).cast("struct<source:string,source_no:string,available_on:date,end:decimal(28,3)>"), F.lit(
        None).cast("struct<line_no:bigint,end:decimal(28,3)>")
    # Beyond its last supply a material has one without end, from which the rest is taken.
    beyond = (needed.select("material").distinct()
              .join(supply.where("quantity > 0").groupBy("material").agg(F.sum("quantity").alias("total")), "material", "left")
              .select("material", F.coalesce("total", F.lit(0)).cast(TOTAL).alias("begin"), F.lit(1).alias("side"),
                      no_demand.alias("demand"), F.struct(
                          F.lit("none").alias("source"), F.lit(None).cast("string").alias("source_no"),
                          F.lit(None).cast("date").alias("available_on"), F.lit(None).cast(TOTAL).alias("end")).alias("supply")))
    starts = (needed.select("material", begin, F.lit(0).alias("side"),
                            F.struct("line_no", F.col("end").cast(TOTAL).alias("end")).alias("demand"), no_source.alias("supply"))
              .unionByName(offered.select("material", begin, F.lit(1).alias("side"), no_demand.alias("demand"), source.alias("supply")))
              .unionByName(beyond))
    met = running(starts, ["material"], ["begin", "side"], lasts={"by": "demand", "of": "supply"}).where(
        "by is not null and of is not null")
    pegged = F.least("by.end", "of.end") - F.col("begin")
    return met.select("by.line_no", "material", "of.source", "of.source_no", pegged.cast(QTY).alias("pegged"),
                      "of.available_on").where("pegged > 0")


def peg_demands(demands: DataFrame, lots: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open demands pegged to lots and production orders, in the order in which demands are served.

    Transfer lines come first, then customer and stairs lines; within a channel by goods-issue date (none last), document and line.
    """
    lines = demands.withColumns({"_channel": channel_order(), "_undated": F.col("goods_issue_date").isNull()})
    return peg(lines, supplies(lots, orders, rules),
               ("_channel", "_undated", "goods_issue_date", "document_number", "line_no"))


# Reference SQL (DuckDB) of the pegged demands: every overlap of the two running sums.
DEMAND_PEGGING_SQL = """
WITH d AS (SELECT line_no, material, quantity, sum(quantity) OVER (PARTITION BY material ORDER BY
             CASE channel WHEN 'transfer' THEN 0 WHEN 'customer' THEN 1 WHEN 'stairs' THEN 2 ELSE 3 END,
             goods_issue_date NULLS LAST, document_number, line_no) AS upto
           FROM open_demands WHERE quantity > 0),
listed AS (
  SELECT material, quantity, 'lot' AS source, CAST(lot_no AS VARCHAR) AS source_no, DATE '2025-06-30' AS available_on,
         list_position(['0007', '0003', '0750', '0005'], storage_loc) AS place, NULL AS start_date, lot_no, NULL AS order_number
  FROM supply_lots WHERE storage_loc IN ('0007', '0003', '0750', '0005') AND quantity > 0
  UNION ALL
  SELECT material, quantity, 'order', order_number, greatest(start_date, DATE '2025-06-30'), 5, start_date, NULL, order_number
  FROM production_orders WHERE quantity > 0 AND NOT coalesce(list_contains(statuses, 'TECO'), false)),
s AS (SELECT *, sum(quantity) OVER (PARTITION BY material ORDER BY place, start_date, lot_no, order_number) AS upto FROM listed),
pegged AS (SELECT d.line_no, d.material, s.source, s.source_no,
                  least(d.upto, s.upto) - greatest(d.upto - d.quantity, s.upto - s.quantity) AS pegged, s.available_on
           FROM d JOIN s ON d.material = s.material AND d.upto - d.quantity < s.upto AND s.upto - s.quantity < d.upto)
SELECT line_no, material, source, source_no, CAST(pegged AS DECIMAL(18,3)) AS pegged, available_on FROM pegged
UNION ALL
SELECT d.line_no, d.material, 'none', NULL, CAST(d.quantity - coalesce(p.pegged, 0) AS DECIMAL(18,3)), NULL
FROM d LEFT JOIN (SELECT line_no, sum(pegged) AS pegged FROM pegged GROUP BY ALL) p ON p.line_no = d.line_no
WHERE d.quantity > coalesce(p.pegged, 0)
"""
