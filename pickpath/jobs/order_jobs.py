"""Jobs over production orders, replenishment and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.jobs.common import out_path
from pickpath.operators.filters import filter_by_status
from pickpath.operators.windows import number_within
from pickpath.plans.cleaning import clean_due_list
from pickpath.plans import worklists as wl
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import QTY
from pickpath.sinks.tables import append_run_status, write_tsv
from pickpath.tables import Inputs


def orders_without_status(spark: SparkSession, folder: str) -> DataFrame:
    """Production orders not technically completed, for mass processing."""
    orders = Inputs(spark, folder).production_orders
    return filter_by_status(orders, "TECO", exclude=True).select("order_number", "material", "plant", "statuses")


# Reference SQL (DuckDB): orders whose status list does not hold TECO; no list holds nothing.
ORDERS_WITHOUT_STATUS_SQL = """
SELECT order_number, material, plant, statuses FROM production_orders
WHERE NOT coalesce(list_contains(statuses, 'TECO'), false)
"""


def purchase_order_lines(needs: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES,
                         order_type: str = "NB", unit: str = "SZT", lead_days: int = 7) -> DataFrame:
    """Standard purchase order lines, one order per MRP controller.

    ``needs`` holds material, plant and quantity.  The order number is 'PO'
    and the material's smallest MRP controller ('NONE' without one); lines
    are numbered per order by material.
    """
    ctrl = master.groupBy(F.trim("material").alias("_m")).agg(F.min("mrp_controller").alias("_ctrl"))
    out = needs.join(ctrl, needs["material"] == ctrl["_m"], "left")
    out = out.withColumn("order_number", F.concat(F.lit("PO"), F.coalesce(F.col("_ctrl"), F.lit("NONE"))))
    out = number_within(out, ["order_number"], ["material"], "line_in_order")
    delivery = F.lit(rules.as_of) + F.expr(f"INTERVAL {int(lead_days)} DAYS")
    return out.select("order_number", "line_in_order", "material", F.col("quantity").cast(QTY).alias("quantity"),
                      F.lit(unit).alias("unit"), F.lit(order_type).alias("order_type"),
                      F.to_date(delivery).alias("delivery_date"), "plant")


def replenishment_needs(replenishment: DataFrame, stock: DataFrame, plant: str) -> DataFrame:
    """Materials on a plant's replenishment list whose unreserved stock is below the maximum."""
    limits = (replenishment.where(F.col("plant") == plant)
              .groupBy(F.trim("material").alias("material")).agg(F.max("max_stock").alias("max_stock")))
    on_hand = (stock.where(F.col("special_stock").isNull() & (F.col("plant") == plant))
               .groupBy(F.trim("material").alias("_s")).agg(F.sum("quantity").alias("_on_hand")))
    out = limits.join(on_hand, limits["material"] == on_hand["_s"], "left")
    on = F.coalesce(F.col("_on_hand"), F.lit(0))
    return out.where(on < F.col("max_stock")).select(
        "material", F.lit(plant).alias("plant"), (F.col("max_stock") - on).alias("quantity"))


# Reference SQL (DuckDB) of the purchase-order proposal for plant 1510.
PURCHASE_ORDER_PROPOSAL_SQL = """
WITH lim AS (SELECT trim(material) AS material, max(max_stock) AS max_stock FROM replenishment
             WHERE plant = '1510' GROUP BY 1),
oh AS (SELECT trim(material) AS material, sum(quantity) AS on_hand FROM stock
       WHERE special_stock IS NULL AND plant = '1510' GROUP BY 1),
need AS (SELECT l.material, l.max_stock - coalesce(o.on_hand, 0) AS quantity FROM lim l
         LEFT JOIN oh o ON l.material = o.material WHERE coalesce(o.on_hand, 0) < l.max_stock),
ctrl AS (SELECT trim(material) AS material, min(mrp_controller) AS c FROM material_master GROUP BY 1),
po AS (SELECT n.*, 'PO' || coalesce(c.c, 'NONE') AS order_number FROM need n LEFT JOIN ctrl c ON n.material = c.material)
SELECT order_number, row_number() OVER (PARTITION BY order_number ORDER BY material) AS line_in_order, material,
       CAST(quantity AS DECIMAL(18,3)) AS quantity, 'SZT' AS unit, 'NB' AS order_type,
       DATE '2025-07-07' AS delivery_date, '1510' AS plant
FROM po
"""


def purchase_order_proposal(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchase order lines for replenishment materials below their maximum stock."""
    inputs = Inputs(spark, folder)
    plant = rules.customer_plant
    needs = replenishment_needs(inputs.replenishment, inputs.stock, plant)
    return purchase_order_lines(needs, inputs.material_master, rules)


def run_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append one status row per channel of the due list to the run log and return the log."""
    lines = clean_due_list(Inputs(spark, folder).due_report)
    counts = lines.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("document_number").alias("documents"))
    statuses = [{"run_date": DEFAULT_RULES.as_of, "channel": r["channel"], "status": "ok",
                 "rows": r["rows"], "documents": r["documents"]} for r in counts.collect()]
    path = out_path(spark, folder, "run_status_log")
    append_run_status(spark, statuses, path, ["run_date", "channel", "status", "rows", "documents", "error"])
    return spark.read.parquet(path)


# Reference SQL (DuckDB): the exported materials are those of the transfer worklist, repeats kept.
MATERIAL_LIST_EXPORT_SQL = "SELECT material FROM (" + wl.TRANSFER_WORKLIST_SQL + ")"


def material_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """The transfer worklist's materials exported as tab-separated text, read back."""
    frame = wl.transfer_worklist(Inputs(spark, folder))
    path = out_path(spark, folder, "material_list")
    write_tsv(frame, path, ["material"], header=False)
    return spark.read.option("sep", "\t").schema("material string").csv(path)
