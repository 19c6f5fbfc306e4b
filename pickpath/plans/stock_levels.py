"""Stock over time: what a location held on past days, and when a material will run out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpath.operators.filters import filter_by_status
from pickpath.plans.cleaning import with_clean_lines
from pickpath.plans.worklists import WIDE_STOCK_SQL
from pickpath.rules import DEFAULT_RULES, SOURCE_PRIORITY, Rules
from pickpath.schemas import MOVEMENT_COLUMNS, QTY

PLACE = ("material", "plant", "storage_loc")


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast(QTY)


def stock_history(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Stock at the end of each day with movements, per material, plant and location.

    Works back from today's stock: a day closes with it less everything moved later. Movements that
    overlapping exports repeat count once. The windows run over daily sums, so a place has as many rows as days.
    """
    today = stock.groupBy(*[F.col(c).alias(f"_{c}") for c in PLACE]).agg(_total("quantity").alias("_today"))
    days = (movements.select(*MOVEMENT_COLUMNS).distinct().groupBy(*PLACE, "posting_date")
            .agg(_total("quantity").alias("moved")))
    later = Window.partitionBy(*PLACE).orderBy("posting_date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_later", F.coalesce(F.sum("moved").over(later), F.lit(0)))
    both = days.join(today, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE], "left")
    closing = F.coalesce("_today", F.lit(0)) - F.col("_later")
    return both.select(*PLACE, "posting_date", "moved", closing.cast(QTY).alias("closing_stock"))


# Reference SQL (DuckDB) of the stock history.
STOCK_HISTORY_SQL = """
WITH moves AS (SELECT material, plant, storage_loc, posting_date, sum(quantity) AS moved
               FROM (SELECT DISTINCT * FROM movements) GROUP BY ALL),
today AS (SELECT material, plant, storage_loc, sum(coalesce(quantity, 0)) AS q FROM stock GROUP BY ALL)
SELECT m.material, m.plant, m.storage_loc, m.posting_date, CAST(m.moved AS DECIMAL(18,3)) AS moved,
       CAST(coalesce((SELECT q FROM today t WHERE t.material = m.material AND t.plant = m.plant
                      AND t.storage_loc = m.storage_loc), 0)
            - coalesce((SELECT sum(moved) FROM moves l WHERE l.material = m.material AND l.plant = m.plant
                        AND l.storage_loc = m.storage_loc AND l.posting_date > m.posting_date), 0)
            AS DECIMAL(18,3)) AS closing_stock
FROM moves m
"""


def stock_ageing(stock: DataFrame, movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Since when the current stock of each material, plant and location has been lying there, by day of arrival.

    Stock is taken to consist of the latest arrivals. What is beyond all known arrivals has no day: it stands as one more, oldest
    arrival as large as the stock, of which only the missing part counts. The window runs over daily sums.
    """
    today = stock.groupBy(*PLACE).agg(_total("quantity").alias("_today")).where("_today > 0")
    arrived = (movements.where("quantity > 0").select(*MOVEMENT_COLUMNS).distinct()
               .groupBy(*PLACE, F.col("posting_date").alias("arrived_on")).agg(F.sum("quantity").alias("_arrived")))
    days = today.join(arrived, [*PLACE]).unionByName(today.withColumns({
        "arrived_on": F.lit(None).cast("date"), "_arrived": F.col("_today")}))
    newer = Window.partitionBy(*PLACE).orderBy(F.desc_nulls_last("arrived_on")).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("_today") - F.coalesce(F.sum("_arrived").over(newer), F.lit(0))
    return days.withColumn("quantity", F.least("_arrived", missing).cast(QTY)).where("quantity > 0").select(
        *PLACE, "arrived_on", "quantity", F.date_diff(F.lit(rules.as_of), "arrived_on").alias("age_days"))


# Reference SQL (DuckDB) of the age of stock.
STOCK_AGEING_SQL = """
WITH today AS (SELECT material, plant, storage_loc, sum(coalesce(quantity, 0)) AS held FROM stock GROUP BY ALL),
days AS (SELECT material, plant, storage_loc, posting_date, sum(quantity) AS came
         FROM (SELECT DISTINCT * FROM movements WHERE quantity > 0) GROUP BY ALL),
sums AS (SELECT t.*, d.posting_date, d.came,
                coalesce((SELECT sum(n.came) FROM days n WHERE n.material = d.material AND n.plant = d.plant
                          AND n.storage_loc = d.storage_loc AND n.posting_date > d.posting_date), 0) AS newer
         FROM today t JOIN days d USING (material, plant, storage_loc) WHERE t.held > 0)
SELECT material, plant, storage_loc, posting_date AS arrived_on, CAST(least(came, held - newer) AS DECIMAL(18,3)) AS quantity,
       date_diff('day', posting_date, DATE '2025-06-30') AS age_days
FROM sums WHERE newer < held
UNION ALL
SELECT material, plant, storage_loc, NULL, CAST(held - coalesce(came, 0) AS DECIMAL(18,3)), NULL
FROM today LEFT JOIN (SELECT material, plant, storage_loc, sum(came) AS came FROM days GROUP BY ALL) USING (material, plant, storage_loc)
WHERE held > 0 AND held > coalesce(came, 0)
"""


def stock_projection(lines: DataFrame, wide_stock: DataFrame, orders: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each material's stock after every goods-issue date with open ``lines``, and the date it runs out.

    Unreserved stock at the priority locations and production ``orders`` started by then, less the demand up to that
    date. Completed orders bring nothing. The windows run over daily sums, so a material has as many rows as days.
    """
    demand = lines.where("goods_issue_date is not null").groupBy("material", "goods_issue_date").agg(
        _total("quantity").alias("demand"))
    coming = filter_by_status(orders, "TECO", exclude=True).groupBy(
        "material", F.col("start_date").alias("goods_issue_date")).agg(_total("quantity").alias("_coming"))
    so_far = Window.partitionBy("material").orderBy("goods_issue_date").rowsBetween(Window.unboundedPreceding, 0)
    days = demand.join(coming, ["material", "goods_issue_date"], "full").withColumns({
        "incoming": F.coalesce(F.sum("_coming").over(so_far), F.lit(0)).cast(QTY),
        "_needed": F.sum("demand").over(so_far)}).where("demand is not null")
    supply = sum((F.coalesce(f"loc_{loc}", F.lit(0)) for loc in rules.source_priority), F.lit(0).cast(QTY))
    days = days.join(wide_stock.select("material", supply.alias("_supply")), "material", "left")
    left = F.coalesce("_supply", F.lit(0)) + F.col("incoming") - F.col("_needed")
    days = days.withColumn("projected", left.cast(QTY))
    short = F.min(F.when(F.col("projected") < 0, F.col("goods_issue_date"))).over(Window.partitionBy("material"))
    return days.select("material", "goods_issue_date", "demand", "incoming", "projected",
                       F.coalesce(F.col("goods_issue_date") == short, F.lit(False)).alias("runs_out"))


# Reference SQL (DuckDB) of the stock projection.
STOCK_PROJECTION_SQL = with_clean_lines(""", days AS (SELECT material, goods_issue_date, sum(coalesce(quantity, 0)) AS demand FROM clean
         WHERE goods_issue_date IS NOT NULL GROUP BY ALL),
open_orders AS (SELECT * FROM production_orders WHERE NOT coalesce(list_contains(statuses, 'TECO'), false)),
supply AS (SELECT material, """ + " + ".join(f"coalesce(loc_{loc}, 0)" for loc in SOURCE_PRIORITY)
    + """ AS supply FROM (""" + WIDE_STOCK_SQL + """)),
sums AS (SELECT d.*, coalesce((SELECT sum(o.quantity) FROM open_orders o
                               WHERE o.material = d.material AND o.start_date <= d.goods_issue_date), 0) AS incoming,
                (SELECT sum(e.demand) FROM days e
                 WHERE e.material = d.material AND e.goods_issue_date <= d.goods_issue_date) AS needed FROM days d),
levels AS (SELECT s.*, coalesce(p.supply, 0) + incoming - needed AS projected
           FROM sums s LEFT JOIN supply p ON p.material = s.material)
SELECT material, goods_issue_date, CAST(demand AS DECIMAL(18,3)) AS demand, CAST(incoming AS DECIMAL(18,3)) AS incoming,
       CAST(projected AS DECIMAL(18,3)) AS projected,
       projected < 0 AND NOT EXISTS (SELECT 1 FROM levels e WHERE e.material = l.material AND e.projected < 0
                                     AND e.goods_issue_date < l.goods_issue_date) AS runs_out
FROM levels l
""")
