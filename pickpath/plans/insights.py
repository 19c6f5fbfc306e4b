"""Reports over the due list, stock, movements and worklists.

Each function takes DataFrames and returns one; all are aggregates or joins
with map-side partial aggregation, so a hot material or channel never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpath.functions.expressions import (
    document_from_header,
    parse_grouped_decimal,
    parse_report_date,
    reservation_document,
)
from pickpath.operators.projections import distinct_rows
from pickpath.plans.cleaning import with_clean_lines as _wc
from pickpath.plans.worklists import ALL_WORKLISTS_SQL, TRANSFER_WORKLIST_SQL, WIDE_STOCK_SQL
from pickpath.rules import DEFAULT_RULES, SOURCE_PRIORITY, Rules
from pickpath.schemas import MOVEMENT_COLUMNS, QTY, REPORT_DATA_COLUMNS


def _zero():
    return F.lit(0).cast(QTY)


def _qty(c):
    return c.cast(QTY)


def report_line_rows(report: DataFrame) -> DataFrame:
    """Report rows that are lines: a material, and not the caption line."""
    return report.where(F.col("material").isNotNull() & (F.col("line_no") != 1))


def quarantine(report: DataFrame) -> DataFrame:
    """Cells of line rows whose quantity, stock or goods-issue date does not parse."""
    lines = report_line_rows(report)
    checks = F.array(
        F.struct(F.lit("quantity").alias("field"), F.col("quantity").alias("raw_value"),
                 parse_grouped_decimal("quantity").isNull().alias("bad")),
        F.struct(F.lit("stock").alias("field"), F.col("stock").alias("raw_value"),
                 parse_grouped_decimal("stock").isNull().alias("bad")),
        F.struct(F.lit("goods_issue_date").alias("field"), F.col("goods_issue_date").alias("raw_value"),
                 parse_report_date("goods_issue_date").isNull().alias("bad")))
    out = lines.select("source_file", "line_no", F.explode(checks).alias("_c"))
    return out.where(F.col("_c.bad")).select("source_file", "line_no", "_c.field", "_c.raw_value")


def empty_columns(report: DataFrame, never: Sequence[str] = ("sales_office",)) -> DataFrame:
    """Per file, the data columns with no value on any row after the caption line."""
    data = report.where(F.col("line_no") != 1)
    cols = [c for c in REPORT_DATA_COLUMNS if c not in never]
    counts = data.groupBy("source_file").agg(*[F.count(c).alias(c) for c in cols])
    stacked = counts.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("_c"))
    return stacked.where(F.col("_c.n") == 0).select("source_file", "_c.column_name")


def report_captions(report: DataFrame) -> DataFrame:
    """Caption of each data column position, from each file's first line."""
    first = report.where(F.col("line_no") == 1)
    items = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("caption"))
                      for i, c in enumerate(REPORT_DATA_COLUMNS)])
    return first.select("source_file", F.explode(items).alias("_c")).select(
        "source_file", "_c.position", "_c.caption")


def unmastered_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Lines whose material has no planning master row."""
    keys = master.select(F.trim("material").alias("_m"))
    return lines.join(keys, F.trim(lines["material"]) == keys["_m"], "left_anti").select(
        "source_file", "line_no", "channel", "document_number", "material")


def master_conflicts(master: DataFrame) -> DataFrame:
    """Materials with several master rows, and whether those rows disagree."""
    m = master.select(F.trim("material").alias("material"), "mrp_controller", "procurement_type")
    g = m.groupBy("material").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(F.coalesce("mrp_controller", F.lit("\u0000null")),
                                  F.coalesce("procurement_type", F.lit("\u0000null")))).alias("_variants"),
        F.max(F.col("mrp_controller").isNull()).alias("_c_null"),
        F.max(F.col("mrp_controller").isNotNull()).alias("_c_set"),
        F.max(F.col("procurement_type").isNull()).alias("_p_null"),
        F.max(F.col("procurement_type").isNotNull()).alias("_p_set"),
        F.count_distinct("mrp_controller").alias("_c_n"),
        F.count_distinct("procurement_type").alias("_p_n"))
    differs = ((F.col("_c_n") > 1) | (F.col("_c_null") & F.col("_c_set"))
               | (F.col("_p_n") > 1) | (F.col("_p_null") & F.col("_p_set")))
    return g.where(F.col("row_count") >= 2).select("material", "row_count", differs.alias("conflicting"))


def reservation_keys(stock: DataFrame) -> DataFrame:
    """Sales document and position of every order-reserved stock row."""
    key = F.col("reservation_key")
    pieces = F.split(key, "/")
    position = F.when(F.size(pieces) > 1, F.trim(F.get(pieces, 1)))
    return stock.where(key.isNotNull()).select(
        "line_no", "material", "storage_loc",
        F.substring_index(key, "/", 1).alias("document"), position.alias("position"))


def movement_document_keys(movements: DataFrame) -> DataFrame:
    """Movements per sales document and material: row count and net signed quantity."""
    out = movements.groupBy(document_from_header("header_text").alias("document"), "material").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").alias("net_quantity"))
    return out.withColumn("net_quantity", _qty(F.col("net_quantity")))


def open_transfers_in_transit(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transfers whose outbound leg moved more than the inbound leg received."""
    mv = movements.where(F.col("movement_type").isin(rules.outbound_movement, rules.inbound_movement)
                         & F.col("header_text").isNotNull())
    out = mv.groupBy(document_from_header("header_text").alias("document"), "material").agg(
        F.coalesce(-F.sum(F.when(F.col("movement_type") == rules.outbound_movement, F.col("quantity"))),
                   _zero()).alias("sent"),
        F.coalesce(F.sum(F.when(F.col("movement_type") == rules.inbound_movement, F.col("quantity"))),
                   _zero()).alias("received"))
    out = out.where(F.col("sent") > F.col("received"))
    return out.select("document", "material", _qty(F.col("sent")).alias("sent"),
                      _qty(F.col("received")).alias("received"),
                      _qty(F.col("sent") - F.col("received")).alias("in_transit"))


def movement_duplicates(movements: DataFrame) -> DataFrame:
    """Whole movement rows that occur more than once, with their count."""
    g = movements.groupBy(*MOVEMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def late_movements(movements: DataFrame, days: int = 1) -> DataFrame:
    """Movements entered more than ``days`` after their posting date."""
    lag = F.datediff(F.to_date("entered_at"), F.col("posting_date"))
    return movements.where(lag > days).select(
        "material", "header_text", "quantity", "posting_date", "entered_at", lag.cast("int").alias("lag_days"))


def location_stock_totals(stock: DataFrame) -> DataFrame:
    """Unreserved and reserved stock per plant and location, every row counted."""
    unreserved = F.col("special_stock").isNull()
    out = stock.groupBy("plant", "storage_loc").agg(
        F.coalesce(F.sum(F.when(unreserved, F.col("quantity"))), _zero()).alias("unreserved"),
        F.coalesce(F.sum(F.when(~unreserved, F.col("quantity"))), _zero()).alias("reserved"),
        F.count_distinct("material").alias("n_materials"))
    return out.select("plant", "storage_loc", _qty(F.col("unreserved")).alias("unreserved"),
                      _qty(F.col("reserved")).alias("reserved"), "n_materials")


def unmatched_reservations(stock: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order-reserved stock whose sales document is on no open due line."""
    reserved = stock.where(F.col("special_stock") == rules.reserved_special_stock)
    docs = lines.select(F.col("document_number").alias("_d")).where(F.col("_d").isNotNull())
    out = reserved.join(docs, reservation_document("reservation_key") == docs["_d"], "left_anti")
    return out.select("line_no", "material", "storage_loc", "quantity", "reservation_key")


def due_backlog_by_day(lines: DataFrame) -> DataFrame:
    """Open lines, documents, quantity and stock-outs per channel and goods-issue date."""
    out = lines.groupBy("channel", "goods_issue_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("document_number").alias("n_documents"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.when(F.col("stock") == 0, 1)).alias("stockout_lines"))
    return out.select("channel", "goods_issue_date", "n_lines", "n_documents",
                      _qty(F.col("total_quantity")).alias("total_quantity"), "stockout_lines")


def top_demand_materials(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` materials with the largest open quantity per channel.

    Demand is summed per channel and material first (partial aggregation),
    then ranked per channel over the per-material totals only.
    """
    demand = lines.groupBy("channel", "material").agg(
        F.sum("quantity").alias("demand"), F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("channel").orderBy(F.desc_nulls_last("demand"), F.asc("material"))
    ranked = demand.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(
        "channel", F.col("position").cast("int"), "material", _qty(F.col("demand")).alias("demand"), "n_lines")


def material_coverage(lines: DataFrame, wide_stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open quantity per material against unreserved stock at the priority locations."""
    demand = lines.groupBy("material").agg(F.sum("quantity").alias("demand"))
    supply_expr = _zero()
    for loc in rules.source_priority:
        supply_expr = supply_expr + F.coalesce(F.col(f"loc_{loc}"), _zero())
    supply = wide_stock.select(F.col("material").alias("_s_material"), supply_expr.alias("supply"))
    out = demand.join(supply, demand["material"] == supply["_s_material"], "left")
    demand_col = F.coalesce(F.col("demand"), _zero())
    supply_col = F.coalesce(F.col("supply"), _zero())
    gap = F.when(demand_col - supply_col > 0, demand_col - supply_col).otherwise(_zero())
    return out.select("material", _qty(F.col("demand")).alias("demand"), _qty(supply_col).alias("supply"),
                      (supply_col >= demand_col).alias("covered"), _qty(gap).alias("gap"))


def approval_conflicts(approvals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines reviewed more than once, or with a decision other than the exact flags."""
    flag = F.col("is_booking_req")
    odd = flag.isNull() | ~flag.isin(rules.approved_flag, rules.unapproved_flag)
    g = approvals.groupBy("channel", "document_number", "doc_position").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.array_sort(F.collect_set("is_booking_req")).alias("decisions"),
        F.max(odd).alias("_odd"),
        F.max(F.coalesce(flag == rules.approved_flag, F.lit(False))).alias("approved"))
    return g.where((F.col("n_reviews") >= 2) | F.col("_odd")).drop("_odd")


def uncovered_lines(worklists: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Worklist lines no priority location covers, with total unreserved stock and shortfall."""
    unreserved_locs = [loc for loc in rules.planning_locations if loc != rules.staging_location]
    total = _zero()
    for loc in unreserved_locs:
        total = total + F.coalesce(F.col(f"loc_{loc}"), _zero())
    best = F.greatest(*[F.coalesce(F.col(f"loc_{loc}"), _zero()) for loc in rules.source_priority])
    return worklists.where(F.col("source_loc").isNull()).select(
        "channel", "source_file", "line_no", "material", "quantity",
        _qty(total).alias("total_unreserved"), _qty(F.col("quantity") - best).alias("shortfall"))


def double_claimed_stock(worklists: DataFrame) -> DataFrame:
    """Locations whose stock several worklist lines claim beyond what it holds."""
    wl = worklists.where(F.col("source_loc").isNotNull())
    available = F.col("loc_0007")
    for loc in ("0003", "0750", "0005", "0004", "0021", "0024", "0010"):
        available = F.when(F.col("source_loc") == loc, F.col(f"loc_{loc}")).otherwise(available)
    g = wl.groupBy("material", "source_loc").agg(
        F.max(available).alias("available"), F.sum("quantity").alias("claimed"),
        F.count(F.lit(1)).alias("n_lines"))
    return g.where(F.col("claimed") > F.col("available")).select(
        "material", "source_loc", _qty(F.col("available")).alias("available"),
        _qty(F.col("claimed")).alias("claimed"), "n_lines")


def recipient_backlog(worklist: DataFrame, partners: DataFrame) -> DataFrame:
    """Open transfer demand per receiving plant."""
    from pickpath.operators.reconcile import partner_lookup
    rec = partner_lookup(partners, "recipient").select(F.col("code").alias("_p"), F.col("plant"))
    wl = worklist.join(rec, worklist["recipient_number"] == rec["_p"], "left")
    out = wl.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("document_number").alias("n_documents"),
        F.sum("quantity").alias("total_quantity"), F.count("source_loc").alias("sourced_lines"))
    return out.select("plant", "n_lines", "n_documents", _qty(F.col("total_quantity")).alias("total_quantity"),
                      "sourced_lines")


def distinct_stock_rows(stock: DataFrame) -> DataFrame:
    """Distinct (material, location, quantity text) cells after switching the decimal mark."""
    cells = stock.select("material", "storage_loc", F.col("quantity").cast(QTY).alias("quantity_text"))
    return distinct_rows(cells, ["material", "storage_loc", "quantity_text"])


def last_working_days(anchors: DataFrame, n: int = 3, anchor: str = "anchor") -> DataFrame:
    """For each anchor date, the ``n`` latest weekdays strictly before it, newest first."""
    days = F.sequence(F.date_sub(F.col(anchor), 2 * n + 2), F.date_sub(F.col(anchor), 1))
    weekdays = F.filter(days, lambda d: F.dayofweek(d).between(2, 6))
    newest_first = F.slice(F.reverse(weekdays), 1, n)
    out = anchors.select(anchor, F.posexplode(newest_first).alias("_k", "_day"))
    return out.select(anchor, (F.col("_k") + 1).cast("int").alias("k"),
                      F.date_format("_day", "dd.MM.yyyy").alias("day"))


# Reference SQL (DuckDB) of the reports above, over views named like the tables.

_GROUPED = ("CASE WHEN regexp_full_match(replace(replace(trim({c}), '.', ''), ',', '.'), '-?[0-9]+(\\.[0-9]+)?') "
            "THEN TRY_CAST(replace(replace(trim({c}), '.', ''), ',', '.') AS DECIMAL(18,3)) END")
_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
         "THEN CAST(try_strptime(trim({c}), '%d.%m.%Y') AS DATE) END")

REPORT_NUMBER_PARSING_SQL = f"""
SELECT source_file, line_no, quantity AS raw,
       {_GROUPED.format(c='quantity')} AS grouped,
       CASE WHEN regexp_full_match(replace(trim(quantity), ',', '.'), '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(replace(trim(quantity), ',', '.') AS DECIMAL(18,3)) END AS plain,
       coalesce(CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(18,3))) AS BIGINT) END, 0) AS whole
FROM due_report WHERE material IS NOT NULL AND line_no <> 1
"""

DUE_REPORT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, field, raw_value FROM (
  SELECT source_file, line_no, 'quantity' AS field, quantity AS raw_value, {_GROUPED.format(c='quantity')} IS NULL AS bad
  FROM due_report WHERE material IS NOT NULL AND line_no <> 1
  UNION ALL
  SELECT source_file, line_no, 'stock', stock, {_GROUPED.format(c='stock')} IS NULL
  FROM due_report WHERE material IS NOT NULL AND line_no <> 1
  UNION ALL
  SELECT source_file, line_no, 'goods_issue_date', goods_issue_date, {_DATE.format(c='goods_issue_date')} IS NULL
  FROM due_report WHERE material IS NOT NULL AND line_no <> 1) WHERE bad
"""

RESERVATION_KEYS_SQL = """
SELECT line_no, material, storage_loc, split_part(reservation_key, '/', 1) AS document,
       CASE WHEN strpos(reservation_key, '/') > 0 THEN trim(split_part(reservation_key, '/', 2)) END AS position
FROM stock WHERE reservation_key IS NOT NULL
"""

MOVEMENT_DOCUMENT_KEYS_SQL = """
SELECT CASE WHEN header_text IS NOT NULL THEN split_part(header_text, ' ', 1) END AS document, material,
       count(*) AS n_rows, CAST(sum(quantity) AS DECIMAL(18,3)) AS net_quantity
FROM movements GROUP BY ALL
"""

OPEN_TRANSFERS_IN_TRANSIT_SQL = """
SELECT document, material, sent, received, CAST(sent - received AS DECIMAL(18,3)) AS in_transit FROM (
  SELECT split_part(header_text, ' ', 1) AS document, material,
         CAST(coalesce(-sum(quantity) FILTER (WHERE movement_type = '313'), 0) AS DECIMAL(18,3)) AS sent,
         CAST(coalesce(sum(quantity) FILTER (WHERE movement_type = '315'), 0) AS DECIMAL(18,3)) AS received
  FROM movements WHERE movement_type IN ('313', '315') AND header_text IS NOT NULL GROUP BY ALL)
WHERE sent > received
"""

MOVEMENT_DUPLICATES_SQL = """
SELECT material, plant, storage_loc, movement_type, quantity, header_text, material_name, posting_date,
       entered_at, count(*) AS copies
FROM movements GROUP BY ALL HAVING count(*) >= 2
"""

LATE_MOVEMENTS_SQL = """
SELECT material, header_text, quantity, posting_date, entered_at,
       CAST(CAST(entered_at AS DATE) - posting_date AS INTEGER) AS lag_days
FROM movements WHERE CAST(entered_at AS DATE) - posting_date > 1
"""

LOCATION_STOCK_TOTALS_SQL = """
SELECT plant, storage_loc,
       CAST(coalesce(sum(quantity) FILTER (WHERE special_stock IS NULL), 0) AS DECIMAL(18,3)) AS unreserved,
       CAST(coalesce(sum(quantity) FILTER (WHERE special_stock IS NOT NULL), 0) AS DECIMAL(18,3)) AS reserved,
       count(DISTINCT material) AS n_materials
FROM stock GROUP BY ALL
"""

APPROVAL_CONFLICTS_SQL = """
SELECT channel, document_number, doc_position, count(*) AS n_reviews,
       list_sort(list_distinct(list(is_booking_req))) AS decisions,
       coalesce(bool_or(is_booking_req = 't'), false) AS approved
FROM approvals GROUP BY ALL
HAVING count(*) >= 2 OR bool_or(is_booking_req IS NULL OR is_booking_req NOT IN ('t', 'n'))
"""

DISTINCT_STOCK_ROWS_SQL = """
WITH cells AS (SELECT DISTINCT replace(material, '.', ',') AS material, replace(storage_loc, '.', ',') AS storage_loc,
                      replace(CAST(quantity AS VARCHAR), '.', ',') AS quantity_text FROM stock)
SELECT *, (SELECT count(*) FROM cells) AS n_rows FROM cells
"""

MASTER_CONFLICTS_SQL = """
SELECT trim(material) AS material, count(*) AS row_count,
       count(DISTINCT (coalesce(mrp_controller, chr(0) || 'null'), coalesce(procurement_type, chr(0) || 'null'))) > 1
         AS conflicting
FROM material_master GROUP BY 1 HAVING count(*) >= 2
"""

REPORT_CAPTIONS_SQL = """
SELECT source_file, CAST(pos - 1 AS INTEGER) AS position, caption FROM (
  SELECT source_file, unnest([partner_or_position, recipient_name, author, document_number, sales_office, material,
         quantity, quantity_2, unit, stock, product_name, goods_issue_date, creation_date, weight, weight_unit])
         AS caption, unnest(range(1, 16)) AS pos
  FROM due_report WHERE line_no = 1)
"""

EMPTY_REPORT_COLUMNS_SQL = """
WITH c AS (SELECT source_file, count(partner_or_position) AS partner_or_position, count(recipient_name) AS recipient_name,
  count(author) AS author, count(document_number) AS document_number, count(material) AS material,
  count(quantity) AS quantity, count(quantity_2) AS quantity_2, count(unit) AS unit, count(stock) AS stock,
  count(product_name) AS product_name, count(goods_issue_date) AS goods_issue_date,
  count(creation_date) AS creation_date, count(weight) AS weight, count(weight_unit) AS weight_unit
  FROM due_report WHERE line_no <> 1 GROUP BY source_file)
SELECT source_file, column_name FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE n)
WHERE n = 0
"""

UNMASTERED_LINES_SQL = _wc("""
SELECT source_file, line_no, channel, document_number, material FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM material_master m WHERE trim(m.material) = trim(c.material))
""")

UNMATCHED_RESERVATIONS_SQL = _wc("""
SELECT line_no, material, storage_loc, quantity, reservation_key FROM stock s
WHERE special_stock = 'E' AND NOT EXISTS (SELECT 1 FROM clean c
  WHERE c.document_number = trim(split_part(s.reservation_key, '/', 1)))
""")

DUE_BACKLOG_BY_DAY_SQL = _wc("""
SELECT channel, goods_issue_date, count(*) AS n_lines, count(DISTINCT document_number) AS n_documents,
       CAST(sum(quantity) AS DECIMAL(18,3)) AS total_quantity, count(*) FILTER (WHERE stock = 0) AS stockout_lines
FROM clean GROUP BY ALL
""")

TOP_DEMAND_MATERIALS_SQL = _wc("""
SELECT channel, CAST(position AS INTEGER) AS position, material, demand, n_lines FROM (
  SELECT channel, material, CAST(sum(quantity) AS DECIMAL(18,3)) AS demand, count(*) AS n_lines,
         row_number() OVER (PARTITION BY channel ORDER BY sum(quantity) DESC NULLS LAST, material) AS position
  FROM clean GROUP BY channel, material) WHERE position <= 20
""")

HEADER_SUFFIX_LOOKUP_SQL = _wc("""
SELECT d.material, CASE WHEN l.material IS NULL THEN '???' ELSE l.label END AS header_suffix
FROM (SELECT DISTINCT material FROM clean) d
LEFT JOIN (SELECT material, arg_max_null(label, line_no) AS label FROM material_labels GROUP BY material) l
  ON d.material = l.material
""")

RESTRICT_TO_DUE_MATERIALS_SQL = _wc("""
SELECT * FROM stock s WHERE trim(s.material) IN (SELECT material FROM clean WHERE material IS NOT NULL)
""")

FILL_DOWN_DOCUMENT_VALUES_SQL = _wc("""
SELECT source_file, line_no, document_number,
       coalesce(unit, first_value(unit) OVER w) AS unit,
       coalesce(goods_issue_date, first_value(goods_issue_date) OVER w) AS goods_issue_date
FROM clean WINDOW w AS (PARTITION BY source_file, document_number ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
""")

LAST_WORKING_DAYS_SQL = _wc("""
SELECT anchor, CAST(k AS INTEGER) AS k, strftime(day, '%d.%m.%Y') AS day FROM (
  SELECT anchor, day, row_number() OVER (PARTITION BY anchor ORDER BY day DESC) AS k FROM (
    SELECT a.anchor, CAST(a.anchor - INTERVAL (i) DAY AS DATE) AS day
    FROM (SELECT DISTINCT goods_issue_date AS anchor FROM clean WHERE goods_issue_date IS NOT NULL) a,
         range(1, 9) t(i)) WHERE isodow(day) <= 5) WHERE k <= 3
""")

STAGING_RESERVATIONS_SQL = _wc("""
SELECT c.source_file, c.line_no, s.line_no AS stock_line_no, c.document_number, c.material, c.quantity
FROM clean c JOIN stock s ON s.special_stock = 'E' AND s.storage_loc = '0004'
  AND s.material IS NOT DISTINCT FROM c.material AND s.quantity IS NOT DISTINCT FROM c.quantity
  AND (CASE WHEN s.reservation_key IS NOT NULL THEN trim(split_part(s.reservation_key, '/', 1)) END)
      IS NOT DISTINCT FROM c.document_number
""")

STOCK_BY_LOCATION_WIDE_SQL = WIDE_STOCK_SQL

MATERIAL_COVERAGE_SQL = _wc("""
SELECT d.material, CAST(d.demand AS DECIMAL(18,3)) AS demand,
       CAST(coalesce(s.supply, 0) AS DECIMAL(18,3)) AS supply,
       coalesce(s.supply, 0) >= coalesce(d.demand, 0) AS covered,
       CAST(greatest(coalesce(d.demand, 0) - coalesce(s.supply, 0), 0) AS DECIMAL(18,3)) AS gap
FROM (SELECT material, sum(quantity) AS demand FROM clean GROUP BY material) d
LEFT JOIN (SELECT material, """ + " + ".join(f"coalesce(loc_{loc}, 0)" for loc in SOURCE_PRIORITY)
    + """ AS supply FROM (""" + WIDE_STOCK_SQL + """)) s ON d.material = s.material
""")


UNCOVERED_LINES_SQL = """
SELECT channel, source_file, line_no, material, quantity,
       CAST(""" + " + ".join(f"coalesce(loc_{loc}, 0)" for loc in ("0007", "0003", "0750", "0005", "0021",
                                                                   "0024", "0010")) + """ AS DECIMAL(18,3))
           AS total_unreserved,
       CAST(quantity - greatest(""" + ", ".join(f"coalesce(loc_{loc}, 0)" for loc in SOURCE_PRIORITY) + """)
           AS DECIMAL(18,3)) AS shortfall
FROM (""" + ALL_WORKLISTS_SQL + """) WHERE source_loc IS NULL
"""

DOUBLE_CLAIMED_STOCK_SQL = """
SELECT material, source_loc, available, claimed, n_lines FROM (
  SELECT material, source_loc,
         CAST(max(CASE source_loc """ + " ".join(f"WHEN '{loc}' THEN loc_{loc}" for loc in SOURCE_PRIORITY) + """
                  END) AS DECIMAL(18,3)) AS available,
         CAST(sum(quantity) AS DECIMAL(18,3)) AS claimed, count(*) AS n_lines
  FROM (""" + ALL_WORKLISTS_SQL + """) WHERE source_loc IS NOT NULL GROUP BY material, source_loc)
WHERE claimed > available
"""

RECIPIENT_BACKLOG_SQL = """
SELECT p.plant, count(*) AS n_lines, count(DISTINCT t.document_number) AS n_documents,
       CAST(sum(t.quantity) AS DECIMAL(18,3)) AS total_quantity, count(t.source_loc) AS sourced_lines
FROM (""" + TRANSFER_WORKLIST_SQL + """) t
LEFT JOIN (SELECT DISTINCT code, plant FROM partners WHERE kind = 'recipient') p ON t.recipient_number = p.code
GROUP BY p.plant
"""
