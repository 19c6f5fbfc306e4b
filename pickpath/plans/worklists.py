"""The three channel worklists: which open lines to stage, and from where.

All three start from the cleaned due list and share the reconciliation
steps: master data, in-house families, the header, reservations at staging,
the wide location stock, fully staged lines, the source location and the
header suffix.  The transfer channel then drops in-house stock-outs and lines
the receiving plant replenishes itself; the customer channel drops lines that
past movements show as already posted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.functions.expressions import normalize_key, null_safe_not
from pickpath.operators.allocation import choose_source_location
from pickpath.operators.filters import (
    drop_fully_staged,
    drop_inhouse_families,
    drop_inhouse_stockouts,
    is_distant_stockout,
    is_inhouse_family,
)
from pickpath.operators.reconcile import (
    attach_labels,
    attach_location_stock,
    customer_header,
    drop_already_posted,
    drop_replenished,
    drop_reserved_at_staging,
    enrich_materials,
    first_posted,
    keep_approved,
    reserved_at_staging,
    transfer_header,
)
from pickpath.operators.windows import global_rank, rank_subsets
from pickpath.plans.cleaning import clean_due_list
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import CLEAN_LINE_COLUMNS, WORKLIST_TABLE_COLUMNS
from pickpath.session import materialize
from pickpath.tables import Inputs

CHANNELS = ("transfer", "customer", "stairs")

RANK_KEYS = ("goods_issue_date", "document_number", "source_file", "line_no")


def rank_order():
    """Sort order of a worklist: goods-issue date (nulls last), document, file, line."""
    return (F.asc_nulls_last("goods_issue_date"), F.asc_nulls_first("document_number"),
            F.asc("source_file"), F.asc("line_no"))


def channel_lines(inputs: Inputs, channel: str, rules: Rules = DEFAULT_RULES,
                  clean: DataFrame | None = None) -> DataFrame:
    """Cleaned due lines of one channel."""
    lines = clean if clean is not None else clean_due_list(inputs.due_report, rules)
    return lines.where(F.col("channel") == channel)


def material_facts(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Master data, wide location stock and header suffix of every material that has any; a row per master row."""
    named = [inputs.material_master.select(normalize_key("material").alias("material")),
             inputs.stock.select("material"), inputs.material_labels.select("material")]
    out = reduce(DataFrame.unionByName, named).where(F.col("material").isNotNull()).distinct()
    out = enrich_materials(out, inputs.material_master)
    out = attach_location_stock(out, inputs.stock, rules)
    return attach_labels(out, inputs.material_labels, rules)


def attach_facts(lines: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add what ``material_facts`` holds; a material without any has stock 0 and the missing label."""
    out = lines.join(facts.withColumnRenamed("material", "_f_material"), F.col("material") == F.col("_f_material"), "left")
    absent = {f"loc_{loc}": F.lit(0).cast("decimal(18,3)") for loc in rules.planning_locations}
    absent["header_suffix"] = F.lit(rules.missing_label)
    return out.withColumns({name: F.when(F.col("_f_material").isNull(), value).otherwise(F.col(name))
                            for name, value in absent.items()}).drop("_f_material")


def locate_sources(lines: DataFrame, inputs: Inputs, rules: Rules = DEFAULT_RULES,
                   family_drop: bool = True) -> DataFrame:
    """Master data, labels, reservation and stock reconciliation shared by every channel.

    Drops lines reserved at staging, adds master data (a copy per master row),
    the wide location stock and the header suffix, optionally drops in-house
    families, drops fully staged lines and picks the source location.  What is
    known of a material is put together first, so that lines, which outnumber
    materials by far, are shuffled by material only once.  Whether a product is
    of an in-house family is noted before, so that the shuffles carry its name
    only if the result has it.  What is known of materials and the reservations
    are written once for all channels: they are far smaller than the lines, and
    once their size is known, lines need no shuffle to meet those that fit into
    memory.
    """
    if "inhouse_family" not in lines.columns:
        lines = lines.withColumn("inhouse_family", is_inhouse_family(rules))
    reserved = inputs.once("reservations", rules,
                           lambda: reserved_at_staging(inputs.stock, rules).drop("stock_line_no").distinct())
    out = drop_reserved_at_staging(lines, reserved)
    out = attach_facts(out, inputs.once("material-facts", rules, lambda: material_facts(inputs, rules)), rules)
    if family_drop:
        out = drop_inhouse_families(out, rules, F.col("inhouse_family"))
    out = drop_fully_staged(out.drop("inhouse_family"))
    return choose_source_location(out, rules.source_priority)


def rank_worklist(df: DataFrame) -> DataFrame:
    """Add ``rank``: goods-issue date (nulls last), document, file and line.

    Repeated rows of one line share a rank.
    """
    return global_rank(df, rank_order(), "rank", method="rank", keys=RANK_KEYS)


def _finish(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The ranked worklist, or only ``columns`` of it, so that the rank moves no others."""
    wanted = [c for c in WORKLIST_TABLE_COLUMNS if columns is None or c in columns]
    held = dict.fromkeys([*(c for c in wanted if c != "rank"), *RANK_KEYS])
    return rank_worklist(df.select(*held)).select(*wanted)


def transfer_lines(inputs: Inputs, rules: Rules = DEFAULT_RULES, clean: DataFrame | None = None) -> DataFrame:
    """Transfer lines that still need stock moved to staging, not yet ranked."""
    lines = channel_lines(inputs, "transfer", rules, clean)
    out = locate_sources(lines, inputs, rules)
    out = drop_inhouse_stockouts(out, rules)
    out = drop_replenished(out, inputs.replenishment, rules)
    return transfer_header(out, inputs.partners).drop("recipient_plant")


def transfer_worklist(inputs: Inputs, rules: Rules = DEFAULT_RULES,
                      clean: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Transfer lines that still need stock moved to staging, with a source location."""
    return _finish(transfer_lines(inputs, rules, clean), columns)


def customer_lines_before_movements(inputs: Inputs, channel: str = "customer",
                                    rules: Rules = DEFAULT_RULES,
                                    clean: DataFrame | None = None) -> DataFrame:
    """Customer-channel lines with every rule except the check against past movements."""
    lines = channel_lines(inputs, channel, rules, clean)
    return customer_header(locate_sources(lines, inputs, rules), inputs.partners, rules.header_overrides)


def customer_worklist(inputs: Inputs, rules: Rules = DEFAULT_RULES,
                      clean: DataFrame | None = None,
                      movements: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Customer-order lines not yet staged or posted."""
    mv = movements if movements is not None else inputs.movements
    # Postings and reservations are matched by the same keys, so one after the other they share a shuffle.
    lines = drop_already_posted(channel_lines(inputs, "customer", rules, clean), mv)
    return _finish(customer_lines_before_movements(inputs, "customer", rules, lines), columns)


def stairs_worklist(inputs: Inputs, rules: Rules = DEFAULT_RULES,
                    clean: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The customer rules on stairs-channel reports, without the movement check."""
    return _finish(customer_lines_before_movements(inputs, "stairs", rules, clean), columns)


#: Columns of the cleaned lines that decide what is on a worklist, its order and its headers.
DECIDING_COLUMNS = ("source_file", "line_no", "channel", "document_number", "material", "quantity", "stock", "goods_issue_date",
                    "recipient_number", "sales_office")


def shared_lines(inputs: Inputs, rules: Rules = DEFAULT_RULES, columns: Sequence[str] | None = None,
                 approved: bool = False) -> DataFrame:
    """The cleaned due list for several worklists, or for only ``columns`` of them, written once to the shared checkpoint folder.

    So the report, the largest input, is flattened once rather than per channel.  With ``approved``, only lines a reviewer
    approved are kept.
    """
    held = CLEAN_LINE_COLUMNS if columns is None else (
        *[c for c in CLEAN_LINE_COLUMNS if c in columns or c in DECIDING_COLUMNS], "inhouse_family")
    if not approved:
        return materialize(clean_due_list(inputs.due_report, rules, held), "clean-due-lines")
    lines = clean_due_list(inputs.due_report, rules, list(dict.fromkeys([*held, "doc_position"])))
    return materialize(keep_approved(lines, inputs.approvals, rules), "approved-due-lines")


def combine_channels(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of several channel results together, in channel order, duplicates kept."""
    out = None
    for channel in CHANNELS:
        if channel in frames:
            df = frames[channel]
            out = df if out is None else out.unionByName(df)
    return out


def all_worklists(inputs: Inputs, rules: Rules = DEFAULT_RULES, columns: Sequence[str] | None = None,
                  channels: Sequence[str] = CHANNELS, clean: DataFrame | None = None) -> DataFrame:
    """The channel worklists of one run, or only ``columns`` of them, from one cleaned due list (``shared_lines`` unless given)."""
    if clean is None:
        clean = shared_lines(inputs, rules, columns)
    builders = {"transfer": transfer_worklist, "customer": customer_worklist, "stairs": stairs_worklist}
    return combine_channels({channel: builders[channel](inputs, rules, clean, columns=columns) for channel in channels})


def worklists_of_days(inputs: Inputs, days: Sequence[dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The channel worklists as runs on each of ``days`` would give them, with the day as ``run_date``.

    A day's run sees only movements entered by then and has its own horizon for lines without stock. All else is the
    same on every day, so lines are reconciled, moved and sorted once, and ranked for all days together.
    """
    latest = rules.with_(as_of=max(days))
    # The last day drops the fewest lines; the others drop theirs from what it keeps.
    clean = materialize(clean_due_list(inputs.due_report, latest), "clean-due-lines")
    unposted = F.lit(None).cast("date")
    customer = first_posted(channel_lines(inputs, "customer", latest, clean), inputs.movements)
    lines = {
        "transfer": transfer_lines(inputs, latest, clean).withColumn("posted_on", unposted),
        "customer": customer_lines_before_movements(inputs, "customer", latest, customer),
        "stairs": customer_lines_before_movements(inputs, "stairs", latest, clean).withColumn("posted_on", unposted),
    }
    listed = {f"rank_{day:%Y%m%d}": null_safe_not(is_distant_stockout(rules.with_(as_of=day)))
              & (F.col("posted_on").isNull() | (F.col("posted_on") > F.lit(day))) for day in days}
    ranks = F.array(*[F.struct(F.lit(day).alias("run_date"), F.col(name).alias("rank")) for day, name in zip(days, listed)])
    columns = [c for c in WORKLIST_TABLE_COLUMNS if c != "rank"]
    return combine_channels({
        channel: rank_subsets(frame.select(*columns, "posted_on"), rank_order(), RANK_KEYS, listed)
        .select(*columns, F.explode(F.filter(ranks, lambda r: r["rank"].isNotNull())).alias("_r"))
        .select("_r.run_date", *columns, "_r.rank") for channel, frame in lines.items()})


# Reference SQL (DuckDB) of the worklists, built from shared steps over the
# cleaned due list.
_LOCS = ("0004", "0005", "0007", "0003", "0024", "0010", "0750", "0021")

# Unreserved stock per material in each planning location, the row with the greatest line_no winning.
WIDE_STOCK_SQL = "SELECT material, " + ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE special_stock IS NULL AND storage_loc = '{loc}') = 0 "
    f"THEN CAST(0 AS DECIMAL(18,3)) ELSE arg_max_null(quantity, line_no) "
    f"FILTER (WHERE special_stock IS NULL AND storage_loc = '{loc}') END AS loc_{loc}"
    for loc in _LOCS) + " FROM stock GROUP BY material"

_SHARED_STEPS_SQL = """
m AS (SELECT h.*, mm.mrp_controller, mm.procurement_type
      FROM hdr h LEFT JOIN material_master mm ON h.material = trim(mm.material)),
f5 AS (SELECT * FROM m WHERE NOT coalesce(procurement_type = 'E' AND (starts_with(product_name, 'EBR')
        OR starts_with(product_name, 'EDR') OR starts_with(product_name, 'DICHT')), false)),
res AS (SELECT material, quantity,
               CASE WHEN reservation_key IS NOT NULL THEN trim(split_part(reservation_key, '/', 1)) END AS doc
        FROM stock WHERE special_stock = 'E' AND storage_loc = '0004'),
j3 AS (SELECT * FROM {family} x WHERE NOT EXISTS (SELECT 1 FROM res r
        WHERE r.material IS NOT DISTINCT FROM x.material AND r.quantity IS NOT DISTINCT FROM x.quantity
          AND r.doc IS NOT DISTINCT FROM x.document_number)),
wide AS (""" + WIDE_STOCK_SQL + """),
j AS (SELECT x.*, """ + ", ".join(
    f"CASE WHEN w.material IS NULL THEN CAST(0 AS DECIMAL(18,3)) ELSE w.loc_{loc} END AS loc_{loc}"
    for loc in _LOCS) + """
      FROM j3 x LEFT JOIN wide w ON x.material = w.material),
f6 AS (SELECT * FROM j WHERE NOT coalesce(stock <> 0 AND stock = loc_0004, false)),
src AS (SELECT *, CASE WHEN loc_0007 >= quantity THEN '0007' WHEN loc_0003 >= quantity THEN '0003'
                       WHEN loc_0750 >= quantity THEN '0750' WHEN loc_0005 >= quantity THEN '0005' END AS source_loc
        FROM f6),
lab AS (SELECT material, arg_max_null(label, line_no) AS label FROM material_labels GROUP BY material),
suf AS (SELECT s.*, CASE WHEN lab.material IS NULL THEN '???' ELSE lab.label END AS header_suffix
        FROM src s LEFT JOIN lab ON s.material = lab.material)
"""

_RANKED_SQL = """
SELECT channel, source_file, line_no, document_number, doc_position, material, product_name, quantity,
       unit, stock, loc_0004, goods_issue_date, header, header_suffix, source_loc, is_booking_req, author,
       procurement_type, loc_0007, loc_0003, loc_0005, loc_0750, loc_0021, loc_0024, loc_0010,
       sales_office, recipient_number, mrp_controller, recipient_name,
       rank() OVER (ORDER BY goods_issue_date NULLS LAST, document_number NULLS FIRST, source_file, line_no) AS rank
FROM {last}
"""


def _with_clean(body: str) -> str:
    from pickpath.plans.cleaning import CLEAN_DUE_LIST_SQL
    return "WITH clean AS (" + CLEAN_DUE_LIST_SQL + "),\n" + body


TRANSFER_WORKLIST_SQL = _with_clean(
    """lines AS (SELECT * FROM clean WHERE channel = 'transfer'),
hdr AS (SELECT l.*, l.document_number || ' ' || p.plant AS header FROM lines l
        LEFT JOIN (SELECT DISTINCT code, plant FROM partners WHERE kind = 'recipient') p
        ON l.recipient_number = p.code),
""" + _SHARED_STEPS_SQL.format(family="f5") + """,
f7 AS (SELECT * FROM suf WHERE NOT coalesce(stock = 0 AND procurement_type = 'E', false)),
j4 AS (SELECT * FROM f7 x WHERE NOT EXISTS (SELECT 1 FROM replenishment r
        WHERE r.plant = '0410' AND trim(r.material) = x.material AND x.recipient_number = '0000210010'))
""" + _RANKED_SQL.format(last="j4"))


def _customer_body(channel: str) -> str:
    return f"""lines AS (SELECT * FROM clean WHERE channel = '{channel}'),
hdr AS (SELECT l.*, l.document_number || ' ' || o.name AS header FROM lines l
        LEFT JOIN (SELECT DISTINCT code, name FROM partners WHERE kind = 'sales_office') o
        ON l.sales_office = o.code),
""" + _SHARED_STEPS_SQL.format(family="f5")


# Material, sales document and signed quantity of each movement.
_MOVEMENT_KEYS_SQL = """
mv AS (SELECT trim(material) AS material,
              CASE WHEN header_text IS NOT NULL THEN split_part(header_text, ' ', 1) END AS doc, quantity
       FROM movements)"""


def _customer_sql(channel: str, movement_check: bool) -> str:
    body = _customer_body(channel)
    last = "suf"
    if movement_check:
        body += "," + _MOVEMENT_KEYS_SQL + """,
j5 AS (SELECT * FROM suf x WHERE NOT EXISTS (SELECT 1 FROM mv
        WHERE mv.material IS NOT DISTINCT FROM x.material AND mv.doc IS NOT DISTINCT FROM x.document_number
          AND mv.quantity IS NOT DISTINCT FROM x.quantity))
"""
        last = "j5"
    return _with_clean(body + _RANKED_SQL.format(last=last))


CUSTOMER_WORKLIST_SQL = _customer_sql("customer", True)
STAIRS_WORKLIST_SQL = _customer_sql("stairs", False)


ALREADY_POSTED_LINES_SQL = _with_clean(_customer_body("customer") + "," + _MOVEMENT_KEYS_SQL + """,
mvk AS (SELECT material, doc, quantity, count(*) AS n FROM mv GROUP BY ALL)
SELECT x.source_file, x.line_no, x.document_number, x.material, x.quantity, k.n AS n_movements
FROM suf x JOIN mvk k ON k.material IS NOT DISTINCT FROM x.material
  AND k.doc IS NOT DISTINCT FROM x.document_number AND k.quantity IS NOT DISTINCT FROM x.quantity
""")

SOURCE_LOCATION_PER_LINE_SQL = _with_clean("hdr AS (SELECT * FROM clean),\n" + _SHARED_STEPS_SQL.format(family="m")
                                           + """
SELECT source_file, line_no, channel, material, quantity, stock, mrp_controller, procurement_type,
       loc_0004, loc_0007, loc_0003, loc_0750, loc_0005, source_loc
FROM src
""")

# The three channel worklists of the day, one after the other.
ALL_WORKLISTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({sql})" for sql in (TRANSFER_WORKLIST_SQL, CUSTOMER_WORKLIST_SQL, STAIRS_WORKLIST_SQL))

# The ranked transfer worklist cut into consecutive chunks of 500 rows.
WORKLIST_CHUNKS_SQL = """
SELECT source_file, line_no, position, (position - 1) // 500 AS chunk FROM (
  SELECT source_file, line_no, row_number() OVER (ORDER BY rank, source_file, line_no) AS position
  FROM (""" + TRANSFER_WORKLIST_SQL + """))
"""

# The daily run: the three worklists of the export day, each row carrying the run date.
DAILY_WORKLIST_RUN_SQL = "SELECT DATE '2025-06-30' AS run_date, * FROM (" + ALL_WORKLISTS_SQL + ")"
