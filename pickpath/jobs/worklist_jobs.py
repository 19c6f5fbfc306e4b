"""Jobs around the due list and the channel worklists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pickpath.jobs.common import out_path
from pickpath.operators.allocation import depleting_allocation as allocate_depleting
from pickpath.operators.allocation import allocate_demands
from pickpath.operators.documents import channel_order
from pickpath.operators.pegging import peg_demands
from pickpath.operators.reconcile import (
    attach_labels,
    count_posting_movements,
    matching_reservations,
    restrict_to_keys,
    stock_by_location,
)
from pickpath.operators.windows import fill_down
from pickpath.plans import insights, stock_levels, tracking
from pickpath.plans.cleaning import clean_due_list as clean_lines
from pickpath.plans.cleaning import fit_buckets
from pickpath.plans.worklists import (
    CHANNELS,
    customer_lines_before_movements,
    locate_sources,
)
from pickpath.plans import worklists as wl
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import QTY, WORKLIST_COLUMNS, WORKLIST_LOC_COLUMNS, WORKLIST_TABLE_COLUMNS
from pickpath.sinks.tables import append_run_status, read_snapshot, write_snapshot, write_snapshots
from pickpath.sinks.workbooks import column_widths, write_workbooks
from pickpath.session import materialize
from pickpath.tables import Inputs

SNAPSHOTS = "worklist_snapshots"
RUN_LOG = "run_status"
QUARANTINE = "due_report_quarantine"
WORKBOOKS = "worklist_workbooks"
# The last five working days up to the export day.
BACKFILL_DAYS = tuple(dt.date(2025, 6, day) for day in (24, 25, 26, 27, 30))
# Stock columns of a worklist.
LOCATIONS = ("loc_0004", *WORKLIST_LOC_COLUMNS)
# Tie breakers after the rank: repeated rows of one line share a rank.
RANK_TIES = ("source_file", "line_no", "mrp_controller", "procurement_type")


def clean_due_list(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed, flattened due lines with the site exclusions applied; cells that don't parse go to a quarantine table."""
    report = Inputs(spark, folder).due_report
    insights.quarantine(report).write.mode("overwrite").parquet(out_path(spark, folder, QUARANTINE))
    return clean_lines(report, rules)


def _publish_channel(spark: SparkSession, folder: str, channel: str, frame: DataFrame,
                     day: dt.date) -> DataFrame:
    path = out_path(spark, folder, SNAPSHOTS)
    write_snapshot(frame.withColumn("channel", F.lit(channel)), path, day, [channel])
    return read_snapshot(spark, path, day, [channel]).select(*WORKLIST_TABLE_COLUMNS)


def transfer_worklist(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transfer lines to stage, published as the day's transfer snapshot."""
    frame = wl.transfer_worklist(Inputs(spark, folder), rules)
    return _publish_channel(spark, folder, "transfer", frame, rules.as_of)


def customer_worklist(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer lines not yet staged or posted, published as the day's customer snapshot."""
    frame = wl.customer_worklist(Inputs(spark, folder), rules)
    return _publish_channel(spark, folder, "customer", frame, rules.as_of)


def stairs_worklist(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stairs-channel lines, published as the day's stairs snapshot."""
    frame = wl.stairs_worklist(Inputs(spark, folder), rules)
    return _publish_channel(spark, folder, "stairs", frame, rules.as_of)


def _publish_day(spark: SparkSession, folder: str, rules: Rules) -> dict[str, str | None]:
    """Publish the day's three snapshots and log each; returns every channel's error, None where it went well."""
    inputs = Inputs(spark, folder)
    day = rules.as_of
    # One flattening of the report feeds all three channels.
    clean = materialize(clean_lines(inputs.due_report, fit_buckets(inputs.due_report, rules)), "clean-due-lines")
    builders = {
        "transfer": lambda: wl.transfer_worklist(inputs, rules, clean),
        "customer": lambda: wl.customer_worklist(inputs, rules, clean),
        "stairs": lambda: wl.stairs_worklist(inputs, rules, clean),
    }
    path = out_path(spark, folder, SNAPSHOTS)
    statuses = []
    for channel in CHANNELS:
        started = dt.datetime.now().replace(microsecond=0)
        # Rows are counted as they are written.
        written = Observation()
        try:
            frame = builders[channel]().withColumn("channel", F.lit(channel)).observe(written, F.count(F.lit(1)).alias("rows"))
            write_snapshot(frame, path, day, [channel])
            statuses.append({"run_date": day, "channel": channel, "started_at": started,
                             "status": "ok", "rows": written.get.get("rows", 0)})
        except Exception as exc:
            statuses.append({"run_date": day, "channel": channel, "started_at": started,
                             "status": "failed", "error": f"{type(exc).__name__}: {exc}"})
    append_run_status(spark, statuses, out_path(spark, folder, RUN_LOG),
                      ["run_date", "channel", "started_at", "status", "rows", "error"])
    return {s["channel"]: s.get("error") for s in statuses}


def daily_worklist_run(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The daily collection run: three channel snapshots and one log row per channel.

    A channel that fails is logged with its error and leaves no output; the
    other channels still run.  Returns the day's published rows.
    """
    errors = _publish_day(spark, folder, rules)
    ok = [channel for channel, error in errors.items() if error is None]
    if not ok:
        raise RuntimeError(f"no channel could be published: {errors}")
    return read_snapshot(spark, out_path(spark, folder, SNAPSHOTS), rules.as_of, ok).select(
        "run_date", *WORKLIST_TABLE_COLUMNS)


def worklists_of_day(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The three worklists of the run, or only ``columns`` of them, computed (not read from a snapshot)."""
    return wl.all_worklists(Inputs(spark, folder), rules, columns)


def source_location_per_line(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every cleaned line with its master data, location stock and supplying location."""
    inputs = Inputs(spark, folder)
    lines = locate_sources(clean_lines(inputs.due_report, rules), inputs, rules, family_drop=False)
    return lines.select("source_file", "line_no", "channel", "material", "quantity", "stock",
                        "mrp_controller", "procurement_type", "loc_0004", "loc_0007", "loc_0003",
                        "loc_0750", "loc_0005", "source_loc")


def stock_by_location_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Unreserved stock per material in the eight planning locations, last row winning."""
    return stock_by_location(Inputs(spark, folder).stock)


def staging_reservations(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open lines already covered by stock reserved at staging for their own order."""
    inputs = Inputs(spark, folder)
    pairs = matching_reservations(clean_lines(inputs.due_report, rules), inputs.stock)
    return pairs.select("source_file", "line_no", "stock_line_no", "document_number", "material", "quantity")


def already_posted_lines(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer lines that past movements show as posted, with the number of matching movements."""
    inputs = Inputs(spark, folder)
    lines = customer_lines_before_movements(inputs, "customer", rules)
    out = count_posting_movements(lines, inputs.movements)
    return out.select("source_file", "line_no", "document_number", "material", "quantity", "n_movements")


def header_suffix_lookup(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Posting-text suffix of every material on the due list."""
    inputs = Inputs(spark, folder)
    materials = clean_lines(inputs.due_report, rules).select("material").distinct()
    return attach_labels(materials, inputs.material_labels).select("material", "header_suffix")


def restrict_to_due_materials(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stock rows of materials that occur on open due lines."""
    inputs = Inputs(spark, folder)
    keys = clean_lines(inputs.due_report, rules).select("material")
    return restrict_to_keys(inputs.stock, keys, "material")


def unmastered_lines(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned lines whose material has no planning master row."""
    inputs = Inputs(spark, folder)
    return insights.unmastered_lines(clean_lines(inputs.due_report, rules), inputs.material_master)


def master_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Materials with several planning master rows and whether they disagree."""
    return insights.master_conflicts(Inputs(spark, folder).material_master)


def report_number_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity texts of report lines read three ways."""
    from pickpath.functions.expressions import coerce_number, parse_grouped_decimal, parse_plain_decimal
    lines = insights.report_line_rows(Inputs(spark, folder).due_report)
    return lines.select("source_file", "line_no", F.col("quantity").alias("raw"),
                        parse_grouped_decimal("quantity").alias("grouped"),
                        parse_plain_decimal("quantity").alias("plain"),
                        coerce_number("quantity", whole=True).alias("whole"))


def reservation_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales document and position of order-reserved stock."""
    return insights.reservation_keys(Inputs(spark, folder).stock)


def due_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Report cells whose quantity, stock or date does not parse."""
    return insights.quarantine(Inputs(spark, folder).due_report)


def empty_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report columns without any value in a file."""
    return insights.empty_columns(Inputs(spark, folder).due_report)


def report_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Column captions of each report file by position."""
    return insights.report_captions(Inputs(spark, folder).due_report)


def fill_down_document_values(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unit and goods-issue date filled down from each document's first line."""
    lines = clean_lines(Inputs(spark, folder).due_report, rules)
    out = fill_down(lines, ["source_file", "document_number"], "line_no", ["unit", "goods_issue_date"])
    return out.select("source_file", "line_no", "document_number", "unit", "goods_issue_date")


def last_working_days(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each goods-issue date on the due list, the three weekdays before it."""
    lines = clean_lines(Inputs(spark, folder).due_report, rules)
    anchors = lines.select(F.col("goods_issue_date").alias("anchor")).where(
        F.col("anchor").isNotNull()).distinct()
    return insights.last_working_days(anchors, 3)


def unmatched_reservations(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order-reserved stock whose sales document is on no open due line."""
    inputs = Inputs(spark, folder)
    return insights.unmatched_reservations(inputs.stock, clean_lines(inputs.due_report, rules))


def due_backlog_by_day(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open lines and quantities per channel and goods-issue date."""
    return insights.due_backlog_by_day(clean_lines(Inputs(spark, folder).due_report, rules))


def top_demand_materials(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 20 materials with the largest open quantity per channel."""
    return insights.top_demand_materials(clean_lines(Inputs(spark, folder).due_report, rules), 20)


def material_coverage(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open quantity per material against unreserved stock at the priority locations."""
    inputs = Inputs(spark, folder)
    return insights.material_coverage(clean_lines(inputs.due_report, rules), stock_by_location(inputs.stock))


def approx_distinct_materials(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct materials per channel (HyperLogLog++, 1% relative error)."""
    lines = clean_lines(Inputs(spark, folder).due_report, rules)
    return lines.groupBy("channel").agg(
        F.approx_count_distinct("material", rsd=0.01).cast("double").alias("distinct_materials"))


def approx_quantity_quantiles(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 95th percentile of line quantity per channel and unit."""
    lines = clean_lines(Inputs(spark, folder).due_report, rules).where(F.col("quantity").isNotNull())
    g = lines.groupBy("channel", F.upper(F.trim("unit")).alias("unit")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx(F.col("quantity").cast("double"), [0.5, 0.95], 10000).alias("_p"))
    return g.select("channel", "unit", "n_lines", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def recipient_backlog(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open transfer demand per receiving plant."""
    inputs = Inputs(spark, folder)
    return insights.recipient_backlog(wl.transfer_worklist(inputs, rules), inputs.partners)


def uncovered_lines(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Worklist lines no priority location can supply in full."""
    columns = ("channel", "source_file", "line_no", "material", "quantity", "source_loc", *LOCATIONS)
    return insights.uncovered_lines(worklists_of_day(spark, folder, rules, columns))


def double_claimed_stock(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Locations claimed by several worklist lines beyond their stock."""
    columns = ("material", "quantity", "source_loc", *LOCATIONS)
    return insights.double_claimed_stock(worklists_of_day(spark, folder, rules, columns))


def depleting_allocation(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Supplying locations assigned in order while consuming stock."""
    columns = ("channel", "source_file", "line_no", "material", "quantity", "rank", *LOCATIONS)
    lines = worklists_of_day(spark, folder, rules, columns).withColumn("_channel_order", channel_order())
    out = allocate_depleting(lines)
    return out.select("channel", "source_file", "line_no", "material", "quantity", "allocated_loc",
                      F.col("remaining_after").cast(QTY).alias("remaining_after"))


def hot_material_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Open demands of all channels served in order from the supply lots, each unit promised once."""
    inputs = Inputs(spark, folder)
    return allocate_demands(inputs.open_demands, inputs.supply_lots).select(
        "line_no", "channel", "material", "quantity", "allocated_loc", "remaining_after")


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stock at the end of each day with movements, per material, plant and location."""
    inputs = Inputs(spark, folder)
    return stock_levels.stock_history(inputs.stock, inputs.movements)


def stock_projection(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stock left after each goods-issue date, and the date on which each material runs out."""
    inputs = Inputs(spark, folder)
    return stock_levels.stock_projection(clean_lines(inputs.due_report, rules), stock_by_location(inputs.stock),
                                         inputs.production_orders)


def _publish_past_days(spark: SparkSession, folder: str, days: Sequence[dt.date], rules: Rules) -> DataFrame:
    """Publish the worklists of past ``days`` as their snapshots; returns the rows, where those of one line are together."""
    rows = wl.worklists_of_days(Inputs(spark, folder), days, rules)
    write_snapshots(rows, out_path(spark, folder, SNAPSHOTS), days, CHANNELS)
    return rows


def worklist_backfill(spark: SparkSession, folder: str, days: Sequence[dt.date] = BACKFILL_DAYS,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The channel worklists of past ``days`` as runs on those days would give them, each published as its day's snapshot.

    A day's run sees only movements entered by then. Due list, master data and stock are today's.
    """
    _publish_past_days(spark, folder, days, rules)
    path = out_path(spark, folder, SNAPSHOTS)
    return reduce(DataFrame.unionByName, [read_snapshot(spark, path, day) for day in days]).select(
        "run_date", "channel", "source_file", "line_no", "document_number", "doc_position", "material", "quantity",
        "header", "source_loc", "rank")


def worklist_changes(spark: SparkSession, folder: str, days: Sequence[dt.date] = BACKFILL_DAYS,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each day's worklists add and remove against the run before, so that reviewers look only at what is new.

    The days' worklists are published as by ``worklist_backfill``.
    """
    return tracking.worklist_changes(_publish_past_days(spark, folder, days, rules), days)


def overdue_backlog(spark: SparkSession, folder: str, days: Sequence[dt.date] = BACKFILL_DAYS,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The overdue part of the due list as runs on each of ``days`` would see it."""
    lines = clean_lines(Inputs(spark, folder).due_report, rules.with_(as_of=max(days)))
    return tracking.overdue_backlog(lines, days, rules)


def line_outcomes(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every line of the due report, whether it reached its worklist or which rule dropped it."""
    return tracking.line_outcomes(Inputs(spark, folder), rules)


def document_progress(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far each due document has come: lines reviewed, approved, sent and received at staging."""
    inputs = Inputs(spark, folder)
    return tracking.document_progress(clean_lines(inputs.due_report, rules), inputs.approvals, inputs.movements, rules)


def demand_pegging(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The stock lots and production orders that will cover each open demand, and from when on."""
    inputs = Inputs(spark, folder)
    return peg_demands(inputs.open_demands, inputs.supply_lots, inputs.production_orders, rules)


def stock_ageing(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How long the current stock has been lying in each location, by day of arrival."""
    inputs = Inputs(spark, folder)
    return stock_levels.stock_ageing(inputs.stock, inputs.movements, rules)


def worklist_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked transfer worklist cut into consecutive chunks of 500 rows."""
    from pickpath.operators.windows import assign_chunks
    frame = wl.transfer_worklist(Inputs(spark, folder))
    out = assign_chunks(frame, 500, ["rank"], ties=list(RANK_TIES))
    return out.select("source_file", "line_no", "position", "chunk")


def worklist_workbooks(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The day's reviewable worklists as one workbook per channel, and their manifest.

    Rows are the published rows of the daily run in rank order, with the 26
    worklist columns as captions; a channel without rows still gets a file
    with captions.  A channel that could not be computed stops the job, so its
    workbook never looks like one of a quiet day.  The manifest (one row per
    channel and column: row count and column width) is published next to the
    files and returned.
    """
    failed = {channel: error for channel, error in _publish_day(spark, folder, rules).items() if error}
    if failed:
        raise RuntimeError(f"no workbooks, as channels failed: {failed}")
    day = rules.as_of
    rows = read_snapshot(spark, out_path(spark, folder, SNAPSHOTS), day).select(*WORKLIST_TABLE_COLUMNS)
    base = f"{out_path(spark, folder, WORKBOOKS)}/run_date={day.isoformat()}"
    widths_path = base + "/manifest"
    (column_widths(rows, "channel", WORKLIST_COLUMNS, keys=CHANNELS)
        .write.mode("overwrite").parquet(widths_path))
    manifest = spark.read.parquet(widths_path)
    # One row per channel and column: a bounded table, read to set the widths.
    widths: dict[str, list[int]] = {}
    for r in manifest.orderBy("channel", "column_pos").collect():
        widths.setdefault(r["channel"], []).append(r["width"])
    files = write_workbooks(rows, base + "/files", "channel", WORKLIST_COLUMNS, ["rank"],
                            ties=RANK_TIES, keys=CHANNELS, sheet="worklist", widths=widths)
    files.write.mode("overwrite").parquet(base + "/written")
    return manifest.select("channel", "column_name", "rows", "width")
