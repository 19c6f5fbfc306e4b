"""Jobs of the posting side: approvals, postings, bins, ledgers and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.jobs.common import out_path
from pickpath.jobs.order_jobs import purchase_order_proposal
from pickpath.operators import documents as docs
from pickpath.plans import insights
from pickpath.plans import interface_files as files
from pickpath.plans import postings as post
from pickpath.plans import worklists as wl
from pickpath.rules import DEFAULT_RULES, Rules
from pickpath.schemas import MOVEMENT_SCHEMA, POSTING_COLUMNS, QTY, REVIEWED_COLUMNS
from pickpath.sinks.tables import read_snapshot, write_snapshot
from pickpath.session import materialize
from pickpath.tables import Inputs

POSTINGS = "postings"
POSTED_DOCUMENTS = "posted_documents"
REFUSED = "refused_lines"
REFUSED_ISSUES = "refused_issue_lines"
INTERFACE_FILES = "interface_files"


def _publish_postings(spark: SparkSession, folder: str, channels, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write postings, the posted documents and refused lines per channel; return the postings."""
    inputs = Inputs(spark, folder)
    approved = materialize(post.approved_in_order(inputs, rules, channels=channels), "approved-lines")
    postings = post.postings_from_approved(approved, inputs.partners, inputs.bins, rules).select(*POSTING_COLUMNS)
    day = rules.as_of
    path = out_path(spark, folder, POSTINGS)
    write_snapshot(postings, path, day, channels)
    published = read_snapshot(spark, path, day, list(channels)).select(*POSTING_COLUMNS)
    documents = published.where(F.col("leg") == "313").groupBy("channel", "document_number").agg(
        F.first("document_header").alias("document_header"), F.count(F.lit(1)).alias("lines"))
    write_snapshot(documents, out_path(spark, folder, POSTED_DOCUMENTS), day, channels)
    refused = post.split_refused(approved)[1].select(
        "channel", "source_file", "line_no", "document_number", "doc_position", "material")
    write_snapshot(refused, out_path(spark, folder, REFUSED), day, channels)
    return published


def posting_run(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approved transfer and customer lines as two-leg postings to staging, published for the day."""
    return _publish_postings(spark, folder, ("transfer", "customer"), rules)


def stairs_posting_run(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approved stairs lines as postings, published under channel stairs."""
    return _publish_postings(spark, folder, ("stairs",), rules)


def approved_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist lines a reviewer approved, over all three channels."""
    inputs = Inputs(spark, folder)
    return post.approved_lines(wl.all_worklists(inputs, columns=REVIEWED_COLUMNS), inputs.approvals).select(
        "channel", "source_file", "line_no", "document_number", "doc_position", "material", "quantity",
        "source_loc", "header", "header_suffix", "is_booking_req", "rank")


def bin_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Bins for approved transfer and customer lines supplied from the bin-managed location."""
    inputs = Inputs(spark, folder)
    approved = post.approved_in_order(inputs, channels=("transfer", "customer"))
    return post.bin_assignment(post.split_refused(approved)[0], inputs.bins)


def document_line_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Line numbers and first/last/multiple flags of approved lines per document."""
    columns = ("channel", "source_file", "line_no", "document_number", "doc_position", "source_loc", "header_suffix", "rank")
    out = docs.line_positions(post.approved_in_order(Inputs(spark, folder), columns=columns))
    return out.select("channel", "document_number", "doc_position", "position", "line_count",
                      "is_first", "is_last", "is_multiple")


def document_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per worklist document: line count, quantities in order, first header and rank."""
    columns = ("channel", "source_file", "line_no", "document_number", "quantity", "header", "rank")
    out = docs.group_documents(wl.all_worklists(Inputs(spark, folder), columns=columns))
    return out.select("channel", "document_number", "line_count", "quantities", "header", "first_rank")


def special_shipping_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, whether an approved line needs courier paperwork."""
    inputs = Inputs(spark, folder)
    columns = ("channel", "material", "source_loc", "header_suffix", "rank")
    return post.special_shipping_alert(post.approved_in_order(inputs, columns=columns), inputs.material_labels)


def posting_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Material documents and transfer orders from posting confirmations, saved as two lists."""
    ledger = docs.posting_ledger(Inputs(spark, folder).receipts)
    path = out_path(spark, folder, "ledger")
    ledger.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select("receipt_no", "movement_type", "kind", "number")


def failed_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Posting confirmations without a usable document number."""
    return docs.failed_receipts(Inputs(spark, folder).receipts)


def posting_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both legs of each posted document move the same quantity per material."""
    inputs = Inputs(spark, folder)
    approved = post.approved_in_order(inputs, channels=("transfer", "customer"))
    out = post.balance_check(post.postings_from_approved(approved, inputs.partners, inputs.bins))
    return out.select("channel", "document_number", "material", F.col("out_qty").cast(QTY).alias("out_qty"),
                      F.col("in_qty").cast(QTY).alias("in_qty"), "balanced")


def postings_as_movements(postings: DataFrame, channel: str = "customer") -> DataFrame:
    """Inbound legs of a posting run as goods movements, to feed the next run."""
    legs = postings.where((F.col("channel") == channel) & (F.col("leg") == "315"))
    return legs.select(*[
        (F.col(f.name) if f.name in ("material", "quantity") else
         F.col("item_text").alias("header_text") if f.name == "header_text" else
         F.lit("315").alias("movement_type") if f.name == "movement_type" else
         F.lit(None).cast(f.dataType).alias(f.name))
        for f in MOVEMENT_SCHEMA.fields])


def worklist_after_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The next customer worklist after today's customer postings are fed back as movements."""
    inputs = Inputs(spark, folder)
    # Both runs start from the same lines, so the report is flattened once.
    clean = wl.shared_lines(inputs, columns=REVIEWED_COLUMNS)
    worklists = wl.all_worklists(inputs, columns=REVIEWED_COLUMNS, channels=("transfer", "customer"), clean=clean)
    postings = post.posting_run(worklists, inputs.approvals, inputs.partners, inputs.bins)
    fed = inputs.movements.select(*[F.col(f.name).cast(f.dataType) for f in MOVEMENT_SCHEMA.fields]
                                  ).unionByName(postings_as_movements(postings))
    columns = ("source_file", "line_no", "document_number", "doc_position", "material", "quantity", "source_loc", "rank")
    return wl.customer_worklist(inputs, clean=clean, movements=fed, columns=columns).select(*columns)


def open_transfers_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose inbound leg at staging is missing or short."""
    return insights.open_transfers_in_transit(Inputs(spark, folder).movements)


def movement_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per sales document and material."""
    return insights.movement_document_keys(Inputs(spark, folder).movements)


def movement_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Movement rows repeated by overlapping exports."""
    return insights.movement_duplicates(Inputs(spark, folder).movements)


def late_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements entered more than one day after posting."""
    return insights.late_movements(Inputs(spark, folder).movements)


def location_stock_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unreserved and reserved stock per plant and location."""
    return insights.location_stock_totals(Inputs(spark, folder).stock)


def approval_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines reviewed twice or with an unclear decision."""
    return insights.approval_conflicts(Inputs(spark, folder).approvals)


def distinct_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stock grid rows after switching the decimal mark, with their count."""
    return insights.distinct_stock_rows(Inputs(spark, folder).stock)


def goods_issue_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Goods issues to a cost centre: lines with material, quantity and location,
    documents with text, plant and cost centre."""
    inputs = Inputs(spark, folder)
    return post.issue_documents(inputs.movements, inputs.partners)


#: The same in SQL, over a table posting_run (document_number, material, leg, quantity) and the movements.
RESUME_POSTING_RUN_SQL = f"""
WITH planned AS (
  SELECT document_number, trim(material) AS material, leg, quantity, count(*) AS planned
  FROM ({post.POSTING_RUN_SQL}) GROUP BY ALL),
booked AS (
  SELECT split_part(header_text, ' ', 1) AS document_number, trim(material) AS material, movement_type AS leg,
         abs(quantity) AS quantity, count(*) AS booked
  FROM (SELECT DISTINCT * FROM movements)
  WHERE movement_type IN ('313', '315') AND header_text IS NOT NULL GROUP BY ALL)
SELECT p.document_number, p.material, p.leg, p.quantity, planned, coalesce(booked, 0) AS booked,
       planned - coalesce(booked, 0) AS open_postings
FROM planned p LEFT JOIN booked b
  ON p.document_number = b.document_number AND p.material = b.material AND p.leg = b.leg
     AND p.quantity IS NOT DISTINCT FROM b.quantity
WHERE planned > coalesce(booked, 0)
"""


def resume_posting_run(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Postings of the day still to be entered after an interrupted run, by document, material, leg and quantity.

    Planned postings are counted against the movements that name their document. A leg is open as often as it is
    planned more often than booked; movements that overlapping exports repeat count once.
    """
    key = ["document_number", "material", "leg", "quantity"]
    planned = (posting_run(spark, folder, rules).withColumn("material", F.trim("material"))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("planned")))
    moved = Inputs(spark, folder).movements.distinct().where(
        F.col("movement_type").isin(rules.outbound_movement, rules.inbound_movement) & F.col("header_text").isNotNull())
    booked = (moved.select(F.substring_index("header_text", " ", 1).alias("document_number"),
                           F.trim("material").alias("material"), F.col("movement_type").alias("leg"),
                           F.abs("quantity").cast(planned.schema["quantity"].dataType).alias("quantity"))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("booked")))
    both = planned.alias("p").join(booked.alias("b"), [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key], "left")
    found = both.select(*[f"p.{k}" for k in key], "planned", F.coalesce("booked", F.lit(0)).cast("long").alias("booked"))
    return found.withColumn("open_postings", F.col("planned") - F.col("booked")).where("open_postings > 0")


def posting_interface_export(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The day's postings, goods issues and purchase orders as text files for a posting interface.

    Each document type is a folder of text files, whose lines are in order when the files are read by name. Refused
    goods-issue lines go to a table with the reason. A rerun replaces the day's files, also by empty ones.
    """
    inputs = Inputs(spark, folder)
    day = f"run_date={rules.as_of.isoformat()}"
    issues = materialize(files.checked_issue_lines(inputs.issue_lines, inputs.issue_documents), "issue-lines")
    (issues.where("refused is not null").select("line_no", "issue_no", "material", "quantity", "refused")
     .write.mode("overwrite").parquet(f"{out_path(spark, folder, REFUSED_ISSUES)}/{day}"))
    lines = materialize(
        files.interface_lines(posting_run(spark, folder, rules), "transfer", files.TRANSFER_FIELDS, ["run_order"])
        .unionByName(files.interface_lines(issues.where("refused is null"), "goods_issue", files.ISSUE_FIELDS,
                                           ["issue_no", "line_no"]))
        .unionByName(files.interface_lines(purchase_order_proposal(spark, folder, rules), "purchase_order",
                                           files.ORDER_FIELDS, ["order_number", "line_in_order"])), "interface-lines")
    for kind in ("transfer", "goods_issue", "purchase_order"):
        (lines.where(F.col("document_type") == kind).repartitionByRange("line_no").sortWithinPartitions("line_no")
         .select("record").write.mode("overwrite").text(f"{out_path(spark, folder, INTERFACE_FILES)}/{day}/{kind}"))
    return lines
