"""Document builders: postings, ledgers and per-document summaries as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.functions.expressions import extract_document_number, posting_text
from pickpath.operators.windows import global_rank, number_within
from pickpath.rules import DEFAULT_RULES, Rules

CHANNEL_ORDER = ("transfer", "customer", "stairs")


def channel_order(col: str = "channel"):
    """Position of a channel in run order (transfer, customer, stairs)."""
    expr = F.lit(len(CHANNEL_ORDER))
    for i, name in reversed(list(enumerate(CHANNEL_ORDER))):
        expr = F.when(F.col(col) == name, F.lit(i)).otherwise(expr)
    return expr


def line_positions(lines: DataFrame, group: Sequence[str] = ("channel", "document_number"),
                   order: Sequence[str] = ("rank",), ties: Sequence[str] = ("source_file", "line_no")
                   ) -> DataFrame:
    """Position of each line in its document, its size and first/last/multiple flags."""
    out = number_within(lines, list(group), list(order), "position", "line_count", ties=ties)
    return (out.withColumn("is_first", F.col("position") == 1)
               .withColumn("is_last", F.col("position") == F.col("line_count"))
               .withColumn("is_multiple", F.col("line_count") > 1))


def group_documents(lines: DataFrame, group: Sequence[str] = ("channel", "document_number"),
                    order: str = "rank", ties: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per document: line count, quantities in line order, first line's header and rank.

    The quantity list of a document is built by one aggregate over the
    document; it is the document itself, so its size is the document's.
    """
    key = F.struct(F.col(order).alias("o"), *[F.col(t).alias(f"t{i}") for i, t in enumerate(ties)])
    grouped = lines.groupBy(*group).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col("quantity").alias("q")))).alias("_items"),
        F.min_by(F.col("header"), key).alias("header"),
        F.min(F.col(order)).alias(f"first_{order}"))
    return grouped.withColumn("quantities", F.transform("_items", lambda x: x["q"])).drop("_items")


def transfer_postings(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Two legs per approved line: out of the source location and into staging.

    The outbound leg moves from ``source_loc`` to staging with no item text;
    the inbound leg books at staging with no target and carries the line's
    posting text.  The document header is the posting text of the
    document's first line, which must be numbered (``line_in_document``)
    and carry ``posting_text`` beforehand.
    """
    firsts = lines.where(F.col("line_in_document") == 1).select(
        F.col("channel").alias("_d_channel"), F.col("document_number").alias("_d_document"),
        F.col("posting_text").alias("document_header"), F.col("rank").alias("document_rank"))
    cond = ((lines["channel"] == firsts["_d_channel"])
            & lines["document_number"].eqNullSafe(firsts["_d_document"]))
    with_doc = lines.join(firsts, cond, "left").drop("_d_channel", "_d_document")
    out_leg = F.struct(F.lit(rules.outbound_movement).alias("leg"),
                       F.col("source_loc").alias("from_loc"),
                       F.lit(rules.staging_location).alias("to_loc"),
                       F.lit(None).cast("string").alias("item_text"))
    in_leg = F.struct(F.lit(rules.inbound_movement).alias("leg"),
                      F.lit(rules.staging_location).alias("from_loc"),
                      F.lit(None).cast("string").alias("to_loc"),
                      F.col("posting_text").alias("item_text"))
    legs = with_doc.withColumn("_leg", F.explode(F.array(out_leg, in_leg)))
    return (legs.select("*", "_leg.*").drop("_leg")
                .withColumn("movement_type", F.col("leg")))


def add_posting_text(lines: DataFrame) -> DataFrame:
    """Posting text of each line: header, space, suffix."""
    return lines.withColumn("posting_text", posting_text("header", "header_suffix"))


def run_order(postings: DataFrame, name: str = "run_order") -> DataFrame:
    """Number postings in run order: channel, leg, document by first rank, line."""
    return global_rank(
        postings.withColumn("_channel_order", channel_order()),
        ["_channel_order", "leg", "document_rank", "document_number", "line_in_document"],
        name, ties=["doc_position", "source_file", "line_no"], method="row_number",
    ).drop("_channel_order")


def posting_ledger(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Material documents and transfer orders named by posting confirmations.

    Bin-managed outbound postings carry the material document in a field and
    the transfer order in the message; all others name the material document
    in the message.  A receipt without a number gives no row.
    """
    bin_managed = ((F.col("movement_type") == rules.outbound_movement)
                   & (F.col("storage_loc") == rules.bin_managed_location))
    number = extract_document_number("message")
    kinds = F.array(
        F.struct(F.lit("material_document").alias("kind"),
                 F.when(bin_managed, F.col("material_document")).otherwise(number).alias("number")),
        F.struct(F.lit("transfer_order").alias("kind"),
                 F.when(bin_managed, number).alias("number")))
    out = receipts.select("receipt_no", "movement_type", F.explode(kinds).alias("_k"))
    return (out.select("receipt_no", "movement_type", "_k.kind", "_k.number")
               .where(F.col("number").isNotNull()))


def failed_receipts(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Confirmations that name no usable document, with the reason."""
    numbered = posting_ledger(receipts, rules).select("receipt_no").distinct()
    missing = receipts.join(numbered, "receipt_no", "left_anti")
    reason = F.when(F.col("message").rlike("[0-9]"), "bad_number").otherwise("no_number")
    return missing.select("receipt_no", "movement_type", "storage_loc", "message",
                          reason.alias("reason"))


def goods_issue_documents(lines: DataFrame, headers: DataFrame, key: str = "document_number",
                          order: Sequence = ("posting_date", "entered_at"),
                          ties: Sequence = ("material", "storage_loc"),
                          default_plant: str | None = None,
                          default_cost_center: str | None = None) -> DataFrame:
    """Goods issues to a cost centre as document lines.

    ``lines`` holds one row per issued line (``key``, ``material``,
    ``quantity``, ``storage_loc``, ``plant`` and the ``order`` columns);
    ``headers`` one row per document (``key``, ``document_text``, ``plant``,
    ``cost_center``).  Every line gets its number in the document and the
    document's text, plant and cost centre; a missing header plant falls back
    to the line's plant and then to ``default_plant``, a missing cost centre
    to ``default_cost_center``.  Lines without a document key are kept with
    no number.  The numbering is the skew-safe one, so a huge document is
    not held by one task.
    """
    keyed = lines.where(F.col(key).isNotNull())
    numbered = number_within(keyed, [key], list(order), "line_in_document", "document_lines",
                             ties=list(ties))
    loose = (lines.where(F.col(key).isNull())
                  .withColumn("line_in_document", F.lit(None).cast("long"))
                  .withColumn("document_lines", F.lit(None).cast("long")))
    both = numbered.unionByName(loose)
    head = headers.select(F.col(key).alias("_h_key"), "document_text",
                          F.col("plant").alias("_h_plant"), F.col("cost_center").alias("_h_cc"))
    out = both.join(head, both[key] == head["_h_key"], "left")
    return (out.withColumn("plant", F.coalesce(F.col("_h_plant"), F.col("plant"), F.lit(default_plant)))
               .withColumn("cost_center", F.coalesce(F.col("_h_cc"), F.lit(default_cost_center)))
               .drop("_h_key", "_h_plant", "_h_cc"))
