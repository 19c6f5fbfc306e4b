"""Joins that reconcile due lines with master data, stock, labels and movements.

Lookups are plain equi-joins: the planner broadcasts a side only when its
measured size is under the broadcast threshold, and adaptive execution splits
the partition of a hot material on the line side.  Exclusions are anti joins
whose keys match null to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.functions.expressions import (
    document_from_header,
    normalize_key,
    reservation_document,
)
from pickpath.operators.filters import approved_flag_is
from pickpath.rules import DEFAULT_RULES, Rules


def _anti_null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[Column, str]]) -> DataFrame:
    """Rows of ``left`` matching no row of ``right``; each pair is (left column, right column name)."""
    cond = None
    for left_col, right_name in pairs:
        term = left_col.eqNullSafe(right[right_name])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")


def enrich_materials(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``mrp_controller`` and ``procurement_type``; each master row gives a copy."""
    m = master.select(normalize_key("material").alias("_m_material"),
                      "mrp_controller", "procurement_type")
    return lines.join(m, lines["material"] == m["_m_material"], "left").drop("_m_material")


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None,
                     trim: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is among the keys; rows are never repeated."""
    key_col = key_col or on
    k = keys.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull())
    left_key = F.trim(F.col(on)) if trim else F.col(on)
    return df.join(k, left_key == k["_key"], "left_semi")


def reserved_at_staging(stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order-reserved stock rows at the staging location with their sales document."""
    return (stock.where((F.col("special_stock") == rules.reserved_special_stock)
                        & (F.col("storage_loc") == rules.staging_location))
                 .select(F.col("line_no").alias("stock_line_no"),
                         F.col("material").alias("_r_material"),
                         F.col("quantity").alias("_r_quantity"),
                         reservation_document("reservation_key").alias("_r_document")))


def drop_reserved_at_staging(lines: DataFrame, reserved: DataFrame) -> DataFrame:
    """Drop lines already covered by stock reserved at staging for their own order (``reserved_at_staging``).

    Material, quantity and sales document must match, null equal to null; the
    position is not compared, so one reservation removes every such line.
    """
    return _anti_null_safe(lines, reserved, [
        (lines["material"], "_r_material"),
        (lines["quantity"], "_r_quantity"),
        (lines["document_number"], "_r_document")])


def matching_reservations(lines: DataFrame, stock: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pairs of line and staging reservation that ``drop_reserved_at_staging`` uses."""
    reserved = reserved_at_staging(stock, rules)
    cond = (lines["material"].eqNullSafe(reserved["_r_material"])
            & lines["quantity"].eqNullSafe(reserved["_r_quantity"])
            & lines["document_number"].eqNullSafe(reserved["_r_document"]))
    return lines.join(reserved, cond, "inner")


def stock_by_location(stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per stock material with a ``loc_NNNN`` column per planning location.

    Each value is the quantity of the material's unreserved row at that
    location with the greatest ``line_no`` (the last export row wins; it is
    not a sum).  No such row gives 0; a null quantity on the winning row stays
    null.  One aggregation, so a single shuffle on material with map-side
    partial aggregation.
    """
    unreserved = F.col("special_stock").isNull()
    aggs = []
    for loc in rules.planning_locations:
        order = F.when(unreserved & (F.col("storage_loc") == loc), F.col("line_no"))
        aggs.append(F.max_by(F.col("quantity"), order).alias(f"_q_{loc}"))
        aggs.append(F.count(order).alias(f"_n_{loc}"))
    wide = stock.groupBy("material").agg(*aggs)
    return wide.select("material", *[
        F.when(F.col(f"_n_{loc}") == 0, F.lit(0).cast("decimal(18,3)"))
         .otherwise(F.col(f"_q_{loc}")).alias(f"loc_{loc}")
        for loc in rules.planning_locations])


def attach_location_stock(lines: DataFrame, stock: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the wide stock vector of each line's material; a material without stock gets 0."""
    wide = (stock_by_location(stock, rules).withColumnRenamed("material", "_w_material")
            .withColumn("_w_present", F.lit(True)))
    out = lines.join(wide, lines["material"] == wide["_w_material"], "left")
    for loc in rules.planning_locations:
        name = f"loc_{loc}"
        out = out.withColumn(name, F.when(F.col("_w_present").isNull(),
                                          F.lit(0).cast("decimal(18,3)")).otherwise(F.col(name)))
    return out.drop("_w_material", "_w_present")


def material_labels_last(labels: DataFrame) -> DataFrame:
    """The label of each material's last sheet row (greatest ``line_no``), null labels included."""
    return labels.groupBy("material").agg(
        F.max_by(F.col("label"), F.col("line_no")).alias("label"))


def attach_labels(lines: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES,
                  name: str = "header_suffix") -> DataFrame:
    """Set the posting-text suffix by material: last row wins, absent is '???'."""
    last = material_labels_last(labels).select(
        F.col("material").alias("_l_material"), F.col("label").alias("_l_label"))
    out = lines.join(last, lines["material"] == last["_l_material"], "left")
    return out.withColumn(
        name, F.when(F.col("_l_material").isNull(), F.lit(rules.missing_label))
               .otherwise(F.col("_l_label"))
    ).drop("_l_material", "_l_label")


def partner_lookup(partners: DataFrame, kind: str) -> DataFrame:
    """Distinct partners of one kind: ``code``, ``name`` and ``plant``."""
    return (partners.where(F.col("kind") == kind)
                    .select("code", "name", "plant").distinct())


def transfer_header(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """``header`` = document number, space, receiving plant; ``recipient_plant`` too."""
    rec = partner_lookup(partners, "recipient").select(
        F.col("code").alias("_p_code"), F.col("plant").alias("recipient_plant"))
    out = lines.join(rec, lines["recipient_number"] == rec["_p_code"], "left").drop("_p_code")
    return out.withColumn("header", F.concat(F.col("document_number"), F.lit(" "),
                                             F.col("recipient_plant")))


def customer_header(lines: DataFrame, partners: DataFrame,
                    overrides: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``header`` = document number, space, sales-office name (or a material override)."""
    off = partner_lookup(partners, "sales_office").select(
        F.col("code").alias("_o_code"), F.col("name").alias("_o_name"))
    out = lines.join(off, lines["sales_office"] == off["_o_code"], "left").drop("_o_code")
    name = F.col("_o_name")
    for material, text in overrides:
        name = F.when(F.col("material") == material, F.lit(text)).otherwise(name)
    return out.withColumn("header", F.concat(F.col("document_number"), F.lit(" "), name)).drop("_o_name")


def drop_replenished(lines: DataFrame, replenishment: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop lines of the replenished recipient whose material the plant replenishes itself."""
    listed = (replenishment.where(F.col("plant") == rules.replenishment_plant)
                           .select(normalize_key("material").alias("_rp_material")))
    cond = ((lines["material"] == listed["_rp_material"])
            & (lines["recipient_number"] == F.lit(rules.replenished_recipient)))
    return lines.join(listed, cond, "left_anti")


def keep_approved(lines: DataFrame, approvals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines a reviewer approved.  Only the exact flag approves; several approving reviews do not repeat a line."""
    ok = (approvals.where(approved_flag_is("is_booking_req", rules.approved_flag))
                   .select(F.col("channel").alias("_a_channel"),
                           F.col("document_number").alias("_a_document"),
                           F.col("doc_position").alias("_a_position")))
    cond = ((lines["channel"] == ok["_a_channel"])
            & (lines["document_number"] == ok["_a_document"])
            & (lines["doc_position"] == ok["_a_position"]))
    return lines.join(ok, cond, "left_semi")


def movement_keys(movements: DataFrame) -> DataFrame:
    """Material, sales document and signed quantity of each movement."""
    return movements.select(normalize_key("material").alias("_mv_material"),
                            document_from_header("header_text").alias("_mv_document"),
                            F.col("quantity").alias("_mv_quantity"))


def drop_already_posted(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Drop lines a movement of the same material, document and signed quantity shows as posted."""
    keys = movement_keys(movements)
    return _anti_null_safe(lines, keys, [
        (lines["material"], "_mv_material"),
        (lines["document_number"], "_mv_document"),
        (lines["quantity"], "_mv_quantity")])


def first_posted(lines: DataFrame, movements: DataFrame, name: str = "posted_on") -> DataFrame:
    """Add the day on which the first movement that shows a line as posted was entered, null without one."""
    keys = movements.select(normalize_key("material").alias("_mv_material"), document_from_header("header_text").alias("_mv_document"),
                            F.col("quantity").alias("_mv_quantity"), F.to_date("entered_at").alias(name))
    keys = keys.groupBy("_mv_material", "_mv_document", "_mv_quantity").agg(F.min(name).alias(name))
    cond = (lines["material"].eqNullSafe(keys["_mv_material"])
            & lines["document_number"].eqNullSafe(keys["_mv_document"])
            & lines["quantity"].eqNullSafe(keys["_mv_quantity"]))
    return lines.join(keys, cond, "left").drop("_mv_material", "_mv_document", "_mv_quantity")


def count_posting_movements(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Lines with at least one matching movement and ``n_movements``, repeats included.

    Movements are counted per key first, so a repeated key never multiplies
    line rows in the join.
    """
    keys = movement_keys(movements).groupBy("_mv_material", "_mv_document", "_mv_quantity").agg(
        F.count(F.lit(1)).alias("n_movements"))
    cond = (lines["material"].eqNullSafe(keys["_mv_material"])
            & lines["document_number"].eqNullSafe(keys["_mv_document"])
            & lines["quantity"].eqNullSafe(keys["_mv_quantity"]))
    return lines.join(keys, cond, "inner").drop("_mv_material", "_mv_document", "_mv_quantity")
