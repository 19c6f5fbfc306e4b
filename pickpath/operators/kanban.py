"""Kanban control cycles: container lookup and resizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_kanban(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Container size and count of each request's cycle (material, plant, supply area); null when absent."""
    c = cycles.select(F.col("material").alias("_k_material"), F.col("plant").alias("_k_plant"),
                      F.col("supply_area").alias("_k_area"), "container_size", "container_count").distinct()
    cond = ((requests["material"] == c["_k_material"]) & (requests["plant"] == c["_k_plant"])
            & (requests["supply_area"] == c["_k_area"]))
    return requests.join(c, cond, "left").drop("_k_material", "_k_plant", "_k_area")


def resize_kanban(changes: DataFrame) -> DataFrame:
    """Every container's lock and delete state after a change of container count.

    ``changes`` holds material, plant, supply_area, ``new_count`` and
    ``previous_count``.  A new count of 1 is stored as 2 with container 1
    locked but kept; otherwise containers ``new`` to ``previous - 1`` are
    locked and deleted.  Containers run from 0 to the larger of the previous
    and stored counts, minus one.
    """
    n, p = F.col("new_count"), F.col("previous_count")
    stored = F.when(n == 1, F.lit(2)).otherwise(n)
    rows = changes.withColumn("stored_count", stored.cast("int")).withColumn(
        "container_idx", F.explode(F.sequence(F.lit(0), F.greatest(p, F.col("stored_count")) - 1)))
    i = F.col("container_idx")
    one = n == 1
    deleted = F.when(one, (i >= 2) & (i <= p - 1)).otherwise((i >= n) & (i <= p - 1))
    locked = F.when(one, ((i == 1)) | ((i >= 2) & (i <= p - 1))).otherwise((i >= n) & (i <= p - 1))
    return rows.select("material", "plant", "supply_area", i.cast("int").alias("container_idx"),
                       "stored_count", locked.alias("locked"), deleted.alias("deleted"))
