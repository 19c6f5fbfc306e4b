"""Reading the input tables of one data folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.session import materialize

TABLE_NAMES = (
    "due_report", "material_master", "stock", "movements", "material_labels",
    "replenishment", "partners", "approvals", "bins", "receipts",
    "production_orders", "kanban_cycles", "issue_documents", "issue_lines",
    "open_demands", "supply_lots",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def files_version(*frames: DataFrame) -> str:
    """A key that stays while the files behind some tables do, and changes when one is added, replaced or removed.

    Files are only listed: without its content, a binary file is one row of path, length and time.
    """
    paths = sorted({unquote(path) for frame in frames for path in frame.inputFiles()})
    if not paths:
        return "empty"
    # Names are taken as they are, not as patterns.
    literal = [re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]
    files = frames[0].sparkSession.read.format("binaryFile").load(literal).select("path", "length", "modificationTime")
    return files.agg(F.hex(F.expr("bit_xor(xxhash64(*))"))).first()[0]


@dataclass
class Inputs:
    """Lazily read input tables of one folder; each is read on first use."""

    spark: SparkSession
    folder: str
    derived: dict[Hashable, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def once(self, name: str, settings: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` derives from these tables with ``settings``, written on first use and shared by later ones."""
        key = (name, settings)
        if key not in self.derived:
            self.derived[key] = materialize(build(), name)
        return self.derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            df = read_table(self.spark, self.folder, name)
            object.__setattr__(self, name, df)
            return df
        raise AttributeError(name)

    def replace(self, **frames: DataFrame) -> "Inputs":
        """The same inputs with some tables swapped for other frames."""
        other = Inputs(self.spark, self.folder)
        for key, value in self.__dict__.items():
            if key in TABLE_NAMES:
                object.__setattr__(other, key, value)
        for key, value in frames.items():
            object.__setattr__(other, key, value)
        return other
