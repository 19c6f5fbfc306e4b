"""Remove lines that many documents share, such as menus, notices and licence headers.

Lines are counted batch by batch, as crawls deliver them. What is known of earlier batches is held in runs: tables of
line hashes with the number of documents that hold each line, sorted and split by hash. A new batch first drops the lines that
the runs already show to be common (a merge join without a shuffle, as runs share one layout) and adds the counts of the rest
as a run of its own. Whenever a level has ``FANOUT`` runs, they are merged to one of the next level. Every line is
so rewritten only as often as there are levels, and a batch never counts old text again.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.session import fresh_dir

#: Runs that a level holds before they are merged, and batches that a table of documents is read in.
FANOUT = 4
BATCHES = 8
BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def text_lines(text: Column) -> Column:
    """The lines of a text; one empty line for null."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes lines equal: blanks at both ends and the case of A-Z don't count."""
    small = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.btrim(small, F.lit(BLANKS))


def _hashes(key: Column) -> list[Column]:
    """A key's hash as two numbers; 128 bits keep different lines apart at any size."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class Run(NamedTuple):
    """Counts of documents by line, (h1, h2, n), split and sorted by hash."""

    path: str
    rows: DataFrame


class LineRuns:
    """Counts of documents by line, in levels of sorted runs; a line in ``common`` documents needs no further count."""

    def __init__(self, spark: SparkSession, common: int):
        self.spark, self.common = spark, common
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[Run]] = []

    def _runs(self) -> list[Run]:
        return [run for level in self.levels for run in level]

    def _written(self, counts: DataFrame) -> Run:
        name, path = f"line_run_{uuid.uuid4().hex}", fresh_dir(self.spark, "line-run")
        (counts.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", path).saveAsTable(name))
        rows = self.spark.table(name)
        # The name was only needed to state the layout; the files stay.
        self.spark.sql(f"DROP TABLE {name}")
        return Run(path, rows)

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read as plain files: Spark takes a union of tables split alike to be split so too, and would sum each on its own.
        return self.spark.read.schema("h1 long, h2 long, n long").parquet(*[run.path for run in runs]).groupBy(*HASH).agg(F.sum("n").alias("n"))

    def add(self, counts: DataFrame) -> None:
        """Take in a batch: each of its lines once, with the number of its documents that hold it, (h1, h2, n)."""
        for run in self._runs():
            counts = counts.join(run.rows.where(F.col("n") >= self.common).hint("merge"), HASH, "left_anti")
        new, depth = self._written(counts), 0
        while True:
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(new)
            if len(self.levels[depth]) < FANOUT:
                return
            new, self.levels[depth] = self._written(self._merged(self.levels[depth])), []
            depth += 1

    def common_lines(self) -> DataFrame:
        """Hashes of all lines that are in at least ``common`` documents."""
        return self._merged(self._runs()).where(F.col("n") >= self.common).select(*HASH)


def drop_common_lines(docs: DataFrame, common: int = 10) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with n_lines, n_dropped and the text that is ``kept``; columns of these names are replaced.

    A line goes, wherever it stands, when at least ``common`` rows hold it; blanks at its ends and the case of A-Z don't count, nor do
    repeats within a row. Empty and blank lines always stay. Null and empty texts are one empty line. Equal rows count and are
    returned each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    hashed = fresh_dir(spark, "line-hashes")
    keys = F.array_distinct(F.transform(text_lines(F.col("text")), line_key))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BATCHES)).alias("batch")
    (docs.select(batch, F.explode(keys).alias("key")).where("key <> ''").select("batch", *_hashes(F.col("key")))
     .groupBy("batch", *HASH).agg(F.count(F.lit(1)).alias("n")).write.partitionBy("batch").parquet(hashed))
    runs = LineRuns(spark, common)
    counts = spark.read.schema("h1 long, h2 long, n long, batch int").parquet(hashed)
    for number in range(BATCHES):
        runs.add(counts.where(F.col("batch") == number).select(*HASH, "n"))

    # A row is known by the hash of its id and text, so that equal rows share their dropped lines.
    row = [F.xxhash64("doc_id", "text").alias("r1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("r2")]
    placed = docs.select(*row, F.posexplode(text_lines(F.col("text"))).alias("at", "line")).withColumn("line", line_key(F.col("line")))
    found = placed.where("line <> ''").select("r1", "r2", "at", *_hashes(F.col("line"))).join(runs.common_lines(), HASH, "left_semi")
    dropped = found.groupBy("r1", "r2").agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    own = docs.drop("n_lines", "n_dropped", "kept").withColumns({"r1": row[0], "r2": row[1]})
    cut = own.join(dropped, ["r1", "r2"], "left").withColumns({
        "lines": text_lines(F.col("text")), "dropped": F.coalesce("dropped", F.array().cast("array<int>"))})
    # What lies between two dropped lines stays in one piece.
    pieces = F.transform(F.arrays_zip(F.concat(F.array(F.lit(-1)), "dropped").alias("a"), F.concat("dropped", F.array(F.size("lines"))).alias("b")),
                         lambda gap: F.slice("lines", gap["a"] + 2, gap["b"] - gap["a"] - 1))
    return cut.withColumns({"n_lines": F.size("lines").cast("long"), "n_dropped": F.size("dropped").cast("long"),
                            "kept": F.array_join(F.flatten(pieces), "\n")}).drop("r1", "r2", "lines", "dropped")
