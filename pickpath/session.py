"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_DIR_KEY = "pickpath.output.dir"


def build_session(master: str | None = None, app_name: str = "pickpath",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and let the launcher decide; the
    number of shuffle partitions then comes from the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root of the tables the jobs publish.

    ``pickpath.output.dir`` when set, else a folder below the checkpoint dir.
    """
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/pickpath-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run used, below the shared checkpoint dir."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with the given schema; an empty one while nothing is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    For an intermediate result that feeds several steps: it is computed
    once instead of once per use, its lineage is cut, and it survives the
    loss of executors because the files live in the shared folder.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
