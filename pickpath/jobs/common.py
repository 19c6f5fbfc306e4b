"""Helpers shared by the jobs."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import SparkSession

from pickpath.session import output_dir


def out_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job publishes table ``name`` for the inputs in ``folder``.

    The folder's name is followed by a digest of its whole path, so equal names in different places stay apart.
    """
    whole = folder.rstrip("/")
    return f"{output_dir(spark)}/{os.path.basename(whole) or 'data'}-{sha256(whole.encode()).hexdigest()[:12]}/{name}"
