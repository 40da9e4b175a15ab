"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from feelift.sources.files import FileSystem

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir:
            if not current_dir.startswith(FileSystem(spark, configured_dir).root + "/"):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="feelift-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with a single aggregate value, such as its row count.

    An ``Observation`` would avoid the second scan, but using one makes the session's MLlib models unserializable.
    """
    df = materialize(df)
    return df, df.agg(agg_expr).collect()[0][0]


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but writes Parquet, which is smaller, supports column pruning and provides size statistics.

    The staging directory is deleted on application exit.
    """
    staging_dir = new_folder(df.sparkSession, prefix)
    df.write.parquet(staging_dir, compression="zstd")
    FileSystem(df.sparkSession, staging_dir).remove_at_exit(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)
