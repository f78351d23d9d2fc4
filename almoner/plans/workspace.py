"""Where jobs put their outputs and checkpoints.

Jobs write to a folder that every executor can reach. By default that is a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); callers may pass their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/almoner/{job}/{uuid.uuid4().hex}"


def read_if_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if a previous run committed it, else None."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return None
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing an uncommitted attempt) and read it
    back, which also cuts the lineage for whatever reads the result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
