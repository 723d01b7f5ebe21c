"""Reading sheet exports and request tables, and finding the job's work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Sheet exports and request tables a job may read, by file stem.
SHEETS = ("invoice_list", "order_list", "stock_list", "user_list", "event_list", "event_txns")
REQUESTS = ("quote_requests", "confirm_requests", "event_requests", "txn_requests", "login_attempts")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One export or request table, stored as ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It comes from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder), so every executor can read what another one wrote.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{work_dir(spark)}/sewaflow/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's ``checkpoint()`` folder at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/sewaflow/rdd-checkpoints")
