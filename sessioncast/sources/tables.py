"""Locating the input tables and the job's shared working folder."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream state.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``). A local
    session that names none gets one under its SQL warehouse folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    chosen = posixpath.join(warehouse.rstrip("/"), "_sessioncast_checkpoints")
    spark.sparkContext.setCheckpointDir(chosen)
    spark.conf.set("spark.checkpoint.dir", chosen)
    return chosen


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of one job inside the work folder; ``fresh`` adds a unique run folder."""
    base = posixpath.join(work_dir(spark), "sessioncast", job)
    return posixpath.join(base, uuid.uuid4().hex) if fresh else base


def standing_dir(spark: SparkSession, job: str, tables_dir: str, origin: DataFrame) -> str:
    """Folder of a job's standing tables for one tables folder.

    The tables grew out of ``origin``; if its rows change, the job gets another folder and starts afresh.
    """
    found = origin.agg(F.count("*"), F.sum(F.xxhash64(*origin.columns).cast("decimal(38,0)"))).first()
    name = hashlib.sha256(f"{tables_dir.rstrip('/')} {tuple(found)}".encode()).hexdigest()[:16]
    return posixpath.join(job_dir(spark, job), name)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``; one whose first writing was cut off does not count."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Used for tables that a job reads several times and that are much smaller
    than its inputs; recomputation after a lost executor then starts here.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
