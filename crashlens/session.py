"""The shared folder jobs write to, and cutting long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job output and lineage cuts.

    In order: the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), else the SQL warehouse folder.  Every
    executor must reach it, so on a cluster it must be shared storage.
    """
    folder = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return folder.rstrip("/")


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and continue from the stored copy.

    Uses a reliable checkpoint when the session has a checkpoint folder,
    else a Parquet copy in the shared folder.  Either survives the loss of
    executors, unlike a local checkpoint.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_folder(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kept_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again, for results that several later steps read in part."""
    path = f"{shared_folder(spark)}/kept/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
