"""Results kept on shared storage between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import shared_folder


def stored_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Writes ``table`` as Parquet below the session's shared folder and reads it again.

    A lost executor then costs no earlier step, and later steps read only the
    columns they need."""
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
