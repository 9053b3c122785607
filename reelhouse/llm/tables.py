"""Intermediate tables on shared storage, and joins that survive very common keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.store import storage_root


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared storage root and read back.

    This cuts the lineage, so an executor lost later costs only its own tasks,
    and it gives the optimizer the true size of the table.
    """
    path = f"{storage_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def parts_for(total: int, per_part: int) -> int:
    """How many partitions keep each one near ``per_part``."""
    return max(1, -(-total // per_part))
