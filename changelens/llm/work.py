"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.session import run_dir


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for one run of a job.

    Writing a table and reading it back cuts its lineage: whatever uses it
    next survives lost executors without repeating the work before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")


# A table of ids or hashes with at most so many rows is sent whole to the executors.
BROADCAST_ROWS = 1_000_000


def if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """``df``, a narrow table that is cheap to count, marked for broadcast if it is small; else Spark shuffles it.

    A row with a list counts as many times as ``weight`` says, such as the list's length.
    """
    rows = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
