"""Loading the Parquet tables the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))
