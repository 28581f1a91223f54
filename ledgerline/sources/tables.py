"""Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def query_scan(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run one user SQL query over named DataFrames, once."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
