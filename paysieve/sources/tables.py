"""Readers for the standard tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.sources import folders


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if folders.exists(spark, table_path(data_dir, name))
        else None
    )
