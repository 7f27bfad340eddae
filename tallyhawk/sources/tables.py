"""The input tables: one Parquet file or folder per table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.schemas import TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.TABLES` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))
