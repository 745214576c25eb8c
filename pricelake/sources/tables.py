"""Parquet inputs read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """A table is either ``base/name.parquet`` or a folder ``base/name``."""
    folder = f"{base.rstrip('/')}/{name}"
    return f"{folder}.parquet" if path_exists(spark, f"{folder}.parquet") else folder


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; its schema is declared, so nothing is inferred."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(spark, base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
