"""Date-partitioned Parquet tables: replace whole dates, and empty dates that lost all rows."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.session import materialize


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been written (it has a commit marker or data)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not f.getPath().getName().startswith(".") for f in fs.listStatus(hadoop_path))


def by_date(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Bring rows of a date together before a partitioned write: adaptive execution splits
    large dates and merges small ones, so a date gets a few files instead of one per task."""
    return df.hint("rebalance", column)


def overwrite_dates(df: DataFrame, path: str, column: str = "snapshot_date") -> None:
    """Write ``df`` partitioned by ``column``, replacing only the dates present in it."""
    (
        by_date(df, column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def replace_all(df: DataFrame, path: str, column: str = "snapshot_date") -> None:
    """Rewrite the whole table at ``path`` partitioned by ``column``; dates absent from
    ``df`` disappear."""
    (
        by_date(df, column).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def empty_dates(spark: SparkSession, path: str, schema: T.StructType, dates: Iterable[dt.date],
                column: str = "snapshot_date") -> None:
    """Empty the given date partitions of the table at ``path``.

    A dynamic overwrite only replaces dates that received rows, so a date whose rows all
    disappeared is overwritten with no rows through Spark's static-partition INSERT
    OVERWRITE, the same commit protocol as any other write.
    """
    dates = sorted(set(dates))
    if not dates:
        return
    name = f"pricelake_clear_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != column]
    part = [f for f in schema.fields if f.name == column]
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(T.StructType(data_cols + part))}) USING parquet "
        f"PARTITIONED BY (`{column}`) LOCATION '{path}'"
    )
    try:
        select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = DATE'{d.isoformat()}') "
                f"SELECT {select} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_dates(df: DataFrame, path: str, schema: T.StructType, stored: Iterable[dt.date],
                  column: str = "snapshot_date") -> None:
    """Replace the dates of ``df`` in the table at ``path``, and empty those of the ``stored``
    dates that ``df`` has no rows for. With stored dates, the rows are written aside first, so
    that they are computed once although their dates are read before the table is touched."""
    stored = sorted(set(stored))
    if stored:
        df = materialize(df, "fresh-dates")
        present = {r[0] for r in df.select(column).distinct().collect()}
        empty_dates(df.sparkSession, path, schema, [d for d in stored if d not in present], column)
    overwrite_dates(df, path, column)
