"""Streaming listing load.

A later response can retract a whole product-day (a 404 after a 200), which an append-only
sink cannot express, and late files must never be dropped. So every micro-batch only
tells which local dates were touched; those dates are rebuilt from the bronze files with
the batch logic and replaced in the target. Rebuilding is idempotent, so replaying a batch
after a restart from the checkpoint changes nothing, and no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.silver import stg_listing_prices
from pricelake.plans import partitions
from pricelake.schemas import BRONZE, LISTING_COLUMNS, LISTINGS


def rebuild_dates(spark: SparkSession, bronze_path: str, target_path: str, dates: list) -> None:
    """Recompute the listing rows of ``dates`` from all bronze files and replace them."""
    if not dates:
        return
    bronze = spark.read.schema(BRONZE).parquet(bronze_path).filter(F.col("snapshot_date").isin(dates))
    fresh = stg_listing_prices(bronze).select(*LISTING_COLUMNS)
    stored = []
    if partitions.exists(spark, target_path):
        touched = read_listings(spark, target_path).filter(F.col("snapshot_date").isin(dates))
        stored = [r[0] for r in touched.select("snapshot_date").distinct().collect()]
    partitions.replace_dates(fresh, target_path, LISTINGS, stored)


def bronze_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of the bronze folder as they arrive, at most so many per micro-batch."""
    reader = spark.readStream.schema(BRONZE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(bronze_path)


def start(arriving: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Give every micro-batch to ``apply``: until all present files are done, or once a minute."""
    writer = arriving.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_listing_load(spark: SparkSession, bronze_path: str, target_path: str, checkpoint_path: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the bronze folder (partitioned by snapshot_date).

    With ``available_now`` it processes every file present and stops; otherwise it keeps
    running. Progress lives in ``checkpoint_path``, so a stopped stream resumes where it
    left off and each file is handled once.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        dates = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        rebuild_dates(batch.sparkSession, bronze_path, target_path, dates)

    return start(bronze_stream(spark, bronze_path, max_files_per_trigger).select("snapshot_date"), apply, checkpoint_path, available_now)


def read_listings(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.schema(LISTINGS).parquet(target_path).select(*LISTING_COLUMNS)
