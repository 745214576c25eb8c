"""Run log: start and finish events folded into one row per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISH_FIELDS = ["status", "discovery", "products", "products_with_sellers", "products_without_sellers",
                 "listings", "http", "error"]


def fold_run_log(run_events: DataFrame) -> DataFrame:
    """One row per run_id: started_at and triggered_by from the earliest start, outcome from
    the latest finish. A run with no finish stays 'running'. Duration is rounded to 0.1 s.

    One grouped pass with conditional max_by replaces the in-place update of a run table;
    partial aggregation keeps repeated events from piling up on one task. Events at the same
    instant are ordered by their contents, so the result never depends on input order.
    """
    is_start = F.col("kind") == "start"
    is_finish = F.col("kind") == "finish"
    start_ts = F.when(is_start, F.col("ts"))
    finish_ts = F.when(is_finish, F.col("ts"))
    finish = F.struct(*FINISH_FIELDS)
    folded = run_events.groupBy("run_id").agg(
        F.min(start_ts).alias("started_at"),
        F.min_by(F.struct("triggered_by"), F.when(is_start, F.struct("ts", "triggered_by"))).alias("_start"),
        F.max(finish_ts).alias("finished_at"),
        F.max_by(finish, F.when(is_finish, F.struct(F.col("ts"), finish))).alias("_finish"),
    )
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("decimal(20,0)") / F.lit(1000000)
    has_finish = F.col("finished_at").isNotNull()
    return folded.select(
        "run_id",
        "started_at",
        "finished_at",
        F.round(seconds, 1).cast("decimal(10,1)").alias("duration_s"),
        F.when(has_finish, F.col("_finish.status")).otherwise(F.lit("running")).alias("status"),
        *[F.col(f"_finish.{c}").alias(c) for c in FINISH_FIELDS[1:]],
        F.col("_start.triggered_by").alias("triggered_by"),
    )
