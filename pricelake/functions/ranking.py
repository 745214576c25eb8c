"""Global ranking without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import materialize


def _running_counts(values: DataFrame, partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Distinct values ``_v`` with their counts ``_c``, range-partitioned (``_p``) with running
    counts ``_cum``, and each partition's total ``_t`` with the total ``_off`` of those before.

    Partition ids and counts are written once, so both results come from the same
    partitioning even though range bounds are sampled. The second has one row per partition.
    """
    n = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    running = Window.partitionBy("_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = values.repartitionByRange(n, "_v").withColumn("_p", F.spark_partition_id())
    fixed = materialize(ranged.withColumn("_cum", F.sum("_c").over(running)), "running-counts")
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = fixed.groupBy("_p").agg(F.sum("_c").alias("_t"))
    return fixed, totals.select("_p", "_t", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))


def global_rank(df: DataFrame, order: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add SQL ``RANK()`` over the whole DataFrame by ``order`` ascending, nulls last.

    An unpartitioned window would sort every row in a single task, and a range partition all
    rows of a frequent value. Instead the distinct values are counted map-side, ranked by
    the counts of smaller values, and joined back; adaptive execution splits that join where
    many rows tie.
    """
    keyed = materialize(df.withColumn("_rank_key", order), "rank")
    values = keyed.filter("_rank_key is not null").groupBy(F.col("_rank_key").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    fixed, offsets = _running_counts(values, partitions)
    ranks = fixed.join(F.broadcast(offsets), "_p").select(
        F.col("_v").alias("_rank_key"), (F.col("_off") + F.col("_cum") - F.col("_c") + 1).alias("_rank")
    )
    nulls_from = offsets.select(F.coalesce(F.sum("_t"), F.lit(0)) + 1).scalar()
    return (
        keyed.join(ranks, "_rank_key", "left")
        .withColumn(name, F.coalesce("_rank", nulls_from).cast("int"))
        .drop("_rank_key", "_rank")
    )


def exact_median(df: DataFrame, column: str, partitions: int | None = None) -> Column:
    """Exact median of a numeric column (mean of the two middle values for even counts) as a
    scalar subquery; null when there are no non-null values.

    A percentile buffer would merge every distinct value in one task. Here the values are
    counted per distinct value (map-side), range-partitioned, given running counts inside
    each partition plus the totals of earlier partitions, and the one or two middle
    positions are picked.
    """
    values = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    fixed, offsets = _running_counts(values, partitions)
    n = offsets.select(F.sum("_t")).scalar()
    low_k, high_k = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    placed = fixed.join(F.broadcast(offsets), "_p").select(
        "_v", (F.col("_off") + F.col("_cum") - F.col("_c") + 1).alias("_first"), (F.col("_off") + F.col("_cum")).alias("_last")
    )
    def holds(k: Column) -> Column:
        return (F.col("_first") <= k) & (k <= F.col("_last"))

    middle = placed.agg(
        F.max(F.when(holds(low_k), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(high_k), F.col("_v"))).alias("_hi"),
    )
    return middle.select(((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2)).scalar()
