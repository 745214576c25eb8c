"""Price-drop alerts, kept current over arriving bronze files.

An observation is a successful answer with at least one priced offer. It alerts if its lowest
price is below that of all the product's observations in the time before. As a late answer can
raise or cancel alerts after it, each micro-batch rebuilds the observations of the dates it
touches and the alerts of those dates and the following ones that look back on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.keys import latest_per_key
from pricelake.functions.money import pct
from pricelake.operators.silver import ITEMS, listings_from_responses
from pricelake.plans import partitions
from pricelake.schemas import BRONZE, MONEY, PERCENT
from pricelake.streaming.listings import bronze_stream, start

LOOKBACK_HOURS = 720
SPANS = 32  # divides the microseconds of every whole number of hours

OBSERVATIONS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("price", MONEY),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("alerted_at", T.TimestampType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("previous_low", MONEY),
        T.StructField("drop_pct", PERCENT),
    ]
)


def price_observations(bronze: DataFrame) -> DataFrame:
    """The lowest price above 0 of every successful answer and the offer that asks it; of answers
    fetched at one instant for one product, the row with the largest id counts."""
    answers = bronze.where((F.col("endpoint") == ITEMS) & (F.col("status") == 200) & F.col("product_id").isNotNull())
    # Listings are told apart by product and date; here every answer is a set of its own.
    own = answers.select("snapshot_date", F.concat_ws("|", "product_id", "id").alias("product_id"), "run_id", "fetched_at", "payload")
    lowest = (
        listings_from_responses(own).where("price > 0").groupBy("snapshot_date", "product_id", "fetched_at")
        .agg(F.min(F.struct("price", "item_id")).alias("low"))
        .select(
            "snapshot_date", F.regexp_replace("product_id", r"\|\d+$", "").alias("product_id"), F.substring_index("product_id", "|", -1).cast("long").alias("id"),
            "fetched_at", "low.item_id", "low.price",
        )
    )
    return latest_per_key(lowest, ["product_id", "fetched_at"], [F.desc("id")]).select(*OBSERVATIONS.fieldNames())


def price_drops(observations: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Observations priced below all of the product's observations in the ``hours`` before.

    Time is cut into spans, ``SPANS`` to the ``hours``. What an observation looks back on is then the
    end of one span, the whole spans after it and the start of its own. Both ends are running minima
    and a whole span is one row, so the work grows with the number of observations, and a product
    polled without pause is spread over as many tasks as it has spans.
    """
    size = hours * 3600 * 1_000_000
    length = size // SPANS
    at = F.unix_micros("fetched_at")
    timed = observations.withColumn("at", at).withColumn("span", at - F.pmod(at, F.lit(length)))
    # Each observation also serves as the past of the span that begins to forget it.
    dealt = timed.withColumn("late", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns({c: F.col(c) + F.col("late") * F.lit(size) for c in ("at", "span")})
    whole = Window.partitionBy("product_id").orderBy("span").rangeBetween(length - size, -length)
    between = timed.groupBy("product_id", "span").agg(F.min("price").alias("price")).withColumn("price", F.min("price").over(whole))
    # Placed at the end of the span, the low of the whole spans is in the past of all its observations.
    dealt = dealt.unionByName(between.withColumns({"at": F.col("span") + length, "late": F.lit(1)}), allowMissingColumns=True)
    span = Window.partitionBy("product_id", "span")
    remembered = F.min(F.when(F.col("late") == 1, F.col("price"))).over(span.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.min(F.when(F.col("late") == 0, F.col("price"))).over(span.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    low = dealt.withColumn("previous_low", F.least(remembered, earlier)).where("late = 0 and price < previous_low")
    return low.select(
        "snapshot_date", "product_id", F.col("fetched_at").alias("alerted_at"), "item_id", "price", "previous_low",
        (-pct("price", "previous_low")).cast(PERCENT).alias("drop_pct"),
    )


def _replace(fresh: DataFrame, path: str, schema: T.StructType, dates: list[dt.date]) -> None:
    spark, stored = fresh.sparkSession, []
    if partitions.exists(spark, path):
        known = spark.read.schema(schema).parquet(path).where(F.col("snapshot_date").isin(dates))
        stored = [r[0] for r in known.select("snapshot_date").distinct().collect()]
    partitions.replace_dates(fresh, path, schema, stored)


def refresh_alerts(spark: SparkSession, dates: list[dt.date], bronze_path: str, observations_path: str, alerts_path: str, hours: int = LOOKBACK_HOURS) -> None:
    """Bring observations and alerts up to date for bronze rows of the given local ``dates``."""
    if not dates:
        return
    bronze = spark.read.schema(BRONZE).parquet(bronze_path).where(F.col("snapshot_date").isin(dates))
    _replace(price_observations(bronze), observations_path, OBSERVATIONS, dates)
    days = -(-hours // 24)
    observations = spark.read.schema(OBSERVATIONS).parquet(observations_path)
    newest = observations.agg(F.max("snapshot_date")).first()[0]
    affected = sorted({d + dt.timedelta(days=k) for d in dates for k in range(days + 1) if newest and d + dt.timedelta(days=k) <= newest} | set(dates))
    near = observations.where(F.col("snapshot_date").between(affected[0] - dt.timedelta(days=days), affected[-1]))
    _replace(price_drops(near, hours).where(F.col("snapshot_date").isin(affected)), alerts_path, ALERTS, affected)


def stream_price_alerts(spark: SparkSession, bronze_path: str, observations_path: str, alerts_path: str, checkpoint_path: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the alerts over the bronze folder; they resume from ``checkpoint_path`` after a stop."""

    def apply(batch: DataFrame, _epoch: int) -> None:
        dates = [r[0] for r in batch.where(F.col("endpoint") == ITEMS).select("snapshot_date").distinct().collect()]
        refresh_alerts(batch.sparkSession, dates, bronze_path, observations_path, alerts_path)

    arriving = bronze_stream(spark, bronze_path, max_files_per_trigger).select("snapshot_date", "endpoint")
    return start(arriving, apply, checkpoint_path, available_now)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts as they stand; the date they are stored by is left out."""
    return spark.read.schema(ALERTS).parquet(alerts_path).select(*ALERTS.fieldNames()[1:])
