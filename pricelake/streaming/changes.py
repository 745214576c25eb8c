"""Change feed of offers, kept current over arriving bronze files.

A late or withdrawn response changes its own date and what the product's next date is compared
with. Every micro-batch therefore rebuilds the listing dates it touches and then the feed's dates
that follow from them, both as whole partitions. Repeating a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.offers import listing_changes, product_calendar
from pricelake.operators.silver import ITEMS
from pricelake.plans import partitions
from pricelake.schemas import MONEY
from pricelake.streaming.listings import bronze_stream, read_listings, rebuild_dates, start

CHANGES = T.StructType(
    [
        T.StructField("change_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("changed_columns", T.ArrayType(T.StringType())),
        T.StructField("price", MONEY),
        T.StructField("original_price", MONEY),
        T.StructField("free_shipping", T.BooleanType()),
        T.StructField("logistic_type", T.StringType()),
        T.StructField("listing_type_id", T.StringType()),
    ]
)


def refresh_changes(spark: SparkSession, touched: DataFrame, bronze_path: str, listings_path: str, feed_path: str) -> None:
    """Bring listings and feed up to date for the ``touched`` product-days."""
    dates = [r[0] for r in touched.select("snapshot_date").distinct().collect()]
    if not dates:
        return
    rebuild_dates(spark, bronze_path, listings_path, dates)
    listings = read_listings(spark, listings_path)
    # A changed date is also what each of its products' next date was compared with.
    calendar = product_calendar(listings).select("product_id", F.col("snapshot_date").alias("later"))
    following = touched.join(calendar, "product_id").where("later > snapshot_date").groupBy("product_id", "snapshot_date").agg(F.min("later").alias("later"))
    affected = sorted({*dates, *[r[0] for r in following.select("later").distinct().collect()]})
    stored = []
    if partitions.exists(spark, feed_path):
        known = read_changes(spark, feed_path).where(F.col("change_date").isin(affected))
        stored = [r[0] for r in known.select("change_date").distinct().collect()]
    fresh = listing_changes(listings, affected).select(*CHANGES.fieldNames())
    partitions.replace_dates(fresh, feed_path, CHANGES, stored, "change_date")


def stream_listing_changes(spark: SparkSession, bronze_path: str, listings_path: str, feed_path: str, checkpoint_path: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the feed over the bronze folder; it resumes from ``checkpoint_path`` after a stop."""

    def apply(batch: DataFrame, _epoch: int) -> None:
        touched = batch.where((F.col("endpoint") == ITEMS) & F.col("product_id").isNotNull()).select("snapshot_date", "product_id").distinct()
        refresh_changes(batch.sparkSession, touched, bronze_path, listings_path, feed_path)

    arriving = bronze_stream(spark, bronze_path, max_files_per_trigger).select("snapshot_date", "endpoint", "product_id")
    return start(arriving, apply, checkpoint_path, available_now)


def read_changes(spark: SparkSession, feed_path: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(feed_path).select(*CHANGES.fieldNames())
