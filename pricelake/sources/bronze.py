"""Bronze response log: wrap responses, append them by local date, export as JSON Lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import BRONZE
from pricelake.session import LOCAL_TZ

# JSON NUL escapes, which many stores refuse, are dropped on landing. After an odd number of
# backslashes the last one is itself escaped, so what follows is plain text and stays.
NUL_PATTERN = r"(?<!\\)((?:\\\\)*)\\u0000"

JSONL_COLUMNS = ["run_id", "endpoint", "path", "params", "status", "product_id", "fetched_at", "payload"]
JSONL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def local_date(ts: str | F.Column, tz: str = LOCAL_TZ) -> F.Column:
    """Calendar date of a UTC instant in the given zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(c, tz))


def bronze_records(responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Shape fetched responses as bronze rows (without loaded_at).

    snapshot_date is the local date of fetched_at, params defaults to '{}', NUL escapes are
    removed from params and payload, and every status is kept. A missing id becomes a
    deterministic 64-bit hash of run, path, params and fetch instant.
    """
    cols = set(responses.columns)
    params = F.col("params") if "params" in cols else F.lit(None).cast("string")
    params = F.when(params.isNull() | (params == ""), F.lit("{}")).otherwise(params)
    params = F.regexp_replace(params, NUL_PATTERN, "$1")
    rid = (
        F.col("id").cast("bigint")
        if "id" in cols
        else F.xxhash64("run_id", "path", params, "fetched_at")
    )
    return responses.select(
        rid.alias("id"),
        F.col("run_id"),
        local_date("fetched_at", tz).alias("snapshot_date"),
        F.col("endpoint"),
        F.col("path"),
        params.alias("params"),
        F.col("status").cast("smallint").alias("status"),
        F.col("product_id"),
        F.col("fetched_at"),
        F.regexp_replace(F.col("payload"), NUL_PATTERN, "$1").alias("payload"),
    )


def append_bronze(records: DataFrame, path: str, now: dt.datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """Append a batch to the bronze log at ``path``, partitioned by snapshot_date.

    Rows are never updated or deduplicated: landing a batch twice doubles it. Every row of
    the batch gets loaded_at = now. An empty batch writes nothing. Returns the batch's rows
    read back from the log.
    """
    spark = records.sparkSession
    batch = bronze_records(records, tz).withColumn("loaded_at", F.lit(now).cast("timestamp"))
    dates = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
    if not dates:
        return spark.createDataFrame([], BRONZE)
    # Within each date, files are sorted by endpoint and product, so the min/max statistics
    # of Parquet row groups let readers of one endpoint or product skip the rest.
    (
        batch.select(*BRONZE.fieldNames())
        .hint("rebalance", "snapshot_date")
        .sortWithinPartitions("snapshot_date", "endpoint", "product_id")
        .write.mode("append")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    stored = spark.read.schema(BRONZE).parquet(path)
    own_dates = F.col("snapshot_date").isin(dates) | F.col("snapshot_date").isNull()
    return stored.filter(own_dates).filter(F.col("loaded_at") == F.lit(now).cast("timestamp")).select(*BRONZE.fieldNames())


def _as_json_value(text: F.Column) -> F.Column:
    """The text as a JSON value: parsed when it is JSON, else a JSON string."""
    return F.coalesce(F.try_parse_json(text), text.cast("variant"))


def _text_kind(text: F.Column) -> F.Column:
    """What reading the value back as text would lose: ``text`` was not JSON, ``string`` was a
    quoted JSON string, ``null`` was the JSON null; nothing for other JSON."""
    value = F.try_parse_json(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(value.isNull(), F.lit("text"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(F.schema_of_variant(value) == "STRING", F.lit("string"))
    )


def _original_text(value: F.Column, kind: F.Column) -> F.Column:
    return F.when(kind == "null", F.lit("null")).when(kind == "string", F.to_json(value.cast("variant"))).otherwise(value)


def write_bronze_jsonl(bronze: DataFrame, path: str) -> None:
    """Write bronze rows as UTF-8 JSON Lines under ``snapshot_date=YYYY-MM-DD/`` folders.

    params and payload are nested JSON values when they parse, else JSON strings;
    params_kind and payload_kind tell text from JSON strings. id and loaded_at are left out.
    """
    out = bronze.select(
        F.col("snapshot_date"),
        F.col("run_id"),
        F.col("endpoint"),
        F.col("path"),
        _as_json_value(F.col("params")).alias("params"),
        F.col("status"),
        F.col("product_id"),
        F.col("fetched_at"),
        _as_json_value(F.col("payload")).alias("payload"),
        _text_kind(F.col("params")).alias("params_kind"),
        _text_kind(F.col("payload")).alias("payload_kind"),
    )
    (
        out.hint("rebalance", "snapshot_date").write.mode("append")
        .option("timestampFormat", JSONL_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .partitionBy("snapshot_date")
        .json(path)
    )


JSONL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("status", T.ShortType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("params_kind", T.StringType()),
        T.StructField("payload_kind", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


def read_bronze_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines bronze back with an explicit schema; snapshot_date comes from the folder."""
    df = (
        spark.read.schema(JSONL_SCHEMA)
        .option("timestampFormat", JSONL_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
    texts = {c: _original_text(F.col(c), F.col(f"{c}_kind")) for c in ("params", "payload")}
    return df.withColumns(texts).select("run_id", "snapshot_date", "endpoint", "path", "params", "status",
                                        "product_id", "fetched_at", "payload")
