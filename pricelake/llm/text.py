"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters other than digits and lower-case letters; every other character is part of a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A table is broadcast only up to this many rows and bytes of JSON; a larger one is joined by its key.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20

# Rows hold whole documents, so Python tasks get this many at a time.
ROWS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """Bound what a Python task holds at once by setting the session's Arrow batch size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; a null stays null. Pure ASCII text takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def words(text: Column) -> Column:
    """The words of a text as an array: runs of digits, letters and non-ASCII characters,
    with A to Z in lower case. A null or wordless text gives an empty array."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def gram(array: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` consecutive elements from the 0-based ``start``; null where the array
    ends earlier. Equal grams have equal hashes, so callers compare the words themselves."""
    hashed = F.xxhash64(*[F.get(array, start + i) for i in range(size)])
    return F.when(start + size <= F.size(array), hashed)


def word_positions(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word position of each text: ``keep`` columns, ``words``, ``n_words``, ``pos``.

    A text without words gives one row with a null ``pos``, so no document is lost.
    """
    listed = docs.select(*keep, words(F.col("text")).alias("words"))
    # The outer form keeps Spark from testing the array's size, and so splitting the text, twice.
    return listed.select(
        *keep, "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word")
    ).drop("word")


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring; above either limit Spark plans a join by key."""
    measured = df.limit(rows + 1).select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    n, total = measured.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return F.broadcast(df) if n <= rows and total <= size else df


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from, fixed by the id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
