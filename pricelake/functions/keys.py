"""Keys and latest-row selection shared by many operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def joined_key(*parts: Column | str) -> Column:
    """Surrogate key: the parts as text joined by '|'; null if any part is null."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key by ``order`` (give descending columns for "latest").

    A row_number filter lets Spark insert a partial per-key limit before the shuffle, so a
    key polled thousands of times a day is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
