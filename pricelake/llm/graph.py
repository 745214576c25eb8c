"""Groups of rows joined by links: candidate pairs inside buckets, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

BLOCK_ROWS = 2048


def bucket_blocks(rows: DataFrame, bucket: str, node: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows so that all rows of a bucket can be compared in memory-sized pieces.

    Buckets of one row go. A bucket above ``block_rows`` is split into blocks by a hash of
    ``node``, and every pair of its blocks becomes a piece of its own, so that no task holds a
    hot bucket and no pair is lost. Adds ``block`` and ``piece``; the result is sorted by
    bucket and piece within partitions, as ``pairs`` needs it.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("piece", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .withColumn("own", F.col("piece") % F.col("blocks") == F.floor(F.col("piece") / F.col("blocks")))
        .drop("n", "blocks", "other")
    )
    return dealt.repartition(bucket, "piece").sortWithinPartitions(bucket, "piece")


def whole_pieces(batches: Iterator[pd.DataFrame], bucket: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no piece of a bucket is cut in two."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        last = (batch[bucket] == batch[bucket].iloc[-1]) & (batch["piece"] == batch["piece"].iloc[-1])
        cut = len(batch) - int(last.sum())
        if cut:
            yield batch.iloc[:cut]
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def pairs(rows: pd.DataFrame, bucket: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of the pairs that this frame's pieces have to compare."""
    key, piece = rows[bucket].to_numpy(), rows["piece"].to_numpy()
    block, own = rows["block"].to_numpy(), rows["own"].to_numpy()
    for step in range(1, len(rows)):
        same = (key[step:] == key[:-step]) & (piece[step:] == piece[:-step])
        i = np.flatnonzero(same)
        if not len(i):
            return
        i = i[own[i] | (block[i] != block[i + step])]
        yield i, i + step


def join_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; ``roots`` holds each position's group so far."""
    while len(i):
        a, b = roots[i], roots[j]
        open_ = a != b
        if not open_.any():
            break
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        parent = np.arange(len(roots))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots = parent[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``edges`` has columns ``a`` and ``b``. Each pass hangs every node's larger neighbours, and
    then its smaller ones, on the smallest neighbour, until only stars are left; this takes a
    number of passes that grows with the logarithm of the longest chain. Each pass is
    written to the checkpoint folder, so a lost executor costs no earlier pass.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(edges.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = both.where("b > a").join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
