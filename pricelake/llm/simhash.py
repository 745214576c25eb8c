"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints within ``max_bits`` of each other agree on all but ``max_bits`` of any equal
bands, so they meet under at least one choice of bands to ignore. For each fingerprint the
Hamming distances to a fixed list of reference fingerprints are computed once; a pair whose
distances to any reference differ by more than ``max_bits`` cannot be near (triangle
inequality) and is discarded. Survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.graph import bucket_blocks, connected_components, join_roots, pairs, whole_pieces
from pricelake.session import materialize

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
BANDS, PIVOTS = 4, 16
BLOCK_HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The unsigned 64-bit fingerprint: a bit is set if it is in over half the shingle hashes.

    Shingles are runs of white-space separated words, A to Z in lower case, repeats included;
    a shorter text is one shingle, one without words (or null) has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
    n, ones = len(found) - size + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, n)
    for at in range(0, n, BLOCK_HASHES):
        bits = np.unpackbits(hashes[at : at + BLOCK_HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every document."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def _buckets(prints: DataFrame, max_bits: int, bands: int) -> DataFrame:
    """One row per fingerprint and choice of ignored bands, with what must then be equal."""
    width, keys = 64 // bands, []
    for table, ignored in enumerate(combinations(range(bands), max_bits)):
        mask = sum(((1 << width) - 1) << (width * b) for b in range(bands) if b not in ignored)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(table).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("k")))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", F.concat_ws(":", "key.t", "key.k").alias("bucket")
    )


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, bands: int = BANDS) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits``: columns ``a`` and ``b``.

    Every near pair ends up in one connected group; within a bucket only enough links to hold
    the group together are returned, so the output grows with the rows, not with the pairs.
    """
    references = np.random.default_rng(SEED).integers(0, 1 << 63, PIVOTS, dtype=np.uint64) * np.uint64(2)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_pieces(batches, "bucket"):
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            table = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)
            roots = np.arange(len(rows))
            for i, j in pairs(rows, "bucket"):
                for pivot in range(PIVOTS):
                    near = np.abs(table[i, pivot] - table[j, pivot]) <= max_bits
                    i, j = i[near], j[near]
                near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
                roots = join_roots(roots, i[near], j[near])
            linked = roots != np.arange(len(rows))
            signed = prints.view(np.int64)
            yield pd.DataFrame({"a": signed[linked], "b": signed[roots[linked]]})

    dealt = bucket_blocks(_buckets(prints, max_bits, bands), "bucket", "fingerprint")
    return dealt.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. A null or wordless text has
    fingerprint zero and is linked like any other; a row with a null id is grouped too but
    never names a group (a group of such rows only has a null id). Repeated rows stay.
    """
    printed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one class: copies never turn into pairs.
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(classes, max_bits))
    known = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
