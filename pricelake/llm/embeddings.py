"""Near-duplicate vectors by randomly rotated binary codes.

Each distinct vector, scaled to unit length and randomly rotated, is coded once: the signs of
its coordinates, the coordinates themselves in steps of four bits, and a correction factor, the
inner product of the vector with its own signs. One vector's coarse coordinates times the
other's signs, divided by that factor, estimate the cosine without bias, with an error bound
that follows from the factor and the step. Vectors to compare share a bucket in one of several
hash tables: the largest coordinates of further random rotations. Only codes go to the tables;
whole vectors follow where a pair's upper bound reaches the threshold, to be compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.graph import bucket_blocks, connected_components, join_roots, pairs, whole_pieces
from pricelake.session import materialize

MIN_COSINE = 0.9
# With 24 tables a pair at cosine 0.9 is missed about once in a thousand, one at 0.95 about once in ten million.
TABLES = 24
BOUND_SIGMAS = 4.0
PAIRS_AT_ONCE = 1 << 16


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def buckets(unit: np.ndarray, tables: int) -> np.ndarray:
    """Per row and table the signed indices of the largest coordinate in each half-rotation."""
    n, dim = unit.shape
    out = np.empty((n, tables), np.int64)
    for t in range(tables):
        turned = [unit @ rotation(dim, 1000 + 2 * t + half) for half in (0, 1)]
        top = [np.abs(x).argmax(axis=1) for x in turned]
        signs = [np.take_along_axis(x, k[:, None], 1)[:, 0] < 0 for x, k in zip(turned, top, strict=True)]
        first, second = (2 * k + s for k, s in zip(top, signs, strict=True))
        out[:, t] = first * 2 * dim + second
    return out


def code_type(dim: int, tables: int) -> np.dtype:
    """What is stored of a vector: see the module's description; ``keys`` are its buckets."""
    parts = [("factor", "f4"), ("step", "f4"), ("signs", "u1", -(-dim // 8)), ("coarse", "u1", -(-dim // 2))]
    return np.dtype([*parts, ("keys", np.min_scalar_type(4 * dim * dim), tables)])


def coded(unit: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The codes of unit vectors."""
    n, dim = unit.shape
    turned = unit @ rotation(dim, 1)
    out = np.zeros(n, code_type(dim, keys.shape[1]))
    out["factor"] = np.abs(turned).sum(axis=1) / np.sqrt(dim)
    out["step"] = np.abs(turned).max(axis=1) / 7.5
    out["signs"] = np.packbits(turned >= 0, axis=1)
    # Rounding up or down at random, but alike on every run, keeps the estimate free of bias.
    levels = np.floor(turned / out["step"][:, None] + 7.5 + np.random.default_rng(2).random(dim)).clip(0, 15).astype(np.uint8)
    levels = np.pad(levels, ((0, 0), (0, dim % 2)))
    out["coarse"] = levels[:, ::2] << 4 | levels[:, 1::2]
    out["keys"] = keys
    return out


class Estimates:
    """What codes tell about the cosines of their vectors."""

    def __init__(self, codes: np.ndarray, dim: int) -> None:
        self.signs = np.unpackbits(codes["signs"], axis=1, count=dim).astype(np.float32) * 2 - 1
        levels = np.stack([codes["coarse"] >> 4, codes["coarse"] & 15], axis=2).reshape(len(codes), -1)[:, :dim]
        self.turned = (levels.astype(np.float32) - 7.5) * codes["step"][:, None] / np.float32(np.sqrt(dim))
        self.factor, self.rounding = codes["factor"], codes["step"] / 2
        self.spread = np.sqrt(np.maximum(1 - self.factor**2, 0) / max(dim - 1, 1))

    def cosines(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.turned[i], self.signs[j]) / self.factor[j]

    def upper_bounds(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """What the cosines hardly ever exceed."""
        return self.cosines(i, j) + BOUND_SIGMAS * (self.spread[j] + self.rounding[i]) / self.factor[j]


def _unit(vectors: pd.Series) -> np.ndarray:
    raw = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Scaling by the largest part first keeps squares of tiny or huge values finite.
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared, as doubles: no null or non-finite part, not zero."""
    parts = F.col("embedding").cast("array<double>")
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", parts.alias("v")).where(
        F.coalesce(~bad & F.exists(parts, lambda x: x != 0), F.lit(False))
    )


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link if their cosine, in double precision, is at least ``min_cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable and
    ``kept`` marks the row that stands for its group. Vectors that are null, zero, or hold
    null or non-finite parts link with nothing, and only vectors of equal length are
    compared. Equal vectors are compared once and counted as often as they occur; a row with
    a null id is counted as a link of others but has no component.
    """
    usable = _usable(vectors)
    classes = materialize(
        usable.groupBy("v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("node", F.xxhash64("v")),
        "vector-classes",
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dim, at in rows.groupby(rows["v"].map(len)).groups.items():
                unit = _unit(rows.loc[at, "v"])
                keys = buckets(unit, tables)
                code = np.array([c.tobytes() for c in coded(unit, keys)], object)
                bucket = (dim * tables + np.arange(tables)) * (4 * dim * dim) + keys
                yield pd.DataFrame(
                    {
                        "node": np.repeat(rows.loc[at, "node"].to_numpy(), tables),
                        "dim": dim,
                        "table": np.tile(np.arange(tables), len(at)),
                        "code": np.repeat(code, tables),
                        "bucket": bucket.ravel(),
                    }
                )

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _pieces(batches):
            wanted = np.zeros(len(rows), bool)
            for i, j in _candidates(rows, min_cosine, tables):
                wanted[i] = wanted[j] = True
            yield rows[wanted]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _pieces(batches):
            yield _links(rows, min_cosine, tables)

    in_tables = classes.select("node", "v").mapInPandas(encode, "node long, dim int, table int, code binary, bucket long")
    dealt = bucket_blocks(in_tables, "bucket", "node")
    chosen = dealt.mapInPandas(sift, dealt.schema).join(classes.select("node", "copies", "v"), "node")
    chosen = chosen.repartition("bucket", "piece").sortWithinPartitions("bucket", "piece")
    found = materialize(chosen.mapInPandas(compare, "node long, links long, root long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (
        classes.select("node", "v", "copies", "first_id")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = usable.join(named, "v").select("vec_id", "n_links", "component_id").where("n_links > 0")
    linked = linked.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole pieces, with vectors of one length in each frame."""
    for chunk in whole_pieces(batches, "bucket"):
        for _, rows in chunk.groupby("dim", sort=False):
            yield rows.reset_index(drop=True)


def _candidates(rows: pd.DataFrame, min_cosine: float, tables: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs whose upper bound reaches ``min_cosine``, each only in the first table that it shares."""
    dim, table = int(rows["dim"].iloc[0]), rows["table"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"]), code_type(dim, tables))
    keys, known = codes["keys"], Estimates(codes, dim)
    for all_i, all_j in pairs(rows, "bucket"):
        for at in range(0, len(all_i), PAIRS_AT_ONCE):
            i, j = all_i[at : at + PAIRS_AT_ONCE], all_j[at : at + PAIRS_AT_ONCE]
            first = (keys[i] == keys[j]).argmax(axis=1) == table[i]
            i, j = i[first], j[first]
            maybe = known.upper_bounds(i, j) >= min_cosine
            yield i[maybe], j[maybe]


def _links(rows: pd.DataFrame, min_cosine: float, tables: int) -> pd.DataFrame:
    """Links found in some pieces: how many each vector has there, and its group's root."""
    unit, copies = _unit(rows["v"]), rows["copies"].to_numpy()
    links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for i, j in _candidates(rows, min_cosine, tables):
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
        i, j = i[near], j[near]
        roots = join_roots(roots, i, j)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
    node = rows["node"].to_numpy()
    out = pd.DataFrame({"node": node, "links": links, "root": node[roots]})
    return out[(links > 0) | (roots != np.arange(len(rows)))]
