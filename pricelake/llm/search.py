"""Ranked lexical search: the best documents for each query text, by a dual-tree search.

A query's score for a document is a sum over the query's terms: the term's weight, larger for
rarer terms, times how strongly the document holds it. Queries and documents both stand in
trees whose nodes keep the largest value of each coordinate below them, so the product of two
nodes bounds every score between them. Where the bound lies below the weakest k-th score of
the node's queries, all those pairs are left out at once; nothing that could rank is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.text import UPPER, words
from pricelake.session import materialize

# Distinct (query, term) rows that one pass over the documents works off.
BLOCK_TERMS = 100_000
# One document in so many is searched first; its scores are lower bounds of the final ones.
SAMPLE_SHARE = 64
# Children of a document node, and the number of documents under a root.
FAN = 16
TREE_DOCUMENTS = FAN * FAN
LEAF_QUERIES = 8
BYTES_AT_ONCE = 1 << 24

SEPARATOR_BYTES = bytes(b for b in range(128) if not chr(b).isalnum())
TO_TERMS = bytes.maketrans(SEPARATOR_BYTES + UPPER.encode(), b" " * len(SEPARATOR_BYTES) + UPPER.lower().encode())


def pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, as UTF-8: runs of letters, digits and non-ASCII characters with A
    to Z in lower case; a very long text comes in several lists."""
    raw, at = text.encode("utf-8", "replace").translate(TO_TERMS), 0
    while at < len(raw):
        end = raw.find(b" ", at + BYTES_AT_ONCE)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (its terms, repeats included), and the ``terms`` of the vocabulary that
    it holds with their ``counts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, size = vocabulary.get, len(vocabulary)
        for rows in batches:
            found = []
            for text in rows["text"]:
                n, seen = 0, np.zeros(0, np.int64)
                for part in pieces(text if isinstance(text, str) else ""):
                    ids = np.fromiter(map(known, part, repeat(size)), np.int64, len(part))
                    both = np.bincount(ids, minlength=size + 1)
                    n, seen = n + len(part), both if not len(seen) else seen + both
                terms = np.flatnonzero(seen[:size])
                found.append((n, terms, seen[terms]))
            out = pd.DataFrame(found, columns=["n", "terms", "counts"])
            out.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


@dataclass
class QueryNode:
    """Queries with the largest weight that any of them gives each term."""

    members: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: list[QueryNode] = field(default_factory=list)


def query_tree(terms: list[np.ndarray], weights: list[np.ndarray], members: np.ndarray) -> QueryNode:
    """The tree over ``members``; a node is split by the term that about half of its queries hold."""
    held, seen = np.unique(np.concatenate([terms[k] for k in members]), return_counts=True)
    top = np.zeros(len(held), np.int64)
    for k in members:
        at = np.searchsorted(held, terms[k])
        top[at] = np.maximum(top[at], weights[k])
    node = QueryNode(members, held, top)
    if len(members) > LEAF_QUERIES:
        middle = held[np.argmin(np.abs(2 * seen - len(members)))]
        has = np.array([middle in terms[k] for k in members])
        if min(has.sum(), (~has).sum()) < len(members) / 8:
            has = np.arange(len(members)) < len(members) // 2
        node.children = [query_tree(terms, weights, members[has]), query_tree(terms, weights, members[~has])]
    elif len(members) > 1:
        node.children = [query_tree(terms, weights, members[k : k + 1]) for k in range(len(members))]
    return node


class Search:
    """The best documents seen so far for every query."""

    def __init__(self, root: QueryNode, floors: np.ndarray, k: int):
        self.root, self.floors, self.k = root, floors.copy(), k
        self.best: dict[int, list[tuple]] = {}
        self.levels: list[np.ndarray] = []
        self.ids = np.zeros(0)

    def add(self, ids: np.ndarray, strengths: np.ndarray) -> None:
        """Search at most ``TREE_DOCUMENTS`` documents, one column of ``strengths`` each."""
        order = strengths.argmax(axis=0).argsort(kind="stable") if len(strengths) else np.arange(len(ids))
        full = np.zeros((len(strengths), TREE_DOCUMENTS), np.int64)
        full[:, : len(ids)] = strengths[:, order]
        groups = full.reshape(len(full), FAN, FAN).max(axis=2)
        self.ids, self.levels = ids[order], [full, groups, groups.max(axis=1, keepdims=True)]
        self._visit(self.root, 2, np.zeros(1, np.int64))

    def _visit(self, node: QueryNode, level: int, at: np.ndarray) -> None:
        bound = node.weights @ self.levels[level][np.ix_(node.terms, at)]
        open_ = bound >= self.floors[node.members].min()
        at, bound = at[open_], bound[open_]
        if not len(at):
            return
        if not level and not node.children:
            # One query and single documents: the bound is the score.
            self._take(int(node.members[0]), at, bound)
            return
        if level:
            at = (at[:, None] * FAN + np.arange(FAN)).ravel()
        for child in node.children or [node]:
            self._visit(child, max(level - 1, 0), at)

    def _take(self, query: int, at: np.ndarray, scores: np.ndarray) -> None:
        if len(at) > self.k:
            open_ = scores >= np.partition(scores, -self.k)[-self.k]
            at, scores = at[open_], scores[open_]
        # Highest score first, then the smallest id, a missing one before all others.
        ids = self.ids[at].tolist()
        new = [(-score, not pd.isna(id_), id_) for score, id_ in zip(scores.tolist(), ids, strict=True)]
        best = self.best[query] = heapq.nsmallest(self.k, self.best.get(query, []) + new)
        if len(best) == self.k:
            self.floors[query] = max(self.floors[query], -best[-1][0])

    def rows(self) -> pd.DataFrame:
        """``query``, ``doc_id`` and ``score`` of the best documents."""
        found = [(query, id_, -score) for query, best in self.best.items() for score, _, id_ in best]
        return pd.DataFrame(found, columns=["query", "doc_id", "score"])


def _best(counts: DataFrame, root: QueryNode, vocabulary: int, n_docs: int, n_terms: int, floors: np.ndarray, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each task's best documents, none below its floor."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Search(root, floors, k)
        for rows in batches:
            length = 100 - 25 + 25 * rows["n"].to_numpy() * n_docs // n_terms
            for at in range(0, len(rows), TREE_DOCUMENTS):
                part = rows.iloc[at : at + TREE_DOCUMENTS]
                strengths = np.zeros((vocabulary, len(part)), np.int64)
                for column, (terms, tf) in enumerate(zip(part["terms"], part["counts"], strict=True)):
                    strengths[terms, column] = 1_000_000_000 * tf // (1000 * tf + 12 * length[at + column])
                found.add(part["doc_id"].to_numpy(), strengths)
        yield found.rows()

    kind = counts.schema["doc_id"].dataType.simpleString()
    rows = counts.where(F.size("terms") > 0)
    return rows.mapInPandas(search, f"query int, doc_id {kind}, score long")


def _search_block(docs: DataFrame, listed: pd.DataFrame, k: int) -> DataFrame:
    """Search all documents for the queries whose terms are ``listed``."""
    spark = docs.sparkSession
    names = listed.drop_duplicates(["item_id", "text_key"])[["item_id", "text_key"]].reset_index(drop=True)
    vocabulary = {term: at for at, term in enumerate(sorted(set(listed["term"])))}
    counts = materialize(term_counts(docs, {term.encode(): at for term, at in vocabulary.items()}), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rare = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))])

    parts = listed.groupby(["item_id", "text_key"], sort=False, dropna=False)
    terms = [np.array([vocabulary[t] for t in part["term"]]) for _, part in parts]
    weights = [part["n"].to_numpy() * rare[at] for at, (_, part) in zip(terms, parts, strict=True)]
    root = query_tree(terms, weights, np.arange(len(names)))

    # A score that k documents of the sample reach bounds the k-th best of all from below, so
    # tasks start with it and together keep few rows beyond the result, at any corpus size.
    def search(rows: DataFrame, floors: np.ndarray) -> DataFrame:
        found = _best(rows, root, len(vocabulary), n_docs, max(n_terms, 1), floors, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    floors = np.ones(len(names), np.int64)
    sample = counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0)
    for query, score in search(sample, floors).where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    ids = spark.createDataFrame(list(zip(range(len(names)), names["item_id"].tolist(), strict=True)), f"query int, item_id {listed.attrs['kind']}")
    return search(counts, floors).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that score highest for each query, of those scoring above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns
    are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``. Every document row is ranked on its own, also if it repeats
    another. Query rows that repeat id and text are one query; different texts under one id
    are ranked separately. A null or wordless text has no terms, finds nothing and is never
    found. Queries are worked off in blocks of about ``block_terms`` distinct terms each.
    """
    listed = (
        queries.select("item_id", "text").distinct()
        .select("item_id", F.xxhash64("text").alias("text_key"), F.explode(words(F.col("text"))).alias("term"))
        .groupBy("item_id", "text_key", "term").agg(F.count("*").alias("n"))
    )
    listed = materialize(listed, "query-terms")
    blocks = max(1, math.ceil(listed.count() / block_terms))
    kind = queries.schema["item_id"].dataType.simpleString()
    out = None
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text_key"), F.lit(blocks)) == block).toPandas()
        if not len(rows):
            continue
        rows.attrs["kind"] = kind
        found = _search_block(docs, rows, k)
        out = found if out is None else out.unionByName(found)
    if out is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    return out
