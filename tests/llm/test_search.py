"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from pricelake.llm.search import best_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def brute_force(docs, queries, k):
    held = {d: Counter(terms(t)) for d, t in docs}
    n_docs, total = sum(1 for c in held.values() if c), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in held.items():
            if not c:
                continue
            m = 100 - 25 + (25 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def corpus(seed, n):
    """Made up for the test: texts over a small vocabulary with copies, odd characters and empty rows."""
    rng = random.Random(seed)
    vocabulary = ["Alpha", "beta", "GAMMA", "Ärger", "ärger", "x1", "7", "de", "la", "the", "of"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(n)]
    texts[3], texts[4], texts[5] = None, "", " .,\t!"
    texts[6:30] = [texts[2]] * 24
    texts[31] = "alpha-beta_gamma " * 3000
    return list(enumerate(texts))


def test_equals_scoring_every_pair(spark):
    docs, queries = corpus(1, 900), [(f"q{k}", t) for k, t in corpus(2, 40)]
    got = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id string, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 7)


def test_blocks_of_queries_and_columns_of_other_names(spark):
    docs, queries = corpus(3, 200), corpus(4, 35)
    wide = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, query string")
    items = spark.createDataFrame(queries + queries[:5], "item_id long, text string")
    got = best_documents(wide, items, k=5, block_terms=150)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 5)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame(corpus(5, 40), "doc_id long, text string"), spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert best_documents(docs, queries.limit(0)).collect() == []
    assert best_documents(docs.limit(0), queries).collect() == []
