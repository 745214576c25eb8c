"""Catalog entries of one product, on made-up products and against comparing every pair."""

import itertools
import random
import re
import unicodedata

from pricelake.operators.catalog import same_product_groups

COLUMNS = ["product_id", "domain_id", "name", "brand", "line", "model", "color", "internal_memory", "ram"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))
    return set(re.findall(r"[^\W_]+", re.sub(r"\b(\d+)\s+(gb|tb)\b", r"\1\2", plain)))


def match(a, b):
    every = [set().union(*(words(p[c]) for c in COLUMNS[2:])) for p in (a, b)]
    if a["domain_id"] != b["domain_id"] or not all(every) or len(every[0] & every[1]) * 5 < len(every[0] | every[1]) * 4:
        return False
    named = set().union(*(words(p[c]) for p in (a, b) for c in ("brand", "line")))
    models = [words(re.sub(r"\([^()]*\)", " ", p["model"] or "")) - named for p in (a, b)]
    pairs = [models] + [[words(p[c]) for p in (a, b)] for c in ("brand", "color", "internal_memory", "ram")]
    return all(not x or not y or x == y for x, y in pairs)


def plain_groups(products):
    group = {p["product_id"]: p["product_id"] for p in products}
    for a, b in itertools.combinations(products, 2):
        if match(a, b):
            old, new = sorted((group[a["product_id"]], group[b["product_id"]]), reverse=True)
            group = {p: new if g == old else g for p, g in group.items()}
    return {(p, g, list(group.values()).count(g)) for p, g in group.items()}


def test_groups_equal_comparing_every_pair(spark):
    rng, rows = random.Random(4), []
    for k in range(160):
        brand, line, number = rng.choice(["Torno", "Lúmen"]), rng.choice(["Uno", "Dos"]), rng.choice("12")
        color, memory = rng.choice(["Azul", "azúl", "Rojo", None]), rng.choice(["64 GB", "64gb", "128 GB", None])
        name = f"{brand} {line} {number} {color or ''} {memory or ''} con cargador y funda {rng.choice(['', '', 'nuevo', 'oferta'])}"
        rows.append((f"M{k}", rng.choice(["D", "D", None]), name, brand, line, rng.choice([f"{line} {number}", f"{brand} {number} (AR)", None]), color, memory, rng.choice(["8 GB", None])))
    rows += [("X1", "D", None, None, None, None, None, None, None), ("X2", "D", " - ", None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    want = plain_groups([dict(zip(COLUMNS, r, strict=True)) for r in rows])
    assert 5 < len({g for _, g, _ in want}) < 120
    assert {tuple(r) for r in same_product_groups(table).collect()} == want
    assert same_product_groups(table.limit(0)).collect() == []
