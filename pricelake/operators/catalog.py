"""Catalog entries that describe one and the same product."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

# Attributes that two entries may leave out, but not state differently.
DISTINCTIVE = ["brand", "color", "internal_memory", "ram"]
DESCRIPTION = ["name", "brand", "line", "model", "color", "internal_memory", "ram"]
# At least four fifths of the words that either entry has must be shared.
SHARED, OF = 4, 5

# Latin letters with accents and the letters without, from their Unicode decomposition.
ACCENTED = [c for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c.islower() and len(unicodedata.normalize("NFD", c)) > 1]
PLAIN = [unicodedata.normalize("NFD", c)[0] for c in ACCENTED]


def description_words(text: Column) -> Column:
    """The different words of a text in order: letters and digits without case and accents; an
    amount of memory such as "8 GB" is one word."""
    low = F.translate(F.lower(F.coalesce(text, F.lit(""))), "".join(ACCENTED), "".join(PLAIN))
    low = F.regexp_replace(low, r"\p{M}+", "")
    joined = F.regexp_replace(low, r"(?<![\p{L}\p{N}])(\d+)\s+(gb|tb)(?![\p{L}\p{N}])", "$1$2")
    return F.array_sort(F.array_distinct(F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{N}]+"), 0)))


def described(products: DataFrame) -> DataFrame:
    """One row per different description: its ``domain_id``, sets of words, and the smallest
    ``product_id`` that has it as ``entry``."""
    sets = {c: description_words(F.col(c)) for c in DESCRIPTION if c not in ("name", "model")}
    # A model's text in round brackets, such as a variant's region, does not tell products apart.
    sets["model"] = description_words(F.regexp_replace("model", r"\([^()]*\)", " "))
    listed = products.select("product_id", "domain_id", description_words(F.concat_ws(" ", *DESCRIPTION)).alias("words"), F.struct(*[c.alias(n) for n, c in sets.items()]).alias("sets"))
    return listed.groupBy("domain_id", "words", "sets").agg(F.min("product_id").alias("entry"), F.collect_set("product_id").alias("members"))


def _rarest_first(entries: DataFrame) -> DataFrame:
    """Each entry's rarest words, so many that entries with enough words in common share one."""
    words = entries.select("entry", F.size("words").alias("n"), F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count("*").alias("seen")), "word")
    ordered = ranked.groupBy("entry", "n").agg(F.sort_array(F.collect_list(F.struct("seen", "word"))).alias("ordered"))
    needed = F.ceil(F.col("n") * SHARED / OF).cast("int")
    return ordered.select("entry", F.explode(F.slice("ordered", F.lit(1), F.col("n") - needed + 1)).alias("rare")).select("entry", "rare.word")


def _agree(a: Column, b: Column) -> Column:
    """Whether two sets are equal or one of them is empty."""
    return (F.size(a) == 0) | (F.size(b) == 0) | (a == b)


def same_descriptions(entries: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of entries that match. Only entries that share one of their rarest words
    within a domain meet, and pairs that fail are dropped inside the join."""
    placed = _rarest_first(entries).join(entries.drop("members"), "entry").withColumn("domain", F.coalesce("domain_id", F.lit("\0")))
    a, b = placed.alias("a"), placed.alias("b")
    sides = [[F.col(f"{s}.{c}") for c in ("words", "sets")] for s in "ab"]
    (words_a, sets_a), (words_b, sets_b) = sides
    common = F.size(F.array_intersect(words_a, words_b))
    enough = common * OF >= (F.size(words_a) + F.size(words_b) - common) * SHARED
    named = F.array_union(F.array_union(sets_a["brand"], sets_a["line"]), F.array_union(sets_b["brand"], sets_b["line"]))
    match = enough & _agree(F.array_except(sets_a["model"], named), F.array_except(sets_b["model"], named))
    for attribute in DISTINCTIVE:
        match = match & _agree(sets_a[attribute], sets_b[attribute])
    same_block = (F.col("a.domain") == F.col("b.domain")) & (F.col("a.word") == F.col("b.word")) & (F.col("a.entry") < F.col("b.entry"))
    return a.join(b, same_block & match).select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b")).distinct()


def linked_groups(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``entry`` and the smallest entry reachable over ``pairs`` as ``root``.

    Each pass takes the smallest root among an entry's neighbours and then that root's own, so
    chains shrink by half or more; every pass is written, so none is repeated after a failure.
    """
    links = materialize(pairs.union(pairs.select("b", "a")), "same-products")
    roots = materialize(nodes.select("entry", F.col("entry").alias("root")), "product-roots")
    while True:
        near = links.join(roots, links["b"] == roots["entry"]).groupBy("a").agg(F.min("root").alias("near"))
        low = roots.join(near, roots["entry"] == near["a"], "left").select("entry", "root", F.least("root", "near").alias("low"))
        above = roots.select(F.col("entry").alias("low"), F.col("root").alias("above"))
        found = materialize(low.join(above, "low").select("entry", F.least("low", "above").alias("root"), (F.col("root") != F.least("low", "above")).alias("moved")), "product-roots")
        roots = found.select("entry", "root")
        if not found.where("moved").limit(1).count():
            return roots


def same_product_groups(products: DataFrame) -> DataFrame:
    """``product_id``, the smallest id of its group as ``group_id``, and the group's size.

    Two entries match if they stand in one domain, share at least 80 % of the words that either
    has, and state no distinctive attribute or model differently. Groups follow matches from
    entry to entry. Entries with the same description are compared once.
    """
    entries = materialize(described(products), "product-descriptions")
    some = entries.where(F.size("words") > 0)
    roots = linked_groups(some.select("entry"), same_descriptions(some))
    members = some.join(roots, "entry").select(F.explode("members").alias("product_id"), F.col("root").alias("group_id"))
    alone = entries.where(F.size("words") == 0).select(F.explode("members").alias("product_id")).withColumn("group_id", F.col("product_id"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_id").select("product_id", "group_id", "group_size").unionByName(alone.withColumn("group_size", F.lit(1).cast("long")))
