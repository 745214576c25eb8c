"""Finds benchmark passages in a corpus by a prefix-filtered set join over word shingles.

A benchmark item is cut into windows of consecutive words. A window occurs in a document only
if all its shingles do, so it is enough to look for one of them: the rarest in the corpus.
Each place where that shingle stands fixes where the window would have to start, which gives
the length and position bounds; the words there are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import broadcast_if_small, gram, word_positions, words
from pricelake.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``window`` (its words), ``length`` and ``items`` (ids as strings).

    An item shorter than a window is one window; one without words has none.
    """
    listed = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    listed = listed.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window_words)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)
    cut = listed.select("item_id", "length", "w", F.explode(starts).alias("start"))
    return (
        cut.select("item_id", "length", F.slice("w", F.col("start"), F.col("length")).alias("window"))
        .groupBy("window", "length")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def _shingles(windows: DataFrame, size: int) -> DataFrame:
    """Every shingle of every window with its offset; short windows are one shingle."""
    parts = []
    for k in range(1, size + 1):
        longest = F.col("length") == k if k < size else F.col("length") >= k
        at = windows.where(longest).select("*", F.explode(F.sequence(F.lit(0), F.col("length") - k)).alias("offset"))
        parts.append(at.withColumn("gram", gram(F.col("window"), F.col("offset"), k)).withColumn("gram_words", F.lit(k)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _corpus_grams(docs: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row per position and shingle size, with the shingle's hash in ``gram``."""
    at = word_positions(docs, *keep)
    grams = [gram(F.col("words"), F.col("pos"), k) for k in sizes]
    if len(grams) == 1:
        return at.withColumn("gram", grams[0])
    return at.select("*", F.explode(F.array(*grams)).alias("gram"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    max_share: float = 0.05,
) -> DataFrame:
    """Per document the benchmark items it repeats and the words they cover.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside a repeated window), ``items``
    (sorted ids of items with such a window), ``spans`` (merged [start, end) word ranges) and
    ``contaminated`` (at least ``max_share`` of the words are hit). Documents are told apart
    by id and text: a row that repeats both is reported once, a null id is kept, a null or
    wordless text has zero words and is clean. Other columns of either table are ignored.
    """
    windows = materialize(item_windows(benchmark, window_words), "benchmark-windows")
    shingles = _shingles(windows, shingle_words)
    sizes = [r[0] for r in shingles.select("gram_words").distinct().collect()] or [shingle_words]

    # How often each benchmark shingle stands in the corpus; one that never does rules its windows out.
    wanted = broadcast_if_small(shingles.select("gram").distinct())
    seen = _corpus_grams(docs, sizes).join(wanted, "gram").groupBy("gram").agg(F.count("*").alias("seen"))
    rarest = F.min_by(F.struct("gram", "offset"), F.struct("seen", "gram", "offset")).alias("rarest")
    prefix = (
        shingles.join(seen, "gram", "left")
        .groupBy("window", "length", "items")
        .agg(rarest, F.count("seen").alias("found"), F.count("*").alias("needed"))
        .where("found = needed")
        .select("rarest.*", "window", "length", "items")
    )
    prefix = broadcast_if_small(materialize(prefix, "benchmark-prefixes"))

    key = ["doc_id", "text_key"]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Only positions and hashes go through this join, never a document's words. A position without a
    # shingle gets a hash of its own, as nulls would all meet in one task.
    at = _corpus_grams(keyed, sizes, *key).withColumn("gram", F.coalesce("gram", F.xxhash64("text_key", "pos")))
    start = F.col("pos") - F.col("offset")
    fits = F.coalesce((start >= 0) & (start + F.col("length") <= F.col("n_words")), F.lit(False))
    # The left join keeps each document's first position, so clean documents need no second read.
    placed = (
        at.select(*key, "n_words", "pos", "gram")
        .join(prefix, "gram", "left")
        .where(fits | F.coalesce(F.col("pos") == 0, F.lit(True)))
        .groupBy(*key)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set(F.when(fits, F.struct(start.alias("start"), "length", "window", "items"))).alias("places"),
        )
    )
    placed = materialize(placed, "benchmark-places")
    hits = _verified(keyed, placed.where(F.size("places") > 0))
    clean = placed.where(F.size("places") == 0).select(*key, "n_words", F.slice("places", 1, 0).alias("hits"))
    # Sorted positions of all hit words; a span starts or ends where a neighbour is missing.
    listed = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    covered, last = F.col("covered"), F.size("covered") - 1
    starts = F.filter("covered", lambda p, i: (i == 0) | (F.get(covered, i - 1) < p - 1))
    ends = F.transform(F.filter("covered", lambda p, i: (i == last) | (F.get(covered, i + 1) > p + 1)), lambda p: p + 1)
    n_hit = F.size("covered").cast("long")
    return (
        clean.unionByName(hits)
        .select("doc_id", "n_words", F.array_sort(F.array_distinct(listed)).alias("covered"), F.col("hits.items").alias("items"))
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
            F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
            ((n_hit > 0) & (n_hit >= F.lit(max_share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
        )
    )


def _verified(keyed: DataFrame, placed: DataFrame) -> DataFrame:
    """``hits``: those of a document's ``places`` where the window's words really stand.

    Each document meets its places once, whatever their number.
    """
    same_text = (F.col("d.text_key") == F.col("p.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
    read = (
        keyed.alias("d").join(placed.alias("p"), same_text)
        .select("p.doc_id", "p.text_key", "places", words(F.col("text")).alias("words"))
    )
    stands = F.filter("places", lambda p: F.slice("words", p["start"] + 1, p["length"]) == p["window"])
    # Both columns use the array of words, which keeps Spark from splitting the text once per place.
    return read.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), stands.alias("hits")).dropDuplicates(
        ["doc_id", "text_key"]
    )
