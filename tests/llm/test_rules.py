"""Text statistics against plain loops, and decision lists on labelled rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pricelake.llm.rules import learn, passes, text_statistics, with_features

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_plain_loops(spark):
    rng = random.Random(3)
    # Made up for the test: few words, so that runs of three repeat and overlap.
    texts = [None, "", " \n\t", "one", "a b", "a a a a", "a b c a b c", "a b c d a b c", "é# 😀 <b>\n\n é# 😀 <b>\nx\nx\n x", "  x \u0085"]
    texts += ["".join(rng.choice(["a", "b", "c", "dé", "$"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += ["lorem ipsum dolor " * 20_000] + [texts[-1]] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in text_statistics(rows.withColumn("words", F.lit(1))).collect()}
    assert got == {k: plain(t) for k, t in enumerate(texts)}
    assert text_statistics(rows.limit(0)).collect() == []


def labelled(spark, n=3000):
    """Bad if there are many symbols, or much repetition in a text that is not short."""
    rng = random.Random(9)
    rows = []
    for k in range(n):
        symbols, repeats, length = rng.random(), rng.random(), rng.randint(1, 400)
        rows.append((k, symbols, repeats, length, symbols >= 0.8 or (repeats >= 0.7 and length >= 200)))
    return spark.createDataFrame(rows, "doc_id long, symbols double, repeats double, length int, bad boolean")


def test_rules_find_what_makes_rows_bad(spark):
    rows, features = labelled(spark), ["symbols", "repeats", "length"]
    rules = learn(rows.where("doc_id % 5 <> 0"), features)
    assert {c.feature for rule in rules for c in rule} == set(features)
    right = rows.where("doc_id % 5 = 0").agg(F.avg((passes(rules) != F.col("bad")).cast("int"))).first()[0]
    assert right > 0.95


def test_no_rules_without_both_kinds_of_rows(spark):
    rows = labelled(spark, 200)
    for part in (rows.where("bad"), rows.where("not bad"), rows.limit(0), rows.withColumn("bad", F.lit(None).cast("boolean"))):
        assert learn(part, ["symbols"]) == []
    assert rows.where(passes([])).count() == 200


def test_statistics_become_features(spark):
    rows = with_features(text_statistics(spark.createDataFrame([(1, None), (2, "AB! c1")], "doc_id long, text string")))
    none, some = rows.orderBy("doc_id").collect()
    assert none.word_length == none.repeat_share == 0 and (some.word_length, some.upper_share, some.mark_share) == (2.5, 0.4, 0.5)
