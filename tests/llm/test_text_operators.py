"""Operators on texts against brute force, exact round trips and held-out accuracy, on small rows
that the tests build. All texts here are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pricelake.llm import bpe, decontamination, language, licenses, quality, simhash, token_files, toxicity
from pricelake.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, items string, span string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts, langs=None):
    """Rows with ids from 0, and columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, langs[k] if langs else None, "x", "y") for k, t in enumerate(texts)], DOCS)


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(rng, n, vocabulary=200):
    return " ".join(f"W{rng.randrange(vocabulary)}é" for _ in range(n))


ODD = [None, "", " \n", "İstanbul ŞEHİR", "a", "a"]


@pytest.fixture(params=["broadcast", "shuffled"])
def joined_both_ways(request, spark, monkeypatch):
    """Once as planned for a small benchmark, once as for one that is too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    if request.param == "shuffled":
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
        spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_contamination_equals_brute_force(spark, joined_both_ways):
    rng = random.Random(1)
    items = [sentence(rng, n) for n in (20, 13, 4, 1, 40)] + [None, "", "..."]
    items.append(items[0])
    texts = [*ODD, *(sentence(rng, 60) for _ in range(20))]
    texts += [f"{sentence(rng, 30)}, {item}! {sentence(rng, 200)}" for item in items[:5]] + [items[4] * 3, items[0].upper()]
    texts.append(" ".join([sentence(rng, 800), *items[:5]] * 2))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        found, hit, seen = words_of(text), set(), set()
        for item, other in enumerate(items):
            w = words_of(other)
            size = min(13, len(w))
            for at in range(len(w) - size + 1 if w else 0):
                for start in range(len(found) - size + 1):
                    if found[start : start + size] == w[at : at + size]:
                        hit.update(range(start, start + size))
                        seen.add(str(item))
        r = got[k]
        assert (r.n_words, r.n_hit, list(r["items"])) == (len(found), len(hit), sorted(seen))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(found))
        assert {p for s in r.spans for p in range(s.start, s.end)} == hit
    empty = benchmark.limit(0)
    assert decontamination.contamination(documents(spark, texts), empty).where("n_hit > 0").count() == 0
    assert decontamination.contamination(documents(spark, texts).limit(0), benchmark).count() == 0


def test_license_phrases_equal_brute_force_and_notices_survive_edits(spark):
    texts = [*ODD, "MIT License, mit license; MIT-license", "the General Public License", "an apache  License license", "mit", "general public public license",
             "Licensed under CC BY-NC 4.0.", "Permission is hereby freely granted, free of charge, to any person obtaining a copy of this software"]
    got = {r.doc_id: r for r in licenses.license_mentions(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        w = words_of(text)
        places = sorted(s for s in range(len(w)) for _, p in licenses.PHRASES if w[s : s + len(p.split())] == p.split())
        assert (got[k].n_words, list(got[k].places)) == (len(w), places)
    assert list(got[6].labels) == ["mit"] and list(got[11].labels) == ["cc-by-nc"]
    assert got[11].phrase_labels == [] and got[12]["labels"] == ["mit"] and 0.8 <= got[12].score < 1
    assert licenses.license_mentions(documents(spark, texts).limit(0)).count() == 0


def test_parts_of_long_notices_are_found(spark):
    whole = dict(licenses.WHOLE_NOTICES)
    cut = {label: " ".join(text.split()[len(text.split()) // 2 :]) for label, text in whole.items() if label != "mpl"}
    reworded = whole["bsd"].replace("the copyright\n        holder nor", "Example Works of Nowhere and its many friends nor")
    texts = [*cut.values(), "Some words before. " + reworded, "provided as is, without warranty of any kind", "word " * 20_000 + cut["mit"], cut["mit"]]
    got = {r.doc_id: list(r["labels"]) for r in licenses.license_mentions(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == [*([label] for label in cut), ["bsd"], [], ["mit"], ["mit"]]


def slow_fingerprint(text):
    w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = sentence(rng, 400, 5000)
    edits = [base.replace(base.split()[k], "changed") for k in range(0, 120, 2)]
    texts = [*ODD, *(sentence(rng, n) for n in (1, 2, 3, 50, 50)), base, base, *edits]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["tra", "lo", "mi", "sen"], "bb": ["schu", "ker", "ung", "zt"]}
    texts, langs = [], []
    for k in range(120):
        lang = "ab"[k % 2] * 2
        texts.append(" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8)))
        langs.append(lang)
    docs = documents(spark, [*texts, *ODD, "12 34 !"], [*langs, *[None] * 7])
    found = {r.doc_id: r for r in language.identify(docs, language.language_profiles(docs.where("doc_id < 60"))).collect()}
    assert [found[k].lang_pred for k in range(120)] == langs
    assert [found[k].lang_pred == "und" for k in range(120, 127)] == [True, True, True, False, False, False, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, language.language_profiles(docs.limit(0))).collect()} == {"und"}


def test_one_bad_passage_decides_quality_and_insults_grade_toxicity(spark):
    rng = random.Random(4)
    plain = [sentence(rng, rng.randrange(70, 400)).lower() for _ in range(240)]
    junk = [t if k % 3 else t + " $$$ ### BUY!! |" * 40 for k, t in enumerate(plain)]
    rude = [t if k % 3 else t + " grumblewit" * (1 + k % 2) + " snotface" * (k % 2) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 0)) for k in range(160)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, junk + ODD)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.fit(docs, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in range(160, 240)]) > 0.95 and len(scores) == 246
    docs = documents(spark, rude + ODD)
    grades = {r.doc_id: r for r in toxicity.toxicity_grades(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([(grades[k].score >= 0.5) == (k % 3 == 0) for k in range(160, 240)]) > 0.95
    assert grades[165].severity > grades[162].severity > grades[161].severity
    none = labels.limit(0)
    assert {r.score for r in quality.quality_scores(docs, quality.fit(docs, none)).collect()} == {0.5}
    assert toxicity.toxicity_grades(docs, toxicity.fit(docs, none)).where("severity > 0").count() == 0


def test_toxicity_is_found_by_beginnings_with_ever_new_endings(spark):
    rng = random.Random(6)
    ending = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [" ".join(ending() for _ in range(60)) + ("" if k % 3 else f" grumble{ending()} grumble{ending()}") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity_grades(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([found[k] == (k % 3 == 0) for k in range(400, 600)]) > 0.95


def test_long_words_are_told_apart_to_their_end():
    texts = [toxicity.folded("я" * 40 + end) for end in ("аб", "вг", "аб")]
    text, feature, _ = toxicity.features(texts)
    first, second, third = (set(feature[text == k]) for k in range(3))
    assert first == third and len(first ^ second) == 2


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    signs = " \n\t \x1c\x85ab'sT1²éßÿ中😀.,-!  The "
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*ODD, *mixed, "a" * 3000, " " * 500, "thereunder" * 50, "end<|endoftext|>of", ("x y " + mixed[7]) * 30000]


def test_bpe_equals_the_library_and_decodes(spark, odd_texts):
    import tiktoken

    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode(documents(spark, odd_texts), ranks).withColumn("back", bpe.decoded(F.col("tokens"), ranks)).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        assert r.tokens == library.encode_ordinary(text) and bytes(r.back).decode() == text


def test_token_files_hold_documents_in_order(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, odd_texts).repartition(5).union(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    parts = token_files.write_token_files(docs, open(path, encoding="utf-8").read(), str(tmp_path))
    rows = sorted(token_files.read_token_files(parts).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(odd_texts))]
    start = 0
    for r in rows:
        text = "no id" if r.doc_id is None else odd_texts[r.doc_id] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert sum(os.path.getsize(p) for p in tmp_path.glob("*.ids")) == 2 * start
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), open(path, encoding="utf-8").read(), str(tmp_path))).count() == 0
