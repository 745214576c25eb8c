"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent character n-grams in order of frequency. A text is
given the language whose profile is least out of place: the sum, over the text's own most
frequent n-grams, of how far each one's rank lies from its rank in the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.text import broadcast_if_small

UNDETERMINED = "und"
PROFILE_SIZE = 300
# Documents per language that a profile is learned from at most.
SAMPLE_PER_LANGUAGE = 1500


def letter_table() -> np.ndarray:
    """Per code point its lower-case letter, or a space for everything else."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Every 1-, 2- and 3-gram of the text's words, which are padded with a space on either
    side, as one integer each; sorted."""
    codes = letters[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    space = codes == 32
    codes = codes[~(space & np.concatenate([[False], space[:-1]]))]
    space, shift = codes == 32, np.uint64(21)
    two = (codes[:-1] << shift) | codes[1:]
    three = (two[:-1] << shift) | codes[2:]
    return np.sort(np.concatenate([codes[~space], two, three[~space[1:-1]]]))


def ranked(text: str, letters: np.ndarray, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; ties go to the smaller code."""
    grams = ngrams(text, letters)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, int)
    counts = np.diff(np.append(starts, len(grams)))
    return grams[starts[np.argsort(-counts, kind="stable")[:size]]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE, sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profile of each language in ``lang``: its ``size`` most frequent n-grams in order.

    Learns from at most ``sample`` documents per language, chosen by a hash of their id; rows
    with a null language or text teach nothing.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and text is not null")
    # A hash first thins frequent languages to about twice the sample, so that ranking stays small.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    # One row per language, broadcast so that rows are thinned before any of them moves.
    thinned = labelled.select("lang", "doc_id").join(F.broadcast(counts), "lang").where(share * F.col("documents") <= 2 * sample)
    chosen = thinned.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
    texts = labelled.join(broadcast_if_small(chosen.select("lang", "doc_id").distinct()), ["lang", "doc_id"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for rows in batches:
            for lang, part in rows.groupby("lang")["text"]:
                grams, counts = np.unique(np.concatenate([ngrams(t, letters) for t in part]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    counted = texts.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(by_count))
    rows = top.where(F.col("rank") <= size).toPandas().sort_values("rank")
    return {lang: part["gram"].to_numpy(np.uint64) for lang, part in rows.groupby("lang")}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``fit`` of every row, read from the text alone.

    ``score`` (0 to 1) is how much farther the second language lies, ``fit`` the share of the
    largest possible distance that the best profile stays below. A text that is null or has
    no letters is ``und`` with score and fit 0, and so is every text if no profile is given.
    Ties go to the language first in the alphabet.
    """
    names = sorted(profiles)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, places = letter_table(), []
        for name in names:
            order = np.argsort(profiles[name])
            places.append((profiles[name][order], order))
        for rows in batches:
            found = []
            for text in rows["text"]:
                grams = ranked(text, letters, size) if isinstance(text, str) and names else ()
                if not len(grams) or (len(grams) == 1 and grams[0] >> np.uint64(21) == 32):
                    found.append((UNDETERMINED, 0.0, 0.0))
                    continue
                far = []
                for known, rank in places:
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    off = np.abs(rank[at] - np.arange(len(grams)))
                    far.append(np.where(known[at] == grams, off, size).sum() / (size * len(grams)))
                best = int(np.argmin(far))
                second = min([x for k, x in enumerate(far) if k != best], default=1.0)
                found.append((names[best], float(1 - far[best] / second) if second else 0.0, float(1 - far[best])))
            out = pd.DataFrame(found, columns=["lang_pred", "score", "fit"])
            out.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, fit double"
    return docs.select("doc_id", "text").mapInPandas(predict, schema)
