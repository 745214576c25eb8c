"""Flat token files for training: unsigned integer ids and 64-bit document offsets.

Documents are dealt to tasks by ranges of their id, so the files of all parts in order hold
the corpus in ascending id order. A part has three files: ``.ids`` (the token ids of all its
documents, two bytes each if the vocabulary allows, else four), ``.offsets`` (where each
document starts in it, and its end) and ``.docs`` (the document ids). Prefix sums over the
parts' sizes give each part's base, so that a document's global start is base plus offset.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.bpe import is_word, split_chunk, text_chunks
from pricelake.session import materialize

END_ID = 0
# Chunks whose ids a task remembers.
REMEMBERED = 500_000
MANIFEST = "part long, path string, width int, documents long, without_id long, tokens long"


class KnownChunks(dict):
    """Ids of the chunks that stand after single spaces, each encoded when first looked up.

    The key is the chunk without its space. A chunk of several words is put together from theirs,
    which it shares with other chunks. Past ``REMEMBERED`` entries, new ones are encoded each time;
    frequent ones are met early and stay.
    """

    def __init__(self, word: Callable[[str], bytes]):
        super().__init__()
        self.word = word
        self.starts: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.word(f" {chunk}") if chunk.isalpha() else self.of(f" {chunk}")
        if len(self) < REMEMBERED:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a text as it stands."""
        words = (text,) if is_word(text) else split_chunk(text)
        return self.word(text) if len(words) == 1 else b"".join(map(self._part, words))

    def _part(self, word: str) -> bytes:
        if word[0] == " " and len(word) > 1:
            return self[word[1:]]
        ids = self.starts.get(word)
        if ids is None:
            ids = self.word(word)
            if len(self.starts) < REMEMBERED:
                self.starts[word] = ids
        return ids


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, given a tokenizer's JSON.

    If the tokenizer is plain byte-level BPE, each distinct word goes through the library's
    model once; any other tokenizer, and every text that holds one of its added tokens, is
    given to the library whole.
    """

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer, settings = Tokenizer.from_str(source), json.loads(source)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not settings.get("normalizer") and settings["model"]["type"] == "BPE" and not settings["model"].get("dropout")
        )
        self.added = [t["content"] for t in settings.get("added_tokens", [])]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        # Byte-level vocabularies spell each byte as a visible character: itself if it is one, else the next from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.spelled = dict(zip([b for b in range(256) if b not in visible], range(256, 512), strict=False))
        self.known = KnownChunks(self._word)

    def _word(self, word: str) -> bytes:
        spelled = word.encode("utf-8", "replace").decode("latin-1").translate(self.spelled)
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _by_word(self, text: str) -> bytes:
        parts = [self.known.of(first) + b"".join(map(self.known.__getitem__, rest)) for first, *rest in text_chunks(text)]
        return parts[0] if len(parts) == 1 else b"".join(parts)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if self.by_word and not any(t in text for t in self.added):
                yield self._by_word(text)
            else:
                yield array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole ``text``, end each document with ``end_id``, and write the files.

    ``folder`` is a URI or path that all executors reach. Returns one row per part: ``part``,
    ``path`` (without ending), ``width`` of an id in bytes, ``documents``, ``without_id``
    (how many have a null id; they come first), ``tokens``, and ``base``, the tokens of all
    parts before. A null text is an empty document; documents with equal ids stay apart, in
    order of their text. A repeated task writes files of its own, and only those of the
    attempt that succeeded are listed.
    """
    width = np.dtype(np.uint16 if LibraryEncoder(tokenizer_json).width == 2 else np.uint32)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode = TaskContext.get().partitionId(), None
        path = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}"
        ids, sizes, end = [], [], np.array([end_id], width).tobytes()
        store = out = None
        for rows in batches:
            if out is None:
                encode = LibraryEncoder(tokenizer_json)
                store, at = fs.FileSystem.from_uri(path)
                store.create_dir(at.rpartition("/")[0])
                out = store.open_output_stream(f"{at}.ids")
            for tokens in encode(rows["text"].tolist()):
                out.write(tokens)
                out.write(end)
                sizes.append(len(tokens) // width.itemsize + 1)
            ids.append(rows["doc_id"])
        if out is None:
            return
        out.close()
        keys = pd.concat(ids)
        for name, values in (("offsets", np.concatenate([[0], np.cumsum(sizes)])), ("docs", keys.fillna(0).to_numpy())):
            with store.open_output_stream(f"{at}.{name}") as file:
                file.write(values.astype("<i8").tobytes())
        yield pd.DataFrame({"part": [part], "path": [path], "width": [width.itemsize], "documents": [len(keys)],
                            "without_id": [int(keys.isna().sum())], "tokens": [sum(sizes)]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    parts = materialize(ordered.mapInPandas(write, MANIFEST), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, so a single ordered window is enough.
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame) -> DataFrame:
    """Every document of the files that ``parts`` lists: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the end id, and ``tokens`` (its ids as
    little-endian unsigned 32-bit integers). Local files are memory-mapped."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in rows.itertuples():
                store, at = fs.FileSystem.from_uri(part.path)
                local = isinstance(store, fs.LocalFileSystem)
                buffers = {}
                for name in ("ids", "offsets", "docs"):
                    with pa.memory_map(f"{at}.{name}") if local else store.open_input_file(f"{at}.{name}") as file:
                        buffers[name] = file.read_buffer()
                ids = np.frombuffer(buffers["ids"], f"<u{part.width}")
                offsets, docs = (np.frombuffer(buffers[k], "<i8") for k in ("offsets", "docs"))
                for first in range(0, len(docs), 1000):
                    last = min(first + 1000, len(docs))
                    keys = pd.Series(docs[first:last], dtype="Int64")
                    keys[: max(0, part.without_id - first)] = pd.NA
                    spans = zip(offsets[first:last], offsets[first + 1 : last + 1], strict=True)
                    yield pd.DataFrame({"doc_id": keys, "start": part.base + offsets[first:last], "n_tokens": np.diff(offsets[first : last + 1]),
                                        "tokens": [ids[a:b].astype("<u4").tobytes() for a, b in spans]})

    # A given number of partitions is not merged, so each part is read by a task of its own.
    return parts.repartition(max(parts.count(), 1)).mapInPandas(read, "doc_id long, start long, n_tokens long, tokens binary")
