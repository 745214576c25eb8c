"""Repairs the turn structure of conversations with the fewest changes.

A conversation is well formed if an optional system turn is followed by pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns are inserted,
at the least total cost; of equally cheap repairs the one whose edit letters sort first is taken.

The search is a Viterbi recursion over four states, run from the last turn to the first. A long
conversation is cut into chunks that run in parallel. Each starts from speculative cost vectors;
where all its results differ only by constants, what follows cannot change its choices. Fix-up
passes carry the other chunks' vectors on through the following chunks until that holds. With
the costs stitched together, the turns are then traced forward to their edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# State after a kept turn of a role, by the state before; None where it may not follow.
KEEP = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
# The role that may follow each state, and the state after it.
NEXT = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Costs of ending in each state: only empty or complete conversations may end.
FINISHED = (0, 10, 5, 0)
# For each state the highest cost that every other state can have when this one's is 0. Every
# vector of remaining costs is the least of these four, each raised by a constant.
SPECULATIVE = ((0, 12, 7, 2), (0, 0, 5, 0), (5, 5, 0, 5), (0, 10, 5, 0))

VISIBLE = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
# A turn of a conversation is named by its number, as text, its role and a hash of its text.
NAME = ["number", "role", "text_key"]
ORDER = ["turn", "role", "text_key"]


def step(initial: str, faulty: bool, truncated: bool, after: tuple[int, ...]) -> tuple[int, ...]:
    """Remaining costs before a turn, given those after it."""
    if faulty:
        return tuple(DELETE + c for c in after)
    extra, keep = TRUNCATED * truncated, KEEP.get(initial, (None,) * 4)
    costs = []
    for state in range(4):
        kept = keep[state]
        best = min(DELETE + after[state], REROLE + extra + after[NEXT[state][1]])
        costs.append(best if kept is None else min(best, extra + after[kept]))
    # An inserted turn leads to the state after it; two in a row never pay off but at the end.
    empty, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(empty, INSERT + user), min(system, INSERT + user), user, assistant


def back(turns: list[tuple], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Remaining costs before each turn and, last, after all of them."""
    costs = [after]
    for initial, faulty, truncated in reversed(turns):
        costs.append(step(initial, faulty, truncated, costs[-1]))
    return costs[::-1]


def trace(turns: list[tuple], costs: list[tuple[int, ...]], state: int, last: bool) -> tuple[list[tuple[str, list[str]]], int]:
    """Per turn its edit letters and the roles they give, and the state after all turns.

    Letters are Delete, Insert, Keep and Rerole; the first in the alphabet that is still on a
    cheapest way is taken. Turns inserted at the very end follow as an item of their own.
    """
    edits = []
    for k, (initial, faulty, truncated) in enumerate(turns):
        letters, roles, now, after = "", [], costs[k], costs[k + 1]
        while True:
            if now[state] == DELETE + after[state]:
                letters += "D"
                break
            role, following = NEXT[state]
            if now[state] == INSERT + now[following]:
                letters, state = letters + "I", following
                roles.append(role)
                continue
            kept = KEEP.get(initial, (None,) * 4)[state]
            if kept is not None and now[state] == TRUNCATED * truncated + after[kept]:
                letters, state = letters + "K", kept
                break
            letters, state = letters + "R", following
            roles.append(role)
            break
        edits.append((letters, roles))
    if last and state in (SYSTEM, USER):
        roles = []
        while state != ASSISTANT:
            role, state = NEXT[state]
            roles.append(role)
        edits.append(("I" * len(roles), roles))
    return edits, state


def prepared(turns: DataFrame) -> DataFrame:
    """One row per different turn: ``conv_id``, ``turn``, its name, how often it stands there
    (``copies``), and whether it is ``blank``, ``truncated`` or ``repeated``, that is, whether its
    role and text stood earlier in the conversation."""
    keys = ["conv_id", "turn", *NAME]
    listed = materialize(turns.groupBy(*keys, "blank", "truncated").agg(F.count("*").alias("copies")), "turns")
    first = listed.where("not blank").groupBy("conv_id", "role", "text_key").agg(F.min(F.struct("turn", "number")).alias("first"))
    # Joined by the turn as well, so that a text repeated all over a conversation stays spread out.
    first = first.select("conv_id", F.col("first.number").alias("number"), "role", "text_key", F.lit(True).alias("is_first"))
    joined = listed.join(first, ["conv_id", *NAME], "left")
    return joined.select(*listed.columns, (~F.col("blank") & F.col("is_first").isNull()).alias("repeated"))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", *ORDER).drop("turn")


def _whole_chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Batches regrouped so that no chunk is cut in two, with the range of rows of each chunk."""
    rest = None
    for batch in chain(batches, [None]):
        rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        conversation, chunk = rows["conv_id"].to_numpy(), rows["chunk"].to_numpy()
        new = (conversation[1:] != conversation[:-1]) | (chunk[1:] != chunk[:-1])
        starts = [0, *(np.flatnonzero(new) + 1).tolist()]
        if batch is None:
            yield rows, list(zip(starts, [*starts[1:], len(rows)], strict=True))
        elif len(starts) > 1:
            yield rows.iloc[: starts[-1]], list(zip(starts, starts[1:], strict=False))
        rest = rows.iloc[starts[-1] :]


def _signs(rows: pd.DataFrame) -> list[tuple]:
    """Initial of the role, whether it must go, and whether it is truncated, of every turn."""
    faulty = (rows["blank"] | rows["repeated"]).tolist()
    return list(zip([r[:1] for r in rows["role"]], faulty, rows["truncated"].tolist(), strict=True))


def _relative(vector: Column) -> Column:
    return F.transform(vector, lambda c: c - F.array_min(vector))


def boundary_costs(chunked: DataFrame, kind: str) -> DataFrame:
    """``conv_id``, ``chunk`` and the costs ``after`` it, but for a constant, of every chunk of the
    conversations in ``chunked``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, chunks in _whole_chunks(batches):
            signs = _signs(rows)
            found = [[back(signs[at:end], start)[0] for start in SPECULATIVE] for at, end in chunks]
            yield rows.iloc[[at for at, _ in chunks]][["conv_id", "chunk"]].assign(vectors=found)

    ran = materialize(_in_order(chunked).mapInPandas(run, f"conv_id {kind}, chunk int, vectors array<array<long>>"), "chunk-costs")
    places = ran.groupBy("conv_id").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))
    # A conversation has at most one chunk per partition, so this list is short.
    following = places.select("conv_id", F.posexplode("chunks").alias("at", "chunk"), F.get("chunks", F.col("at") + 1).alias("following"))
    spans = ran.join(following.drop("at"), ["conv_id", "chunk"])

    def combined(own: Column, after: Column) -> Column:
        """Results of a span started from what ``after`` costs."""
        return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda s: F.array_min(F.transform(after, lambda c, k: c + F.get(F.get(own, k), s))))

    ended = F.array(*[F.lit(c).cast("long") for c in FINISHED])
    vectors = F.when(F.col("following").isNull(), F.array(combined(F.col("vectors"), ended))).otherwise(F.col("vectors"))
    spans = materialize(spans.withColumn("vectors", vectors), "spans")
    next_chunk = spans.select("conv_id", "chunk", "following")
    settled = F.size(F.array_distinct(F.transform("vectors", _relative))) == 1
    while spans.where(~settled).limit(1).count():
        later = spans.select("conv_id", F.col("chunk").alias("following"), F.col("vectors").alias("later"), F.col("following").alias("beyond"))
        on = spans.where(~settled).join(later, ["conv_id", "following"]).select(
            "conv_id", "chunk", F.transform("later", lambda v: combined(F.col("vectors"), v)).alias("vectors"), F.col("beyond").alias("following")
        )
        spans = materialize(spans.where(settled).select(*on.columns).unionByName(on), "spans")
    before = spans.select("conv_id", F.col("chunk").alias("following"), _relative(F.get("vectors", 0)).alias("after"))
    return next_chunk.join(before, ["conv_id", "following"], "left").select("conv_id", "chunk", F.coalesce("after", ended).alias("after"), F.col("following").isNull().alias("last"))


def _entry_states(chunked: DataFrame, after: DataFrame, kind: str) -> DataFrame:
    """``after`` with ``state``, the state in which the trace enters each chunk."""

    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, chunks in _whole_chunks(batches):
            signs, found = _signs(rows), []
            for at, end in chunks:
                costs = back(signs[at:end], tuple(rows["after"].iloc[at]))
                found.append([trace(signs[at:end], costs, state, False)[1] for state in range(4)])
            yield rows.iloc[[at for at, _ in chunks]][["conv_id", "chunk"]].assign(exits=found)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state = None, EMPTY
        for rows in batches:
            states = []
            for conv_id, found in zip(rows["conv_id"], rows["exits"], strict=True):
                state = EMPTY if conv_id != conversation else state
                conversation = conv_id
                states.append(state)
                state = int(found[state])
            yield rows[["conv_id", "chunk"]].assign(state=states)

    # The second pass reads one short row per chunk.
    left = _in_order(chunked.join(F.broadcast(after), ["conv_id", "chunk"])).mapInPandas(exits, f"conv_id {kind}, chunk int, exits array<int>")
    entered = left.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInPandas(walk, f"conv_id {kind}, chunk int, state int")
    return after.join(entered, ["conv_id", "chunk"])


def edits(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """The edits of ``prepared`` turns: their columns, ``letters`` and the ``roles`` given or
    inserted, in the order ``conv_id``, ``chunk``, ``at``. Turns inserted at the end of a
    conversation are a row with no copies."""
    spark, kind = turns.sparkSession, turns.schema["conv_id"].dataType.simpleString()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges cut a conversation that is longer than a partition into chunks.
    placed = materialize(turns.repartitionByRange(n, "conv_id", *ORDER).withColumn("chunk", F.spark_partition_id()), "turn-chunks")
    cut = placed.groupBy("conv_id").agg((F.min("chunk") < F.max("chunk")).alias("cut")).where("cut").select("conv_id")
    # Each border between partitions cuts one conversation at most, which bounds these tables.
    chunked = placed.join(F.broadcast(cut), "conv_id")
    after = boundary_costs(chunked, kind)
    known = materialize(_entry_states(chunked, materialize(after, "costs-after"), kind), "entry-states")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, chunks in _whole_chunks(batches):
            signs, places, found = _signs(rows), [], []
            after, state, last = rows["after"].tolist(), rows["state"].tolist(), rows["last"].tolist()
            for at, end in chunks:
                whole = after[at] is None
                costs = back(signs[at:end], FINISHED if whole else tuple(after[at]))
                done, _ = trace(signs[at:end], costs, EMPTY if whole else int(state[at]), whole or bool(last[at]))
                found += done
                places += [*range(at, end), end - 1][: len(done)]
            out = rows.iloc[places][[*columns, "chunk"]].reset_index(drop=True)
            out.loc[out.index[1:][np.diff(places) == 0], "copies"] = 0
            yield out.assign(at=range(len(out)), letters=[x for x, _ in found], roles=[r for _, r in found])

    columns = [c for c in turns.columns if c != "turn"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.select(columns).schema.fields)
    rows = _in_order(placed.join(F.broadcast(known), ["conv_id", "chunk"], "left"))
    return rows.mapInPandas(run, f"{fields}, chunk int, at int, letters string, roles array<string>")


def repair(conversations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each conversation's faults and its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand by ``turn``,
    nulls first; turns with one number stand by role and then by a hash of their text, copies
    together. A null role or text counts as one space; turns without a ``conv_id`` are left out. Returns per ``conv_id``: ``gaps`` (missing
    turn numbers), the turns that are ``blank``, else ``duplicate`` (role and text stood earlier),
    else ``truncated`` (no end mark), ``illegal`` (neighbours whose roles may not follow each
    other), the repair's ``cost``, its edit letters in ``audit`` and ``repaired_sha256``, the hash
    of the repaired turns as lines ``role:text``. An empty table gives no rows.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    keyed = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("number"), role.alias("role"), F.sha2(text, 256).alias("text_key"), text.alias("text")
    )
    signs = keyed.withColumn("blank", ~F.col("text").rlike(VISIBLE)).withColumn("truncated", F.col("text").rlike(CUT_OFF)).drop("text")
    found = materialize(edits(prepared(signs), partitions), "turn-edits")

    # Only the texts of kept turns are needed, one of each.
    key = ["conv_id", *NAME]
    kept = found.where(F.substring("letters", -1, 1).isin("K", "R") & (F.col("copies") > 0)).select(key)
    texts = keyed.select(*key, "text").join(kept, key, "left_semi").dropDuplicates(key)
    told = found.join(texts, key, "left")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One pass over each conversation in order, holding its counts, letters and hash only."""
        now, done = None, []
        for rows in batches:
            for row in rows.itertuples(index=False):
                if now is None or now.conv_id != row.conv_id:
                    done += [now.row()] if now else []
                    now = _Summary(row.conv_id)
                now.add(row)
            yield pd.DataFrame(done, columns=_Summary.COLUMNS)
            done = []
        if now:
            yield pd.DataFrame([now.row()], columns=_Summary.COLUMNS)

    ordered = told.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "at")
    counts = "blank long, duplicate long, truncated long, illegal long, cost long"
    summed = ordered.mapInPandas(digest, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
    turn = F.col("turn")
    gaps = keyed.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"))
    return summed.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


class _Summary:
    """What is told about one conversation, gathered turn by turn."""

    COLUMNS = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    LEGAL = ("su", "ua", "au")

    def __init__(self, conv_id):
        self.conv_id, self.before, self.lines = conv_id, None, 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.letters: list[str] = []
        self.hash = hashlib.sha256()

    def _line(self, role: str, text: str) -> None:
        self.hash.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode("utf-8", "replace"))
        self.lines += 1

    def add(self, row) -> None:
        copies, initial = int(row.copies), row.role[:1]
        if copies:
            # Copies of a turn stand together; those after the first are faulty and deleted.
            faulty = bool(row.blank or row.repeated)
            self.blank += copies * bool(row.blank)
            self.duplicate += 0 if row.blank else copies - (not row.repeated)
            self.truncated += bool(row.truncated) and not faulty
            self.illegal += self.before is not None and self.before + initial not in self.LEGAL
            self.illegal += (copies - 1) * (initial + initial not in self.LEGAL)
            self.before = initial
            self.cost += DELETE * (copies - 1)
        roles = list(row.roles)
        for letter in row.letters:
            self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
            if letter == "I":
                self._line(roles.pop(0), "")
            elif letter != "D":
                self.cost += TRUNCATED * bool(row.truncated)
                self._line(row.role if letter == "K" else roles.pop(0), row.text)
        self.letters.append(row.letters + "D" * (copies - 1))

    def row(self) -> tuple:
        return (self.conv_id, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.letters), self.hash.hexdigest())
