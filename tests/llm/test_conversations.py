"""Repairs of conversations against trying every sequence of edits."""

import hashlib
import itertools
import random
import re

import pytest

from pricelake.llm.conversations import repair

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, audit and repaired lines of the best repair, by trying all states turn by turn."""
    seen, signs = set(), []
    for role, text in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        repeated = not blank and (role, text) in seen
        seen.add((role, text))
        signs.append((blank, repeated, not blank and not repeated and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"))
    # Whole candidates, not states: (audit, roles so far, lines) with its cost.
    found = {("", "", ()): 0}
    for k in range(len(turns) + 1):
        grown = dict(found)
        for _ in range(2):
            for (audit, roles, lines), cost in list(grown.items()):
                for role in ("user", "assistant"):
                    new = (audit + "I", roles + role[0], (*lines, f"{role}:"))
                    grown[new] = min(cost + 5, grown.get(new, 999))
        found = {}
        if k == len(turns):
            break
        (role, text), (blank, repeated, cut) = turns[k], signs[k]
        for (audit, roles, lines), cost in grown.items():
            options = [("D", roles, lines, 2)]
            if not blank and not repeated:
                options.append(("K", roles + role[:1], (*lines, f"{role}:{text}"), 5 * cut))
                options += [("R", roles + r[0], (*lines, f"{r}:{text}"), 1 + 5 * cut) for r in ("user", "assistant")]
            for letter, now, then, more in options:
                if re.fullmatch(r"(s|s?(ua)*u?)?", now):
                    found[(audit + letter, now, then)] = min(cost + more, found.get((audit + letter, now, then), 999))
    cost, audit, lines = min((c, a, ls) for (a, r, ls), c in grown.items() if GOOD.fullmatch(r))
    counts = [sum(s[k] for s in signs) for k in range(3)]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations, longest):
    """Made up for the test: short turns with repeats, blanks, missing end marks and odd roles."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "ends in é", " ", "", "A line.\n", "ok .  ", "..."]
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, longest)):
            rows.append((c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts) + rng.choice(["", f" {t}."])))
    return rows


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("partitions", [2, 60])
def test_equals_trying_every_repair(spark, partitions):
    rows = made_up(partitions, 60, 5)
    got = {r.conv_id: tuple(r)[2:] for r in repair(spark.createDataFrame(rows, SCHEMA), partitions).collect()}
    want = {c: cheapest([(r[2], r[3]) for r in part]) for c, part in itertools.groupby(rows, key=lambda r: r[0])}
    assert got == want


@pytest.mark.parametrize("texts", [["Fine."], ["no end mark"], ["Fine.", "no end mark"]])
def test_chunks_of_one_long_conversation_agree_with_one_chunk(spark, texts):
    """Turns without end marks carry costs on unchanged, so that chunks depend on far later ones."""
    rng = random.Random(7)
    rows = [(1, t, rng.choice(["user", "assistant", "system"]), f"{t} {rng.choice(texts)}") for t in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert repair(table, 40).collect() == repair(table, 1).collect()


def test_nulls_copies_gaps_and_clashing_columns(spark):
    rows = [
        (1, None, "system", "Be kind.", 1), (1, 2, "user", "Hello.", 1), (1, 2, "user", "Hello.", 1), (1, 5, "assistant", None, 1), (1, 6, None, "Hi.", 1),
        (2, None, "user", "", 1), (None, 1, "user", "Lost.", 1),
    ]
    got = {r.conv_id: r for r in repair(spark.createDataFrame(rows, SCHEMA + ", chunk int")).collect()}
    assert set(got) == {1, 2}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (2, 1, 1, 0, 2)
    assert (got[1].cost, got[1].audit) == (5, "KKDDR")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Hi.").hexdigest()
    assert (got[2].gaps, got[2].cost, got[2].audit, got[2].repaired_sha256) == (0, 2, "D", hashlib.sha256(b"").hexdigest())
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []
