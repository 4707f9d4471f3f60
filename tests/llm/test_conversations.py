"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import random
import re

import pandas as pd

from tally.llm import conversations as c

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
SHAPE = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """Cost and letters of the cheapest edits of (role, text, fault) turns, and what they leave."""
    best = {}

    def search(i, roles, cost, letters, out):
        key = (i, roles[-1:])
        if cost > best.get(key, 3 * len(turns)) or not re.match(r"s?(ua)*u?\Z", roles):
            return
        best[key] = cost
        if i == len(turns) and SHAPE.match(roles):
            results.append((cost, letters, out))
        for role in ("user", "assistant"):
            search(i, roles + role[0], cost + 2, letters + "I", [*out, f"{role}:"])
        if i < len(turns):
            role, text, fault = turns[i]
            search(i + 1, roles, cost + 3, letters + "D", out)
            if fault in (None, "truncated"):
                more = fault is not None
                search(i + 1, roles + role[:1], cost + more, letters + "K", [*out, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    search(i + 1, roles + new[0], cost + 2 + more, letters + "R", [*out, f"{new}:{text}"])

    results = []
    search(0, "", 0, "", [])
    return min(results)


def judge(turns):
    seen, judged = set(), []
    for role, text in turns:
        if not text.strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    return judged


def test_edits_equal_a_full_search(spark):
    rng = random.Random(5)
    talks = {}
    for i in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool"], [5, 5, 1, 1], k=rng.randint(1, 6))
        talks[i] = [(r, rng.choice(["Yes.", "No! ", "why", " ", "So?\n", f"turn {n}."])) for n, r in enumerate(roles)]
    rows = [(i, 2 * n, r, t) for i, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, COLUMNS)
    edits = c.find_edits(df).cache()
    digests = {r.conv_id: r.sha256 for r in c.repaired_digests(df, edits).collect()}
    repaired = {}
    for r in c.repaired_turns(df, edits).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in edits.collect()}
    assert found.keys() == talks.keys() == digests.keys()
    for i, turns in talks.items():
        judged, row = judge(turns), found[i]
        cost, letters, out = cheapest(judged)
        assert (row.cost, row.audit, repaired.get(i, [])) == (cost, letters, out), (turns, row)
        assert digests[i] == hashlib.sha256("\n".join(out).encode()).hexdigest()
        faults = [f for *_, f in judged]
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join(r[0] for r, _ in turns)
        assert row.illegal == sum(initials[n : n + 2] not in ("su", "ua", "au") for n in range(len(turns) - 1))
        assert row.gaps == len(turns) - 1


def test_odd_turns(spark):
    rows = [
        (None, 1, "user", "Hi."), (None, None, None, None),  # no conversation id, no turn, no text
        (1, None, "user", "One."), (1, None, "user", "One."), (1, 5, "assistant", "Two."), (1, 9, "", "x."),
        (2**62 + 1, None, "user", " "),
    ]
    df = spark.createDataFrame([(*r, "kept out") for r in rows], COLUMNS + ", copy string")
    found = {r.conv_id: r for r in c.find_edits(df).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.audit) for k, r in found.items()} == {
        None: (0, 1, 0, "DKI"), 1: (3, 0, 1, "KDKD"), 2**62 + 1: (0, 1, 0, "D"),
    }
    empty = spark.createDataFrame([], COLUMNS)
    assert c.find_edits(empty).isEmpty() and c.repaired_turns(empty, c.find_edits(empty)).isEmpty()


def test_giant_conversation_spills_and_crosses_batches(monkeypatch):
    monkeypatch.setattr(c, "SPILL_BYTES", 100)
    n = 100_001
    roles = [c.USER, c.ASSISTANT] * n
    batches = [
        pd.DataFrame({"conv": "7", "turn": [str(i) for i in part], "role": [roles[i] for i in part], "fault": c.SOUND})
        for part in (range(i, max(i - 999, -1), -1) for i in range(n - 1, -1, -999))
    ]
    [row] = pd.concat(c._find(iter(batches))).itertuples(index=False)
    assert row.audit in ("K" * n + "I",) and row.cost == 2 and row.gaps == row.illegal == 0
