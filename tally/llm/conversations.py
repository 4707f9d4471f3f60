"""Repair of chat conversations whose turns got lost, repeated, cut short or mislabelled.

A sound conversation has a system turn at most, then user and assistant turns by turns,
ending with the assistant.  ``find_edits`` finds the cheapest edits that make it so:

====  ================================  ====
K     keep a turn                       0
R     make it a user or assistant turn  2
D     delete it                         3
I     insert an empty turn              2
====  ================================  ====

Turns without text and repeated ones have to be deleted; a turn that stays though its text
is cut short costs 1 more.  Among the cheapest edits, the ones whose letters come first in
the alphabet are taken.

Each conversation streams through one task, sorted by turn, and only a few numbers are
carried from one Arrow batch to the next.  From the last turn to the first, the cost of the
best edits of the turns behind is kept for each role that the turn before may have.  Two
bytes a turn say which edit was best; those of giant conversations are spilled to the task's
own scratch file, and followed from the first turn on when it is reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import pandas as pd

# The state of a conversation is the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: After a user turn comes an assistant turn, after any other a user turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of a conversation that ends in each state: what is missing is inserted.
AT_END = (0, 4, 2, 0)
#: Letters of the edits, in alphabetical order.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
#: Roles that a turn may keep, by their initial; 0 is any other.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

#: Backpointers of a conversation that stay in memory, in bytes.
SPILL_BYTES = 1 << 24
WHITE = r"\x20\x09-\x0D"


@lru_cache(maxsize=None)
def _best_edits(behind: tuple[int, ...], role: int, fault: int) -> tuple[tuple[int, ...], int, bytes]:
    """The costs from a turn on for each state before it, given those behind the turn.

    Returns them less their minimum, the minimum, and the turn's backpointer: the best edit
    for each state, and the role.
    """
    choices = []
    for state in range(4):
        options = {DELETE: 3 + behind[state]}
        if fault <= TRUNCATED:
            options[REROLE] = 2 + fault + behind[NEXT[state]]
            if role and (role == NEXT[state] or (role, state) == (SYSTEM, START)):
                options[KEEP] = fault + behind[role]
        choices.append(options)
    costs = [min(c.values()) for c in choices]
    for _ in range(3):  # an insertion leads to another state before the same turn
        costs = [min(c, 2 + costs[NEXT[s]]) for s, c in enumerate(costs)]
    packed = role << 8
    for state, options in enumerate(choices):
        options[INSERT] = 2 + costs[NEXT[state]]
        packed |= min(e for e, cost in options.items() if cost == costs[state]) << 2 * state
    least = min(costs)
    return tuple(c - least for c in costs), least, packed.to_bytes(2, "little")


@lru_cache(maxsize=None)
def _follow(pointer: bytes, state: int) -> tuple[str, int]:
    """The letters of the edits up to and with a turn, and the state that they lead to."""
    packed, letters = int.from_bytes(pointer, "little"), ""
    while True:
        edit = packed >> 2 * state & 3
        letters += LETTERS[edit]
        if edit in (INSERT, REROLE):
            state = NEXT[state]
        elif edit == KEEP:
            state = packed >> 8
        if edit != INSERT:
            return letters, state


class _Conversation:
    """What is carried along while a conversation's turns pass from the last to the first."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id = conv_id
        self.counts = [0, 0, 0, 0]
        self.illegal = self.cost = self.turns = 0
        self.costs = AT_END
        self.later: int | None = None
        self.last = self.first = None
        self.pointers = SpooledTemporaryFile(SPILL_BYTES)

    def add(self, turn: str | None, role: int, fault: int) -> None:
        self.counts[fault] += 1
        if self.later is not None:
            self.illegal += (role, self.later) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        self.later = role
        if turn is not None and turn != self.first:
            self.turns += 1
            self.first = turn
            self.last = turn if self.last is None else self.last
        self.costs, least, pointer = _best_edits(self.costs, role, fault)
        self.cost += least
        self.pointers.write(pointer)

    def _letters(self) -> Iterator[str]:
        state, left = START, self.pointers.tell()
        while left:
            size = min(left, 1 << 16)
            left -= size
            self.pointers.seek(left)
            block = self.pointers.read(size)
            for i in range(size - 2, -1, -2):
                letters, state = _follow(block[i : i + 2], state)
                yield letters
        yield "I" * (AT_END[state] // 2)

    def result(self) -> tuple:
        audit = "".join(self._letters())
        self.pointers.close()
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        _, truncated, duplicate, blank = self.counts
        return self.conv_id, gaps, blank, duplicate, truncated, self.illegal, self.cost + self.costs[START], audit


_FOUND = "conv string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pandas as pd  # tasks need it, the driver does not

    names = [c.split()[0] for c in _FOUND.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv, turn, role, fault in zip(batch["conv"], batch["turn"], batch["role"], batch["fault"]):
            if current is None or conv != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv)
            current.add(turn, role, fault)
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([current.result()], columns=names)


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that sort them: by turn, then by role and a digest of the text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def find_edits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that mend it.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.  Returns

    * ``conv_id``; rows without one are a conversation of their own,
    * ``gaps``: turn numbers missing between the smallest and the largest,
    * ``blank``, ``duplicate``, ``truncated``: turns without text, turns whose role and text
      occurred earlier, and turns whose text does not end in ``.``, ``!`` or ``?``; each turn
      counts once, by the first that fits,
    * ``illegal``: neighbouring turns whose roles may not follow each other,
    * ``cost`` and ``audit``: the cost and the letters of the edits, in order.

    Turns without number come first, and those with the same number are ordered by role and a
    digest of their text.  Null texts are blank.  Roles go by their first letter; one that is
    neither system, user nor assistant cannot be kept.
    """
    text, last = F.col("text"), F.regexp_extract("text", rf"([^{WHITE}])[{WHITE}]*\z", 1)
    initial = F.substring("role", 1, 1)
    known = F.create_map(*(F.lit(v) for pair in INITIALS.items() for v in pair))
    judged = _placed(turns).select(
        "conv_id", "turn", "digest", F.col("role").alias("name"),
        F.coalesce(known[initial], F.lit(START)).alias("role"),
        F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    same = Window.partitionBy("conv_id", "name", "digest").orderBy("turn")
    judged = judged.withColumn("copy", F.row_number().over(same))
    fault = F.when((F.col("fault") != BLANK) & (F.col("copy") > 1), DUPLICATE).otherwise(F.col("fault"))
    backwards = [F.desc_nulls_last("turn"), F.desc("name"), F.desc("digest"), F.desc("copy")]
    streamed = judged.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *backwards)
    found = streamed.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"), "role", "fault"
    ).mapInPandas(_find, _FOUND)
    conv_id = F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return found.select(conv_id, *found.columns[1:])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The turns that the edits leave: conversation, edit, role and text; then None for its end.

    Each conversation's letters come as a row before its turns.
    """
    conv, letters, at, state = None, None, 0, START

    def insertions() -> Iterator[tuple]:
        nonlocal at, state
        while at < len(letters) and letters[at] == "I":
            at, state = at + 1, NEXT[state]
            yield conv, "I", ROLES[state], ""

    for batch in batches:
        for key, audit, role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                if letters is not None:
                    yield from insertions()
                    yield conv, None, None, None
                conv, letters, at, state = key, audit, 0, START
                continue
            yield from insertions()
            edit, at = letters[at], at + 1
            if edit == "R":
                state = NEXT[state]
                yield conv, edit, ROLES[state], text
            elif edit == "K":
                state = INITIALS[role[0]]
                yield conv, edit, role, text
    if letters is not None:
        yield from insertions()
        yield conv, None, None, None


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pandas as pd  # tasks need it, the driver does not

    rows, size, place = [], 0, 0
    names = ["conv", "place", "edit", "role", "text"]
    for conv, edit, role, text in _edited(batches):
        place = place + 1 if edit else 0
        if edit:
            rows.append((conv, place, edit, role, text))
            size += 100 + len(text)
        if size > 1 << 22:
            yield pd.DataFrame(rows, columns=names)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=names)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pandas as pd  # tasks need it, the driver does not

    rows, digest, separator = [], hashlib.sha256(), ""
    for conv, edit, role, text in _edited(batches):
        if edit:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
            continue
        rows.append((conv, digest.hexdigest()))
        digest, separator = hashlib.sha256(), ""
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=["conv", "sha256"])
            rows = []
    yield pd.DataFrame(rows, columns=["conv", "sha256"])


def _apply(turns: DataFrame, edits: DataFrame, work, schema: str) -> DataFrame:
    rows = _placed(turns).unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    order = [F.col("audit").isNull(), "turn", "role", "digest"]
    streamed = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    done = streamed.select(F.col("conv_id").cast("string").alias("conv"), "audit", "role", "text").mapInPandas(work, schema)
    conv_id = F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return done.select(conv_id, *done.columns[1:])


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 1), edit (K, R or I), role and text.

    ``edits`` is what ``find_edits`` returns for the same turns.
    """
    return _apply(turns, edits, _turns, "conv string, place bigint, edit string, role string, text string")


def repaired_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one ``role:text`` a turn with line breaks between."""
    return _apply(turns, edits, _digests, "conv string, sha256 string")
