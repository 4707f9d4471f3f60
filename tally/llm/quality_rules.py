"""Quality rules as a ledger: measure once, keep failure bits, decide later.

``measure`` counts a text's features, ``ledger`` turns them into one bit per failed
rule, and a policy names the rules that count.  A policy can be changed, compared
with another or taken apart rule by rule over the stored bits, without reading the
texts again.

A null text is an empty one: it has no words and fails the rule on length.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function, utf8
from tally.llm.shingles import WindowHasher, join_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words")
SYMBOLS = b"#*$%&|<>"
#: Words in the windows whose repeats are counted.
WINDOW = 3

#: Each rule and the condition under which a text fails it.  A rule's place is its bit in the
#: ledger, so new rules go to the end and no rule is ever moved.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policies by version: the rules that reject a text.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def repeated_words(hasher: WindowHasher, joined: bytes, n_words: int) -> int:
    """Words that lie in a window of three words which occurs at least twice in the text."""
    if n_words <= WINDOW:
        return 0
    _, place, counts = np.unique(hasher.windows(joined, WINDOW), return_inverse=True, return_counts=True)
    covered = np.zeros(n_words, bool)
    starts = np.flatnonzero(counts[place] > 1)
    for k in range(WINDOW):
        covered[starts + k] = True
    return int(covered.sum())


def measure_text(hasher: WindowHasher, text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    joined = join_words(text)
    n_words = joined.count(b" ") + 1 if joined else 0
    raw = np.frombuffer(joined, np.uint8)
    code_points = int(((raw & 0xC0) != 0x80).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = 0
    if n_words:
        spaces = np.flatnonzero(raw == 32)
        starts = np.concatenate([[0], spaces + 1])
        capital = np.add.reduceat((raw >= 65) & (raw <= 90), starts, dtype=np.int64)
        small = np.add.reduceat((raw >= 97) & (raw <= 122), starts, dtype=np.int64)
        capitals = int(((capital > 1) & (small == 0)).sum())
    return (
        n_words,
        code_points - max(0, n_words - 1),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(hasher, joined, n_words),
        capitals,
    )


def measure(texts: Column) -> Column:
    """A struct of ``MEASURES`` for each whole text."""

    def start():
        hasher = WindowHasher()

        def work(batch: pa.Array) -> pa.Array:
            rows = np.array([measure_text(hasher, t) for t in utf8(batch)], np.int64).reshape(-1, len(MEASURES))
            return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(MEASURES))

        return work

    return text_function(start, f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>")(texts)


def ledger(df: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add ``measures`` (struct) and ``failures`` (bitmask of failed rules) to every row.

    Columns of ``df`` with these names are replaced.
    """
    measured = df.withColumn("measures", measure(df[text]))
    bits = [F.when(_on_measures(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def _on_measures(rule: str) -> Column:
    for name in MEASURES:
        rule = rule.replace(name, f"measures.{name}")
    return F.expr(rule)


def policy_mask(policy: str, rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << i for i, name in enumerate(rules) if name in POLICIES[policy])


def rejected(policy: str) -> Column:
    """Whether a ledger row fails a rule that the policy enforces."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many rows fail it, and how many only it rejects.

    Columns ``rule``, ``failed``, ``failed_alone``.  Each task folds its rows into one
    row of counts.  An empty ledger gives zeros.
    """
    mask, names = policy_mask(policy), list(RULES)
    enforced = F.col("failures").bitwiseAND(F.lit(mask))
    counts = []
    for name in POLICIES[policy]:
        bit = F.lit(1 << names.index(name))
        counts.append(
            F.struct(
                F.lit(name).alias("rule"),
                F.count_if(enforced.bitwiseAND(bit) != 0).alias("failed"),
                F.count_if(enforced == bit).alias("failed_alone"),
            )
        )
    return rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
