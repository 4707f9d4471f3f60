"""The ledger of quality rules against plain counts."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, table, words

from tally.llm import quality_rules as rules

TEXTS = ODD_TEXTS + [
    " ".join(words(1, 80)), " ".join(words(1, 80)).upper(), "spam spam eggs " * 30, "# | " * 60, "\n".join(["a line of text"] * 9),
    "a b c d a b c", "a b c a b c a",
]


def _measures(text):
    found = (text or "").replace("\x0b", " ").replace("\x0c", " ")
    w = [x for x in found.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if x]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    for r in rules.ledger(table(spark, TEXTS)).collect():
        assert tuple(r.measures)[:6] == _measures(TEXTS[r.doc_id])


def test_policies_and_ablation(spark, odd_documents):
    d = table(spark, TEXTS).withColumn("failures", F.lit("old")).drop("failures")
    ledger = rules.ledger(d)
    failed = {r.doc_id: {n for i, n in enumerate(rules.RULES) if r.failures >> i & 1} for r in ledger.collect()}
    clean = len(ODD_TEXTS)
    assert failed[clean] == set() and failed[0] == {"too_few_words"}
    assert failed[clean + 1] == {"mostly_capitals"} and "repeated_phrases" in failed[clean + 2] and "many_symbols" in failed[clean + 3]
    assert failed[clean + 4] >= {"repeated_lines", "too_few_words"}
    enforced = set(rules.POLICIES["v1"])
    assert {r.doc_id for r in ledger.where(rules.rejected("v1")).collect()} == {i for i, f in failed.items() if f & enforced}
    for r in rules.ablation(ledger, "v1").collect():
        assert r.failed == sum(r.rule in f for f in failed.values())
        assert r.failed_alone == sum(f & enforced == {r.rule} for f in failed.values())
    assert {r.failed for r in rules.ablation(ledger.limit(0), "v1").collect()} == {0}
    assert rules.ledger(odd_documents).count() == odd_documents.count()
