"""Phrase fingerprints against a plain dictionary parse."""

from tests.llm.conftest import ODD_TEXTS, table, words

from tally.llm import fingerprints
from tally.llm.signatures import BucketMinimum


def _phrases(text):
    found, phrase = set(), ""
    for sign in text:
        phrase += sign
        if phrase not in found:
            found.add(phrase)
            phrase = ""
    return found


def test_phrases_and_likeness():
    minimum = BucketMinimum(fingerprints.SIGNATURE_BITS)
    a, b = (" ".join(words(1, 3000)), " ".join(words(1, 2000) + words(2, 1000)))
    assert len(fingerprints.phrases(a)[0]) == len(_phrases(a))
    begun = fingerprints.phrases(a[:700])
    assert fingerprints.phrases(a[700:], *begun)[0] == fingerprints.phrases(a)[0]
    exact = len(_phrases(a) & _phrases(b)) / len(_phrases(a) | _phrases(b))
    print_a, print_b = (fingerprints.signature(minimum, fingerprints.phrases(t)[0]) for t in (a, b))
    assert abs(fingerprints.likeness(print_a, print_b) - exact) < 0.15
    assert fingerprints.likeness(print_a, print_a) == 1 and fingerprints.likeness(print_a, "") == 0


def test_each_document_meets_its_successor(spark):
    texts = ODD_TEXTS + [" ".join(words(i, 30)) for i in range(60)]
    rows = fingerprints.compare_with_edits(table(spark, texts).repartition(6)).collect()
    single = {r.doc_id: r.f for r in table(spark, texts).select("doc_id", fingerprints.fingerprint("text").alias("f")).collect()}
    assert {r.doc_id: r.fingerprint for r in rows} == single and len(rows) == len(texts)
    for r in rows:
        following = single[(r.doc_id + 1) % len(texts)]
        assert r.near_next == fingerprints.likeness(r.fingerprint, following)
        edited = fingerprints.edited(texts[r.doc_id] or "", texts[(r.doc_id + 1) % len(texts)] or "")
        minimum = BucketMinimum(fingerprints.SIGNATURE_BITS)
        assert r.edited_fingerprint == fingerprints.signature(minimum, fingerprints.phrases(edited)[0])


def test_odd_rows(spark, odd_documents):
    rows = fingerprints.compare_with_edits(odd_documents).collect()
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in rows) == [-1, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10, 99]
    assert fingerprints.compare_with_edits(odd_documents.limit(0)).count() == 0
