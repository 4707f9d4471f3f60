"""The corpus jobs over a small data folder: columns, held-out rows and digests."""

import hashlib
import zlib

import pytest

from tally.llm import jobs
from tests.llm.conftest import table, words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good ones in two languages, bad ones that repeat a few words, odd ones."""
    base = str(tmp_path_factory.mktemp("corpus"))
    good = [" ".join(words(i, 80, "ta ri mo ne" if i % 2 else "schu ver ge ung")) + ".\nA line that all share" for i in range(240)]
    texts = [t if i % 3 else "buy now " * 60 for i, t in enumerate(good)] + [None, "", "123 456"]
    docs = table(spark, texts).selectExpr("doc_id", "text", "CASE WHEN doc_id % 2 = 1 THEN 'aa' WHEN doc_id % 3 > 0 THEN 'bb' END AS lang", "source", "n_chars")
    docs.write.parquet(f"{base}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 3 > 0 AS INT) AS quality").write.parquet(f"{base}/labels.parquet")
    return base, texts


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages(spark, folder):
    rows = jobs.document_languages_job(spark, folder[0]).collect()
    assert len(rows) == len(folder[1])
    for r in rows:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        if r.doc_id >= 240:
            assert r.lang_pred == "und"
        elif r.doc_id % 3:
            assert r.lang_pred == ("aa" if r.doc_id % 2 else "bb")


def test_quality_scores(spark, folder):
    rows = jobs.document_quality_job(spark, folder[0]).collect()
    assert len(rows) == len(folder[1])
    for r in rows:
        assert r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == int(r.score >= 0.3)
        if r.doc_id < 240:
            assert r.predicted == int(r.doc_id % 3 > 0)


def test_places_and_ledger(spark, folder):
    texts = folder[1]
    places = {r.doc_id: r for r in jobs.shard_places_job(spark, folder[0]).collect()}
    ledger = {r.doc_id: r for r in jobs.quality_ledger_job(spark, folder[0]).collect()}
    lines = {r.doc_id: r for r in jobs.shared_lines_job(spark, folder[0]).collect()}
    counts = [sum(p.shard == s for p in places.values()) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert places[i]["size"] == len(data) + 1 and places[i].text_crc32 == (None if text is None else zlib.crc32(data))
        assert ledger[i].n_words == len((text or "").split()) and ledger[i].base_failed == (i % 3 == 0 or i >= 240)
        shared = i % 3 and i < 240 and i > 1
        kept = text.split("\n")[0] if shared else text or ""
        assert lines[i].n_dropped == int(bool(shared)) or i % 3 == 0
        if i % 3:
            assert lines[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_source_mix(spark, folder):
    rows = jobs.source_mix_job(spark, folder[0]).collect()
    assert len(rows) == len(folder[1]) and all(r.taken == r["size"] * r.copies <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 150
