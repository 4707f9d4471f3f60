"""The corpus pipeline from stage to stage."""

import corpus_pipeline
from tests.llm.conftest import table, words


#: Columns of the documents that share their names with those that operators add.
EXTRA = [f"{i} AS {n}" for i, n in enumerate("score accepted lang_pred measures failures rank gap size copies target kept".split())]


def _texts():
    full = [" ".join(words(i, 120)) for i in range(60)]
    return full + full[:5] + [full[6] + " more"] + ["too short", "", None]


def test_stages(spark):
    docs = table(spark, _texts()).selectExpr("doc_id", "text", "'xx' AS lang", "source", "n_chars", *EXTRA).cache()
    given = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.schema.names == docs.columns
        docs = after.cache()
        kept[name] = [r.doc_id for r in docs.collect() if r == given[r.doc_id]]
        assert len(kept[name]) == docs.count()
    assert set(range(60)) <= set(kept["language"]) and not {67, 68} & set(kept["language"])
    assert sorted(kept["quality"]) == list(range(66))
    assert sorted(kept["near_duplicates"]) == list(range(60))
    assert set(kept["mixing"]) <= set(range(60)) and len(kept["mixing"]) > len(set(kept["mixing"]))
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.count() == len(kept["mixing"]) and tokens.where("size(ids) < 100").isEmpty()


def test_odd_and_empty_tables(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/odd/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/odd").count() == 0  # no row has a language label
    odd_documents.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
