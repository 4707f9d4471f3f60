"""Language and quality models: accuracy on rows that they did not learn from, and odd rows."""

from pyspark.sql import functions as F

from tests.llm.conftest import table, words

from tally.llm import language_id, quality_classifier

#: Made-up languages, by their syllables.
LANGUAGES = {"xa": "ta ri mo ne", "xb": "sch ung ver keit", "xc": "oux eau ille que", "xd": "ción dad los mente"}


def _labelled(spark, n=400):
    names = list(LANGUAGES)
    rows = [(i, " ".join(words(i, 5 + i % 60, LANGUAGES[names[i % 4]])), names[i % 4]) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_of_unseen_texts(spark):
    d = _labelled(spark)
    model = language_id.train(d.where("doc_id % 5 != 0"))
    rows = language_id.predict(d.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    unknown = table(spark, ["漢字 仮名 文字 言語", "12 34 !?", "", None])
    assert [r.accepted for r in language_id.predict(unknown, model).orderBy("doc_id").collect()] == [False] * 4


def test_a_language_without_labels_is_rejected(spark):
    d = _labelled(spark, 1600)
    model = language_id.train(d.where("doc_id % 5 != 0"))
    known = language_id.predict(d.where("doc_id % 5 = 0"), model)
    assert known.where("NOT accepted").count() <= 0.01 * known.count()
    # Made up from syllables of the known languages, in the same script.
    other = table(spark, [" ".join(words(i, 5 + i % 60, "ta ri mo ver ung que eau los dad")) for i in range(300)])
    assert language_id.predict(other, model).where("NOT accepted").count() >= 0.99 * 300


def test_few_labels_accept_their_languages(spark):
    d = _labelled(spark, 240)
    found = language_id.predict(d.where("doc_id >= 40"), language_id.train(d.where("doc_id < 40")))
    assert found.where("accepted AND lang = lang_pred").count() >= 0.8 * 200


def test_labelled_texts_without_a_letter_teach_nothing(spark):
    d = _labelled(spark, 400)
    blank = d.limit(20).selectExpr("doc_id + 1000 AS doc_id", "'12 34' AS text", "lang")
    assert language_id.train(d.union(blank))["familiar"] == language_id.train(d)["familiar"]
    assert language_id.train(blank) is None


def test_languages_of_odd_rows(spark, odd_documents):
    model = language_id.train(_labelled(spark, 80))
    found = language_id.predict(odd_documents.withColumn("score", F.lit("x")), model)
    assert found.count() == odd_documents.count() and dict(found.dtypes)["score"] == "double"
    assert {r.lang_pred for r in found.where("text IS NULL OR trim(text) = ''").collect()} == {language_id.UNKNOWN}
    assert language_id.predict(odd_documents.limit(0), model).count() == 0


def test_without_labels_no_language_is_known(spark, odd_documents):
    assert language_id.train(odd_documents) is None
    assert {r.lang_pred for r in language_id.predict(odd_documents, None).collect()} == {language_id.UNKNOWN}


def test_quality_of_unseen_texts(spark):
    # Junk is made up as repeated capitals and signs.
    good = lambda i: " ".join(words(i, 40)).capitalize() + "."
    junk = lambda i: " ".join(w.upper() + "!!" for w in words(i, 10) * 3)
    d = table(spark, [junk(i) if i % 4 == 0 else good(i) for i in range(400)])
    labels = d.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality_classifier.train(d, labels.where("doc_id % 5 != 0"))
    rows = quality_classifier.score(d.where("doc_id % 5 = 0"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in rows) >= 0.98 * len(rows)


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, 1), (6, None), (77, 1)], "doc_id bigint, quality int")
    model = quality_classifier.train(odd_documents, labels)
    rows = quality_classifier.score(odd_documents.withColumn("score", F.lit("x")), model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.train(odd_documents, labels.limit(0)) is None
    assert {r.score for r in quality_classifier.score(odd_documents, None).collect()} == {0.5}
