"""Jobs that apply the corpus operators to the tables of a data folder.

Each job reads ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) or
``labels`` (doc_id, quality) and returns its operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    bpe,
    fingerprints,
    html_text,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    url_filters,
)
from tally.llm.batches import small_batches
from tally.tables import read_table

#: The site rules of the URL filter; the most specific one that fits a URL decides.
SITE_RULES = (
    url_filters.site_rule("allow", "com/"),
    url_filters.site_rule("block", "example.com/en/"),
    url_filters.site_rule("allow", "www.example.com/en/"),
    url_filters.site_rule("block", "net/es/"),
    url_filters.site_rule("block", "net/fr/"),
)
SHARDS = 8


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(small_batches(spark), folder, "documents")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def token_digests_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    path = tokenizer or tokenizer_path()
    encoded = bpe.encode(_documents(spark, folder).select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    documents = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.train(documents.where(~_held_out(4, 2)))
    predicted = language_id.predict(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the site rule that decided."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filters.judge_urls(pages, SITE_RULES + url_filters.UNWANTED_HOSTS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a corpus-sized mix of the sources takes from each document."""
    documents = _documents(spark, folder).select("doc_id", "text", "source")
    mixed = mixing.mix(documents, mixing.cycled_weights(documents), favor=mixing.long_texts())
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_table(small_batches(spark), folder, "pages").select("page_id", "html")
    return html_text.extract_text(pages).select("page_id", "text")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles, directly or in a chain."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), words=4)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model that learns from four fifths of the labels."""
    documents = _documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~_held_out(5, 0))
    scored = quality_classifier.score(documents, quality_classifier.train(documents, labels))
    return scored.select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def shard_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffle of the corpus into eight shards."""
    text = F.col("text")
    documents = _documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = sharding.assign_shards(documents, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def edit_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited text and of the next document."""
    return fingerprints.compare_with_edits(_documents(spark, folder))


def quality_ledger_job(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict of a policy for every document."""
    rows = quality_rules.ledger(_documents(spark, folder).select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select(
        "doc_id",
        *(F.col(f"measures.{n}").alias(n) for n in names),
        quality_rules.rejected("base").alias("base_failed"),
        (~quality_rules.rejected("base") & ~quality_rules.rejected(policy)).alias("kept"),
        "failures",
    )


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the lines that an earlier document has."""
    left = line_dedup.drop_shared_lines(_documents(spark, folder).select("doc_id", "text"))
    return left.select("doc_id", "lines.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
