"""The training corpus pipeline: from raw documents to token ids.

    python corpus_pipeline.py /data/landing /data/corpus

Stages run in order.  Each takes the documents that the one before it left, written as
Parquet, and works on all of them:

1. ``language``: documents whose language is not recognised go.
2. ``quality``: documents that fail a quality rule go.
3. ``near_duplicates``: one document of each group of near copies stays.
4. ``mixing``: sources are thinned out or repeated to reach their target sizes.
5. ``tokens``: texts become token ids.

Any column may hold nulls: a document without text is not recognised by the first stage.
An empty table passes through all stages.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, language_id, mixing, near_duplicates, quality_rules
from tally.llm.batches import small_batches
from tally.llm.jobs import tokenizer_path
from tally.sinks.staging import saved
from tally.tables import read_table


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """Documents with all columns renamed but the used ones, so that operators can add theirs."""
    return docs.select(*(F.col(c).alias(c if c in used else f"kept__{c}") for c in docs.columns))


def _together(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` out of rows that come from ``_apart``."""
    return rows.select(*(F.col(c if c in used else f"kept__{c}").alias(c) for c in docs.columns))


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised by a model fitted on the labelled ones."""
    model = language_id.train(docs)
    used = ("doc_id", "text")
    return _together(language_id.predict(_apart(docs, *used), model).where("accepted"), docs, *used)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every rule of the current policy."""
    used = ("doc_id", "text")
    return _together(quality_rules.ledger(_apart(docs, *used)).where(~quality_rules.rejected("v1")), docs, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows repeated under one doc_id are one document, of which one row stays.  Rows
    without doc_id all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.where("kept AND doc_id IS NOT NULL").select("doc_id").hint("merge")
    named = docs.join(kept, "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as a mix of the corpus's own size takes it; long ones are favoured."""
    used = ("doc_id", "text", "source")
    mixed = mixing.mix(_apart(docs, *used), mixing.cycled_weights(docs), favor=mixing.long_texts()).where("copies > 0")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _together(mixed.select("*", copies.alias("copy")), docs, *used)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs, tokenizer_path()).select("doc_id", "source", "ids")


STAGES = [
    ("language", recognise_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder and return the last one's result."""
    docs = read_table(small_batches(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").config("spark.ui.enabled", "false").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
