"""Byte-pair encoding against the tokenizers library."""

import os
import random

import pytest

from tests.llm.conftest import ODD_TEXTS, table
from tokenizers import Tokenizer

from tally.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, path):
    rng = random.Random(4)
    signs = ["a", "the", " ", "  ", "\n", "'s", "'T", "9", "٣", "é", "漢", "👍", "<|endoftext|>", "_", "\u00a0", "\x00", "\ufffd"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(300)] + ODD_TEXTS
    rows = bpe.decode(bpe.encode(table(spark, texts), path), path).select("doc_id", "ids", "decoded").collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_clashing_column_and_empty_table(spark, path):
    d = table(spark, ["one two"]).withColumnRenamed("source", "ids")
    assert bpe.encode(d, path).columns == d.columns
    assert bpe.encode(d.limit(0), path).count() == 0


def test_cut_characters_become_replacement_signs(spark, path):
    ids = Tokenizer.from_file(path).encode("漢", add_special_tokens=False).ids
    cut = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe.decode(cut, path).collect()] == ["\ufffd", ""]
