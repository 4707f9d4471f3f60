"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The file is a byte-level BPE model in the JSON format of the ``tokenizers``
library; ids and texts equal that library's.  A text is cut at the file's
special tokens and into words, letters and spaces by the model's split pattern.
Each word starts as its bytes in a doubly linked list, and a priority queue of
merge ranks joins neighbours, lowest rank and then leftmost first; queue entries
whose symbols have changed since are skipped.  Decoding concatenates the
vocabulary's byte strings.

A null text encodes to no ids, null ids decode to an empty text.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tokenizers import Tokenizer

from tally.llm.batches import text_function

#: The split pattern of byte-level BPE models: runs of letters or of digits with the space before
#: them, English contractions, runs of other signs, then white space.
SPLIT = r" ?{letter}+| ?{digit}+|'s|'t|'re|'ve|'m|'ll|'d| ?{sign}+|\s+(?!\S)|\s+"

#: Encoded words that a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 48


def byte_signs() -> list[str]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Bytes that are visible Latin-1 characters stand for themselves; the others
    take the code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


def read_tokenizer(path: str) -> dict:
    """The tables of a byte-level BPE tokenizer file: plain dicts and lists, so they travel to executors."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    splitter = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level BPE model without prefix space")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has special tokens that take in their surroundings")
    vocab = spec["model"]["vocab"]
    signs = byte_signs()
    of_sign = {s: b for b, s in enumerate(signs)}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = {i: bytes(of_sign[c] for c in s) for s, i in vocab.items()}
    strings |= {i: s.encode() for s, i in special.items()}
    later = later_signs(Tokenizer.from_file(path).pre_tokenizer)
    return {"later": later, "bytes": [vocab[s] for s in signs], "merges": merges, "special": special, "strings": strings}


def later_signs(splitter) -> str:
    """Letters and digits to the ``regex`` library that are other signs to the tokenizer.

    The two may know different Unicode versions.  The result is the inside of a character class.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    doubtful = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    text = "".join(f"\n!{c}" for c in doubtful)
    pieces = (text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text))
    found = [ord(piece[1]) for piece in pieces if piece[0] == "!" and len(piece) == 2]
    runs = [list(r) for _, r in groupby(found, key=lambda c, n=count(): c - next(n))]
    return "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in runs)


def merge_word(word: bytes, tables: dict) -> list[int]:
    """The ids of one word: its bytes, joined pair by pair in order of merge rank."""
    merges = tables["merges"]
    symbols = [tables["bytes"][b] for b in word]
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = []
    for i in range(n - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            queue.append((found[0], i))
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        found = merges.get((symbols[i], symbols[j])) if j < n else None
        if found is None or found[0] != rank:
            continue  # one of the two symbols has been merged since
        symbols[i], symbols[j] = found[1], -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if found := merges.get((symbols[i], symbols[k])):
                heapq.heappush(queue, (found[0], i))
        h = before[i]
        if h >= 0 and (found := merges.get((symbols[h], symbols[i]))):
            heapq.heappush(queue, (found[0], h))
    return [s for s in symbols if s >= 0]


class _Words(dict):
    """Ids of the words met so far, each as the bytes of an int32 array."""

    def __init__(self, tables: dict) -> None:
        self.tables = tables

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word.encode(), self.tables), np.int32).tobytes()
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with the tables of ``read_tokenizer``."""

    def __init__(self, tables: dict) -> None:
        classes = {"letter": r"\p{L}", "digit": r"\p{N}", "sign": r"[^\s\p{L}\p{N}]"}
        self._split = self._split_later = regex.compile(SPLIT.format(**classes)).findall
        self._far = regex.compile("[\u0500-\U0010ffff]").search  # quick to rule out
        self._later = regex.compile(f"[{tables['later']}]").search if tables["later"] else lambda text: None
        if later := tables["later"]:
            classes = {"letter": rf"[\p{{L}}--[{later}]]", "digit": rf"[\p{{N}}--[{later}]]", "sign": rf"[[^\s\p{{L}}\p{{N}}][{later}]]"}
            self._split_later = regex.compile(SPLIT.format(**classes), regex.V1).findall
        self._special = {s: np.int32(i).tobytes() for s, i in tables["special"].items()}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self._special else None
        self._words = _Words(tables)

    def _plain(self, text: str) -> bytes:
        split = self._split_later if self._far(text) and self._later(text) else self._split
        return b"".join(map(self._words.__getitem__, split(text)))

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        text = text or ""
        if any(s in text for s in self._special):
            ids = b"".join(self._special.get(part) or self._plain(part) for part in self._cut(text))
        else:
            ids = self._plain(text)
        return np.frombuffer(ids, np.int32)


def _shared(spark: SparkSession, path: str):
    """The tokenizer's tables on every executor; their size is that of the file, whatever the corpus."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the token ids of every whole text.

    ``tokenizer`` is a path that Spark's driver can open.  A column that already
    has the name of ``ids`` is replaced.
    """
    tables = _shared(df.sparkSession, tokenizer)

    def start():
        # Python workers outlive their tasks, and so do the words that they remember.
        encoder = tables.value.get("encoder") or tables.value.setdefault("encoder", Encoder(tables.value))

        def work(batch: pa.Array) -> pa.Array:
            rows = [encoder(t.as_py()) for t in batch]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int32)]))

        return work

    return df.withColumn(ids, text_function(start, "array<int>")(df[text]))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text of the token ids, special tokens included.

    Bytes that are not UTF-8 become replacement characters.
    """
    tables = _shared(df.sparkSession, tokenizer)

    def start():
        strings = tables.value["strings"]

        def work(batch: pa.Array) -> pa.Array:
            rows = (row.values for row in batch)
            return pa.array(
                [b"".join(map(strings.__getitem__, r.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace") if r is not None else "" for r in rows],
                pa.string(),
            )

        return work

    return df.withColumn(text, text_function(start, "string")(df[ids]))
