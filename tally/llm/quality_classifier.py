"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector.  A word's own vector is the sum of the index
vectors of the words around it in a bounded sample of labelled texts, so words used alike
get like vectors.  Beside its letters, each word counts as a form: its last three signs by
kind (capital, small letter, digit, or the sign itself) and whether it repeats the word
before it.  Forms get vectors in the same way and cover words that the sample never had.

A text is the mean of its words' and forms' vectors.  Two dense layers trained with NumPy
turn it into the probability of label 1, and a part of the sample that was held back sets
the temperature at which those probabilities are calibrated.

A text that is null or has no word has an all-zero vector and is scored like any other.
Without labelled rows every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function, utf8
from tally.llm.samples import fit_in_task, sample_by_hash
from tally.llm.shingles import WindowHasher, join_words

#: Labelled texts that a model is fitted on.
TRAINING_TEXTS = 4_000
WORDS, FORMS, WIDTH = 1 << 15, 1 << 12, 32
HIDDEN, EPOCHS, BATCH, RATE = 16, 60, 32, 0.05

_KINDS = bytes(
    ord("9") if chr(b).isdigit() and b < 128 else ord("X") if 65 <= b <= 90 else ord("x") if b >= 128 or 97 <= b <= 122 else b
    for b in range(256)
)


def word_buckets(hasher: WindowHasher, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a text, the bucket of its letters and that of its form."""
    joined = join_words(text)
    hashes = hasher.windows(joined, 1)
    if not len(hashes):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    kinds = np.frombuffer(b"  " + joined.translate(_KINDS), np.uint8).astype(np.uint32)
    ends = np.append(np.flatnonzero(kinds[2:] == 32), len(joined)) + 1
    last, middle, first = kinds[ends], kinds[ends - 1], kinds[ends - 2]
    middle = np.where(last == 32, 32, middle)
    first = np.where(middle == 32, 32, first)
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    form = (((last * 256 + middle) * 256 + first) * 2 + repeats) * np.uint32(2654435761)
    return (hashes >> np.uint64(64 - 15)).astype(np.int32), (form >> np.uint32(32 - 12)).astype(np.int32)


def word_vectors(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of words and forms: sums of the index vectors of their neighbours, scaled to length 1."""
    rng = np.random.default_rng(5)
    signs = rng.choice([-1, 0, 1], (WORDS + FORMS, WIDTH), p=[0.1, 0.8, 0.1]).astype(np.float32)
    sums = np.zeros((WORDS + FORMS, WIDTH), np.float32)
    for words, forms in texts:
        if not len(words):
            continue
        here = signs[words] + signs[WORDS + forms]
        around = np.zeros_like(here)
        around[1:] += here[:-1]
        around[:-1] += here[1:]
        np.add.at(sums, words, around + signs[WORDS + forms])
        np.add.at(sums, WORDS + forms, around + signs[WORDS + forms])
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    return sums[:WORDS], sums[WORDS:]


def pool(words: np.ndarray, forms: np.ndarray, vectors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The mean word vector and mean form vector of a text, side by side."""
    if not len(words):
        return np.zeros(2 * WIDTH, np.float32)
    shares = np.bincount(forms, minlength=FORMS).astype(np.float32) / len(forms)
    return np.concatenate([vectors[0][words].mean(axis=0), shares @ vectors[1]])


def _logits(x: np.ndarray, net: dict) -> np.ndarray:
    return np.tanh((x - net["mean"]) / net["spread"] @ net["w1"] + net["b1"]) @ net["w2"] + net["b2"]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> dict:
    """Train the two layers by stochastic gradient descent and set their temperature.

    The temperature is set on a fifth of the rows, from which the layers do not learn; with
    less than 50 rows, all rows serve both ends.
    """
    rng = np.random.default_rng(9)
    order = rng.permutation(len(x))
    held, learned = (order[::5], np.setdiff1d(order, order[::5])) if len(order) >= 50 else (order, order)
    net = {
        "mean": x[learned].mean(axis=0), "spread": x[learned].std(axis=0) + 1e-3,
        "w1": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
        "w2": rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), "b2": 0.0,
    }
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        shuffled = rng.permutation(learned)
        for at in range(0, len(shuffled), BATCH):
            rows = shuffled[at : at + BATCH]
            z = (x[rows] - net["mean"]) / net["spread"]
            hidden = np.tanh(z @ net["w1"] + net["b1"])
            error = (_sigmoid(hidden @ net["w2"] + net["b2"]) - y[rows]) / len(rows)
            back = np.outer(error, net["w2"]) * (1 - hidden**2)
            net["w2"] -= rate * (hidden.T @ error + 1e-4 * net["w2"])
            net["b2"] -= rate * error.sum()
            net["w1"] -= rate * (z.T @ back + 1e-4 * net["w1"])
            net["b1"] -= rate * back.sum(axis=0)
    logits = _logits(x[held], net)
    chance = lambda t: np.clip(_sigmoid(logits / t), 1e-6, 1 - 1e-6)
    loss = lambda t: -(y[held] * np.log(chance(t)) + (1 - y[held]) * np.log(1 - chance(t))).mean()
    return net | {"temperature": min(np.geomspace(0.2, 10, 60), key=loss)}


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> dict | None:
    """Fit a model on about ``TRAINING_TEXTS`` of the labelled rows; None without any.

    ``labels`` has ``key`` and a ``label`` of 0 or 1; rows where it is null don't count.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label")).dropDuplicates([key])
    chosen = sample_by_hash(labels, key, TRAINING_TEXTS, labels.count())

    def start():
        hasher = WindowHasher()

        def work(batch: pa.Array) -> pa.Array:
            rows = [word_buckets(hasher, t) for t in utf8(batch)]
            kind = pa.list_(pa.int32())
            return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i in (0, 1)], ["words", "forms"])

        return work

    found = text_function(start, "struct<words: array<int>, forms: array<int>>")
    rows = documents.select(key, text).join(chosen, key).select(key, "label", found(F.col(text)).alias("s"))

    def learn(sample: pa.StructArray) -> dict:
        words, forms, marks = (sample.field(c).to_numpy(zero_copy_only=False) for c in ("words", "forms", "label"))
        texts = list(zip(words, forms))
        vectors = word_vectors(texts)
        net = fit(np.array([pool(*t, vectors) for t in texts], np.float64), marks.astype(np.float64))
        return net | {"vectors": vectors}

    return fit_in_task(rows.select(key, "label", "s.*"), key, learn)


def score(df: DataFrame, model: dict | None, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability, 0 to 1, that a whole text has label 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        hasher, model = WindowHasher(), shared.value

        def work(batch: pa.Array) -> pa.Array:
            if model is None:
                return pa.array([0.5] * len(batch))
            x = np.array([pool(*word_buckets(hasher, t), model["vectors"]) for t in utf8(batch)])
            return pa.array(_sigmoid(_logits(x.reshape(-1, 2 * WIDTH), model) / model["temperature"]))

        return work

    return df.withColumn(name, text_function(start, "double")(df[text]))
