"""Language identification from hashed subwords.

A text is the average of the embeddings of its subwords: runs of 2 to 4 bytes of a
lower-cased word and the spaces around it, hashed into a fixed table.  A linear softmax
over the average gives the language.  Both are learned by stochastic gradient descent on
a bounded sample of labelled texts.  Texts that the model did not learn from set the softmax
temperature, the confidence below which a prediction is rejected, and the share of known
subwords below which a text is in none of the languages.  Both thresholds are as high as
the known languages allow, since a language without labels may share their script and most
of their subwords.

A text that is null or has no letter is ``und`` with score 0, and rejected.  So is every
text when no row has a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function
from tally.llm.samples import fit_in_task, sample_each

UNKNOWN = "und"
#: Labelled texts that a model is fitted on, over all languages.
TRAINING_TEXTS = 2_000
BUCKET_BITS, WIDTH, LENGTHS = 18, 16, (2, 3, 4)
BUCKETS = 1 << BUCKET_BITS
EPOCHS, RATE = 6, 0.5
#: Share of known texts that calibration lets each of the two thresholds reject.
REJECTED_SHARE = 0.001
#: Labelled texts below which calibration refits the model without each fifth of them in turn.
FEW_TEXTS = 50

#: ASCII signs other than letters separate words.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """The buckets of all subwords of a text, with repeats."""
    words = b" ".join(text.lower().encode().translate(_SEPARATORS).split())
    raw = np.frombuffer(b" " + words + b" ", np.uint8)
    space, found = raw == 32, []
    code = raw.astype(np.uint32)
    inner = np.zeros(len(raw), bool)  # whether a run has a space inside
    for n in range(2, LENGTHS[-1] + 1):
        code = code[:-1] * np.uint32(257) + raw[n - 1 :]
        inner = inner[:-1] | space[n - 2 : -1] if n > 2 else inner[:-1]
        if n in LENGTHS:
            found.append(((code[~inner] + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _learn(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_languages: int, learned: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's score for every language, and in how many of the texts numbered ``learned`` it occurs."""
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, n_languages), np.float32)
    steps, step = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(learned):
            buckets, shares = texts[i]
            mean = shares @ table[buckets]
            error = _softmax(mean @ weights)
            error[labels[i]] -= 1
            rate = np.float32(RATE * (1 - step / steps))
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            # An average passes each subword its share of the step; the scale makes up for long texts.
            table[buckets] -= rate * np.outer(shares * min(len(buckets), 100), back)
            step += 1
    scores, found = table @ weights, np.zeros(BUCKETS, np.int32)
    for i in learned:
        found[texts[i][0]] += 1
    scores[found == 0] = 0
    return scores, found


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> dict:
    """Fit the model on texts given as (distinct buckets, their shares) with label numbers."""
    rng = np.random.default_rng(3)
    order = rng.permutation(len(texts))
    few = len(order) < FEW_TEXTS
    logits, familiar, held = [], [], []
    for part in [order[i::5] for i in range(5 if few else 1)]:
        learned = np.setdiff1d(order, part)
        scores, found = _learn(texts, labels, len(languages), learned, rng)
        logits += [shares @ scores[buckets] for buckets, shares in (texts[i] for i in part)]
        familiar += [shares @ (found[buckets] > 0) for buckets, shares in (texts[i] for i in part)]
        held += list(part)
    if few:
        scores, found = _learn(texts, labels, len(languages), order, rng)
    else:
        # Subwords that only the text itself has would be unknown without it.
        familiar += [shares @ (found[buckets] > 1) for buckets, shares in (texts[i] for i in learned)]
    logits, truth = np.array(logits), labels[held]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-9).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    known = _softmax(logits / temperature).max(axis=1)
    return {
        "languages": languages, "scores": (scores / temperature).astype(np.float32), "met": found > 0,
        "threshold": float(np.quantile(known, REJECTED_SHARE)), "familiar": float(np.quantile(familiar, REJECTED_SHARE)),
    }


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> dict | None:
    """Fit a model on about ``TRAINING_TEXTS`` rows that have a label and a letter; None without any.

    Which rows are taken depends on ``key``.  Languages share the sample evenly where they can.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    totals = sorted(labelled.groupBy(label).count().collect())
    if not totals:
        return None
    each = TRAINING_TEXTS // len(totals) + 1
    chosen = sample_each(labelled, key, label, each, dict(map(tuple, totals)))

    def start():
        def work(batch: pa.Array) -> pa.Array:
            rows = [np.unique(subwords(t), return_counts=True) for t in batch.to_pylist()]
            return pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.int32()))],
                ["buckets", "counts"],
            )

        return work

    found = text_function(start, "struct<buckets: array<int>, counts: array<int>>")
    # Texts without a letter are never accepted, so they must not lower the thresholds.
    chosen = chosen.where(F.col(text).rlike(r"\p{L}"))
    rows = chosen.select(key, label, found(F.col(text)).alias("s"))
    rows = rows.select(key, F.col(label).alias("label"), "s.*")
    languages = [name for name, _ in totals]

    def learn(sample: pa.StructArray) -> dict:
        buckets, counts = (sample.field(c).to_numpy(zero_copy_only=False) for c in ("buckets", "counts"))
        texts = [(b, (c / max(1, c.sum())).astype(np.float32)) for b, c in zip(buckets, counts)]
        return fit(texts, np.array([languages.index(x) for x in sample.field("label").to_pylist()]), languages)

    return fit_in_task(rows, key, learn)


def predict(df: DataFrame, model: dict | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated probability) and ``accepted`` to every row.

    Columns of ``df`` with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def judge(text: str | None) -> tuple[str, float, bool]:
            if model is None or not has_letter(text):
                return UNKNOWN, 0.0, False
            buckets = subwords(text)
            chances = _softmax(model["scores"][buckets].mean(axis=0))
            best = int(chances.argmax())
            accepted = chances[best] >= model["threshold"] and model["met"][buckets].mean() >= model["familiar"]
            return model["languages"][best], float(chances[best]), bool(accepted)

        def work(batch: pa.Array) -> pa.Array:
            rows = [judge(t.as_py()) for t in batch]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            return pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["lang_pred", "score", "accepted"]
            )

        return work

    found = text_function(start, "struct<lang_pred: string, score: double, accepted: boolean>")(df[text])
    names = ("lang_pred", "score", "accepted")
    keep = [df[c] for c in df.columns if c not in names]
    return df.select(*keep, found.alias("__found")).select(*[c for c in df.columns if c not in names], "__found.*")
