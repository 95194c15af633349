"""Toxicity scores from FTRL-proximal logistic regression over hashed word features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import discard, kept, map_batches, stored, unused
from mapsheets.session import ship_code

BITS = 22
# Labelled documents that the model is fitted on at most.
SAMPLE = 20_000
THRESHOLD = 0.7
_WORD = re.compile(r"\w+")
# Letters that stand for a word in its stem feature.
STEM = 4
# Distinct words whose hashes one worker remembers.
REMEMBERED = 200_000


def features(text: str) -> np.ndarray:
    """Distinct hashed features of a text: words, word stems, pairs and pairs that skip a word."""
    words = _WORD.findall(text.lower())
    hashes = kept("word hashes", dict)
    if len(hashes) > REMEMBERED:
        hashes.clear()
    for w in set(words).difference(hashes):
        hashes[w] = crc32(w.encode()) << 32 | crc32(b"^" + w[:STEM].encode())
    both = np.array([hashes[w] for w in words], np.uint64)
    word, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    mixed = word * np.uint64(0x9E3779B97F4A7C15)
    pairs = [mixed[:-gap] ^ (word[gap:] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * gap)) for gap in (1, 2)]
    every = np.concatenate([word * np.uint64(0xFF51AFD7ED558CCD), stem * np.uint64(0xC4CEB9FE1A85EC53), *pairs])
    return np.unique(every >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal: per-coordinate learning rates, and L1 that leaves most weights at zero.

    Toxic examples count ``positive`` times, as they are few.
    """

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.1, positive: float = 3.0):
        self.alpha, self.beta, self.l1, self.l2, self.positive = alpha, beta, l1, l2, positive
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)  # the last one is the bias

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, l1 = self.z[at], np.where(at == 2**BITS, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, found: np.ndarray, toxic: bool) -> None:
        at = np.append(found, 2**BITS)
        w = self.weights(at)
        g = (_logistic(w.sum()) - toxic) * (self.positive if toxic else 1.0)
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def held_out() -> F.Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = 4) -> dict[int, float]:
    """The non-zero weights of a model of ``labels.toxic``, by feature; the bias is at 2^BITS.

    Learns from at most ``sample`` labelled documents, chosen by a hash of their id, and never
    from held-out ones. Rows with a null label are left out; without any the model is empty.
    The features are made where the documents are; one task then fits the bounded sample.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def featured(ids: list, texts: list, toxic: list) -> Iterator[tuple]:
        for doc, text, label in zip(ids, texts, toxic):
            yield doc, label, features(text or "").astype("<i4").tobytes()

    # at most ``sample`` ids are broadcast
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("string"), "text", F.col("toxic").cast("int"))
    rows = stored(map_batches(labelled, featured, "doc_id string, toxic int, found binary"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted((doc, toxic, found) for b in batches for doc, toxic, found in zip(*(c.to_pylist() for c in b.columns)))
        model, order = Ftrl(), np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                model.learn(np.frombuffer(examples[i][2], "<i4"), examples[i][1] > 0)
        weights = model.weights(np.arange(2**BITS + 1))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    fitted = rows.coalesce(1).mapInArrow(learn, "feature long, weight double")
    weights = {r.feature: r.weight for r in fitted.collect()}
    discard(rows)
    return weights


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1: how likely the whole text is toxic.

    A null text counts as empty; its score is that of the bias alone. If ``docs`` has a column
    ``score``, the new one's name is lengthened by ``_``.
    """
    ship_code(docs.sparkSession)
    at = np.array(sorted(weights), np.int64)
    values = np.array([weights[i] for i in at.tolist()])
    bias = weights.get(2**BITS, 0.0)

    @F.udf("double", useArrow=True)
    def rate(text: str | None) -> float:
        if not len(at):
            return 0.5
        found = features(text or "")
        place = np.minimum(np.searchsorted(at, found), len(at) - 1)
        return _logistic(values[place][at[place] == found].sum() + bias)

    return docs.withColumn(unused(docs, "score"), rate("text"))
