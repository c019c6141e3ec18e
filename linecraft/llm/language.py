"""Language identification.

A text is the average of the embeddings of its hashed subwords (runs of two to
four letters, word boundaries included); a linear softmax turns the average
into a probability per language.  Both layers are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled
documents.  Confidence is calibrated on a part of the sample that training
does not see: a temperature fits the probabilities to how often they are right,
and documents below a threshold that clean documents rarely miss are rejected.

As both layers are linear, the trained model is one table of scores per subword
and language, of a fixed size, and a text's prediction one look-up per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.words import small_batches
from linecraft.session import ship_package

#: Subwords are hashed to this many buckets.
BUCKETS = 1 << 14
#: Letters in a subword.
SIZES = (2, 3, 4)
#: Code points that are worked on at once, which bounds memory for long texts.
CHUNK = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> np.ndarray:
    """How often each subword bucket occurs in the whole text; all zero if it
    has no letter."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = _letters()[codes]
        if not is_letter.any():
            continue
        codes = np.where(is_letter, codes, 0)
        codes = codes[is_letter | np.append(True, is_letter[:-1])]
        codes = np.concatenate([[0], codes, [0, 0, 0]]).astype(np.uint32)
        n = len(codes) - 3
        key = codes[:n]
        for size in range(2, max(SIZES) + 1):
            key = (key * np.uint32(0x9E3779B1)) ^ codes[size - 1:size - 1 + n]
            mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray
    """Per subword bucket, the score of each language."""
    bias: np.ndarray
    temperature: float
    least_confidence: float
    """Texts with a lower probability are rejected."""

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax((counts / counts.sum() @ self.scores + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its calibrated probability and whether the text is
        rejected.  A text without letters has no language and is rejected."""
        counts = subwords(text or "")
        if not self.languages or not counts.any():
            return UNKNOWN, 0.0, True
        p = self.probabilities(counts)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least_confidence)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 12,
        rate: float = 0.5, lost: float = 0.001, seed: int = 0) -> LanguageModel:
    """Train on ``(language, buckets, counts)`` samples.  ``lost`` is the share
    of rightly labelled documents that the rejection threshold may cost."""
    languages = sorted({s[0] for s in samples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)

    def shares(chosen: np.ndarray) -> np.ndarray:
        """The subword shares of a few samples; a table of all would be large."""
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for row, at in zip(x, chosen):
            _, buckets, counts = samples[at]
            row[buckets] = counts / counts.sum()
        return x

    y = np.array([languages.index(s[0]) for s in samples])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(samples))
    aside, seen = np.split(order, [len(samples) // 5])
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * (len(seen) // 32 + 1), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(seen), len(seen) // 32 + 1):
            step += 1
            if not len(batch):
                continue
            x = shares(batch)
            average = x @ embeddings
            error = _softmax(average @ weights + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            size = rate * (1 - step / (steps + 1)) / len(batch)
            # Each subword has a small share of a text, so embeddings take longer steps.
            embeddings -= 100 * size * (x.T @ (error @ weights.T))
            weights -= size * (average.T @ error)
            bias -= size * error.sum(0)
    scores = embeddings @ weights
    logits = np.concatenate([shares(part) @ scores for part in np.array_split(np.arange(len(samples)), len(samples) // 256 + 1)]) + bias
    held = aside if len(aside) else order
    truth = np.arange(len(held)), y[held]
    loss = {t: -np.log(_softmax(logits[held] / t)[truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = min(loss, key=loss.get)
    p = _softmax(logits[held] / temperature)
    right = p.argmax(1) == y[held]
    # Never above an even chance, so that a model sure of everything rejects little.
    least = min(0.5, np.quantile(p.max(1)[right], lost)) if right.any() else 0.0
    return LanguageModel(languages, scores, bias, float(temperature), float(least))


def train_language_model(docs: DataFrame, per_language: int = 1000, max_languages: int = 200) -> LanguageModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``, ``lang``) whose language
    is known.  Of each language, about ``per_language`` documents chosen by a
    hash of their id are used, of all if there are fewer; of the languages, the
    ``max_languages`` most frequent.  Subwords are counted over whole texts, in
    Spark tasks, so the sample that reaches the driver is bounded in size.
    Texts without letters teach nothing; no usable text gives a model without
    languages."""
    ship_package(docs.sparkSession)
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)).collect()
    if not counts:
        return fit([])
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], per_language / r["count"])])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = labelled.filter(chance < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(0.0)))

    def count(batches: Iterator[pa.RecordBatch]):
        for batch in small_batches(batches):
            buckets, counts = [], []
            for text in batch.column("text"):
                found = subwords(text.as_py())
                buckets.append(np.flatnonzero(found).astype(np.int32))
                counts.append(found[buckets[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.float32()))], ["lang", "buckets", "counts"])

    rows = chosen.mapInArrow(count, "lang string, buckets array<int>, counts array<float>").toArrow()
    samples = sorted(((lang.as_py(), b.values.to_numpy(), c.values.to_numpy()) for lang, b, c in
                      zip(*(rows.column(n) for n in ("lang", "buckets", "counts"))) if len(b)),
                     key=lambda s: (s[0], len(s[1]), s[2].sum(), s[1].tobytes()))
    return fit(samples)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (calibrated probability) and
    ``rejected`` for every row of ``docs``, from its whole text alone.  Null
    texts and texts without a letter are ``und``, with score 0, and rejected."""
    ship_package(docs.sparkSession)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def predict(batches):
        for batch in small_batches(batches):
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text the model does not reject, with all
    their columns.  A model without languages cannot judge texts, so then only
    those without letters go."""
    ship_package(docs.sparkSession)

    def stays(text: str | None) -> bool:
        return not model.predict(text)[2] if model.languages else bool(subwords(text or "").any())

    def keep(batches):
        for batch in small_batches(batches):
            yield batch.filter(pa.array([stays(t.as_py()) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
