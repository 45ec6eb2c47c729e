"""The language of a text, from the averaged embeddings of its subwords.

Subwords are the three-byte strings inside words, with a space for a word's
edge. Each is hashed to a row of an embedding table; the mean of a text's
rows goes through a linear layer and a softmax. The model is fitted by
stochastic gradient descent in NumPy on a sample of bounded size, and is
small enough to go to every executor. On samples kept from fitting, the
softmax is tempered until its probabilities are as sure as they are right,
and the least probability is sought from which the language can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from crease.llm.text import grouped
from crease.session import ship_package

# The sample: at most so many labelled texts in all, dealt evenly to the
# languages, and of each a passage of LEAST to MOST characters.
SAMPLE = 8000
LEAST_PASSAGE, MOST_PASSAGE = 10, 400

ROWS = 1 << 14           # of the embedding table
DIMENSIONS = 16
EPOCHS = 12
BATCH = 128
RATE = 0.02              # step size of the descent
HELD_BACK = 5            # every so many sampled texts calibrate the model
TRUSTED = 0.98           # share of right answers among those that aren't rejected
UNKNOWN = "und"

# A-Z count as a-z, and what is no letter as a space. Bytes of other letters stay.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class Model:
    languages: list[str]
    embeddings: np.ndarray       # one row more than ROWS, of zeros, for what is no subword
    weights: np.ndarray          # dimensions x languages
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return softmax((means @ self.weights + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The embedding row of the subword at every byte; ROWS where there is
    none. Each text begins and ends with a space."""
    letters = _LETTERS[data].astype(np.uint32)
    out = np.full(len(data), ROWS, np.int64)
    key = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    key = ((key * np.uint32(2654435761)) >> np.uint32(32 - ROWS.bit_length() + 1)).astype(np.int64)
    out[:-2] = np.where(letters[1:-1] != 32, key, ROWS)
    out[offsets[1:] - 1] = ROWS              # two texts are no word
    return out


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" "))


def labelled_sample(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = SAMPLE) -> DataFrame:
    """Passages of at most ``size`` documents, as many of each language:
    lang, text. Documents and passages are picked by the texts' hashes, so
    the same rows give the same sample in any order."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    known = known.withColumn("h", F.xxhash64("text"))
    most = max(1, size // max(1, known.select("lang").distinct().count()))
    length = F.lit(LEAST_PASSAGE) + F.pmod(F.col("h"), F.lit(MOST_PASSAGE - LEAST_PASSAGE))
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.lit(1), F.length("text") - length)) + 1
    passages = known.select("lang", "h", F.substring(F.col("text"), start.cast("int"), length.cast("int")).alias("text"))
    return (passages.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("k") <= most)
            .orderBy("h", "lang").limit(size).select("lang", "text"))


def fit(passages: list[str], labels: list[str], seed: int = 7) -> Model:
    """The model of some labelled passages."""
    languages, y = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = Model(list(languages), np.zeros((ROWS + 1, DIMENSIONS), np.float32),
                  rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    model.embeddings[:ROWS] = rng.normal(0, 0.1, (ROWS, DIMENSIONS))
    if not len(y):
        return model
    found = []
    for passage in passages:
        data = np.frombuffer(f" {passage} ".encode(), np.uint8)
        rows = subwords(data, np.array([0, len(data)]))
        found.append(np.unique(rows[rows < ROWS], return_counts=True))

    def shares(picked: np.ndarray) -> np.ndarray:
        """Of each passage, the share of every subword."""
        x = np.zeros((len(picked), ROWS), np.float32)
        for k, i in enumerate(picked):
            rows, counts = found[i]
            x[k, rows] = counts / max(1, counts.sum())
        return x

    calibrating = np.arange(len(y)) % HELD_BACK == HELD_BACK - 1
    fitting = np.flatnonzero(~calibrating)
    moments = [np.zeros_like(p) for p in (model.embeddings[:ROWS], model.weights, model.bias)]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(fitting)
        for k in range(0, len(order), BATCH):
            picked = order[k:k + BATCH]
            x = shares(picked)
            mean = x @ model.embeddings[:ROWS]
            error = softmax(mean @ model.weights + model.bias)
            error[np.arange(len(picked)), y[picked]] -= 1
            error /= len(picked)
            slopes = x.T @ (error @ model.weights.T), mean.T @ error, error.sum(axis=0)
            # Steps are scaled by how large a parameter's slopes have been.
            for p, moment, slope in zip((model.embeddings[:ROWS], model.weights, model.bias), moments, slopes):
                moment += slope ** 2
                p -= 5 * rate * slope / (np.sqrt(moment) + 1e-8)
    if calibrating.any():
        _calibrate(model, shares(np.flatnonzero(calibrating)) @ model.embeddings[:ROWS], y[calibrating])
    return model


def _calibrate(model: Model, means: np.ndarray, y: np.ndarray) -> None:
    """Set the temperature that makes the right answers most probable, and
    the least probability from which TRUSTED of the answers are right."""
    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(means)[np.arange(len(y)), y] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.1, 10, 41).tolist(), key=loss)
    p = model.probabilities(means)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum(p.argmax(axis=1)[order] == y[order]) / np.arange(1, len(y) + 1)
    enough = np.flatnonzero(right >= TRUSTED)
    model.threshold = float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = SAMPLE) -> Model:
    """A model of the languages of ``docs``."""
    rows = labelled_sample(docs, text, lang, size).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but its text, and lang_pred, score (the
    language's probability) and trusted (whether the score reaches the
    model's threshold).

    All of a text counts. A null text, one without letters, and any text if
    the model knows no language, get "und", 0 and false. Columns of ``docs``
    named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "lang_pred", "score", "trusted")]
    letters = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(F.lit(0), *given).alias("row"), _padded(F.col(text)).alias("text"), letters.alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages or [UNKNOWN], object)
        for batch in batches:
            means = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            for texts in grouped(batch.column(1)):
                means[texts.first:texts.first + texts.n] = mean_embeddings(model, texts.data, texts.offsets)
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
            p = model.probabilities(means) if model.languages else np.zeros((len(means), 1))
            score = np.where(known, p.max(axis=1).astype(np.float64), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(known, names[p.argmax(axis=1)], UNKNOWN), pa.string()),
                                              pa.array(score), pa.array(known & (score >= model.threshold))], ["row", "lang_pred", "score", "trusted"])

    ship_package(docs.sparkSession)
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("trusted", T.BooleanType())])
    return rows.mapInArrow(predict, schema).select(*(F.col("row").getField(f.name).alias(f.name) for f in rows.schema["row"].dataType[1:]),
                                                   "lang_pred", "score", "trusted")


def mean_embeddings(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean embedding of each text's subwords; zeros without any."""
    found, starts = subwords(data, offsets), offsets[:-1]
    n = np.maximum(1, np.add.reduceat((found < ROWS).astype(np.int64), starts))
    columns = np.ascontiguousarray(model.embeddings.T, np.float64)
    return np.stack([np.add.reduceat(column[found], starts) / n for column in columns], axis=1)
