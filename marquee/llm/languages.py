"""Language of a text from a sparse classifier over character n-grams.

N-grams of letters are weighted by how often a text has them and how few texts
do (TF-IDF).  A multinomial logistic regression learns from a bounded sample
with the follow-the-regularised-leader method: each weight keeps the sum of its
gradients and stays exactly zero until that sum passes the L1 penalty.  Last, a
temperature is fitted on texts that the classifier has not seen, so that its
scores are probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_texts, settle

FEATURES = 1 << 16  # n-grams are hashed to so many places
LENGTHS = (1, 2, 3)
TRAINING_ROWS = 6_000  # texts that the classifier is fitted on, at most
TRAINING_CHARS = 20_000_000  # and their characters, about
CALIBRATED = 5  # one text of so many is kept for the temperature
UNKNOWN = "und"
OTHER = re.compile(r"[\W\d_]+")


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct n-grams in a text, and how often each occurs.

    Everything but letters counts as one space.
    """
    letters = OTHER.sub(" ", f" {text.lower()} ").encode("utf-32-le", "replace")
    code = np.frombuffer(letters, "<u4").astype(np.uint64) + np.uint64(1)
    counts = np.zeros(FEATURES, np.int64)
    mixed = np.zeros(len(code), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        mixed = (mixed[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15)) + code[n - 1 :]
        if n in LENGTHS:
            place = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FEATURES.bit_length() + 1)
            counts += np.bincount(place.astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def weighted(found: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text's n-grams, with a length of one."""
    values = (1 + np.log(counts)) * rarity[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def softmax(logits: np.ndarray) -> np.ndarray:
    chances = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return chances / chances.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray  # (places + 1, languages); the last row is the bias
    temperature: float = 1.0

    def logits(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return weighted(found, counts, self.rarity) @ self.weights[found] + self.weights[-1]

    def predict(self, text: str) -> tuple[str, float]:
        """(language, probability); unknown with probability 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.logits(*features(text)) / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, l1: float = 0.05, l2: float = 0.5, rate: float = 0.5, passes: int = 3
) -> np.ndarray:
    """Weights learned one text after another from (places, values) rows.

    ``l1`` keeps weights at zero and ``l2`` keeps them small; each weight's step
    shrinks with its own past gradients.
    """
    pulls, squares = np.zeros((FEATURES + 1, languages)), np.zeros((FEATURES + 1, languages))

    def weights_at(place: np.ndarray | slice) -> np.ndarray:
        pull = pulls[place]
        shrunk = np.sign(pull) * l1 - pull
        return np.where(np.abs(pull) > l1, shrunk / ((1 + np.sqrt(squares[place])) / rate + l2), 0.0)

    order = np.random.default_rng(42)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            found, values = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            weights = weights_at(found)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            before = squares[found]
            squares[found] = before + gradient**2
            pulls[found] += gradient - (np.sqrt(squares[found]) - np.sqrt(before)) / rate * weights
    return weights_at(slice(None))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the right labels are likeliest."""
    options = np.geomspace(0.01, 10, 200)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], names: list[str], rarity: np.ndarray) -> Classifier:
    """Classifier from texts given as (places, counts), with their languages."""
    languages = sorted(set(names))
    labels = np.array([languages.index(name) for name in names], np.int64)
    kept = np.arange(len(rows)) % CALIBRATED == 0 if len(rows) >= 20 * CALIBRATED else np.zeros(len(rows), bool)
    learned = [(found, weighted(found, counts, rarity)) for (found, counts), k in zip(rows, kept) if not k]
    weights = follow_the_leader(learned, labels[~kept], len(languages)) if languages else np.zeros((FEATURES + 1, 0))
    found = Classifier(languages, rarity, weights)
    if not kept.any():
        return found
    logits = np.array([found.logits(*row) for row, k in zip(rows, kept) if k])
    return Classifier(languages, rarity, weights, best_temperature(logits, labels[kept]))


def text_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows of (id, text), and how many texts have each n-gram place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[features(text.as_py().decode("utf-8", "replace"))[0]] += 1
                seen[-1] += 1
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen[place])], ["place", "texts"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "place long, texts long")
    found = found.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[found["place"].to_numpy()] = found["texts"].to_numpy()
    return int(counts[-1]), counts[:-1]


def learn(documents: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> Classifier:
    """Learn from the documents for which ``may_learn`` holds and a language is given.

    All of them count for how rare an n-gram is.  The classifier is fitted on a
    sample of TRAINING_ROWS of them, about as many of each language, taken by a
    hash of their ids.  Texts of more than a few thousand characters are common,
    so the sample is also bounded by TRAINING_CHARS.
    """
    known = documents.where(may_learn & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    texts = known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    total, frequency = text_frequencies(texts)
    rarity = np.log((1 + total) / (1 + frequency)) + 1

    shares = texts.groupBy("lang").agg(F.count("*").alias("rows"), F.avg(F.length("text")).alias("chars"))
    shares = shares.orderBy(F.desc("rows"), "lang").limit(TRAINING_ROWS // 10).collect()  # ten texts of a language at least
    if not shares:
        return Classifier([], rarity, np.zeros((FEATURES + 1, 0)))
    each = TRAINING_ROWS / len(shares)
    chance = F.create_map(
        *[F.lit(x) for r in shares for x in (r["lang"], min(1.0, each / r["rows"], TRAINING_CHARS / len(shares) / max(1.0, r["chars"]) / r["rows"]))]
    )
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20)
    sample = map_texts(
        texts.where(drawn),
        lambda: lambda text: features(text.decode("utf-8", "replace")),
        "places array<int>, counts array<int>",
        keep=("id", "lang"),
    )
    rows = settle(sample, "training-ngrams").orderBy(F.xxhash64("id"), "id", "lang", "places").toArrow()
    pairs = [(p.values.to_numpy(), c.values.to_numpy()) for p, c in zip(rows["places"], rows["counts"])]
    return fit(pairs, rows["lang"].to_pylist(), rarity)


def predict_languages(documents: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its whole text.

    ``lang_pred`` is a learned language with its probability, or ``und`` with
    score 0 where a text is null or has no letter, or nothing was learned.
    Repeated rows stay repeated, an empty table gives an empty result, and other
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def make():
        learned = shared.value
        return lambda text: learned.predict(text.decode("utf-8", "replace"))

    return map_texts(documents, make, "lang_pred string, score double", text_column, (id_column,))
