"""Toxicity scores from a counterfactually regularised word classifier.

Besides the usual loss on labelled texts, training compares each text that
names a group of people with the same text naming another group, and penalises
the difference of their scores.  A group's name then carries no blame of its
own, even where it often stands in toxic texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_texts, settle

TRAINING_ROWS = 20_000  # labelled texts that the classifier is fitted on, at most
MIN_TEXTS = 5  # texts in which a word must stand to be considered
MIN_EVIDENCE = 5.0  # standard errors between its shares in toxic and other texts
FAIRNESS = 10.0  # weight of the penalty on score changes

# Words for groups of people; a word is swapped for the next one in its row.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young"),
)
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Classifier:
    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        logit = self.bias + sum(self.weights[w] for w in sorted(words & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def words_of(text: bytes) -> set[str]:
    return set(WORD.findall(text.decode("utf-8", "replace").lower()))


def fit(texts: list[list[str]] | pa.Array, labels: np.ndarray, groups: tuple[tuple[str, ...], ...] = GROUPS, steps: int = 400) -> Classifier:
    """Classifier for texts given as lists of their distinct words, with labels 0 and 1."""
    lists = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.list_(pa.string()))
    n, toxic = len(lists), float(labels.sum())
    bias = math.log((toxic + 0.5) / (n - toxic + 1.5))
    if not toxic or toxic == n:
        return Classifier({}, bias)
    coded = pc.dictionary_encode(lists.flatten())
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    words, column = coded.dictionary, coded.indices.to_numpy()
    row = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    found = np.bincount(column, minlength=len(words))
    found_toxic = np.bincount(column, labels[row], minlength=len(words))
    rate = found / n
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12) * (1 / toxic + 1 / (n - toxic)))
    evidence = np.abs(found_toxic / toxic - (found - found_toxic) / (n - toxic)) / spread
    following = {a: b for group in groups for a, b in zip(group, group[1:] + group[:1])}
    names = [w for w in words.to_pylist() if w in following]
    chosen = words.filter(pa.array((found >= MIN_TEXTS) & (evidence >= MIN_EVIDENCE))).to_pylist()
    chosen = sorted({*chosen, *names, *(following[w] for w in names)})
    place = {w: i for i, w in enumerate(chosen)}
    to_chosen = np.array([place.get(w, -1) for w in words.to_pylist()], np.int64)[column]
    row, column = row[to_chosen >= 0], to_chosen[to_chosen >= 0]

    # The swapped text of a row differs only in its group names.
    swap = np.array([place.get(following.get(w, w), -1) for w in chosen])
    named = np.flatnonzero(swap[column] != column)
    pairs, pair = np.unique(row[named], return_inverse=True)
    before, after = column[named], swap[column[named]]

    weights = np.zeros(len(chosen) + 1)
    weights[-1] = bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(row, weights[column], minlength=n) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        gradient = np.append(np.bincount(column, error[row], minlength=len(chosen)), error.sum()) / n
        gradient[:-1] += 1e-4 * weights[:-1]
        if len(pairs):
            change = np.bincount(pair, weights[after] - weights[before], minlength=len(pairs))[pair] * 2 * FAIRNESS / len(pairs)
            gradient[:-1] += np.bincount(after, change, minlength=len(chosen)) - np.bincount(before, change, minlength=len(chosen))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Classifier({w: float(x) for w, x in zip(chosen, weights)}, float(weights[-1]))


def learn(documents: DataFrame, labels: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Classifier:
    """Fit a classifier on at most TRAINING_ROWS labelled texts.

    ``may_learn`` is a condition on the id column of ``labels``; which rows are
    taken depends only on their ids.  Labels other than 0 and 1 are left out.
    """
    known = labels.where(may_learn & F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    known = settle(known.orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS), "labelled")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(known, "id")
    sample = map_texts(texts, lambda: lambda text: (sorted(words_of(text)),), "words array<string>", keep=("id", "label"))
    rows = settle(sample, "training-words").orderBy("id", "label").toArrow()
    return fit(rows["words"].combine_chunks(), rows["label"].to_numpy().astype(float))


def toxicity(documents: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row, from its whole text; higher is likelier toxic.

    Null and empty texts get the score of a text without known words, repeated
    rows stay repeated and other columns are not read.
    """
    return map_texts(documents, lambda: lambda text: (classifier.score(words_of(text)),), "score double", text_column, (id_column,))
