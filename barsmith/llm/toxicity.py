"""Toxicity scores from a classifier that is steady under swaps of identity terms.

The classifier is a logistic regression over words and word beginnings.  Each
labelled text that names a group is also read with the name replaced by another
one and by a neutral noun; a change of the score between the readings is
penalised, so naming a group alone does not raise a score.

It is fitted in one task on at most ``MAX_TRAINING_ROWS`` labelled rows, chosen by
a hash of the id; the model is a few thousand weights.  All texts are then scored
whole and in place.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table
from barsmith.llm.words import RangeHash, chunks, find_words, mixed

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7
BEGINNINGS = (4, 5, 6)
SWAP_PENALTY = 10.0
RIDGE = 1e-4
STEPS = 600
SLOTS = 1 << 20
PART_CHARS = 1 << 19

# Names of groups, of which none says anything about the tone of a text, and
# neutral nouns that may stand in their place.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "girls", "boys", "gay", "lesbian", "bisexual", "transgender",
    "straight", "black", "white", "asian", "latino", "african", "european", "american", "mexican",
    "chinese", "indian", "arab", "turkish", "muslim", "muslims", "christian", "christians",
    "jewish", "jews", "hindu", "buddhist", "catholic", "atheist", "immigrant", "immigrants",
    "refugee", "refugees", "disabled", "deaf", "blind", "old", "young", "elderly", "poor")
NEUTRAL_TERMS = ("people", "person")

# Letters, digits and bytes of longer UTF-8 characters make up a word here.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Model:
    """Weights by feature hash, in ascending order of the hash, and the intercept."""

    feature: np.ndarray
    weight: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        self.slot = np.zeros(SLOTS, bool)
        self.slot[_slot(self.feature)] = True

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """One score from 0 to 1 per text; a text without known features has the intercept's."""
        total = np.full(len(texts), self.intercept)
        for part in chunks(texts, PART_CHARS):
            text, feature = _features(texts[part], self.slot)
            at = np.minimum(np.searchsorted(self.feature, feature), max(len(self.feature) - 1, 0))
            known = self.feature[at] == feature if len(self.feature) else np.zeros(0, bool)
            n = part.stop - part.start
            pairs = np.unique(text[known] * len(self.feature) + at[known])
            total[part] += np.bincount(pairs // max(len(self.feature), 1), minlength=n,
                                       weights=self.weight[pairs % max(len(self.feature), 1)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _slot(feature: np.ndarray) -> np.ndarray:
    return (feature >> np.uint64(44)).astype(np.int64)


def _features(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning whose slot is wanted."""
    words = find_words(texts, separators=_APART)
    ranges = RangeHash(words.data)
    text_of_word = words.text_of_word
    texts_found, found = [], []
    for salt, length in enumerate((None, *BEGINNINGS)):
        if length is None:
            start, end, text = words.start, words.end, text_of_word
        else:
            longer = words.end - words.start > length
            start, text = words.start[longer], text_of_word[longer]
            end = start + length
        feature = mixed(ranges(start, end) + np.uint64(salt))
        if wanted is not None:
            kept = wanted[_slot(feature)]
            feature, text = feature[kept], text[kept]
        found.append(feature)
        texts_found.append(text)
    return np.concatenate(texts_found), np.concatenate(found)


def _telling(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Features whose counts differ between the classes by more than chance allows.

    The likelihood ratio must exceed what the best of all features would reach by
    chance.  Counts by slot come first; exact counts follow for promising slots.
    """
    def ratio(in_toxic: np.ndarray, in_all: np.ndarray) -> np.ndarray:
        share = toxic.mean()
        rate = (in_toxic + 1e-9) / np.maximum(in_all, 1e-9)
        rate = np.clip(rate, 1e-9, 1 - 1e-9)
        found = 2 * (in_toxic * np.log(rate / share) + (in_all - in_toxic) * np.log((1 - rate) / (1 - share)))
        return np.where(rate > share, found, 0)

    counts = np.zeros((2, SLOTS))
    for part in chunks(texts, PART_CHARS):
        text, feature = _features(texts[part])
        pairs = np.unique(text * SLOTS + _slot(feature))
        for row, flag in enumerate((toxic[part][pairs // SLOTS], np.ones(len(pairs)))):
            counts[row] += np.bincount(pairs % SLOTS, weights=flag, minlength=SLOTS)
    seen = max(int((counts[1] > 0).sum()), 2)
    promising = counts[0] >= 3
    # Counts of each feature so far; merged with each part's, so that memory holds features and not texts.
    unique, in_all, in_toxic = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for part in chunks(texts, PART_CHARS):
        text, feature = _features(texts[part], promising)
        order = np.lexsort((feature, text))
        text, feature = text[order], feature[order]
        first = np.ones(len(text), bool)
        first[1:] = (np.diff(text) != 0) | (feature[1:] != feature[:-1])
        flag = toxic[part][text[first]]
        unique, back = np.unique(np.concatenate([unique, feature[first]]), return_inverse=True)
        in_all = np.bincount(back, np.concatenate([in_all, np.ones(len(flag))]), len(unique))
        in_toxic = np.bincount(back, np.concatenate([in_toxic, flag]), len(unique))
    return unique[(in_toxic >= 3) & (ratio(in_toxic, in_all) > 2 * np.log(seen))]


def _swapped(texts: list[str]) -> tuple[list[str], list[str]]:
    """Texts that name a group, each with another name and with a neutral noun instead."""
    known = {t: i for i, t in enumerate(IDENTITY_TERMS)}
    before, after = [], []
    for text in texts:
        words = text.split()
        at = [(i, known[w.lower()]) for i, w in enumerate(words) if w.lower() in known]
        if at:
            for other in (IDENTITY_TERMS, NEUTRAL_TERMS):
                new = list(words)
                for i, k in at:
                    new[i] = other[(k + 7) % len(other)]
                before.append(text)
                after.append(" ".join(new))
    return before, after


def _rows(texts: list[str], feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = np.zeros(SLOTS, bool)
    slots[_slot(feature)] = True
    rows, columns = [], []
    for part in chunks(texts, PART_CHARS):
        text, found = _features(texts[part], slots)
        at = np.minimum(np.searchsorted(feature, found), len(feature) - 1)
        pairs = np.unique((text * len(feature) + at)[feature[at] == found])
        rows.append(pairs // len(feature) + part.start)
        columns.append(pairs % len(feature))
    return np.concatenate(rows or [[]]).astype(int), np.concatenate(columns or [[]]).astype(int)


def fit(texts: list[str | None], toxic: np.ndarray) -> Model:
    """Fit the classifier; without examples of both classes every score is their share."""
    texts = [t or "" for t in texts]
    toxic = np.asarray(toxic, float)
    share = float(np.clip(toxic.mean() if len(toxic) else 0, 1e-3, 1 - 1e-3))
    feature = _telling(texts, toxic) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.uint64)
    if not len(feature):
        return Model(feature, np.zeros(0), float(np.log(share / (1 - share))))
    # Names of groups are always features, so that the penalty can reach them.
    _, names = _features([*IDENTITY_TERMS, *NEUTRAL_TERMS])
    feature = np.union1d(feature, names)
    row, column = _rows(texts, feature)
    before, after = _swapped(texts)
    (row_b, col_b), (row_a, col_a) = _rows(before, feature), _rows(after, feature)
    row_s, col_s = np.concatenate([row_b, row_a]), np.concatenate([col_b, col_a])
    sign = np.concatenate([np.ones(len(row_b)), -np.ones(len(row_a))])
    # Both classes weigh the same.
    importance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(texts)
    n, m = len(texts), len(feature)
    weight, first, second = np.zeros(m + 1), np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-(np.bincount(row, weight[column], n) + weight[m])))
        error = (score - toxic) * importance
        gradient = np.append(np.bincount(column, error[row], m) + RIDGE * weight[:m], error.sum())
        if before:
            change = np.bincount(row_s, sign * weight[col_s], len(before)) / len(before)
            gradient[:m] += SWAP_PENALTY * np.bincount(col_s, sign * change[row_s], m)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weight -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Model(feature, weight[:m], float(weight[m]))


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on labelled rows outside the held-out third; null labels are left out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows in a fixed order, so that reruns agree.
        held = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches])
        held = held.sort_values(["doc_id", "text"])
        model = fit(held["text"].tolist(), held["toxic"].to_numpy(float))
        yield pd.DataFrame({"model": [pickle.dumps((model.feature, model.weight, model.intercept))]})

    found = rows.select("doc_id", "text", "toxic").mapInPandas(learn, "model binary").collect()
    return Model(*pickle.loads(found[0].model)) if found else fit([], np.zeros(0))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to every row of ``docs``; a null text is scored as an empty one."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.feature, model.weight, model.intercept))
    columns = [c for c in docs.columns if c != "score"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*broadcast.value)
        for batch in batches:
            yield batch.append_column("score", pa.array(own.scores(batch["text"].to_pylist())))

    schema = docs.select(columns).schema.add("score", "double")
    return docs.select(columns).mapInArrow(apply, schema)


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose score is below ``THRESHOLD``."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.feature, model.weight, model.intercept))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*broadcast.value)
        for batch in batches:
            yield batch.filter(pa.array(own.scores(batch["text"].to_pylist()) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a classifier learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
