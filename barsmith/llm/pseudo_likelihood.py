"""Document scores from a network that predicts each word from both sides.

Words are counted over the whole corpus, and every word that occurs more than once
gets a token of its own, so their number grows with the corpus.  A small network
sees the three words before and after a masked one and gives the probability of
every word.  The sum of the logarithms over a document is its pseudo-log-likelihood.

The most frequent words are told apart by two digits.  Each other word belongs to
one of a few classes, which take the place of a frequent word, and has as many more
digits as its class needs.  Before training, a digit is as likely as the counts of
the words below it say.  Words that occur once, or never, cannot be told
apart by counting: they share one class and its probability in equal parts.

Every partition trains the same initial network on all of its texts; the results
are averaged by number of words, in two steps so that no task receives more than
about the square root of all partial networks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table, stored
from barsmith.llm.words import RangeHash, chunks, find_words, mixed

# The lowest part of a token is a pair of digits to base SIDE: 0 stands around
# documents, then come the frequent words, the classes and the class of rare words.
# The rest of the token is the word's number in its class.  Every digit is predicted
# by its own softmax.
SIDE = 32
HEADS = SIDE * SIDE
FREQUENT = 3 * HEADS // 4
RARE = HEADS - 1
CLASSES = RARE - FREQUENT - 1
WINDOW = 3
HIDDEN = 16
BATCH = 4096
RATE = 0.1
SEED = 5
CHUNK_CHARS = 1 << 20


def _word_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return mixed(RangeHash(words.data)(words.start, words.end)), words.first


def frequent_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of all words that occur more than once, and how many occur once."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts, 8 << 20):
                word, n = np.unique(_word_keys(texts[part])[0], return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    counts = stored(docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    found = counts.where("n > 1").toArrow()
    return found["word"].to_numpy().view(np.uint64), found["n"].to_numpy(), counts.where("n = 1").count()


class Vocabulary:
    """Tokens by word hash, and how likely the digits within each class are by count."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray, int]) -> None:
        word, count, n_rare = frequent
        by_count = np.lexsort((word, -count))
        number = np.arange(len(word)) - FREQUENT
        own, in_class = np.divmod(number, CLASSES)
        token = np.where(number < 0, number + FREQUENT + 1, FREQUENT + 1 + in_class + HEADS * own)
        order = np.argsort(word[by_count])
        self.word, self.token = word[by_count][order], token[order]
        self.n_rare = max(n_rare, 1)
        heads = np.bincount(token % HEADS, count[by_count], HEADS)
        heads[RARE] = n_rare
        self.heads = np.maximum(heads, 1).reshape(SIDE, SIDE)
        # One table per digit, the highest first: a row for each class and the digits before.
        self.levels: list[np.ndarray] = []
        below = count[by_count][FREQUENT:].astype(float)
        below = np.pad(below, (0, -len(below) % CLASSES)).reshape(-1, CLASSES)
        while len(below) > 1 or len(below) and not self.levels:
            below = np.pad(below, ((0, -len(below) % SIDE), (0, 0))).reshape(-1, SIDE, CLASSES)
            share = np.log(np.maximum(below, 1e-9)).transpose(0, 2, 1).reshape(-1, SIDE)
            self.levels.insert(0, share.astype(np.float32))
            below = below.sum(1)

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts with ``WINDOW`` zeros after each, and each text's first place."""
        keys, first = _word_keys(texts)
        own = np.full(len(keys), RARE)
        if len(self.word):
            at = np.minimum(np.searchsorted(self.word, keys), len(self.word) - 1)
            own = np.where(self.word[at] == keys, self.token[at], RARE)
        gaps = np.arange(len(first)) * WINDOW
        out = np.zeros(len(keys) + WINDOW * len(texts) + WINDOW, np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        out[np.arange(len(keys)) + WINDOW * (text + 1)] = own
        return out, first + gaps + WINDOW


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(-1, keepdims=True)
    return logits


class Network:
    """Window network with a softmax for each digit; the second also sees the first digit."""

    def __init__(self, vocabulary: Vocabulary, parameters: list[np.ndarray] | None = None) -> None:
        self.levels, self.n_rare = vocabulary.levels, vocabulary.n_rare
        if parameters is None:
            rng = np.random.default_rng(SEED)
            more = len(self.levels) * SIDE
            parameters = [rng.normal(0, 0.1, (HEADS, HIDDEN)),
                          np.ones((2 * WINDOW, HIDDEN)) + rng.normal(0, 0.1, (2 * WINDOW, HIDDEN)),
                          np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, 2 * SIDE)),
                          np.concatenate([np.log(vocabulary.heads.sum(1)), np.zeros(SIDE)]),
                          np.log(vocabulary.heads),
                          rng.normal(0, 0.1, (more, HIDDEN)), np.zeros((HIDDEN, more))]
        self.parameters = [p.astype(np.float32) for p in parameters]
        self.squares = [np.full_like(p, 1e-6) for p in self.parameters]

    def _digits(self, number: np.ndarray) -> np.ndarray:
        """Digits of numbers in a class, the highest first, one column each."""
        return number[:, None] // SIDE ** np.arange(len(self.levels))[::-1] % SIDE

    def _forward(self, tokens: np.ndarray) -> tuple:
        """States and digit probabilities for all places but the outer ``WINDOW``."""
        embedding, scale, offset, output, bias, pair, more_embedding, more_output = self.parameters
        n = len(tokens) - 2 * WINDOW
        number, head = np.divmod(tokens, HEADS)
        embedded = embedding[head]
        # Places of words that belong to a class, and their digits in it.
        classed = np.flatnonzero((head > FREQUENT) & (head < RARE))
        own = self._digits(number[classed])
        for k in range(len(self.levels)):
            embedded[classed] += more_embedding[k * SIDE + own[:, k]]
        state = np.tile(offset, (n, 1))
        places = [i for i in range(2 * WINDOW + 1) if i != WINDOW]
        for row, i in enumerate(places):
            state += embedded[i:i + n] * scale[row]
        np.tanh(state, out=state)
        high, low = np.divmod(head[WINDOW:WINDOW + n], SIDE)
        logits = state @ output + bias
        logits[:, SIDE:] += pair[high]
        digits = _softmax(logits.reshape(n, 2, SIDE))
        inner = slice(*np.searchsorted(classed, (WINDOW, WINDOW + n)))
        at = classed[inner] - WINDOW
        more = (state[at] @ more_output).reshape(len(at), len(self.levels), SIDE)
        for k, level in enumerate(self.levels):
            before = number[classed[inner]] // SIDE ** (len(self.levels) - k)
            more[:, k] += level[before * CLASSES + head[classed[inner]] - FREQUENT - 1]
        return places, embedded, state, digits, high, low, head, classed, own, inner, _softmax(more)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Of each word given those around it; the outer ``WINDOW`` tokens are context."""
        *_, digits, high, low, head, classed, own, inner, more = self._forward(tokens)
        at = np.arange(len(high))
        found = np.log(digits[at, 0, high] * digits[at, 1, low] + 1e-30)
        found[head[WINDOW:WINDOW + len(high)] == RARE] -= np.log(self.n_rare)
        chosen = np.take_along_axis(more, own[inner][:, :, None], 2)[:, :, 0]
        found[classed[inner] - WINDOW] += np.log(chosen + 1e-30).sum(1)
        return found

    def learn(self, tokens: np.ndarray) -> None:
        """One step of descent on all places of ``tokens`` that are words."""
        embedding, scale, _, output, _, _, more_embedding, more_output = self.parameters
        places, embedded, state, digits, high, low, head, classed, own, within, more = self._forward(tokens)
        n = len(high)
        at = np.arange(n)
        digits[at, 0, high] -= 1
        digits[at, 1, low] -= 1
        error = digits.reshape(n, 2 * SIDE)
        error *= ((tokens[WINDOW:WINDOW + n] > 0) / np.float32(n)).astype(np.float32)[:, None]
        at = classed[within] - WINDOW
        is_own = (own[:, :, None] == np.arange(SIDE)).astype(np.float32)
        more -= is_own[within]
        more_error = more.reshape(len(at), more_output.shape[1]) / np.float32(n)
        inner = error @ output.T
        inner[at] += more_error @ more_output.T
        inner *= 1 - state * state
        spread = np.zeros_like(embedded)
        scales = np.empty_like(scale)
        for row, i in enumerate(places):
            spread[i:i + n] += inner * scale[row]
            scales[row] = (inner * embedded[i:i + n]).sum(0)
        pairs = np.zeros((SIDE, SIDE), np.float32)
        self._add_rows(pairs, high, error[:, SIDE:])
        more_spread = is_own.reshape(len(classed), len(more_embedding)).T @ spread[classed]
        for k, gradient in ((1, scales), (2, inner.sum(0)), (3, state.T @ error),
                            (4, error.sum(0)), (5, pairs), (6, more_spread),
                            (7, state[at].T @ more_error)):
            self._step(k, slice(None), gradient)
        order = np.argsort(head, kind="stable")
        used, first = np.unique(head[order], return_index=True)
        self._step(0, used, np.add.reduceat(spread[order], first))

    @staticmethod
    def _add_rows(total: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(row, kind="stable")
        used, first = np.unique(row[order], return_index=True)
        total[used] = np.add.reduceat(values[order], first)

    def _step(self, k: int, rows, gradient: np.ndarray) -> None:
        self.squares[k][rows] += gradient * gradient
        self.parameters[k][rows] -= RATE * gradient / np.sqrt(self.squares[k][rows])


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, weight = None, 0.0
    for batch in batches:
        for words, packed in zip(batch["words"], batch["network"]):
            own = [p * np.float64(words) for p in pickle.loads(packed)]
            total = own if total is None else [a + b for a, b in zip(total, own)]
            weight += words
    if total is not None:
        mean = [(p / weight).astype(np.float32) for p in total]
        yield pd.DataFrame({"words": [weight], "network": [pickle.dumps(mean)]})


def train(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on every text of ``docs``; a corpus without words leaves the initial network."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, words = Network(shared.value), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts, CHUNK_CHARS):
                tokens, _ = shared.value.tokens(texts[part])
                words += int((tokens > 0).sum())
                for i in range(0, len(tokens) - 2 * WINDOW, BATCH):
                    network.learn(tokens[i:i + BATCH + 2 * WINDOW])
        if words:
            yield pd.DataFrame({"words": [float(words)], "network": [pickle.dumps(network.parameters)]})

    schema = "words double, network binary"
    # Written once: a lost task later on does not repeat the training.
    partial = stored(docs.select("text").mapInPandas(learn, schema), "partial-networks")
    groups = max(1, math.isqrt(partial.count()))
    found = (partial.repartition(groups).mapInPandas(_average, schema)
             .repartition(1).mapInPandas(_average, schema).collect())
    return Network(vocabulary, pickle.loads(found[0].network) if found else None)


def score(docs: DataFrame, vocabulary: Vocabulary, network: Network, id_col: str = "doc_id") -> DataFrame:
    """Words, summed and mean log-probability of every row's whole text.

    A text without words has the sum 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.parameters))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = shared.value[0], Network(*shared.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in chunks(texts, CHUNK_CHARS):
                tokens, first = words.tokens(texts[part])
                found = np.zeros(len(tokens))
                for i in range(0, len(tokens) - 2 * WINDOW, BATCH):
                    found[i + WINDOW:i + WINDOW + BATCH][:len(tokens) - 2 * WINDOW - i] = (
                        own.log_probabilities(tokens[i:i + BATCH + 2 * WINDOW]))
                total = np.concatenate([[0], np.cumsum(np.where(tokens > 0, found, 0))])
                n = np.diff(first) - WINDOW
                sums = total[first[1:]] - total[first[:-1]]
                yield pa.RecordBatch.from_pydict({
                    id_col: batch[id_col].slice(part.start, len(n)), "n_words": pa.array(n, pa.int64()),
                    "log_likelihood": pa.array(sums, pa.float64()),
                    "mean_log_likelihood": pa.array(sums / np.maximum(n, 1), pa.float64(), mask=n == 0)})

    schema = docs.select(id_col).schema.add("n_words", "long").add("log_likelihood", "double").add(
        "mean_log_likelihood", "double")
    return docs.select(id_col, "text").mapInArrow(apply, schema)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of all ``documents`` under a network trained on them."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary(frequent_words(docs))
    return score(docs, vocabulary, train(docs, vocabulary))
