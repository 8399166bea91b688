"""Language of a text by a string kernel over byte n-grams.

Two texts are as alike as the share of n-grams of one to three bytes that occur in
both (a blended-spectrum presence kernel): the number of common n-grams, divided by
the geometric mean of both texts' own numbers.  Kernel ridge regression, one against
the rest for each language, is fitted in the space that a few landmark texts span
(Nystroem's approximation), so its cost does not grow with the corpus.

The kernel is linear in a text's row of n-gram presences.  The landmarks' rows and
the fitted weights therefore multiply into one matrix, and a batch of texts is scored
by one product of its presence matrix with it.  N-grams that no landmark has count
for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.storage import read_table, stored

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 0.1
BATCH_TEXTS = 128
CHOICE_PARTS = 256
PIECE_BYTES = 1 << 22

# Codes of n-grams: one byte, then two bytes, then three.
_TWO, _THREE = 1 << 8, (1 << 8) + (1 << 16)
_CODES = _THREE + (1 << 24)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Codes of all n-grams of one, two and three bytes, A-Z in lower case, in bounded pieces."""
    for begin in range(0, len(text), PIECE_BYTES):
        b = np.frombuffer(text[begin:begin + PIECE_BYTES + 2].translate(_LOWER), np.uint8).astype(np.int32)
        two = b[:-1] << 8 | b[1:]
        yield b
        yield two + _TWO
        yield (two[:-1] << 8 | b[2:]) + _THREE


def distinct_ngrams(text: bytes) -> np.ndarray:
    return np.unique(np.concatenate([np.unique(codes) for codes in ngrams(text)]))


class Presences:
    """Rows that tell which n-grams of a dictionary a text has, scaled to length one."""

    def __init__(self, dictionary: np.ndarray) -> None:
        self.size = len(dictionary)
        # All n-grams outside the dictionary share one more column.
        self.column = np.full(_CODES, self.size, np.int32)
        self.column[dictionary] = np.arange(self.size)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        rows = np.zeros((len(texts), self.size + 1), np.float32)
        for row, text in zip(rows, texts):
            for codes in ngrams(text):
                row[self.column[codes]] = 1
        rows = rows[:, :-1]
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Weight of each n-gram for each language; no languages if there was nothing to learn from."""

    languages: list[str]
    dictionary: np.ndarray
    weights: np.ndarray


def _chosen_texts(rows: DataFrame, lang_col: str, per_language: int) -> DataFrame:
    """``per_language`` distinct texts of each language at most, in the order of a hash of the text."""
    hashed = rows.select(F.col(lang_col).alias("lang"), "text", F.xxhash64("text").alias("hash"))
    first = hashed.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(CHOICE_PARTS)))
    # The least hashes of each part first, so that no task meets all hashes of a language.
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("hash")
        first = first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # ``per_language`` rows of each language.
    return hashed.join(F.broadcast(first.drop("part")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])


def _map_texts(rows: DataFrame, apply, name: str) -> list[tuple[str, np.ndarray]]:
    """A numpy array for each text of a bounded sample, gathered with its language."""
    dtype = np.int32 if name == "codes" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [apply(text.as_py()).astype(dtype).tobytes() for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", name])

    out = rows.select("lang", "text").mapInArrow(run, f"lang string, {name} binary").collect()
    return sorted(((r["lang"], np.frombuffer(r[name], dtype)) for r in out), key=lambda r: (r[0], r[1].tobytes()))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE,
          landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> LanguageModel:
    """Fit the model on ``per_language`` texts of each language, of which ``landmarks`` span the space.

    Rows without a language, or whose text is null or has no letter, are left out;
    equal texts of one language count once.  The texts are taken in the order of a
    hash, so that the same rows give the same model, however they are stored.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))).select(
        lang_col, F.col(text_col).alias("text"))
    sample = stored(_chosen_texts(rows, lang_col, per_language), "language-sample")
    found = [codes for _, codes in _map_texts(sample.where(F.col("place") <= landmarks), distinct_ngrams, "codes")]
    if not found:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    dictionary = np.unique(np.concatenate(found))
    marks = np.zeros((len(found), len(dictionary)))
    for row, codes in zip(marks, found):
        row[np.searchsorted(dictionary, codes)] = len(codes) ** -0.5

    def kernel_row(text: bytes) -> np.ndarray:
        nonlocal presences
        presences = presences or Presences(dictionary)
        return marks @ presences([text])[0]

    presences = None
    langs, kernel = zip(*_map_texts(sample, kernel_row, "kernel"))
    languages = sorted(set(langs))
    target = np.array([[lang == own for own in languages] for lang in langs], float)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > values.max() * 1e-9
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = np.array(kernel) @ whiten
    fitted = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, dictionary, (marks.T @ (whiten @ fitted)).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter,
    and everywhere if the model knows no language.  ``score`` is the best language's
    value, cut to the range from 0 to 1; ties go to the first language in order.
    Repeated rows and null ids are kept; other columns are left out.
    """
    ids = docs.select(id_col)
    schema = T.StructType(ids.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                               T.StructField("score", T.DoubleType())])
    rows = docs.select(id_col, F.when(has_letter(F.col(text_col)), F.col(text_col)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presences = Presences(model.dictionary)
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(begin, BATCH_TEXTS)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                best = np.full(len(texts), len(model.languages))
                score = np.zeros(len(texts))
                if model.languages:
                    values = presences([t or b"" for t in texts]) @ model.weights
                    known = np.array([t is not None for t in texts])
                    best[known] = values.argmax(axis=1)[known]
                    score[known] = np.clip(values.max(axis=1), 0, 1)[known]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    return rows.mapInArrow(apply, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all ``documents``; those of every fourth checksum are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return predict(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
