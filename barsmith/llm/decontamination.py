"""Benchmark passages inside documents, also where a few characters were changed.

If an item of ``n`` bytes lies in a text with at most ``k`` edits, both share at
least ``n - q + 1 - k * q`` runs of ``q`` bytes, and all of them within a narrow
band of diagonals (place in the text minus place in the item).  Shared runs are
counted in overlapping bands, bands with too few are dropped, and a banded
alignment settles the rest.

Upper and lower case of A-Z and the kind and amount of white space do not matter.
Benchmark items are read in blocks of bounded size, each held against all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table
from barsmith.llm.words import _IS_SPACE, _LOWER, chunks

EDIT_SHARE = 0.1
RUN = 8
BLOCK_BYTES = 8 << 20
# Characters of the texts that a task searches at once.
PART_CHARS = 1 << 19
SLOT_BITS = 22
ALIGNED_TOGETHER = 256
MATCH_SCHEMA = "item_id long, edits int, begin_char long, end_char long"


def normalised(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower case with single spaces, and where each byte stood before."""
    raw = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[raw]
    kept = ~space
    kept[1:] |= ~space[:-1]
    at = np.flatnonzero(kept)
    return np.where(space[at], np.uint8(32), _LOWER[raw[at]]), at


def _runs(data: np.ndarray) -> np.ndarray:
    """Every eight neighbouring bytes as one number."""
    if len(data) < RUN:
        return np.zeros(0, np.uint64)
    two = data[:-1] | (data[1:].astype(np.uint16) << np.uint16(8))
    four = two[:-2] | (two[2:].astype(np.uint32) << np.uint32(16))
    return four[:-4] | (four[4:].astype(np.uint64) << np.uint64(32))


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


@dataclass
class Items:
    """A block of benchmark items and the places of their byte runs."""

    item_id: np.ndarray
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        n = np.array([len(t) for t in self.texts], np.int64)
        # Short items allow fewer edits, so that one shared run always remains.
        self.edits = np.minimum((n * EDIT_SHARE).astype(np.int64), (n - RUN) // RUN)
        self.least = n - RUN + 1 - self.edits * RUN
        self.step = 2 * self.edits + RUN
        self.length = n
        self.needle = [t.tobytes() for t in self.texts]
        runs = [_runs(t) for t in self.texts]
        run = np.concatenate(runs or [np.zeros(0, np.uint64)])
        order = np.argsort(run, kind="stable")
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.arange(len(r)) for r in runs] or [np.zeros(0, int)])[order]
        self.run, self.first = np.unique(run[order], return_index=True)
        self.count = np.diff(self.first, append=len(run))
        self.known = np.zeros(1 << SLOT_BITS, bool)
        self.known[_slot(self.run)] = True

    def _bands(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first diagonal of every band that shares enough runs."""
        runs = _runs(data)
        at = np.flatnonzero(self.known[_slot(runs)])
        found = np.minimum(np.searchsorted(self.run, runs[at]), len(self.run) - 1)
        same = self.run[found] == runs[at]
        at, found = at[same], found[same]
        count = self.count[found]
        entry = (np.repeat(self.first[found] - np.cumsum(count) + count, count)
                 + np.arange(count.sum()))
        item = self.item[entry]
        shift = self.length.max()
        diagonal = np.repeat(at, count) - self.place[entry] + shift
        band, over = np.divmod(diagonal, self.step[item])
        # A band is as wide as a step and the edits, so it overlaps the next one.
        both = over <= self.edits[item]
        key = np.concatenate([item << 40 | band + 1, (item << 40 | band)[both]])
        key, shared = np.unique(key, return_counts=True)
        item = key >> 40
        enough = shared >= self.least[item]
        item, band = item[enough], (key & ((1 << 40) - 1))[enough] - 1
        return item, band * self.step[item] - shift

    def find(self, texts: list[str | None]) -> pd.DataFrame:
        """Best match of every item in every text, with its place in code points."""
        margin = int(self.edits.max(initial=0)) + 1
        # No match can reach over so many zero bytes.
        apart = bytes(margin)
        encoded = [(t or "").encode("utf-8") for t in texts]
        data, source = normalised(apart.join(encoded) + apart)
        item, diagonal = self._bands(data)
        edits, begin, end = self._unchanged(data, item, diagonal)
        # Items of like length are aligned together.
        rest = np.flatnonzero(begin < 0)
        rest = rest[np.argsort(self.length[item[rest]], kind="stable")]
        for i in range(0, len(rest), ALIGNED_TOGETHER):
            part = rest[i:i + ALIGNED_TOGETHER]
            edits[part], begin[part], end[part] = self._align(data, item[part], diagonal[part])
        good = edits <= self.edits[item]
        begin, end = source[begin[good]], source[end[good] - 1] + 1
        text_start = np.cumsum([0] + [len(e) + margin for e in encoded])
        text = np.searchsorted(text_start, begin, side="right") - 1
        chars = [(len(encoded[t][:b - s].decode("utf-8", "ignore")),
                  len(encoded[t][:e - s].decode("utf-8", "ignore")))
                 for t, b, e, s in zip(text.tolist(), begin.tolist(), end.tolist(),
                                       text_start[text].tolist())]
        out = pd.DataFrame({"text": text, "item_id": self.item_id[item[good]], "edits": edits[good],
                            "begin_char": [c[0] for c in chars], "end_char": [c[1] for c in chars]})
        return out.sort_values(["text", "item_id", "edits", "begin_char"]).drop_duplicates(
            ["text", "item_id"])

    def _unchanged(self, data: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Edits, begin and end of items that lie in their bands as they are, else -1."""
        whole = data.tobytes()
        begin = np.array([whole.find(self.needle[i], max(d, 0), max(d + s + e + n, 0)) for i, d, s, e, n in zip(
            item.tolist(), diagonal.tolist(), self.step[item].tolist(), self.edits[item].tolist(),
            self.length[item].tolist())], np.int64)
        return np.stack([np.zeros(len(item), np.int64), begin, begin + self.length[item]])

    def _align(self, data: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Fewest edits, begin and end of each item on the diagonals of its band.

        One cell holds the edits so far and the diagonal on which the match began;
        all bands advance together by one byte of their items.
        """
        spare = int(self.edits[item].max())
        width = int(self.step[item].max()) + 3 * spare + 2
        column = np.arange(width, dtype=np.int32)
        edit = np.int32(width + 1)
        n = self.length[item]
        words = np.full((len(item), int(n.max())), 255, np.uint8)
        for row, i in enumerate(item):
            words[row, :n[row]] = self.texts[i]
        first = diagonal - spare
        padded = np.concatenate([np.zeros(1, np.uint8), data])
        cell = np.tile(column, (len(item), 1))
        best = np.zeros(len(item), np.int64)
        for i in range(words.shape[1]):
            place = first[:, None] + i + column
            inside = np.where((place >= 0) & (place < len(data)), place + 1, 0)
            cell = cell + edit * (padded[inside] != words[:, i:i + 1])
            if i:
                cell[:, :-1] = np.minimum(cell[:, :-1], before[:, 1:] + edit)
            cell = np.minimum.accumulate(cell - edit * column, axis=1) + edit * column
            before = cell
            ends = n == i + 1
            if ends.any():
                at = cell[ends].argmin(1)
                best[ends] = cell[ends, at].astype(np.int64) * width + at
        cell, at = np.divmod(best, width)
        edits, start = np.divmod(cell, edit)
        return np.stack([edits, np.clip(first + start, 0, len(data) - 1),
                         np.clip(first + n + at, 1, len(data))])


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``.

    Null texts and texts below eight bytes cannot be told from ordinary language
    and are left out.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= RUN)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_BYTES)
    for block in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        texts = [normalised(r.text.strip().encode("utf-8"))[0] for r in part]
        kept = [i for i, t in enumerate(texts) if len(t) >= RUN]
        if kept:
            yield Items(np.array([part[i].item_id for i in kept], object), [texts[i] for i in kept])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item found in it: edits and place.

    A null text has no matches; rows that share an id are searched on their own.
    """
    out = docs.sparkSession.createDataFrame([], docs.select(id_col).schema)
    out = out.selectExpr("*", *[f"cast(null as {t}) as {c}" for c, t in
                                (f.split() for f in MATCH_SCHEMA.split(", "))])
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((items.item_id, items.texts))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = Items(*shared.value)
            for batch in batches:
                texts = batch["text"].to_pylist()
                for part in chunks(texts, PART_CHARS):
                    found = own.find(texts[part])
                    ids = batch[id_col].take(pa.array(found.pop("text").to_numpy(np.int64) + part.start))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(found[c].tolist(), pa.int32() if c == "edits" else pa.int64()) for c in found)],
                        [id_col, *found])

        out = out.unionByName(docs.select(id_col, "text").mapInArrow(search, out.schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item."""
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((items.item_id, items.texts))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = Items(*shared.value)
            for batch in batches:
                texts = batch["text"].to_pylist()
                kept = np.ones(len(texts), bool)
                for part in chunks(texts, PART_CHARS):
                    kept[own.find(texts[part])["text"].to_numpy(int) + part.start] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``benchmark`` items found in ``documents``, with edits and place."""
    return find_passages(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "benchmark"))
