"""Token ids of a corpus in grammar-compressed shards.

Documents are sorted by id across partitions.  Each partition encodes its texts
and packs them into shards of about ``SHARD_IDS`` ids, which Re-Pair compresses:
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again.  A shard keeps its rules and the length that every symbol expands to, so a
reader finds and decodes any range of ids without expanding what lies before it.

File format: Parquet, one row per shard.  Arrays are little-endian bytes.

=============  =============================================================
part, piece    order of the shards: by partition, then within it
ids_before     ids in earlier shards of the same partition
n_ids          ids in this shard
doc_id         int64, one per document
first_symbol   uint32, each document's first symbol
symbols        uint16; ids below ``vocabulary``, then the end of a document,
               then one symbol per rule
rules          uint16, two per rule; rule ``k`` refers to earlier symbols only
lengths        uint32, ids that each rule expands to
=============  =============================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barsmith.llm.storage import read_table
from barsmith.llm.words import RangeHash, chunks, find_words
from barsmith.session import new_work_root

END_ID = 2
NO_ID = -1 << 63
SHARD_IDS = 1 << 21
# Characters of the texts that a task encodes at once.
PART_CHARS = 1 << 19
MIN_PAIR_COUNT = 24
MIN_SHRINK = 0.04
SYMBOLS = 1 << 16
CACHED_PIECES = 2_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_SCHEMA = ("part int, piece int, ids_before long, n_ids long, vocabulary int, doc_id binary, "
                "first_symbol binary, symbols binary, rules binary, lengths binary")

_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b".,")] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[list(range(65, 91)) + list(range(97, 123))] = True


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, nor a letter with a
    full stop or comma, so the ids of a text are those of these pieces in a row.
    The ids of up to ``CACHED_PIECES`` pieces are kept, found by 64-bit hash.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.clear()

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder per Python worker, kept between tasks."""
        if path not in cls._loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.number = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16 if self.size <= SYMBOLS else np.uint32)
        self.start = np.zeros(1, np.int64)
        # The last piece seen in each slot, which answers most lookups at once.
        self.slot_key = np.zeros(1 << 21, np.uint64)
        self.slot_number = np.zeros(1 << 21, np.int32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, in an order of its own: that order, the ids, how many each has."""
        # Pieces of letters end one word each, so many can be encoded as one text and
        # told apart afterwards; that is twice as fast.
        letters = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        rest = np.flatnonzero(~letters).tolist()
        groups = np.split(np.flatnonzero(letters), range(1000, int(letters.sum()), 1000))
        order, found, lengths = [], [], []
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(
                [" ".join([pieces[i] for i in g]) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.int64)
            stop = np.flatnonzero(self.ends_word[ids]) + 1
            if len(stop) == len(group):
                order.append(group)
                found.append(ids)
                lengths.append(np.diff(stop, prepend=0))
            else:
                rest += group.tolist()
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                                 add_special_tokens=False)]
        order.append(np.array(rest, np.int64))
        found += [np.array(ids, np.int64) for ids in alone]
        lengths.append(np.array([len(ids) for ids in alone], np.int64))
        return np.concatenate(order), np.concatenate(found), np.concatenate(lengths)

    def _find(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Numbers of pieces by hash; those not known yet are encoded."""
        unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(unique, self.known, assume_unique=True)
        if new.any():
            whole = data.tobytes()
            at = at[new]
            own, ids, lengths = self._encode_pieces([whole[a:b].decode("utf-8") for a, b in
                                                     zip(start[at].tolist(), end[at].tolist())])
            known = np.concatenate([self.known, unique[new][own]])
            number = np.concatenate([self.number, np.arange(len(self.known), len(known), dtype=np.int32)])
            order = np.argsort(known)
            self.known, self.number = known[order], number[order]
            self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
        return self.number[np.searchsorted(self.known, unique)][back]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.known) > CACHED_PIECES:
            self.clear()
        # Names of special tokens, such as <|x|>, are told apart by case.
        words = find_words(texts, lower=not any("<|" in (t or "") for t in texts))
        data, start, end = words.data, words.start, words.end
        apart = np.flatnonzero((end - start > 1) & _IS_STOP[data[end - 1]] & _IS_LETTER[data[end - 2]])
        first = words.first + np.searchsorted(apart, words.first)
        start, end = np.insert(start, apart + 1, end[apart] - 1), np.insert(end, apart, end[apart] - 1)
        keys = RangeHash(data)(start, end)
        slot = (keys >> np.uint64(43)).astype(np.int32)
        number = self.slot_number[slot]
        missed = np.flatnonzero(self.slot_key[slot] != keys)
        if len(missed):
            number[missed] = self._find(keys[missed], data, start[missed], end[missed])
            self.slot_key[slot[missed]] = keys[missed]
            self.slot_number[slot[missed]] = number[missed]
        begin = self.start[number]
        length = self.start[number + 1] - begin
        upto = np.concatenate([[0], np.cumsum(length)])
        return self.ids[_ranges(begin, length, upto)], np.diff(upto[first])


def _ranges(begin: np.ndarray, length: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...`` for ``length[i]`` values, for every i in a row."""
    out = np.repeat((begin - upto[:-1]).astype(np.int32), length)
    out += np.arange(len(out), dtype=np.int32)
    return out


def compress(symbols: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the shortened symbols, and two symbols for each new one.

    ``first_new - 1`` ends a document and is never part of a pair.  Each round
    replaces the most frequent pairs together; where two of them overlap, the more
    frequent one wins, and among equal ones the left one.  It ends when no pair is
    frequent, when symbols run out or when a round shortens little.
    """
    end, rules, per_round = first_new - 1, [], 2048
    symbols = symbols.astype(np.uint32)

    def slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint32(2654435761)) >> np.uint32(14)

    while len(symbols) > 1 and (room := SYMBOLS - first_new - len(rules)) > 0:
        pair = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        ordered = np.sort(pair)
        at = np.flatnonzero(ordered[MIN_PAIR_COUNT - 1:] == ordered[:1 - MIN_PAIR_COUNT])
        frequent, count = np.unique(ordered[at], return_counts=True)
        allowed = (frequent >> 16 != end) & (frequent & 0xFFFF != end)
        frequent, count = frequent[allowed], count[allowed]
        chosen = frequent[np.argsort(-count, kind="stable")[:min(room, per_round)]]
        if not len(chosen):
            break
        # A table finds the rule of every position; of two pairs in one slot the more
        # frequent stays, the other waits for the next round.
        in_slot = np.full(1 << 18, (end << 16) | end, np.uint32)
        rank_in_slot = np.zeros(1 << 18, np.int32)
        in_slot[slot(chosen)[::-1]] = chosen[::-1]
        rank_in_slot[slot(chosen)[::-1]] = np.arange(len(chosen), dtype=np.int32)[::-1]
        slots = slot(pair)
        where = np.flatnonzero((in_slot[slots] == pair) & (pair != ((end << 16) | end)))
        rank = rank_in_slot[slots[where]]
        touches = np.diff(where) == 1
        wins = np.ones(len(where), bool)
        wins[1:] &= ~touches | (rank[1:] < rank[:-1])
        wins[:-1] &= ~touches | (rank[:-1] <= rank[1:])
        where, rank = where[wins], rank[wins]
        used = np.bincount(rank, minlength=len(chosen)) > 0
        symbols[where] = first_new + len(rules) - 1 + np.cumsum(used)[rank]
        rules += chosen[used].tolist()
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        shrunk = len(where) / len(symbols)
        symbols = symbols[keep]
        per_round *= 2
        if shrunk < MIN_SHRINK:
            break
    packed = np.array(rules, np.uint32)
    return symbols.astype(np.uint16), np.stack([packed >> 16, packed & 0xFFFF], 1).astype(np.uint16)


def _expansions(vocabulary: int, end_id: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all symbols in a row, and where each symbol's begin."""
    single = np.arange(vocabulary + 1, dtype=np.uint32)
    single[-1] = end_id
    whole: list[np.ndarray] = []
    for left, right in rules.tolist():
        whole.append(np.concatenate([
            single[s:s + 1] if s <= vocabulary else whole[s - vocabulary - 1] for s in (left, right)]))
    lengths = [len(w) for w in whole]
    start = np.concatenate([np.arange(vocabulary + 1), vocabulary + 1 + np.cumsum([0] + lengths)])
    return np.concatenate([single, *whole]), start


def decode(shard, begin: int = 0, stop: int | None = None, end_id: int = END_ID) -> np.ndarray:
    """Ids ``begin`` to ``stop`` of a shard row; only symbols that reach into them expand."""
    symbols = np.frombuffer(shard.symbols, np.uint16)
    own = np.frombuffer(shard.lengths, np.uint32)
    lengths = np.concatenate([np.ones(shard.vocabulary + 1, np.int64), own])
    upto = np.cumsum(lengths[symbols])
    stop = shard.n_ids if stop is None else min(stop, shard.n_ids)
    if begin >= stop:
        return np.zeros(0, np.uint32)
    first, last = np.searchsorted(upto, [begin, stop - 1], side="right")
    part = symbols[first:last + 1]
    ids, start = _expansions(shard.vocabulary, end_id,
                             np.frombuffer(shard.rules, np.uint16).reshape(-1, 2))
    length = lengths[part]
    out = ids[_ranges(start[part], length, np.concatenate([[0], np.cumsum(length)]))]
    skipped = upto[first] - lengths[symbols[first]]
    return out[begin - skipped:stop - skipped]


def write_store(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``doc_id`` and ``text`` of all rows and write the shards to ``path``.

    Shards are in ascending ``doc_id``, nulls first, then by text.  A null text has
    only the end id.  Each row is a document of its own, also where ids repeat.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_path)
        part = TaskContext.get().partitionId()
        end = encoder.size
        doc_ids: list[np.ndarray] = []
        held: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        piece = before = n_ids = 0

        def shard() -> pa.RecordBatch:
            count = np.concatenate(counts) + 1
            symbols = np.full(count.sum(), end, np.uint32)
            inside = np.ones(len(symbols), bool)
            inside[np.cumsum(count) - 1] = False
            symbols[inside] = np.concatenate(held)
            symbols, rules = compress(symbols, end + 1)
            lengths = [1] * (end + 1)
            for left, right in rules.tolist():
                lengths.append(lengths[left] + lengths[right])
            first = np.concatenate([[0], np.flatnonzero(symbols == end)[:-1] + 1])
            row = (part, piece, before, n_ids, end, np.concatenate(doc_ids).tobytes(),
                   first.astype(np.uint32).tobytes(), symbols.tobytes(), rules.tobytes(),
                   np.array(lengths[end + 1:], np.uint32).tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            texts = batch["text"].to_pylist()
            # The smallest value stands for null.
            ids_of = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for part_of in chunks(texts, PART_CHARS):
                ids, count = encoder.encode(texts[part_of])
                doc_ids.append(ids_of[part_of])
                held.append(ids)
                counts.append(count)
                n_ids += len(ids) + len(count)
                if n_ids >= SHARD_IDS:
                    yield shard()
                    piece, before, n_ids = piece + 1, before + n_ids, 0
                    doc_ids, held, counts = [], [], []
        if n_ids:
            yield shard()

    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards: each document's place among all ids, length and checksum."""
    shards = spark.read.parquet(path)
    # One row per partition that wrote shards.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                            .alias("part_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode(row)
                first = np.frombuffer(row.first_symbol, np.uint32)
                lengths = np.concatenate([np.ones(row.vocabulary + 1, np.int64),
                                          np.frombuffer(row.lengths, np.uint32)])
                n = np.add.reduceat(lengths[np.frombuffer(row.symbols, np.uint16)], first)
                start = np.cumsum(n) - n
                view = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(view[4 * a:4 * (a + b)]) for a, b in zip(start.tolist(), n.tolist())]
                doc_id = pd.Series(np.frombuffer(row.doc_id, np.int64)).astype("Int64")
                yield pd.DataFrame({
                    "doc_id": doc_id.mask(doc_id == NO_ID),
                    "start": start + row.ids_before + row.part_start,
                    "n_tokens": n, "ids_crc32": np.array(crc, np.int64)})

    return (shards.join(F.broadcast(offsets), "part")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token store of ``docs`` and report what it reads back, per document."""
    path = f"{new_work_root(spark, 'tokens')}/shards"
    write_store(docs, path, tokenizer_file())
    return read_digests(spark, path)


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token store of all ``documents``, read back: place, length and checksum of each."""
    return token_digests(spark, read_table(spark, data_dir, "documents"))
