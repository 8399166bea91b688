"""Removing every byte that lies in a passage of 200 bytes found elsewhere too.

Every passage of ``PASSAGE`` bytes contains an anchor: the place in it whose next
``ANCHOR`` bytes have the least hash.  Equal passages have equal anchors at the
same distance, so suffixes need comparing only where anchors are equal.  Anchors
that occur once are dropped; the others send their surroundings, at most 336
bytes, to one task per anchor, which

* sorts the suffixes that begin at the anchors, and likewise the texts before them
  read backwards, with a mergesort whose comparisons find the common extension by
  binary search over prefix hashes;
* finds for each anchor the longest extension to either side that belongs to a
  common passage of 200 bytes or more, nearest neighbours first;
* checks the bytes of every match, in case hashes collide.

Anchors with very many different surroundings are not gathered: the hashes of all
their passages are counted by Spark instead, which is as exact and needs no group.
Documents with equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table, stored
from barsmith.llm.words import RangeHash, chunks, mixed

PASSAGE = 200
ANCHOR = 64
GATHERED = 100_000
COMPARED_BYTES = 16 << 20


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, place, hash, and first and last passage start of every anchor."""
    data = np.frombuffer(b"".join(texts) + bytes(PASSAGE), np.uint8)
    places = len(data) - ANCHOR + 1
    at = np.arange(places)
    grams = mixed(RangeHash(data)(slice(0, places), slice(ANCHOR, None)))
    # The place in the low bits makes the first of equal hashes the least.
    low = np.uint64((1 << 32) - 1)
    least = (grams & ~low) | at.astype(np.uint64)
    span, width = 1, PASSAGE - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    length = np.array([len(t) for t in texts])
    end = np.cumsum(length)
    passages = np.maximum(length - PASSAGE + 1, 0)
    upto = np.cumsum(passages)
    start = np.repeat(end - length - upto + passages, passages) + np.arange(upto[-1] if len(upto) else 0)
    text = np.repeat(np.arange(len(texts)), passages)
    anchor = (least[start] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    begin = (end - length)[text[first]]
    return (text[first], anchor[first] - begin, grams[anchor[first]].view(np.int64),
            start[first] - begin, start[last] - begin)


class Surroundings:
    """Anchors of several groups with the bytes around them; members of a group share an anchor."""

    def __init__(self, group: np.ndarray, around: list[bytes], before: np.ndarray) -> None:
        self.group, self.before = group, before
        self.bytes = b"".join(around)
        self.data = np.frombuffer(self.bytes + b"\0", np.uint8)
        self.hash = RangeHash(self.data)
        length = np.array([len(a) for a in around], np.int64)
        self.anchor = np.cumsum(length) - length + before
        self.after = length - before
        _, self.first, self.size = np.unique(group, return_index=True, return_counts=True)

    def extension(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Bytes that anchors ``a`` and ``b`` have in common to one side, by binary search."""
        limit = np.minimum(*((self.after if forward else self.before)[i] for i in (a, b)))
        common = np.zeros(len(a), np.int64)
        x, y = self.anchor[a], self.anchor[b]
        for step in (256, 128, 64, 32, 16, 8, 4, 2, 1):
            more = np.minimum(common + step, limit)
            same = (self.hash(x, x + more) == self.hash(y, y + more) if forward
                    else self.hash(x - more, x) == self.hash(y - more, y))
            common = np.where(same, more, common)
        return common

    def _precedes(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        common = self.extension(a, b, forward)
        side = self.after if forward else self.before
        shift = common if forward else -common - 1
        x, y = (np.where(common < side[i], self.data[np.maximum(self.anchor[i] + shift, 0)].astype(int), -1)
                for i in (a, b))
        return (x < y) | (x == y) & (a < b)

    def sort(self, forward: bool) -> np.ndarray:
        """Order within each group by the bytes to one side: a mergesort of all groups at once."""
        order = np.arange(len(self.group))
        start, size = np.repeat(self.first, self.size), np.repeat(self.size, self.size)
        width = 1
        while width < self.size.max(initial=0):
            place = np.flatnonzero(size > width)
            own = place - start[place]
            run = own // width
            low = np.minimum((run ^ 1) * width, size[place])
            begin, high = low, np.minimum(low + width, size[place])
            # How many of the neighbouring run come before each element.
            while (open_now := low < high).any():
                middle = (low + high) // 2
                other = order[np.minimum(start[place] + middle, len(order) - 1)]
                less = open_now & self._precedes(other, order[place], forward)
                low = np.where(less, middle + 1, low)
                high = np.where(open_now & ~less, middle, high)
            target = start[place] + (run & ~1) * width + own % width + low - begin
            merged = order.copy()
            merged[target] = order[place]
            order = merged
            width *= 2
        return order

    def _nearest(self, order: np.ndarray, forward: bool, best_other: np.ndarray) -> np.ndarray:
        """Longest extension to one side within a common passage, 0 if there is none."""
        found = np.zeros(len(order), np.int64)
        end = np.repeat(self.first + self.size, self.size)
        begin = np.repeat(self.first, self.size)
        for direction in (1, -1):
            place, distance = np.arange(len(order)), 1
            while len(place):
                other = place + direction * distance
                place = place[(other >= begin[place]) & (other < end[place])]
                a, b = order[place], order[place + direction * distance]
                this, that = self.extension(a, b, forward), self.extension(a, b, not forward)
                hit = this + that >= PASSAGE
                self._verify(a[hit], b[hit], *((this, that) if forward else (that, this)), hit)
                found[a[hit]] = np.maximum(found[a[hit]], this[hit])
                # Farther neighbours have no more in common on this side.
                place = place[~hit & (this + best_other[a] >= PASSAGE) & (this > found[a])]
                distance += 1
        return found

    def _verify(self, a: np.ndarray, b: np.ndarray, after: np.ndarray, before: np.ndarray,
                hit: np.ndarray) -> None:
        for x, y, right, left in zip(self.anchor[a].tolist(), self.anchor[b].tolist(),
                                     after[hit].tolist(), before[hit].tolist()):
            if self.bytes[x - left:x + right] != self.bytes[y - left:y + right]:
                raise ArithmeticError("two different passages have the same hash")

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """How far before and after its anchor each member lies in a repeated passage."""
        orders = {forward: self.sort(forward) for forward in (True, False)}
        best = {}
        for forward, order in orders.items():
            near = np.zeros(len(order), np.int64)
            pair = np.flatnonzero(self.group[order[1:]] == self.group[order[:-1]])
            common = self.extension(order[pair], order[pair + 1], forward)
            np.maximum.at(near, order[pair], common)
            np.maximum.at(near, order[pair + 1], common)
            best[forward] = near
        return tuple(self._nearest(orders[f], f, best[not f]) for f in (False, True))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"),
                       F.octet_length(text).alias("size"))
    # Rows without an id are known by their text.
    unnamed = F.col("doc_id").isNull()
    return docs.withColumn("row_id", F.struct("doc_id", F.when(unnamed, F.col("key")).alias("key"),
                                              F.when(unnamed, F.col("size")).alias("size")))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches of rows that arrive in the order of their anchors."""
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        group, before = rows["anchor"].to_numpy(), rows["before"].to_numpy(np.int64)
        around = rows["around"].tolist()
        # Equal surroundings repeat as a whole; one of them meets the others of its group.
        same = pd.DataFrame({"group": group, "before": before, "around": around}).groupby(
            ["group", "before", "around"], sort=False).ngroup().to_numpy()
        _, first, copies = np.unique(same, return_index=True, return_counts=True)
        found = Surroundings(group[first], [around[i] for i in first], before[first]).matches()
        length = np.array([len(a) for a in around], np.int64)
        left = np.where(copies[same] > 1, before, found[0][same])
        right = np.where(copies[same] > 1, length - before, found[1][same])
        place = rows["place"].to_numpy()
        out = pd.DataFrame({"key": rows["key"], "size": rows["size"], "begin": place - left, "end": place + right})
        return out[left + right > 0]

    held: list[pd.DataFrame] = []
    weight = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        weight += int(batch["around"].str.len().sum())
        if weight > COMPARED_BYTES:
            rows = pd.concat(held, ignore_index=True)
            # The last anchor may go on in the next batch.
            complete = rows["anchor"] != rows["anchor"].iloc[-1]
            if complete.any():
                yield compared(rows[complete].reset_index(drop=True))
            held = [rows[~complete]]
            weight = int(held[0]["around"].str.len().sum())
    if held:
        yield compared(pd.concat(held, ignore_index=True))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges in repeated passages, by ``key`` and ``size`` of the text.

    ``docs`` has ``row_id``, ``text``, ``key`` and ``size``.  Ranges may overlap.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                text, place, found, first, last = find_anchors([t.encode("utf-8") for t in texts[part]])
                own = batch.iloc[part]
                yield pd.DataFrame({"anchor": found, "key": own["key"].to_numpy()[text],
                                    "size": own["size"].to_numpy()[text], "place": place,
                                    "first": first, "last": last})

    schema = "anchor long, key long, size int, place int, first int, last int"
    every = stored(docs.where(F.col("size") >= PASSAGE).select("text", "key", "size")
                   .mapInPandas(anchors, schema), "anchors")
    where = F.struct("key", "size", "place")
    shared = stored(every.groupBy("anchor").agg(F.min(where).alias("low"), F.max(where).alias("high"),
                                                F.count(F.lit(1)).alias("n"))
                    .where("low <> high").select("anchor", (F.col("n") > GATHERED).alias("many")),
                    "shared-anchors")
    # One document stands for all with its text; only its id meets the texts again.
    holder = docs.groupBy("key", "size").agg(F.max("row_id").alias("row_id"))
    # The set leaves one of equal rows from copies.  Unlike a distinct() here, it lets Spark split
    # a frequent anchor in the join.
    lists = (every.join(shared, "anchor").groupBy("key", "size")
             .agg(F.collect_set(F.struct("anchor", "place", "first", "last", "many")).alias("anchors"))
             .join(holder, ["key", "size"]).select("row_id", "anchors"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, key, size, found in zip(batch["text"], batch["key"], batch["size"], batch["anchors"]):
                data = text.encode("utf-8")
                near = [(f["anchor"], f["place"], f["place"] - f["first"], data[f["first"]:f["last"] + PASSAGE])
                        for f in found if not f["many"]]
                far = [np.arange(f["first"], f["last"] + 1) for f in found if f["many"]]
                if near:
                    yield pd.DataFrame(near, columns=["anchor", "place", "before", "around"]).assign(
                        key=key, size=size, many=False)
                if far:
                    start = np.concatenate(far)
                    passage = mixed(RangeHash(np.frombuffer(data, np.uint8))(start, start + PASSAGE))
                    yield pd.DataFrame({"anchor": passage.view(np.int64), "place": start, "before": 0,
                                        "around": b"", "key": key, "size": size, "many": True})

    out = "anchor long, place int, before int, around binary, key long, size int, many boolean"
    ready = docs.join(lists, "row_id").select("text", "key", "size", "anchors")
    around = stored(ready.mapInPandas(lambda batches: (b[[c.split()[0] for c in out.split(", ")]]
                                                       for b in surroundings(batches)), out), "surroundings")
    ranges = "key long, size int, begin int, end int"
    gathered = (around.where("NOT many").repartition("anchor").sortWithinPartitions("anchor")
                .mapInPandas(_compare, ranges))
    passages = around.where("many").select("anchor", "key", "size", "place")
    twice = stored(passages.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-passages")
    counted = passages.join(twice, "anchor").select("key", "size", F.col("place").alias("begin"),
                                                    (F.col("place") + PASSAGE).alias("end"))
    return gathered.unionByName(counted)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row's text without repeated passages, as bytes in ``kept``, with counts.

    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal runs of removed bytes) are of
    the UTF-8 text; a null text is empty.  Of equal texts of 200 bytes or more nothing
    is left.  Rows that share an id must share their text; rows without an id need not.
    """
    docs = _texts(docs.select("doc_id", "text"))
    copies = docs.groupBy("key", "size").agg(F.count(F.lit(1)).alias("copies"))
    spans = (repeated_ranges(docs).groupBy("key", "size")
             .agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    known = stored(copies.join(spans, ["key", "size"], "left").where("copies > 1 OR ranges IS NOT NULL"),
                   "repeated-ranges")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, copies_of, ranges in zip(batch["doc_id"], batch["text"], batch["copies"], batch["ranges"]):
                data = text.encode("utf-8")
                kept, done, removed, spans_of = [], 0, 0, 0
                found = sorted((r["begin"], r["end"]) for r in ranges) if ranges is not None else []
                if copies_of > 1 and len(data) >= PASSAGE:
                    found = [(0, len(data))]
                for begin, end in found:
                    if begin > done or not spans_of:
                        kept.append(data[done:begin])
                        spans_of += 1
                        removed -= begin
                        removed += end
                        done = end
                    elif end > done:
                        removed += end - done
                        done = end
                kept.append(data[done:])
                rows.append((doc_id, len(data), removed, spans_of, b"".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(known, ["key", "size"], "left")
            # As a string, since pandas holds whole numbers beside nulls as inexact floats.
            .select(F.col("doc_id").cast("string"), "text", F.coalesce("copies", F.lit(1)).alias("copies"), "ranges")
            .mapInPandas(cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the ``documents``: counts and the SHA-256 of the kept bytes."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
