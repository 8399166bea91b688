"""Groups of documents whose word shingles overlap by four fifths or more, exactly.

Texts with equal shingle sets are one text from the start.  Each set is ordered
from rare to frequent shingles.  Two sets that are similar enough share one of
their first fifths (and one more), so only those first, rare shingles are looked
at:

1. Documents are gathered around leaders: each is compared with the one leader it
   shares most rare shingles with.  This makes groups of similar documents.
2. Groups that share a rare shingle are compared by one member each and joined
   where those are similar.
3. The token-group matrix holds, per rare shingle, the groups in whose union it
   is.  A document that shares no rare shingle with a group's union cannot be
   similar to any member.  Only where a shingle reaches into several groups are
   their members opened and compared.

In all three steps a shared shingle counts only if enough shingles follow it in both
sets, which copies with many changes of their own rule out for each other.

A comparison starts with 1,024 parity bits of each set, which bound the number of
differing shingles from below; only pairs within the bound have their whole sets
compared.  Linked documents are then joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table, stored
from barsmith.llm.words import chunks, find_words, mixed, shingle_hashes

SHINGLE_WORDS = 5
PARITY_BITS = 1024
KNOWN_FREQUENT = 400_000
COUNTED_TOGETHER = 1 << 20
# What a task works on at once, so that many Python workers fit beside an executor's heap.
PART_CHARS = 1 << 19
PART_TEXTS = 512


def parts(texts: list[str | None]) -> Iterator[slice]:
    """Slices of consecutive texts, bounded in characters and in number; a longer text is one slice."""
    for part in chunks(texts, PART_CHARS):
        for begin in range(part.start, part.stop, PART_TEXTS):
            yield slice(begin, min(begin + PART_TEXTS, part.stop))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order within each text, and how many each has."""
    shingle, text = shingle_hashes(find_words(texts), SHINGLE_WORDS)
    order = np.argsort(shingle)
    order = order[np.argsort(text[order], kind="stable")]
    shingle, text = shingle[order], text[order]
    first = np.ones(len(shingle), bool)
    first[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[first], np.bincount(text[first], minlength=len(texts))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent shingles, rarest first, ``KNOWN_FREQUENT`` at most.

    They only set the order in which shingles are looked at.  Any order that is the
    same for all documents gives the same links, so close counts will do.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            texts = batch["text"].tolist()
            for part in parts(texts):
                held.append(shingle_sets(texts[part])[0])
                if sum(map(len, held)) > COUNTED_TOGETHER:
                    yield repeated(held)
                    held = []
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pd.DataFrame:
        shingle, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"shingle": shingle[n > 1].view(np.int64), "n": n[n > 1]})

    counts = stored(docs.select("text").mapInPandas(count, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    # The least count of which the list can hold all shingles.
    by_power = counts.groupBy(F.floor(F.log2("n") * 4).alias("power")).count().collect()
    room, least = KNOWN_FREQUENT, None
    for row in sorted(by_power, key=lambda r: -r.power):
        room -= row["count"]
        if room < 0:
            break
        least = row.power
    if least is None:
        return np.zeros(0, np.uint64)
    top = counts.where(F.floor(F.log2("n") * 4) >= least).toArrow()
    shingle, n = top["shingle"].to_numpy(), top["n"].to_numpy()
    return shingle[np.lexsort((shingle, n))].view(np.uint64)


def _set_keys(shingle: np.ndarray, n: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingle))])
    upto = np.concatenate([[0], np.cumsum(n)])
    return (total[upto[1:]] - total[upto[:-1]]).view(np.int64)


def _describe(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Size, key, rare shingles and parity bits of every row's set."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in parts(texts):
                shingle, n = shingle_sets(texts[part])
                text = np.repeat(np.arange(len(n)), n)
                place = np.full(len(shingle), -1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    place = np.where(known[at] == shingle, rank[at], -1)
                by_place = np.argsort(text * (len(known) + 1) + place + 1, kind="stable")
                rare = n - (4 * n + 4) // 5 + np.minimum(n, 1)
                upto = np.cumsum(n) - n
                ordered = shingle[by_place].view(np.int64)
                bits = np.bincount(text * PARITY_BITS + (shingle % np.uint64(PARITY_BITS)).astype(np.int64),
                                   minlength=len(n) * PARITY_BITS) & 1
                packed = np.packbits(bits.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.start, len(n)),
                    "n": pa.array(n, pa.int64()), "key": pa.array(_set_keys(shingle, n)),
                    "rare": pa.array([ordered[a:a + r] for a, r in zip(upto, rare)], pa.list_(pa.int64())),
                    "parity": pa.array([row.tobytes() for row in packed], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, key long, rare array<long>, parity binary")


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose parity bits allow a similarity of four fifths."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("parity_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("parity_b"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint64).reshape(len(batch), -1)
                        for c in ("parity_a", "parity_b"))
                differ = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
                # Of sets with u shingles in all, 100 * (u - differ) >= 80 * u.
                within = 9 * differ <= batch["n_a"] + batch["n_b"]
                yield batch.loc[within, ["a", "b"]]

    in_size = (5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b"))
    return pairs.join(one, "a").join(two, "b").where(in_size).mapInPandas(keep, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs whose whole shingle sets overlap enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in parts(texts):
                shingle, n = shingle_sets(texts[part])
                own = np.split(shingle, np.cumsum(n)[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].array,
                                    "shingles": [s.tobytes() for s in own]})

    sets = stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
                  .mapInPandas(whole, "doc_id long, shingles binary").dropDuplicates(["doc_id"]),
                  "compared-sets")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= 80 * (len(x) + len(y) - common))
            yield batch.loc[np.array(good, bool), ["a", "b"]]

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .mapInPandas(compare, "a long, b long"))


def _all_at_least(edges: DataFrame) -> bool:
    """Whether every id ``a`` has one neighbour ``b``, which points at no other id."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(2).alias("weight")),
        F.struct(F.col("b").alias("id"), F.lit(1).alias("weight")))).alias("end")).select("end.*")
    # Only ids that point elsewhere weigh 2 or more, and one that does so once weighs 2.
    return (ends.groupBy("id").agg(F.sum("weight").alias("total"), F.max("weight").alias("most"))
            .where("most = 2 AND total > 2").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` (the least id reachable) of all linked ids.

    Each round points every id at the least neighbour of its neighbours, so paths
    halve, until each id points at the least of its component.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _all_at_least(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Every neighbour of an id, and the id itself, now points at its least neighbour.
        moved = (both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))).where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        edges = stored(moved, "links")
    heads = edges.select(F.col("b").alias("doc_id")).distinct().select("doc_id", F.col("doc_id").alias("component"))
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(heads)


def _members(matrix: DataFrame, groups: DataFrame) -> DataFrame:
    return (matrix.join(groups, "doc_id", "left")
            .select("shingle", "doc_id", "n", "reach", F.coalesce("component", "doc_id").alias("group")))


def _may_overlap(one: str, two: str) -> Column:
    """Whether sets that first meet at a shingle can be similar, by their rows for it."""
    return ((4 * F.col(f"{one}.n") <= F.col(f"{two}.reach"))
            & (4 * F.col(f"{two}.n") <= F.col(f"{one}.reach")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Set size ``n_shingles`` and ``component_id`` of every row of ``doc_id`` and ``text``.

    Texts without words are linked with nothing.  Rows without an id have no
    component.  Rows that share an id should share their text; otherwise each row
    gets the component of its own text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = _describe(docs, frequent_shingles(docs))
    keys = stored(described.select("doc_id", "n", "key"), "set-keys")
    # One document stands for all with the same set; it has the least id.
    sets = (described.where("n > 0 AND doc_id IS NOT NULL").groupBy("key", "n")
            .agg(F.min("doc_id").alias("doc_id"), F.first("rare").alias("rare"),
                 F.first("parity").alias("parity")))
    sets = stored(sets, "distinct-sets")
    # Two sets have nothing in common before the first shingle they share.  With r shingles left
    # from there on, a set of n is similar to sets of (9 * r - 4 * n) / 4 shingles at most.
    rare = (sets.select("doc_id", "n", F.posexplode("rare").alias("place", "shingle"))
            .select("shingle", "doc_id", "n", (9 * (F.col("n") - F.col("place")) - 4 * F.col("n")).alias("reach")))
    # The set that meets a shingle earliest has the fewest shingles of its own: it leads.
    first = F.min(F.struct((-F.col("reach") / F.col("n")).alias("late"), "doc_id", "n", "reach"))
    leaders = stored(rare.groupBy("shingle").agg(first.alias("leader"), F.count(F.lit(1)).alias("docs"))
                     .where("docs > 1").select("shingle", "leader.*").drop("late"), "shared-shingles")
    matrix = stored(rare.join(leaders.select("shingle"), "shingle", "left_semi"), "rare-shingles")

    closest = (matrix.alias("one").join(leaders.alias("two"), (F.col("one.shingle") == F.col("two.shingle"))
                                        & (F.col("one.doc_id") != F.col("two.doc_id")) & _may_overlap("one", "two"))
               .groupBy(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("leader")).count()
               .groupBy("a").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b")))
    groups = stored(components(_linked(stored(_near(closest, sets), "near-leaders"), docs)), "groups")

    # First one document of each group stands for it, so that groups which belong
    # together become one before any are opened.
    heads = _members(matrix, groups).groupBy("shingle", "group").agg(first.alias("head")).select(
        "shingle", "group", "head.*")
    lead = (heads.groupBy("shingle").agg(F.min(F.struct("late", "doc_id", "n", "reach")).alias("head"),
                                         F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("shingle", "head.*"))
    bridges = (heads.alias("one").join(lead.alias("two"), (F.col("one.shingle") == F.col("two.shingle"))
                                       & (F.col("one.doc_id") != F.col("two.doc_id")) & _may_overlap("one", "two"))
               .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct())
    known = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    links = known.unionByName(_linked(stored(_near(bridges, sets), "near-heads"), docs))
    groups = stored(components(links), "groups")

    # Shingles that are in the union of more than one group.
    member = _members(matrix, groups)
    open_at = (member.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("shingle"))
    opened = stored(member.join(open_at, "shingle", "left_semi"), "opened-groups")
    across = (opened.alias("one").join(opened.alias("two"), (F.col("one.shingle") == F.col("two.shingle"))
                                       & (F.col("one.group") < F.col("two.group")) & _may_overlap("one", "two"))
              .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct())
    found = _linked(stored(_near(across, sets), "near-pairs"), docs)
    known = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    component = components(known.unionByName(found))

    by_key = (sets.select("key", "n", "doc_id").join(component, "doc_id", "left")
              .select("key", "n", F.coalesce("component", "doc_id").alias("component_id")))
    return (keys.join(stored(by_key, "set-components"), ["key", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of similar texts over all ``documents``."""
    return similar_groups(read_table(spark, data_dir, "documents"))
