"""Exact top documents for many queries by sequential reads of impact-sorted lists.

A term is a run of ASCII letters and digits and of characters beyond ASCII, with
A-Z in lower case.  A document's score adds up, over the query's distinct terms,
the term's weight times a share that grows with its frequency and falls with the
document's length.  All of it is whole numbers, so scores tie exactly or not at all.

Documents are indexed in segments: each holds, for every query term, the documents
that have it.  A segment is searched without random access (NRA).  Each term's list
is read from its largest impact down, and every document has an interval for its
score: what has been read of it, and that plus the next impact of each list in which
it has not shown up.  Reading goes on until every document that can still reach the
top has an interval of one value, so that ranks, ties and scores are final.

Queries are taken in blocks of bounded size; a block's terms are sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.storage import read_table, stored

TOP = 10
QUERY_BLOCK_BYTES = 1 << 22
SEGMENT_BYTES = 1 << 24
FIRST_READ = 128

# ASCII characters that are no letters or digits end a term; A-Z become a-z.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(_TO_TERMS).split()


@dataclass
class Segment:
    """Postings of some documents: per term the documents that have it, and how often."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    docs: np.ndarray
    times: np.ndarray


def segment_of(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> Segment:
    """Index the texts by the terms of the vocabulary; ``sizes`` counts all terms."""
    sizes, found = [], []
    for i, text in enumerate(texts):
        terms = terms_of(text)
        sizes.append(len(terms))
        known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
        found.append(known[known >= 0] * len(texts) + i)
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    terms, counts = np.unique(keys // len(texts), return_counts=True)
    return Segment(np.array(sizes), terms, counts, keys % len(texts), times)


def index(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per segment of consecutive documents, with the documents' ids."""
    ids = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(ids))] + [
        T.StructField(name, T.ArrayType(T.LongType())) for name in Segment.__dataclass_fields__])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
            begin = 0
            while begin < len(texts):
                before = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, before + SEGMENT_BYTES, "right")))
                segment = segment_of(texts[begin:end].to_pylist(), vocabulary)
                own = batch.column(0).slice(begin, end - begin)
                lists = [pa.ListArray.from_arrays([0, len(own)], pa.concat_arrays([own]))]
                lists += [pa.ListArray.from_arrays([0, len(a)], pa.array(a, pa.int64())) for a in vars(segment).values()]
                yield pa.RecordBatch.from_arrays(lists, schema.names)
                begin = end

    return docs.select(id_col, text_col).mapInArrow(apply, schema)


def impacts(segment: Segment, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each posting adds to its document's score."""
    length = 100 - 90 + 90 * segment.sizes * n_docs // max(n_terms, 1)
    share = 1_000_000_000 * segment.times // (1000 * segment.times + 8 * length[segment.docs])
    return np.repeat(weights[segment.terms], segment.counts) * share


def resolved_top(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int,
                 floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, all ties of the last included, and their scores.

    ``lists`` has for each term its documents and their impacts, largest first.
    Documents that score less than ``floor`` are left out.
    """
    lower = np.zeros(n_docs, np.int64)
    unseen = np.ones((len(lists), n_docs), bool)
    ahead = np.zeros(len(lists), np.int64)
    rivals = np.arange(n_docs)
    begin, end = 0, FIRST_READ
    while True:
        for t, (docs, impact) in enumerate(lists):
            if begin < len(docs):
                read = docs[begin:end]
                lower[read] += impact[begin:end]
                unseen[t, read] = False
                ahead[t] = impact[end] if end < len(docs) else 0
        open_ = np.flatnonzero(ahead)
        low = lower[rivals]
        upper = low + ahead[open_] @ unseen[np.ix_(open_, rivals)]
        if len(rivals) > k:
            floor = max(floor, int(np.partition(low, -k)[-k]))
        near = upper >= floor
        rivals, low, upper = rivals[near], low[near], upper[near]
        if (low == upper).all():
            return rivals, low
        begin, end = end, 3 * end


def search_segments(segments: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray,
                    n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task's segments for every query: ``query``, ``doc_id``, ``score``."""
    ids = segments.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("doc_id", ids),
                           T.StructField("score", T.LongType())])

    def rank(entry: tuple[int, object]) -> tuple:
        return -entry[0], entry[1] is None, entry[1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, object]]] = {q: [] for q, _ in queries}
        kind = None
        for batch in batches:
            kind = batch.column(0).type.value_type
            for row in range(batch.num_rows):
                own, *parts = (column[row].values for column in batch.columns)
                segment = Segment(*(p.to_numpy(zero_copy_only=False) for p in parts))
                impact = impacts(segment, weights, n_docs, n_terms)
                order = np.lexsort((-impact, np.repeat(segment.terms, segment.counts)))
                docs, impact = segment.docs[order], impact[order]
                ends = np.cumsum(segment.counts)
                at = {t: slice(e - c, e) for t, c, e in zip(segment.terms.tolist(), segment.counts, ends)}
                for q, terms in queries:
                    lists = [(docs[at[t]], impact[at[t]]) for t in terms if t in at]
                    if lists:
                        floor = best[q][-1][0] if len(best[q]) == k else 1
                        found, scores = resolved_top(lists, len(own), k, floor)
                        best[q] = sorted(best[q] + list(zip(scores.tolist(), own.take(pa.array(found)).to_pylist())),
                                         key=rank)[:k]
        rows = [(q, doc, score) for q, top in best.items() for score, doc in top]
        if rows:
            q, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(doc, kind),
                                              pa.array(score, pa.int64())], schema.names)

    return segments.mapInArrow(apply, schema)


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries with their distinct terms, in blocks of bounded size."""
    block, size = [], 0
    for query, text in queries.select(id_col, text_col).toLocalIterator():
        terms = list(dict.fromkeys(terms_of((text or "").encode())))
        block.append((query, terms))
        size += len(text or "")
        if size > QUERY_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: the query's id, ``rank``, ``doc_id`` and ``score``.

    Only scores above 0 count; equal ones are in ascending order of document id,
    null ids last.  A null or empty text has no terms: such a document is never
    found, and such a query finds nothing.  Repeated rows of either table are
    documents and queries of their own.  Other columns are left out.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_id]
    out = spark.createDataFrame([], T.StructType([id_type]).add("rank", "integer").add(
        "doc_id", docs.schema[id_col].dataType).add("score", "long"))
    for block in _blocks(queries, query_id, query_text):
        vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        segments = stored(index(docs, id_col, text_col, vocabulary), "segments")
        sizes = segments.select(F.explode("sizes").alias("n")).where("n > 0")
        n_docs, n_terms = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = dict(segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                      .groupBy("t.terms").agg(F.sum("t.counts")).collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having.get(i, 0) + 1)))
                            for i in range(len(vocabulary))], np.int64)
        wanted = [(q, [vocabulary[t] for t in terms]) for q, (_, terms) in enumerate(block)]
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = (search_segments(segments, wanted, weights, n_docs, n_terms, k)
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        names = spark.createDataFrame([(q, name) for q, (name, _) in enumerate(block)],
                                      T.StructType([T.StructField("query", T.LongType()), id_type]))
        out = out.unionByName(top.join(names, "query").select(query_id, "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that match each item of ``benchmark`` best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
