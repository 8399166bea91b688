"""Stretches of a text that repeat themselves, found with a suffix automaton.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that is at least three periods and 24 words long, and that
no neighbouring word extends.  Boilerplate loops, broken generators and tables
of one value show up as runs; ``collapsed`` keeps only a run's first period.

The states of a suffix automaton form a tree by their suffix links, and the
suffixes of the text's first ``i`` words are the path from one state to the
root.  The words are read in order, and each recolours its path with its own
place, as ``access`` does in a link-cut tree.  A path thus falls into segments
of suffixes that ended last at the same earlier place.  If the distance ``d`` to
that place is itself the length of one of the segment's suffixes, two equal
blocks of ``d`` words meet here: a square.  Squares of one ``d`` at consecutive
places are a run of period ``d``.

Most texts hold no run.  In a run every word lies in a group of 16 words that
comes again one period away, so only stretches of such groups enter the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 24
MIN_PERIODS = 3
# A run has at least this many words more than its period, so each of its words lies in
# a group of this size that comes again one period before or after.
GROUP = MIN_WORDS - MIN_WORDS // MIN_PERIODS

OUTPUT_BYTES = 1 << 22
RUN_PARTS = ("start", "length", "period")
RUN_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in RUN_PARTS]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_PARTS]))
_FACTOR = 0x9E3779B97F4A7C15


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state, and the state of each prefix.

    State 1 is the empty word; 0 stands for no state.
    """
    length, link, after = [0, 0], [0, 0], [{}, {}]
    last, prefixes = 1, []
    for n, word in enumerate(words, 1):
        state = len(length)
        length.append(n)
        link.append(1)
        after.append({})
        at = last
        while at and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at:
            target = after[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                after.append(after[target].copy())
                link[target] = link[state] = split
                while at and after[at].get(word) == target:
                    after[at][word] = split
                    at = link[at]
        last = state
        prefixes.append(state)
    return length, link, prefixes


class RootPaths:
    """Link-cut paths of a fixed tree, each with the last place that coloured it.

    The nodes of a path form a splay tree in order of depth.  Its root holds the
    path's place, and as ``up`` the tree node above the path's top.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up = parents.copy()
        self.left, self.right, self.place = ([0] * len(parents) for _ in range(3))

    def _to_root(self, x: int) -> None:
        """Splay ``x`` to the root of its path."""
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and left[g] == p:
                if left[p] == x:
                    self._rotate(p)
                else:
                    self._rotate(x)
            elif g and right[g] == p:
                if right[p] == x:
                    self._rotate(p)
                else:
                    self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:
            self.place[x] = self.place[p]
        up[p] = x
        up[x] = g

    def access(self, node: int, place: int) -> Iterator[tuple[int, int, int]]:
        """Colour the path from ``node`` to the root with ``place``.

        Gives each segment that had one place before: that place, its deepest
        node, and the node above its top.
        """
        below = 0
        while node:
            self._to_root(node)
            above, old = self.up[node], self.place[node]
            if old:
                yield old, node, above
            deeper = self.right[node]
            if deeper:
                self.place[deeper] = old
            self.right[node] = below
            below, node = node, above
        self.place[below] = place


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of a sequence, by start, then period."""
    length, link, prefixes = suffix_automaton(words)
    link = [0 if above == 1 else above for above in link]
    paths = RootPaths(link)
    ends: dict[int, list[int]] = {}
    runs = []
    for end, state in enumerate(prefixes, 1):
        for old, deepest, above in paths.access(state, end):
            period = end - old
            if length[above] < period <= length[deepest]:
                run = ends.get(period)
                if run and run[1] == end - 1:
                    run[1] = end
                else:
                    ends[period] = run = [end - 2 * period, end, period]
                    runs.append(run)
    return sorted((start, end - start, period) for start, end, period in runs
                  if end - start >= max(MIN_WORDS, MIN_PERIODS * period))


def repeating_stretches(words: list) -> list[tuple[int, int]]:
    """Stretches that together hold every run: where groups of words come again nearby."""
    if len(words) < MIN_WORDS:
        return []
    groups = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size, factor = 1, _FACTOR
    while size < GROUP:
        groups = groups[:-size] * np.uint64(factor) + groups[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    found, open_ = [], [(0, len(words))]
    while open_:
        begin, end = open_.pop()
        if end - begin < MIN_WORDS:
            continue
        own = groups[begin:end - GROUP + 1]
        order = np.argsort(own, kind="stable")
        near = (own[order[1:]] == own[order[:-1]]) & (np.diff(order) <= (end - begin) // MIN_PERIODS)
        again = np.zeros(len(own), np.int64)
        again[order[1:][near]] = 1
        again[order[:-1][near]] = 1
        change = np.zeros(end - begin + 1, np.int64)
        change[:len(own)] += again
        change[GROUP:GROUP + len(own)] -= again
        edges = begin + np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
        parts = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        if parts == [(begin, end)]:
            found.append((begin, end))
        else:
            open_ += parts
    return sorted(found)


def collapse(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """All runs of a text in UTF-8, and its words without those after a run's first period."""
    words = (text or b"").split()
    runs = [(begin + start, length, period) for begin, end in repeating_stretches(words)
            for start, length, period in runs_of(words[begin:end])]
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and compared by their bytes.
    ``runs`` holds start, length and period in words, by start, then period;
    ``collapsed`` is the text's words without the repeats, joined by one space.
    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows
    and rows without an id are treated like all others; other columns are left out.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = size = 0
            runs, collapsed = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                found, kept = collapse(text.as_py())
                runs.append([dict(zip(RUN_PARTS, run)) for run in found])
                collapsed.append(kept)
                size += len(kept)
                if size > OUTPUT_BYTES or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(begin, len(runs)), pa.array(runs, _ARROW_RUNS),
                         pa.array(collapsed, pa.binary()).cast(pa.string())], [id_col, "runs", "collapsed"])
                    begin, size, runs, collapsed = i + 1, 0, [], []

    ids = docs.select(id_col)
    return docs.select(id_col, text_col).mapInArrow(
        apply, ids.schema.add("runs", RUN_TYPE).add("collapsed", "string"))


def strongest(runs: Column) -> Column:
    """The run with the most periods; ties go to the smallest start, then period."""
    def order(a: Column, b: Column) -> Column:
        # Compared as fractions, so that rounding makes no ties.
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    return F.get(F.array_sort(runs, order), 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its strongest run, and checksums of runs and collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down.  The
    run's columns are null in a document without runs.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (find_runs(docs).withColumn("best", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
