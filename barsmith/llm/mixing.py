"""Mixing overlapping sources to target token counts.

A document may belong to several sources.  Documents are summed up by membership
pattern (the set of their sources), and a min-cost flow sends each pattern's
words to the quotas of its sources.  The first pass over a pattern's words is
free, every further pass costs more than the one before (convex costs), so
repetition is used only where first passes do not fill a quota.  Within a pattern
a seeded order of its documents decides which of them get the last, partial pass.

The flow network has one node per pattern and source; both are configured names,
not data, and ``MAX_PATTERNS`` checks that.  Documents never leave Spark.
"""

from __future__ import annotations

from collections import deque
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
CYCLED_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = Fraction(3, 2)
MAX_PASSES = 2
SLOTS = 1 << 16
MAX_PATTERNS = 100_000


def quotas(sizes: dict, weights: dict, budget: Fraction, max_passes: int) -> dict:
    """Share ``budget`` by weight; no source gets above ``max_passes`` times its size.

    What a full source cannot take is shared among the others by their weights
    until no source is above its limit.
    """
    quota = {s: Fraction(0) for s in sizes}
    left, rest = Fraction(budget), [s for s in sizes if sizes[s] > 0]
    while rest and left > 0:
        total = sum(weights[s] for s in rest)
        full = [s for s in rest if left * weights[s] / total >= max_passes * sizes[s]]
        if not full:
            quota.update({s: left * weights[s] / total for s in rest})
            break
        for s in full:
            quota[s] = Fraction(max_passes * sizes[s])
            left -= quota[s]
        rest = [s for s in rest if s not in full]
    return quota


def route(pattern_sizes: dict[tuple, int], quota: dict, max_passes: int) -> dict[tuple, int]:
    """Words each pattern supplies, by successive cheapest augmenting paths.

    Pass ``k`` over a pattern's words costs ``k``.  Raising the allowed pass one at
    a time and filling all paths that it opens before the next is the cheapest
    flow, since a path's cost is the pass its pattern has reached.
    """
    need = {s: round(q) for s, q in quota.items()}
    sent: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in pattern_sizes}
    suppliers: dict = {}
    for p in pattern_sizes:
        for s in p:
            suppliers.setdefault(s, []).append(p)
    supplied = dict.fromkeys(pattern_sizes, 0)
    for limit in range(1, max_passes + 1):
        for p, size in pattern_sizes.items():
            while supplied[p] < limit * size:
                # From the pattern to a source with need, moving words of other
                # patterns to other sources where that frees room.
                came: dict = {s: (p, None) for s in p}
                queue, end = deque(p), None
                while queue:
                    s = queue.popleft()
                    if need[s] > 0:
                        end = s
                        break
                    for other in suppliers[s]:
                        if sent[other][s] > 0:
                            for t in other:
                                if t not in came:
                                    came[t] = (other, s)
                                    queue.append(t)
                if end is None:
                    break
                amount, s = min(need[end], limit * size - supplied[p]), end
                while came[s][1] is not None:
                    other, s = came[s]
                    amount = min(amount, sent[other][s])
                need[end] -= amount
                supplied[p] += amount
                s = end
                while True:
                    other, before = came[s]
                    sent[other][s] += amount
                    if before is None:
                        break
                    sent[other][before] -= amount
                    s = before
    return supplied


def cycled_weights(sources: list) -> dict:
    """Weights 5, 2, 1, repeating, for sources in code-point order, null last."""
    named = sorted((s for s in sources if s is not None), key=lambda s: s.encode("utf-8"))
    ordered = named + [None] * (None in sources)
    return {s: CYCLED_WEIGHTS[i % len(CYCLED_WEIGHTS)] for i, s in enumerate(ordered)}


def _keyed(docs: DataFrame, id_col: str, sources_col: str, seed: int) -> DataFrame:
    """Add each document's membership pattern, its place in the seeded order and that order's slot."""
    none = F.array(F.lit(None).cast("string"))
    members = F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), none)))
    members = F.when(F.size(members) == 0, none).otherwise(members)
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    return docs.withColumns({"_members": members,
                             "_pattern": F.to_json(F.struct(members.alias("m")), {"ignoreNullFields": "false"}),
                             "_slot": F.pmod(order, F.lit(SLOTS)).cast("int"),
                             "_order": order})


def shares(docs: DataFrame, id_col: str, size_col: str, sources_col: str,
           weights=cycled_weights, budget_share: Fraction = BUDGET_SHARE,
           max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """What the mix takes of each membership pattern, one row per pattern.

    ``_full`` passes over all its documents, and one more over those before slot
    ``_edge`` of the seeded order and over those in it up to ``_last``.
    """
    spark = docs.sparkSession
    keyed = _keyed(docs, id_col, sources_col, seed)
    # A bounded number of slots per pattern, whatever the number of documents.
    slots = stored(keyed.groupBy("_pattern", "_slot").agg(
        F.sum(size_col).cast("long").alias("words"), F.first("_members").alias("members")), "mix-slots")
    patterns = (slots.groupBy("_pattern").agg(F.sum("words").alias("words"),
                                              F.first("members").alias("members"))
                .limit(MAX_PATTERNS + 1).collect())
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    by_members = {tuple(r.members): r for r in patterns}
    sizes: dict = {}
    for members_of, r in by_members.items():
        for s in members_of:
            sizes[s] = sizes.get(s, 0) + r.words
    total = sum(r.words for r in patterns)
    quota = quotas(sizes, weights(list(sizes)), budget_share * total, max_passes)
    supplied = route({m: r.words for m, r in by_members.items()}, quota, max_passes)
    rows = [(r._pattern, sum(sizes[s] for s in m), float(sum(quota[s] for s in m)),
             supplied[m] // r.words if r.words else 0, supplied[m] % r.words if r.words else 0)
            for m, r in by_members.items()]
    plan = spark.createDataFrame(
        rows, "_pattern string, source_size long, target double, _full int, _rest long")

    # The slot in which a pattern's partial pass ends, and the words before it.
    upto = Window.partitionBy("_pattern").orderBy("_slot")
    edge = (slots.join(F.broadcast(plan), "_pattern")
            .withColumn("_before", F.sum("words").over(upto) - F.col("words"))
            .where((F.col("_before") <= F.col("_rest"))
                   & (F.col("_rest") < F.col("_before") + F.col("words")))
            .select("_pattern", F.col("_slot").alias("_edge"), "_before", "_rest"))
    edge = stored(edge, "mix-edges")
    # Only the documents of the edge slots are put in order, 1 in 65,536; those taken come first.
    within = Window.partitionBy("_pattern").orderBy("_order")
    last = (keyed.withColumnRenamed("_slot", "_edge").join(F.broadcast(edge), ["_pattern", "_edge"])
            .groupBy("_pattern", "_before", "_rest", "_order").agg(F.sum(size_col).alias("words"))
            .withColumn("_upto", F.col("_before") + F.sum("words").over(within))
            .where(F.col("_upto") - F.col("words") / 2 <= F.col("_rest"))
            .groupBy("_pattern").agg(F.max("_order").alias("_last")))
    return stored(plan.drop("_rest").join(edge.select("_pattern", "_edge"), "_pattern", "left")
                  .join(last, "_pattern", "left"), "mix-shares")


def placed(docs: DataFrame, taken: DataFrame, id_col: str, sources_col: str, has_words: Column,
           seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``passes`` by the ``shares`` of the documents' patterns."""
    more = ((F.col("_slot") < F.col("_edge"))
            | (F.col("_slot") == F.col("_edge")) & (F.col("_order") <= F.col("_last")))
    passes = F.col("_full") + F.coalesce(more, F.lit(False)).cast("int")
    # One row per pattern.
    return (_keyed(docs, id_col, sources_col, seed).join(F.broadcast(taken), "_pattern")
            .select(*docs.columns, "source_size", "target",
                    F.when(has_words, passes).otherwise(0).alias("passes")))


def mix(docs: DataFrame, id_col: str, size_col: str, sources_col: str,
        weights=cycled_weights, budget_share: Fraction = BUDGET_SHARE,
        max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """Add how often the mix takes each document (``passes``) and its sources' quota.

    ``docs`` has an id, a size in words and an array of source names, in which
    null is a source too; a null or empty array counts as ``[null]``.  Adds
    ``source_size`` and ``target`` (both summed over the document's sources) and
    ``passes``, 0 to ``max_passes``.  Documents of size 0 have 0 passes.  Rows that
    repeat an id are separate documents; those of equal sources are taken or left
    together, and so are rows without an id.  ``weights`` maps the list of sources
    to a dict of weights.
    """
    taken = shares(docs, id_col, size_col, sources_col, weights, budget_share, max_passes, seed)
    return placed(docs, taken, id_col, sources_col, F.col(size_col) > 0, seed)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", F.array("source").alias("sources"),
                                   word_count(F.col("text")).alias("size")), "document-sizes")


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """Ids, sizes and the mix's passes of a documents table, without its texts."""
    return mix(_sizes(documents), "doc_id", "size", "sources")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Every row of a documents table as often as the mix takes it.

    Rows stay where they are: each looks up what the mix takes of its source.
    """
    taken = shares(_sizes(documents), "doc_id", "size", "sources")
    whole = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.array("source").alias("sources"))
    return (placed(whole, taken, "doc_id", "sources", F.coalesce(F.col("row.text").rlike(WORD), F.lit(False)))
            .where("passes > 0").select("row", F.explode(F.sequence(F.lit(1), "passes")))
            .select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixed_sizes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("passes")).alias("taken"))
