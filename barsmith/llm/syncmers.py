"""Document fingerprints from closed syncmers, with Spark's own functions only.

A k-mer is a run of five words.  It is kept when the least hash among its inner
two-word runs belongs to the first or the last of them.  That depends on the k-mer
alone, not on its surroundings, so a passage yields the same anchors in any text
and an edit changes only the anchors that overlap it.  A fingerprint holds the
least hashes of a text's anchors; two fingerprints estimate the share of anchors
that their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import read_table

KMER_WORDS = 5
INNER_WORDS = 2
FINGERPRINT_SIZE = 64
SPACES = r"[\x20\x09-\x0D]+"
LEAST_ID = -(1 << 63)


def _bound(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def anchors(text: Column) -> Column:
    """The text's closed syncmers: structs of word ``position`` and ``hash``.

    Marks stand before the first word, so that a text of few words has anchors too.
    An empty or null text has those of no words.
    """
    marks = [F.lit(f"\n{i}") for i in range(KMER_WORDS - 1)]
    words = F.concat(F.array(*marks), F.split(F.coalesce(text, F.lit("")), SPACES))
    last = KMER_WORDS - INNER_WORDS

    def select(inner: Column) -> Column:
        def is_closed(i: Column) -> Column:
            edge = F.least(F.get(inner, i), F.get(inner, i + last))
            return edge <= F.least(*[F.get(inner, i + j) for j in range(1, last)])

        positions = F.sequence(F.lit(0), F.size(inner) - last - 1)
        return F.transform(F.filter(positions, is_closed), lambda i: F.struct(
            i.alias("position"),
            F.hash(F.get(inner, i), F.get(inner, i + 2), F.get(inner, i + last)).alias("hash")))

    def inner_runs(word: Column) -> Column:
        runs = F.transform(F.slice(word, 1, F.size(word) - 1),
                           lambda w, i: F.xxhash64(w, F.get(word, i + 1)))
        return _bound(runs, select)

    return _bound(words, inner_runs)


def fingerprint(text: Column) -> Column:
    """The least distinct anchor hashes, in ascending order."""
    hashes = _bound(anchors(text), lambda a: a["hash"])
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, FINGERPRINT_SIZE)


def as_text(hashes: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(
        F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors: common ones among the least of both."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, FINGERPRINT_SIZE)
    return _bound(least, lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the next row by descending id.

    The row with the least id is followed by the one with the greatest.  Null ids
    come last; rows that share an id are ordered by ``columns``.  Rows are dealt to
    ranges of ids, and the first row of each range also to the range before it, so
    the wide columns are shuffled once and no task sees more than a range.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_ID))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(key.alias("_key"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted({int(b) for b in ids.approxQuantile("_key", shares, 0.1 / ranges)}) if shares else []
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    if bounds:
        limits = F.lit(bounds)
        # Binary search: how many bounds are at or below the key.
        bucket = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
            F.get(limits, at + step - 1) <= F.col("_key"), at + step).otherwise(at))
    else:
        bucket = F.lit(0)
    # One row per range.
    firsts = (ids.withColumn("_range", bucket).groupBy("_range").agg(F.max("_key").alias("_key"))
              .orderBy("_range").collect())
    after = [(r._key, firsts[(i + 1) % len(firsts)]._range) for i, r in enumerate(firsts)]
    copies = spark.createDataFrame(after, "_key long, _also int")
    own = F.struct(F.col("_range").alias("to"), F.lit(False).alias("copy"))
    also = F.struct(F.col("_also").alias("to"), F.lit(True).alias("copy"))
    targets = F.when(F.col("_also").isNull(), F.array(own)).otherwise(F.array(own, also))
    dealt = (docs.withColumn("_key", key).join(F.broadcast(copies), "_key", "left")
             .withColumn("_range", bucket).withColumn("_dealt", F.explode(targets))
             .withColumns({"_range": F.col("_dealt.to"), "_copy": F.col("_dealt.copy")}))
    order = Window.partitionBy("_range").orderBy("_copy", F.col("_key").desc(), *columns)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_copy")).select(*docs.columns, *[f"next_{c}" for c in columns]))


def fingerprint_table(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``doc_id`` and ``text`` rows and of their half-replaced texts.

    The edited text has its last half replaced by the beginning of the next
    document's text, in descending order of ids.  Null texts are empty.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "print", fingerprint(F.col("text")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = with_next(own, "doc_id", ["text", "print"]).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    prints = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         "print", "next_print", fingerprint(F.col("edited")).alias("edited_print"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of all ``documents`` and of their edited texts."""
    return fingerprint_table(read_table(spark, data_dir, "documents"))
