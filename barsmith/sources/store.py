"""Parquet storage: the layered warehouse and the committed raw bar table.

Plain Parquet has no transactions, so the raw table, which is appended to one
delivery at a time, is kept as committed segments.  Each load writes its rows
and the updated per-ticker marks into folders no other attempt uses, then
appends one row to a commit ledger.  Readers see exactly the segments the
ledger names since the last replacing load: a load interrupted before its
ledger row leaves files nobody reads, and a restart skips the loads the ledger
already holds, so no delivery is lost or applied twice.

Deliveries that are written together but committed one by one share one ledger file.
The name of a folder beside it says which of them is the last that counts, so a commit
renames that folder, which takes far less time than to create a file.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from barsmith.operators.loads import advance_marks
from barsmith.schemas import RAW_COLUMNS, RAW_SCHEMA

LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("marks_attempt", T.StringType()),
    T.StructField("replaced", T.BooleanType()),
    T.StructField("rows_received", T.LongType()),
    T.StructField("rows_appended", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_turn", T.BooleanType()),
])

VERSIONS_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Listings of a folder that always holds one entry, before it is an error to find none.
LOOKS = 100

# Stored tables are mostly prices and indicators, which this makes a sixth smaller than Spark's default does.
COMPRESSION = "zstd"

_DELIVERED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("_seq", T.LongType())])

MARKS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("max_date", T.TimestampType()),
])

_LATE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_mark", T.TimestampType()),
])


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path; other errors are not that."""
    return error.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise


def append_log(spark: SparkSession, entries: list[tuple], schema: T.StructType, path: str) -> None:
    """Add a few rows to a log in one file, so that readers see all of them or none."""
    columns = [pa.array(values, to_arrow_type(field.dataType)) for values, field in zip(zip(*entries), schema)]
    # An Arrow table becomes a local relation, which needs no Python worker.
    rows = spark.createDataFrame(pa.Table.from_arrays(columns, names=schema.names), schema)
    rows.coalesce(1).write.mode("append").parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def add_entries(spark: SparkSession, entries: list[dict], folder: str) -> None:
    """Add rows to a log of JSON lines in one file, so that readers see all of them or none.

    It starts no Spark job, which would take longer than all else that a small commit does.
    """
    name = f"{uuid.uuid4().hex}.json"
    # Readers skip names that begin with a dot, so they find the file when it is complete.
    files, hidden = hadoop_path(spark, f"{folder}/.{name}")
    final = hadoop_path(spark, f"{folder}/{name}")[1]
    out = files.create(hidden, False)
    try:
        out.write(bytearray("".join(json.dumps(e, default=dt.datetime.isoformat) + "\n" for e in entries), "utf-8"))
    finally:
        out.close()
    if not files.rename(hidden, final):
        raise OSError(f"could not complete {folder}/{name}")


@dataclass(frozen=True)
class LoadResult:
    seq: int
    batch_id: int | None
    replaced: bool
    rows_received: int
    rows_appended: int


def _written(commit) -> str:
    """The attempt that wrote a commit's rows."""
    return commit["attempt"].split("/")[0]


def _runs(numbers: list[int]) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    ordered = sorted(numbers)
    first = [n for n, before in zip(ordered, [None, *ordered]) if before is None or n > before + 1]
    last = [n for n, after in zip(ordered, [*ordered[1:], None]) if after is None or after > n + 1]
    return list(zip(first, last))


class RawBarStore:
    """The stored raw bar table under ``root``, loaded by replacement or incrementally."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.segments_path = f"{self.root}/segments"
        self.marks_path = f"{self.root}/marks"
        self.ledger_path = f"{self.root}/_ledger"

    # -- reading -----------------------------------------------------------
    def _ledger(self) -> list:
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).json(self.ledger_path).collect()
        except AnalysisException as error:
            if is_missing(error):
                return []
            raise
        last = {a: self._last_in_turn(a) for a in {_written(r) for r in rows if r["in_turn"]}}
        return [r for r in rows if not r["in_turn"] or r["seq"] <= last[_written(r)]]

    def _turns_path(self, attempt: str) -> str:
        return f"{self.root}/_turns/attempt={attempt}"

    def _last_in_turn(self, attempt: str) -> int:
        """The last committed one of the deliveries that ``attempt`` wrote; 0 if none is."""
        files, folder = hadoop_path(self.spark, self._turns_path(attempt))
        for _ in range(LOOKS):
            names = [int(found.getPath().getName()) for found in files.listStatus(folder)]
            # A listing can miss the folder while it gets its next name.
            if names:
                return max(names)
        raise LookupError(f"nothing in {self._turns_path(attempt)} says which deliveries are committed")

    def loaded(self) -> dict[int, tuple[str | None, int | None]]:
        """Every delivery in the table's history by ``batch_id``: its source and number of rows.

        Deliveries that a full refresh covered are among them, without a number of rows.
        """
        rows = sorted(self._ledger(), key=lambda r: r["committed_at"], reverse=True)
        return {r["batch_id"]: (r["source"], r["rows_received"]) for r in rows if r["batch_id"] is not None}

    def commits(self) -> list:
        """Committed loads in order, the first commit of each sequence number."""
        first: dict[int, object] = {}
        # Deliveries that a load covers share its number and come after it.
        for r in sorted(self._ledger(), key=lambda r: (r["seq"], r["committed_at"],
                                                      r["rows_received"] is None)):
            first.setdefault(r["seq"], r)
        return [first[k] for k in sorted(first)]

    def exists(self) -> bool:
        return bool(self.commits())

    def _live(self, commits: list) -> list:
        start = max((i for i, c in enumerate(commits) if c["replaced"]), default=0)
        return commits[start:]

    def read(self) -> DataFrame:
        """The raw table: every row of the committed segments since the last replacement."""
        return self._rows(self._live(self.commits()))

    def _rows(self, commits: list) -> DataFrame:
        whole, apart = [], {}
        for c in commits:
            written, _, delivery = c["attempt"].partition("/")
            if delivery:
                # Those without rows count too: with gaps, every row would be compared with many ranges.
                apart.setdefault(written, []).append(c["seq"])
            elif not delivery and (c["rows_appended"] or c["replaced"]):
                whole.append(f"{self.segments_path}/attempt={written}")
        parts = [self.spark.read.schema(RAW_SCHEMA).parquet(*dict.fromkeys(whole))] if whole else []
        for written, seqs in apart.items():
            # One folder holds the deliveries written together; those committed are read from it.
            rows = self.spark.read.schema(_DELIVERED_SCHEMA).parquet(f"{self.segments_path}/attempt={written}")
            parts.append(rows.where(reduce(Column.__or__, [F.col("_seq").between(*r) for r in _runs(seqs)])))
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return reduce(DataFrame.unionByName, [part.select(*RAW_COLUMNS) for part in parts])

    def marks(self) -> DataFrame | None:
        """Each stored ticker's largest ``date``, as of the last commit.

        Marks are stored once for deliveries written together.  After a stop among
        those, they follow from the marks before them and the rows committed since.
        """
        commits = self.commits()
        if not commits:
            return None
        last = commits[-1]
        stored = None if last["marks_attempt"] is None else self.spark.read.schema(MARKS_SCHEMA).parquet(
            f"{self.marks_path}/attempt={last['marks_attempt']}")
        written = _written(last)
        if written == last["marks_attempt"]:
            return stored
        since = [c for c in self._live(commits) if _written(c) == written]
        return advance_marks(stored, self._rows(since))

    def _marks_on_disk(self) -> str | None:
        """The attempt that stored the marks of the last commit; they are written if none did."""
        last = (self.commits() or [None])[-1]
        if last is None or _written(last) == last["marks_attempt"]:
            return last and last["marks_attempt"]
        attempt = uuid.uuid4().hex
        self.marks().write.parquet(f"{self.marks_path}/attempt={attempt}")
        return attempt

    # -- loading -----------------------------------------------------------
    def replace(self, batch: DataFrame, seq: int | None = None, batch_id: int | None = None,
                before_commit: Callable[[list[int]], None] | None = None,
                covers: list[int] | None = None) -> LoadResult:
        """Replace the whole table with ``batch``, discarding all stored history.

        ``covers`` names the deliveries whose rows ``batch`` holds, so that later
        incremental runs do not load them again.
        """
        return self.apply(batch, [Delivery(self._next_seq(seq), batch_id, True)],
                          before_commit, covers=covers)[0]

    def append_incremental(self, batch: DataFrame, seq: int | None = None,
                           batch_id: int | None = None,
                           before_commit: Callable[[list[int]], None] | None = None
                           ) -> LoadResult:
        """Append the rows of ``batch`` newer than each ticker's stored mark.

        Creates the table from the whole batch when there is none yet.  Marks
        come from the table before the append, so every qualifying row of the
        batch is appended, repeats included.
        """
        replaces = not self.exists()
        return self.apply(batch, [Delivery(self._next_seq(seq), batch_id, replaces)],
                          before_commit)[0]

    def add(self, rows: DataFrame) -> None:
        """Append ``rows`` as they are, at or below the marks too."""
        attempt = uuid.uuid4().hex
        written = Observation()
        marks = self.marks()
        (rows.select(*RAW_COLUMNS).observe(written, F.count(F.lit(1)).alias("n"))
         .write.parquet(f"{self.segments_path}/attempt={attempt}"))
        advance_marks(marks, rows).write.parquet(f"{self.marks_path}/attempt={attempt}")
        seq, n = self._next_seq(None), written.get["n"]
        self._commit([Delivery(seq, None, marks is None)], {seq: (n, n)}, attempt, attempt, None, [])

    def _next_seq(self, seq: int | None) -> int:
        if seq is not None:
            return int(seq)
        commits = self.commits()
        return (commits[-1]["seq"] + 1) if commits else 1

    def apply(self, rows: DataFrame, deliveries: list[Delivery],
              before_commit: Callable[[list[int]], None] | None = None,
              source: str | None = None, covers: list[int] | None = None,
              commit_each: bool = False, received: dict[int, int] | None = None) -> list[LoadResult]:
        """Apply consecutive deliveries in order and commit them together, or one by one.

        ``rows`` holds the deliveries' bars with a ``_seq`` column naming the
        delivery (or, for a single delivery, no such column).  Each delivery is
        classified against the table as it stands after the ones before it: a
        replacing delivery keeps all its rows and drops the stored history,
        any other keeps the rows the incremental rule admits.  A ticker's mark
        before delivery k is the larger of its stored mark and the largest date
        it had in the chunk's earlier deliveries since the last replacement; a
        row at or below the mark cannot raise it, so marks are a running max and
        the whole chunk is classified in one pass, which writes one segment.  One
        ledger write then commits the chunk; with ``commit_each`` every delivery has
        a commit of its own, so that readers meet the table as it stands after each,
        and a stop loses none that is committed.  ``received`` gives the number of
        rows by delivery where the caller has counted them.
        """
        ordered = sorted(deliveries, key=lambda d: d.seq)
        attempt = uuid.uuid4().hex
        if len(ordered) == 1 and ordered[0].replaces:
            counts, commit_each = self._write_whole(rows, attempt, ordered[0].seq), False
        else:
            counts = self._write_admitted(rows, ordered, attempt, commit_each, received)
        if not commit_each:
            if before_commit is not None:
                before_commit([d.seq for d in ordered])
            return self._commit(ordered, counts, attempt, attempt, source, covers or [])
        base, entries, results = self._marks_on_disk(), [], []
        for d in ordered:
            base = attempt if d is ordered[-1] else None if d.replaces else base
            result, entry = self._entries([d], counts, f"{attempt}/_seq={d.seq}", base, source, [], in_turn=True)
            results += result
            entries += entry
        files, last = hadoop_path(self.spark, f"{self._turns_path(attempt)}/0")
        files.mkdirs(last)
        add_entries(self.spark, entries, self.ledger_path)
        folder = last.getParent()
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for d in ordered:
            if before_commit is not None:
                before_commit([d.seq])
            following = at(folder, str(d.seq))
            if not files.rename(last, following):
                raise OSError(f"could not commit delivery {d.seq}")
            last = following
        return results

    def _commit(self, deliveries: list[Delivery], counts: dict[int, tuple[int, int]], attempt: str,
                marks_attempt: str | None, source: str | None, covers: list[int]) -> list[LoadResult]:
        """Make written deliveries part of the table with one write to the ledger."""
        results, entries = self._entries(deliveries, counts, attempt, marks_attempt, source, covers)
        add_entries(self.spark, entries, self.ledger_path)
        return results

    @staticmethod
    def _entries(deliveries: list[Delivery], counts: dict[int, tuple[int, int]], attempt: str,
                 marks_attempt: str | None, source: str | None, covers: list[int],
                 in_turn: bool = False) -> tuple[list[LoadResult], list[dict]]:
        """What a commit of written deliveries returns, and its rows of the ledger."""
        now = dt.datetime.now(dt.timezone.utc)
        results, entries = [], []
        for d in deliveries:
            received, appended = counts.get(d.seq, (0, 0))
            entries.append((d.seq, d.batch_id, attempt, marks_attempt, d.replaces, received, appended,
                            now, source, in_turn))
            results.append(LoadResult(d.seq, d.batch_id, d.replaces, received, appended))
        last = deliveries[-1]
        entries += [(last.seq, b, attempt, marks_attempt, last.replaces, None, None, now, source, in_turn)
                    for b in covers]
        return results, [dict(zip(LEDGER_SCHEMA.names, entry)) for entry in entries]

    def _write_whole(self, rows: DataFrame, attempt: str, seq: int) -> dict[int, tuple[int, int]]:
        """Write a replacing load as it comes; its marks and count are read from the new files."""
        path = f"{self.segments_path}/attempt={attempt}"
        rows.select(*RAW_COLUMNS).write.mode("error").parquet(path, compression=COMPRESSION)
        written = self.spark.read.schema(RAW_SCHEMA).parquet(path)
        advance_marks(None, written).write.mode("error").parquet(f"{self.marks_path}/attempt={attempt}")
        n = written.count()
        return {seq: (n, n)}

    def _write_admitted(self, rows: DataFrame, ordered: list[Delivery], attempt: str, apart: bool,
                        received: dict[int, int] | None) -> dict[int, tuple[int, int]]:
        """Write what the deliveries add to the table, and the marks after the last of them.

        What was added is counted in the new files, so the rows pass through one join and are not kept in between.
        """
        spark = self.spark
        if "_seq" not in rows.columns:
            rows = rows.withColumn("_seq", F.lit(ordered[0].seq).cast("long"))
        log = spark.createDataFrame(
            [(d.seq, d.replaces) for d in ordered], "_seq long, _replaces boolean")
        carry = None if any(d.replaces for d in ordered[:1]) else self.marks()
        # Few deliveries bring old bars.  Once these are stored, their size is known and Spark can broadcast them.
        late_path = f"{self.root}/late/attempt={attempt}"
        late_deliveries(rows, log, carry).write.mode("error").parquet(late_path)
        admitted = mark_appended(rows, spark.read.schema(_LATE_SCHEMA).parquet(late_path)).where("_appended")

        def count(counted: DataFrame) -> dict[int, int]:
            return {r["_seq"]: int(r["count"]) for r in counted.groupBy("_seq").count().collect()}

        last_base = max((d.seq for d in ordered if d.replaces), default=None)
        live, appended = admitted, {}
        if last_base is not None and last_base > ordered[0].seq and not apart:
            # Rows before the chunk's last replacement are never part of the table.
            live, appended = admitted.where(F.col("_seq") >= last_base), count(admitted.where(F.col("_seq") < last_base))
        path = f"{self.segments_path}/attempt={attempt}"
        # Readers choose the committed deliveries by this column; a file for each would take far longer.
        live.select(*RAW_COLUMNS, "_seq").write.mode("error").parquet(path, compression=COMPRESSION)
        written = spark.read.schema(_DELIVERED_SCHEMA).parquet(path)
        appended |= count(written)
        # Rows that are not added cannot raise a mark.
        tail = written if last_base is None else written.where(F.col("_seq") >= last_base)
        marks = advance_marks(carry if last_base is None else None, tail)
        marks.write.mode("error").parquet(f"{self.marks_path}/attempt={attempt}")
        received = count(rows) if received is None else received
        return {seq: (n, appended.get(seq, 0)) for seq, n in received.items()}


@dataclass(frozen=True)
class Delivery:
    """One delivery of a chunk: its load sequence number, id and whether it replaces."""

    seq: int
    batch_id: int | None
    replaces: bool


def _with_segments(log: DataFrame) -> DataFrame:
    """The log with each delivery's ``_segment``: the last replacing delivery up to it.

    The log has one row per delivery, so its running max is cheap.
    """
    return log.select(
        "_seq", "_replaces",
        F.max(F.when(F.col("_replaces"), F.col("_seq"))).over(
            Window.orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)).alias("_segment"))


def late_deliveries(rows: DataFrame, log: DataFrame, carry: DataFrame | None) -> DataFrame:
    """``ticker``, ``_seq`` and ``_mark`` where a delivery holds bars at or below the ticker's mark.

    ``rows`` carry ``_seq``; ``log`` has one row per delivery (``_seq``,
    ``_replaces``); ``carry`` holds the stored marks before the first delivery
    (``None`` when there is no stored table).  All other bars are new.
    """
    per_delivery = (rows.where(F.col("ticker").isNotNull()).groupBy("ticker", "_seq")
                    .agg(F.max("date").alias("_max"), F.min("date").alias("_min"),
                         (F.count_if(F.col("date").isNull()) > 0).alias("_undated"))
                    .join(F.broadcast(_with_segments(log)), "_seq"))
    marks = per_delivery.withColumn(
        "_mark", F.max("_max").over(Window.partitionBy("ticker", "_segment").orderBy("_seq")
                                    .rowsBetween(Window.unboundedPreceding, -1)))
    if carry is not None:
        # Stored marks apply only to rows before the chunk's first replacement.
        stored = carry.where(F.col("ticker").isNotNull()).select(
            "ticker", F.col("max_date").alias("_stored"))
        marks = marks.join(stored, "ticker", "left").withColumn(
            "_mark", F.when(F.col("_segment").isNull(),
                            F.greatest("_mark", "_stored")).otherwise(F.col("_mark")))
    late = (F.col("_min") <= F.col("_mark")) | F.col("_undated") & F.col("_mark").isNotNull()
    return marks.where(late & ~F.coalesce(F.col("_replaces"), F.lit(False))).select("ticker", "_seq", "_mark")


def mark_appended(rows: DataFrame, late: DataFrame) -> DataFrame:
    """Mark each row ``_appended`` or not; only ``late_deliveries`` hold rows that are not."""
    return rows.join(late, ["ticker", "_seq"], "left").withColumn(
        "_appended", F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))


def classify_deliveries(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of consecutive deliveries with ``_segment`` and ``_appended``, in one pass.

    Rows of deliveries before the last replacing one are classified too (for
    audits) but are not in the final table.
    """
    return mark_appended(rows, late_deliveries(rows, log, None)).join(F.broadcast(_with_segments(log)), "_seq")


def complete_versions(spark: SparkSession, path: str) -> list:
    """One row for each completed write at ``path``, the current one last."""
    try:
        rows = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{path}/_versions").collect()
    except AnalysisException as error:
        if is_missing(error):
            return []
        raise
    return sorted(rows, key=lambda r: (r["number"], r["committed_at"]))


def current_version(spark: SparkSession, path: str) -> str:
    """The version that readers of ``path`` are to read; it is an error for none to be complete."""
    versions = complete_versions(spark, path)
    if not versions:
        raise LookupError(f"no complete version in {path}")
    return versions[-1]["version"]


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Let readers of ``path`` find ``version`` from now on."""
    entry = (len(complete_versions(spark, path)) + 1, version, dt.datetime.now(dt.timezone.utc))
    append_log(spark, [entry], VERSIONS_SCHEMA, f"{path}/_versions")


class Warehouse:
    """Layered Parquet tables under one root: ``raw``, ``staging``, ``marts``, ``exports``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawBarStore(spark, f"{self.root}/raw")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame,
              before_commit: Callable[[str], None] | None = None) -> DataFrame:
        """Replace ``table`` with ``df`` and return the table read back.

        The rows go to a new folder, and one log row then makes it the table's
        current version.  Readers find the previous version whole until that
        moment, also when the write stops halfway.  Earlier versions stay on
        disk, so that readers who hold them can finish.
        """
        version = uuid.uuid4().hex
        df.write.parquet(self._version_path(table, version), compression=COMPRESSION)
        if before_commit is not None:
            before_commit(table)
        make_current(self.spark, self.path(table), version)
        return self.read(table)

    def _version_path(self, table: str, version: str) -> str:
        return f"{self.path(table)}/version={version}"

    def read(self, table: str) -> DataFrame:
        """The current version of ``table``; it is an error for none to be complete."""
        return self.spark.read.parquet(self._version_path(table, current_version(self.spark, self.path(table))))

    def exists(self, table: str) -> bool:
        return bool(complete_versions(self.spark, self.path(table)))
