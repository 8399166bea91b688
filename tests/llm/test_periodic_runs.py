import hashlib
import random
from fractions import Fraction

from pyspark.sql import functions as F

from barsmith.llm import periodic_runs


def plain_runs(words):
    """All runs by comparing every pair of places at every distance."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                inside = any(s <= start and start + length <= s + n for s, n, _ in found)
                if length >= max(24, 3 * period) and not inside:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def random_text(rng):
    letters = "abcd"[:rng.randint(1, 4)]
    block = rng.choices(letters, k=rng.randint(1, 12))
    edge = [rng.choices(letters, k=rng.randint(0, 20)) for _ in range(3)]
    return edge[0] + block * rng.randint(1, 9) + edge[1] + block[::-1] * rng.randint(0, 9) + edge[2]


def test_runs_equal_a_search_of_all_distances():
    rng = random.Random(3)
    for words in (random_text(rng) for _ in range(400)):
        assert periodic_runs.runs_of(words) == plain_runs(words)
        runs, kept = periodic_runs.collapse(" ".join(words).encode())
        assert runs == plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert kept.decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_only_repeating_stretches_enter_the_automaton():
    plain = [f"w{i}" for i in range(400)]
    line = plain[:20]
    assert periodic_runs.repeating_stretches(plain + line) == []
    looped = plain + ["x", "y"] * 15 + plain[::-1]
    assert periodic_runs.repeating_stretches(looped) == [(400, 430)]


def test_one_word_repeated_many_times():
    runs, kept = periodic_runs.collapse(b"spam " * 30_000)
    assert runs == [(0, 30_000, 1)] and kept == b"spam"


def test_every_row_has_a_result(documents):
    loop = "a b  c\n" * 10
    rows = [(1, loop), (1, loop), (2, None), (3, ""), (None, "x " * 24), (2**60 + 1, "d e " * 24), (4, "x " * 23)]
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"])
             for r in periodic_runs.find_runs(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(0, 30, 3)], "a b c"), (1, [(0, 30, 3)], "a b c"), (2, [], ""), (3, [], ""), (None, [(0, 24, 1)], "x"),
        (2**60 + 1, [(0, 24, 1)], "d e"), (4, [], "x " * 22 + "x")], key=str)
    assert periodic_runs.find_runs(documents(rows).limit(0)).collect() == []


def test_digests_follow_from_the_runs(documents):
    rng = random.Random(5)
    texts = {i: random_text(rng) for i in range(60)}
    digests = periodic_runs.run_digests(documents([(i, " ".join(w)) for i, w in texts.items()]))
    for row in digests.collect():
        runs = plain_runs(texts[row["doc_id"]])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["n_runs"] == len(runs) and row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (best and 1000 * best[1] // best[2])


def test_ties_of_the_strongest_run(spark):
    rows = [([(9, 40, 10), (3, 80, 20), (3, 24, 6)],), ([],)]
    runs = spark.createDataFrame(rows, "runs array<struct<start: long, length: long, period: long>>")
    found = [r["best"] for r in runs.select(periodic_runs.strongest(F.col("runs")).alias("best")).collect()]
    assert found == [(3, 24, 6), None]
