import math
import random
import re
from collections import Counter

import numpy as np

from barsmith.llm import ranked_search


def plain_terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, queries, k):
    """Every document scored for every query."""
    counted = [(i, Counter(plain_terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counted if c]
    having = Counter(t for _, c in counted for t in c)
    out = []
    for query, text in queries:
        scores = []
        for doc, c in counted:
            length = 10 + 90 * sum(c.values()) * len(sizes) // max(sum(sizes), 1)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * having[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(plain_terms(text)) if t in c), doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


def test_ranks_equal_a_full_scoring(spark, documents, monkeypatch):
    rng = random.Random(2)
    words = ["the", "The", "Ünit", "ünit", "x1", "don't", "naïve", "rare-word", "日本", "a_b"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40, 400])))) for i in range(300)]
    texts += [(1000 + i, texts[7][1]) for i in range(30)] + [(2000, None), (2**60 + 1, texts[8][1])]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)]
    queries += [(90, None), (91, "absent"), (92, "!?"), (93, "the " * 9)]
    items = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, rank int")
    expected = plain_search(texts, queries, 10)
    for segment in (ranked_search.SEGMENT_BYTES, 2000):
        monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
        monkeypatch.setattr(ranked_search, "QUERY_BLOCK_BYTES", segment // 4)
        found = ranked_search.search(documents(texts), items)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_reading_stops_when_the_top_is_settled():
    rng = np.random.default_rng(1)
    reads = []

    class Read(np.ndarray):
        def __getitem__(self, part):
            if isinstance(part, slice):
                reads.append(part.stop)
            return super().__getitem__(part)

    docs, impact = np.arange(100_000), np.sort(rng.integers(1, 1000, 100_000))[::-1].copy()
    impact[:3] = 10**6, 10**6, 10**5
    best, scores = ranked_search.resolved_top([(docs.view(Read), impact)], 100_000, 2)
    assert best.tolist() == [0, 1] and scores.tolist() == [10**6, 10**6]
    assert max(reads) == ranked_search.FIRST_READ


def test_ties_of_the_last_place_are_kept_for_the_order_by_id():
    best, scores = ranked_search.resolved_top([(np.arange(9), np.full(9, 5))], 9, 2)
    assert best.tolist() == list(range(9)) and set(scores.tolist()) == {5}


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(documents([]), items).collect() == []
    assert ranked_search.search(documents([(1, None)]), items).collect() == []
    assert ranked_search.search(documents([(1, "a")]), items.limit(0)).collect() == []
    twice = ranked_search.search(documents([(1, "a"), (1, "a"), (None, "a")]), items).collect()
    assert {r["rank"]: r["doc_id"] for r in twice} == {1: 1, 2: 1, 3: None}
