"""The stages of the corpus pipeline on made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from barsmith.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _text(rng, n=60):
    return " ".join(rng.choice("kalomi") + rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(n))


def test_rows_without_an_id_are_repeated_as_the_mix_says(spark):
    rng = random.Random(4)
    rows = [(None, _text(rng, n), "xx", s, 1) for n, s in ((40, "a"), (40, "b"), (40, "b"), (900, "c"))]
    docs = spark.createDataFrame(rows, SCHEMA)
    passes = Counter()
    for r in mixing.mixed_sizes(docs).collect():
        passes[r.sources[0], r.size] += r.passes
    got = Counter((r.source, len(r.text.split())) for r in mixing.mixed_documents(docs).collect())
    assert got == +passes


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(5)
    item = _text(rng, 30)
    # "blarg" marks the toxic texts.
    rows = [(i, _text(rng) + " blarg" * (i % 5 == 0), "xx", "ab"[i % 2], 1) for i in range(600)]
    copied = next(t for i, t, *_ in rows if i == 7)
    rows += [(1000, copied, "xx", "a", 1), (1001, copied + " more", "xx", "b", 1), (1002, None, None, None, None),
             (1003, _text(rng) + " " + item + " " + _text(rng), "xx", "a", 1)]
    tables = {"documents": spark.createDataFrame(rows, SCHEMA),
              "labels": spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)],
                                              "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    left, docs = {}, tables["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == tables["documents"].columns
        left[name] = Counter(r.doc_id for r in docs.collect())
    clean = {i for i in range(600) if i % 5}
    assert set(left["toxicity"]) == clean | {1000, 1001, 1002, 1003}
    assert set(left["similar_documents"]) == clean | {1002, 1003}
    assert set(left["decontamination"]) == clean | {1002}
    assert set(left["source_mix"]) <= clean and max(left["source_mix"].values()) <= 2
    stored = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in stored) == left["source_mix"]
